"""Preparation of language-model training data: tokens, duplicates, quality, mixing, search.

Every operator takes DataFrames and column names and returns a DataFrame;
``jobs`` holds the ready-made jobs over a folder of tables.
"""
