"""wideclass: binary classification of wide, numeric, imbalanced tables on Spark.

The package is organised by role:

- ``sources``: reading, validating and cleaning raw exports (training table,
  scoring feed, label feedback, CSV and sparse ``label index:value`` lines).
- ``functions``: column expressions shared by the jobs (reproducible hashes,
  feature selection, class weights).
- ``operators``: DataFrame operators (splits, counts, feature statistics,
  scaling, PCA, models, metrics).
- ``plans``: end-to-end jobs that compose the operators, one function of
  ``(spark, data_dir)`` per job.
- ``streaming``: Structured Streaming versions of the feed jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
