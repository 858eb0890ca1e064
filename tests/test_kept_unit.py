import math

import pytest

from wideclass.plans import units


def test_another_export_or_setting_has_a_unit_of_its_own(spark, sf0001, sf001):
    tables = [f"{folder}/satisfaction_train.parquet" for folder in (sf0001, sf001)]
    paths = {units.kept_unit_path(spark, table, setting) for table in tables for setting in (0.01, 0.1)}
    assert len(paths) == 4
    assert all(units.load_kept(spark, path) is None for path in paths)
