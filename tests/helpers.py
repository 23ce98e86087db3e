"""Helpers of the tests."""

import os
from collections import Counter


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def bag(df_or_rows):
    """Rows as a multiset of tuples, so repeats and NULLs both count."""
    rows = df_or_rows.collect() if hasattr(df_or_rows, "collect") else df_or_rows
    return Counter(tuple(r) for r in rows)


def frame(spark, rows, schema="id1 int, id2 int"):
    return spark.createDataFrame(rows, schema)
