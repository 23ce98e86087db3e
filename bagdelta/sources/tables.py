"""Readers for the raw feed tables, always with a declared schema.

Parquet carries its own schema, but declaring the wanted columns keeps the
read honest: only those columns are scanned (the plan's ``ReadSchema``), a
drifted file fails loudly instead of changing a result, and filters on them
are pushed into the scan.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Full schemas of the feed tables.
SCHEMAS: dict[str, T.StructType] = {
    "original_data": T.StructType([
        T.StructField("feed_row", T.LongType()),
        T.StructField("id1", T.IntegerType()),
        T.StructField("id2", T.IntegerType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("batch_no", T.IntegerType()),
        T.StructField("payload", T.StringType()),
    ]),
    "original_coded": T.StructType([
        T.StructField("feed_row", T.LongType()),
        T.StructField("acct_code", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("amount_cents", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
    "snapshot_series": T.StructType([
        T.StructField("feed_row", T.LongType()),
        T.StructField("snapshot_no", T.IntegerType()),
        T.StructField("id1", T.IntegerType()),
        T.StructField("id2", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
    "comparison_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("scenario", T.ShortType()),
        T.StructField("nulls_policy", T.StringType()),
        T.StructField("via", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]),
}
SCHEMAS["replacement_data"] = SCHEMAS["original_data"]
SCHEMAS["replacement_coded"] = SCHEMAS["original_coded"]

# Key columns of each keyed pair.
PAIR_KEYS = ["id1", "id2"]
CODED_KEYS = ["acct_code", "site", "seq"]


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` lives in a folder of Parquet tables."""
    return os.path.join(folder, f"{name}.parquet")


def schema_of(name: str, columns: Sequence[str] | None = None) -> T.StructType:
    """The declared schema of a feed table, cut to ``columns`` if given."""
    full = SCHEMAS[name]
    if columns is None:
        return full
    by_name = {f.name: f for f in full.fields}
    missing = [c for c in columns if c not in by_name]
    if missing:
        raise ValueError(f"{name} has no columns {missing}")
    return T.StructType([by_name[c] for c in columns])


def read_table(
    spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read feed table ``name`` from ``folder`` with its declared schema.

    ``columns`` restricts the scan to those columns.
    """
    return spark.read.schema(schema_of(name, columns)).parquet(table_path(folder, name))


def read_pair(
    spark: SparkSession, folder: str, pair: str = "data", columns: Sequence[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """The original and replacement loads of a pair (``data`` or ``coded``)."""
    if columns is None:
        columns = PAIR_KEYS if pair == "data" else CODED_KEYS
    return (
        read_table(spark, folder, f"original_{pair}", columns),
        read_table(spark, folder, f"replacement_{pair}", columns),
    )
