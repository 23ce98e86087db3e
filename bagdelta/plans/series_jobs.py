"""Jobs over the weekly ``snapshot_series`` and the feed tables' row numbers.

A load is the bag of keys ``(id1, id2)`` of the rows tagged with its
``snapshot_no``, whatever their ``loaded_at``; each load is compared with the
largest load number present below it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagdelta.operators import bags, history, overlap, series
from bagdelta.sources.kept_counts import kept_counts
from bagdelta.sources.tables import PAIR_KEYS, read_pair, read_table

KEYS = PAIR_KEYS
_COLUMNS = ["snapshot_no", "id1", "id2"]


def _series(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "snapshot_series", _COLUMNS)


def series_new_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per load, keys absent from the previous load."""
    return series.new_per_load(series.load_pairs(_series(spark, folder), KEYS), KEYS)


def series_changed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per load, keys whose row count differs from the previous load."""
    return series.changed_per_load(series.load_pairs(_series(spark, folder), KEYS), KEYS)


def series_lost_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per load, keys of the previous load that it no longer holds."""
    return series.lost_per_load(series.load_pairs(_series(spark, folder), KEYS), KEYS)


def series_surplus_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Per load, rows each key gained over the previous load."""
    return series.surplus_per_load(series.load_pairs(_series(spark, folder), KEYS), KEYS)


def series_key_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's first and last load, number of loads and largest count."""
    return series.key_history(_series(spark, folder), KEYS)


def series_max_state(spark: SparkSession, folder: str) -> DataFrame:
    """Final rows per key of an append-only table fed each load's surplus."""
    return series.replay_max_state(_series(spark, folder), KEYS)


def series_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """All loads as one table of runs with equal counts, from which each load's counts can be rebuilt."""
    return history.version_history(_series(spark, folder), KEYS)


def series_late_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus counts that rows arriving after the report have changed, as reported and as they are."""
    return history.late_corrections(read_table(spark, folder, "snapshot_series", [*_COLUMNS, "loaded_at"]), KEYS)


def returning_keys(spark: SparkSession, folder: str) -> DataFrame:
    """New keys of the replacement, with the last weekly load that held them and its rows."""
    return history.last_seen(*read_pair(spark, folder), _series(spark, folder), KEYS)


def load_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that every two loads share: the original, the replacement and each weekly load.

    Counts per key are kept in table ``kept_key_counts``, so a later run counts only new or changed loads.
    """
    original, replacement = read_pair(spark, folder)
    rows = (
        original.select(F.lit("original").alias("load"), *KEYS)
        .unionByName(replacement.select(F.lit("replacement").alias("load"), *KEYS))
        .unionByName(_series(spark, folder).select(F.concat(F.lit("series_"), "snapshot_no").alias("load"), *KEYS))
    )
    counts, sizes = kept_counts(rows, KEYS, "load", "kept_key_counts")
    return overlap.load_overlaps(counts, {"original": 0, "replacement": 0} | sizes, KEYS)


FEED_TABLES = ("original_data", "replacement_data", "original_coded", "replacement_coded", "snapshot_series")


def series_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One row per load: rows, keys, NULL-key rows, late rows and rows lost since the previous load."""
    df = read_table(spark, folder, "snapshot_series", [*_COLUMNS, "loaded_at"])
    return series.load_profile(df, KEYS)


def feed_row_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Feed row numbers delivered more than once, per raw table."""
    tables = {name: read_table(spark, folder, name, ["feed_row"]) for name in FEED_TABLES}
    return bags.value_repeats(tables, "feed_row")
