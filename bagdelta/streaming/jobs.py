"""Streaming jobs: replacement rows, or the weekly series, arriving as a stream.

Each job runs its stream over whatever has arrived in the folder, keeping
progress in a job folder under ``spark.checkpoint.dir`` so a later call
resumes where the last one stopped, then returns the comparison as it
stands. Once every row has arrived the result equals the batch job's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bagdelta.operators import history, series
from bagdelta.operators.compare import select_changed, select_new, select_surplus
from bagdelta.operators.tally import tally
from bagdelta.sources.catalog import job_dir
from bagdelta.sources.tables import PAIR_KEYS, SCHEMAS, read_table, table_path
from bagdelta.streaming.running import current_counts, run_counts, saved_counts, spread

KEYS = PAIR_KEYS


def replacement_counts(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """Stream ``replacement_data`` from ``folder``; its current count per key."""
    state = job_dir(spark, job, table_path(folder, "replacement_data"))
    run_counts(spark, folder, "replacement_data.parquet", SCHEMAS["replacement_data"], KEYS, state)
    return current_counts(spark, state, KEYS)


def _tally(spark: SparkSession, folder: str, job: str) -> DataFrame:
    counted = replacement_counts(spark, folder, job)
    old = read_table(spark, folder, "original_data", KEYS)
    return tally(old, counted, KEYS, new_count="cnt")


def stream_new_keys(spark: SparkSession, folder: str) -> DataFrame:
    """New keys, kept current as replacement rows stream in."""
    return select_new(_tally(spark, folder, "stream_new_keys"), KEYS)


def stream_changed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Changed counts, kept current as replacement rows stream in."""
    return select_changed(_tally(spark, folder, "stream_changed_counts"), KEYS)


def stream_surplus_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus counts, kept current as replacement rows stream in."""
    return select_surplus(_tally(spark, folder, "stream_surplus_counts"), KEYS)


def stream_series_surplus(spark: SparkSession, folder: str) -> DataFrame:
    """Per-load surplus over the previous load while the series streams in.

    Counts are kept per (load, key), so a row arriving after rows of later
    loads still revises its own load's comparison.
    """
    columns = ["snapshot_no", *KEYS]
    state = job_dir(spark, "stream_series_surplus", table_path(folder, "snapshot_series"))
    run_counts(spark, folder, "snapshot_series.parquet", SCHEMAS["snapshot_series"], columns, state)
    counted = current_counts(spark, state, columns)
    return series.surplus_per_load(series.load_pairs(counted, KEYS, count="cnt"), KEYS)


def live_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose counts differ between two tables that both keep receiving rows, and since when.

    Rows are counted per key and moment, so neither the batches nor which stream runs ahead matters.
    """
    columns = [*KEYS, "loaded_at"]
    counted = []
    for table in ("original_data", "replacement_data"):
        state = job_dir(spark, f"live_reconciliation_{table}", table_path(folder, table))
        run_counts(spark, folder, f"{table}.parquet", SCHEMAS[table], columns, state)
        counted.append(saved_counts(spark, state))
    return history.differing_since(*spread(counted, columns), KEYS, count="cnt")
