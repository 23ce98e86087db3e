"""Streaming comparisons resume after a stop without losing or double-counting rows."""

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from bagdelta.operators import history
from bagdelta.operators.compare import surplus_counts
from bagdelta.operators.series import load_pairs, surplus_per_load
from bagdelta.operators.tally import tally
from bagdelta.plans import pair_jobs, series_jobs
from bagdelta.sources.tables import SCHEMAS
from bagdelta.streaming import jobs as stream_jobs
from bagdelta.streaming import running
from bagdelta.streaming.running import current_counts, run_counts
from helpers import bag, data_root

K = ["id1", "id2"]


def _single_file(df, path):
    """Write ``df`` as one Parquet file at ``path`` (the stream reads files, not folders)."""
    folder = path + ".parts"
    df.coalesce(1).write.parquet(folder)
    part = next(f for f in os.listdir(folder) if f.endswith(".parquet"))
    os.rename(os.path.join(folder, part), path)


def _split(spark, source, target_dir, name, parts):
    """Write ``source`` as ``parts`` Parquet files named like the table, one per slice."""
    rows = spark.read.parquet(source).withColumn("__slice", F.pmod(F.col("feed_row"), F.lit(parts)))
    paths = []
    for i in range(parts):
        path = os.path.join(target_dir, f"{name}-{i}.parquet")
        _single_file(rows.where(F.col("__slice") == i).drop("__slice"), path)
        paths.append(path)
    return paths


def test_stream_resumes_and_matches_the_batch_answer(spark):
    folder = os.path.join(data_root(), "sf0.001")
    scratch = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    landing = os.path.join(scratch, "landing")
    staging = os.path.join(scratch, "staging")
    os.makedirs(landing)
    os.makedirs(staging)
    parts = _split(spark, os.path.join(folder, "replacement_data.parquet"), staging, "replacement_data", 3)
    state = os.path.join(scratch, "state")
    schema = SCHEMAS["replacement_data"]
    old = spark.read.parquet(os.path.join(folder, "original_data.parquet")).select(*K)
    new = spark.read.parquet(os.path.join(folder, "replacement_data.parquet")).select(*K)

    # The first slice arrives, the stream runs and stops.
    os.rename(parts[0], os.path.join(landing, os.path.basename(parts[0])))
    run_counts(spark, landing, "replacement_data*", schema, K, state, max_files_per_trigger=1)
    first = spark.read.parquet(os.path.join(landing, os.path.basename(parts[0]))).select(*K)
    assert bag(current_counts(spark, state, K)) == bag(first.groupBy(*K).count())

    # The rest arrives; a restart picks up only the new files.
    for p in parts[1:]:
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    run_counts(spark, landing, "replacement_data*", schema, K, state, max_files_per_trigger=1)
    # A restart with nothing new changes nothing.
    run_counts(spark, landing, "replacement_data*", schema, K, state)

    counted = current_counts(spark, state, K)
    assert bag(counted) == bag(new.groupBy(*K).count())
    streamed = tally(old, counted, K, new_count="cnt").where(F.col("nc") > F.col("oc"))
    streamed = streamed.select(*K, (F.col("nc") - F.col("oc")).alias("nc"))
    assert bag(streamed) == bag(surplus_counts(old, new, K))


def test_merging_old_batches_loses_nothing_also_after_a_stop(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(running, "RECENT", 3)
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    os.makedirs(landing)
    schema = SCHEMAS["snapshot_series"]
    expected, write, stops = Counter(), running._write, []

    def stop_sometimes(counts, columns, up_to, folder):
        # Each merge is stopped once before it begins, and the batch after it once when its counts are written.
        if (up_to, folder) not in stops and ("merged" in folder or up_to % 3 == 0):
            stops.append((up_to, folder))
            if "recent" in folder:
                write(counts, columns, up_to, folder)
            raise RuntimeError("stopped for the test")
        write(counts, columns, up_to, folder)

    monkeypatch.setattr(running, "_write", stop_sometimes)
    for i in range(10):
        rows = [(i, 1, i % 4, None, None), (i, 1, 5, 5, None)]
        expected.update((r[2], r[3]) for r in rows)
        _single_file(spark.createDataFrame(rows, schema), os.path.join(landing, f"series-{i}.parquet"))
        for _ in range(3):
            try:
                run_counts(spark, landing, "series-*", schema, K, state)
                break
            except Exception as stop:
                assert "stopped for the test" in str(stop)
        assert bag(current_counts(spark, state, K)) == Counter([(*k, n) for k, n in expected.items()])
    assert len([f for _, f in stops if "merged" in f]) == 3
    assert len(os.listdir(os.path.join(state, "counts"))) == 5


def test_series_stream_counts_late_rows_toward_their_own_load(spark):
    scratch = tempfile.mkdtemp(prefix="series-stream-", dir="/tmp")
    landing = os.path.join(scratch, "landing")
    schema = SCHEMAS["snapshot_series"]
    # Made-up loads: load 2 gets a late row in the second file, after rows of load 3.
    first = [(1, 1, 5, 5, None), (2, 1, 5, 5, None), (3, 2, 5, 5, None), (4, 3, 5, 5, None), (5, 3, 5, 5, None)]
    late = [(6, 2, 5, 5, None), (7, 2, 5, 5, None), (8, 2, 7, None, None)]
    cols = "feed_row bigint, snapshot_no int, id1 int, id2 int, loaded_at timestamp"
    os.makedirs(landing)
    _single_file(spark.createDataFrame(first, cols), os.path.join(landing, "series-a.parquet"))
    state = os.path.join(scratch, "state")
    columns = ["snapshot_no", *K]
    run_counts(spark, landing, "series-*", schema, columns, state)
    _single_file(spark.createDataFrame(late, cols), os.path.join(landing, "series-b.parquet"))
    run_counts(spark, landing, "series-*", schema, columns, state)
    counted = current_counts(spark, state, columns)
    got = surplus_per_load(load_pairs(counted, K, count="cnt"), K)
    # Load 1 holds (5,5) x2; load 2 (5,5) x3 and (7,NULL); load 3 (5,5) x2.
    assert bag(got) == bag([(2, 5, 5, 1), (2, 7, None, 1)])


def test_no_task_sums_up_more_saved_counts_as_a_table_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(running, "COUNTS_PER_TASK", 200)
    largest, stage = [], history.stage

    def observed(df, purpose):
        largest.append(df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0])
        return stage(df, purpose)

    monkeypatch.setattr(history, "stage", observed)
    # Made-up rows: each key comes once to the original and twice, at different moments, to the replacement.
    keys = spark.range(6_000).select(F.col("id").cast("int").alias("id1"), F.lit(None).cast("int").alias("id2"), "id")
    at = F.timestamp_seconds(F.lit(1_750_000_000) + F.col("id"))
    for table, times in (("original_data", [0]), ("replacement_data", [1, 2])):
        rows = keys.withColumn("more", F.explode(F.array(*map(F.lit, times)))).select(
            "id1", "id2", (at + F.make_interval(mins="more")).alias("loaded_at")
        )
        rows.write.parquet(f"{tmp_path}/{table}.parquet")
    got = stream_jobs.live_reconciliation(spark, str(tmp_path))
    assert got.agg(F.count("*"), F.sum("oc"), F.sum("nc")).first() == (6_000, 6_000, 12_000)
    # The key's counts are equal from the first minute to the second, so they differ since the second.
    assert got.where(F.col("differs_since") != F.timestamp_seconds(F.col("id1") + 1_750_000_120)).isEmpty()
    assert len(largest) == 1 and largest[0] < 400


def test_streams_read_a_table_of_part_files(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.001")
    for table in ("original_data", "replacement_data", "snapshot_series"):
        spark.read.parquet(f"{folder}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    for job, batch in (
        (stream_jobs.stream_surplus_counts, pair_jobs.snapshot_surplus_counts),
        (stream_jobs.stream_series_surplus, series_jobs.series_surplus_chain),
    ):
        expected = bag(batch(spark, folder))
        assert expected and bag(job(spark, str(tmp_path))) == expected
