"""Appending missing rows and syncing a table obey their laws, also when rerun."""

import os
from collections import Counter

from pyspark.sql import functions as F

from bagdelta.operators.bags import repeat_rows
from bagdelta.operators.quota import take_per_key
from bagdelta.plans import coded_jobs, pair_jobs, upkeep
from bagdelta.plans.upkeep import append_missing, init_buckets, init_table, reopen_table, sync_into
from helpers import bag, data_root

K = ["id1", "id2"]
COLS = ["feed_row", "id1", "id2", "recorded_at", "loaded_at", "batch_no", "payload"]


def _rows(df, cols=COLS):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def _per_key(rows):
    out = Counter()
    for r, n in rows.items():
        out[(r[1], r[2])] += n
    return out


def test_take_per_key_honours_quotas_even_for_a_hot_key(spark):
    # One hot key with 500 rows spread over 16 buckets, and a NULL key.
    rows = [(i, 1, 1) for i in range(500)] + [(1000 + i, None, 2) for i in range(7)]
    df = spark.createDataFrame(rows, "feed_row long, id1 int, id2 int")
    quota = spark.createDataFrame([(1, 1, 123), (None, 2, 50)], "id1 int, id2 int, quota long")
    got = take_per_key(df, K, quota, buckets=16).collect()
    by_key = Counter((r["id1"], r["id2"]) for r in got)
    assert by_key == Counter({(1, 1): 123, (None, 2): 7})
    assert len({r["feed_row"] for r in got}) == len(got)


def test_take_per_key_with_a_hot_group_of_copies(spark):
    # Key (1, 1): 400 identical rows plus 5 distinct ones; key (2, 2): 3 identical rows.
    rows = [(7, 1, 1)] * 400 + [(i, 1, 1) for i in range(100, 105)] + [(9, 2, 2)] * 3
    df = spark.createDataFrame(rows, "feed_row long, id1 int, id2 int")
    quota = spark.createDataFrame([(1, 1, 402), (2, 2, 2)], "id1 int, id2 int, quota long")
    got = Counter(tuple(r) for r in take_per_key(df, K, quota, buckets=4).collect())
    assert sum(n for r, n in got.items() if r[1:] == (1, 1)) == 402
    assert got[(9, 2, 2)] == 2
    assert not (got - Counter(rows))
    # The same data gives the same choice.
    assert Counter(tuple(r) for r in take_per_key(df, K, quota, buckets=4).collect()) == got


def test_repeat_rows_spreads_large_counts_in_chunks(spark):
    df = spark.createDataFrame([("a", 10), ("b", 1), ("c", 0), ("d", 7)], "v string, n long")
    got = Counter(r[0] for r in repeat_rows(df, "n", chunk=3, partitions=4).collect())
    assert got == Counter({"a": 10, "b": 1, "d": 7})


def test_append_surplus_rows_laws(spark):
    folder = os.path.join(data_root(), "odd")
    out = pair_jobs.append_surplus_rows(spark, folder)
    old = spark.read.parquet(os.path.join(folder, "original_data.parquet"))
    new = spark.read.parquet(os.path.join(folder, "replacement_data.parquet"))
    kept = _rows(out.where(~F.col("appended")))
    assert kept == _rows(old)
    added = _rows(out.where(F.col("appended")))
    assert not (added - _rows(new))
    oc, nc, total = _per_key(_rows(old)), _per_key(_rows(new)), _per_key(_rows(out))
    assert total == Counter({k: max(oc[k], nc[k]) for k in set(oc) | set(nc)})
    # Running again on its own output appends nothing.
    again = append_missing(spark, pair_jobs.upkept_table(folder), new.select(*COLS), K)
    assert again.count() == out.count()
    assert pair_jobs.append_surplus_rows(spark, folder).count() == out.count()


def test_append_goes_on_where_a_stopped_or_earlier_one_ended(spark):
    rows = lambda numbers: spark.createDataFrame([(i, 1, 1) for i in numbers], "feed_row long, id1 int, id2 int")
    init_table(spark, "upkeep_resumed", rows([50]).withColumn("appended", F.lit(False)))
    # An append that was stopped halfway, then the same replacement, then a larger one.
    rows([1]).withColumn("appended", F.lit(True)).write.insertInto("upkeep_resumed")
    append_missing(spark, "upkeep_resumed", rows(range(4)), K)
    out = append_missing(spark, "upkeep_resumed", rows(range(6)), K)
    added = [r["feed_row"] for r in out.where("appended").collect()]
    assert len(added) == 5 and len(set(added)) == 5 and set(added) <= set(range(6))


def test_sync_laws_and_second_run(spark):
    folder = os.path.join(data_root(), "odd")
    out = pair_jobs.sync_original_to_replacement(spark, folder)
    old = spark.read.parquet(os.path.join(folder, "original_data.parquet"))
    new = spark.read.parquet(os.path.join(folder, "replacement_data.parquet"))
    assert _per_key(_rows(out)) == _per_key(_rows(new))
    assert not (_rows(out.where(F.col("origin") == "kept")) - _rows(old))
    assert not (_rows(out.where(F.col("origin") == "inserted")) - _rows(new))
    second = sync_into(spark, "original_synced", new.select(*COLS), K)
    assert second.where(F.col("origin") == "inserted").count() == 0
    assert bag(second.select(*COLS)) == bag(out.select(*COLS))


def _files(spark, table):
    """Files of each bucket."""
    files = spark.table(table).select(upkeep.BUCKET, "_metadata.file_path", "_metadata.file_modification_time").distinct().collect()
    return {b: {tuple(f[1:]) for f in files if f[0] == b} for b in {f[0] for f in files}}


def test_sync_leaves_unchanged_buckets_alone_also_after_a_stop(spark, monkeypatch):
    rows = lambda pairs: spark.createDataFrame([(i, *k) for i, k in enumerate(pairs)], "feed_row long, id1 int, id2 int")
    keys = [(i % 50, None if i % 3 else 1) for i in range(300)]
    init_buckets(spark, "synced_in_place", rows(keys), K, buckets=8)
    before = _files(spark, "synced_in_place")
    # One key gains rows, one loses all, and one is new.
    target = [*(k for k in keys if k != (7, None)), *[(3, 1)] * 4, *[(77, 77)] * 2]
    point, stopped = upkeep.point_buckets, []

    def stop_after_one(spark, table, folder, changed):
        point(spark, table, folder, changed[:1])
        stopped.extend(changed)
        raise KeyboardInterrupt

    monkeypatch.setattr(upkeep, "point_buckets", stop_after_one)
    try:
        sync_into(spark, "synced_in_place", rows(target), K)
    except KeyboardInterrupt:
        pass
    assert 1 < len(stopped) <= 3
    monkeypatch.setattr(upkeep, "point_buckets", point)
    out = sync_into(spark, "synced_in_place", rows(target), K)
    assert bag(out.select(*K)) == Counter(target)
    after = _files(spark, "synced_in_place")
    assert {b for b in before if after.get(b) == before[b]} == set(before) - set(stopped)
    assert sync_into(spark, "synced_in_place", rows([]), K).count() == 0


def test_a_changed_original_is_noticed(spark):
    rows = lambda n: spark.createDataFrame([(n, 1, None, False)], "feed_row long, id1 int, id2 int, appended boolean")
    reopen_table(spark, "upkeep_reopened", rows(1), "appended")
    assert reopen_table(spark, "upkeep_reopened", rows(1), "appended").first()["feed_row"] == 1
    assert reopen_table(spark, "upkeep_reopened", rows(2), "appended").first()["feed_row"] == 2


def test_init_table_replaces_an_earlier_table(spark):
    df = spark.createDataFrame([(1, 1)], "id1 int, id2 int")
    init_table(spark, "scratch_upkeep", df)
    assert init_table(spark, "scratch_upkeep", df.union(df)).count() == 2


CODED_COLS = ["feed_row", "acct_code", "site", "seq", "amount_cents", "loaded_at"]


def test_coded_sync_laws_and_second_run(spark):
    folder = os.path.join(data_root(), "odd")
    out = coded_jobs.sync_coded_to_replacement(spark, folder)
    old = spark.read.parquet(os.path.join(folder, "original_coded.parquet"))
    new = spark.read.parquet(os.path.join(folder, "replacement_coded.parquet"))

    def per_key(rows):
        out = Counter()
        for r, n in rows.items():
            out[(r[1], r[2], r[3])] += n
        return out

    assert per_key(_rows(out, CODED_COLS)) == per_key(_rows(new, CODED_COLS))
    assert not (_rows(out.where(F.col("origin") == "kept"), CODED_COLS) - _rows(old, CODED_COLS))
    assert not (_rows(out.where(F.col("origin") == "inserted"), CODED_COLS) - _rows(new, CODED_COLS))
    second = sync_into(spark, "coded_synced", new.select(*CODED_COLS), coded_jobs.KEYS)
    assert second.where(F.col("origin") == "inserted").count() == 0
    assert bag(second.select(*CODED_COLS)) == bag(out.select(*CODED_COLS))
