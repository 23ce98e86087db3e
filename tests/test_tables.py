"""Table helpers: create, append a column subset, save, dense row numbers, reruns."""

import os
from collections import Counter

from pyspark.sql import functions as F

from bagdelta.plans import pair_jobs
from bagdelta.plans.scenarios import run_scenario, scenario_forms
from bagdelta.sources.catalog import append_rows, create_snapshot, drop_if_exists, materialize, with_row_id
from helpers import bag, data_root, frame

import pytest


def test_append_fills_omitted_columns_with_null(spark):
    create_snapshot(spark, "scratch_snapshot", "ID bigint, id1 int, id2 int")
    append_rows(frame(spark, [(1, 2), (None, 3)]), "scratch_snapshot", ["id1", "id2"])
    assert bag(spark.table("scratch_snapshot")) == bag([(None, 1, 2), (None, None, 3)])
    create_snapshot(spark, "scratch_snapshot", "ID bigint, id1 int, id2 int")
    assert spark.table("scratch_snapshot").count() == 0
    drop_if_exists(spark, "scratch_snapshot")
    drop_if_exists(spark, "scratch_snapshot")


def test_materialize_replaces_on_rerun(spark):
    materialize(frame(spark, [(1, 1)]), "scratch_saved")
    assert materialize(frame(spark, [(2, 2), (3, 3)]), "scratch_saved").count() == 2


def test_row_ids_are_dense_and_follow_the_order(spark):
    rows = [(i % 7, (i * 37) % 11) for i in range(200)]
    df = spark.createDataFrame(rows, "a int, b int").repartition(5)
    numbered = with_row_id(df, ["a", "b"], name="ID").collect()
    ids = sorted(r["ID"] for r in numbered)
    assert ids == list(range(1, 201))
    by_id = sorted(numbered, key=lambda r: r["ID"])
    assert [(r["a"], r["b"]) for r in by_id] == sorted(rows)


def test_row_ids_stay_dense_with_a_hot_group_of_identical_rows(spark):
    rows = [(1, 1)] * 3000 + [(0, i) for i in range(50)] + [(2, i) for i in range(50)]
    df = spark.createDataFrame(rows, "a int, b int").repartition(6)
    numbered = with_row_id(df, ["a", "b"], name="ID").collect()
    by_id = sorted(numbered, key=lambda r: r["ID"])
    assert [r["ID"] for r in by_id] == list(range(1, len(rows) + 1))
    assert [(r["a"], r["b"]) for r in by_id] == sorted(rows)


def test_load_snapshots_laws_and_rerun(spark):
    folder = os.path.join(data_root(), "sf0.001")
    first = bag(pair_jobs.load_snapshots(spark, folder))
    second = pair_jobs.load_snapshots(spark, folder)
    assert first == bag(second)
    for side, table in (("original", "original_data"), ("replacement", "replacement_data")):
        src = spark.read.parquet(os.path.join(folder, f"{table}.parquet"))
        got = second.where(F.col("side") == side)
        assert sorted(r["id"] for r in got.collect()) == list(range(1, src.count() + 1))
        assert Counter((r["id1"], r["id2"]) for r in got.collect()) == Counter(
            (r["id1"], r["id2"]) for r in src.collect())
    assert spark.table("OriginalData").columns == ["ID", "id1", "id2"]


def test_count_tables_and_scenario_reruns(spark):
    folder = os.path.join(data_root(), "sf0.001")
    out = pair_jobs.count_snapshot_keys(spark, folder)
    assert spark.table("old").columns == ["oid1", "oid2", "oc"]
    assert spark.table("new").columns == ["nid1", "nid2", "nc"]
    src = spark.read.parquet(os.path.join(folder, "original_data.parquet"))
    assert out.where(F.col("side") == "old").agg(F.sum("cnt")).first()[0] == src.count()
    a = bag(pair_jobs.scenario_run(spark, folder))
    assert a == bag(pair_jobs.scenario_run(spark, folder))


@pytest.mark.parametrize("bad", [0, 10, -3, None, "3", 2.0, True])
def test_scenario_outside_one_to_nine_is_refused_before_work(spark, bad):
    with pytest.raises(ValueError):
        scenario_forms(bad)
    with pytest.raises(ValueError):
        run_scenario(spark, frame(spark, []), frame(spark, []), ["id1", "id2"], bad)


def test_every_scenario_runs_on_the_reference_fixture(spark):
    old = frame(spark, [(1, 1), (1, 1), (2, 1), (None, None), (1, None), (10, 10)])
    new = frame(spark, [(1, 1), (1, 1), (1, 1), (2, 1), (3, 2), (None, None), (1, None), (None, 2)])
    expected = {
        3: [(3, 2, None), (None, 2, None)],
        6: [(1, 1, 3), (3, 2, 1), (None, 2, 1)],
        9: [(1, 1, 1), (3, 2, 1), (None, 2, 1)],
    }
    for s, rows in expected.items():
        got = run_scenario(spark, old, new, ["id1", "id2"], s).collect()
        for q in range(1, len(scenario_forms(s)) + 1):
            assert bag([tuple(r)[1:] for r in got if r["query_no"] == q]) == bag(rows), (s, q)
