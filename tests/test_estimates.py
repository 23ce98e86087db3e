"""Estimates stay within their stated error of the exact answers."""

import os

import pytest
from pyspark.sql import functions as F

from bagdelta.operators import estimate
from bagdelta.operators.compare import changed_counts, new_keys, surplus_counts
from bagdelta.sources.tables import read_pair
from helpers import data_root

K = ["id1", "id2"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def pair(spark, request):
    return read_pair(spark, os.path.join(data_root(), request.param), "data")


def test_distinct_keys_within_two_percent(pair):
    old, new = pair
    got = {r["side"]: r["est_keys"] for r in estimate.distinct_keys({"original": old, "replacement": new}, K).collect()}
    for side, df in (("original", old), ("replacement", new)):
        exact = df.select(*K).distinct().count()
        assert abs(got[side] - exact) <= 0.02 * exact


def test_new_and_changed_key_counts_within_bounds(pair):
    old, new = pair
    keys_new = new.select(*K).distinct().count()
    exact_new = new_keys(old, new, K).count()
    exact_changed = changed_counts(old, new, K).count()
    est_new = estimate.new_key_count(old, new, K).first()[0]
    est_changed = estimate.changed_key_count(old, new, K).first()[0]
    assert abs(est_new - exact_new) <= max(0.05 * exact_new, 0.005 * keys_new)
    assert abs(est_changed - exact_changed) <= max(0.05 * exact_changed, 0.005 * keys_new)


def test_new_key_estimate_beyond_the_sketch_size(spark):
    # Made-up pair with more keys than the sketches have entries.
    old = spark.range(0, 500_000).select(F.col("id").cast("int").alias("id1"), F.lit(1).alias("id2"))
    new = spark.range(0, 600_000).select(F.col("id").cast("int").alias("id1"), F.lit(1).alias("id2"))
    est = estimate.new_key_count(old, new, K).first()[0]
    assert abs(est - 100_000) <= 0.005 * 600_000


def test_heavy_keys_report_every_key_above_one_percent(pair):
    _, new = pair
    total = new.count()
    shares = {(r["id1"], r["id2"]): r["count"] / total for r in new.groupBy(*K).count().collect()}
    got = {(r["id1"], r["id2"]): r["est_share"] for r in estimate.heavy_keys(new, K).collect()}
    for k, s in shares.items():
        if s >= 0.01:
            assert k in got and abs(got[k] - s) <= 0.1 * s
    assert all(shares[k] >= 0.005 for k in got)


def test_surplus_quantiles_rank_error(pair):
    old, new = pair
    values = sorted(r["nc"] for r in surplus_counts(old, new, K).collect())
    n = len(values)
    got = {r["q"]: r["value"] for r in estimate.surplus_quantiles(old, new, K).collect()}
    assert got[1.0] == values[-1]
    for q in (0.5, 0.9, 0.99):
        lo = sum(v < got[q] for v in values)
        hi = sum(v <= got[q] for v in values)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_no_quantile_row_when_nothing_grew(spark):
    df = spark.createDataFrame([(1, 1)], "id1 int, id2 int")
    assert estimate.surplus_quantiles(df, df, K).count() == 0
