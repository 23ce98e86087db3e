"""Counts of loads are kept, and comparing kept loads shuffles none of them."""

from collections import Counter

from pyspark.sql import functions as F

from bagdelta.operators.overlap import load_overlaps
from bagdelta.sources.kept_counts import kept_counts
from helpers import bag

K = ["id1", "id2"]
TABLE = "kept_for_test"


def loads(spark, **rows):
    return spark.createDataFrame([(name, *k) for name, keys in rows.items() for k in keys], "load string, id1 int, id2 int")


def test_only_new_and_changed_loads_are_counted(spark):
    a, b = [(1, 1)] * 5 + [(None, 0), (2, None)], [(1, 1)] * 3 + [(None, 0)] * 2
    versions = lambda: {r[0] for r in spark.table(TABLE).select("version").distinct().collect()}
    counts, sizes = kept_counts(loads(spark, a=a, b=b, c=a), K, "load", TABLE)
    expected = Counter((*k, n, name) for name, keys in (("a", a), ("b", b), ("c", a)) for k, n in Counter(keys).items())
    assert bag(counts) == expected and sizes == {"a": 7, "b": 5, "c": 7}
    first = versions()
    assert len(first) == 2
    assert bag(load_overlaps(counts, sizes | {"none": 0}, K)) == Counter([
        ("a", "b", 4, 3, 1), ("a", "c", 7, 0, 0), ("b", "c", 4, 1, 3), ("a", "none", 0, 7, 0), ("b", "none", 0, 5, 0), ("c", "none", 0, 7, 0),
    ])
    kept_counts(loads(spark, b=b, a=a), K, "load", TABLE)
    assert versions() == first
    changed, _ = kept_counts(loads(spark, a=a, b=[*b, (9, 9)]), K, "load", TABLE)
    assert len(versions() - first) == 1
    assert bag(changed.where("load = 'b'").select(*K, "cnt")) == Counter([(1, 1, 3), (None, 0, 2), (9, 9, 1)])
    # The application's end makes the catalog forget the table, not its files.
    spark.sql(f"DROP TABLE {TABLE}")
    again, _ = kept_counts(loads(spark, a=a), K, "load", TABLE)
    assert len(versions()) == 3 and again.count() == 3


def test_comparing_kept_loads_needs_no_exchange(spark):
    counts, _ = kept_counts(loads(spark, old=[(1, 1), (2, 2)], new=[(1, 1), (1, 1)]), K, "load", TABLE)
    rows = lambda name: F.sum(F.when(F.col("load") == name, F.col("cnt")).otherwise(0))
    compared = counts.groupBy(*K).agg(rows("old").alias("oc"), rows("new").alias("nc")).where("nc > oc")
    assert "Exchange" not in compared._jdf.queryExecution().executedPlan().toString()
    assert bag(compared) == Counter([(1, 1, 1, 2)])
