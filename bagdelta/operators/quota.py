"""Pick a given number of rows of each key, spread over many tasks.

Choosing "any ``q`` rows of key ``k``" with one window over the key would
sort a hot key's rows in a single task. Instead rows of other keys are left
out first, and identical rows are first
collapsed into one row with a copy count (map-side combined, so a group of
copies that holds a large share of the data reaches the shuffle as one row
per map task). Each distinct row gets a salt bucket from a hash of the row;
copies per (key, bucket) are counted, each bucket is given its share of the
quota by a running sum over the key's buckets (at most ``buckets`` rows per
key), and distinct rows take their share by a running sum of copies only
within (key, bucket). The chosen copies are generated again in chunks spread
over tasks. Identical rows are interchangeable, so the choice is
deterministic for given data.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bagdelta.operators.bags import repeat_rows


def take_per_key(
    df: DataFrame,
    keys: Sequence[str],
    quota: DataFrame,
    quota_col: str = "quota",
    buckets: int | None = None,
) -> DataFrame:
    """``quota[quota_col]`` rows of ``df`` for each key of ``quota`` (NULL equal to NULL).

    Keys absent from ``quota`` give no rows; a quota above a key's row count
    gives all its rows. Returns rows with ``df``'s columns.
    """
    keys = list(keys)
    spark = df.sparkSession
    buckets = buckets or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    cols = df.columns
    wanted = quota.select(*[F.col(k).alias(f"__w_{k}") for k in keys])
    df = df.join(wanted, reduce(and_, [df[k].eqNullSafe(wanted[f"__w_{k}"]) for k in keys]), "left_semi")
    copies = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    salted = copies.withColumn("__b", F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)))
    sizes = salted.groupBy(*keys, "__b").agg(F.sum("__copies").alias("__n"))
    q = quota.select(*[F.col(k).alias(f"__q_{k}") for k in keys], F.col(quota_col).alias("__quota"))
    on = None
    for k in keys:
        c = sizes[k].eqNullSafe(q[f"__q_{k}"])
        on = c if on is None else on & c
    before = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    share = F.least(
        F.col("__n"),
        F.greatest(F.col("__quota") - F.coalesce(F.sum("__n").over(before), F.lit(0)), F.lit(0)),
    )
    plan = (
        sizes.join(q, on, "inner")
        .select(*[F.col(k).alias(f"__p_{k}") for k in keys], F.col("__b").alias("__pb"), share.alias("__take"))
        .where(F.col("__take") > 0)
    )
    on_rows = salted["__b"] == plan["__pb"]
    for k in keys:
        on_rows = on_rows & salted[k].eqNullSafe(plan[f"__p_{k}"])
    earlier = (
        Window.partitionBy(*keys, "__b")
        .orderBy(*[F.asc_nulls_first(c) for c in cols])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    taken = F.least(
        F.col("__copies"),
        F.greatest(F.col("__take") - F.coalesce(F.sum("__copies").over(earlier), F.lit(0)), F.lit(0)),
    )
    chosen = (
        salted.join(plan, on_rows, "inner")
        .select(*cols, "__b", "__copies", "__take")
        .withColumn("__k", taken)
        .select(*cols, "__k")
    )
    return repeat_rows(chosen, "__k", partitions=buckets)
