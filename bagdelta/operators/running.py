"""Running sums within groups of any size.

A plain window sorts each group in one task, so a key that holds a third of all rows would keep one
task busy while the others wait. Here a group is cut into ordered buckets. The
buckets' totals give the sum before each bucket, and rows are then summed within their bucket only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sums(
    df: DataFrame, group: Sequence[str], bucket: Column, order: Sequence[str | Column], sums: dict[str, str]
) -> DataFrame:
    """``df`` with the sums of some columns over the earlier rows of each group.

    ``sums`` maps a new column to the column that it sums. Rows follow one another by
    ``bucket``, then ``order``; NULL groups with NULL. ``df`` is read twice, so save it first if it is costly. The
    sum before a bucket enters the bucket as a row of its own, so no join is needed.
    """
    df = df.withColumn("__bucket", bucket)
    totals = df.groupBy(*group, "__bucket").agg(*[F.sum(c).alias(name) for name, c in sums.items()])
    earlier = Window.partitionBy(*group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*group, "__bucket", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(n) for n in sums])
    rows = df.select("*", *[F.col(c).alias(n) for n, c in sums.items()], F.lit(True).alias("__row"))
    both = rows.unionByName(before.withColumn("__row", F.lit(False)), allowMissingColumns=True)
    inside = Window.partitionBy(*group, "__bucket").orderBy("__row", *order).rowsBetween(Window.unboundedPreceding, -1)
    return both.select(*df.columns, "__row", *[F.sum(n).over(inside).alias(n) for n in sums]).where("__row").drop("__row", "__bucket")
