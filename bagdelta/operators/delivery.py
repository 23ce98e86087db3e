"""Rows that a feed delivered more than once, and row numbers that arrived with different contents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bagdelta.operators.tally import tally


def surplus_errors(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys..., raw_nc, true_nc`` where rows delivered again misstate a key's surplus.

    Rows equal in every column are one row. Whole rows are counted first, copies already folded where they are
    read, and each key then sums both counts of its rows.
    """
    keys = list(keys)
    once = lambda c: F.count_if(F.col(c) > 0).cast("long").alias(f"__{c}")
    per_key = tally(old, new, old.columns).groupBy(*keys).agg(F.sum("oc").alias("oc"), F.sum("nc").alias("nc"), once("oc"), once("nc"))
    surplus = lambda o, n: F.greatest(F.col(n) - F.col(o), F.lit(0).cast("long"))
    return per_key.select(*keys, surplus("oc", "nc").alias("raw_nc"), surplus("__oc", "__nc").alias("true_nc")).where("raw_nc <> true_nc")


def clean_deliveries(sides: Mapping[str, DataFrame], number: str = "feed_row") -> DataFrame:
    """Every different row of each table once: ``side``, its columns, ``accepted``.

    Rows that share ``number`` but differ are in conflict, and none of them is accepted.
    """
    tagged = [df.select(F.lit(side).alias("side"), "*") for side, df in sides.items()]
    rows = reduce(DataFrame.unionByName, tagged).distinct()
    return rows.withColumn("accepted", F.count(F.lit(1)).over(Window.partitionBy("side", number)) == 1)
