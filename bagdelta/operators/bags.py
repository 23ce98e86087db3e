"""Bag operations: extra records, reconciliation, and primary-key checks.

A snapshot is a bag: repeated rows are data. These operators answer
record-level questions on top of :func:`~bagdelta.operators.tally.tally`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bagdelta.functions.keys import any_null, check_keys
from bagdelta.operators.tally import tally

# Extra rows of one key generated by one task at most.
SURPLUS_CHUNK = 100_000


def repeat_rows(
    df: DataFrame,
    times: str,
    chunk: int = SURPLUS_CHUNK,
    partitions: int | None = None,
    number: str | None = None,
) -> DataFrame:
    """Each row of ``df`` repeated ``df[times]`` times, without the ``times`` column.

    A row with a large count is first cut into chunks of at most ``chunk``
    copies, and the chunks are hash-spread over ``partitions`` tasks before
    the copies are generated, so no task writes a hot row's copies alone.
    ``number`` names a column for each copy's number, from 0.
    """
    spark = df.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [c for c in df.columns if c != times]
    n = F.col(times).cast("long")
    last_chunk = F.floor((n - 1) / F.lit(chunk)).cast("long")
    chunks = df.where(n > 0).select(
        *cols, n.alias("__s"), F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)).alias("__c")
    )
    spread = chunks.repartition(partitions, *cols, "__c")
    size = F.least(F.lit(chunk).cast("long"), F.col("__s") - F.col("__c") * F.lit(chunk))
    copies = spread.select(*cols, "__c", F.explode(F.sequence(F.lit(1).cast("long"), size)).alias("__i"))
    return copies.select(*cols, *([(F.col("__c") * chunk + F.col("__i") - 1).alias(number)] if number else []))


def surplus_rows(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    chunk: int = SURPLUS_CHUNK,
    partitions: int | None = None,
) -> DataFrame:
    """One row per additional record of ``new``: each key ``max(0, nc - oc)`` times.

    Same bag as ``new.select(keys).exceptAll(old.select(keys))``, but a key
    with a large surplus is generated in chunks spread over many tasks (see
    :func:`repeat_rows`).
    """
    keys = list(keys)
    extra = tally(old, new, keys).where(F.col("nc") > F.col("oc")).select(
        *keys, (F.col("nc") - F.col("oc")).alias("__s")
    )
    return repeat_rows(extra, "__s", chunk=chunk, partitions=partitions)


def compare_bags(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct value tuples whose number of copies differs between two bags.

    Returns ``columns..., oc, nc`` (copies in ``left`` and ``right``); empty
    means the bags are equal. NULL equals NULL and text compares exactly.
    """
    t = tally(left, right, columns)
    return t.where(F.col("oc") != F.col("nc"))


def key_violations(sides: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Keys that would break a primary key: a NULL column or more than one row.

    ``sides`` maps a label to a table. Returns ``side, keys..., cnt``.
    """
    keys = list(keys)
    tagged = [
        df.select(F.lit(label).alias("side"), *[F.col(k) for k in check_keys(df, keys)])
        for label, df in sides.items()
    ]
    counted = reduce(DataFrame.unionByName, tagged).groupBy("side", *keys).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return counted.where((F.col("cnt") > 1) | any_null([F.col(k) for k in keys]))


def value_repeats(tables: Mapping[str, DataFrame], column: str) -> DataFrame:
    """Values of ``column`` held by more than one row, per table: ``source, column, cnt``."""
    tagged = [df.select(F.lit(name).alias("source"), F.col(column)) for name, df in tables.items()]
    counted = reduce(DataFrame.unionByName, tagged).groupBy("source", column).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return counted.where(F.col("cnt") > 1)
