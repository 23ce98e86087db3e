"""The inserts, updates and deletes between two loads, and bringing another copy up to date with them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bagdelta.operators.bags import repeat_rows
from bagdelta.operators.running import running_sums
from bagdelta.operators.tally import tally
from bagdelta.sources.catalog import stage


def record_changes(old: DataFrame, new: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """``op, keys..., old_<value>..., new_<value>...``: one row per change from ``old`` to ``new``.

    Equal records of both loads cancel out one to one. What is left of a key is numbered on each side,
    and rows with the same number are an ``update``; the rest are ``delete`` or ``insert``. The
    numbers are running sums over the copies of each record, so the rows of a hot key are numbered and paired in many tasks.
    """
    keys, values = list(keys), list(values)
    record = [*keys, *values]
    left = tally(old, new, record).where("oc <> nc").select(
        *record, (F.col("oc") > F.col("nc")).alias("__old"), F.abs(F.col("oc") - F.col("nc")).alias("__copies")
    )
    left = stage(left, "changed_records")
    buckets = int(old.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = running_sums(
        left, [*keys, "__old"], F.pmod(F.xxhash64(*record), F.lit(buckets)), [F.asc_nulls_first(c) for c in values],
        {"__first": "__copies"},
    )
    rows = repeat_rows(numbered, "__copies", number="__copy")
    number = (F.col("__first") + F.col("__copy")).alias("__number")
    record_of = F.struct(*values)
    pairs = rows.groupBy(*keys, number).agg(
        F.max(F.when(F.col("__old"), record_of)).alias("__was"), F.max(F.when(~F.col("__old"), record_of)).alias("__is")
    )
    op = F.when(F.col("__was").isNull(), "insert").when(F.col("__is").isNull(), "delete").otherwise("update")
    return pairs.select(
        op.alias("op"), *keys, *[F.col(f"__was.{v}").alias(f"old_{v}") for v in values],
        *[F.col(f"__is.{v}").alias(f"new_{v}") for v in values],
    )


def apply_changes(records: DataFrame, changes: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """``records`` (``keys..., values...``) after ``changes``: old records taken out, new ones added.

    A change whose old record ``records`` lacks takes nothing out.
    """
    record = [*keys, *values]
    gone = changes.where("op <> 'insert'").select(*keys, *[F.col(f"old_{v}").alias(v) for v in values])
    come = changes.where("op <> 'delete'").select(*keys, *[F.col(f"new_{v}").alias(v) for v in values])
    held = records.select(*record)
    left = tally(gone, held, record).where("nc > oc").select(*record, (F.col("nc") - F.col("oc")).alias("__copies"))
    return repeat_rows(left, "__copies").unionByName(come)
