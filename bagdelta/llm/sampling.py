"""Bounded samples of labelled rows, to fit a model on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_per_label(rows: DataFrame, label: str, key: str, size: int) -> DataFrame:
    """About ``size`` rows of each label, or all where there are fewer.

    Rows are chosen by a hash of ``key``, so the choice depends neither on the
    file layout nor on the number of partitions. Rows with a NULL label are left out.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0)
    share: Column = F.lit(0)
    for value, count in counts.items():
        share = F.when(F.col(label) == value, F.lit(min(1.0, size / count))).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(F.col(key), F.lit(17)), F.lit(1_000_000)) < share * 1_000_000)
