"""Add what is known about each key to all rows of the key, however many there are."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bagdelta.sources.catalog import stage

# A key with this share of the rows or more is hot. There are at most so many as one divided by it.
HOT_SHARE = 0.001


def add_key_facts(rows: DataFrame, facts: DataFrame, keys: Sequence[str], size: str, share: float = HOT_SHARE) -> DataFrame:
    """``rows`` with the other columns of ``facts``, which has one row per key; NULL equals NULL.

    ``facts[size]`` is the key's number of rows, or more. Facts of hot keys are broadcast, which is
    a small table whatever the data. Only the other rows are shuffled, so no task gets a hot key's rows.
    Rows whose key ``facts`` lacks get NULLs.
    """
    facts = stage(facts, "key_facts")
    least = F.greatest(facts.agg(F.sum(size).alias("n")).select("n").scalar() * share, F.lit(1))
    added = [c for c in facts.columns if c not in keys and c != size]
    named = facts.select(*[F.col(k).alias(f"__f_{k}") for k in keys], *added, (F.col(size) >= least).alias("__hot"))
    hot, cold = F.broadcast(named.where("__hot")), named.where("NOT __hot")

    def on(other: DataFrame):
        return reduce(and_, [rows[k].eqNullSafe(other[f"__f_{k}"]) for k in keys])

    columns = [*rows.columns, *added]
    spread = rows.join(hot, on(hot), "inner").select(*columns)
    return spread.unionByName(rows.join(hot, on(hot), "left_anti").join(cold, on(cold), "left").select(*columns))
