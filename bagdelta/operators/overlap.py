"""How many rows per key any two of many loads share."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def load_overlaps(counts: DataFrame, sizes: Mapping[str, int], keys: Sequence[str], load: str = "load") -> DataFrame:
    """``load_a, load_b, shared_rows, only_a_rows, only_b_rows`` for every two loads in ``sizes``.

    ``counts`` holds ``keys..., cnt, load`` and ``sizes`` each load's number of rows. A key has one count per load
    that holds it, and only what two loads share is summed; the rest follows from their sizes.
    """
    per_key = counts.groupBy(*keys).agg(F.collect_list(F.struct(load, "cnt")).alias("l"))
    shared = F.transform("l", lambda a: F.transform(
        F.filter("l", lambda b: b[load] > a[load]),
        lambda b: F.struct(a[load].alias("load_a"), b[load].alias("load_b"), F.least(a["cnt"], b["cnt"]).alias("shared")),
    ))
    sums = per_key.select(F.inline(F.flatten(shared))).groupBy("load_a", "load_b").agg(F.sum("shared").alias("shared"))
    pairs = [(a, b, sizes[a], sizes[b]) for a, b in combinations(sorted(sizes), 2)]
    every = counts.sparkSession.createDataFrame(pairs, "load_a string, load_b string, a long, b long")
    both = F.coalesce("shared", F.lit(0))
    return every.join(sums, ["load_a", "load_b"], "left").select(
        "load_a", "load_b", both.alias("shared_rows"), (F.col("a") - both).alias("only_a_rows"), (F.col("b") - both).alias("only_b_rows")
    )
