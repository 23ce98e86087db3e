"""Estimates for tables too large to compare exactly on every run.

``distinct_keys``
    A DataSketches HLL sketch per side (``hll_sketch_agg``): one pass,
    merged from per-partition sketches, no shuffle of keys. Its buffer is one
    binary value, so high precision stays cheap to plan and run.
``new_key_count``
    A theta sketch per side, of one size for every table, and their difference.
    With ``2**18`` entries the error stays near 0.2% of the replacement's keys.
``changed_key_count``
    Counted over the full tally: a sketch holds keys, not their counts.
``heavy_keys``
    Misra-Gries frequent items (``freqItems``) give at most ``1 / floor``
    candidates; their rows are then counted exactly through a broadcast of
    that bounded candidate list.
``surplus_quantiles``
    Greenwald-Khanna quantiles (``percentile_approx``) of per-key surplus.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bagdelta.functions.keys import key_hash
from bagdelta.operators.tally import tally

# log2 of the HLL sketch's register count; 16 gives about 0.4% standard error.
HLL_LG_K = 16
# log2 of the theta sketch's entries.
THETA_LG_K = 18


def _hll_estimate(df: DataFrame, keys: Sequence[str], lg_k: int) -> Column:
    sketch = F.hll_sketch_agg(key_hash([F.col(k) for k in keys]), lg_k)
    return F.hll_sketch_estimate(sketch).cast("double")


def distinct_keys(sides: Mapping[str, DataFrame], keys: Sequence[str], lg_k: int = HLL_LG_K) -> DataFrame:
    """``side, est_keys``: estimated distinct keys per side (NULL apart from blank)."""
    parts = [
        df.agg(_hll_estimate(df, keys, lg_k).alias("est_keys")).select(F.lit(label).alias("side"), "est_keys")
        for label, df in sides.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def new_key_count(old: DataFrame, new: DataFrame, keys: Sequence[str], lg_k: int = THETA_LG_K) -> DataFrame:
    """``est_new_keys``: estimated keys of ``new`` with no row in ``old``."""
    sketch = lambda df, name: df.agg(F.theta_sketch_agg(key_hash([F.col(k) for k in keys]), lg_k).alias(name))
    both = sketch(new, "n").select("n", sketch(old, "o").scalar().alias("o"))
    return both.select(F.theta_sketch_estimate(F.theta_difference("n", "o")).cast("double").alias("est_new_keys"))


def changed_key_count(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``est_changed_keys``: keys of ``new`` whose row count differs from ``old``."""
    changed = F.count_if((F.col("nc") > 0) & (F.col("nc") != F.col("oc")))
    return tally(old, new, keys).agg(changed.cast("double").alias("est_changed_keys"))


def heavy_keys(df: DataFrame, keys: Sequence[str], share: float = 0.01, floor: float = 0.005) -> DataFrame:
    """Keys holding at least ``share`` of the rows: ``keys..., est_share``.

    Candidates come from a frequent-items summary with support ``floor``, so
    every key above ``floor`` is a candidate and there are at most
    ``1 / floor`` of them; their shares are then counted exactly.
    """
    keys = list(keys)
    summary = df.select(F.struct(*keys).alias("__k")).stat.freqItems(["__k"], floor)
    candidates = summary.select(F.explode("__k_freqItems").alias("__k")).select(
        *[F.col("__k")[k].alias(f"__c_{k}") for k in keys]
    )
    on = None
    for k in keys:
        c = df[k].eqNullSafe(candidates[f"__c_{k}"])
        on = c if on is None else on & c
    total = df.agg(F.count(F.lit(1)).alias("n")).select(F.col("n").cast("double")).scalar()
    counted = (
        df.join(F.broadcast(candidates), on, "left_semi")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("__rows"))
    )
    return counted.select(*keys, (F.col("__rows") / total).alias("est_share")).where(
        F.col("est_share") >= share
    )


def surplus_quantiles(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    qs: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """``q, value`` for each ``q`` in ``qs`` and 1.0 (the exact maximum).

    A value's rank lies within ``n / accuracy`` of ``q * n`` among the ``n``
    keys that grew. No row when no key grew.
    """
    surplus = (
        tally(old, new, keys)
        .where(F.col("nc") > F.col("oc"))
        .select((F.col("nc") - F.col("oc")).alias("s"))
    )
    agg = surplus.agg(
        F.percentile_approx("s", list(qs), accuracy).alias("vals"),
        F.max("s").alias("top"),
        F.count(F.lit(1)).alias("n"),
    )
    pairs = F.arrays_zip(
        F.array(*[F.lit(float(q)) for q in qs], F.lit(1.0)).alias("q"),
        F.concat(F.col("vals"), F.array(F.col("top"))).alias("value"),
    )
    return (
        agg.where(F.col("n") > 0)
        .select(F.inline(pairs))
        .select(F.col("q").cast("double"), F.col("value").cast("long"))
    )
