"""Reports over the per-key tally: status, profile, summary, top keys, policies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bagdelta.functions.keys import any_null, blanks_for, is_blank
from bagdelta.operators.tally import VariantTally, tally


def key_status(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every key of either side with ``oc``, ``nc`` and its change ``status``.

    ``new`` (absent from old), ``lost`` (absent from new), ``grew``, ``fell``
    or ``same``.
    """
    oc, nc = F.col("oc"), F.col("nc")
    status = (
        F.when(oc == 0, "new")
        .when(nc == 0, "lost")
        .when(nc > oc, "grew")
        .when(nc < oc, "fell")
        .otherwise("same")
    )
    return tally(old, new, keys).select(*keys, oc, nc, status.alias("status"))


def profile(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    blanks: Mapping[str, object] | None = None,
) -> DataFrame:
    """One row describing a pair of snapshots and which data regime applies.

    ``rows_lost`` sums ``max(0, oc - nc)`` over keys. A row is a NULL row if
    a key column is NULL and a blank row if one is NULL or blank. The regime
    is ``drift`` when rows were lost, else ``nullable`` when either side has a
    NULL row, else ``clean``.
    """
    keys = list(keys)
    bl = blanks_for(old, keys, blanks)
    cols = [F.col(k) for k in keys]
    has_blank = F.lit(False)
    for k in keys:
        has_blank = has_blank | is_blank(F.col(k), bl[k])
    per_key = tally(old, new, keys).select(
        "oc", "nc", any_null(cols).alias("__null"), has_blank.alias("__blank")
    )
    oc, nc = F.col("oc"), F.col("nc")

    def total(expr):
        return F.coalesce(F.sum(expr), F.lit(0)).cast("long")

    row = per_key.agg(
        total(oc).alias("old_rows"),
        total(nc).alias("new_rows"),
        total(F.greatest(oc - nc, F.lit(0))).alias("rows_lost"),
        total(F.when(F.col("__null"), oc)).alias("old_null_rows"),
        total(F.when(F.col("__null"), nc)).alias("new_null_rows"),
        total(F.when(F.col("__blank"), oc)).alias("old_blank_rows"),
        total(F.when(F.col("__blank"), nc)).alias("new_blank_rows"),
    )
    regime = (
        F.when(F.col("rows_lost") > 0, "drift")
        .when((F.col("old_null_rows") + F.col("new_null_rows")) > 0, "nullable")
        .otherwise("clean")
    )
    return row.withColumn("regime", regime)


def diff_summary(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row of key and row counts for the comparison of two snapshots."""
    oc, nc = F.col("oc"), F.col("nc")

    def count_if(cond):
        return F.count_if(cond).cast("long")

    def total(expr):
        return F.coalesce(F.sum(expr), F.lit(0)).cast("long")

    return tally(old, new, keys).agg(
        count_if((oc == 0) & (nc > 0)).alias("new_keys"),
        count_if((nc > 0) & (nc != oc)).alias("changed_keys"),
        count_if(nc > oc).alias("surplus_keys"),
        total(F.when(nc > oc, nc - oc)).alias("surplus_rows"),
        count_if((oc > 0) & (nc == 0)).alias("lost_keys"),
        total(F.greatest(oc - nc, F.lit(0))).alias("lost_rows"),
    )


def top_surplus(old: DataFrame, new: DataFrame, keys: Sequence[str], n: int = 20) -> DataFrame:
    """The ``n`` keys with the most extra rows: ``rank, keys..., nc``.

    Ties are broken by the keys ascending, NULL first. Spark keeps the best
    ``n`` per partition and merges them, so nothing is sorted globally.
    """
    keys = list(keys)
    order = [F.desc("nc")] + [F.asc_nulls_first(k) for k in keys]
    best = (
        tally(old, new, keys)
        .where(F.col("nc") > F.col("oc"))
        .select(*keys, (F.col("nc") - F.col("oc")).alias("nc"))
        .orderBy(*order)
        .limit(n)
    )
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *keys, "nc")


def policy_matrix(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    blanks: Mapping[str, object] | None = None,
) -> DataFrame:
    """Per key of ``new`` reported as new by any policy, which policies report it.

    ``strict`` is the plain-join answer (a key holding a NULL never matches),
    ``safe`` matches NULL with NULL, ``sentinel`` also matches NULL with the
    blank. Each implies the one before it.
    """
    vt = VariantTally(old, new, keys, blanks=blanks)
    oc, nc = F.col("oc"), F.col("nc")
    strict = (nc > 0) & ~((F.col("__pattern") == 0) & (oc > 0))
    return (
        vt.raw()
        .select(
            *vt.keys,
            strict.alias("strict"),
            ((nc > 0) & (oc == 0)).alias("safe"),
            ((nc > 0) & (F.col("__grp_old") == 0)).alias("sentinel"),
        )
        .where(F.col("strict"))
    )
