"""Per-column ``NOT IN`` with SQL's three-valued rules, planned for scale.

``x NOT IN (SELECT c FROM old)`` is true for every ``x`` (NULL included) when
``old`` has no rows; otherwise it is not true when ``x`` is NULL or ``c``
holds any NULL, and true when ``x`` is absent from ``c``.

Spark plans ``NOT IN`` as a null-aware anti join that broadcasts the
subquery side whatever its size, or, under ``OR``, as a broadcast
nested-loop join. Here each tested column instead gets its distinct old
values (one aggregation), a left join against them (sort-merge, or broadcast
when adaptive execution finds that side small) and two per-table scalars: the
old row count and whether the column holds a NULL. The scalars are scalar
subqueries, evaluated once and inlined as literals. All of them read the tally,
so callers pass one that is saved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _stats(counted_old: DataFrame, cols: Sequence[str]) -> tuple[Column, list[Column]]:
    fields = [(F.count(F.lit(1)) == 0).alias("empty")]
    fields += [F.coalesce(F.max(F.col(c).isNull()), F.lit(False)).alias(f"null{i}") for i, c in enumerate(cols)]
    # One scalar subquery, evaluated once, carries every statistic.
    stats = counted_old.agg(F.struct(*fields).alias("s")).scalar()
    return stats["empty"], [stats[f"null{i}"] for i in range(len(cols))]


def _mark_seen(cand: DataFrame, counted_old: DataFrame, col: str, i: int) -> DataFrame:
    seen = (
        counted_old.where(F.col(col).isNotNull())
        .select(F.col(col).alias(f"__v{i}"))
        .distinct()
        .withColumn(f"__hit{i}", F.lit(True))
    )
    return cand.join(seen, cand[col] == seen[f"__v{i}"], "left").drop(f"__v{i}")


def not_in_rows(meaning: str, raw: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of the ``NOT IN`` spelling, from a per-key tally ``keys..., oc, nc``.

    New keys: every key column must pass its test (AND). Changed counts: any
    key column, or the new count against old's counts, may pass (OR).
    """
    keys = list(keys)
    counted_old = raw.where(F.col("oc") > 0).select(*keys, F.col("oc"))
    cand = raw.where(F.col("nc") > 0).select(*keys, "nc")
    tested = keys + (["oc"] if meaning == "changed_counts" else [])
    probe = keys + (["nc"] if meaning == "changed_counts" else [])
    empty, has_null = _stats(counted_old, tested)

    if meaning == "new_keys":
        for i, k in enumerate(keys):
            seen = counted_old.where(F.col(k).isNotNull()).select(F.col(k).alias(f"__v{i}")).distinct()
            cand = cand.join(seen, cand[k] == seen[f"__v{i}"], "left_anti").where(
                empty | (F.col(k).isNotNull() & ~has_null[i])
            )
        return cand.select(*keys)

    cond = None
    for i, (p, t) in enumerate(zip(probe, tested, strict=True)):
        if t == "oc":
            # The counts are compared against old's counts (never NULL). Keys with k different counts
            # hold at least k * k / 2 rows, so a trillion rows have under two million counts to broadcast.
            seen_counts = counted_old.select(F.col("oc").alias(f"__v{i}")).distinct().withColumn(
                f"__hit{i}", F.lit(True)
            )
            cand = cand.join(F.broadcast(seen_counts), cand["nc"] == seen_counts[f"__v{i}"], "left").drop(f"__v{i}")
        else:
            cand = _mark_seen(cand, counted_old, t, i)
        test = empty | (F.col(p).isNotNull() & ~has_null[i] & F.col(f"__hit{i}").isNull())
        cond = test if cond is None else cond | test
    return cand.where(cond).select(*keys, "nc")
