"""Counting keys on both sides of a comparison in one shuffle.

Every comparison of two snapshots starts from the same table: for each key,
how many rows it has in the original (``oc``) and in the replacement (``nc``).
Instead of counting each side and joining the two counted tables (two to four
shuffles), both sides are tagged, unioned and grouped once. Spark's partial
aggregation folds the rows of a hot key on the map side, so a key holding a
third of the data costs one pre-aggregated row per map task in the shuffle.

:class:`VariantTally` goes one step further. It groups on the keys with NULL
read as the column's blank, and keeps a separate count per *NULL pattern*
(which key columns were NULL). From that one shuffle it can answer the
``safe`` policy (each pattern is its own key), the ``strict`` policy (a key
with any NULL never matches) and the ``sentinel`` policy (all patterns of one
merged key match each other).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bagdelta.functions.keys import blanks_for, check_keys, merged, null_pattern

RESERVED = ("oc", "nc")


def _check_names(keys: Sequence[str]) -> None:
    for k in keys:
        if k in RESERVED or k.startswith("__"):
            raise ValueError(f"key column {k!r} clashes with a result column name")


def _weight(df: DataFrame, count_col: str | None) -> Column:
    if count_col is None:
        return F.lit(1).cast("long")
    if count_col not in df.columns:
        raise ValueError(f"count column {count_col!r} is not in {df.columns}")
    return F.col(count_col).cast("long")


def key_counts(df: DataFrame, keys: Sequence[str], name: str = "cnt") -> DataFrame:
    """Rows per key, NULL grouped with NULL and apart from 0: ``keys..., name``."""
    keys = check_keys(df, keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def tally(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    *,
    old_count: str | None = None,
    new_count: str | None = None,
) -> DataFrame:
    """One row per key present on either side: ``keys..., oc, nc``.

    Keys group NULL with NULL and apart from blanks. ``old_count`` and
    ``new_count`` name a count column when a side is already counted; rows
    are counted otherwise. One hash exchange on the keys, no join.
    """
    keys = check_keys(old, keys)
    check_keys(new, keys)
    _check_names(keys)
    zero = F.lit(0).cast("long")
    o = old.select(*keys, _weight(old, old_count).alias("__o"), zero.alias("__n"))
    n = new.select(*keys, zero.alias("__o"), _weight(new, new_count).alias("__n"))
    return (
        o.unionByName(n)
        .groupBy(*keys)
        .agg(F.sum("__o").alias("oc"), F.sum("__n").alias("nc"))
    )


class VariantTally:
    """Counts per merged key and NULL pattern, from one shuffle of both sides.

    A *merged key* reads NULL as the column's blank (0 or ``''``). Rows whose
    merged keys are equal can still differ in which columns were NULL; that
    is the row's *pattern*, a bit mask with bit ``i`` set when key column
    ``i`` is NULL. A merged key with ``b`` blank columns has at most ``2**b``
    patterns, so every group is bounded by ``2**len(keys)`` however many rows
    it holds.

    ``wide`` holds one row per merged key: ``__m{i}`` (merged key columns),
    ``__o{v}`` and ``__n{v}`` (old and new rows with pattern ``v``).
    """

    def __init__(
        self,
        old: DataFrame,
        new: DataFrame,
        keys: Sequence[str],
        *,
        blanks: Mapping[str, object] | None = None,
        old_count: str | None = None,
        new_count: str | None = None,
    ) -> None:
        keys = check_keys(old, keys)
        check_keys(new, keys)
        _check_names(keys)
        self.keys = keys
        self.types: dict[str, T.DataType] = {f.name: f.dataType for f in old.schema.fields}
        self.blanks = blanks_for(old, keys, blanks)
        self.patterns = 1 << len(keys)
        self.all_null = self.patterns - 1

        def side(df: DataFrame, is_old: bool, count_col: str | None) -> DataFrame:
            cols = [F.col(k) for k in keys]
            return df.select(
                *[merged(F.col(k), self.blanks[k]).cast(self.types[k]).alias(f"__m{i}")
                  for i, k in enumerate(keys)],
                null_pattern(cols).alias("__p"),
                F.lit(is_old).alias("__old"),
                _weight(df, count_col).alias("__w"),
            )

        both = side(old, True, old_count).unionByName(side(new, False, new_count))
        aggs = []
        for v in range(self.patterns):
            hit = F.col("__p") == v
            aggs.append(F.sum(F.when(F.col("__old") & hit, F.col("__w")).otherwise(0)).alias(f"__o{v}"))
            aggs.append(F.sum(F.when(~F.col("__old") & hit, F.col("__w")).otherwise(0)).alias(f"__n{v}"))
        self.merged_cols = [f"__m{i}" for i in range(len(keys))]
        self.wide = both.groupBy(*self.merged_cols).agg(*aggs)
        self._raw: DataFrame | None = None
        self._merged: DataFrame | None = None
        self._staged = False

    def staged(self) -> VariantTally:
        """Write the per-key form once under the shared folder and read it from there.

        Worth it when many comparisons are derived from one tally in one job:
        each then scans the saved tally instead of carrying its plan.
        """
        from bagdelta.sources.catalog import stage

        self._raw = stage(self.raw(), "variant_tally")
        self._staged = True
        return self

    def _variants(self) -> Column:
        return F.array(*[
            F.struct(
                F.lit(v).alias("pattern"),
                F.col(f"__o{v}").alias("oc"),
                F.col(f"__n{v}").alias("nc"),
            )
            for v in range(self.patterns)
        ])

    def all_blank(self) -> Column:
        """True when every merged key column equals its blank."""
        out = F.lit(True)
        for i, k in enumerate(self.keys):
            out = out & (F.col(f"__m{i}") == self.blanks[k])
        return out

    def raw(self) -> DataFrame:
        """One row per key as stored (NULL apart from blank) present on either side.

        Columns: the keys, ``oc``, ``nc``, and for the sentinel forms
        ``__pattern`` (this key's NULL mask), ``__olds`` (the old patterns of
        its merged key, as ``array<struct<pattern, oc, nc>>`` with ``oc > 0``),
        ``__grp_old`` (old rows of its merged key), ``__blank`` (merged key
        blank in every column) and the merged key columns ``__m{i}``.
        """
        if self._raw is not None:
            return self._raw
        olds = F.filter(self._variants(), lambda x: x["oc"] > 0)
        grp_old = sum((F.col(f"__o{v}") for v in range(self.patterns)), F.lit(0).cast("long"))
        exploded = self.wide.select(
            *self.merged_cols,
            olds.alias("__olds"),
            grp_old.alias("__grp_old"),
            self.all_blank().alias("__blank"),
            F.inline(self._variants()),
        ).where((F.col("oc") > 0) | (F.col("nc") > 0))
        key_cols = [
            F.when((F.col("pattern").bitwiseAND(F.lit(1 << i))) != 0, F.lit(None).cast(self.types[k]))
            .otherwise(F.col(f"__m{i}"))
            .alias(k)
            for i, k in enumerate(self.keys)
        ]
        self._raw = exploded.select(
            *key_cols,
            F.col("oc"),
            F.col("nc"),
            F.col("pattern").alias("__pattern"),
            "__olds",
            "__grp_old",
            "__blank",
            *self.merged_cols,
        )
        return self._raw

    def merged(self) -> DataFrame:
        """One row per merged key: the keys as shown, ``oc`` and ``nc``.

        A column shows the value when it is not blank; when blank it shows the
        blank if any row of the merged key (either side) stores the blank
        there, else NULL.
        """
        if self._merged is not None:
            return self._merged
        if self._staged:
            # Regroup the saved per-key rows (at most 2**len(keys) per merged key);
            # max() shows the blank when some key stores it and NULL otherwise.
            self._merged = self._raw.groupBy(*self.merged_cols).agg(
                *[F.max(k).alias(k) for k in self.keys], F.sum("oc").alias("oc"), F.sum("nc").alias("nc")
            ).select(*self.keys, "oc", "nc")
            return self._merged
        shown = []
        for i, k in enumerate(self.keys):
            stored = sum(
                (F.col(f"__o{v}") + F.col(f"__n{v}") for v in range(self.patterns) if not v & (1 << i)),
                F.lit(0).cast("long"),
            )
            shown.append(
                F.when(stored > 0, F.col(f"__m{i}")).otherwise(F.lit(None).cast(self.types[k])).alias(k)
            )
        oc = sum((F.col(f"__o{v}") for v in range(self.patterns)), F.lit(0).cast("long"))
        nc = sum((F.col(f"__n{v}") for v in range(self.patterns)), F.lit(0).cast("long"))
        self._merged = self.wide.select(*shown, oc.alias("oc"), nc.alias("nc"))
        return self._merged
