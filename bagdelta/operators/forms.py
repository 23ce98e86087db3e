"""The classic SQL spellings of the three comparisons, reproduced exactly.

Asking "what is in the replacement that is not in the original" is commonly
spelled five ways: an outer join filtered on the missing side, a correlated
``NOT EXISTS``, per-column ``NOT IN``, ``EXCEPT``, and a lateral lookup
(``OUTER APPLY``); surplus counts add a two-branch ``UNION``. Each spelling is
combined with a key-matching policy: plain ``=`` (``strict``), NULL-safe
(``safe``, only through ``EXCEPT``) or NULL read as the blank (``sentinel``).
The spellings agree on clean data and disagree on NULLs, blanks and shrinking
counts. Each form here returns exactly the rows its spelling returns.

All are derived from one shuffle with map-side combining and no join: the plain
per-key tally for ``strict`` and ``safe`` spellings, and a
:class:`~bagdelta.operators.tally.VariantTally` for ``sentinel`` ones (or for all,
when one is passed in to be shared). ``not_in`` forms add one distinct and one join
per tested column (see :mod:`.not_in`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bagdelta.functions.keys import check_policy, null_pattern
from bagdelta.operators.not_in import not_in_rows
from bagdelta.operators.tally import VariantTally, tally
from bagdelta.sources.catalog import stage

# Every spelling: name -> (meaning, via, nulls).
FORMS: dict[str, tuple[str, str, str]] = {
    "new_keys_left_join": ("new_keys", "left_join", "strict"),
    "new_keys_not_exists": ("new_keys", "not_exists", "strict"),
    "new_keys_not_in": ("new_keys", "not_in", "strict"),
    "new_keys_except": ("new_keys", "except", "safe"),
    "new_keys_lateral": ("new_keys", "lateral", "strict"),
    "new_keys_left_join_sentinel": ("new_keys", "left_join", "sentinel"),
    "new_keys_not_exists_sentinel": ("new_keys", "not_exists", "sentinel"),
    "new_keys_lateral_sentinel": ("new_keys", "lateral", "sentinel"),
    "changed_counts_left_join": ("changed_counts", "left_join", "strict"),
    "changed_counts_not_exists": ("changed_counts", "not_exists", "strict"),
    "changed_counts_not_in": ("changed_counts", "not_in", "strict"),
    "changed_counts_except": ("changed_counts", "except", "safe"),
    "changed_counts_lateral": ("changed_counts", "lateral", "strict"),
    "changed_counts_left_join_sentinel": ("changed_counts", "left_join", "sentinel"),
    "changed_counts_not_exists_sentinel": ("changed_counts", "not_exists", "sentinel"),
    "changed_counts_lateral_sentinel": ("changed_counts", "lateral", "sentinel"),
    "surplus_left_join": ("surplus", "left_join", "strict"),
    "surplus_union": ("surplus", "union", "strict"),
    "surplus_lateral": ("surplus", "lateral", "strict"),
    "surplus_left_join_sentinel": ("surplus", "left_join", "sentinel"),
    "surplus_union_sentinel": ("surplus", "union", "sentinel"),
    "surplus_lateral_sentinel": ("surplus", "lateral", "sentinel"),
}

_BY_SPEC = {spec: name for name, spec in FORMS.items()}


def form_name(meaning: str, via: str, nulls: str) -> str | None:
    """Name of the form for a meaning, spelling and policy, or None if not offered."""
    return _BY_SPEC.get((meaning, via, nulls))


def offered(meaning: str, nulls: str) -> list[str]:
    """Spellings offered for a meaning under a policy."""
    return [via for (m, via, p) in FORMS.values() if m == meaning and p == nulls]


# ---------------------------------------------------------------------------
# Tally plan
# ---------------------------------------------------------------------------


def _plain_raw(old, new, keys, old_count, new_count) -> DataFrame:
    """Per-key counts with the NULL pattern: enough for the strict and safe spellings."""
    t = tally(old, new, keys, old_count=old_count, new_count=new_count)
    return t.withColumn("__pattern", null_pattern([F.col(k) for k in keys]))


def spelling_cells(meaning: str, via: str, nulls: str, all_null: int | None = None) -> tuple[Column, Column]:
    """A spelling as per-key expressions over a per-key tally.

    Returns ``(keep, values)``: the spelling reports a key when ``keep`` holds,
    once for each element of ``values`` (the ``nc`` of each output row, NULL
    for new keys). Sentinel spellings read the variant-tally columns
    ``__olds``, ``__grp_old`` and ``__blank``; ``all_null`` is the pattern of
    a key whose columns are all NULL.
    """
    nc, oc = F.col("nc"), F.col("oc")
    in_new = nc > 0
    # Under strict equality a key matches only if it holds no NULL; it then
    # matches exactly its own old key.
    strict_match = (F.col("__pattern") == 0) & (oc > 0)
    # The left-join and lateral sentinel spellings test "key differs from the
    # padding (read as blanks)", which is false for an all-blank key.
    drops_blank = nulls == "sentinel" and via in ("left_join", "lateral")

    if meaning in ("new_keys", "changed_counts"):
        if meaning == "new_keys":
            matched = {"strict": strict_match, "safe": oc > 0, "sentinel": F.col("__grp_old") > 0}[nulls]
            value = F.lit(None).cast("long")
        else:
            matched = {
                "strict": strict_match & (oc == nc),
                "safe": oc == nc,
                "sentinel": F.exists("__olds", lambda x: x["oc"] == nc),
            }[nulls]
            value = nc
        keep = in_new & ~matched
        if drops_blank:
            keep = keep & ~F.col("__blank")
        return keep, F.array(value)

    if nulls == "strict":
        return in_new & (~strict_match | (oc < nc)), F.array(F.when(strict_match, nc - oc).otherwise(nc))
    all_pattern = F.lit(all_null)
    if via == "union":
        from_unmatched = (F.col("__grp_old") == 0) | F.exists(
            "__olds", lambda x: (x["pattern"] == all_pattern) & (x["oc"] != nc)
        )
        from_grown = strict_match & (oc < nc)
        values = F.filter(
            F.array(F.when(from_unmatched, nc), F.when(from_grown, nc - oc)),
            lambda y: y.isNotNull(),
        )
    else:
        per_match = F.filter(
            F.transform(
                "__olds",
                lambda x: F.when(x["oc"] < nc, nc - x["oc"]).when(
                    (x["pattern"] == all_pattern) & (x["oc"] != nc), nc
                ),
            ),
            lambda y: y.isNotNull(),
        )
        values = F.when(F.size("__olds") == 0, F.array(nc)).otherwise(per_match)
    return in_new & (F.size(values) > 0), values


def default_cells(meaning: str) -> tuple[Column, Column]:
    """The intended comparison (NULL matching NULL) as per-key expressions."""
    nc, oc = F.col("nc"), F.col("oc")
    if meaning == "new_keys":
        return (nc > 0) & (oc == 0), F.array(F.lit(None).cast("long"))
    if meaning == "changed_counts":
        return (nc > 0) & (nc != oc), F.array(nc)
    return nc > oc, F.array(nc - oc)


def fused_rows(r: DataFrame, keys: Sequence[str], cells: Mapping[str, tuple[Column, Column]]) -> DataFrame:
    """Rows of many comparisons from one scan: ``name, keys..., nc``.

    ``cells`` maps a name to its ``(keep, values)`` expressions; every key row
    emits one ``(name, nc)`` per value of each comparison that keeps it.
    """
    empty = F.array().cast("array<struct<name:string,nc:bigint>>")

    def tag(name: str):
        return lambda v: F.struct(F.lit(name).alias("name"), v.cast("long").alias("nc"))

    tagged = [
        F.coalesce(F.when(keep, F.transform(values, tag(name))), empty)
        for name, (keep, values) in cells.items()
    ]
    return r.select(*keys, F.inline(F.flatten(F.array(*tagged)))).select("name", *keys, "nc")


def _tally_rows(meaning: str, via: str, nulls: str, r: DataFrame, keys, vt: VariantTally | None) -> DataFrame:
    keep, values = spelling_cells(meaning, via, nulls, vt.all_null if vt is not None else None)
    rows = r.where(keep)
    if meaning == "surplus" and nulls == "sentinel":
        return rows.select(*keys, F.explode(values).alias("nc"))
    if meaning == "new_keys":
        return rows.select(*keys)
    return rows.select(*keys, values[0].alias("nc"))


def run_form(
    meaning: str,
    via: str,
    nulls: str,
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    *,
    blanks: Mapping[str, object] | None = None,
    old_count: str | None = None,
    new_count: str | None = None,
    variant_tally: VariantTally | None = None,
) -> DataFrame:
    """Rows of one spelling. Raises ``ValueError`` if the spelling is not offered.

    ``old_count`` / ``new_count`` name a count column when a side is already
    counted (one row per key). ``variant_tally`` lets several forms share one
    tally object.
    """
    check_policy(nulls)
    if form_name(meaning, via, nulls) is None:
        raise ValueError(
            f"{meaning} has no {via!r} spelling under {nulls!r}; "
            f"offered: {offered(meaning, nulls)}"
        )
    keys = list(keys)
    vt = variant_tally
    if vt is None and nulls == "sentinel":
        vt = VariantTally(old, new, keys, blanks=blanks, old_count=old_count, new_count=new_count)
    raw = vt.raw() if vt is not None else _plain_raw(old, new, keys, old_count, new_count)
    if via == "not_in":
        # Every tested column reads the tally again, so both loads are counted once and saved.
        return not_in_rows(meaning, stage(raw, "not_in_tally"), keys)
    return _tally_rows(meaning, via, nulls, raw, keys, vt)


def form(
    name: str,
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    **kwargs,
) -> DataFrame:
    """Rows of the form called ``name`` (see :data:`FORMS`)."""
    if name not in FORMS:
        raise ValueError(f"unknown form {name!r}")
    meaning, via, nulls = FORMS[name]
    return run_form(meaning, via, nulls, old, new, keys, **kwargs)


def result_columns(meaning: str) -> list[str]:
    """Columns a meaning reports besides the keys."""
    return [] if meaning == "new_keys" else ["nc"]


def as_key_count(df: DataFrame, keys: Sequence[str], meaning: str) -> DataFrame:
    """A form's rows as ``keys..., nc`` with NULL ``nc`` for new keys."""
    nc: Column = F.lit(None).cast("long") if meaning == "new_keys" else F.col("nc")
    return df.select(*keys, nc.alias("nc"))
