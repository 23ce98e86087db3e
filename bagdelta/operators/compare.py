"""The three comparisons of an original snapshot with its replacement.

``new_keys``
    Keys found in the replacement and not in the original.
``changed_counts``
    Keys of the replacement whose row count differs from the original, up or
    down, with the full new count.
``surplus_counts``
    Keys that have more rows in the replacement, with the number of extra rows
    (the bag difference in counted form).

The comparison is one-directional: a key found only in the original is never
reported (see :func:`lost_keys` for those).

Each function takes the two raw snapshots, the key columns, a NULL policy and
a ``via``. ``via="auto"`` is the intended meaning computed from one tally;
any other ``via`` reproduces one of the classic SQL spellings exactly, quirks
included (see :mod:`bagdelta.operators.forms`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bagdelta.functions.keys import check_policy
from bagdelta.operators.tally import VariantTally, tally

MEANINGS = ("new_keys", "changed_counts", "surplus")


def select_new(t: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys with rows in new and none in old, from a tally."""
    return t.where((F.col("nc") > 0) & (F.col("oc") == 0)).select(*keys)


def select_changed(t: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys of new whose count differs from old, with the full new count."""
    return t.where((F.col("nc") > 0) & (F.col("nc") != F.col("oc"))).select(*keys, "nc")


def select_surplus(t: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys with more rows in new, with the number of extra rows as ``nc``."""
    return t.where(F.col("nc") > F.col("oc")).select(
        *keys, (F.col("nc") - F.col("oc")).alias("nc")
    )


def select_lost(t: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys with rows in old and none in new, with the old count."""
    return t.where((F.col("oc") > 0) & (F.col("nc") == 0)).select(*keys, "oc")


_SELECT = {"new_keys": select_new, "changed_counts": select_changed, "surplus": select_surplus}


def _compare(meaning, old, new, keys, nulls, via, blanks):
    check_policy(nulls)
    if via != "auto":
        from bagdelta.operators.forms import run_form

        return run_form(meaning, via, nulls, old, new, keys, blanks=blanks)
    if nulls == "safe":
        return _SELECT[meaning](tally(old, new, keys), list(keys))
    if nulls == "strict":
        from bagdelta.operators.forms import run_form

        return run_form(meaning, "left_join", "strict", old, new, keys, blanks=blanks)
    return _SELECT[meaning](VariantTally(old, new, keys, blanks=blanks).merged(), list(keys))


def new_keys(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    nulls: str = "safe",
    via: str = "auto",
    blanks: Mapping[str, object] | None = None,
) -> DataFrame:
    """Distinct keys of ``new`` that ``old`` lacks; counts are ignored.

    Under ``sentinel`` with ``via="auto"``, keys that differ only in NULL
    against blank are merged before comparing, and each column shows the
    blank if any row stores it, else NULL.
    """
    return _compare("new_keys", old, new, keys, nulls, via, blanks)


def changed_counts(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    nulls: str = "safe",
    via: str = "auto",
    blanks: Mapping[str, object] | None = None,
) -> DataFrame:
    """Keys of ``new`` whose row count differs from ``old``: ``keys..., nc``."""
    return _compare("changed_counts", old, new, keys, nulls, via, blanks)


def surplus_counts(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    nulls: str = "safe",
    via: str = "auto",
    blanks: Mapping[str, object] | None = None,
) -> DataFrame:
    """Extra rows per key of ``new`` over ``old``: ``keys..., nc`` with ``nc`` = new - old."""
    return _compare("surplus", old, new, keys, nulls, via, blanks)


def lost_keys(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys of ``old`` with no row in ``new``: ``keys..., oc``."""
    return select_lost(tally(old, new, keys), list(keys))


_MODES = {
    "new_keys": new_keys,
    "changed_counts": changed_counts,
    "surplus": surplus_counts,
    "surplus_counts": surplus_counts,
}


def diff(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    mode: str,
    nulls: str = "safe",
    via: str = "auto",
    blanks: Mapping[str, object] | None = None,
) -> DataFrame:
    """One entry point for the three comparisons; ``mode`` picks which.

    Raises ``ValueError`` on an unknown mode, policy or spelling before any
    plan is built.
    """
    if mode not in _MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {sorted(_MODES)}")
    return _MODES[mode](old, new, keys, nulls=nulls, via=via, blanks=blanks)
