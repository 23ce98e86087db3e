"""Jobs over the text-keyed pair ``original_coded`` / ``replacement_coded``.

Keys are ``(acct_code, site, seq)``. Text compares exactly, so a code in
another case, a trailing space or another Unicode form is another key. NULL
matches NULL and is kept apart from ``''`` and 0, except in the sentinel
jobs, where NULL reads as ``''`` in text columns and as 0 in ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagdelta.operators import bags, restyle, summary
from bagdelta.operators.compare import changed_counts, lost_keys, new_keys, surplus_counts
from bagdelta.plans.upkeep import init_buckets, sync_into
from bagdelta.sources.tables import CODED_KEYS, SCHEMAS, read_pair

KEYS = CODED_KEYS


def _pair(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_pair(spark, folder, "coded")


def coded_new_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Text keys in the replacement and not in the original."""
    return new_keys(*_pair(spark, folder), KEYS)


def coded_changed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Text keys whose row count changed, with the full new count."""
    return changed_counts(*_pair(spark, folder), KEYS)


def coded_surplus_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Extra rows per text key in the replacement."""
    return surplus_counts(*_pair(spark, folder), KEYS)


def coded_lost_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Text keys of the original with no row in the replacement."""
    return lost_keys(*_pair(spark, folder), KEYS)


def coded_new_keys_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """New text keys when NULL equals the blank of its column."""
    return new_keys(*_pair(spark, folder), KEYS, nulls="sentinel")


def coded_surplus_counts_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus counts of text keys when NULL equals the blank of its column."""
    return surplus_counts(*_pair(spark, folder), KEYS, nulls="sentinel")


def coded_changed_counts_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """Changed counts of text keys when NULL equals the blank of its column."""
    return changed_counts(*_pair(spark, folder), KEYS, nulls="sentinel")


def coded_restyled_keys(spark: SparkSession, folder: str) -> DataFrame:
    """New text keys that are an original key written in another style (case, spaces, Unicode form)."""
    return restyle.restyled_keys(*_pair(spark, folder), KEYS)


def coded_policy_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Per new text key, whether the strict, safe and sentinel policies report it.

    Sizes how much of the new-key report rests on NULL sites and on sites
    stored as ``''``: a key only ``strict`` reports holds a NULL that the
    original also holds, and one ``sentinel`` drops has a blank twin there.
    """
    return summary.policy_matrix(*_pair(spark, folder), KEYS)


def coded_key_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Text keys written in more than one way across the loads, with spellings and rows per load.

    Shows where restyling happened (case, spaces, Unicode form), in either
    load, before anyone reads a restyled key as a new one.
    """
    return restyle.key_spellings(*_pair(spark, folder), KEYS)


def conform_coded_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The text-keyed replacement with restyled keys written as in the original."""
    columns = [f.name for f in SCHEMAS["original_coded"].fields]
    old, _ = _pair(spark, folder)
    return restyle.conform_keys(old, read_pair(spark, folder, "coded", columns)[1], KEYS)


def account_balance_check(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose number of entries or total changed with the reload."""
    columns = [f.name for f in SCHEMAS["original_coded"].fields]
    return restyle.balance_differences(*read_pair(spark, folder, "coded", columns), "acct_code", "amount_cents")


def coded_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Text keys of each load holding a NULL or more than one row."""
    old, new = _pair(spark, folder)
    return bags.key_violations({"original": old, "replacement": new}, KEYS)


def coded_profile_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """One row profiling the text-keyed pair."""
    return summary.profile(*_pair(spark, folder), KEYS)


def coded_compare_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Record values (key and amount) whose copy counts differ between the loads."""
    cols = [*KEYS, "amount_cents"]
    old, new = read_pair(spark, folder, "coded", cols)
    return bags.compare_bags(old, new, cols)


def sync_coded_to_replacement(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the text-keyed original into table ``coded_synced`` and merge the replacement in.

    Afterwards each text key has the replacement's row count; ``origin`` is
    ``kept`` for original rows left in place and ``inserted`` for added rows.
    Keys compare exactly, so a restyled code is deleted under its old
    spelling and inserted under its new one.
    """
    cols = [f.name for f in SCHEMAS["original_coded"].fields]
    old, new = read_pair(spark, folder, "coded", cols)
    init_buckets(spark, "coded_synced", old, KEYS)
    return sync_into(spark, "coded_synced", new, KEYS, origin="origin")
