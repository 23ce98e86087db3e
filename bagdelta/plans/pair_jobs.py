"""Jobs over the original and replacement loads of the integer-keyed table.

Each job takes a Spark session and the folder holding the Parquet tables
``original_data`` and ``replacement_data``, reads only the columns it needs
with a declared schema, and returns a DataFrame. Keys are ``(id1, id2)``;
unless a job says otherwise NULL matches NULL and is kept apart from 0.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagdelta.operators import bags, estimate, summary
from bagdelta.operators.compare import changed_counts, new_keys, surplus_counts
from bagdelta.operators.compare import lost_keys as lost_key_rows
from bagdelta.operators.forms import form
from bagdelta.plans.scenarios import count_tables, forms_agreement, run_scenario
from bagdelta.plans.upkeep import append_missing, init_buckets, reopen_table, sync_into
from bagdelta.sources.catalog import (
    append_rows, create_snapshot, drop_if_exists, materialize, path_digest, with_row_id,
)
from bagdelta.sources.tables import PAIR_KEYS, SCHEMAS, read_pair, read_table

KEYS = PAIR_KEYS


def _pair(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_pair(spark, folder, "data")


# -- The default comparisons, saved as tables -------------------------------


def snapshot_new_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys in the replacement and not in the original; saved as table ``snapshot_new_keys``."""
    return materialize(new_keys(*_pair(spark, folder), KEYS), "snapshot_new_keys")


def snapshot_changed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Replacement keys whose row count changed, with the full new count; saved as a table."""
    return materialize(changed_counts(*_pair(spark, folder), KEYS), "snapshot_changed_counts")


def snapshot_surplus_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Extra rows per key in the replacement; saved as table ``snapshot_surplus_counts``."""
    return materialize(surplus_counts(*_pair(spark, folder), KEYS), "snapshot_surplus_counts")


# -- NULL read as 0, keys merged before comparing ----------------------------


def new_keys_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """New keys when NULL and 0 are one value."""
    return new_keys(*_pair(spark, folder), KEYS, nulls="sentinel")


def changed_counts_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """Changed counts when NULL and 0 are one value."""
    return changed_counts(*_pair(spark, folder), KEYS, nulls="sentinel")


def surplus_counts_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus counts when NULL and 0 are one value."""
    return surplus_counts(*_pair(spark, folder), KEYS, nulls="sentinel")


# -- The classic spellings ---------------------------------------------------


def _form(name: str, spark: SparkSession, folder: str) -> DataFrame:
    return form(name, *_pair(spark, folder), KEYS)


def new_keys_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """New keys as an outer join on plain equality finds them."""
    return _form("new_keys_left_join", spark, folder)


def new_keys_not_exists(spark: SparkSession, folder: str) -> DataFrame:
    """New keys as a correlated NOT EXISTS on plain equality finds them."""
    return _form("new_keys_not_exists", spark, folder)


def new_keys_not_in(spark: SparkSession, folder: str) -> DataFrame:
    """New keys as per-column NOT IN finds them."""
    return _form("new_keys_not_in", spark, folder)


def new_keys_except(spark: SparkSession, folder: str) -> DataFrame:
    """New keys as EXCEPT of key rows finds them."""
    return _form("new_keys_except", spark, folder)


def new_keys_lateral(spark: SparkSession, folder: str) -> DataFrame:
    """New keys as a lateral lookup on plain equality finds them."""
    return _form("new_keys_lateral", spark, folder)


def new_keys_left_join_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """New keys as an outer join with NULL read as 0 finds them."""
    return _form("new_keys_left_join_sentinel", spark, folder)


def new_keys_not_exists_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """New keys as NOT EXISTS with NULL read as 0 finds them."""
    return _form("new_keys_not_exists_sentinel", spark, folder)


def new_keys_lateral_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """New keys as a lateral lookup with NULL read as 0 finds them."""
    return _form("new_keys_lateral_sentinel", spark, folder)


def changed_counts_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Changed counts as an outer join on key and count finds them."""
    return _form("changed_counts_left_join", spark, folder)


def changed_counts_not_exists(spark: SparkSession, folder: str) -> DataFrame:
    """Changed counts as NOT EXISTS on key and count finds them."""
    return _form("changed_counts_not_exists", spark, folder)


def changed_counts_not_in(spark: SparkSession, folder: str) -> DataFrame:
    """Changed counts as per-column NOT IN, any column failing, finds them."""
    return _form("changed_counts_not_in", spark, folder)


def changed_counts_except(spark: SparkSession, folder: str) -> DataFrame:
    """Changed counts as EXCEPT of (key, count) rows finds them."""
    return _form("changed_counts_except", spark, folder)


def changed_counts_lateral(spark: SparkSession, folder: str) -> DataFrame:
    """Changed counts as a lateral lookup on key and count finds them."""
    return _form("changed_counts_lateral", spark, folder)


def changed_counts_left_join_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """Changed counts as an outer join with NULL read as 0 finds them."""
    return _form("changed_counts_left_join_sentinel", spark, folder)


def changed_counts_not_exists_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """Changed counts as NOT EXISTS with NULL read as 0 finds them."""
    return _form("changed_counts_not_exists_sentinel", spark, folder)


def changed_counts_lateral_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """Changed counts as a lateral lookup with NULL read as 0 finds them."""
    return _form("changed_counts_lateral_sentinel", spark, folder)


def surplus_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus counts as an outer join on plain equality finds them."""
    return _form("surplus_left_join", spark, folder)


def surplus_union(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus counts as the union of an unmatched and a grown branch finds them."""
    return _form("surplus_union", spark, folder)


def surplus_lateral(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus counts as a lateral lookup on plain equality finds them."""
    return _form("surplus_lateral", spark, folder)


def surplus_left_join_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus counts as an outer join with NULL read as 0 finds them, one row per match."""
    return _form("surplus_left_join_sentinel", spark, folder)


def surplus_union_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus counts as the two-branch union with NULL read as 0 finds them."""
    return _form("surplus_union_sentinel", spark, folder)


def surplus_lateral_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus counts as a lateral lookup with NULL read as 0 finds them."""
    return _form("surplus_lateral_sentinel", spark, folder)


# -- Reports -----------------------------------------------------------------


def key_tally(spark: SparkSession, folder: str) -> DataFrame:
    """Every key of either load with both counts and its change status."""
    return summary.key_status(*_pair(spark, folder), KEYS)


def lost_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of the original with no row in the replacement, with their old count."""
    return lost_key_rows(*_pair(spark, folder), KEYS)


def diff_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row of key and row counts summarising the comparison."""
    return summary.diff_summary(*_pair(spark, folder), KEYS)


def profile_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """One row: sizes, lost rows, NULL and blank rows, and the data regime."""
    return summary.profile(*_pair(spark, folder), KEYS)


def surplus_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per additional record of the replacement (the bag difference of keys)."""
    return bags.surplus_rows(*_pair(spark, folder), KEYS)


def top_surplus_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty keys that gained the most rows, ranked."""
    return summary.top_surplus(*_pair(spark, folder), KEYS, n=20)


def policy_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Per new key, which of the strict, safe and sentinel policies reports it."""
    return summary.policy_matrix(*_pair(spark, folder), KEYS)


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of each load that would break a primary key (NULL column or repeated)."""
    old, new = _pair(spark, folder)
    return bags.key_violations({"original": old, "replacement": new}, KEYS)


def compare_snapshot_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Record values (id1, id2, payload) whose copy counts differ between the loads."""
    cols = ["id1", "id2", "payload"]
    old, new = read_pair(spark, folder, "data", cols)
    return bags.compare_bags(old, new, cols)


# -- Estimates ---------------------------------------------------------------


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct keys per load."""
    old, new = _pair(spark, folder)
    return estimate.distinct_keys({"original": old, "replacement": new}, KEYS)


def approx_new_key_count(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of new keys."""
    return estimate.new_key_count(*_pair(spark, folder), KEYS)


def approx_changed_key_count(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of replacement keys whose count changed."""
    return estimate.changed_key_count(*_pair(spark, folder), KEYS)


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys holding at least 1% of the replacement's rows, with their share."""
    _, new = _pair(spark, folder)
    return estimate.heavy_keys(new, KEYS, share=0.01, floor=0.005)


def approx_surplus_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile and maximum of per-key surplus."""
    return estimate.surplus_quantiles(*_pair(spark, folder), KEYS)


# -- Table jobs --------------------------------------------------------------

SNAPSHOT_SCHEMA = "ID bigint, id1 int, id2 int"


def load_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild tables OriginalData and ReplacementData with a dense surrogate ID.

    Both tables are dropped and created empty with ``ID bigint, id1 int,
    id2 int``; each load's rows are numbered 1, 2, ... in order of
    ``loaded_at`` then ``feed_row`` and inserted. Returns ``side, id, id1, id2``.
    """
    sides = {"original": ("original_data", "OriginalData"), "replacement": ("replacement_data", "ReplacementData")}
    for source, table in sides.values():
        drop_if_exists(spark, table)
        create_snapshot(spark, table, SNAPSHOT_SCHEMA)
    order = ["loaded_at", "feed_row", F.asc_nulls_first("id1"), F.asc_nulls_first("id2")]
    for source, table in sides.values():
        rows = read_table(spark, folder, source, ["feed_row", "id1", "id2", "loaded_at"])
        numbered = with_row_id(rows, order, name="ID")
        append_rows(numbered.select("ID", "id1", "id2"), table)
    loaded = [
        spark.table(table).select(F.lit(side).alias("side"), F.col("ID").alias("id"), "id1", "id2")
        for side, (_, table) in sides.items()
    ]
    return reduce(DataFrame.unionByName, loaded)


def count_snapshot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Write counted tables ``old (oid1, oid2, oc)`` and ``new (nid1, nid2, nc)``.

    Returns both as ``side, id1, id2, cnt`` with side ``old`` or ``new``.
    """
    o, n = count_tables(spark, *_pair(spark, folder), KEYS)
    return o.select(F.lit("old").alias("side"), F.col("oid1").alias("id1"), F.col("oid2").alias("id2"),
                    F.col("oc").alias("cnt")).unionByName(
        n.select(F.lit("new").alias("side"), F.col("nid1").alias("id1"), F.col("nid2").alias("id2"),
                 F.col("nc").alias("cnt")))


def scenario_run(spark: SparkSession, folder: str, scenario: int = 3) -> DataFrame:
    """Run one scenario end to end (scenario 3, new keys on drifting data, by default)."""
    return run_scenario(spark, *_pair(spark, folder), KEYS, scenario)


def scenario_forms_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Rows where a classic spelling disagrees with its comparison's default."""
    return forms_agreement(*_pair(spark, folder), KEYS)


def _full_pair(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    cols = [f.name for f in SCHEMAS["original_data"].fields]
    return read_pair(spark, folder, "data", cols)


def upkept_table(folder: str) -> str:
    """The table that :func:`append_surplus_rows` keeps for the loads in ``folder``."""
    return f"original_upkept_{path_digest(folder)}"


def append_surplus_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Append to a kept copy of the original the replacement rows that it lacks.

    The copy is made on the first run and only ever appended to. Per key, the
    replacement rows beyond the original's count are appended with
    ``appended = true``; original rows carry ``appended = false``.
    """
    old, new = _full_pair(spark, folder)
    table = upkept_table(folder)
    reopen_table(spark, table, old.withColumn("appended", F.lit(False)), "appended")
    return append_missing(spark, table, new, KEYS, flag="appended")


def sync_original_to_replacement(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the original into table ``original_synced`` and merge the replacement in.

    Afterwards each key has the replacement's row count: ``origin`` is
    ``kept`` for original rows left in place and ``inserted`` for added rows.
    """
    old, new = _full_pair(spark, folder)
    init_buckets(spark, "original_synced", old, KEYS)
    return sync_into(spark, "original_synced", new, KEYS, origin="origin")
