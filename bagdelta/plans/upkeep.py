"""Bring an original table up to date with its replacement.

``append_missing``
    Appends, per key, the replacement rows the table lacks (``nc - oc`` of
    them when the replacement has more). Existing rows are never rewritten.
    The shortfall is measured against the table as it is now, so rerunning
    after a stop, or on the job's own output, appends nothing twice.
``sync_into``
    Makes the table hold exactly the replacement's row count per key: keeps
    ``min(oc, nc)`` of its rows unchanged, drops the rest and inserts
    ``nc - oc`` replacement rows where the key grew. The table is partitioned
    into buckets of keys. Only buckets with a changed key are written anew, to a
    folder of their own, and the catalog is then pointed at them one by one; the files of all other
    buckets stay as they are. After a stop each bucket is in its old or its
    new state, and a rerun brings the old ones to the same new state.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bagdelta.functions.keys import key_hash
from bagdelta.operators.quota import take_per_key
from bagdelta.operators.tally import tally
from bagdelta.sources.catalog import quoted, stage, table_location

# Columns of a table kept in step: its partition, and the call that added a row (NULL for the first rows).
BUCKET, ADDED_BY = "key_bucket", "added_by"
# Parts of such a table. A large one needs more, of about a gigabyte each.
BUCKETS = 32

def _of_keys(rows: DataFrame, chosen: DataFrame, keys: Sequence[str], how: str = "left_semi") -> DataFrame:
    """``rows`` whose key is in ``chosen``, or is not with ``how="left_anti"``; NULL equals NULL."""
    other = chosen.select(*[F.col(k).alias(f"__c_{k}") for k in keys])
    return rows.join(other, reduce(and_, [rows[k].eqNullSafe(other[f"__c_{k}"]) for k in keys]), how)


def append_missing(
    spark: SparkSession, table: str, replacement: DataFrame, keys: Sequence[str], flag: str = "appended"
) -> DataFrame:
    """Append to ``table`` the replacement rows it lacks; returns the table.

    The table has the replacement's columns plus the boolean ``flag``; added
    rows carry ``flag = true``.
    """
    keys = list(keys)
    target = spark.table(table)
    data_cols = [c for c in target.columns if c != flag]
    short = (
        tally(target.select(*keys), replacement.select(*keys), keys)
        .where(F.col("nc") > F.col("oc"))
        .select(*keys, (F.col("nc") - F.col("oc")).alias("quota"))
    )
    short = stage(short, f"short_{table}")
    # Rows appended earlier, by a run that was stopped or for an older replacement, are used up.
    used = _of_keys(target.where(F.col(flag)).select(*data_cols), short, keys)
    free = _of_keys(replacement.select(*data_cols), short, keys).exceptAll(used)
    rows = take_per_key(free, keys, short)
    added = stage(rows.select(*data_cols, F.lit(True).alias(flag)), f"append_{table}")
    added.select(*target.columns).write.insertInto(table)
    return spark.table(table)


def _bucket(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(key_hash([F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def init_buckets(spark: SparkSession, table: str, rows: DataFrame, keys: Sequence[str], buckets: int = BUCKETS) -> None:
    """Create or replace ``table`` with ``rows``, partitioned into buckets of keys for :func:`sync_into`."""
    location = os.path.join(table_location(spark, table), "first")
    spark.sql(f"DROP TABLE IF EXISTS {quoted(table)}")
    # Rebalancing gives each bucket few files, and splits a bucket with a hot key over tasks.
    held = rows.select("*", F.lit(None).cast("string").alias(ADDED_BY), _bucket(keys, buckets).alias(BUCKET)).hint("rebalance", BUCKET)
    held.write.mode("overwrite").partitionBy(BUCKET).format("parquet").option("path", location).saveAsTable(table)
    spark.sql(f"ALTER TABLE {quoted(table)} SET TBLPROPERTIES ('{BUCKET}s' = '{buckets}')")


def sync_into(
    spark: SparkSession, table: str, replacement: DataFrame, keys: Sequence[str], origin: str = "origin"
) -> DataFrame:
    """Merge ``replacement`` into ``table`` (see :func:`init_buckets`) so both hold the same rows per key.

    Returns the table's rows with ``origin``: ``inserted`` if this call added them, else ``kept``.
    """
    keys = list(keys)
    target = spark.table(table)
    data_cols = [c for c in target.columns if c not in (ADDED_BY, BUCKET)]
    buckets = int(spark.sql(f"SHOW TBLPROPERTIES {quoted(table)} ('{BUCKET}s')").first()["value"])
    counted = tally(target.select(*keys), replacement.select(*keys), keys).where("nc <> oc")
    changes = stage(counted.withColumn(BUCKET, _bucket(keys, buckets)), "changed_keys")
    changed = sorted(r[0] for r in changes.select(BUCKET).distinct().collect())
    run = uuid.uuid4().hex
    if changed:
        current = target.where(F.col(BUCKET).isin(changed))
        fell = changes.where("nc < oc").select(*keys, F.col("nc").alias("quota"))
        grew = changes.where("nc > oc").select(*keys, (F.col("nc") - F.col("oc")).alias("quota"))
        kept = _of_keys(current, fell, keys, "left_anti").unionByName(take_per_key(current, keys, fell))
        added = take_per_key(replacement.select(*data_cols), keys, grew).select(
            "*", F.lit(run).alias(ADDED_BY), _bucket(keys, buckets).alias(BUCKET)
        )
        folder = os.path.join(table_location(spark, table), run)
        kept.unionByName(added).hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(folder)
        point_buckets(spark, table, folder, changed)
    shown = F.when(F.col(ADDED_BY) == run, "inserted").otherwise("kept").alias(origin)
    return spark.table(table).select(*data_cols, shown)


def point_buckets(spark: SparkSession, table: str, folder: str, changed: Sequence[int]) -> None:
    """Take the ``changed`` buckets of ``table`` from ``folder``, each in one step; those without rows there go."""
    schema = spark.table(table).schema
    filled = {r[0] for r in spark.read.schema(schema).parquet(folder).select(BUCKET).distinct().collect()}
    known = {int(r[0].split("=")[1]) for r in spark.sql(f"SHOW PARTITIONS {quoted(table)}").collect()}
    for number in changed:
        part, location = f"PARTITION ({BUCKET} = {number})", f"LOCATION '{folder}/{BUCKET}={number}'"
        if number in filled:
            change = f"{part} SET {location}" if number in known else f"ADD {part} {location}"
        else:
            change = f"DROP IF EXISTS {part}"
        spark.sql(f"ALTER TABLE {quoted(table)} {change}")
    spark.catalog.refreshTable(table)


def _content(rows: DataFrame) -> tuple:
    """Number of rows and sum of their hashes: equal for equal bags of rows."""
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(key_hash([F.col(c) for c in rows.columns]).cast("decimal(38,0)"))).first())


def init_table(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """Create or replace ``table`` with ``rows`` in its first generation folder."""
    loc = os.path.join(table_location(spark, table), "gen_a")
    spark.sql(f"DROP TABLE IF EXISTS {quoted(table)}")
    rows.write.mode("overwrite").format("parquet").option("path", loc).saveAsTable(table)
    return spark.table(table)


def reopen_table(spark: SparkSession, table: str, rows: DataFrame, flag: str) -> DataFrame:
    """Table ``table`` as an earlier run left it; created with ``rows`` if there is none.

    The session's catalog forgets tables when an application ends, but their files stay.
    Table or files are taken up if their rows with ``flag = false`` are ``rows``. Otherwise ``rows`` have
    changed since, or their first write was not finished, and the table is written anew.
    """
    registered = spark.catalog.tableExists(table)
    location = os.path.join(table_location(spark, table), "gen_a")
    try:
        saved = spark.table(table) if registered else spark.read.parquet(location)
        whole = saved.columns == rows.columns and _content(saved.where(~F.col(flag))) == _content(rows)
    except AnalysisException:
        whole = False
    if not whole:
        return init_table(spark, table, rows)
    if not registered:
        spark.catalog.createTable(table, path=location, source="parquet")
    return spark.table(table)
