"""Row counts per key of whole loads, kept in a table so that each load is counted once.

The table is bucketed by the keys and partitioned by load, so comparing kept loads needs no
shuffle of any of them. A load is known by its content: its number of rows and the sum of its keys' hashes. A changed
load therefore has no kept counts and is counted anew, and one that comes back finds its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bagdelta.functions.keys import key_hash
from bagdelta.sources.catalog import make_folder, quoted, table_location

# Buckets of the table. A comparison of kept loads runs in so many tasks.
BUCKETS = 16


def _open(rows: DataFrame, keys: Sequence[str], table: str, buckets: int) -> DataFrame:
    """The table of kept counts. Files of an earlier application are found again where they were written."""
    spark = rows.sparkSession
    if not spark.catalog.tableExists(table):
        location = table_location(spark, table)
        make_folder(spark, location)
        columns = ", ".join(f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in keys)
        spark.sql(
            f"CREATE TABLE {quoted(table)} ({columns}, cnt BIGINT, version STRING) USING parquet PARTITIONED BY (version) "
            f"CLUSTERED BY ({', '.join(f'`{k}`' for k in keys)}) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        spark.sql(f"MSCK REPAIR TABLE {quoted(table)}")
    return spark.table(table)


def kept_counts(rows: DataFrame, keys: Sequence[str], load: str, table: str, buckets: int = BUCKETS) -> tuple[DataFrame, dict[str, int]]:
    """``keys..., cnt, load`` of all loads in ``rows`` (``load, keys...``), and each load's number of rows.

    Only loads without kept counts are counted. ``rows`` is scanned once to recognise the loads, but not
    shuffled. What is brought to the driver is one row per load.
    """
    keys = list(keys)
    spark = rows.sparkSession
    content = F.sum(key_hash([F.col(k) for k in keys]).cast("decimal(38,0)"))
    found = rows.groupBy(load).agg(F.count(F.lit(1)).alias("n"), content.alias("content")).collect()
    content_of = {r[load]: f"{r['n']}_{r['content']}" for r in found}
    size = {r[load]: r["n"] for r in found}

    def whole() -> dict[str, str]:
        """Versions by content. A write that was stopped left fewer rows, and its version is passed over."""
        kept = _open(rows, keys, table, buckets).groupBy("version").agg(F.sum("cnt").alias("n")).collect()
        parts = {r["version"]: r["version"].rsplit("_", 1)[0] for r in kept}
        return {parts[r["version"]]: r["version"] for r in kept if parts[r["version"]].split("_")[0] == str(r["n"])}

    known = whole()
    missing = {name: c for name, c in content_of.items() if c not in known}
    if missing:
        run = uuid.uuid4().hex
        version = F.create_map(*[F.lit(x) for name, c in missing.items() for x in (name, f"{c}_{run}")])[F.col(load)]
        # Of loads with equal content, the first is counted for all.
        first = list({c: name for name, c in reversed(missing.items())}.values())
        counts = rows.where(F.col(load).isin(first)).groupBy(load, *keys).agg(F.count(F.lit(1)).alias("cnt"))
        counts.select(*keys, "cnt", version.alias("version")).repartition(buckets, *keys).write.insertInto(table)
        known = whole()
    names = [F.struct(F.lit(name).alias("name"), F.lit(known[c]).alias("version")) for name, c in content_of.items()]
    kept = spark.table(table).where(F.col("version").isin([known[c] for c in content_of.values()]))
    if not names:
        return kept.select(*keys, "cnt", F.lit(None).cast("string").alias(load)), size
    loads_of = F.filter(F.array(*names), lambda x: x["version"] == F.col("version"))
    return kept.select(*keys, "cnt", F.explode(loads_of["name"]).alias(load)), size
