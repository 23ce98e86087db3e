"""Jobs that keep data in step while a replacement arrives: change feed, clean loads, switching over by document.

A document is all rows with one ``id1``, a line one ``id2`` in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagdelta.operators import change_feed, delivery, documents, history
from bagdelta.sources.catalog import materialize
from bagdelta.sources.tables import PAIR_KEYS, SCHEMAS, read_pair

KEYS = PAIR_KEYS
COLUMNS = [f.name for f in SCHEMAS["original_data"].fields]


def record_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Inserts, updates and deletes that turn the original's records into the replacement's."""
    old, new = read_pair(spark, folder, columns=[*KEYS, "payload"])
    return change_feed.record_changes(old, new, KEYS, ["payload"])


def replacement_load_progress(spark: SparkSession, folder: str) -> DataFrame:
    """How much of the original the replacement covers after each of its batches."""
    old, new = read_pair(spark, folder, columns=[*KEYS, "batch_no"])
    return history.load_progress(old, new, KEYS)


def redelivery_surplus_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose surplus is misstated by rows delivered again."""
    return delivery.surplus_errors(*read_pair(spark, folder, columns=COLUMNS), KEYS)


def load_clean_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Save each load with every row once as ``clean_original`` and ``clean_replacement``.

    Rows whose feed number arrived with different contents go to table ``feed_quarantine`` instead.
    Each run replaces the tables. Returns both kinds of rows.
    """
    old, new = read_pair(spark, folder, columns=COLUMNS)
    rows = materialize(delivery.clean_deliveries({"original": old, "replacement": new}), "feed_deliveries")
    for side in ("original", "replacement"):
        materialize(rows.where(F.col("accepted") & (F.col("side") == side)).select(*COLUMNS), f"clean_{side}")
    materialize(rows.where(~F.col("accepted")).select("side", *COLUMNS), "feed_quarantine")
    return rows


def document_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that each document gained, lost or moved to another line."""
    return documents.document_changes(*read_pair(spark, folder), *KEYS)


def staged_cutover(spark: SparkSession, folder: str) -> DataFrame:
    """Save as ``staged_cutover`` each document from the replacement if it is complete there, else from the original."""
    return materialize(documents.combine_by_document(*read_pair(spark, folder, columns=COLUMNS), *KEYS), "staged_cutover")


def document_cutover_times(spark: SparkSession, folder: str) -> DataFrame:
    """When the arriving replacement had caught up with each document of the original."""
    return documents.cutover_times(*read_pair(spark, folder, columns=[*KEYS, "loaded_at"]), *KEYS)
