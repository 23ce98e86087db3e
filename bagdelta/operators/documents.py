"""Comparing loads document by document.

A document is all rows that share the first key column, a line one value of the others in it. NULL is a
value of its own in both. Everything starts from rows per line, so documents of any size are compared in many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bagdelta.operators.lookup import add_key_facts
from bagdelta.operators.running import running_sums
from bagdelta.operators.tally import tally
from bagdelta.sources.catalog import stage


def document_changes(old: DataFrame, new: DataFrame, document: str, line: str) -> DataFrame:
    """``document, moved_rows, added_rows, removed_rows`` of every document whose lines differ.

    Rows that one line lost and another line of the document gained have moved.
    """
    nothing = F.lit(0).cast("long")
    per_document = tally(old, new, [document, line]).groupBy(document).agg(
        F.sum(F.greatest(F.col("nc") - F.col("oc"), nothing)).alias("__gained"),
        F.sum(F.greatest(F.col("oc") - F.col("nc"), nothing)).alias("__dropped"),
    )
    moved = F.least("__gained", "__dropped")
    return per_document.where("__gained > 0 OR __dropped > 0").select(
        document, moved.alias("moved_rows"), (F.col("__gained") - moved).alias("added_rows"), (F.col("__dropped") - moved).alias("removed_rows")
    )


def combine_by_document(old: DataFrame, new: DataFrame, document: str, line: str) -> DataFrame:
    """All rows of each document from one load, with ``source``: ``replacement`` or ``original``.

    A document comes from ``new`` once no line of it has fewer rows there than in ``old``.
    """
    complete = tally(old, new, [document, line]).groupBy(document).agg(
        F.min(F.col("nc") >= F.col("oc")).alias("__complete"), F.sum(F.col("oc") + F.col("nc")).alias("__rows")
    )
    both = new.withColumn("source", F.lit("replacement")).unionByName(old.withColumn("source", F.lit("original")))
    known = add_key_facts(both, complete, [document], "__rows")
    return known.where(F.col("__complete") == (F.col("source") == "replacement")).select(*new.columns, "source")


def cutover_times(old: DataFrame, new: DataFrame, document: str, line: str, arrived: str = "loaded_at") -> DataFrame:
    """``document, original_rows, complete_at`` of every document of ``old``.

    ``complete_at`` is when the arriving rows of ``new`` had given each line as many rows as it has in ``old``, NULL
    if they never did. Arrivals are counted per moment and summed up within each minute, then over the minutes.
    """
    keys = [document, line]
    wanted = old.groupBy(*keys).agg(F.count(F.lit(1)).alias("__oc")).withColumn(arrived, F.lit(None).cast(new.schema[arrived].dataType))
    arrivals = new.groupBy(*keys, arrived).agg(F.count(F.lit(1)).alias("__n"))
    events = stage(wanted.unionByName(arrivals, allowMissingColumns=True).fillna(0, ["__oc", "__n"]), "arrivals")
    # The original's count comes first, as its moment is NULL.
    minute = F.date_trunc("minute", arrived)
    so_far = running_sums(events, keys, minute, [arrived], {"__needed": "__oc", "__before": "__n"})
    reached = (F.col("__n") > 0) & (F.col("__before") < F.col("__needed")) & (F.col("__before") + F.col("__n") >= F.col("__needed"))
    per_document = so_far.groupBy(document).agg(
        F.sum("__oc").alias("original_rows"), F.count_if(F.col("__oc") > 0).alias("__lines"),
        F.count_if(reached).alias("__reached"), F.max(F.when(reached, F.col(arrived))).alias("__last"),
    )
    complete_at = F.when(F.col("__lines") == F.col("__reached"), F.col("__last")).alias("complete_at")
    return per_document.where("original_rows > 0").select(document, "original_rows", complete_at)
