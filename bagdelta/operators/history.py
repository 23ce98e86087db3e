"""Loads over time: a compact history, corrections by late rows, and progress of an arriving load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bagdelta.functions.keys import check_keys
from bagdelta.operators.running import running_sums
from bagdelta.operators.series import load_counts
from bagdelta.operators.tally import tally
from bagdelta.sources.catalog import stage


def version_history(series: DataFrame, keys: Sequence[str], load: str = "snapshot_no") -> DataFrame:
    """``keys..., nc, first_snapshot, last_snapshot, is_current``: one row per run of loads with equal counts.

    Loads follow one another as their numbers do, whatever numbers are missing. The windows run over at
    most one row per load and key, so a hot key is no burden.
    """
    keys = check_keys(series, keys)
    loads = series.agg(F.sort_array(F.collect_set(load)).alias("l")).select("l").scalar()
    counts = load_counts(series, keys, load).select(load, *keys, "cnt", F.array_position(loads, F.col(load)).alias("__at"))
    by_load = Window.partitionBy(*keys).orderBy("__at")
    goes_on = (F.lag("__at").over(by_load) == F.col("__at") - 1) & (F.lag("cnt").over(by_load) == F.col("cnt"))
    runs = counts.withColumn("__new", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    runs = runs.withColumn("__run", F.sum("__new").over(by_load))
    return runs.groupBy(*keys, "__run").agg(
        F.first("cnt").alias("nc"), F.min(load).alias("first_snapshot"), F.max(load).alias("last_snapshot")
    ).select(*keys, "nc", "first_snapshot", "last_snapshot", (F.col("last_snapshot") == F.element_at(loads, -1)).alias("is_current"))


def counts_at(history: DataFrame, number: int) -> DataFrame:
    """``keys..., nc``: the row counts of load ``number``, rebuilt from :func:`version_history`."""
    held = history.where(F.lit(number).between(F.col("first_snapshot"), F.col("last_snapshot")))
    return held.drop("first_snapshot", "last_snapshot", "is_current")


def late_corrections(
    series: DataFrame, keys: Sequence[str], load: str = "snapshot_no", arrived: str = "loaded_at"
) -> DataFrame:
    """``load, keys..., reported_nc, final_nc`` where late rows changed a reported surplus.

    A load's surplus over the one before is reported when the first row of the next load arrives, from the
    rows that are there by then. Both points in time are counted in one grouping. What each load needs to know of the others
    is a map with one entry per load.
    """
    keys = check_keys(series, keys)
    in_order = Window.orderBy(load)
    firsts = series.groupBy(load).agg(F.min(arrived).alias("first"))
    facts = firsts.select(
        load,
        F.struct(
            F.lead(load).over(in_order).alias("next"), F.lead("first").over(in_order).alias("reported"),
            F.lead("first", 2).over(in_order).alias("next_reported"),
        ).alias("f"),
    ).agg(F.map_from_entries(F.collect_list(F.struct(load, "f"))).alias("m"), F.min(load).alias("first_load"))
    known = facts.select("m").scalar()
    own, at = F.try_element_at(known, F.col(load)), F.col(arrived)
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")

    def cell(number, now, before, in_time):
        shown = F.coalesce(in_time, F.lit(False)).cast("long")
        return F.struct(
            number.alias("__l"), now.alias("cur"), before.alias("prev"), (now * shown).alias("cur_then"), (before * shown).alias("prev_then")
        )

    both = series.select(*keys, F.inline(F.array(
        cell(F.col(load), one, zero, at < own["reported"]), cell(own["next"], zero, one, at < own["next_reported"])
    ))).where(F.col("__l").isNotNull())
    counted = both.groupBy("__l", *keys).agg(*[F.sum(c).alias(c) for c in ("cur", "prev", "cur_then", "prev_then")])
    reported = F.greatest(F.col("cur_then") - F.col("prev_then"), zero).alias("reported_nc")
    final = F.greatest(F.col("cur") - F.col("prev"), zero).alias("final_nc")
    compared = F.try_element_at(known, F.col("__l"))["reported"].isNotNull() & (F.col("__l") != facts.select("first_load").scalar())
    return counted.where(compared).select(F.col("__l").alias(load), *keys, reported, final).where("reported_nc <> final_nc")


def load_progress(old: DataFrame, new: DataFrame, keys: Sequence[str], batch: str = "batch_no") -> DataFrame:
    """Per batch of ``new``: how many rows of ``old`` the batches so far cover.

    ``batch, rows_so_far, covered_rows, missing_rows, surplus_rows``. A key's running total only matters
    in batches that bring rows of it, so each such batch gives a change, and the changes are summed
    up over the batches: no key has a row for a batch that it is not in.
    """
    keys = check_keys(old, keys)
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    no_batch = F.lit(None).cast(new.schema[batch].dataType)
    both = old.select(*keys, no_batch.alias(batch), F.lit(0).alias("__new"), one.alias("__o"), zero.alias("__n")).unionByName(
        new.select(*keys, batch, F.lit(1).alias("__new"), zero.alias("__o"), one.alias("__n"))
    )
    counted = both.groupBy(*keys, "__new", batch).agg(F.sum("__o").alias("__o"), F.sum("__n").alias("__n"))
    # The original comes first, so its count is known in every batch.
    order = ["__new", F.asc_nulls_first(batch)]
    so_far = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    oc, r = F.sum("__o").over(so_far), F.sum("__n").over(so_far)
    gained = F.least(oc, r) - F.least(oc, r - F.col("__n"))
    per_batch = counted.select("__new", batch, "__o", "__n", gained.alias("__gained")).groupBy("__new", batch).agg(
        *[F.sum(c).alias(c) for c in ("__o", "__n", "__gained")]
    )
    running = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    total = {c: F.sum(c).over(running).alias(c) for c in ("__o", "__n", "__gained")}
    return per_batch.select("__new", batch, *total.values()).where("__new = 1").select(
        batch, F.col("__n").alias("rows_so_far"), F.col("__gained").alias("covered_rows"),
        (F.col("__o") - F.col("__gained")).alias("missing_rows"), (F.col("__n") - F.col("__gained")).alias("surplus_rows"),
    )


def last_seen(old: DataFrame, new: DataFrame, series: DataFrame, keys: Sequence[str], load: str = "snapshot_no") -> DataFrame:
    """New keys of ``new`` with the last load of ``series`` that held them: ``keys..., nc, last_snapshot, last_rows``."""
    keys = check_keys(old, keys)
    number = series.schema[load].dataType
    tagged = [
        df.select(*keys, (F.col(load) if side == "series" else F.lit(None).cast(number)).alias(load), F.lit(side).alias("__side"))
        for side, df in (("old", old), ("new", new), ("series", series))
    ]
    counted = tagged[0].unionByName(tagged[1]).unionByName(tagged[2]).groupBy(*keys, "__side", load).agg(F.count(F.lit(1)).alias("cnt"))

    def rows(side: str):
        return F.coalesce(F.sum(F.when(F.col("__side") == side, F.col("cnt"))), F.lit(0))

    last = F.max(F.when(F.col("__side") == "series", F.struct(load, "cnt")))
    per_key = counted.groupBy(*keys).agg(rows("old").alias("oc"), rows("new").alias("nc"), last.alias("__last"))
    return per_key.where("nc > 0 AND oc = 0").select(
        *keys, "nc", F.col(f"__last.{load}").alias("last_snapshot"), F.coalesce("__last.cnt", F.lit(0)).alias("last_rows")
    )


def differing_since(old: DataFrame, new: DataFrame, keys: Sequence[str], arrived: str = "loaded_at", count: str | None = None) -> DataFrame:
    """``keys..., oc, nc, differs_since`` of every key whose counts differ once all rows have arrived.

    ``differs_since`` is the moment from which on the counts were never equal again: the last one before which they
    were. ``count`` names a row-count column when both sides are already counted; counts of one key and moment may be
    in several rows. Differences are summed up within each minute, then over the minutes, so a hot key is spread over tasks.
    """
    keys = check_keys(old, keys)
    events = tally(old, new, [*keys, arrived], old_count=count, new_count=count).withColumn("__d", F.col("nc") - F.col("oc"))
    so_far = running_sums(stage(events, "arrivals"), keys, F.date_trunc("minute", arrived), [arrived], {"__before": "__d"})
    return so_far.groupBy(*keys).agg(
        F.sum("oc").alias("oc"), F.sum("nc").alias("nc"),
        F.max(F.when(F.coalesce("__before", F.lit(0)) == 0, F.col(arrived))).alias("differs_since"),
    ).where("oc <> nc")
