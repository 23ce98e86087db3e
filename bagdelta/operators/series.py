"""Comparisons along a series of loads of one table.

Load ``s`` is the bag of keys of the rows tagged ``s``, whatever their
arrival time, so rows that arrive late still count toward their own load.
Each load is compared with its predecessor: the largest load number present
below it.

:func:`load_pairs` does this in one shuffle. Every row counts once for its
own load and once, as "previous", for the next load; the next load is found
in the sorted list of load numbers, a scalar subquery with one entry per
load. Grouping by (load, key) then yields both counts side by side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bagdelta.functions.keys import check_keys


def load_pairs(
    series: DataFrame, keys: Sequence[str], load: str = "snapshot_no", count: str | None = None
) -> DataFrame:
    """``load, keys..., cur, prev`` for every load that has a predecessor.

    ``cur`` is the key's rows in the load and ``prev`` its rows in the
    predecessor (0 if absent); a key appears if it has rows in either.
    ``count`` names a row-count column when ``series`` is already counted.
    """
    keys = check_keys(series, keys)
    loads = series.agg(F.sort_array(F.collect_set(load)).alias("l")).select("l").scalar()
    s = F.col(load)
    following = F.try_element_at(loads, (F.array_position(loads, s) + 1).cast("int"))
    one = F.lit(1).cast("long") if count is None else F.col(count).cast("long")
    zero = F.lit(0).cast("long")
    both = series.select(
        *keys,
        F.explode(F.array(
            F.struct(s.alias("__l"), one.alias("__cur"), zero.alias("__prev")),
            F.struct(following.alias("__l"), zero.alias("__cur"), one.alias("__prev")),
        )).alias("__e"),
    ).select(*keys, "__e.*").where(F.col("__l").isNotNull())
    counted = both.groupBy("__l", *keys).agg(F.sum("__cur").alias("cur"), F.sum("__prev").alias("prev"))
    return counted.where(F.col("__l") != F.element_at(loads, 1)).withColumnRenamed("__l", load)


def new_per_load(pairs: DataFrame, keys: Sequence[str], load: str = "snapshot_no") -> DataFrame:
    """Keys of each load absent from its predecessor."""
    return pairs.where((F.col("cur") > 0) & (F.col("prev") == 0)).select(load, *keys)


def changed_per_load(pairs: DataFrame, keys: Sequence[str], load: str = "snapshot_no") -> DataFrame:
    """Keys of each load whose count differs from the predecessor, with the full count."""
    return pairs.where((F.col("cur") > 0) & (F.col("cur") != F.col("prev"))).select(
        load, *keys, F.col("cur").alias("nc")
    )


def lost_per_load(pairs: DataFrame, keys: Sequence[str], load: str = "snapshot_no") -> DataFrame:
    """Keys of each predecessor that the load no longer holds, with their old count."""
    return pairs.where((F.col("prev") > 0) & (F.col("cur") == 0)).select(
        load, *keys, F.col("prev").alias("oc")
    )


def surplus_per_load(pairs: DataFrame, keys: Sequence[str], load: str = "snapshot_no") -> DataFrame:
    """Rows each key gained over the predecessor."""
    return pairs.where(F.col("cur") > F.col("prev")).select(
        load, *keys, (F.col("cur") - F.col("prev")).alias("nc")
    )


def load_counts(series: DataFrame, keys: Sequence[str], load: str = "snapshot_no") -> DataFrame:
    """Rows per (load, key): ``load, keys..., cnt``."""
    return series.groupBy(load, *keys).agg(F.count(F.lit(1)).alias("cnt"))


def key_history(series: DataFrame, keys: Sequence[str], load: str = "snapshot_no") -> DataFrame:
    """Per key: first and last load holding it, how many loads hold it, its largest count."""
    keys = check_keys(series, keys)
    return load_counts(series, keys, load).groupBy(*keys).agg(
        F.min(load).alias("first_snapshot"),
        F.max(load).alias("last_snapshot"),
        F.count(F.lit(1)).alias("loads_present"),
        F.max("cnt").alias("max_rows"),
    )


def replay_max_state(series: DataFrame, keys: Sequence[str], load: str = "snapshot_no") -> DataFrame:
    """Replay the loads into an append-only table; its final rows per key.

    At each load a key gains its surplus over the rows the table holds, which
    is the largest count of any earlier load. ``final_rows`` is the largest
    count; ``growth_steps`` counts the loads that set a new largest count. The
    window runs per key over at most one row per load.
    """
    keys = check_keys(series, keys)
    earlier = Window.partitionBy(*keys).orderBy(load).rowsBetween(Window.unboundedPreceding, -1)
    held = F.coalesce(F.max("cnt").over(earlier), F.lit(0))
    steps = load_counts(series, keys, load).select(*keys, "cnt", (F.col("cnt") > held).alias("grew"))
    return steps.groupBy(*keys).agg(
        F.max("cnt").alias("final_rows"),
        F.count_if("grew").cast("long").alias("growth_steps"),
    )


def load_profile(
    series: DataFrame, keys: Sequence[str], load: str = "snapshot_no", arrived: str = "loaded_at"
) -> DataFrame:
    """One row per load: its rows, keys, NULL-key rows, late rows and rows lost.

    A row is late when it arrived after the first row of the next load.
    ``rows_lost`` sums, over keys, how many rows the load has fewer than its
    predecessor (NULL for the first load). The next load's first arrival is
    looked up in a map with one entry per load, built by a scalar subquery.
    """
    keys = check_keys(series, keys)
    firsts = series.groupBy(load).agg(F.min(arrived).alias("first"))
    following = F.lead("first").over(Window.orderBy(load))
    next_first = (
        firsts.select(load, following.alias("next"))
        .agg(F.map_from_entries(F.collect_list(F.struct(load, "next"))).alias("m"))
        .select("m")
        .scalar()
    )
    late = F.coalesce(F.col(arrived) > F.try_element_at(next_first, F.col(load)), F.lit(False))
    no_key = F.lit(False)
    for k in keys:
        no_key = no_key | F.col(k).isNull()
    per_key = series.select(load, *keys, late.alias("__late"), no_key.alias("__null")).groupBy(load, *keys).agg(
        F.count(F.lit(1)).alias("__rows"), F.count_if("__late").alias("__late"), F.max("__null").alias("__null")
    )
    per_load = per_key.groupBy(load).agg(
        F.sum("__rows").alias("rows"),
        F.count(F.lit(1)).alias("keys"),
        F.coalesce(F.sum(F.when(F.col("__null"), F.col("__rows"))), F.lit(0)).cast("long").alias("null_key_rows"),
        F.sum("__late").cast("long").alias("late_rows"),
    )
    lost = load_pairs(series, keys, load).groupBy(load).agg(
        F.sum(F.greatest(F.col("prev") - F.col("cur"), F.lit(0))).alias("rows_lost")
    )
    return per_load.join(lost, load, "left").select(
        load, "rows", "keys", "null_key_rows", "late_rows", "rows_lost"
    )
