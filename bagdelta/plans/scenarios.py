"""The nine worked scenarios, end to end, and a check of every spelling.

A scenario pairs one comparison with one data regime and runs every
spelling written for it: scenarios 1-3 ask for new keys, 4-6 for changed
counts, 7-9 for surplus counts; 1, 4 and 7 assume clean keys and use plain
equality, the others NULL-tolerant matching.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagdelta.operators.compare import MEANINGS
from bagdelta.operators.forms import FORMS, as_key_count, default_cells, fused_rows, run_form, spelling_cells
from bagdelta.operators.not_in import not_in_rows
from bagdelta.operators.tally import VariantTally
from bagdelta.sources.catalog import drop_if_exists, materialize

_CLEAN_SPELLINGS = ["left_join", "not_exists", "not_in", "except", "lateral"]
_NULL_SPELLINGS = ["left_join_sentinel", "not_exists_sentinel", "except", "lateral_sentinel"]


def scenario_forms(scenario: int) -> list[str]:
    """The spellings a scenario runs, in query order; ``ValueError`` outside 1 to 9."""
    if not isinstance(scenario, int) or isinstance(scenario, bool) or not 1 <= scenario <= 9:
        raise ValueError(f"scenario must be an integer from 1 to 9, not {scenario!r}")
    if scenario == 7:
        return ["surplus_left_join", "surplus_union", "surplus_lateral"]
    if scenario in (8, 9):
        return ["surplus_left_join_sentinel", "surplus_union_sentinel", "surplus_lateral_sentinel"]
    meaning = "new_keys" if scenario <= 3 else "changed_counts"
    spellings = _CLEAN_SPELLINGS if scenario in (1, 4) else _NULL_SPELLINGS
    return [f"{meaning}_{s}" for s in spellings]


def count_tables(
    spark: SparkSession,
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    old_table: str = "old",
    new_table: str = "new",
) -> tuple[DataFrame, DataFrame]:
    """Write the counted tables: ``old (o<key>..., oc)`` and ``new (n<key>..., nc)``.

    Both are dropped first, so a rerun replaces them.
    """
    keys = list(keys)
    drop_if_exists(spark, old_table)
    drop_if_exists(spark, new_table)
    counted_old = old.groupBy(*keys).agg(F.count(F.lit(1)).alias("oc"))
    counted_new = new.groupBy(*keys).agg(F.count(F.lit(1)).alias("nc"))
    o = materialize(counted_old.select(*[F.col(k).alias("o" + k) for k in keys], "oc"), old_table)
    n = materialize(counted_new.select(*[F.col(k).alias("n" + k) for k in keys], "nc"), new_table)
    return o, n


def run_scenario(
    spark: SparkSession, old: DataFrame, new: DataFrame, keys: Sequence[str], scenario: int
) -> DataFrame:
    """Reset and count both loads, then every spelling of the scenario.

    Returns ``query_no, keys..., nc`` (``nc`` NULL for new keys); the rows of
    one ``query_no`` are exactly that spelling's rows, repeats included.
    """
    keys = list(keys)
    forms = scenario_forms(scenario)
    o, n = count_tables(spark, old, new, keys)
    co = o.select(*[F.col("o" + k).alias(k) for k in keys], "oc")
    cn = n.select(*[F.col("n" + k).alias(k) for k in keys], "nc")
    vt = VariantTally(co, cn, keys, old_count="oc", new_count="nc")
    parts = []
    for number, name in enumerate(forms, start=1):
        meaning, via, nulls = FORMS[name]
        rows = run_form(meaning, via, nulls, co, cn, keys, old_count="oc", new_count="nc", variant_tally=vt)
        parts.append(as_key_count(rows, keys, meaning).select(F.lit(number).alias("query_no"), *keys, "nc"))
    return reduce(DataFrame.unionByName, parts)


def run_scenarios(regimes: Sequence[tuple[DataFrame, DataFrame]], keys: Sequence[str]) -> DataFrame:
    """All nine scenarios: ``scenario, query_no, keys..., nc``.

    ``regimes`` has counted loads (``keys..., oc`` and ``keys..., nc``) of the three kinds of data, in the
    order of scenarios 1 to 3: clean, with NULLs, and with rows lost. Each kind also serves the scenarios three and six on.
    Its keys are tallied once, and one scan of the saved tally gives the rows of all its queries but ``NOT IN``.
    """
    keys = list(keys)
    parts = []
    for first, (old, new) in enumerate(regimes, start=1):
        tallied = VariantTally(old, new, keys, old_count="oc", new_count="nc").staged()
        raw, cells = tallied.raw(), {}
        for scenario in (first, first + 3, first + 6):
            for number, name in enumerate(scenario_forms(scenario), start=1):
                meaning, via, nulls = FORMS[name]
                if via == "not_in":
                    rows = as_key_count(not_in_rows(meaning, raw, keys), keys, meaning)
                    parts.append(rows.select(F.lit(scenario).alias("scenario"), F.lit(number).alias("query_no"), *keys, "nc"))
                else:
                    cells[f"{scenario}{number}"] = spelling_cells(meaning, via, nulls, tallied.all_null)
        place = F.col("name").cast("int")
        parts.append(fused_rows(raw, keys, cells).select(
            F.floor(place / 10).cast("int").alias("scenario"), (place % 10).alias("query_no"), *keys, "nc"
        ))
    return reduce(DataFrame.unionByName, parts)


def forms_agreement(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows on which a spelling and its comparison's default disagree.

    ``form, keys..., nc, form_rows, default_rows``: one row per spelling and
    distinct row value whose number of copies differs (NULL equal to NULL).
    The variant tally is shuffled once and staged; one scan of it yields the
    rows of every spelling but ``NOT IN`` and another the three defaults,
    each fanned out to its spellings through a map of names, not a join.
    """
    keys = list(keys)
    vt = VariantTally(old, new, keys).staged()
    raw = vt.raw()
    cells = {
        name: spelling_cells(meaning, via, nulls, vt.all_null)
        for name, (meaning, via, nulls) in FORMS.items() if via != "not_in"
    }
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    parts = [fused_rows(raw, keys, cells).select(F.col("name").alias("form"), *keys, "nc",
                                                 one.alias("__f"), zero.alias("__d"))]
    for name, (meaning, via, _) in FORMS.items():
        if via == "not_in":
            rows = as_key_count(not_in_rows(meaning, raw, keys), keys, meaning)
            parts.append(rows.select(F.lit(name).alias("form"), *keys, "nc", one.alias("__f"), zero.alias("__d")))
    names_of = F.create_map(*[
        part for meaning in MEANINGS
        for part in (F.lit(meaning), F.array(*[F.lit(n) for n, spec in FORMS.items() if spec[0] == meaning]))
    ])
    defaults = fused_rows(raw, keys, {meaning: default_cells(meaning) for meaning in MEANINGS})
    parts.append(defaults.select(
        F.explode(F.element_at(names_of, F.col("name"))).alias("form"), *keys, "nc", zero.alias("__f"), one.alias("__d")
    ))
    counted = reduce(DataFrame.unionByName, parts).groupBy("form", *keys, "nc").agg(
        F.sum("__f").alias("form_rows"), F.sum("__d").alias("default_rows")
    )
    return counted.where(F.col("form_rows") != F.col("default_rows"))
