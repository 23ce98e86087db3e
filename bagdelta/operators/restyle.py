"""Tell restyled records from truly new ones.

A replacement load may write a known key in another style: a code in lower
case or with a trailing space, a site with a leading space or in decomposed
Unicode form. Compared exactly, such a key is new. :func:`restyled_keys`
finds the new keys that equal an original key once every text column is
folded: put in composed Unicode form (NFC), stripped of surrounding spaces
and lower-cased.

Spark has no Unicode normalisation function, so folding text that holds a
character outside ASCII is an Arrow-batched pandas UDF. ASCII text is already
in NFC, so it is folded with Spark's own trim and lower-case; the UDF
receives NULL in its place, which Arrow carries as a bit and the UDF skips,
so only accented text is handled in Python, in the same pass. Folding only
ever sees distinct keys (the new keys, and the distinct keys of the
original), never raw rows.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bagdelta.functions.keys import blanks_for
from bagdelta.operators.lookup import add_key_facts
from bagdelta.operators.tally import tally
from bagdelta.sources.catalog import stage

# Text made only of ASCII characters, which NFC leaves unchanged.
_ASCII_ONLY = r"^[\x00-\x7F]*$"


def _fold_one(value: str) -> str:
    return unicodedata.normalize("NFC", value).strip(" ").lower()


@F.pandas_udf(T.StringType())
def fold_text(values: pd.Series) -> pd.Series:
    """Text in composed Unicode form, without surrounding spaces, lower-cased; NULL stays NULL."""
    return values.map(_fold_one, na_action="ignore")


def fold_key_text(c: Column) -> Column:
    """``c`` in composed Unicode form, without surrounding spaces, lower-cased."""
    ascii_only = F.coalesce(c.rlike(_ASCII_ONLY), F.lit(True))
    return F.when(ascii_only, F.lower(F.btrim(c, F.lit(" ")))).otherwise(fold_text(F.when(~ascii_only, c)))


def _folded(df: DataFrame, keys: Sequence[str], prefix: str) -> list[Column]:
    types = {f.name: f.dataType for f in df.schema.fields}
    return [
        (fold_key_text(F.col(k)) if isinstance(types[k], T.StringType) else F.col(k)).alias(prefix + k)
        for k in keys
    ]


def restyled_keys(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """New keys of ``new`` that match an ``old`` key once text is folded: ``keys..., nc``.

    A key is new when ``old`` has no row with exactly that key (NULL matching
    NULL); ``nc`` is its rows in ``new``. Folded keys also match NULL with NULL.
    """
    keys = list(keys)
    fresh = tally(old, new, keys).where((F.col("nc") > 0) & (F.col("oc") == 0)).select(*keys, "nc")
    fresh = fresh.select("*", *_folded(fresh, keys, "__f_"))
    known = old.select(*keys).distinct()
    known = known.select(*_folded(known, keys, "__g_")).distinct()
    on = None
    for k in keys:
        c = fresh[f"__f_{k}"].eqNullSafe(known[f"__g_{k}"])
        on = c if on is None else on & c
    return fresh.join(known, on, "left_semi").select(*keys, "nc")


def key_spellings(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys written in more than one way across the two loads, after folding text.

    One row per folded key (text columns folded, others as they are) held in
    more than one exact spelling: ``spellings`` (distinct exact keys in either
    load), ``old_spellings`` and ``new_spellings`` (in each load), and
    ``old_rows`` and ``new_rows``. Folding runs on the per-key tally, and the
    grouping by folded key combines map-side, so a folded key holding many
    rows or spellings reaches the shuffle as one row per task.
    """
    keys = list(keys)
    counted = tally(old, new, keys)
    folded = counted.select(*_folded(counted, keys, ""), "oc", "nc")
    return (
        folded.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.count_if(F.col("oc") > 0).cast("long").alias("old_spellings"),
            F.count_if(F.col("nc") > 0).cast("long").alias("new_spellings"),
            F.sum("oc").cast("long").alias("old_rows"),
            F.sum("nc").cast("long").alias("new_rows"),
        )
        .where(F.col("spellings") > 1)
    )


def conform_keys(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``new`` with restyled keys written as in ``old``, and ``match``.

    Keys are alike if equal once text is folded and NULL is read as the column's blank. A key of ``new`` is
    ``exact`` if ``old`` holds it as it is, ``restyled`` if one key of ``old`` is alike (that key is then
    written), ``ambiguous`` if several are, else ``new``. Only distinct keys are folded and matched.
    """
    keys = list(keys)
    blanks = blanks_for(old, keys)
    counted = stage(tally(old, new, keys), "conforming_keys")
    folded = [f"__f_{k}" for k in keys]

    def alike(df: DataFrame) -> DataFrame:
        named = _folded(df, keys, "__f_")
        return df.select("*", *[F.coalesce(c, blanks[k]).alias(f) for c, k, f in zip(named, keys, folded, strict=True)])

    index = alike(counted.where("oc > 0")).groupBy(*folded).agg(
        F.count(F.lit(1)).alias("__alike"), F.first(F.struct(*keys)).alias("__as")
    )
    match = F.when(F.col("__alike") == 1, "restyled").when(F.col("__alike") > 1, "ambiguous").otherwise("new")
    unknown = alike(counted.where("nc > 0 AND oc = 0")).join(index, folded, "left").select(
        *keys, "nc", match.alias("match"), F.when(F.col("__alike") == 1, F.col("__as")).alias("__as")
    )
    exact = counted.where("nc > 0 AND oc > 0").select(*keys, "nc", F.lit("exact").alias("match"))
    facts = unknown.unionByName(exact, allowMissingColumns=True)
    written = {k: F.when(F.col("match") == "restyled", F.col(f"__as.{k}")).otherwise(F.col(k)).alias(k) for k in keys}
    return add_key_facts(new, facts, keys, "nc").select(*[written.get(c, F.col(c)) for c in new.columns], "match")


def balance_differences(old: DataFrame, new: DataFrame, account: str, amount: str) -> DataFrame:
    """Accounts whose entries or total differ, however their code is written.

    ``account, old_entries, new_entries, old_cents, new_cents``. Rows equal in every column are one
    entry. Entries are summed per code as written, so only distinct codes are folded.
    """
    once = tally(old, new, old.columns)
    total = lambda side: F.sum(F.when(F.col(side) > 0, F.col(amount).cast("decimal(38,0)")))
    per_code = once.groupBy(account).agg(
        F.count_if(F.col("oc") > 0).alias("old_entries"), F.count_if(F.col("nc") > 0).alias("new_entries"),
        total("oc").alias("old_cents"), total("nc").alias("new_cents"),
    )
    figures = ["old_entries", "new_entries", "old_cents", "new_cents"]
    folded = F.coalesce(fold_key_text(F.col(account)), F.lit("")).alias("account")
    per_account = per_code.select(folded, *figures).groupBy("account").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint" if "entries" in c else "decimal(38,0)").alias(c) for c in figures]
    )
    return per_account.where("old_entries <> new_entries OR old_cents <> new_cents")
