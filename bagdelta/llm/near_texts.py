"""Near-duplicate documents by MinHash.

Each document's set of word shingles is summed up by many universal hash minima.
Minima are banded: documents that agree in all minima of a band meet in a bucket.

1. Documents with equal sets are one class from the start, however many they are.
2. In each bucket every member is compared with the few that share the most buckets with
   others. In a group of thousands of copies these are the texts that the others were made
   from, so the group falls together without its members meeting in pairs.
3. Members of a bucket that are then still in different components are compared with
   one another, so no link between components is lost to step 2. They meet on rare shingles
   in which both differ from the bucket's first pick, which every such linked pair shares.

A comparison first checks sizes and signatures, and then confirms on the full sets.
Components are found by alternating large-star and small-star.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bagdelta.llm.batches import map_texts, read, slices
from bagdelta.llm.components import connected_components
from bagdelta.llm.shingles import mix, shingles
from bagdelta.sources.catalog import stage

# Links need 100 * common >= percent * all shingles of the two, by default with this percentage.
LEAST_PERCENT = 85
# Minima per text at most.
MINIMA = 120
# Linked pairs at the threshold that share no band, or agree in too few minima to be confirmed.
MISSED = 1e-6
# Members that all others of a bucket are compared with.
PICKS = 3
# Bits that mark the ids whose texts are read again: 8 MB, whatever the table's size.
MARKS = 2**26
_FACTORS = mix(np.arange(1, MINIMA + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_SHIFTS = mix(np.arange(1001, 1001 + MINIMA, dtype=np.uint64)).astype(np.uint32)


class Rule(NamedTuple):
    """When two texts are linked, and how their minima tell that they may be."""

    percent: int
    bands: int
    rows: int
    least_minima: int


def link_rule(percent: int) -> Rule:
    """The rule for a threshold: as many rows a band as ``MINIMA`` allow, so that few other texts meet.

    A linked pair at the threshold agrees in each minimum with probability ``percent`` / 100.
    """
    agree = percent / 100
    needed = {rows: math.ceil(math.log(MISSED) / math.log1p(-min(agree**rows, 1 - 1e-9))) for rows in range(1, 9)}
    fitting = [rows for rows, number in needed.items() if rows * number <= MINIMA]
    if not fitting:
        raise ValueError(f"{MINIMA} minima are too few to find texts that are {percent}% alike")
    rows = max(fitting)
    total = rows * needed[rows]
    least, fewer = 0, (1 - agree) ** total
    while least < total and fewer < MISSED:
        least += 1
        fewer += math.comb(total, least) * agree**least * (1 - agree) ** (total - least)
    return Rule(percent, needed[rows], rows, least)


def minima(held: np.ndarray, number: int) -> np.ndarray:
    """The least value of each of ``number`` universal hash functions over a set of shingles."""
    least = np.full(number, 2**32 - 1, dtype=np.uint32)
    factors, shifts = _FACTORS[:number, None], _SHIFTS[:number, None]
    short = (held >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 4_096):
        least = np.minimum(least, (factors * short[at : at + 4_096] + shifts).min(axis=1))
    return least


def bands(least: np.ndarray, rule: Rule) -> np.ndarray:
    """A bucket number for each band of minima."""
    keys = np.arange(1, rule.bands + 1, dtype=np.uint64)
    for column in least.reshape(rule.bands, rule.rows).T.astype(np.uint64):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def _signatures(texts: list[str], rule: Rule) -> dict[str, list]:
    out: dict[str, list] = {"n_shingles": [], "digest": [], "signature": [], "buckets": []}
    for text in texts:
        held = shingles(text)
        least = minima(held, rule.bands * rule.rows)
        total = (held.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(held + np.uint64(1))), np.uint64(len(held)))
        out["n_shingles"].append(len(held))
        out["digest"].append(np.array(total, dtype=np.uint64).tobytes() if len(held) else None)
        out["signature"].append(least.astype(np.uint8).tobytes())
        out["buckets"].append(bands(least, rule) if len(held) else [])
    out["buckets"] = pa.array(out["buckets"], type=pa.list_(pa.int64()))
    return out


def _alike(pairs: DataFrame, signatures: DataFrame, rule: Rule) -> DataFrame:
    """The pairs (``a, b``) whose sizes and signatures allow a link."""
    side = lambda name: signatures.select(
        F.col("id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("signature").alias(f"s_{name}")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint8).reshape(-1, rule.bands * rule.rows)
                for c in ("s_a", "s_b")
            )
            yield batch.select(["a", "b"]).filter(pa.array((one == other).sum(axis=1) >= rule.least_minima))

    sized = pairs.join(side("a"), "a").join(side("b"), "b").where(
        100 * F.least("n_a", "n_b") >= rule.percent * F.greatest("n_a", "n_b")
    )
    return sized.select("a", "b", "s_a", "s_b").mapInArrow(run, "a bigint, b bigint")


def _confirm(pairs: DataFrame, sets: DataFrame, rule: Rule) -> DataFrame:
    """The pairs (``a, b``) whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sure = []
            for one, other in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist(), strict=True):
                both = np.sort(np.frombuffer(one + other, dtype=np.uint64))
                common = int((both[1:] == both[:-1]).sum())
                sure.append(100 * common >= rule.percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(sure, type=pa.bool_()))

    joined = pairs.join(sets.select(F.col("id").alias("a"), F.col("held").alias("x")), "a")
    joined = joined.join(sets.select(F.col("id").alias("b"), F.col("held").alias("y")), "b")
    return joined.select("a", "b", "x", "y").mapInArrow(run, "a bigint, b bigint")


def _differences(around: DataFrame, sets: DataFrame, rule: Rule) -> DataFrame:
    """The shingles in which each text of ``around`` (``centre, id, component``) differs from its centre.

    With sizes m and n, two texts are linked if they differ in at most
    (100 - p) / (100 + p) * (m + n) shingles, where p is the rule's percentage. ``excess`` carries a
    text's part of that rule in whole numbers: a linked pair shares at least the sum of its two
    ``excess`` / (2 * (100 + p)) differences. ``first`` is how many of a text's differences, in any order
    common to all texts, must hold one that it shares with a linked text of another component.
    """
    gap, both = 100 - rule.percent, 100 + rule.percent

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "x"):
                rows, apart = [], []
                for own, middle in zip(part.column("x").to_pylist(), part.column("y").to_pylist(), strict=True):
                    own, middle = np.frombuffer(own, dtype=np.int64), np.frombuffer(middle, dtype=np.int64)
                    shingle = np.setxor1d(own, middle, assume_unique=True)
                    excess = both * len(shingle) - gap * len(own)
                    if excess <= gap * len(middle):  # linked to the centre, so its partner is not
                        least = -(-(excess + gap * len(middle) + 1) // (2 * both))
                    else:
                        least = -(-(excess - gap * (100 * len(own) // rule.percent)) // both)
                    rows.append((len(shingle), excess, len(shingle) - max(1, least) + 1))
                    apart.append(shingle)
                told = np.repeat(np.array(rows, dtype=np.int64), [len(a) for a in apart], axis=0)
                at = pa.array(np.repeat(np.arange(len(apart)), [len(a) for a in apart]))
                columns = [part.column(c).take(at) for c in ("centre", "id", "component")]
                columns += [pa.array(np.concatenate(apart)), *(pa.array(told[:, i].copy()) for i in range(3))]
                yield pa.RecordBatch.from_arrays(
                    columns, names=["centre", "id", "component", "shingle", "total", "excess", "first"]
                )

    joined = around.join(sets.select("id", F.col("held").alias("x")), "id")
    joined = joined.join(sets.select(F.col("id").alias("centre"), F.col("held").alias("y")), "centre")
    return joined.select("centre", "id", "component", "x", "y").mapInArrow(
        run, "centre bigint, id bigint, component bigint, shingle bigint, total bigint, excess bigint, first bigint"
    )


def _across(member: DataFrame, picks: DataFrame, sets: DataFrame, component: DataFrame, rule: Rule) -> DataFrame:
    """Pairs (``id, pick``) that share a bucket, are in different components and may be similar; each pair once.

    The bucket's first pick is its centre. Of a linked pair in different components, one text at least is
    not linked to the centre, and then the two share differences from it. They meet on the
    rarest of these, so texts that each differ from the centre in their own way never make a pair.
    """
    component = component.withColumnRenamed("node", "id")
    placed = member.join(component, "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("component"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    centres = picks.where("rank = 1").select("bucket", F.col("pick").alias("centre")).join(mixed, "bucket")
    around = placed.join(centres, "bucket").select("centre", "id", "component").distinct()

    apart = stage(_differences(around, sets, rule), "centre_differences")
    known = apart.groupBy("centre", "shingle").agg(
        F.count(F.lit(1)).alias("n"), F.min("component").alias("lo"), F.max("component").alias("hi")
    )
    place = F.row_number().over(Window.partitionBy("centre", "id").orderBy("n", "shingle"))
    one = apart.join(known, ["centre", "shingle"]).withColumn("place", place).where("place <= first AND lo < hi")
    one = stage(
        one.select("centre", "shingle", "id", "component", "excess", (F.col("total") - F.col("place")).alias("later")),
        "rare_differences",
    )
    other = one.select(*[F.col(c).alias(f"other_{c}") for c in one.columns])
    return one.join(
        other,
        (F.col("centre") == F.col("other_centre"))
        & (F.col("shingle") == F.col("other_shingle"))
        & (F.col("component") < F.col("other_component"))
        # The first difference that two texts share is followed by all others that they share.
        & (2 * (100 + rule.percent) * (1 + F.least("later", "other_later")) >= F.col("excess") + F.col("other_excess")),
    ).select("id", F.col("other_id").alias("pick")).distinct()


def _marked(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is in ``ids``, which are distinct.

    A bitmap of hashed ids, of fixed size and so safe to broadcast, first drops most
    other rows where they are read. Only the texts that remain are shuffled for the exact test,
    an inner join, as Spark would move a semi join in front of the bitmap.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS))
    place = F.bitmap_bit_position(slot)
    bits = ids.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(place).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    likely = docs.join(F.broadcast(bits), F.bitmap_bucket_number(slot) == F.col("part"))
    likely = likely.where(F.getbit(byte, (place % 8).cast("int")) == 1).select(*docs.columns)
    return likely.join(ids, "doc_id").select(*docs.columns)


def near_texts(docs: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id, text``).

    Two documents are linked if they share ``percent`` of all their shingles.

    Documents without words, NULL texts included, link with nothing. Rows that repeat
    an id count as one document for the component and appear as often as given; ids
    must not be NULL for a row to be linked.
    """
    rule = link_rule(percent)
    docs = docs.select("doc_id", "text")
    columns = "n_shingles bigint, digest binary, signature binary, buckets array<bigint>"
    signed = stage(map_texts(docs, "text", lambda: partial(_signatures, rule=rule), columns), "minhash_signatures")
    classes = signed.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"),
        F.first("buckets").alias("buckets"),
    )
    classes = stage(classes.where("id IS NOT NULL"), "minhash_classes")

    member = classes.select("id", F.explode("buckets").alias("bucket"))
    shared = member.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    member = stage(member.join(shared, "bucket"), "minhash_buckets")
    met = member.groupBy("id").agg(F.sum("n").alias("met"))
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("met"), "id"))
    picks = member.join(met, "id").select("bucket", F.col("id").alias("pick"), rank.alias("rank")).where(F.col("rank") <= PICKS)

    involved = member.select("id").distinct()
    signatures = stage(classes.select("id", "n_shingles", "signature").join(involved, "id"), "candidate_signatures")

    def hold():
        return lambda texts: {"held": [shingles(t).tobytes() for t in texts]}

    sets = map_texts(_marked(docs, involved.withColumnRenamed("id", "doc_id")), "text", hold, "held binary")
    sets = stage(sets.withColumnRenamed("doc_id", "id").dropDuplicates(["id"]), "shingle_sets")

    pair = [F.greatest("id", "pick").alias("a"), F.least("id", "pick").alias("b")]
    compared = stage(member.join(picks, "bucket").where("id <> pick").select(*pair).distinct(), "compared_pairs")
    first = stage(_confirm(_alike(compared, signatures, rule), sets, rule), "near_links")

    rest = _across(member, picks, sets, connected_components(first), rule).select(*pair)
    rest = rest.join(compared, ["a", "b"], "left_anti")
    second = stage(_confirm(_alike(rest, signatures, rule), sets, rule), "near_links")

    component = connected_components(first.unionByName(second)).withColumnRenamed("node", "id")
    ranked = classes.join(component, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    return signed.join(ranked, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.col("doc_id") == F.coalesce("component_id", "doc_id")).alias("kept"),
    )


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_texts(read(spark, folder, "documents", "doc_id", "text"))
