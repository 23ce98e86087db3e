"""Near-duplicate embeddings by cosine, from products of int8 tiles.

Vectors are scaled to length 1 and rounded to 8-bit integers. The product of two tiles
of such vectors gives every cosine up to an error that the lengths of the rounding
residues bound. Only pairs that may reach the threshold within that bound are computed
again in double precision, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement, product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from bagdelta.llm.batches import read
from bagdelta.llm.components import connected_components
from bagdelta.sources.catalog import stage

LEAST_COSINE = 0.95
# Vectors per tile, and bytes of vectors that are sent together. Every pack meets every other,
# so larger packs are sent less often; a task compares two packs tile by tile.
TILE = 2_048
PACK_BYTES = 8 << 20


def _usable(vectors: DataFrame, vector: str, kind: str) -> DataFrame:
    """``vec_id, packed``: the vector's bytes as numbers of type ``kind``; NULL where it can have no cosine."""
    x = F.col(vector).cast("array<double>")
    usable = F.exists(x, lambda v: v != 0) & F.forall(
        x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [None if v is None else np.array(v, dtype=kind).tobytes() for v in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, type=pa.binary())], names=["vec_id", "packed"])

    return vectors.select("vec_id", F.when(usable, x).alias("x")).mapInArrow(run, "vec_id bigint, packed binary")


class Tile:
    """Unit vectors of a tile, their 8-bit form and the size of what rounding took."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray, raw: np.ndarray) -> None:
        self.ids, self.copies = ids, copies
        raw = raw.astype(np.float64)
        raw = raw / np.abs(raw).max(axis=1, keepdims=True)
        self.unit = raw / np.sqrt((raw**2).sum(axis=1, keepdims=True))
        self.scale = np.abs(self.unit).max(axis=1) / 127
        small = np.rint(self.unit / self.scale[:, None]).astype(np.int8)
        self.lost = np.sqrt(((self.unit - small * self.scale[:, None]) ** 2).sum(axis=1))
        # Products of 8-bit integers are whole numbers that 32-bit floats add up exactly.
        self.small = small.astype(np.float32)


def links(a: Tile, b: Tile, least: float = LEAST_COSINE) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs with a cosine of at least ``least``."""
    # |cos - product| <= |rest of a| * |b| + |rounded a| * |rest of b|, with |b| = 1; the last term covers float32.
    bound = a.lost + (1 + a.lost) * b.lost.max() + 1e-5
    rough = a.small @ b.small.T
    rough *= b.scale.astype(np.float32)
    rows, columns = np.nonzero(rough >= ((least - bound) / a.scale).astype(np.float32)[:, None])
    sure = np.zeros(len(rows), dtype=bool)
    for at in range(0, len(rows), 50_000):
        part = slice(at, at + 50_000)
        sure[part] = np.einsum("ij,ij->i", a.unit[rows[part]], b.unit[columns[part]]) >= least
    return rows[sure], columns[sure]


def _tiles(ids: bytes, copies: bytes, vectors: bytes, kind: str) -> list[Tile]:
    """The tiles of a pack."""
    numbers, times = np.frombuffer(ids, dtype="<i8"), np.frombuffer(copies, dtype="<i8")
    raw = np.frombuffer(vectors, dtype=kind).reshape(len(numbers), -1)
    return [Tile(numbers[at : at + TILE], times[at : at + TILE], raw[at : at + TILE]) for at in range(0, len(numbers), TILE)]


def _linked(a: Tile, b: Tile) -> pd.DataFrame:
    """Per vector of two tiles, or of one: its links, and a vector of the same group within them."""
    rows, columns = links(a, b)
    if a is b:
        other = rows != columns
        rows, columns = rows[other], columns[other]
        ids, count = a.ids, np.bincount(rows, weights=a.copies[columns], minlength=len(a.ids))
    else:
        ids = np.concatenate([a.ids, b.ids])
        count = np.concatenate([
            np.bincount(rows, weights=b.copies[columns], minlength=len(a.ids)),
            np.bincount(columns, weights=a.copies[rows], minlength=len(b.ids)),
        ])
        columns = columns + len(a.ids)
    group = ids.copy()
    while len(rows):
        least = np.minimum(group[rows], group[columns])
        if (least == group[rows]).all() and (least == group[columns]).all():
            break
        np.minimum.at(group, rows, least)
        np.minimum.at(group, columns, least)
    linked = count > 0
    return pd.DataFrame({"vec_id": ids[linked], "links": count[linked].astype(np.int64), "near": group[linked]})


def near_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Equal vectors are compared once and counted as often as they occur. Vectors that
    are NULL, zero, or hold NULL or a non-finite number link with nothing, and so do
    vectors of different lengths. Rows with a NULL id are compared and counted like others,
    but name no component: without any other id in it, ``component_id`` is NULL and the row is kept.
    """
    kind = "<f4" if isinstance(vectors.schema[vector].dataType.elementType, FloatType) else "<f8"
    packed = stage(_usable(vectors, vector, kind), "vectors")
    highest = packed.agg(F.max("vec_id")).first()[0] or 0
    # Vectors without an id get a number above all ids.
    number = F.coalesce("id", F.lit(highest) + 1 + F.monotonically_increasing_id())
    distinct = (
        packed.where("packed IS NOT NULL").groupBy("packed")
        .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("id", number)
    )
    distinct = stage(distinct, "distinct_vectors")
    count, size = distinct.agg(F.count(F.lit(1)), F.sum(F.octet_length("packed"))).first()
    # A few packs at least, so that small tables keep all cores busy.
    tiles = max(1, -(-(size or 0) // PACK_BYTES), min(8, -(-count // TILE)))
    tile = F.pmod(F.xxhash64("id"), F.lit(tiles)).cast("int").alias("tile")

    def gather(key: tuple, table: pa.Table) -> pa.Table:
        columns = table.to_pydict()
        as_bytes = lambda name: np.array(columns[name], dtype="<i8").tobytes()
        return pa.table({
            "size": pa.array([key[0].as_py()], type=pa.int32()), "tile": pa.array([key[1].as_py()], type=pa.int32()),
            "ids": [as_bytes("id")], "copies": [as_bytes("copies")], "vectors": [b"".join(columns["packed"])],
        })

    packs = (
        distinct.select(F.octet_length("packed").alias("size"), tile, "id", "copies", "packed")
        .groupBy("size", "tile")
        .applyInArrow(gather, "size int, tile int, ids binary, copies binary, vectors binary")
    )
    packs = stage(packs, "vector_tiles")
    partner = F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("partner")

    def compare(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        held = [_tiles(*row, kind) for row in frame[["ids", "copies", "vectors"]].itertuples(index=False)]
        if len(held) == 2:
            pairs = product(*held)
        else:  # a pack with itself, or one that has no partner among vectors of its length
            pairs = combinations_with_replacement(held[0], 2) if key[1] == key[2] else []
        return pd.concat([pd.DataFrame({"vec_id": [], "links": [], "near": []}, dtype="int64"), *(_linked(a, b) for a, b in pairs)])

    found = (
        packs.select("*", partner)
        .groupBy("size", F.least("tile", "partner").alias("low"), F.greatest("tile", "partner").alias("high"))
        .applyInPandas(compare, "vec_id bigint, links bigint, near bigint")
    )
    found = stage(found, "vector_links")
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("near").alias("b")))
    total = found.groupBy(F.col("vec_id").alias("id")).agg(F.sum("links").alias("links"))
    classes = (
        distinct.join(total, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "packed",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
        .withColumn("component_id", F.when(F.col("component_id") <= highest, F.col("component_id")))
    )
    return packed.join(classes, "packed", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"),
    )


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of every row of ``embeddings``."""
    return near_vectors(read(spark, folder, "embeddings", "vec_id", "embedding"))
