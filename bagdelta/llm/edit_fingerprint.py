"""Fingerprints of texts that follow edit distance: order MinHash.

A text's overlapping k-mers are numbered by occurrence, so that repeats count, and
hashed. The hash also deals them into slots. In each slot the smallest few are
selected, put back into the order in which the text has them, and hashed together.
Two texts agree in a slot only if they share the selected k-mers in the same order,
which moved or replaced passages break and a plain MinHash would not notice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bagdelta.llm.batches import read, slices
from bagdelta.sources.catalog import stage

KMER = 8
SLOT_BITS = 6
# K-mers selected in each slot.
SELECTED = 2
RESULT = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
])
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _order(values: np.ndarray) -> np.ndarray:
    """``np.argsort(values, kind="stable")``, but faster for hashes: positions take the place of their low bits."""
    low = np.uint64((1 << len(values).bit_length()) - 1)
    order = (np.sort((values & ~low) | np.arange(len(values), dtype=np.uint64)) & low).astype(np.int64)
    found = values[order]
    return order if (found[1:] >= found[:-1]).all() else np.argsort(values, kind="stable")


def fingerprint(text: str) -> str:
    """Four hex digits per slot; ``0000`` where the text has no k-mer for the slot.

    A text shorter than a k-mer counts as one k-mer, and an empty text has none.
    """
    grams = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64) + np.uint64(1)
    factor, reach = np.array([_ODD]), 1
    while len(grams) > reach and reach < KMER:
        grams = grams[:-reach] * factor + grams[reach:]
        factor, reach = factor * factor, reach * 2
    if reach < KMER:
        grams = grams[:1] * _ODD + np.uint64(len(text))
    slots = np.zeros(1 << SLOT_BITS, dtype=np.uint64)
    if text:
        hashed = _mix(grams)
        place = _order(hashed)
        gram = hashed[place]
        begins = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]]))
        occurrence = np.arange(len(gram)) - np.repeat(begins, np.diff(np.append(begins, len(gram))))
        # Positions only order what is selected. No hash may depend on them or on the text's length.
        keys = _mix(gram + occurrence.astype(np.uint64) * _ODD)
        least = _order(keys)
        keys, at = keys[least], place[least]
        bounds = np.searchsorted(keys, np.arange(1 << SLOT_BITS, dtype=np.uint64) << np.uint64(64 - SLOT_BITS))
        ends = np.append(bounds[1:], len(keys))
        chosen = bounds[:, None] + np.arange(SELECTED)
        there = chosen < ends[:, None]
        chosen = np.minimum(chosen, len(keys) - 1)
        order = np.argsort(np.where(there, at[chosen], len(keys)), axis=1, kind="stable")
        values = np.take_along_axis(np.where(there, keys[chosen], np.uint64(0)), order, axis=1)
        for column in range(SELECTED):
            slots = _mix(slots * _ODD + values[:, column] + np.uint64(column + 1))
        slots = np.where(there.any(axis=1), slots % np.uint64(0xFFFF) + np.uint64(1), np.uint64(0))
    return slots.astype(">u2").tobytes().hex()


def likeness(one: str, other: str) -> float:
    """Share of the slots in use that agree, from 0 to 1; two empty texts are alike."""
    a, b = (np.frombuffer(bytes.fromhex(x), dtype=">u2") for x in (one, other))
    used = (a > 0) | (b > 0)
    return float(((a == b) & used).sum() / used.sum()) if used.any() else 1.0


def edited(text: str, other: str) -> str:
    """``text`` with its last half replaced by as much of the beginning of ``other``."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


def _compared(rows: list[tuple]) -> dict[str, pa.Array]:
    """The result's columns for ``rows``: an id, its text and fingerprint, and those of the text that comes next."""
    out = []
    for doc_id, text, mark, other, other_mark in rows:
        changed = edited(text, other)
        changed_mark = fingerprint(changed)
        digest = hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest()
        out.append((doc_id, len(text), digest, mark, changed_mark, likeness(mark, changed_mark), likeness(mark, other_mark)))
    return {f.name: pa.array(c, type=f.type) for f, c in zip(RESULT, zip(*out, strict=True), strict=True)}


def _within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the neighbours in a sorted partition; a last row holds its number and its first and last text."""
    edges = [pa.field("part", pa.int32()), pa.field("first", pa.string()), pa.field("last", pa.string())]
    schema = pa.schema([*RESULT, *edges])
    first = last = None
    for batch in batches:
        for part in slices(batch, "text"):
            rows = []
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                text = text or ""
                mark = fingerprint(text)
                if last is None:
                    first = text
                else:
                    rows.append((*last, text, mark))
                last = doc_id, text, mark
            if rows:
                found = _compared(rows)
                yield pa.RecordBatch.from_pydict(found | {f.name: pa.nulls(len(rows), f.type) for f in edges}, schema=schema)
    if last is not None:
        edge = {"doc_id": last[0], "part": TaskContext.get().partitionId(), "first": first, "last": last[1]}
        yield pa.RecordBatch.from_pylist([edge], schema=schema)


def _between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the last text of each partition with the first of the next one."""
    for batch in batches:
        for row in range(batch.num_rows):
            doc_id, text, other = (column[row].as_py() for column in batch.columns)
            found = _compared([(doc_id, text, fingerprint(text), other, fingerprint(other))])
            yield pa.RecordBatch.from_pydict(found, schema=RESULT)


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of ``docs`` (``doc_id, text``) and of their edited texts, and how alike they are.

    The next document is the one with the next larger id; after the last comes the first.
    NULL texts are read as empty, a NULL id is the smallest, and rows that share an id are ordered by their text.
    """
    order = F.col("doc_id").asc_nulls_first()
    names = RESULT.names
    columns = (
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double"
    )
    ranges = docs.select("doc_id", "text").repartitionByRange(order).sortWithinPartitions(order, "text")
    found = stage(ranges.mapInArrow(_within, f"{columns}, part int, first string, last string"), "fingerprints")
    edges = found.where("part IS NOT NULL")
    # One small row per partition, so a window over all of them is small too.
    every = Window.orderBy("part")
    after = F.coalesce(F.lead("part").over(every), F.first("part").over(every)).alias("after")
    met = (
        edges.select("part", after)
        .join(edges.select("part", "doc_id", "last"), "part")
        .join(edges.select(F.col("part").alias("after"), "first"), "after")
        .select("doc_id", "last", "first")
    )
    return found.where("part IS NULL").select(*names).unionByName(met.mapInArrow(_between, columns))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, of its edited text, and their likeness."""
    return compare_with_next(read(spark, folder, "documents", "doc_id", "text"))
