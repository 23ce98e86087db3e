"""Removal of repeated passages: bytes covered by a 100-byte string that begins earlier too.

1. Texts are packed into slices of some megabytes.
2. Every window of 100 bytes has an anchor, the 32-byte gram in it with the least hash.
   Equal windows have equal anchors, so only windows whose anchor occurs twice can repeat.
   Each slice names its anchors once, and hashed shards find those that several slices have.
   A frequent phrase with varying text around it would send all its contexts to one shard.
   The windows of such anchors are named by their whole text instead, which spreads them
   over all shards and leaves one of each per slice.
3. The text around repeated anchors is sent to the anchor's shard, after each slice has
   settled its own equal contexts, so a passage that is everywhere reaches its shard once
   per slice. Shards sort all windows by induced suffix sorting and find those that repeat.
4. The slices' texts are cut accordingly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bagdelta.llm.batches import read, slices, tidy
from bagdelta.llm.induced_sort import Context, SuffixQueue, later_windows
from bagdelta.llm.shingles import mix, prefix_hashes, span_hashes
from bagdelta.sources.catalog import stage

WINDOW = 100
GRAM = 32
# Text per shard, on average.
SHARD_BYTES = 16 << 20
# Contexts that are sorted together. Anchors with more are split into their windows.
GROUP = 20_000
# Windows whose anchors are looked for at once, and the hash bits that give way to a gram's place among them.
BLOCK = 1 << 18
_PLACE = np.uint64((1 << 19) - 1)
_FIRST = -(2**63)


def _pack(docs: DataFrame) -> DataFrame:
    """One row per slice: ``slice, ids, ends, n_bytes, text`` (compressed) and ``rest``, documents by ascending id.

    ``rest`` holds the documents' columns but the text, as an Arrow stream.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text"):
                ids = np.array([_FIRST if i is None else i for i in part.column("doc_id").to_pylist()], dtype="<i8")
                order = np.argsort(ids, kind="stable")
                part = part.take(pa.array(order))
                texts = [(t or "").encode("utf-8", "surrogatepass") for t in part.column("text").to_pylist()]
                ends = np.cumsum([len(t) for t in texts]).astype("<i8")
                rest = part.drop_columns(["text"])
                stream = pa.BufferOutputStream()
                with pa.ipc.new_stream(stream, rest.schema) as writer:
                    writer.write_batch(rest)
                yield pa.RecordBatch.from_pydict({
                    "slice": pa.array([number], type=pa.int64()), "ids": [ids[order].tobytes()], "ends": [ends.tobytes()],
                    "n_bytes": pa.array([int(ends[-1])], type=pa.int64()),
                    "text": [zstandard.ZstdCompressor(level=3).compress(b"".join(texts))],
                    "rest": [stream.getvalue().to_pybytes()],
                })
                number += 1

    return docs.mapInArrow(tidy(run), "slice bigint, ids binary, ends binary, n_bytes bigint, text binary, rest binary")


def _least_grams(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every gram of ``raw``, and for each window the place of its gram with the least hash."""
    gram, factor, reach = raw.astype(np.uint64) + np.uint64(1), np.array([0x9E3779B97F4A7C15], dtype=np.uint64), 1
    while reach < GRAM:
        gram = gram[:-reach] * factor + gram[reach:]
        factor, reach = factor * factor, 2 * reach
    gram = mix(gram)
    least = (gram & ~_PLACE) | np.arange(len(gram), dtype=np.uint64)
    reach, width = 1, WINDOW - GRAM + 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[: len(least) - (width - reach)], least[width - reach :])
    return gram, (least & _PLACE).astype(np.int64)


def _runs(place: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of neighbouring windows with the same anchor begin, and where each ends."""
    if not len(place):
        return place, place
    new = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (first[1:] != last[:-1] + 1)]))
    return new, np.append(new[1:], len(place)) - 1


class Slice:
    """The text of a slice with its anchors and the windows that belong to each."""

    def __init__(self, row: dict, anchors: bool = True) -> None:
        self.number = row["slice"]
        self.ids = np.frombuffer(row["ids"], dtype="<i8")
        self.ends = np.frombuffer(row["ends"], dtype="<i8")
        self.text = zstandard.ZstdDecompressor().decompress(row["text"], max_output_size=max(1, row["n_bytes"]))
        self._prefix = None
        if anchors:
            self._find_anchors()

    def _find_anchors(self) -> None:
        """``first, last``: starts of the first and last window of each anchor; ``at``: its place; ``gram``: its hash."""
        raw = np.frombuffer(self.text, dtype=np.uint8)
        begins = np.append(0, self.ends[:-1])
        long = self.ends - begins >= WINDOW
        change = np.zeros(len(raw) + 1, dtype=np.int8)
        change[begins[long]] += 1
        change[self.ends[long] - WINDOW + 1] -= 1
        inside = np.cumsum(change, dtype=np.int8)
        found = [np.zeros((3, 0), dtype=np.int64)]
        grams = [np.zeros(0, dtype=np.uint64)]
        for at in range(0, len(raw) - WINDOW + 1, BLOCK):
            end = min(at + BLOCK, len(raw) - WINDOW + 1)
            start = np.flatnonzero(inside[at:end])
            if len(start):
                gram, place = _least_grams(raw[at : end + WINDOW - 1])
                place = place[start]
                new, last = _runs(place, start, start)
                found.append(np.stack([start[new], start[last], place[new]]) + at)
                grams.append(gram[place[new]])
        first, last, place = np.concatenate(found, axis=1)
        new, end = _runs(place, first, last)
        self.first, self.last, self.at = first[new], last[end], place[new]
        self.gram = np.concatenate(grams)[new]

    def _texts(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of the text from each ``first`` to its ``end``."""
        if self._prefix is None:
            self._prefix = prefix_hashes(np.frombuffer(self.text, dtype=np.uint8))
        return span_hashes(self._prefix, first, end)

    def _contexts(self, some: np.ndarray) -> np.ndarray:
        """A hash of the context of each of ``some`` anchors: its text, and where the anchor is in it."""
        first, end = self.first[some], self.last[some] + WINDOW
        whole = self._texts(first, end)
        return mix(whole + ((end - first) * 256 + self.at[some] - first).astype(np.uint64)) ^ self.gram[some]

    def tally(self) -> tuple[np.ndarray, np.ndarray]:
        """The different anchors, and how many different contexts each has."""
        grams, kind, count = np.unique(self.gram, return_inverse=True, return_counts=True)
        some = np.flatnonzero(count[kind] > 1)
        if len(some):
            _, kept = np.unique(self._contexts(some), return_index=True)
            count = np.where(count > 1, np.bincount(kind[some[kept]], minlength=len(count)), 1)
        return grams, count

    def split(self, frequent: np.ndarray) -> np.ndarray:
        """Make each window of ``frequent`` anchors an anchor of its own, named by its text; returns the new names."""
        many = np.isin(self.gram, frequent)
        size = (self.last - self.first + 1)[many]
        start = np.repeat(self.first[many] - np.cumsum(size) + size, size) + np.arange(size.sum())
        if not len(start):
            return np.zeros(0, dtype=np.uint64)
        gram = self._texts(start, start + WINDOW)
        first = np.concatenate([self.first[~many], start])
        order = np.argsort(first, kind="stable")
        self.first = first[order]
        self.last = np.concatenate([self.last[~many], start])[order]
        self.at = np.concatenate([self.at[~many], start])[order]
        self.gram = np.concatenate([self.gram[~many], gram])[order]
        return np.unique(gram)

    def contexts(self, elsewhere: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Anchors to send to their shards, and anchors whose windows all repeat within the slice.

        ``elsewhere`` holds the grams that other slices have too.
        """
        if not len(self.gram):
            return self.at, self.at
        _, kind, count = np.unique(self.gram, return_inverse=True, return_counts=True)
        shared = np.isin(self.gram, elsewhere)
        some = np.flatnonzero(shared | (count[kind] > 1))
        _, kept = np.unique(self._contexts(some), return_index=True)
        settled = np.ones(len(some), dtype=bool)
        settled[kept] = False
        left = np.bincount(kind[some[kept]], minlength=len(count))
        kept = some[np.sort(kept)]
        return kept[shared[kept] | (left[kind[kept]] > 1)], some[settled]


def _shared_anchors(packed: DataFrame, shards: int, group: int, frequent: np.ndarray | None = None) -> DataFrame:
    """``slice, grams, frequent``: for each slice, anchors that another slice has too.

    ``frequent`` names, once each, the anchors with more than ``group`` different contexts in
    all. If they are given, only the windows that they are split into are looked at.
    """

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part = Slice(batch.slice(row, 1).to_pylist()[0])
                if frequent is None:
                    grams, count = part.tally()
                else:
                    grams = part.split(frequent)
                    count = np.ones(len(grams), dtype=np.int64)
                shard = (grams % np.uint64(shards)).astype(np.int64)
                order = np.argsort(shard, kind="stable")
                found, begins = np.unique(shard[order], return_index=True)
                if len(found):
                    held = [(grams[rows], count[rows]) for rows in np.split(order, begins[1:])]
                    yield pa.RecordBatch.from_pydict({
                        "shard": pa.array(found, type=pa.int64()), "slice": pa.array([part.number] * len(found), type=pa.int64()),
                        "grams": [g.tobytes() for g, _ in held],
                        "more": [np.stack([g[n > 1], n[n > 1].astype(np.uint64) - np.uint64(1)], axis=1).tobytes() for g, n in held],
                    })

    def meet(table: pa.Table) -> pa.Table:
        held = [np.frombuffer(g, dtype=np.uint64) for g in table.column("grams").to_pylist()]
        more = np.frombuffer(b"".join(table.column("more").to_pylist()), dtype=np.uint64).reshape(-1, 2)
        every, count = np.unique(np.concatenate(held), return_counts=True)
        twice = every[count > 1]
        np.add.at(count, np.searchsorted(every, more[:, 0]), more[:, 1].astype(np.int64))
        often = every[count > group] if frequent is None else every[:0]
        return pa.table({
            "slice": table.column("slice"),
            "grams": pa.array([g[np.isin(g, twice)].tobytes() for g in held], type=pa.binary()),
            "frequent": pa.array([often.tobytes(), *[b""] * (len(held) - 1)], type=pa.binary()),
        })

    named = packed.mapInArrow(tidy(name), "shard bigint, slice bigint, grams binary, more binary")
    return named.groupBy("shard").applyInArrow(meet, "slice bigint, grams binary, frequent binary")


def _send_contexts(packed: DataFrame, shards: int, group: int = GROUP) -> DataFrame:
    """``shard, slice, contexts, places``: what each slice sends to the shards, or has settled itself."""
    shared = stage(_shared_anchors(packed, shards, group), "shared_anchors")
    # Each stands for more than ``group`` contexts, so they are few.
    often = shared.where(F.octet_length("frequent") > 0).select("frequent").collect()
    frequent = np.frombuffer(b"".join(bytes(r["frequent"]) for r in often), dtype=np.uint64)
    if len(frequent):
        shared = shared.unionByName(_shared_anchors(packed, shards, group, frequent))
    shared = shared.groupBy("slice").agg(F.collect_list("grams").alias("grams"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                own = batch.slice(row, 1).to_pylist()[0]
                part = Slice(own)
                part.split(frequent)
                out = _send(part, np.frombuffer(b"".join(own["grams"] or []), dtype=np.uint64), shards)
                yield pa.RecordBatch.from_arrays([
                    pa.array(out["shard"], type=pa.int64()), pa.array(out["slice"], type=pa.int64()),
                    pa.array(out["contexts"], type=pa.binary()), pa.array(out["places"], type=pa.binary()),
                ], names=["shard", "slice", "contexts", "places"])

    return packed.join(shared, "slice", "left").mapInArrow(tidy(send), "shard bigint, slice bigint, contexts binary, places binary")


def _send(part: Slice, elsewhere: np.ndarray, shards: int) -> dict[str, list]:
    """Rows for the shards: contexts by shard, and what the slice settled itself (``contexts`` is NULL)."""
    sent, settled = part.contexts(elsewhere)
    out: dict[str, list] = {"shard": [part.number % shards], "slice": [part.number], "contexts": [None], "places": [None]}
    out["places"] = [np.stack([part.first[settled], part.last[settled]], axis=1).astype("<i8").tobytes()]
    shard = (part.gram[sent] % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    found, begins = np.unique(shard[order], return_index=True)
    doc = part.ids[np.searchsorted(part.ends, part.at[sent], side="right")] if len(sent) else sent
    for number, rows in zip(found, np.split(order, begins[1:]), strict=False):
        own = sent[rows]
        table = np.stack([
            part.gram[own].view(np.int64), doc[rows], part.at[own], part.first[own], part.last[own],
        ], axis=1).astype("<i8")
        texts = b"".join(part.text[a:b] for a, b in zip(part.first[own], part.last[own] + WINDOW, strict=True))
        out["shard"].append(int(number))
        out["slice"].append(part.number)
        out["contexts"].append(zstandard.ZstdCompressor(level=1).compress(texts))
        out["places"].append(table.tobytes())
    return out


def _sort_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``slice, starts``: first and last starts of windows that begin earlier elsewhere."""
    queue = SuffixQueue()
    for batch in batches:
        for row in batch.to_pylist():
            if row["contexts"] is None:
                yield pa.RecordBatch.from_pydict({"slice": pa.array([row["slice"]], type=pa.int64()), "starts": [row["places"]]})
                continue
            text, at = zstandard.ZstdDecompressor().decompress(row["contexts"]), 0
            for gram, doc, place, first, last in np.frombuffer(row["places"], dtype="<i8").reshape(-1, 5).tolist():
                middle, end = at + place - first, at + last + WINDOW - first
                queue.push(Context(gram, text[middle:end], text[at:middle], doc, row["slice"], place))
                at = end
    for group in queue.pop_groups(GROUP):
        rows, offsets = later_windows(group, WINDOW)
        if len(rows):
            source = np.array([c.source for c in group])[rows]
            start = np.array([c.at for c in group])[rows] - offsets
            order = np.lexsort((start, source))
            source, start = source[order], start[order]
            new = np.flatnonzero(np.concatenate([[True], (source[1:] != source[:-1]) | (start[1:] > start[:-1] + 1)]))
            runs = np.stack([start[new], start[np.append(new[1:], len(start)) - 1]], axis=1).astype("<i8")
            found, begins = np.unique(source[new], return_index=True)
            yield pa.RecordBatch.from_pydict({
                "slice": pa.array(found, type=pa.int64()), "starts": [r.tobytes() for r in np.split(runs, begins[1:])],
            })


def _cut(part: Slice, starts: np.ndarray, whole_characters: bool) -> dict[str, list]:
    """The documents of a slice without the bytes of the windows that begin at ``starts`` (first and last)."""
    change = np.zeros(len(part.text) + 1, dtype=np.int32)
    np.add.at(change, starts[:, 0], 1)
    np.add.at(change, starts[:, 1] + WINDOW, -1)
    covered = np.cumsum(change[:-1], dtype=np.int32) > 0
    raw = np.frombuffer(part.text, dtype=np.uint8)
    out: dict[str, list] = {"n_bytes": [], "kept": [], "spans": []}
    begin = 0
    for end in part.ends.tolist():
        own = covered[begin:end]
        if whole_characters and own.any():
            leads = (raw[begin:end] & 0xC0) != 0x80
            own = np.logical_and.reduceat(own, np.flatnonzero(leads))[np.cumsum(leads) - 1]
        edges = np.flatnonzero(np.diff(np.concatenate([[0], own.view(np.int8), [0]]))).reshape(-1, 2)
        out["n_bytes"].append(end - begin)
        out["kept"].append(raw[begin:end][~own].tobytes() if len(edges) else part.text[begin:end])
        out["spans"].append([{"start": a, "end": b} for a, b in edges.tolist()])
        begin = end
    return out


def without_repeats(docs: DataFrame, whole_characters: bool = False, group: int = GROUP) -> DataFrame:
    """``docs`` (``doc_id, text`` and others) with ``n_bytes, kept, spans`` in place of ``text``
    and of columns called so.

    ``kept`` has the bytes that remain, ``spans`` the removed ranges. With
    ``whole_characters`` a character goes only if all of its bytes do, so ``kept`` is
    still text. NULL texts are read as empty. A NULL id counts as the smallest. Rows that share an id are ordered by where
    they were read. Texts under 100 bytes stay whole. Phrases with more than ``group``
    different surroundings are spread over tasks.
    """
    docs = docs.drop("n_bytes", "kept", "spans")
    packed = stage(_pack(docs), "text_slices")
    shards = max(1, (packed.agg(F.sum("n_bytes")).first()[0] or 0) // SHARD_BYTES)
    sent = _send_contexts(packed.drop("rest"), shards, group)
    starts = sent.repartition(shards, "shard").mapInArrow(tidy(_sort_shards), "slice bigint, starts binary")
    starts = stage(starts, "repeated_windows").groupBy("slice").agg(F.collect_list("starts").alias("starts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for row in range(batch.num_rows):
                own = batch.slice(row, 1).to_pylist()[0]
                found = np.frombuffer(b"".join(own["starts"] or []), dtype="<i8").reshape(-1, 2)
                out = _cut(Slice(own, anchors=False), found, whole_characters)
                rest = pa.ipc.open_stream(own["rest"]).read_next_batch()
                yield pa.RecordBatch.from_arrays([
                    *rest.columns, pa.array(out["n_bytes"], type=pa.int64()),
                    pa.array(out["kept"], type=pa.binary()), pa.array(out["spans"], type=types),
                ], names=[*rest.schema.names, "n_bytes", "kept", "spans"])

    new = StructType.fromDDL("n_bytes bigint, kept binary, spans array<struct<start: bigint, end: bigint>>")
    schema = StructType([*docs.drop("text").schema, *new])
    return packed.join(starts, "slice", "left").mapInArrow(tidy(cut), schema)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What repeats in every document, and a digest of what remains."""
    return without_repeats(read(spark, folder, "documents", "doc_id", "text")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
