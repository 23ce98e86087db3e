"""Packing tokenised documents into sequences of a fixed length.

Documents longer than a sequence are cut into full sequences and a rest. A
grouping genetic algorithm then puts the pieces together: a solution is a list
of bins (sequences), and crossover injects whole well-filled bins of one parent
into the other, removes the bins that share pieces with them, and places the
displaced pieces by best fit.

Pieces are dealt into blocks of bounded size, and for each block several islands
evolve their own solutions. Between epochs each island's best solution moves to
the next island. All islands are rows of a DataFrame, so an epoch is one map over
them and a migration is one shuffle of piece lengths.
"""

from __future__ import annotations

import os
import random
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from bagdelta.llm.batches import map_texts, read, small_batches
from bagdelta.llm.cuts import strings, text_bytes
from bagdelta.llm.files import tokenizer_file
from bagdelta.sources.catalog import stage

SEQUENCE = 4096
END_OF_TEXT = 1
# Pieces that one block holds on average: enough that a block wastes under one sequence in thousands.
BLOCK_PIECES = 8_000
ISLANDS = 2
EPOCHS = 2
GENERATIONS = 3
# Distinct words whose ids a worker remembers.
WORD_CACHE = 400_000
# Words that the tokenizer gets at once.
ENCODED_AT_ONCE = 10_000


def _apart() -> np.ndarray:
    """Whether a text may be cut between bytes ``a`` and ``b``, at ``256 * a + b``.

    It may be cut beside blanks and line ends, and between an ASCII letter and another ASCII character. The
    apostrophe is no such character, as it may belong to the letters after it.
    """
    byte = np.arange(256)
    blank, letter = np.isin(byte, list(b" \t\n\r")), (byte | 0x20 >= 0x61) & (byte | 0x20 <= 0x7A) & (byte < 0x80)
    other = (byte < 0x80) & ~letter & (byte != 0x27)
    return (blank[:, None] | blank | letter[:, None] & other | other[:, None] & letter).ravel()


class WordEncoder:
    """Token ids of texts by a tokenizer that lower-cases and drops white space.

    Texts are cut into words where no token can span the cut, and each distinct word is encoded
    once. Most words are letters only. Such a word gives one token that ends a word, its
    last. So many of them are encoded as one text, by the tokenizer's model without its costly preparation of texts.
    """

    def __init__(self, vocabulary: bytes) -> None:
        self.tokenizer = Tokenizer.from_str(vocabulary.decode())
        self.tokenizer.encode_special_tokens = True
        self.plain = Tokenizer(self.tokenizer.model)  # shares the vocabulary
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        ])
        size = self.tokenizer.get_vocab_size()
        suffix = self.tokenizer.model.end_of_word_suffix
        self.last = np.array([(self.tokenizer.id_to_token(i) or "").endswith(suffix) for i in range(size)])
        self.apart = _apart()
        self._clear()

    def _clear(self) -> None:
        self.words = pa.array([], pa.string())
        self.ids = np.zeros(0, dtype="<u4")
        self.start = np.zeros(0, dtype=np.int64)
        self.size = np.zeros(0, dtype=np.int64)

    def _encoded(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words`` in turn, and how many each word has."""
        letters = pc.match_substring_regex(words, "^[A-Za-zÀ-ÖØ-öø-ÿ]+$").to_numpy(zero_copy_only=False)
        sizes, order, flat = np.zeros(len(words), dtype=np.int64), [], []
        for at in range(0, len(words), ENCODED_AT_ONCE):
            part = slice(at, at + ENCODED_AT_ONCE)
            plain, rest = at + np.flatnonzero(letters[part]), at + np.flatnonzero(~letters[part])
            joined = " ".join(pc.utf8_lower(words.take(pa.array(plain))).to_pylist())
            ids = np.array(self.plain.encode_batch_fast([joined], add_special_tokens=False)[0].ids, dtype="<u4")
            sizes[plain] = np.diff(np.flatnonzero(self.last[ids]), prepend=-1)
            coded = [e.ids for e in self.tokenizer.encode_batch_fast(words.take(pa.array(rest)).to_pylist(), add_special_tokens=False)]
            sizes[rest] = [len(i) for i in coded]
            flat += [ids, np.array([i for c in coded for i in c], dtype="<u4")]
            order += [np.repeat(plain, sizes[plain]), np.repeat(rest, sizes[rest])]
        if not flat:
            return np.zeros(0, dtype="<u4"), sizes
        return np.concatenate(flat)[np.argsort(np.concatenate(order), kind="stable")], sizes

    def _learn(self, words: pa.Array) -> None:
        ids, size = self._encoded(words)
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(size) - size])
        self.size = np.concatenate([self.size, size])
        self.ids = np.concatenate([self.ids, ids])
        self.words = pa.concat_arrays([self.words, words])

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Ids of each text."""
        data, bounds = text_bytes(pa.array(texts, pa.string()))
        cut = np.ones(len(data) + 1, dtype=bool)
        cut[1:-1] = self.apart[data[:-1].astype(np.uint16) * 256 + data[1:]]
        cut[bounds] = True
        start = np.flatnonzero(cut)
        if not len(data):
            return [np.zeros(0, dtype="<u4")] * len(texts)
        found = strings(data, start).dictionary_encode()
        wanted = found.dictionary
        place = pc.fill_null(pc.index_in(wanted, self.words), -1).to_numpy().copy()
        if len(self.words) + np.count_nonzero(place < 0) > WORD_CACHE:
            self._clear()
            place[:] = -1
        new = np.flatnonzero(place < 0)
        place[new] = len(self.words) + np.arange(len(new))
        self._learn(wanted.take(pa.array(new)))
        at = place[found.indices.to_numpy()]
        size = self.size[at]
        ends = np.cumsum(size)
        shift = np.repeat(self.start[at] - ends + size, size)
        ids = self.ids[shift + np.arange(len(shift))]
        # A text's ids end where those of its last word do.
        return np.split(ids, np.concatenate([[0], ends])[np.searchsorted(start, bounds[1:-1])])


def cut_pieces(docs: DataFrame, vocabulary: bytes, text: str = "text") -> DataFrame:
    """One row per piece: the columns of ``docs`` but ``text``, then ``piece, start, length, ids``.

    Each document's ids end with ``END_OF_TEXT``, so NULL and empty texts have one
    piece of length 1. ``ids`` is packed as little-endian unsigned 32-bit integers.
    """

    def make():
        # Spark's tasks already use all cores; more threads would only take memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = WordEncoder(vocabulary)

        def work(texts: list[str]) -> dict[str, list]:
            return {"ids": [np.append(i, END_OF_TEXT).astype("<u4").tobytes() for i in encoder.encode(texts)]}

        return work

    coded = map_texts(docs, text, make, "ids binary")
    n = (F.octet_length("ids") / 4).cast("int")
    pieces = F.explode(F.sequence(F.lit(0), F.floor((n - 1) / SEQUENCE).cast("int"))).alias("piece")
    kept = [c for c in coded.columns if c != "ids"]
    start = F.col("piece").cast("long") * SEQUENCE
    part = F.substring(F.col("ids"), (start * 4 + 1).cast("int"), F.lit(SEQUENCE * 4))
    return coded.select("*", pieces).select(
        *kept, "piece", start.alias("start"), (F.octet_length(part) / 4).cast("long").alias("length"), part.alias("ids")
    )


def best_fit(pieces: Sequence[int], length: Sequence[int], bins: list[list[int]], room: list[int]) -> None:
    """Put ``pieces``, longest first, each into the bin that it fills best; open bins as needed."""
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while a bin has r tokens of room
    for number, free in enumerate(room):
        if free:
            by_room.setdefault(free, []).append(number)
            rooms |= 1 << free
    for piece in sorted(pieces, key=length.__getitem__, reverse=True):
        need = length[piece]
        fitting = rooms >> need
        if fitting:
            free = need + (fitting & -fitting).bit_length() - 1
            number = by_room[free].pop()
            if not by_room[free]:
                rooms ^= 1 << free
        else:
            free, number = SEQUENCE, len(bins)
            bins.append([])
            room.append(SEQUENCE)
        bins[number].append(piece)
        room[number] = left = free - need
        if left:
            by_room.setdefault(left, []).append(number)
            rooms |= 1 << left


def crossover(giver: list[list[int]], taker: list[list[int]], length: Sequence[int], rng: random.Random) -> list[list[int]]:
    """Whole well-filled bins of ``giver``, the bins of ``taker`` untouched by them, the rest by best fit."""
    fill = [sum(map(length.__getitem__, b)) for b in giver]
    full = [b for b, f in zip(giver, fill, strict=True) if f == SEQUENCE or f > 0.98 * SEQUENCE and rng.random() < 0.5]
    taken = {p for b in full for p in b}
    bins, loose = [list(b) for b in full], []
    for b in taker:
        if taken.isdisjoint(b) and sum(map(length.__getitem__, b)) > 0.9 * SEQUENCE:
            bins.append(list(b))
        else:
            loose += [p for p in b if p not in taken]
    best_fit(loose, length, bins, [SEQUENCE - sum(map(length.__getitem__, b)) for b in bins])
    return bins


def evolve(length: Sequence[int], population: list[list[list[int]]], seed: int) -> list[list[int]]:
    """The best solution after some generations; it stops where no better one can exist."""
    rng, fewest = random.Random(seed), -(-sum(length) // SEQUENCE)
    while len(population) < 3:
        order = list(range(len(length)))
        first = rng.sample(order, len(order) // 10) if population else []
        bins, room, placed = [], [], set(first)
        best_fit(first, length, bins, room)
        best_fit([p for p in order if p not in placed], length, bins, room)
        population.append(bins)
        if len(bins) == fewest:
            return bins
    for _ in range(GENERATIONS):
        population.sort(key=len)
        if len(population[0]) == fewest:
            break
        best, second = population[:2]
        population[-2:] = crossover(best, second, length, rng), crossover(second, best, length, rng)
        population.append(best)
    return min(population, key=len)


def _bins(number_of: Sequence[int]) -> list[list[int]]:
    """Bins from the bin number of each piece."""
    bins: list[list[int]] = [[] for _ in range(max(number_of) + 1)]
    for piece, number in enumerate(number_of):
        bins[number].append(piece)
    return bins


def _epoch(seed: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                length = row.length.tolist()
                bins = evolve(length, [_bins(x) for x in row.elites], seed * 1_000 + row.island)
                number_of = np.empty(len(length), dtype=np.int32)
                for number, members in enumerate(bins):
                    number_of[members] = number
                yield pd.DataFrame({
                    "block": [row.block], "island": [row.island], "length": [row.length],
                    "best": [number_of], "bins": [len(bins)],
                })

    return run


def pack(pieces: DataFrame, keys: Sequence[str], block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """``keys`` of every piece with its ``sequence_id`` and ``offset``; ``pieces`` has ``keys`` and ``length``.

    Blocks hold ``block_pieces`` pieces on average, dealt by a hash of the keys, so
    no block grows with the table. An empty table gives an empty result. Repeated
    rows are placed one by one.
    """
    blocks = max(1, round(pieces.count() / block_pieces))
    block = F.pmod(F.xxhash64(*keys), F.lit(blocks)).cast("int").alias("block")
    member = F.struct(F.col("length").cast("int").alias("length"), *keys)
    lists = stage(pieces.groupBy(block).agg(F.sort_array(F.collect_list(member)).alias("pieces")), "packing_blocks")
    islands = lists.select(
        "block",
        F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
        F.col("pieces.length").alias("length"),
        F.array().cast("array<array<int>>").alias("elites"),
    ).repartition("block", "island")
    for number in range(EPOCHS):
        evolved = stage(
            islands.mapInPandas(_epoch(number), "block int, island int, length array<int>, best array<int>, bins int"),
            "packing_epoch",
        )
        newcomers = evolved.select(
            "block", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("best").alias("newcomer")
        )
        islands = evolved.join(newcomers, ["block", "island"]).select(
            "block", "island", "length", F.array("best", "newcomer").alias("elites")
        )
    best = evolved.groupBy("block").agg(F.min_by("best", "bins").alias("best"))
    placed = (
        lists.join(best, "block")
        .select("block", F.explode(F.arrays_zip("pieces", "best")).alias("p"))
        .select("block", F.col("p.best").alias("bin"), "p.pieces.*")
    )
    before = Window.partitionBy("block", "bin").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(
        *keys,
        (F.col("block").cast("long") * 2**32 + F.col("bin")).alias("sequence_id"),
        F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long").alias("offset"),
    )


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return pack_documents(read(spark, folder, "documents", "doc_id", "text"), tokenizer_dir)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of ``docs`` (``doc_id, text``) with a digest of their ids and their place in a sequence."""
    pieces = cut_pieces(docs.select("doc_id", "text"), tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    row = F.monotonically_increasing_id().alias("row")
    with small_batches(docs.sparkSession):
        pieces = stage(
            pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), row), "packing_pieces"
        )
    places = pack(pieces, ["row"])
    return pieces.join(places, "row").select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
