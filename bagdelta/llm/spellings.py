"""Spelling variants: words that differ by one letter, and the form that a rare one most likely stands for.

Words that are one edit apart share their first or their last half, as an edit touches only one of
them. Words are therefore compared within blocks of one half and two neighbouring lengths. In
a block, each word is a row of letter counts. A matrix product gives all squared distances
between rows: an inserted or deleted letter makes 1, a replaced one 2. Only pairs at most 2 apart are
looked at letter by letter.

Large blocks are cut into tiles, and every two tiles are compared in a task of their own.
Tasks return one row per word, not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bagdelta.llm.cuts import strings, text_bytes, word_counts
from bagdelta.sources.catalog import stage

LEAST_LETTERS = 7
LEAST_COUNT = 2
# A word is taken for a variant of a near word that occurs so many times as often.
RATIO = 10
# Letters of all words in a tile, on average.
TILE_LETTERS = 40_000
# Small blocks are put through one matrix product up to so many words.
TOGETHER = 512


def letter_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and number of letters of every run of A-Z, a-z and À-ÿ in UTF-8 bytes.

    The accented letters are the two bytes 0xC3 and any other. A run may not reach over the
    end of a text, so texts must be apart by another byte.
    """
    low = data | 0x20
    accent = data == 0xC3
    letter = ((low >= 0x61) & (low <= 0x7A)) | accent
    letter[1:] |= accent[:-1]
    edge = np.flatnonzero(np.diff(letter, prepend=False, append=False))
    start, end = edge[::2], edge[1::2]
    before = np.concatenate([[0], np.cumsum(accent)])
    return start, end, end - start - (before[end] - before[start])


def long_words(texts: pa.Array, least: int = LEAST_LETTERS) -> pa.DictionaryArray:
    """The letter runs of ``texts`` with ``least`` letters or more; only A-Z are lower-cased."""
    data, _ = text_bytes(pc.binary_join_element_wise(texts, "", " "))
    start, end, letters = letter_runs(data)
    chosen = letters >= least
    bounds = np.stack([start[chosen], end[chosen]], axis=1).ravel()
    lower = np.where((data >= 0x41) & (data <= 0x5A), data + 32, data)
    if not len(bounds):
        return pa.array([], pa.string()).dictionary_encode()
    return strings(lower, bounds).take(pa.array(np.arange(0, len(bounds) - 1, 2))).dictionary_encode()


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of each word from the left and from the right, filled up with 0, and the words' lengths."""
    size = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    row, column = np.repeat(np.arange(len(words)), size), np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    left = np.zeros((len(words), size.max()), dtype=np.uint8)
    right = left.copy()
    left[row, column] = right[row, size[row] - 1 - column] = np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8)
    return left, right, size


def near_pairs(words: list[str], block: np.ndarray, tile: np.ndarray, longest: np.ndarray, half: np.ndarray) -> np.ndarray:
    """Pairs (as two rows of positions) of words of one block that are one edit apart, each pair once.

    ``tile`` is 0, or 1 for words that are compared with those of tile 0 only (-1: with all).
    ``longest`` is the greater of the block's two lengths: pairs of two shorter words belong to
    another block. ``half`` is the length of the shared last half, or 0 in blocks of a first half; pairs that share
    both halves belong to the latter.
    """
    left, right, size = _letters(words)
    used = np.unique(left)
    used = used[used > 0]
    count = np.stack([(left == c).sum(axis=1) for c in used], axis=1).astype(np.float32)
    square = (count**2).sum(axis=1)
    found = []
    for at in range(0, len(words), 1_024):
        rows = slice(at, at + 1_024)
        distance = square[rows, None] + square[None, at:] - 2 * count[rows] @ count[at:].T
        a, b = np.nonzero((distance <= 2.5) & (block[rows, None] == block[None, at:]))
        a, b = a[a < b] + at, b[a < b] + at
        fits = ((tile[a] < 0) | (tile[a] != tile[b])) & (np.maximum(size[a], size[b]) == longest[a])
        a, b = a[fits], b[fits]
        same_left = (left[a] != left[b]).argmax(axis=1)
        same_right = (right[a] != right[b]).argmax(axis=1)
        near = (same_left + same_right >= longest[a] - 1) & ((half[a] == 0) | (same_left < half[a]))
        found.append(np.stack([a[near], b[near]]))
    return np.concatenate(found, axis=1)


def _nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word and task: its near words' number, and the most frequent of them."""

    def compare(rows: pa.Table) -> pa.RecordBatch:
        words, n = rows["word"].to_pylist(), rows["n"].to_numpy()
        block = rows["block"].combine_chunks().dictionary_encode().indices.to_numpy()
        a, b = near_pairs(words, block, *(rows[c].to_numpy() for c in ("side", "longest", "half")))
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
        order = np.lexsort([np.array(words), -n])
        rank = np.empty(len(words), dtype=np.int64)
        rank[order] = np.arange(len(words))
        best = np.full(len(words), len(words))
        np.minimum.at(best, a, rank[b])
        of = np.flatnonzero(best < len(words))
        form = order[best[of]]
        return pa.RecordBatch.from_arrays(
            [rows["word"].combine_chunks().take(pa.array(of)), pa.array(np.bincount(a, minlength=len(words))[of]),
             pa.array(n[form]), rows["word"].combine_chunks().take(pa.array(form))],
            names=["word", "n_near", "form_n", "form"],
        )

    held: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        keys = held["block"].combine_chunks()
        first = np.flatnonzero(np.append(True, pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)))
        # The last block may go on in the next batch. Blocks of one word have nothing to compare.
        done = first[-1]
        size = np.diff(first)
        start = 0
        ready = held.slice(0, done).filter(pa.array(np.repeat(size > 1, size)))
        ends = np.cumsum(size[size > 1])
        while start < ready.num_rows:
            fitting = ends[(ends > start) & (ends <= start + TOGETHER)]
            end = fitting[-1] if len(fitting) else ends[np.searchsorted(ends, start, side="right")]
            yield compare(ready.slice(start, end - start))
            start = end
        held = held.slice(done)
    if held is not None and held.num_rows > 1:
        yield compare(held)


def _blocks(words: DataFrame, tile_letters: int) -> DataFrame:
    """Every word with each block and pair of tiles in which it is compared."""
    letters = F.length("word")
    halves = []
    for longest in (letters, letters + 1):
        size = F.floor((longest - 1) / 2).cast("int")
        halves += [
            F.struct(longest.alias("longest"), F.lit(0).alias("half"), F.substring(F.col("word"), F.lit(1), size).alias("part")),
            F.struct(longest.alias("longest"), size.alias("half"), F.substring(F.col("word"), letters - size + 1, size).alias("part")),
        ]
    rows = words.select("word", "n", F.inline(F.array(*halves)))
    key = ["longest", "half", "part"]
    large = rows.groupBy(*key).agg(F.ceil(F.sum(F.length("word")) / tile_letters).cast("int").alias("tiles")).where("tiles > 1")
    tiled = rows.join(large, key, "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    tiled = tiled.withColumn("own", F.pmod(F.xxhash64("word"), "tiles").cast("int"))
    tiled = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    pair = F.concat_ws(" ", "longest", "half", F.least("own", "other"), F.greatest("own", "other"), "part")
    side = F.when(F.col("own") == F.col("other"), -1).otherwise((F.col("own") > F.col("other")).cast("int"))
    return tiled.select("word", "n", "longest", "half", pair.alias("block"), side.alias("side"))


def near_words(words: DataFrame, tile_letters: int = TILE_LETTERS) -> DataFrame:
    """``word, n_near, form_n, form`` of every word of ``words`` (``word, n``) that has a near one.

    ``form`` is the most frequent near word, of several the first in code-point order.
    """
    found = _blocks(words, tile_letters).repartition("block").sortWithinPartitions("block").mapInArrow(
        _nearest, "word string, n_near bigint, form_n bigint, form string"
    )
    best = F.min(F.struct((-F.col("form_n")).alias("minus"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", (-F.col("best.minus")).alias("form_n"), F.col("best.form").alias("form")
    )


def roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the chain from each word of ``forms`` (``word, form``) over forms ends.

    Each step looks up the end of the part that is already known, so its length doubles.
    """
    known = stage(forms.select("word", F.col("form").alias("root")), "word_roots")
    while True:
        on = known.select(F.col("word").alias("root"), F.col("root").alias("next"))
        known = stage(known.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word_roots")
        if known.where("moved").isEmpty():
            return known.select("word", "root")


def spelling_variants(
    docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
    ratio: int = RATIO, tile_letters: int = TILE_LETTERS,
) -> DataFrame:
    """The words of ``docs`` with their near words: ``word, form, root, n, n_near, form_n``.

    Words are runs of A-Z, a-z and À-ÿ with ``least_letters`` or more, in all texts together
    ``least_count`` times or more. ``form`` is the most frequent near word if it occurs ``ratio`` times
    as often, else NULL; ``root`` is where the chain of forms ends, the word itself if it has none.
    NULL and empty texts have no words, repeated rows count each, and columns other than ``text`` play no part.
    An empty table gives an empty result.
    """
    if least_letters < 3:
        raise ValueError("words of fewer than 3 letters have no half to share")
    counted = word_counts(docs, text, lambda texts: long_words(texts, least_letters))
    words = stage(counted.where(F.col("n") >= least_count), "words")
    near = stage(
        words.join(near_words(words, tile_letters), "word", "left")
        .withColumn("is_form", F.coalesce(F.col("form_n") >= ratio * F.col("n"), F.lit(False)))
        .select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(F.col("is_form"), F.col("form")).alias("form"), F.when(F.col("is_form"), F.col("form_n")).alias("form_n"),
        ),
        "near_words",
    )
    ends = roots(near.where("form IS NOT NULL"))
    return near.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
