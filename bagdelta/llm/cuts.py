"""Cutting Arrow text columns into words by looking at their bytes, without a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bagdelta.llm.batches import slices

# Distinct words that a task gathers before it passes on their counts.
GATHERED = 500_000


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all ``texts`` in a row, and where each text starts, with the end last; NULL is empty."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    bounds = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    # A concatenated copy has no gaps: a slice or NULL may leave bytes between texts.
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), pc.fill_null(texts, "")), "")
    return np.frombuffer(joined[0].as_buffer(), dtype=np.uint8), bounds


def strings(data: np.ndarray, start: np.ndarray) -> pa.StringArray:
    """The parts of ``data`` that begin at ``start``, each up to the next; ``start`` ends with the end of the last."""
    return pa.StringArray.from_buffers(len(start) - 1, pa.py_buffer(start.astype(np.int32)), pa.py_buffer(data))


def word_counts(docs: DataFrame, text: str, words: Callable[[pa.Array], pa.DictionaryArray]) -> DataFrame:
    """``word, n``: how often each word occurs in the texts of ``docs``; ``words`` cuts texts into words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.table({"word": pa.array([], pa.string()), "n": pa.array([], pa.int64())})
        waiting, rows = [held], 0
        for batch in batches:
            for part in slices(batch, text):
                found = words(part.column(text))
                n = np.bincount(found.indices.to_numpy(), minlength=len(found.dictionary))
                waiting.append(pa.table({"word": found.dictionary, "n": n}))
                rows += len(n)
                if rows > GATHERED:
                    merged = pa.concat_tables(waiting).group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"])
                    if merged.num_rows > GATHERED // 2:
                        yield from merged.to_batches()
                        merged = held
                    waiting, rows = [merged], merged.num_rows
        yield from pa.concat_tables(waiting).group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"]).to_batches()

    counted = docs.select(text).mapInArrow(run, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))
