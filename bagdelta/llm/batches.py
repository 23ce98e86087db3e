"""Helpers shared by the text operators: reading tables and mapping texts in bounded batches."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Text handled at once in a Python worker, in bytes. A longer text is handled alone.
SLICE_BYTES = 4 << 20
# The same where each text is worked on alone, so that larger slices would gain nothing.
MAPPED_BYTES = 1 << 20
# Documents that Spark sends to a Python worker at once where memory is short.
SENT_ROWS = 1_000
ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    """The named columns of a Parquet table in ``folder``."""
    return spark.read.parquet(f"{folder}/{table}.parquet").select(*columns)


def id_bucket(column: str, buckets: int) -> Column:
    """crc32 of the id written as text, modulo ``buckets``; NULL ids count as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % buckets


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` whose ``column`` holds up to ``most`` bytes each, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = held = 0
    for row, size in enumerate(sizes):
        if held and held + size > most:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Send documents to Python workers in small batches while jobs run in here; the setting is put back after.

    Spark holds each batch several times outside its heap, and the worker holds it too. With texts of a few
    kilobytes, its usual 10,000 rows take over a hundred megabytes per task.
    """
    own = spark.conf.get(ROWS_SETTING, None)
    if not 0 < int(spark.conf.get(ROWS_SETTING)) <= SENT_ROWS:
        spark.conf.set(ROWS_SETTING, str(SENT_ROWS))
    try:
        yield
    finally:
        if own is None:
            spark.conf.unset(ROWS_SETTING)
        else:
            spark.conf.set(ROWS_SETTING, own)


def give_back_memory() -> None:
    """Return memory that this worker no longer uses to the system, for the stages that run after it.

    Workers stay alive between tasks, and their allocators keep what was freed.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # Linux only
    if trim is not None:
        trim(0)


def tidy(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``run``, giving memory back after each task."""

    def tidied(batches: Iterator) -> Iterator:
        yield from run(batches)
        give_back_memory()

    return tidied


def map_texts(
    docs: DataFrame,
    text: str,
    make: Callable[[], Callable[[list[str]], dict[str, list]]],
    added: str,
    keep_text: bool = False,
) -> DataFrame:
    """``docs`` without ``text`` (unless ``keep_text``), with the columns ``added`` that a function gives for each text.

    ``make`` runs once per task and returns the function, which takes a list of
    texts (NULL is read as empty) and returns a list per added column. A column of
    ``docs`` that is called like an added one is replaced by it. Work is
    cut into slices, so a worker holds a few megabytes whatever the table's size.
    """
    new = StructType.fromDDL(added)
    names = new.names
    kept = [c for c in docs.columns if (keep_text or c != text) and c.lower() not in names]
    schema = StructType([*docs.select(*kept).schema, *new])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for part in slices(batch, text, MAPPED_BYTES):
                texts = [t or "" for t in part.column(text).to_pylist()]
                out = work(texts)
                columns = [part.column(c) for c in kept]
                columns += [v if isinstance(v, pa.Array) else pa.array(v) for v in (out[n] for n in names)]
                yield pa.RecordBatch.from_arrays(columns, names=kept + names)
        del work
        give_back_memory()

    return docs.select(*kept, *([] if keep_text else [text])).mapInArrow(run, schema)
