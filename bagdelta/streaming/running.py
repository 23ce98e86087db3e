"""Keep comparisons current while rows arrive as a stream.

The stream is a Structured Streaming file source over a table, be it one file or
a folder of part files. ``foreachBatch`` counts each micro-batch on its own. The
stream's checkpoint makes a restart resume after the last committed batch, and no
key stays in memory between batches.

Counts are kept in a fixed number of folders, whatever the number of batches: the last batches have one
each, in turn, and before the first of these folders is used again, their counts are merged with those of all
earlier batches. Merged counts go to one of two folders in turn, so the last complete ones are never
touched. Every folder says which batch it goes up to, and a reader
takes the newest merged counts and the batches after them. A stop at any moment therefore neither loses nor
double-counts a row, and a batch replayed after a failure replaces its own counts.

The comparison itself is the ordinary tally of the current counts, so the final result
equals the batch answer whatever the batch boundaries were.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Batches that have a folder of their own before they are merged.
RECENT = 20
# Saved counts that one task sums up, on average.
COUNTS_PER_TASK = 500_000
MERGED = ("merged_a", "merged_b")


def _written(spark: SparkSession, folder: str) -> bool:
    """Whether a write to ``folder`` was finished."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def _write(counts: DataFrame, columns: Sequence[str], up_to: int, folder: str) -> None:
    """Replace ``folder`` by ``counts``. A row that counts nothing says which batch they go up to."""
    mark = counts.sparkSession.range(1).select(
        *[F.lit(None).cast(counts.schema[c].dataType).alias(c) for c in columns], F.lit(0).cast("long").alias("cnt")
    )
    counts.unionByName(mark).withColumn("up_to", F.lit(up_to).cast("long")).write.mode("overwrite").parquet(folder)


def _saved(spark: SparkSession, counts_dir: str) -> tuple[DataFrame | None, str | None, int]:
    """Saved counts that are to be summed, the folder of the newest merged ones, and the batch that those go up to."""
    newest, last = None, -1
    for name in MERGED:
        folder = os.path.join(counts_dir, name)
        if _written(spark, folder):
            up_to = spark.read.parquet(folder).agg(F.max("up_to")).first()[0]
            if up_to > last:
                newest, last = folder, up_to
    recent = [f for i in range(RECENT) if _written(spark, f := os.path.join(counts_dir, f"recent_{i}"))]
    parts = [spark.read.parquet(newest)] if newest else []
    if recent:
        parts.append(spark.read.parquet(*recent).where(F.col("up_to") > last))
    return (reduce(DataFrame.unionByName, parts) if parts else None), newest, last


def run_counts(
    spark: SparkSession,
    source_dir: str,
    file_glob: str,
    schema: T.StructType,
    columns: Sequence[str],
    state_dir: str,
    max_files_per_trigger: int = 1_000,
) -> None:
    """Count stream rows per ``columns`` and process everything that has arrived.

    Progress lives in ``state_dir/progress`` and the counts in ``state_dir/counts``. ``file_glob``
    names the table in ``source_dir``. Calling this again later resumes where the last
    call stopped and counts only files that arrived since.
    """
    columns = list(columns)
    counts_dir = os.path.join(state_dir, "counts")

    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files_per_trigger))
    # As a pattern, the path may be a single file, which a stream refuses by its plain name.
    rows = reader.parquet(f"{source_dir}/{{{file_glob}}}").select(*columns)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % RECENT == 0:
            merge_batches(spark, counts_dir, columns, batch_id - 1)
        counts = batch.groupBy(*columns).agg(F.count(F.lit(1)).alias("cnt"))
        _write(counts, columns, batch_id, os.path.join(counts_dir, f"recent_{batch_id % RECENT}"))

    query = (
        rows.writeStream
        .option("checkpointLocation", os.path.join(state_dir, "progress"))
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def merge_batches(spark: SparkSession, counts_dir: str, columns: Sequence[str], up_to: int) -> None:
    """Merge the counts of all batches to ``up_to``, unless an earlier try has done so."""
    saved, newest, last = _saved(spark, counts_dir)
    if last < up_to:
        [saved] = spread([saved.where(F.col("up_to") <= up_to)], columns)
        merged = saved.groupBy(*columns).agg(F.sum("cnt").alias("cnt")).where("cnt > 0")
        name = MERGED[1] if newest == os.path.join(counts_dir, MERGED[0]) else MERGED[0]
        _write(merged, columns, up_to, os.path.join(counts_dir, name))


def spread(saved: Sequence[DataFrame], columns: Sequence[str]) -> list[DataFrame]:
    """Saved counts dealt by ``columns`` over as many tasks as their number asks for, all alike.

    Saved counts are small on disk, so partitions sized by bytes would hold millions of them and as many groups in
    memory. Each batch has a key only once, so a hot key is no burden.
    """
    rows = sum(s.count() for s in saved)
    tasks = max(saved[0].sparkSession.sparkContext.defaultParallelism, -(-rows // COUNTS_PER_TASK))
    return [s.repartition(tasks, *columns) for s in saved]


def saved_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The counts of all rows that the stream has seen, in ``cnt``. Those of one key may be in several rows."""
    saved, _, _ = _saved(spark, os.path.join(state_dir, "counts"))
    if saved is None:
        raise ValueError(f"no stream has kept counts in {state_dir}")
    return saved.where("cnt > 0")


def current_counts(spark: SparkSession, state_dir: str, columns: Sequence[str]) -> DataFrame:
    """The count per ``columns`` of all rows that the stream has seen: ``columns..., cnt``."""
    [saved] = spread([saved_counts(spark, state_dir)], columns)
    return saved.groupBy(*columns).agg(F.sum("cnt").alias("cnt"))
