"""Tables in the session catalog: create, reset, append, save and number rows.

Tables are written at an explicit location under the session's warehouse
folder and replaced with ``mode("overwrite")``. That makes a rerun replace a
table instead of failing on a folder left by an earlier application (the
default catalog forgets tables when the application ends, the folders stay).

Work that needs stable intermediate files (dense row numbers, streaming
progress) uses the folder named by ``spark.checkpoint.dir``, which on a
cluster must be shared by all executors.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOCAL_SCRATCH: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and job state, from ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh folder is
    made for this application. On a cluster the setting is required, because a
    machine-local folder would not survive the loss of an executor.
    """
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor shares")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_SCRATCH:
        _LOCAL_SCRATCH[app] = tempfile.mkdtemp(prefix="bagdelta-")
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(os.path.join(_LOCAL_SCRATCH[app], "rdd"))
    return _LOCAL_SCRATCH[app]


def path_digest(*inputs: str) -> str:
    """A short name for given input paths, the same from any working directory for URIs."""
    paths = [p if "://" in p else os.path.abspath(p) for p in inputs]
    return hashlib.sha256("\n".join(paths).encode()).hexdigest()[:16]


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job on given inputs, under :func:`shared_dir`."""
    return os.path.join(shared_dir(spark), "bagdelta", job, path_digest(*inputs))


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return it read back.

    Cuts the lineage of an intermediate that several later steps scan, so
    each reads the saved files instead of recomputing or carrying its plan.
    Every call writes a new folder, named after ``purpose``, and never
    touches files it did not write.
    """
    spark = df.sparkSession
    path = os.path.join(shared_dir(spark), "bagdelta", "staged", f"{purpose}-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def table_location(spark: SparkSession, name: str) -> str:
    """Where table ``name`` keeps its files."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return os.path.join(warehouse, "bagdelta_tables", name.lower())


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` in whatever store it is, if it does not exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)


def quoted(name: str) -> str:
    """``name`` for use in SQL; dots part catalog, schema and table."""
    return ".".join(f"`{part}`" for part in name.split("."))


def drop_if_exists(spark: SparkSession, name: str) -> None:
    """Drop table ``name`` if the catalog has it, so a rerun starts clean."""
    spark.sql(f"DROP TABLE IF EXISTS {quoted(name)}")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Save ``df`` as table ``name``, replacing it, and return the saved table."""
    spark = df.sparkSession
    (
        df.write.mode("overwrite")
        .format("parquet")
        .option("path", table_location(spark, name))
        .saveAsTable(name)
    )
    return spark.table(name)


def create_snapshot(spark: SparkSession, name: str, schema: T.StructType | str) -> DataFrame:
    """Create an empty table ``name`` with ``schema``, replacing any earlier one."""
    return materialize(spark.createDataFrame([], schema), name)


def append_rows(df: DataFrame, name: str, columns: Sequence[str] | None = None) -> None:
    """Insert the rows of ``df`` into table ``name``.

    ``columns`` names the target columns the rows fill, by position; every
    other column of the table receives NULL, like ``INSERT INTO t (cols)``.
    """
    spark = df.sparkSession
    target = spark.table(name)
    columns = list(columns) if columns is not None else list(df.columns)
    if len(columns) != len(df.columns):
        raise ValueError(f"{len(df.columns)} values for {len(columns)} columns")
    by_name = {f.name: f.dataType for f in target.schema.fields}
    filled = dict(zip(columns, df.columns, strict=True))
    row = [
        (F.col(filled[c]) if c in filled else F.lit(None)).cast(by_name[c]).alias(c)
        for c in target.columns
    ]
    df.select(*row).write.insertInto(name)


def with_row_id(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str = "ID",
    start: int = 1,
    step: int = 1,
) -> DataFrame:
    """Number rows ``start, start + step, ...`` without gaps in ``order_by`` order.

    Rows are range-partitioned and sorted, then staged with their partition
    number and position, so later steps see one fixed layout; each
    partition's offset is the number of rows in
    the partitions before it (a table with one row per partition), and a
    row's id is its offset plus its position inside its partition. Nothing
    runs in a single task except the offsets, which are as many as there are
    partitions. Rows tied on every ``order_by`` column are numbered in an
    arbitrary order: their position in the input breaks the tie, so the
    range partitioner can split even a large group of identical rows over
    many tasks.
    """
    tie = F.monotonically_increasing_id().alias("__tie")
    staged = stage(
        df.select("*", tie)
        .orderBy(*order_by, "__tie")
        .drop("__tie")
        .select(
            "*",
            F.spark_partition_id().alias("__part"),
            F.monotonically_increasing_id().alias("__mid"),
        ),
        "row_id",
    )
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        staged.groupBy("__part")
        .agg(F.count(F.lit(1)).alias("__n"))
        .select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    )
    position = F.col("__offset") + (F.col("__mid") - F.shiftleft(F.col("__part").cast("long"), 33))
    return (
        staged.join(F.broadcast(offsets), "__part")
        .withColumn(name, (F.lit(start) + position * F.lit(step)).cast("long"))
        .drop("__part", "__mid", "__offset")
    )
