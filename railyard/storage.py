"""Where jobs keep intermediate and output tables when the caller gives no folder.

Intermediate results are checkpointed to the folder the session names in
``spark.checkpoint.dir`` (shared storage on a cluster), which both cuts long
plans short and lets a job survive the loss of the executors that computed
them.  Only when the session names no folder does the job pick one itself,
under the session's warehouse folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set on the context if only the setting names it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        conf = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run's outputs."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/railyard-{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    The lineage is cut, executors lost later cannot force a recomputation, and
    the optimizer gets real file sizes (so small results are broadcast by size).
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def bucketed(df: DataFrame, parts: int, *keys: str) -> Iterator[DataFrame]:
    """Write ``df`` dealt by ``keys`` into ``parts`` buckets; within this block, joins by these keys need not deal it again.

    Spark remembers how rows were dealt only for tables of its catalogue, so the rows are one until the block ends.
    """
    spark = df.sparkSession
    name = f"railyard_{uuid.uuid4().hex}"
    (df.repartition(parts, *keys).write.format("parquet").bucketBy(parts, *keys)
     .option("path", fresh_folder(spark, "buckets")).saveAsTable(name))
    try:
        yield spark.table(name)
    finally:
        # The table has its own path, so this forgets its name and leaves its files.
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@contextmanager
def open_files(spark: SparkSession, number: int) -> Iterator[None]:
    """Within this block, a task that writes a partitioned table keeps up to ``number`` partitions open at a time.

    It then needn't sort its rows by partition first, which would spill a large table to disk.
    """
    # Spark starts to sort as soon as the last writer that it may open is in use, so one is left over.
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(number + 1 if number else 0))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a path can be handed to the local file system."""
    return path[len("file:"):] if path.startswith("file:") else path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop so any file system works."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))

