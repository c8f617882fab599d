"""Plumbing shared by the streaming jobs: file-stream sources and change logs.

A stateful streaming job emits, per micro-batch, the new values of the keys
it changed.  ``write_changelog`` stores each batch under its own
``batch_id=N`` folder, overwritten if the batch is replayed after a failure,
so the log is exactly-once together with the query's checkpoint.  The
current table is the latest entry per key (``read_latest``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permway.sources.schemas import SCHEMAS
from permway.sources.tables import table_path


def folder_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def feed_stream(spark: SparkSession, root: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over one feed stored at ``{root}/{name}.parquet``.

    The dataset may be one file or a folder of files; new files arriving in
    it are picked up by later micro-batches.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if folder_exists(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))


def folder_stream(spark: SparkSession, folder: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a landing folder receiving files of one feed."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def write_changelog(log_path: str):
    """A foreachBatch function appending each batch under ``batch_id=<epoch>``."""
    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_path}/batch_id={epoch}")
    return write


def read_latest(spark: SparkSession, log_path: str, key: list[str], columns: list[str]) -> DataFrame:
    """The latest logged value per key.  Schema-less folders read as empty."""
    log = spark.read.parquet(log_path)
    latest = F.max_by(F.struct(*columns), "batch_id").alias("v")
    return log.groupBy(*key).agg(latest).select(*key, *[F.col(f"v.{c}") for c in columns])


def run_to_end(writer) -> None:
    """Start a query with the available-now trigger and wait until it has drained."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
