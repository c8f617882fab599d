"""Loading raw feeds into typed tables, and publishing complete table sets."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from permway.sources.schemas import FEEDS, SCHEMAS
from permway.sources.tables import Tables, read_feed, table_path

MANIFEST = "_manifest"
MANIFEST_SCHEMA = StructType([StructField("table_name", StringType()),
                              StructField("rows_written", LongType())])


def run_together(writes: Iterable[Callable[[], None]], parallel: int = 4) -> None:
    """Run independent table writes as concurrent Spark jobs.

    Each write is its own job; submitting a few at once lets small tables
    share the executors instead of idling them one table at a time.  The
    first failure is raised once every write has ended.
    """
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = [pool.submit(w) for w in writes]
    for f in futures:
        f.result()


def schema_mismatches(spark: SparkSession, root: str, name: str) -> list[str]:
    """Columns of a stored feed whose type differs from the declared one."""
    stored = spark.read.parquet(table_path(root, name)).schema
    found = {f.name: f.dataType.simpleString() for f in stored.fields}
    problems = []
    for f in SCHEMAS[name].fields:
        if f.name not in found:
            problems.append(f"{name}.{f.name}: missing")
        elif found[f.name] != f.dataType.simpleString():
            problems.append(f"{name}.{f.name}: stored {found[f.name]}, declared {f.dataType.simpleString()}")
    return problems


def _counts(spark: SparkSession, root: str, label: str) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), [
        spark.read.schema(SCHEMAS[n]).parquet(table_path(root, n))
        .agg(F.count(F.lit(1)).alias("n")).select(F.lit(n).alias("table_name"),
                                                  F.col("n").alias(label))
        for n in FEEDS])


def load_railway_tables(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Read the twelve feeds with declared schemas, drop exact repeats, write typed tables.

    A stored column whose type does not fit the declared one stops the load
    with a report of every such column.  Each table is written with
    overwrite to a fixed place under ``target``, so a rerun (also after a
    stop part way) rewrites the same tables.  Output: table_name, rows_read,
    rows_written, counted from the source and from the written tables.
    """
    problems = [p for n in FEEDS for p in schema_mismatches(spark, source, n)]
    if problems:
        raise ValueError("feeds do not fit their declared types: " + "; ".join(problems))
    run_together(lambda n=name: read_feed(spark, source, n).distinct().write.mode("overwrite")
                  .parquet(table_path(target, n)) for name in FEEDS)
    read = _counts(spark, source, "rows_read").withColumn("rows_written", F.lit(0).cast("bigint"))
    written = _counts(spark, target, "rows_written").withColumn("rows_read", F.lit(0).cast("bigint"))
    return (read.unionByName(written).groupBy("table_name")
            .agg(F.sum("rows_read").alias("rows_read"), F.sum("rows_written").alias("rows_written")))


def write_tables(tables: Mapping[str, DataFrame], target_root: str) -> tuple[str, DataFrame]:
    """Write a complete table set to a new version folder and publish it.

    Tables go to ``{target_root}/v-<id>/{name}.parquet``; the manifest with
    row counts is written last and marks the set as complete, so readers
    using ``read_published`` see all tables or none.  Earlier versions are
    left untouched.  Returns the version folder and the manifest rows.
    """
    spark = next(iter(tables.values())).sparkSession
    version = f"{target_root.rstrip('/')}/v-{uuid.uuid4().hex}"
    run_together(lambda n=name: tables[n].write.mode("errorifexists").parquet(table_path(version, n))
                  for name in tables)
    counts = reduce(lambda a, b: a.unionByName(b), [
        spark.read.parquet(table_path(version, n)).agg(F.count(F.lit(1)).alias("rows_written"))
        .select(F.lit(n).alias("table_name"), "rows_written") for n in tables])
    counts.coalesce(1).write.mode("errorifexists").json(f"{version}/{MANIFEST}")
    return version, spark.read.schema(MANIFEST_SCHEMA).json(f"{version}/{MANIFEST}")


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def read_published(spark: SparkSession, version: str) -> Tables:
    """Open a published table set; refuses a version whose manifest is not complete."""
    if not _exists(spark, f"{version}/{MANIFEST}/_SUCCESS"):
        raise FileNotFoundError(f"{version} is not a published table set")
    return Tables(spark, version)


LOAD_RAILWAY_TABLES_SQL = "\nUNION ALL ".join(
    f"SELECT '{n}' AS table_name, (SELECT count(*) FROM {n})::BIGINT AS rows_read,"
    f" (SELECT count(*) FROM (SELECT DISTINCT * FROM {n}))::BIGINT AS rows_written" for n in FEEDS)

WRITE_TABLES_SQL = "\nUNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*)::BIGINT AS rows_written FROM {n}" for n in FEEDS)
