"""Typed access to the railway tables stored one Parquet dataset per feed.

``open_tables(spark, root)`` returns a read-only mapping from feed name to a
lazy DataFrame read with the declared schema from ``{root}/{name}.parquet``.
Nothing is read until an action runs, and Catalyst prunes columns and pushes
filters into each scan.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from permway.sources.schemas import FEEDS, SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one feed with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables(Mapping):
    """Feed name to DataFrame; tables given explicitly override the files."""

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in SCHEMAS or self.root is None:
                raise KeyError(name)
            self._frames[name] = read_feed(self.spark, self.root, name)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        names = list(FEEDS) if self.root is not None else []
        names += [n for n in self._frames if n not in names]
        return iter(names)

    def __len__(self) -> int:
        return len(list(iter(self)))

    def replace(self, **frames: DataFrame) -> "Tables":
        """A new mapping with some tables swapped; this one is unchanged."""
        merged = {n: self[n] for n in self._frames}
        merged.update(frames)
        return Tables(self.spark, self.root, merged)


def open_tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)
