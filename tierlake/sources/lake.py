"""Folder layout of a lake and the table writers.

All paths hang off one root that the caller supplies, typically a folder on
the cluster's shared file system. Writers replace whole tables in static
overwrite mode: a refresh must never keep yesterday's copy next to today's.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Ids are most of what the tables hold. Snappy keeps such text at full length, Zstandard nearly halves it.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class Lake:
    root: str

    def _p(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def raw(self, table: str) -> str:
        return self._p("raw", table)

    def processed(self, table: str) -> str:
        return self._p("processed", table)

    def curated(self, table: str) -> str:
        return self._p("curated", table)

    def reporting(self, table: str) -> str:
        return self._p("reporting", table)

    def quarantine(self, table: str) -> str:
        return self._p("quarantine", table)

    def state(self, table: str) -> str:
        """Survivor rows with their raw batch dates, kept for incremental merges."""
        return self._p("state", table)

    def journal(self, table: str) -> str:
        """Which raw batches a processed table has taken in."""
        return self._p("_journal", table)

    def checkpoint(self, name: str) -> str:
        return self._p("_checkpoints", name)

    def staging(self, name: str) -> str:
        return self._p("_staging", name)

    def sink(self, name: str) -> str:
        return self._p("sinks", name)

    def layer(self, layer: str) -> str:
        return self._p(layer)


def write_table(
    df: DataFrame,
    path: str,
    partition_by=(),
    mode: str = "overwrite",
    rebalance: bool = True,
) -> None:
    """Write Parquet, replacing the whole table (static overwrite).

    For tables partitioned by data values (purchase month, raw batch date) the
    rows are first rebalanced on the partition columns, so each output folder
    gets a few well-sized files instead of one file per task; adaptive
    execution splits a hot partition across tasks instead of sending it to one.
    Pass ``rebalance=False`` when the partition value is a constant (the
    stamped run date): a shuffle on a constant would send every row to one task. Rows that
    have just been shuffled and go to few folders need no rebalancing either.
    """
    partition_by = list(partition_by)
    writer_df = df
    if partition_by and rebalance:
        writer_df = df.hint("rebalance", *partition_by)
    w = (
        writer_df.write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .option("compression", COMPRESSION)
    )
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by, rebalance: bool = True) -> None:
    """Rewrite only the partitions present in ``df``; others stay untouched.

    Pass ``rebalance=False`` for a table that is stored with few files per partition already.
    """
    (
        (df.hint("rebalance", *partition_by) if rebalance else df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", COMPRESSION)
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet table read with its known schema.

    Giving the schema keeps partition column types fixed and lets a table
    without data files (an empty partitioned write) read as empty instead of
    failing schema inference.
    """
    return spark.read.schema(schema).parquet(path)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jvm_path = file_system(spark, path)
    return bool(fs.exists(jvm_path))


@contextmanager
def scratch_folder(spark: SparkSession, lake: Lake, name: str) -> Iterator[str]:
    """A new folder for the intermediate tables of one step.

    It goes when the step is done. A step that fails leaves it, since a restart may need what it holds.
    """
    path = lake.staging(f"{name}-{uuid.uuid4().hex}")
    yield path
    fs, jvm_path = file_system(spark, path)
    fs.delete(jvm_path, True)
