"""Restartable Structured Streaming runs over event and raw-batch files.

Every stream has a checkpoint, so a restart resumes after the last committed
micro-batch. Sinks are exactly-once: the Parquet file sink commits through
its own log, and ``foreachBatch`` writers overwrite the folder of their
epoch, so a replayed epoch replaces its own output instead of adding to it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tierlake.sources.lake import overwrite_partitions, read_table


# By default a file more than a week older than the newest one is skipped.
ANY_AGE = "36500d"


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A Parquet folder (or a single Parquet file) as a stream of new files.

    A stream source must be a folder; a single file is read as its folder
    restricted to that file name.
    """
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not _is_dir(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_raw_batch_stream(
    spark: SparkSession,
    location: str,
    contract,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Raw batches of one table as a stream of newly landed files.

    ``location`` is either a landing folder of header CSV under
    ``ingestion_date=YYYY-MM-DD/`` (a file's batch date comes from its folder
    name, as in a batch read) or Parquet files, one file or a folder of them.
    """
    from tierlake.sources.raw import raw_text_schema

    if not _has_batch_folders(spark, location):
        return read_file_stream(spark, location, max_files_per_trigger=max_files_per_trigger)
    reader = (
        spark.readStream.schema(raw_text_schema(contract))
        .option("maxFileAge", ANY_AGE)
        .option("escape", '"')
        .option("header", True)
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(location)


def _has_batch_folders(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder holding ``ingestion_date=...`` batch folders."""
    if not _is_dir(spark, path):
        return False
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return any(
        st.isDirectory() and st.getPath().getName().startswith("ingestion_date=") for st in fs.listStatus(jvm_path)
    )


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isDirectory())


def run_to_parquet(stream: DataFrame, sink_path: str, checkpoint: str, name: str | None = None) -> None:
    """Append a stream to a Parquet sink and process what is available now."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    writer.start().awaitTermination()


def run_foreach_batch(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    """Feed every micro-batch to ``handler(df, epoch_id)`` until the input is consumed."""
    (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


class EpochLog:
    """Rows per micro-batch, stored under ``epoch=<id>`` folders.

    Writing an epoch replaces that epoch's folder, so replaying a batch after a failure leaves one copy. With
    ``by`` the rows of an epoch are partitioned by that column, and readers that filter on it read no other rows.
    """

    def __init__(self, path: str, by: str | None = None):
        self.path = path.rstrip("/")
        self.by = by

    def write(self, df: DataFrame, epoch_id: int) -> None:
        writer = df.write.mode("overwrite")
        if self.by:
            writer = df.hint("rebalance", self.by).write.mode("overwrite").partitionBy(self.by)
        writer.parquet(f"{self.path}/epoch={int(epoch_id)}")

    def read(self, spark: SparkSession, schema: StructType, before: int | None = None) -> DataFrame:
        """All rows written so far, or those of earlier epochs; empty with ``schema`` if there are none."""
        if not _is_dir(spark, self.path):
            return spark.createDataFrame([], schema)
        rows = spark.read.schema(StructType([*schema.fields, StructField("epoch", LongType())])).parquet(self.path)
        return (rows if before is None else rows.where(F.col("epoch") < before)).select(*schema.fieldNames())


def run_daily_view(stream: DataFrame, select, summarize, path: str, checkpoint: str) -> DataFrame:
    """Keep a table of daily results current with a stream of events, and return it.

    ``select`` picks the events that count; each counts once, however late or often it arrives. A micro-batch adds
    its events to a log by day and computes ``summarize`` anew for the days it touches, reading no other days. The result
    has one more column, ``day``. A batch that fails half way is replayed and replaces what it left.
    """
    spark = stream.sparkSession
    dated = lambda df: select(df).withColumn("day", F.to_date("event_time"))
    log, results = EpochLog(f"{path}/events", "day"), f"{path}/daily"
    empty = dated(spark.createDataFrame([], stream.schema))

    def handle(batch: DataFrame, epoch: int) -> None:
        log.write(dated(batch).dropDuplicates(["event_id"]), epoch)
        # Days are as many as the calendar has.
        days = [r[0] for r in spark.read.schema(empty.schema).parquet(f"{log.path}/epoch={int(epoch)}").select("day").distinct().collect()]
        if days:
            events = log.read(spark, empty.schema).where(F.col("day").isin(days)).dropDuplicates(["event_id"])
            overwrite_partitions(summarize(events), results, ("day",))

    run_foreach_batch(stream, handle, checkpoint)
    schema = summarize(empty).schema
    return read_table(spark, results, schema).select(*schema.fieldNames()) if _is_dir(spark, results) else spark.createDataFrame([], schema)
