"""Readers and writers of the raw layer.

The raw layer is header CSV landed under ``<table>/ingestion_date=YYYY-MM-DD/``.
Every business column is read as text (an empty field is NULL) and the batch
date comes back from the folder name as a DATE. The same rows can also arrive
as a Parquet export with an ``ingestion_date`` column; both layouts give the
same DataFrame, so the cleaning jobs do not care which one they read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tierlake.contracts import BASE_TABLES, TableContract
from tierlake.operators.cleaning import conform_schema
from tierlake.operators.dedup import BATCH_COLUMN
from tierlake.operators.incremental import of_batches
from tierlake.sources.lake import file_system, path_exists


# Writes values as they are: white space stays and quotes are doubled.
CSV_VALUES = {"header": True, "emptyValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def raw_text_schema(contract: TableContract, with_batch: bool = True) -> StructType:
    fields = [StructField(c, StringType(), True) for c in contract.column_names]
    if with_batch:
        fields.append(StructField(BATCH_COLUMN, DateType(), True))
    return StructType(fields)


def csv_scan(spark: SparkSession, path: str, contract: TableContract | None = None) -> DataFrame:
    """All CSV batches under a table folder, values as text, batch date as DATE.

    With a contract the header must name the declared columns in the declared
    order (``enforceSchema`` off), so a file with swapped columns fails instead
    of shifting values between columns.
    """
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE").option("escape", '"')
    if contract is not None:
        reader = reader.schema(raw_text_schema(contract)).option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", False)
    df = reader.csv(path)
    if contract is None and BATCH_COLUMN in df.columns:
        df = df.withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("date"))
    return df


def csv_scan_typed(spark: SparkSession, path: str, contract: TableContract) -> DataFrame:
    """CSV batches with declared types; unparseable values become NULL."""
    return conform_schema(csv_scan(spark, path, contract), contract)


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table folder or file; partition columns come back from folder names."""
    return spark.read.parquet(path)


def batch_path(table_path: str, batch_date) -> str:
    if isinstance(batch_date, str):
        batch_date = dt.date.fromisoformat(batch_date)
    return f"{table_path.rstrip('/')}/{BATCH_COLUMN}={batch_date.isoformat()}"


class BatchExistsError(FileExistsError):
    """A raw batch folder is already present; landing it again would duplicate rows."""


def append_raw_batch(spark: SparkSession, df: DataFrame, table_path: str, batch_date) -> str:
    """Land one batch as header CSV under ``ingestion_date=D`` and leave others alone.

    A batch that is already landed is refused, so a retried landing never
    doubles its rows. Returns the batch folder.
    """
    target = batch_path(table_path, batch_date)
    if path_exists(spark, target):
        raise BatchExistsError(f"batch {target} is already landed")
    body = df.select(*(one_line(c) for c in df.columns if c != BATCH_COLUMN))
    body.write.mode("errorifexists").options(**CSV_VALUES).csv(target)
    return target


def landed_dates(spark: SparkSession, table_path: str) -> set[dt.date]:
    """Dates of the batches landed under a table's folder."""
    fs, folder = file_system(spark, table_path)
    if not fs.exists(folder):
        return set()
    names = [s.getPath().getName() for s in fs.listStatus(folder)]
    return {dt.date.fromisoformat(n.split("=", 1)[1]) for n in names if n.startswith(f"{BATCH_COLUMN}=")}


def land_batches(raw: DataFrame, table_path: str, contract: TableContract) -> None:
    """Land raw rows as header CSV, one folder per batch date; dates landed before are left alone.

    A folder appears whole or not at all, so a landing that fails half way can be repeated. Rows are rebalanced on the
    batch date, which gives each folder few files and splits a batch that holds a large share of the rows. Values
    are written as they are, spaces included, and NULL becomes an empty field. CSV is read line by
    line, so a value with a line break is refused.
    """
    raw = raw.where(~of_batches(landed_dates(raw.sparkSession, table_path)))
    (
        raw.select(*(one_line(c) for c in contract.column_names), BATCH_COLUMN)
        .hint("rebalance", BATCH_COLUMN)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_VALUES)
        .partitionBy(BATCH_COLUMN)
        .csv(table_path)
    )


def one_line(column: str) -> Column:
    """The column, raising an error on a value that a line of CSV can't hold."""
    value = F.col(column)
    message = F.lit(f"a value of {column} has a line break and can't be landed as CSV")
    return F.when(value.rlike(r"[\r\n]"), F.raise_error(message).cast("string")).otherwise(value).alias(column)


class RawLayer:
    """The raw tables of the lake, by base table name (``orders``, ``customers``...).

    ``RawLayer.csv(root)`` reads landed CSV batches under ``root/<table>``;
    ``RawLayer.export(dir)`` reads Parquet exports named ``<table>_raw.parquet``.
    """

    def __init__(self, spark: SparkSession, location: str, layout: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.layout = layout

    @classmethod
    def csv(cls, spark: SparkSession, root: str) -> "RawLayer":
        return cls(spark, root, "csv")

    @classmethod
    def export(cls, spark: SparkSession, directory: str) -> "RawLayer":
        return cls(spark, directory, "export")

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "RawLayer":
        """The raw layer at ``location``, in whichever layout it is stored.

        Parquet exports (``orders_raw.parquet``...) win when present;
        otherwise the location is read as landed CSV batch folders.
        """
        probe = cls(spark, location, "export")
        if path_exists(spark, probe.path("orders")) or path_exists(spark, probe.path("customers")):
            return probe
        return cls(spark, location, "csv")

    def path(self, table: str) -> str:
        contract = BASE_TABLES[table]
        if self.layout == "csv":
            return f"{self.location}/{contract.name}"
        return f"{self.location}/{contract.source_name}.parquet"

    def read(self, table: str) -> DataFrame:
        contract = BASE_TABLES[table]
        if self.layout == "csv":
            return csv_scan(self.spark, self.path(table), contract)
        return self.spark.read.parquet(self.path(table))


def read_table_file(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """A table stored as ``<directory>/<name>.parquet``."""
    return spark.read.parquet(f"{directory.rstrip('/')}/{name}.parquet")
