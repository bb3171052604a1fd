"""Layer databases and external tables in Spark's catalog.

Each layer (raw, processed, curated, reporting) is a database carrying its
classification label. Tables are external: the catalog entry points at the
folder a job wrote, declares only the columns users should see, and for a
partitioned table reads nothing until its partitions are recovered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierlake.contracts import LAYER_CLASSIFICATION


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_layer_database(spark: SparkSession, database: str, location: str, layer: str | None = None) -> None:
    """Create the database of a layer with the layer's classification label if missing.

    ``layer`` names the layer when the database name carries a prefix.
    """
    layer = layer or database
    label = LAYER_CLASSIFICATION.get(layer, "Internal")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_q(database)} "
        f"COMMENT {_lit(layer + ' layer')} LOCATION {_lit(location)} "
        f"WITH DBPROPERTIES ('classification'={_lit(label)})"
    )


def register_table(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    columns_ddl: str,
    partition_by=(),
    fmt: str = "parquet",
    options: dict | None = None,
    properties: dict | None = None,
) -> str:
    """(Re)register an external table over ``path`` exposing ``columns_ddl``.

    Dropping an external table leaves its files alone, so re-registering after
    a refresh is safe. Returns the qualified name.
    """
    name = f"{_q(database)}.{_q(table)}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    parts = [f"CREATE TABLE {name} ({columns_ddl}) USING {fmt}"]
    if options:
        parts.append("OPTIONS (" + ", ".join(f"{_lit(k)} {_lit(str(v))}" for k, v in options.items()) + ")")
    if partition_by:
        parts.append("PARTITIONED BY (" + ", ".join(_q(c) for c in partition_by) + ")")
    parts.append(f"LOCATION {_lit(path)}")
    if properties:
        parts.append(
            "TBLPROPERTIES (" + ", ".join(f"{_lit(k)}={_lit(str(v))}" for k, v in properties.items()) + ")"
        )
    spark.sql(" ".join(parts))
    return f"{database}.{table}"


def recover_partitions(spark: SparkSession, qualified_table: str) -> None:
    """Register the table's partition folders; repeating it adds nothing twice."""
    spark.catalog.recoverPartitions(qualified_table)


def create_report_table(spark: SparkSession, df: DataFrame, database: str, table: str, path: str) -> str:
    """Store ``df`` as a Snappy Parquet table; fails if the table already exists."""
    name = f"{_q(database)}.{_q(table)}"
    if spark.catalog.tableExists(f"{database}.{table}"):
        raise FileExistsError(f"report table {database}.{table} already exists")
    (
        df.write.format("parquet")
        .option("compression", "snappy")
        .option("path", path)
        .mode("errorifexists")
        .saveAsTable(name)
    )
    return f"{database}.{table}"


def replace_report_table(spark: SparkSession, df: DataFrame, database: str, table: str, path: str) -> str:
    """Drop the report table and store ``df`` in its place as Snappy Parquet.

    ``df`` must not read from ``path``: the old files are replaced while it runs.
    """
    name = f"{_q(database)}.{_q(table)}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    (
        df.write.format("parquet")
        .option("compression", "snappy")
        .option("path", path)
        .mode("overwrite")
        .saveAsTable(name)
    )
    return f"{database}.{table}"
