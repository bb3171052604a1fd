"""Intermediate results that outlive a lost executor.

Both helpers keep data under the folder the session names in
``spark.checkpoint.dir``, which every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tierlake.session import checkpoint_root


def settled(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and go on from the stored rows."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def run_folder(spark, name: str) -> str:
    """A new folder of this run for tables worth reading column by column."""
    return f"{checkpoint_root(spark)}/tierlake-runs/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, path: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as a Parquet table at a new path and read it back."""
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
