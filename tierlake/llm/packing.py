"""Texts in compressed form, for joins that have to move them between machines.

Shuffles compress small blocks in haste; a text compressed by itself takes about a third less room.
"""

from __future__ import annotations

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType


def pack(values: list[bytes | None]) -> list[bytes | None]:
    squeeze = zstandard.ZstdCompressor(level=1).compress
    return [None if v is None else squeeze(v) for v in values]


def unpack(values: list[bytes | None]) -> list[bytes | None]:
    expand = zstandard.ZstdDecompressor().decompress
    return [None if v is None else expand(v) for v in values]


def _mapped(docs: DataFrame, column: str, kind, arrow: pa.DataType, change) -> DataFrame:
    schema = StructType([StructField(f.name, kind if f.name == column else f.dataType) for f in docs.schema])
    at = docs.columns.index(column)

    def run(batches):
        for batch in batches:
            columns = list(batch.columns)
            columns[at] = pa.array(change(columns[at].cast(pa.binary()).to_pylist()), pa.binary()).cast(arrow)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return docs.mapInArrow(run, schema)


def packed(docs: DataFrame, column: str = "text") -> DataFrame:
    """The same rows with a text or binary column compressed; null stays null."""
    return _mapped(docs, column, BinaryType(), pa.binary(), pack)


def unpacked(docs: DataFrame, column: str = "text") -> DataFrame:
    """The same rows with a packed column as text again."""
    return _mapped(docs, column, StringType(), pa.string(), unpack)
