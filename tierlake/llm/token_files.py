"""Token files: compressed token ids of a corpus in document order.

A token file folder holds ``documents``, a Parquet table with one row per document
in ascending ``doc_id`` order (``start``: tokens of all documents before it,
``payload``: its ids in a Huffman code shared by the whole corpus, ``marks``: bit
offsets after every 512 ids), and ``code``, the code length of each id. Each
document decodes alone, and long ones from many offsets at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm import huffman
from tierlake.llm.storage import run_folder, stored
from tierlake.llm.tokens import encode_documents, piece_encoder, stretches

LONGEST_CODE = 17
# Ids coded or decoded at once.
AT_ONCE = 1 << 20


def _id_counts(encoded: DataFrame, dtype: np.dtype) -> np.ndarray:
    """How often each id occurs; one row per id of the vocabulary reaches the driver."""

    def run(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for a, b in stretches(batch.column("n_tokens").to_numpy(), AT_ONCE):
                found = np.bincount(np.frombuffer(b"".join(batch.column("ids").slice(a, b - a).to_pylist()), dtype))
                if len(found) > len(total):
                    total = np.concatenate([total, np.zeros(len(found) - len(total), np.int64)])
                total[: len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    rows = encoded.select("n_tokens", "ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n")).collect()
    counts = np.zeros(max((i for i, _ in rows), default=0) + 1, np.int64)
    for i, n in rows:
        counts[i] = n
    return counts


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every text, append ``end_id`` to each and write token files at a new ``path``.

    Null texts are empty documents. Rows that share a ``doc_id`` follow each other,
    and rows without one come first. An empty table gives empty token files.
    """
    spark = docs.sparkSession
    encoded = stored(encode_documents(docs, tokenizer_path, end_id), run_folder(spark, "token-ids"), "zstd")
    dtype = piece_encoder(tokenizer_path).dtype
    code = huffman.Code(huffman.code_lengths(_id_counts(encoded, dtype), LONGEST_CODE))
    lengths, codes = code.lengths, code.encoder()

    def shrink(batches):
        for batch in batches:
            sizes = batch.column("n_tokens").to_numpy()
            for a, b in stretches(sizes, AT_ONCE):
                ids = np.frombuffer(b"".join(batch.column("ids").slice(a, b - a).to_pylist()), dtype)
                payload, marks = huffman.encode(ids, sizes[a:b], lengths, codes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("part").slice(a, b - a), batch.column("doc_id").slice(a, b - a), pa.array(sizes[a:b]), pa.array(payload, pa.binary()), pa.array(marks, pa.binary())],
                    names=["part", "doc_id", "n_tokens", "payload", "marks"],
                )

    # Ranges of doc_id with about equally many documents; their token totals place each range.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = encoded.select(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], 10_000)).first()[0]
    bounds = sorted(set(bounds or []))
    part = F.when(F.col("doc_id").isNull(), 0).otherwise(F.aggregate(F.lit(bounds).cast("array<long>"), F.lit(0), lambda n, x: n + (x < F.col("doc_id")).cast("int")))
    ranged = encoded.withColumn("part", part)
    totals = dict(ranged.groupBy("part").agg(F.sum("n_tokens")).collect())
    before = np.concatenate([[0], np.cumsum([totals.get(i, 0) for i in range(len(bounds) + 1)])]).tolist()

    def place(batches):
        at = None
        for batch in batches:
            sizes = batch.column("n_tokens").to_numpy()
            if len(sizes):
                at = before[batch.column("part")[0].as_py()] if at is None else at
                start = at + np.cumsum(sizes) - sizes
                at += int(sizes.sum())
                yield pa.RecordBatch.from_arrays([pa.array(start), *batch.columns[1:]], names=["start", *batch.schema.names[1:]])

    (
        ranged.mapInArrow(shrink, "part int, doc_id long, n_tokens long, payload binary, marks binary")
        .repartitionById(len(bounds) + 1, F.col("part"))
        .sortWithinPartitions("doc_id", "payload")
        .mapInArrow(place, "start long, doc_id long, n_tokens long, payload binary, marks binary")
        .write.option("compression", "none")
        .parquet(f"{path}/documents")
    )
    table = [(i, int(n)) for i, n in enumerate(lengths) if n]
    spark.createDataFrame(table, "id int, bits int").coalesce(1).write.parquet(f"{path}/code")


def read_token_files(spark: SparkSession, path: str, column: str, kind: str, of: Callable[[np.ndarray], object]) -> DataFrame:
    """Decode token files and keep ``of(ids)`` of each document as ``column`` of SQL type ``kind``."""
    rows = spark.read.parquet(f"{path}/code").collect()
    lengths = np.zeros(max((r.id for r in rows), default=0) + 1, np.uint8)
    for r in rows:
        lengths[r.id] = r.bits
    code = huffman.Code(lengths)
    table, bits = code.decoder(), code.bits

    def run(batches):
        for batch in batches:
            sizes = batch.column("n_tokens").to_numpy()
            for a, b in stretches(sizes, AT_ONCE):
                some = batch.slice(a, b - a)
                ids = huffman.decode(some.column("payload").to_pylist(), some.column("marks").to_pylist(), sizes[a:b], table, bits)
                edge = np.concatenate([[0], np.cumsum(sizes[a:b])])
                found = [of(ids[x:y]) for x, y in zip(edge[:-1], edge[1:])]
                yield pa.RecordBatch.from_arrays([*some.select(["doc_id", "start", "n_tokens"]).columns, pa.array(found)], names=["doc_id", "start", "n_tokens", column])

    return spark.read.parquet(f"{path}/documents").mapInArrow(run, f"doc_id long, start long, n_tokens long, {column} {kind}")


def checksum(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of the ids as little-endian 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
