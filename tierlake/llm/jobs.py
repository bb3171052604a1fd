"""Jobs over the tables of a folder: each takes a session and that folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.decontamination import find_benchmark_items
from tierlake.llm.language import identify_languages
from tierlake.llm.licenses import find_license_notices, summarize_notices
from tierlake.llm.line_chunks import remove_repeated_passages
from tierlake.llm.mixing import mix_sources, word_count
from tierlake.llm.near_duplicates import near_duplicates
from tierlake.llm.personal_data import find_personal_data
from tierlake.llm.quality import rate_quality
from tierlake.llm.repeated_strings import remove_repeated_strings
from tierlake.llm.storage import run_folder
from tierlake.llm.token_counts import count_tokens
from tierlake.llm.token_files import checksum, read_token_files, write_token_files

END_ID = 2
# Sources in code point order take these weights in turn.
SOURCE_WEIGHTS = [5, 2, 1]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=3, percent=85)


def token_ids(docs: DataFrame) -> DataFrame:
    """Write the texts' token ids as token files, read them back and sum them up per document."""
    path = run_folder(docs.sparkSession, "token-files")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), END_ID)
    return read_token_files(docs.sparkSession, path, "ids_crc32", "long", checksum)


def token_output(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, as read back from their compressed files."""
    return token_ids(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, with a quarter of the ids held out of training."""
    return identify_languages(_table(spark, folder, "documents"))


def with_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Sampling weight ``quality`` from the labels: good texts 2, bad ones a half, others null."""
    grade = labels.groupBy("doc_id").agg(F.max("quality").alias("grade"))
    weight = F.when(F.col("grade") == 1, 2.0).when(F.col("grade") == 0, 0.5)
    return docs.drop("quality").join(grade, "doc_id", "left").withColumn("quality", weight).drop("grade")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(with_quality(docs, _table(spark, folder, "labels")), SOURCE_WEIGHTS)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain items of the benchmark."""
    return find_benchmark_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the quality of every document."""
    return rate_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the unigram vocabulary."""
    return count_tokens(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and secrets in every document."""
    return find_personal_data(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages of several lines that earlier ones have."""
    return remove_repeated_passages(_table(spark, folder, "documents"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 50 bytes that earlier ones have."""
    return remove_repeated_strings(_table(spark, folder, "documents")).drop("kept")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return summarize_notices(find_license_notices(_table(spark, folder, "documents")))
