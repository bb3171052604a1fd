"""Turn the documents of a folder into training tokens, stage by stage.

Each stage takes the session, what the stage before it kept and the folder of the
other tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm import jobs
from tierlake.llm.decontamination import with_benchmark_items
from tierlake.llm.language import UNKNOWN, held_out, predicted_language, train_on
from tierlake.llm.mixing import mix_sources, word_count
from tierlake.llm.near_duplicates import near_duplicates
from tierlake.llm.packing import packed, unpacked
from tierlake.llm.storage import run_folder, settled, stored

# Below this probability a text is in none of the languages the labels know.
LEAST_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and those that no known language fits."""
    model = train_on(docs.where(~F.coalesce(held_out(), F.lit(False))))
    found = docs.withColumn("_found", predicted_language(F.col("text"), model))
    return found.where((F.col("_found.lang") != UNKNOWN) & (F.col("_found.score") >= LEAST_SCORE)).drop("_found")


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the last text in code point order of those that share an id; rows without an id all stay."""
    repeated = settled(docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"))
    if repeated.isEmpty():
        return docs
    row = F.struct("text", *(c for c in docs.columns if c != "text"))
    kept = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.max(row).alias("row")).select("row.*")
    return docs.join(repeated, "doc_id", "left_anti").unionByName(settled(kept))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop all but the first document of each group of near copies, and all but one row of each id."""
    docs = one_row_per_id(docs)
    copies = near_duplicates(docs, shingle_words=5, percent=80).where(~F.col("kept")).select("doc_id")
    return unpacked(packed(docs).join(copies, "doc_id", "left_anti").select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return with_benchmark_items(docs, benchmark).where(F.size("items") == 0).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target sizes."""
    # Documents without an id are drawn one by one, by their text.
    keyed = docs.withColumn("_key", F.coalesce("doc_id", F.xxhash64("text", F.lit("no id"))))
    sized = keyed.select(F.col("_key").alias("doc_id"), "source", word_count(F.col("text")).alias("size"))
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    mix = mix_sources(jobs.with_quality(sized, labels), jobs.SOURCE_WEIGHTS)
    copies = mix.groupBy(F.col("doc_id").alias("_key")).agg(F.max("copies").cast("int").alias("_copies")).where("_copies > 0")
    repeated = keyed.join(copies, "_key").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    return repeated.select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the mix and write it as token files."""
    return jobs.token_ids(docs)


STAGES = [
    ("known languages", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("token output", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored before the next reads it."""
    path = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, folder), f"{path}/{number}")
    return docs
