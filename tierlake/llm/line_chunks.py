"""Remove passages of several lines that other documents have already, in SQL expressions.

Every run of two adjacent lines is compared with all others, so a shared passage goes from its
first to its last line, whatever stands around it. A text is also cut into chunks of lines where a
hash of the last two lines says so; the cuts move with the content. Chunks are compared whole, which
covers what pairs of lines cannot tell apart, such as blank lines within a passage.

Closing brackets, headings and the like repeat everywhere without being copies. So the repeated lines that
follow each other in a text only go if they have enough visible characters together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One in this many line pairs ends a chunk.
SPACING = 3
# Visible characters that a passage has at least, about one long line.
LEAST_VISIBLE = 80


def _runs(docs: DataFrame, spacing: int) -> DataFrame:
    """Each pair of adjacent lines and each longer chunk: its place in a text and its checksum."""
    ends = f"""filter(sequence(0, size(lines) - 1), i ->
        i = size(lines) - 1 OR i > 0 AND pmod(xxhash64(sums[i - 1], sums[i]), {spacing}) = 0)"""
    pairs = r"""transform(slice(lines, 2, size(lines)), (l, i) -> if(l RLIKE '\\S' OR lines[i] RLIKE '\\S',
        struct(i AS start, i + 1 AS stop, unhex(concat(sums[i], sums[i + 1])) AS run), NULL))"""
    chunks = r"""transform(
        filter(transform(ends, (e, k) -> struct(if(k = 0, 0, ends[k - 1] + 1) AS start, e AS stop)), c ->
            c.stop - c.start > 1 AND exists(slice(lines, c.start + 1, c.stop - c.start + 1), l -> l RLIKE '\\S')),
        c -> struct(c.start, c.stop,
            unhex(sha2(binary(array_join(slice(sums, c.start + 1, c.stop - c.start + 1), '')), 256)) AS run))"""
    return (
        docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
        .select("doc_id", "text_hash", F.split("text", "\n", -1).alias("lines"))
        .withColumn("sums", F.expr("transform(lines, l -> left(sha2(binary(l), 256), 32))"))
        .withColumn("ends", F.expr(ends))
        # The outer form keeps Spark from working out every array a second time to test its size.
        .select("doc_id", "text_hash", F.explode_outer(F.expr(f"concat({pairs}, {chunks})")).alias("at"))
        .where("at IS NOT NULL")
        .select("doc_id", "text_hash", "at.*")
    )


def remove_repeated_passages(docs: DataFrame, spacing: int = SPACING, least_visible: int = LEAST_VISIBLE) -> DataFrame:
    """Each document's ``text`` without the passages of two or more lines that occur earlier.

    Takes ``doc_id`` and ``text``. A passage occurs earlier if a document with a smaller id has
    it, or the same document further up without overlap; lines are compared by SHA-256. Returns ``doc_id``,
    ``text``, ``n_lines`` and ``n_removed`` (lines). Passages with fewer than ``least_visible`` characters other than white space stay. A null text
    stays null with no lines. Of different texts that share an id one counts as earlier; rows without an id keep their text.
    """
    # Places are only valid in one text, and rows may share an id.
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    runs = _runs(texts, spacing)
    # Equal runs are summed up in each task before they are shuffled, however common they are.
    repeated = (
        runs.groupBy("run")
        .agg(F.min(F.struct("doc_id", "text_hash", "start")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("run", "first")
    )
    later = """first.doc_id < doc_id OR first.doc_id = doc_id AND (first.text_hash < text_hash
        OR first.text_hash = text_hash AND first.start < start - (stop - start))"""
    gone = (
        runs.join(repeated, "run")
        .where(later)
        .groupBy("doc_id", "text_hash")
        .agg(F.flatten(F.collect_list(F.sequence("start", "stop"))).alias("gone"))
    )
    # Lines that stay for certain; the repeated ones lie between them.
    fixed = "if(gone IS NULL, NULL, concat(array(-1), array_except(sequence(0, size(lines) - 1), gone), array(size(lines))))"
    between = "transform(slice(fixed, 2, size(fixed)), (stop, k) -> struct(fixed[k] + 1 AS start, stop))"
    visible = r"char_length(regexp_replace(array_join(slice(lines, x.start + 1, x.stop - x.start), ''), '\\s+', ''))"
    passages = f"filter({between}, x -> x.stop > x.start AND {visible} >= {least_visible})"
    kept = "array_except(sequence(0, size(lines) - 1), flatten(transform(passages, x -> sequence(x.start, x.stop - 1))))"
    return (
        texts.join(gone, ["doc_id", "text_hash"], "left")
        .withColumn("lines", F.split("text", "\n", -1))
        .withColumn("fixed", F.expr(fixed))
        .withColumn("passages", F.expr(passages))
        .withColumn("kept", F.expr(f"if(size(passages) > 0, {kept}, NULL)"))
        .select(
            "doc_id",
            F.expr(r"if(kept IS NULL, text, array_join(transform(kept, i -> lines[i]), '\n'))").alias("text"),
            F.expr("if(text IS NULL, NULL, bigint(size(lines)))").alias("n_lines"),
            F.expr("if(text IS NULL, NULL, bigint(if(kept IS NULL, 0, size(lines) - size(kept))))").alias("n_removed"),
        )
    )
