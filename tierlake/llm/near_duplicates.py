"""Near-duplicate documents by SetSketch registers.

A document is the set of its word shingles. Its sketch has registers that hold
exponentially spaced, truncated minima of hashed shingles: two sets agree in a
register about as often as they share shingles, and the register-wise maximum
of two sketches is the sketch of the union. Documents that agree in a whole
band of registers become candidates; a likelihood test on all registers drops
the hopeless ones, and the full shingle sets decide the rest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlake.llm import words
from tierlake.llm.components import connected_components
from tierlake.llm.packing import packed, unpack
from tierlake.llm.storage import settled

BAND_REGISTERS = 6
# Chance that two documents right at the threshold never share a band.
MISS = 1e-7
# Members of a band bucket that every other member is compared with.
HUBS = 8
# Shingles that one task of the search between groups holds on each side.
BLOCK_SHINGLES = 2_000_000
# Register scale: value k stands for minima near BASE ** -k / RATE.
BASE, RATE, TOP = 1.001, 20.0, 65535


def band_count(percent: int) -> int:
    """Bands needed so that a pair at the threshold is missed with chance ``MISS``."""
    return math.ceil(math.log(MISS) / math.log1p(-((percent / 100) ** BAND_REGISTERS)))


def _multipliers(n: int) -> np.ndarray:
    return np.random.default_rng(5).integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def registers(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """SetSketch registers of a non-empty set of shingle hashes."""
    least = np.full(len(multipliers), np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 1024):
        np.minimum(least, (shingles[at : at + 1024, None] * multipliers).min(axis=0), out=least)
    exponential = -np.log1p(-(least + 1.0) / 2.0**64 * (1 - 1e-12)) / RATE
    return np.clip(1 - np.log(exponential) / math.log(BASE), 0, TOP).astype(np.uint16)


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [t or b"" for t in batch.column("text").to_pylist()]


def shingle_sets(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, A-Z lower-cased."""
    for block in words.blocks(texts, lower=True):
        hashes, begin = words.shingles(words.word_hashes(block), block.first, size)
        for i in range(len(block.rows)):
            yield np.unique(hashes[begin[i] : begin[i + 1]])


def _sketch(docs: DataFrame, size: int, bands: int) -> DataFrame:
    """Per document: set size, two keys that tell sets apart, registers and band keys."""
    schema = "doc_id long, n_shingles long, key_a long, key_b long, registers binary, bands array<long>"
    steps = _multipliers(bands * BAND_REGISTERS)

    def run(batches):
        for batch in batches:
            rows = []
            for s in shingle_sets(_texts(batch), size):
                if not len(s):
                    rows.append((0, None, None, None, None))
                    continue
                r = registers(s, steps)
                keyed = (r.astype(np.uint64) + np.uint64(1)) * steps
                band = words.mix(keyed.reshape(bands, -1).sum(axis=1, dtype=np.uint64) + np.arange(bands, dtype=np.uint64))
                sums = np.array([s.sum(dtype=np.uint64), words.mix(s).sum(dtype=np.uint64)]).view(np.int64)
                rows.append((len(s), int(sums[0]), int(sums[1]), r.tobytes(), band.view(np.int64)))
            columns = list(zip(*rows)) or [()] * 5
            types = pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))],
                names=["doc_id", "n_shingles", "key_a", "key_b", "registers", "bands"],
            )

    return docs.mapInArrow(run, schema)


def _shared_buckets(sketches: DataFrame) -> DataFrame:
    """Band buckets of more than one document: ``bucket, doc_id`` and the bucket's ``crowd``."""
    member = sketches.select("doc_id", F.explode("bands").alias("bucket"))
    crowd = member.groupBy("bucket").agg(F.count("*").alias("crowd")).where("crowd > 1")
    return member.join(crowd, "bucket")


def _candidates(shared: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of ids that share a band bucket, linear in the bucket's size.

    Every member meets the bucket's most popular members: those whose bands are
    shared with the most documents, as those of a text that many copies were
    made from. In buckets of up to ``HUBS + 1`` members this is every pair; what
    larger ones leave apart is searched group against group afterwards.
    """
    fame = shared.groupBy("doc_id").agg(F.sum("crowd").alias("fame"))
    # Spark keeps the best rows of each task before it shuffles them, so a huge bucket stays cheap.
    rank = Window.partitionBy("bucket").orderBy(F.desc("fame"), "doc_id")
    hubs = (
        shared.join(fame, "doc_id")
        .withColumn("rank", F.row_number().over(rank))
        .where(F.col("rank") <= HUBS)
        .select("bucket", F.col("doc_id").alias("hub"))
    )
    return (
        shared.join(hubs, "bucket")
        .where("doc_id <> hub")
        .select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b"))
        .distinct()
    )


def plausible(left: np.ndarray, right: np.ndarray, n: np.ndarray, m: np.ndarray, percent: int) -> np.ndarray:
    """Whether a similarity of ``percent`` is likely enough, given register pairs and set sizes.

    The joint likelihood of "first larger", "second larger" and "equal" counts
    is taken at every hundredth; a pair goes only if its best value lies below the
    threshold and beats the threshold's likelihood by six standard deviations.
    """
    above, below = (left > right).sum(axis=1), (left < right).sum(axis=1)
    equal = left.shape[1] - above - below
    share = n / (n + m)

    def log_likelihood(similarity):
        chance = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / math.log(BASE)
        p, q = chance(share - (1 - share) * similarity), chance((1 - share) - share * similarity)
        return above * np.log(p) + below * np.log(q) + equal * np.log(np.maximum(1 - p - q, 1e-9))

    at = log_likelihood(percent / 100)
    best = np.max([log_likelihood(s / 100) for s in range(percent)], axis=0)
    return best - at < 18


def _likely(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    def side(name):
        return sketches.select(
            F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("registers").alias(f"r_{name}")
        )

    both = (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    )

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                r = [np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16) for c in ("r_a", "r_b")]
                n = [batch.column(c).to_numpy() for c in ("n_a", "n_b")]
                keep = plausible(*(x.reshape(batch.num_rows, -1) for x in r), *n, percent)
                yield batch.select(["a", "b"]).filter(pa.array(keep))

    return both.mapInArrow(run, "a long, b long")


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    need = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()

    def sets(batches):
        for batch in batches:
            found = [s.tobytes() for s in shingle_sets([t or b"" for t in unpack(batch.column("text").to_pylist())], size)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], names=["doc_id", "set"])

    full = settled(packed(docs).join(need, "doc_id", "left_semi").mapInArrow(sets, "doc_id long, set binary"))

    def compare(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                common = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (
        pairs.join(full.select(F.col("doc_id").alias("a"), F.col("set").alias("x")), "a")
        .join(full.select(F.col("doc_id").alias("b"), F.col("set").alias("y")), "b")
        .mapInArrow(compare, "a long, b long")
    )


def _crowded(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """Documents of large buckets in which the most popular members did not tie all together.

    One row for each ``main``, the largest group of a bucket, and member of such a bucket;
    ``outside`` tells members of other groups.
    """
    member = shared.where(F.col("crowd") > HUBS + 1).select("bucket", "doc_id").join(groups, "doc_id")
    mixed = (
        member.groupBy("bucket", "component").agg(F.count("*").alias("n"))
        .groupBy("bucket")
        .agg(F.count("*").alias("parts"), F.max(F.struct("n", "component"))["component"].alias("main"))
        .where("parts > 1")
    )
    return (
        member.join(mixed.select("bucket", "main"), "bucket")
        .select("main", "doc_id", "component", "n_shingles", (F.col("component") != F.col("main")).alias("outside"))
        .distinct()
    )


def joined_groups(rows: list[np.ndarray], groups: np.ndarray, asked: list[np.ndarray], own: np.ndarray, percent: int) -> set[tuple[int, int]]:
    """Pairs of groups with a link between a set of ``asked`` and one of ``rows``."""
    sizes = np.array([len(s) for s in rows])
    known, codes = np.unique(np.concatenate(rows), return_inverse=True)
    begin = np.cumsum(sizes) - sizes
    inside, found = np.zeros(len(known), np.int32), set()
    for group, s in zip(own.tolist(), asked):
        at = np.minimum(np.searchsorted(known, s), len(known) - 1)
        at = at[known[at] == s]
        inside[at] = 1
        common = np.add.reduceat(inside[codes], begin, dtype=np.int64)
        inside[at] = 0
        linked = (100 * common >= percent * (sizes + len(s) - common)) & (groups != group)
        found.update((group, other) for other in np.unique(groups[linked]).tolist())
    return found


def _links_between_groups(shared: DataFrame, groups: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of groups that the most popular members of large buckets left apart.

    Members outside a bucket's main group meet all of its members, block against block;
    a task returns which groups belong together, not which documents.
    """
    crowded = settled(_crowded(shared, groups))
    share = lambda total: F.ceil(total / BLOCK_SHINGLES).cast("int")
    blocks = crowded.groupBy("main").agg(
        share(F.sum("n_shingles")).alias("row_blocks"),
        share(F.sum(F.when(F.col("outside"), F.col("n_shingles")))).alias("asked_blocks"),
    )
    need = crowded.select("doc_id").distinct()
    full = packed(docs).join(need, "doc_id", "left_semi")

    def sets(batches):
        for batch in batches:
            found = [s.tobytes() for s in shingle_sets([t or b"" for t in unpack(batch.column("text").to_pylist())], size)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], names=["doc_id", "set"])

    placed = crowded.join(blocks, "main").join(full.mapInArrow(sets, "doc_id long, set binary"), "doc_id")
    own_block = lambda count: F.pmod(F.xxhash64("doc_id"), F.col(count)).cast("int")
    every_block = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    rows = placed.withColumn("asks", F.lit(False)).withColumn("i", own_block("row_blocks")).withColumn("j", every_block("asked_blocks"))
    asked = placed.where("outside").withColumn("asks", F.lit(True)).withColumn("j", own_block("asked_blocks")).withColumn("i", every_block("row_blocks"))
    columns = ["main", "i", "j", "asks", "component", "set"]

    def compare(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        of = table.column("component").to_numpy()
        found = [np.frombuffer(s, np.uint64) for s in table.column("set").to_pylist()]
        pairs: set[tuple[int, int]] = set()
        if asks.any() and not asks.all():
            pairs = joined_groups(
                [s for s, a in zip(found, asks) if not a], of[~asks], [s for s, a in zip(found, asks) if a], of[asks], percent
            )
        return pa.table({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())})

    return rows.select(columns).union(asked.select(columns)).groupBy("main", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Takes ``doc_id`` (long) and ``text`` from ``docs``; other columns are ignored.
    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links, its own included) and ``kept``, true for
    that smallest document only. Words are runs of anything but ASCII white space,
    with A-Z lower-cased; a text of fewer words than a shingle is one shingle.

    A null or wordless text has no shingles and links with nothing. Rows that
    repeat an id share its group. A row without an id is kept in no group.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    sketches = settled(_sketch(docs, shingle_words, band_count(percent)))
    # Equal sets are one group from the start; only their first document looks for others.
    equal = sketches.where("doc_id is not null and n_shingles > 0").groupBy("key_a", "key_b", "n_shingles")
    leaders = settled(equal.agg(F.min("doc_id").alias("leader")))
    first = leaders.select(F.col("leader").alias("doc_id")).distinct()
    lead = settled(sketches.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    shared = settled(_shared_buckets(lead))
    pairs = settled(_likely(_candidates(shared), lead, percent))
    found = connected_components(_confirmed(pairs, docs, shingle_words, percent)).withColumnRenamed("id", "leader")
    grouped = leaders.join(found, "leader", "left").withColumn("part", F.coalesce("component", "leader")).drop("component")
    by_id = grouped.select(F.col("leader").alias("doc_id"), "n_shingles", F.col("part").alias("component"))
    apart = _links_between_groups(shared, by_id, docs, shingle_words, percent)
    united = connected_components(apart).select(F.col("id").alias("part"), F.col("component").alias("whole"))
    group = grouped.join(united, "part", "left").select(
        "key_a", "key_b", "n_shingles", F.coalesce("whole", "part").alias("component")
    )
    return (
        sketches.select("doc_id", "n_shingles", "key_a", "key_b")
        .join(group, ["key_a", "key_b", "n_shingles"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
