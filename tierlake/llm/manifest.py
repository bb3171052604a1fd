"""Merkle manifest of a document table: proof that a document is still what it was.

Every document is a leaf of its language's tree, placed by the rank of its ``doc_id``. Ranks come
from bitmaps, one 64-bit word per language and stretch of 64 ids, and a directory of how many ids lie
before each word, so no documents are sorted. Eight neighbouring nodes make one node of the next
level, up to one root per language; these roots, in language order, make the root of the table.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlake.llm.storage import settled

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 8
# Levels that one task reduces: a block has 8 * 8 * 8 nodes.
LEVELS = 3
BLOCK_BITS = 9
# The directory counts in stretches of so many words, then of so many stretches, and so on.
DIRECTORY_BITS = 8

NODE = "tree string, at long, digest string, size long"


class Manifest(NamedTuple):
    """Nodes of the trees, each with its ``tree``, its place ``at`` among the ``size`` of its level, and its ``digest``.

    ``languages`` starts with the documents, ``top`` with the languages' roots; each goes on with every
    third level up to the roots. The lowest level also has ``doc_id``.
    """

    languages: list[DataFrame]
    top: list[DataFrame]

    @property
    def root(self) -> str | None:
        """Digest of the whole table; None if it has no documents."""
        row = self.top[-1].select("digest").first()
        return row and row[0]


def row_digests(docs: DataFrame, fields=FIELDS) -> DataFrame:
    """``doc_id``, ``tree`` (named for the language) and ``digest`` of every row.

    A digest covers each field as its length in UTF-8 bytes, a colon and its value, or ``-`` for null.
    """
    texts = [F.col(c).cast("string") for c in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), tree.alias("tree"), F.sha2(F.concat(*parts), 256).alias("digest"))


def _with_directory(words: DataFrame, low: int, high: int) -> DataFrame:
    """Add ``before``, the sum of ``n`` over all smaller words of the tree; words lie from ``low`` to ``high``."""
    if high - low < 1 << DIRECTORY_BITS:
        stretch = Window.partitionBy("tree")
        base = F.lit(0)
    else:
        words = words.withColumn("up", F.shiftright("word", DIRECTORY_BITS))
        larger = settled(words.groupBy("tree", F.col("up").alias("word")).agg(F.sum("n").alias("n")))
        larger = _with_directory(larger, low >> DIRECTORY_BITS, high >> DIRECTORY_BITS)
        words = words.join(larger.select("tree", F.col("word").alias("up"), F.col("before").alias("base")), ["tree", "up"])
        stretch = Window.partitionBy("tree", "up")
        base = F.col("base")
    inside = F.sum("n").over(stretch.orderBy("word").rowsBetween(Window.unboundedPreceding, -1))
    return words.withColumn("before", (base + F.coalesce(inside, F.lit(0))).cast("long")).drop("up", "base")


def place_by_rank(leaves: DataFrame) -> DataFrame:
    """Add ``at``, how many smaller ids the tree has, and ``size``, how many ids it has in all."""
    leaves = leaves.withColumn("word", F.shiftright("doc_id", 6))
    words = settled(
        leaves.groupBy("tree", "word").agg(F.expr("bit_or(shiftleft(1L, cast(doc_id & 63 AS int)))").alias("bits"))
        .withColumn("n", F.bit_count("bits").cast("long"))
    )
    low, high = words.agg(F.min("word"), F.max("word")).first()
    placed = _with_directory(words, low or 0, high or 0).join(words.groupBy("tree").agg(F.sum("n").alias("size")), "tree")
    below = F.expr("bit_count(bits & ~shiftleft(-1L, cast(doc_id & 63 AS int)))")
    return leaves.join(placed, ["tree", "word"]).select("tree", (F.col("before") + below).alias("at"), "digest", "size", "doc_id")


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _slots(nodes: pa.Table) -> list[str]:
    """Digests of a block's nodes by place; rows of one place have the same digest."""
    places = [at & ((1 << BLOCK_BITS) - 1) for at in nodes.column("at").to_pylist()]
    slots = [""] * (max(places) + 1)
    for place, digest in zip(places, nodes.column("digest").to_pylist()):
        slots[place] = digest
    return slots


def _levels(slots: list[str], size: int) -> list[list[str]]:
    """The block's nodes and the levels above them; ``size`` counts the nodes of the whole tree's level."""
    levels = [slots]
    while size > 1 and len(levels) <= LEVELS:
        levels.append([_hash("".join(levels[-1][i : i + FANOUT])) for i in range(0, len(levels[-1]), FANOUT)])
        size = -(-size // FANOUT)
    return levels


def _path(levels: list[list[str]], at: int) -> list[str]:
    """What stands before and after a node, then before and after its parent, and so on."""
    path = []
    for level in levels[:-1]:
        run = at - at % FANOUT
        path += ["".join(level[run:at]), "".join(level[at + 1 : run + FANOUT])]
        at //= FANOUT
    return path


def _fold(digest: str, path: list[str]) -> str:
    for before, after in zip(path[::2], path[1::2]):
        digest = _hash(before + digest + after)
    return digest


def _blocks(nodes: DataFrame):
    return nodes.withColumn("block", F.shiftright("at", BLOCK_BITS)).groupBy("tree", "block")


def _reduce(nodes: pa.Table) -> pa.Table:
    first = nodes.slice(0, 1).to_pylist()[0]
    root = _levels(_slots(nodes), first["size"])[-1][0]
    return pa.table({"tree": [first["tree"]], "at": [first["at"] >> BLOCK_BITS], "digest": [root], "size": [-(-first["size"] >> BLOCK_BITS)]})


def _up(nodes: DataFrame) -> list[DataFrame]:
    """Every third level from ``nodes`` to the roots."""
    largest = nodes.agg(F.max("size")).first()[0] or 1
    levels = [nodes]
    while len(levels) == 1 or largest > 1:
        levels.append(settled(_blocks(levels[-1]).applyInArrow(_reduce, NODE)))
        largest = -(-largest >> BLOCK_BITS)
    return levels


def build_manifest(docs: DataFrame, fields=FIELDS) -> Manifest:
    """Manifest of the rows of ``docs`` under the given ``fields``.

    Rows without a ``doc_id`` have no place and are left out. Rows that share an id and a language
    are one leaf, that of the smallest digest, so exact copies are all covered. Null
    languages have a tree of their own, which comes first. Empty tables have a manifest without a root.
    """
    leaves = row_digests(docs, fields).where("doc_id IS NOT NULL").groupBy("tree", "doc_id").agg(F.min("digest").alias("digest"))
    languages = _up(settled(place_by_rank(settled(leaves))))
    # One row per language.
    order, everything = Window.orderBy("tree"), Window.partitionBy()
    roots = languages[-1].select(
        F.lit("").alias("tree"), (F.row_number().over(order) - 1).cast("long").alias("at"), "digest",
        F.count(F.lit(1)).over(everything).alias("size"), F.col("tree").alias("language"),
    )
    return Manifest(languages, _up(settled(roots)))


def _down(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """The path from each node to the root of the table, given the paths of the level above."""

    def spread(nodes: pa.Table, above: pa.Table) -> pa.Table:
        levels = _levels(_slots(nodes), nodes.column("size")[0].as_py())
        rest = above.column("path")[0].as_py()
        at = nodes.column("at")
        paths = [_path(levels, i & ((1 << BLOCK_BITS) - 1)) + rest for i in at.to_pylist()]
        return pa.table({"tree": nodes.column("tree"), "at": at, "path": pa.array(paths, pa.list_(pa.string()))})

    by_block = above.select("tree", F.col("at").alias("block"), "path").groupBy("tree", "block")
    return _blocks(nodes.select("tree", "at", "digest", "size")).cogroup(by_block).applyInArrow(spread, "tree string, at long, path array<string>")


def verify_documents(manifest: Manifest, docs: DataFrame, fields=FIELDS) -> DataFrame:
    """Check every row of ``docs`` against the manifest by its proof.

    Returns per row ``doc_id``; ``leaf``, ``subroot`` and ``root`` of the manifest; ``proof_sha256``, the checksum of the
    siblings on the way up; ``folded_root``, what the present row and these siblings give; and
    ``verified``, whether that is the root. Rows that the manifest doesn't know (a new id, another
    language, no id) have nulls and are not verified. Documents that are gone give a row without ``folded_root``.
    """
    now = row_digests(docs, fields).groupBy("doc_id", "tree", F.col("digest").alias("now")).agg(F.count(F.lit(1)).alias("copies"))
    joined = settled(manifest.languages[0].join(now, ["doc_id", "tree"], "full"))
    root = manifest.root
    empty = F.array().cast("array<string>")
    above = manifest.top[-1].select("tree", "at", empty.alias("path"))
    for nodes in reversed(manifest.top[:-1]):
        above = _down(nodes, above)
    subroots = manifest.languages[-1].select("tree", F.col("digest").alias("subroot"))
    above = manifest.top[0].join(above.select("at", "path"), "at").select(F.col("language").alias("tree"), F.lit(0).cast("long").alias("at"), "path")
    for nodes in reversed(manifest.languages[1:-1]):
        above = _down(nodes, above)

    def check(leaves: pa.Table, above: pa.Table) -> pa.Table:
        levels = _levels(_slots(leaves), leaves.column("size")[0].as_py())
        rest = above.column("path")[0].as_py()
        proofs, folded = [], []
        for at, now in zip(leaves.column("at").to_pylist(), leaves.column("now").to_pylist()):
            path = _path(levels, at & ((1 << BLOCK_BITS) - 1)) + rest
            proofs.append(_hash("".join(path)))
            folded.append(None if now is None else _fold(now, path))
        found = {c: leaves.column(c) for c in ("doc_id", "copies", "digest")}
        return pa.table({**found, "subroot": above.column("subroot").take([0] * len(proofs)), "proof_sha256": proofs, "folded_root": pa.array(folded, pa.string())})

    by_block = above.join(subroots, "tree").select("tree", F.col("at").alias("block"), "path", "subroot").groupBy("tree", "block")
    schema = "doc_id long, copies long, digest string, subroot string, proof_sha256 string, folded_root string"
    known = _blocks(joined.where("digest IS NOT NULL")).cogroup(by_block).applyInArrow(check, schema).withColumn("root", F.lit(root))
    rows = known.unionByName(joined.where("digest IS NULL").select("doc_id", "copies"), allowMissingColumns=True)
    # Equal rows went through as one.
    copies = F.explode(F.array_repeat(F.lit(1), F.coalesce("copies", F.lit(1)).cast("int")))
    return rows.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof_sha256", "folded_root",
        F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"), copies.alias("copy"),
    ).drop("copy")
