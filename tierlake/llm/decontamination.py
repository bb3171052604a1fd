"""Find benchmark items inside training documents with BM25 and block-max WAND.

The items are the indexed side and passages of the training texts are the queries.
An item counts as leaked when most of its five-word shingles stand in one passage,
in its question as well as in its answer. That bounds how many of its words a
passage can lack, hence the BM25 score that every leak must reach: passages whose
upper bounds stay below it are skipped without losing any.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.llm import words
from tierlake.llm.storage import settled

SHINGLE = 5
K1, B = 1.2, 0.75
# Items whose score bounds are summed up together.
BLOCK_ITEMS = 8
# Bytes of item texts in one index, which every executor gets; larger benchmarks take several.
INDEX_BYTES = 32 << 20


class ItemIndex:
    """Inverted index of benchmark items, in blocks with their largest term scores."""

    def __init__(self, ids: list[int], texts: list[str], percent: int):
        parts = []
        for block in words.blocks(_folded(texts)):
            hashes = words.word_hashes(block)
            parts += [hashes[a:b] for a, b in zip(block.first[:-1], block.first[1:])]
        # Fewer words than a shingle would match by chance.
        use = [i for i, p in enumerate(parts) if len(p) >= SHINGLE]
        self.ids = [ids[i] for i in use]
        parts = [parts[i] for i in use]
        self.stride = max(map(len, parts), default=1)
        self.percent = percent
        terms = [np.unique(p, return_counts=True) for p in parts]
        vocabulary, frequency = np.unique(np.concatenate([t for t, _ in terms] or [np.zeros(0, np.uint64)]), return_counts=True)
        idf = np.log1p((len(parts) - frequency + 0.5) / (frequency + 0.5))
        mean = np.mean([len(p) for p in parts] or [1])

        self.shingles, self.postings, self.least = [], [], np.zeros(len(parts))
        bounds: dict[tuple[int, int], float] = {}
        needed = np.full(-(-len(parts) // BLOCK_ITEMS), np.inf)
        for i, (part, (term, count)) in enumerate(zip(parts, terms)):
            score = idf[np.searchsorted(vocabulary, term)] * count * (K1 + 1) / (count + K1 * (1 - B + B * len(part) / mean))
            own, _ = words.shingles(part, np.array([0, len(part)]), SHINGLE)
            half = max(1, len(own) // 2)
            self.shingles.append((own[:half], own[half:]))
            # Each word a passage lacks costs a shingle at least, so only so many can be missing.
            missing = len(own) * (100 - percent) // 100
            order = np.argsort(-score, kind="stable")
            lost = score[order[:missing]].sum()
            self.least[i] = score.sum() - lost - 1e-6
            self.postings.append((term, score))
            # The strongest terms alone have to reach what the others cannot make up for.
            strong = order[: 2 * missing + 4]
            block = i // BLOCK_ITEMS
            needed[block] = min(needed[block], score[strong].sum() - lost - 1e-6)
            for t, s in zip(term[strong].tolist(), score[strong].tolist()):
                bounds[t, block] = max(bounds.get((t, block), 0.0), s)
        keys = sorted(bounds)
        self.strong, first = np.unique(np.array([t for t, _ in keys], np.uint64), return_index=True)
        self.first = np.append(first, len(keys))
        self.block = np.array([b for _, b in keys], np.int64)
        self.bound = np.array([bounds[k] for k in keys])
        self.needed = needed

    def _passages(self, hashes: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int]]:
        """``(text, passage, block)`` whose summed bounds are high enough."""
        place = np.minimum(np.searchsorted(self.strong, hashes), len(self.strong) - 1)
        at = np.flatnonzero(self.strong[place] == hashes)
        text = np.searchsorted(first, at, "right") - 1
        passage = (at - first[text]) // self.stride
        # Passages are two strides long and overlap by one, so no item is cut in two.
        key = np.stack([np.tile(text, 2), np.concatenate([passage, passage - 1]), np.tile(place[at], 2)])
        key = _unique(key[:, key[1] >= 0])
        text, passage, term = key
        many = self.first[term + 1] - self.first[term]
        posting = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many - self.first[term], many)
        wide = (np.repeat(text, many) * (passage.max(initial=0) + 1) + np.repeat(passage, many)) * len(self.needed) + self.block[posting]
        order = np.argsort(wide, kind="stable")
        found, start = np.unique(wide[order], return_index=True)
        total = np.add.reduceat(self.bound[posting][order], start) if len(found) else np.zeros(0)
        found = found[total >= self.needed[found % len(self.needed)]]
        block, rest = found % len(self.needed), found // len(self.needed)
        return list(zip((rest // (passage.max(initial=0) + 1)).tolist(), (rest % (passage.max(initial=0) + 1)).tolist(), block.tolist()))

    def search(self, texts: list[str | None]) -> list[list[int]]:
        """Ids of the items that each text contains, in order."""
        found: list[set[int]] = [set() for _ in texts]
        if not self.ids:
            return [[] for _ in texts]
        for block in words.blocks(_folded(texts)):
            hashes = words.word_hashes(block)
            for text, passage, items in self._passages(hashes, block.first):
                begin = block.first[text] + passage * self.stride
                part = hashes[begin : min(begin + 2 * self.stride, block.first[text + 1])]
                present, own = np.unique(part), None
                for i in range(items * BLOCK_ITEMS, min((items + 1) * BLOCK_ITEMS, len(self.ids))):
                    term, score = self.postings[i]
                    if score[np.isin(term, present)].sum() < self.least[i]:
                        continue
                    own = words.shingles(part, np.array([0, len(part)]), SHINGLE)[0] if own is None else own
                    question, answer = (np.isin(s, own).sum() for s in self.shingles[i])
                    q, a = map(len, self.shingles[i])
                    if 100 * (question + answer) >= self.percent * (q + a) and 2 * question >= q and 2 * answer >= a:
                        found[block.rows[text]].add(self.ids[i])
        return [sorted(f) for f in found]


def _folded(texts: list[str | None]) -> list[bytes]:
    return words.to_bytes(t.lower() if isinstance(t, str) else None for t in texts)


def _unique(key: np.ndarray) -> np.ndarray:
    """Distinct columns of three small non-negative rows."""
    b, c = key[1].max(initial=0) + 1, key[2].max(initial=0) + 1
    flat = np.unique((key[0] * b + key[1]) * c + key[2])
    return np.stack([flat // c // b, flat // c % b, flat % c])


def _search_with(index: ItemIndex):
    @F.pandas_udf("array<long>")
    def found(text: pd.Series) -> pd.Series:
        return pd.Series(index.search(text.tolist()), dtype=object)

    return found


def with_benchmark_items(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with ``items``: sorted ids of the benchmark items of which ``text`` holds at least ``percent``.

    ``benchmark`` has ``item_id`` and ``text``. Null and empty texts hold nothing. Items without an
    id, without text or of fewer than five words are never looked for. Letter case doesn't matter.
    A benchmark that takes several indexes is searched for one index at a time.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // INDEX_BYTES + 1

    def search(shard: int) -> Column:
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(shards)) == shard).distinct().orderBy("item_id", "text").collect()
        return _search_with(ItemIndex([r[0] for r in own], [r[1] for r in own], percent))(F.col("text"))

    if shards == 1:
        return docs.withColumn("items", search(0))
    # What a text holds depends on nothing else, so its checksum leads matches back to it.
    checksum = F.sha2(F.col("text").cast("binary"), 256)
    matches = None
    for shard in range(shards):
        # Stored before the next index is built, so that only one is held.
        found = settled(docs.select(checksum.alias("_text"), F.explode(search(shard)).alias("_item")).distinct())
        matches = found if matches is None else matches.union(found)
    held = matches.groupBy("_text").agg(F.array_sort(F.collect_set("_item")).alias("items"))
    return (
        docs.withColumn("_text", checksum).join(held, "_text", "left")
        .select(*docs.columns, F.coalesce("items", F.array().cast("array<long>")).alias("items"))
    )


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """Each document's ``doc_id``, leaked benchmark ``items`` and ``kept``, false if there are any.

    Takes ``doc_id`` and ``text`` from ``docs``; see ``with_benchmark_items`` for what counts.
    """
    found = with_benchmark_items(docs.select("doc_id", "text"), benchmark, percent).select("doc_id", "items")
    return found.withColumn("kept", F.size("items") == 0)
