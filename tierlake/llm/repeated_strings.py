"""Remove long strings that an earlier document has, with sorted suffixes.

Every string of ``length`` bytes is filed under the smallest hash among the short
strings inside it, so equal strings meet whichever document they stand in. Only
those under hashes that occur in several texts are brought together.
There their suffixes are sorted: by a few words of eight bytes at once while prefixes are short,
and through a blind trie, which looks at branching bytes only, where long prefixes agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm import words
from tierlake.llm.packing import pack, packed, unpack
from tierlake.llm.storage import settled

INNER = 20
# Words of eight bytes that are sorted before the blind tries take over.
SHALLOW = 5


def filed_runs(texts: list[bytes], length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per text its number, and runs of string starts filed under one hash: hashes, first and last starts."""
    for block in words.blocks(texts):
        run, back = words.prefix_hashes(block.data)
        if len(block.data) <= length:
            continue
        inner = words.mix((run[INNER:] - run[:-INNER]) * back[: len(run) - INNER])
        span, width = length - INNER + 1, 1
        least = inner
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
        change = np.flatnonzero(np.diff(least)) + 1
        for i, row in enumerate(block.rows):
            begin, end = block.offset[i], block.offset[i] + len(texts[row]) - length + 1
            if end > begin:
                inside = change[np.searchsorted(change, begin, "right") : np.searchsorted(change, end)]
                first = np.concatenate([[begin], inside])
                yield row, least[first], first - begin, np.append(inside, end) - 1 - begin


def blind_trie_order(strings: list[bytes]) -> list[bytes]:
    """Sort distinct strings of one length by their branching bytes alone."""
    if len(strings) < 2:
        return strings
    branch = len(commonprefix(strings))
    sides: dict[int, list[bytes]] = {}
    for s in strings:
        sides.setdefault(s[branch], []).append(s)
    return [s for byte in sorted(sides) for s in blind_trie_order(sides[byte])]


def equal_strings(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the strings of ``length`` bytes at ``starts``, and where each group of equal ones begins."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    wide = np.zeros(len(data) + 1, np.uint64)
    for k in range(8):
        wide = wide << np.uint64(8) | padded[k : len(data) + 1 + k]
    order = np.arange(len(starts))
    group = np.zeros(len(starts), np.int64)
    for word in range(SHALLOW):
        key = wide[starts[order] + 8 * word]
        finer = np.lexsort((key, group))
        order, group, key = order[finer], group[finer], key[finer]
        group = np.cumsum(np.concatenate([[0], (np.diff(group) != 0) | (key[1:] != key[:-1])]))
    # Groups whose strings agree to the end are done; tries sort the rest.
    same = np.ones(len(order), bool)
    head = np.flatnonzero(np.diff(group, prepend=-1))
    for at in [*range(8 * SHALLOW, length - 8, 8), length - 8]:
        word = wide[starts[order] + at]
        same &= word == np.repeat(word[head], np.diff(np.append(head, len(order))))
    mixed = ~np.logical_and.reduceat(same, head)
    new = np.zeros(len(order), bool)
    new[head] = True
    tail, raw = np.append(head[1:], len(order)), data.tobytes()
    for a, b in zip(head[mixed].tolist(), tail[mixed].tolist()):
        members = order[a:b]
        texts = [raw[s : s + length] for s in starts[members].tolist()]
        rank = {s: i for i, s in enumerate(blind_trie_order(list(dict.fromkeys(texts))))}
        ranks = np.array([rank[t] for t in texts])
        sort = np.argsort(ranks, kind="stable")
        order[a:b] = members[sort]
        new[a:b] = np.diff(ranks[sort], prepend=-1) != 0
    return order, np.flatnonzero(new)


def _grouped(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(keys, kind="stable")
    cut = np.flatnonzero(np.diff(keys[order])) + 1
    for part in np.split(order, cut) if len(order) else []:
        yield int(keys[part[0]]), part


def _numbers(column, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _shared_hashes(docs: DataFrame, length: int, buckets: int) -> DataFrame:
    """Per text key, the hashes it shares with other texts: ``text_key, shared``."""

    def file(batches):
        for batch in batches:
            keys = batch.column("text_key").to_numpy()
            found = [(np.full(len(h), keys[row]), np.unique(h)) for row, h, _, _ in filed_runs(batch.column("text").to_pylist(), length)]
            found = [(k[: len(h)], h) for k, h in found]
            if found:
                key, value = (np.concatenate(x) for x in zip(*found))
                parts = list(_grouped((value % np.uint64(buckets)).astype(np.int64)))
                columns = [b for b, _ in parts], [key[p].tobytes() for _, p in parts], [(value[p] >> np.uint64(32)).astype("<u4").tobytes() for _, p in parts]
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), *(pa.array(c, pa.binary()) for c in columns[1:])], names=["bucket", "keys", "hashes"])

    def meet(table):
        bucket = table.column("bucket")[0].as_py() if table.num_rows else 0
        key, value = _numbers(table.column("keys"), np.int64), _numbers(table.column("hashes"), "<u4")
        order = np.lexsort((key, value))
        key, value = key[order], value[order]
        start = np.flatnonzero(np.diff(value, prepend=-1))
        end = np.append(start[1:], len(value))
        several = np.repeat(key[start] != key[end - 1], end - start)
        key, value = key[several], value[several]
        parts = list(_grouped(key))
        rows = [k for k, _ in parts], [bucket] * len(parts), [np.unique(value[p]).tobytes() for _, p in parts]
        return pa.table({"text_key": pa.array(rows[0], pa.int64()), "bucket": pa.array(rows[1], pa.int64()), "hashes": pa.array(rows[2], pa.binary())})

    filed = docs.mapInArrow(file, "bucket long, keys binary, hashes binary")
    return (
        filed.groupBy("bucket").applyInArrow(meet, "text_key long, bucket long, hashes binary")
        .groupBy("text_key").agg(F.collect_list(F.struct("bucket", "hashes")).alias("shared"))
    )


def _stretches(values: list[int], pieces: list[bytes], owner: np.ndarray, length: int) -> dict[int, list[tuple[int, int]]]:
    """Per piece, the stretches covered by strings that a piece of an earlier document has too.

    Only pieces filed under the same value can share a string.
    """
    _, same, times = np.unique(np.array(values, np.int64), return_inverse=True, return_counts=True)
    use = np.flatnonzero(times[same] > 1)
    if not len(use):
        return {}
    size = np.array([len(pieces[k]) for k in use])
    many = size - length + 1
    which = np.repeat(use, many)
    inner = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    data = np.frombuffer(b"".join(pieces[k] for k in use), np.uint8)
    order, head = equal_strings(data, np.repeat(np.cumsum(size) - size, many) + inner, length)
    docs = owner[which[order]]
    earliest = np.repeat(np.minimum.reduceat(docs, head), np.diff(np.append(head, len(docs))))
    gone = np.sort(order[docs > earliest])
    new = np.flatnonzero((np.diff(gone, prepend=-2) != 1) | (np.diff(which[gone], prepend=-1) != 0))
    last = np.append(new[1:], len(gone)) - 1
    found: dict[int, list[tuple[int, int]]] = {}
    for k, a, b in zip(which[gone[new]].tolist(), inner[gone[new]].tolist(), inner[gone[last]].tolist() if len(new) else []):
        found.setdefault(k, []).append((a, b + length))
    return found


def _earlier_strings(docs: DataFrame, length: int, buckets: int) -> DataFrame:
    """Stretches covered by strings that an earlier document has: ``doc_id, begins, ends``."""

    def collect(batches):
        for batch in batches:
            ids, texts, shared = batch.column("doc_id").to_numpy(), unpack(batch.column("text").to_pylist()), batch.column("shared").to_pylist()
            rows = []
            for row, value, first, last in filed_runs(texts, length):
                known = np.concatenate([np.frombuffer(s["hashes"], "<u4").astype(np.uint64) * np.uint64(buckets) + np.uint64(s["bucket"]) for s in shared[row]])
                mine = (value >> np.uint64(32)) * np.uint64(buckets) + value % np.uint64(buckets)
                for k in np.flatnonzero(np.isin(mine, known)).tolist():
                    rows.append((int(value[k] % np.uint64(buckets)), int(value[k] >> np.uint64(1)), ids[row], first[k], texts[row][first[k] : last[k] + length]))
            if rows:
                bucket = np.array([r[0] for r in rows])
                out = []
                for b, part in _grouped(bucket):
                    own = [rows[i] for i in part]
                    places = np.array([(*r[1:4], len(r[4])) for r in own], np.int64)
                    out.append((b, places.tobytes(), b"".join(r[4] for r in own)))
                columns = list(zip(*out))
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), *(pa.array(pack(c), pa.binary()) for c in columns[1:])], names=["bucket", "places", "data"])

    def sort(table):
        places, data = (b"".join(unpack(table.column(c).to_pylist())) for c in ("places", "data"))
        value, doc, place, size = np.frombuffer(places, np.int64).reshape(-1, 4).T
        end = np.cumsum(size)
        # Equal pieces hold equal strings: all but the earliest document's go whole, and one piece stands for all.
        number: dict[tuple[int, bytes], int] = {}
        piece = np.array([number.setdefault((v, data[e - n : e]), len(number)) for v, e, n in zip(value.tolist(), end.tolist(), size.tolist())], np.int64)
        owner = np.full(len(number), np.iinfo(np.int64).max)
        np.minimum.at(owner, piece, doc)
        stretches = _stretches([v for v, _ in number], [t for _, t in number], owner, length)
        found: dict[int, list[tuple[int, int]]] = {}
        for k, d, at, n in zip(piece.tolist(), doc.tolist(), place.tolist(), size.tolist()):
            if d > owner[k]:
                found.setdefault(d, []).append((at, at + n))
            elif k in stretches:
                found.setdefault(d, []).extend((at + x, at + y) for x, y in stretches[k])
        both = [np.array(f, np.int64) for f in found.values()]
        return pa.table(
            {
                "doc_id": pa.array(list(found), pa.int64()),
                "begins": pa.array([f[:, 0].tobytes() for f in both], pa.binary()),
                "ends": pa.array([f[:, 1].tobytes() for f in both], pa.binary()),
            }
        )

    gathered = docs.mapInArrow(collect, "bucket long, places binary, data binary")
    return gathered.groupBy("bucket").applyInArrow(sort, "doc_id long, begins binary, ends binary")


def remove_repeated_strings(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte in a string of ``length`` bytes that also starts in a document with a smaller id.

    Takes ``doc_id`` and ``text``; texts are UTF-8 bytes and strings never cross documents. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches), ``kept`` (the other bytes) and ``kept_sha256``. A null
    text is empty. Rows that share an id count as one document, and rows without an id lose nothing.
    """
    own = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    long = own.where(f"doc_id IS NOT NULL AND octet_length(text) >= {length}")
    # An exact copy of an earlier text goes as a whole and tells nothing new about others.
    firsts = settled(long.groupBy(F.sha2("text", 256).alias("sha")).agg(F.min("doc_id").alias("doc_id"), F.min(F.xxhash64("text")).alias("text_key")))
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared = _shared_hashes(long.select(F.xxhash64("text").alias("text_key"), "text"), length, buckets)
    wanted = firsts.join(shared, "text_key").select("doc_id", "shared")
    found = _earlier_strings(packed(long).join(wanted, "doc_id"), length, buckets)
    spans = found.groupBy("doc_id").agg(F.collect_list("begins").alias("begins"), F.collect_list("ends").alias("ends"))
    marks = firsts.select("doc_id", F.lit(True).alias("first")).distinct().join(spans, "doc_id", "left")

    def cut(batches):
        for batch in batches:
            rows = []
            texts = unpack(batch.column("text").to_pylist())
            columns = (batch.column(c).to_pylist() for c in ("doc_id", "first", "begins", "ends"))
            for text, doc, first, begins, ends in zip(texts, *columns):
                edge = np.zeros(len(text) + 1, np.int64)
                if begins:
                    np.add.at(edge, np.frombuffer(b"".join(begins), np.int64), 1)
                    np.add.at(edge, np.frombuffer(b"".join(ends), np.int64), -1)
                elif doc is not None and not first and len(text) >= length:
                    edge[0] = 1
                gone = np.cumsum(edge[:-1]) > 0
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if begins else b"" if edge[0] else text
                rows.append((doc, len(text), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), kept, hashlib.sha256(kept).hexdigest()))
            types = pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 6, types)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    return packed(own).join(marks, "doc_id", "left").select("doc_id", "text", "first", "begins", "ends").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    )
