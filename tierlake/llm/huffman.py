"""Canonical, length-limited Huffman codes for integer ids, vectorised with numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Ids between two noted bit offsets: runs that can be decoded side by side.
RUN = 512


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Optimal code length of each symbol, at most ``limit`` bits, by package-merge.

    Symbols that never occur get length 0.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} symbols need codes of more than {limit} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weight = counts[order].astype(np.float64)
    row, single = weight, []
    for _ in range(limit - 1):
        package = row[: len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weight, package])
        rank = np.argsort(both, kind="stable")
        single.append(rank < len(weight))
        row = both[rank]
    depth = np.zeros(len(order), np.int64)
    take = 2 * len(order) - 2
    for is_symbol in reversed(single):
        symbols = int(is_symbol[:take].sum())
        depth[:symbols] += 1
        take = 2 * (take - symbols)
    depth[:take] += 1
    lengths[order] = depth
    return lengths


@dataclass(frozen=True)
class Code:
    """Canonical code: symbols ordered by length, then by id, get consecutive codes."""

    lengths: np.ndarray

    @property
    def bits(self) -> int:
        return max(1, int(self.lengths.max(initial=0)))

    def _ordered(self) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(self.lengths, kind="stable")
        order = order[self.lengths[order] > 0]
        span = np.int64(1) << (self.bits - self.lengths[order].astype(np.int64))
        return order, span

    def encoder(self) -> np.ndarray:
        """Code of every symbol, right-aligned."""
        order, span = self._ordered()
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[order] = (np.cumsum(span) - span) >> (self.bits - self.lengths[order].astype(np.int64))
        return codes

    def decoder(self) -> np.ndarray:
        """For the next ``bits`` bits: the symbol, shifted by 5, and its code length."""
        order, span = self._ordered()
        table = np.repeat(order.astype(np.uint32) << np.uint32(5) | self.lengths[order], span)
        return np.concatenate([table, np.zeros((1 << self.bits) - len(table), np.uint32)])


def encode(ids: np.ndarray, sizes: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Code consecutive documents of ``sizes`` ids each.

    Returns each document's bytes and its bit offsets after every ``RUN`` ids.
    """
    length = lengths[ids].astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(length)])
    first = np.concatenate([[0], np.cumsum(sizes)])
    width = (np.diff(ends[first]) + 7) // 8
    begin = np.concatenate([[0], np.cumsum(width)])
    at = ends[:-1] + np.repeat(begin[:-1] * 8 - ends[first[:-1]], sizes)
    word, over = at >> 6, (at & 63) + length - 64
    code = codes[ids]
    packed = np.zeros(int(begin[-1]) // 8 + 2, np.uint64)
    if len(ids):
        part = np.where(over > 0, code >> np.maximum(over, 0).astype(np.uint64), code << np.maximum(-over, 0).astype(np.uint64))
        new = np.flatnonzero(np.diff(word, prepend=-1))
        packed[word[new]] = np.add.reduceat(part, new)
        split = over > 0
        packed[word[split] + 1] += code[split] << (64 - over[split]).astype(np.uint64)
    data = packed.astype(">u8").tobytes()
    payload = [data[a:b] for a, b in zip(begin[:-1], begin[1:])]
    marks = [(at[a + RUN : b : RUN] - c * 8).astype("<u8").tobytes() for a, b, c in zip(first[:-1], first[1:], begin[:-1])]
    return payload, marks


def decode(payload: list[bytes], marks: list[bytes], sizes: np.ndarray, table: np.ndarray, bits: int) -> np.ndarray:
    """All ids of consecutive documents, every run one step at a time."""
    data = np.frombuffer(b"".join(payload) + b"\0" * 8, np.uint8).astype(np.uint32)
    peek = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
    begin = np.concatenate([[0], np.cumsum([len(p) for p in payload])])[:-1] * 8
    runs = (sizes + RUN - 1) // RUN
    owner = np.repeat(np.arange(len(sizes)), runs)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
    place = np.repeat(begin, runs)
    place[number > 0] += np.frombuffer(b"".join(marks), "<u8").astype(np.int64)
    target = (np.cumsum(sizes) - sizes)[owner] + number * RUN
    left = np.minimum(sizes[owner] - number * RUN, RUN)
    order = np.argsort(-left, kind="stable")
    place, target, left = place[order], target[order], left[order]
    out = np.zeros(int(sizes.sum()), np.uint32)
    active = len(left) - np.searchsorted(left[::-1], np.arange(int(left.max(initial=0))), "right")
    for step, n in enumerate(active):
        now = place[:n]
        found = table[(peek[now >> 3] << (now & 7).astype(np.uint32)) >> np.uint32(32 - bits)]
        out[target[:n] + step] = found >> np.uint32(5)
        now += found & np.uint32(31)
    return out
