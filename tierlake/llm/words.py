"""Words, shingles and their 64-bit hashes over batches of texts, with numpy.

A word is a run of bytes other than ASCII white space (space and 0x09 to 0x0D).
Texts are joined into blocks of about a megabyte, so memory stays bounded
however many texts a batch holds; only a single longer text makes a longer block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.random.default_rng(12).integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


class Block(NamedTuple):
    """Some consecutive texts and where their words are.

    ``first[i]`` to ``first[i + 1]`` are the words of text ``i``; ``start`` and
    ``end`` are byte positions in ``data``, and text ``i`` begins at ``offset[i]``.
    """

    rows: range
    data: np.ndarray
    offset: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that equal low bits tell nothing."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def to_bytes(texts: Iterable) -> list[bytes]:
    """UTF-8 bytes of each text; a missing text counts as empty."""
    return [t.encode("utf-8", "replace") if isinstance(t, str) else b"" for t in texts]


def blocks(texts: list[bytes], lower: bool = False) -> Iterator[Block]:
    """Cut a list of texts into blocks; ``lower`` lower-cases A-Z."""
    at = 0
    while at < len(texts):
        to, size = at, 0
        while to < len(texts) and (to == at or size + len(texts[to]) < BLOCK_BYTES):
            size += len(texts[to]) + 1
            to += 1
        joined = b"\n".join(texts[at:to]) + b"\n"
        data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
        offset = np.cumsum([0, *(len(t) + 1 for t in texts[at:to])])
        space = SPACE[data]
        edge = np.flatnonzero(np.diff(space, prepend=True))
        start, end = edge[0::2], edge[1::2]
        yield Block(range(at, to), data, offset, start, end, np.searchsorted(start, offset))
        at = to


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        n = max(n, BLOCK_BYTES + 1)
        both = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        if n > 4 * BLOCK_BYTES:  # a single huge text: not worth keeping
            return both[0], both[1]
        _powers = both[0], both[1]
    return _powers


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial hash, and the factors that make any slice position-free.

    The hash of ``data[i:j]`` is ``(run[j] - run[i]) * back[i]``.
    """
    power, back = _power_tables(len(data) + 1)
    run = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * power[: len(data)], out=run[1:])
    return run, back


def word_hashes(block: Block) -> np.ndarray:
    run, back = prefix_hashes(block.data)
    return mix((run[block.end] - run[block.start]) * back[block.start])


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and where each text's runs begin.

    A text with fewer words, but at least one, has a single run: all its words.
    """
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], runs)
    length = np.repeat(np.minimum(counts, size), runs)
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        inside = length > k
        if inside.all():
            total += hashes[at + k] * _STEP[k]
        else:
            total[inside] += hashes[at[inside] + k] * _STEP[k]
    return mix(total + length.astype(np.uint64)), begin
