"""Words of many texts at once, as Arrow arrays.

A word is a run of characters other than ASCII white space (space and 0x09 to 0x0D).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text worked on at once; only a single longer text makes a larger piece.
AT_ONCE = 1 << 21


def pieces(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``AT_ONCE`` bytes of text each."""
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    cut = np.flatnonzero(np.diff(np.cumsum(size) // AT_ONCE, prepend=0))
    edges = np.unique([0, *cut, len(size)])
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        yield batch.slice(a, b - a)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words in order, and where each text's words begin; the last entry is their number.

    Null texts, and texts without a word, have none.
    """
    bare = pc.ascii_trim_whitespace(texts)
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(bare, ""), pa.scalar(None, bare.type), bare))
    counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return lists.flatten(), np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def join_words(words: pa.Array, first: np.ndarray) -> pa.Array:
    """One text per run of words, joined by single spaces."""
    kind = pa.LargeListArray if pa.types.is_large_string(words.type) else pa.ListArray
    offsets = pa.array(first, pa.int64() if kind is pa.LargeListArray else pa.int32())
    return pc.binary_join(kind.from_arrays(offsets, words), " ")
