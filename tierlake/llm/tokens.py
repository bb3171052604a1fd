"""Token ids of whole texts, encoded by a public tokenizer's vocabulary file."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of text whose pieces are told apart at once.
AT_ONCE = 1 << 23
# Bytes of pieces that the tokenizer gets as one text.
JOINED = 1 << 13
# First bytes of characters among which Unicode has white space.
_DOUBTFUL = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
_BEGINS_WORD = (np.arange(256) > 32) & ~_DOUBTFUL


def stretches(sizes: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Cut rows of the given sizes into stretches of about ``most`` in all."""
    cut = np.flatnonzero(np.diff(np.cumsum(sizes) // most, prepend=0, append=-1))
    edges = np.unique(np.concatenate([[0], cut, [len(sizes)]]))
    return list(zip(edges[:-1].tolist(), edges[1:].tolist()))


def _parts(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of an array without nulls."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return offsets - offsets[0], data


def _binary(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def _ends_word(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each offset is surely no white space."""
    return (data[at - 1] > 32) & (data[at - 2] != 0xC2) & ~(_DOUBTFUL & (np.arange(256) > 0xE0))[data[at - 3]]


class PieceEncoder:
    """Encodes texts through the pieces between single spaces.

    A byte-level tokenizer splits a text before a space that stands between two
    other characters, whatever surrounds it. So each distinct piece is encoded once,
    and many of them as one text: the bytes that a token stands for tell whose it is.
    Texts with special tokens are encoded in one go.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else "<u4")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.width = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        # A byte-level vocabulary writes each byte as one character.
        self.width[list(vocabulary.values())] = [len(t) for t in vocabulary]

    def _ids(self, text: bytes) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids, self.dtype)

    def _has_special(self, texts: pa.BinaryArray) -> np.ndarray:
        found = np.zeros(len(texts), bool)
        for token in self.special:
            found |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        return found

    def _one_by_one(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        return pa.array([self._ids(p).tobytes() for p in pieces.to_pylist()], pa.binary())

    def _joined(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        """Ids of pieces that may follow each other in one text."""
        if not len(pieces):
            return pieces
        offsets, data = _parts(pieces)
        ids = np.concatenate([self._ids(data[offsets[a] : offsets[b]].tobytes()) for a, b in stretches(np.diff(offsets), JOINED)])
        ends = np.concatenate([[0], np.cumsum(self.width[ids])])
        first = np.searchsorted(ends, offsets)
        if ends[-1] != offsets[-1] or (ends[first] != offsets).any():  # the tokenizer alters texts
            return self._one_by_one(pieces)
        return _binary(first * self.dtype.itemsize, ids.view(np.uint8))

    def _edges(self, texts: pa.BinaryArray) -> np.ndarray:
        """Where pieces begin in the texts' bytes, and where the last one ends."""
        offsets, data = _parts(texts)
        space = np.flatnonzero(data == 32).astype(np.int32)
        edge = np.zeros(len(data) + 1, bool)
        edge[space[_ends_word(data, space) & _BEGINS_WORD[data.take(space + 1, mode="clip")]]] = True
        for i in np.flatnonzero(self._has_special(texts)):
            edge[offsets[i] : offsets[i + 1]] = False
        edge[offsets] = True
        return np.flatnonzero(edge).astype(np.int32)

    def _piece_ids(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        """Ids of distinct pieces; those at the edge of a text may not stand beside others."""
        begin, data = _parts(pieces)
        free = (data[begin[:-1]] == 32) & _BEGINS_WORD[data.take(begin[:-1] + 1, mode="clip")] & (np.diff(begin) > 1)
        free &= _ends_word(data, begin[1:]) & ~self._has_special(pieces)
        ids = pa.concat_arrays([self._joined(pieces.filter(pa.array(free))), self._one_by_one(pieces.filter(pa.array(~free)))])
        return ids.take(pa.array(np.where(free, np.cumsum(free) - 1, free.sum() + np.cumsum(~free) - 1)))

    def encode(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        """The ids of each text, as packed little-endian integers."""
        offsets, data = _parts(texts)
        if not len(data):
            return texts
        edges = self._edges(texts)
        pieces = _binary(edges, data).dictionary_encode()
        begin, ids = _parts(self._piece_ids(pieces.dictionary).take(pieces.indices))
        return _binary(begin[np.searchsorted(edges, offsets)], ids)


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder for all tasks of a worker process, which brings its own parallelism."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceEncoder(path)


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int | None = None) -> DataFrame:
    """Per row its ``doc_id``, ``n_tokens`` and packed ``ids``; a null text is empty."""

    def run(batches):
        encoder = piece_encoder(tokenizer_path)
        end = b"" if end_id is None else np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            texts = pc.fill_null(batch.column("text").cast(pa.binary()), b"")
            for a, b in stretches(pc.binary_length(texts).to_numpy(), AT_ONCE):
                ids = pc.binary_join_element_wise(encoder.encode(texts.slice(a, b - a)), end, b"")
                sizes = pc.divide(pc.binary_length(ids), encoder.dtype.itemsize).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, b - a), sizes, ids], names=["doc_id", "n_tokens", "ids"])
        # The worker process stays for later tasks; they need not find its memory taken.
        pa.default_memory_pool().release_unused()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary")
