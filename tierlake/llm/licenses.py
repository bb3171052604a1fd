"""Licence notices in texts, found through the rarest of their words.

An index holds where in which notice its rarest words stand. Each such word of a text says where the
notice would begin; places that several words agree on are compared with the whole notice, which must
also hold its key phrase. How rare a word is, is counted over all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.arrow_words import pieces, split_words
from tierlake.llm.license_texts import NOTICES, PHRASES

# Words of each notice that the index holds.
RARE_WORDS = 5
# Words by which a notice's parts may be shifted, as by an inserted name.
SLACK = 2
# Weight of a notice's words that must be in their places.
LEAST_SHARE = 0.75
# Words compared at once.
AT_ONCE = 1 << 21

# Letters A-Z become small; all other ASCII characters but digits and small letters part words.
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


class Index(NamedTuple):
    """Notices as word numbers with their weights, and the places of each rare word in them."""

    notices: list[np.ndarray]
    weights: np.ndarray
    word: np.ndarray
    notice: np.ndarray
    place: np.ndarray


def _vocabulary(notices, phrases) -> list[str]:
    return sorted({w for _, key, text in notices for w in f"{key} {text}".split()} | {w for p in phrases for w in p.split()})


def _word_numbers(batch: pa.RecordBatch, known: pa.Array) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows, the numbers of their words in ``known`` (-1: not there), and where each text's words begin."""
    texts = batch.column("text")
    valid, offsets, data = texts.buffers()
    if data is not None:
        data = pa.py_buffer(data.to_pybytes().translate(_LETTERS))
        texts = pa.Array.from_buffers(texts.type, len(texts), [valid, offsets, data], offset=texts.offset)
    for some in pieces(pa.RecordBatch.from_arrays([batch.column("doc_id"), texts], names=["doc_id", "text"])):
        words, first = split_words(some.column("text"))
        yield some, pc.fill_null(pc.index_in(words, known.cast(words.type)), -1).to_numpy(zero_copy_only=False), first


def _starts(words: np.ndarray, first: np.ndarray, phrase: list[int]) -> np.ndarray:
    """Positions where the words of a phrase stand one after another in one text."""
    at = np.flatnonzero(words[: max(len(words) - len(phrase) + 1, 0)] == phrase[0])
    for k, word in enumerate(phrase[1:], 1):
        at = at[words[at + k] == word]
    text = np.searchsorted(first, at, "right")
    return at[at + len(phrase) <= first[text]]


def count_texts(docs: DataFrame, vocabulary: list[str]) -> tuple[int, np.ndarray]:
    """Number of all texts, and of those that hold each word; one row per word reaches the driver."""

    def run(batches):
        known, total, texts = pa.array(vocabulary), np.zeros(len(vocabulary), np.int64), 0
        for batch in batches:
            texts += len(batch)
            for _, words, first in _word_numbers(batch, known):
                at = np.flatnonzero(words >= 0)
                text = np.searchsorted(first, at, "right")
                total += np.bincount(np.unique(text * len(vocabulary) + words[at]) % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array([*range(len(vocabulary)), -1]), pa.array([*total.tolist(), texts])], names=["word", "n"])

    counts = dict(docs.select("doc_id", "text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n")).collect())
    return counts.get(-1, 0), np.array([counts.get(i, 0) for i in range(len(vocabulary))])


def build_index(vocabulary: list[str], notices, texts: int, counts: np.ndarray) -> Index:
    """Index of the rarest words of every notice."""
    number = {w: i for i, w in enumerate(vocabulary)}
    weights = np.log1p(max(texts, 1) / np.maximum(counts, 1))
    coded = [np.array([number[w] for w in text.split()]) for _, _, text in notices]
    rows = []
    for i, words in enumerate(coded):
        rare = sorted(set(words.tolist()), key=lambda w: (-weights[w], w))[:RARE_WORDS]
        rows += [(w, i, place) for place, w in enumerate(words.tolist()) if w in rare]
    word, notice, place = np.array(sorted(rows)).T
    return Index(coded, weights, word, notice, place)


def _candidates(index: Index, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Notice, text and beginning of every place that at least two rare words agree on."""
    at = np.flatnonzero(np.isin(words, index.word))
    a, b = np.searchsorted(index.word, words[at], "left"), np.searchsorted(index.word, words[at], "right")
    n = b - a
    entry = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n) + np.repeat(a, n)
    at = np.repeat(at, n)
    notice, text, begin = index.notice[entry], np.searchsorted(first, at, "right") - 1, at - index.place[entry]
    # Beginnings a few words apart still agree.
    span = int(first[-1]) + 4096
    key = np.sort((notice * len(first) + text) * span + begin + 2048)
    agree = np.searchsorted(key, key + SLACK, "right") - np.searchsorted(key, key - SLACK, "left") > 1
    key = np.unique(key[agree])
    return key // span // len(first), key // span % len(first), key % span - 2048


def _shares(notice: np.ndarray, weights: np.ndarray, words: np.ndarray, low: np.ndarray, high: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Weight of the notice's words that stand about where they should, between 0 and 1."""
    shares = []
    for a in range(0, len(begin), max(AT_ONCE // len(notice), 1)):
        some = slice(a, a + max(AT_ONCE // len(notice), 1))
        hit = np.zeros((len(begin[some]), len(notice)), bool)
        for shift in range(-SLACK, SLACK + 1):
            at = begin[some, None] + np.arange(len(notice)) + shift
            inside = (at >= low[some, None]) & (at < high[some, None])
            hit |= inside & (words[np.clip(at, 0, len(words) - 1)] == notice)
        shares.append(hit @ weights[notice] / weights[notice].sum())
    return np.concatenate(shares)


def find_license_notices(docs: DataFrame, notices=NOTICES, phrases=PHRASES) -> DataFrame:
    """Licence phrases and notices in every text.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``phrases`` (label and word number of every place where
    a phrase stands), ``labels`` (of the notices found, each once) and ``score``, how completely the best place
    holds a notice, from 0 to 1. Words are runs of letters, digits and characters beyond ASCII; A-Z count as
    a-z. Null and empty texts have no words and score 0; repeated rows each give a row; other columns are
    not looked at; an empty table gives an empty one.
    """
    vocabulary = _vocabulary(notices, phrases)
    number = {w: i for i, w in enumerate(vocabulary)}
    index = build_index(vocabulary, notices, *count_texts(docs, vocabulary))
    named = [([number[w] for w in p.split()], label) for p, label in phrases.items()]
    keys = [[number[w] for w in key.split()] for _, key, _ in notices]

    def run(batches):
        known = pa.array(vocabulary)
        for batch in batches:
            for some, words, first in _word_numbers(batch, known):
                places = [[] for _ in range(len(some))]
                for phrase, label in named:
                    at = _starts(words, first, phrase)
                    text = np.searchsorted(first, at, "right") - 1
                    for t, start in zip(text.tolist(), (at - first[text]).tolist()):
                        places[t].append({"label": label, "start": start})
                labels = [set() for _ in range(len(some))]
                score = np.zeros(len(some))
                notice, text, begin = _candidates(index, words, first)
                for i in np.unique(notice):
                    t, at = text[notice == i], begin[notice == i]
                    share = _shares(index.notices[i], index.weights, words, first[t], first[t + 1], at)
                    np.maximum.at(score, t, share)
                    key = _starts(words, first, keys[i])
                    near = np.searchsorted(key, np.maximum(at - SLACK, first[t])), np.searchsorted(key, np.minimum(at + len(index.notices[i]) + SLACK, first[t + 1]))
                    for j in np.unique(t[(share >= LEAST_SHARE) & (near[1] > near[0])]).tolist():
                        labels[j].add(notices[i][0])
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id"), pa.array(np.diff(first)), pa.array(places, pa.list_(pa.struct({"label": pa.string(), "start": pa.int64()}))), pa.array([sorted(x) for x in labels], pa.list_(pa.string())), pa.array(np.minimum(score, 1.0))],
                    names=["doc_id", "n_words", "phrases", "labels", "score"],
                )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_id}, n_words long, phrases array<struct<label:string,start:long>>, labels array<string>, score double"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def summarize_notices(found: DataFrame) -> DataFrame:
    """Places and labels of each text in plain columns; labels are sorted and parted by commas."""
    named = F.array_distinct("phrases.label")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        F.array_join(F.array_sort(named), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, "labels")), ",").alias("labels"),
        "score",
    )
