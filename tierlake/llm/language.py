"""Language identification by sparse logistic regression on character n-grams."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Labelled texts per language that the classifier learns from.
EXAMPLES = 500
# Groups of input partitions in which they are chosen first.
GROUPS = 256
UNKNOWN = "und"
_BITS = 16
_LETTER = re.compile(r"[^\W\d_]")
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def ngrams(text: str) -> np.ndarray:
    """Hashed 1-, 2- and 3-grams of the lower-cased characters, repeats included."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    total, found = np.uint64(0), []
    for n, factor in enumerate(_FACTORS[: len(chars)]):
        total = (total[:-1] if n else total) + (chars[n:] + np.uint64(1)) * factor
        mixed = (total ^ (total >> np.uint64(29))) * _FACTORS[2 - n]
        found.append((mixed >> np.uint64(64 - _BITS)).astype(np.int32))
    return np.concatenate(found) if found else np.zeros(0, np.int32)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # one row per n-gram, scaled by its inverse document frequency
    bias: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """Most likely language and its calibrated probability."""
        if not text or not self.languages or not _LETTER.search(text):
            return UNKNOWN, 0.0
        total, size = np.zeros(len(self.languages)), 0
        for at in range(0, len(text), 1 << 18):  # bounds the memory of very long texts
            grams = ngrams(text[at : at + (1 << 18)])
            total += self.weights[grams].sum(axis=0, dtype=np.float64)
            size += len(grams)
        score = (total / size + self.bias) / self.temperature
        likely = np.exp(score - score.max())
        best = int(likely.argmax())
        return self.languages[best], float(likely[best] / likely.sum())


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(examples: list[tuple[str, np.ndarray, np.ndarray]], epochs: int = 6, l1: float = 1e-4, l2: float = 1e-4) -> LanguageModel:
    """Fit on ``(language, n-gram ids, counts)`` rows.

    Follow-the-regularised-leader keeps a step size per weight, and its elastic-net
    penalty leaves most of them at zero. Every fifth row only sets the temperature.
    """
    languages = sorted({e[0] for e in examples})
    if not languages:
        return LanguageModel([], np.zeros((1 << _BITS, 0), np.float32), np.zeros(0), 1.0)
    k, random = len(languages), np.random.default_rng(3)
    order = random.permutation(len(examples))
    held, used = order[::5], np.delete(order, slice(None, None, 5)) if len(order) > 4 else order
    seen = np.zeros(1 << _BITS)
    for i in used:
        seen[examples[i][1]] += 1
    idf = np.log((1 + len(used)) / (1 + seen)) + 1
    value = [idf[g] * c / c.sum() * 30 for _, g, c in examples]

    z, n = np.zeros((1 + (1 << _BITS), k)), np.zeros((1 + (1 << _BITS), k))
    rate, beta = 0.5, 1.0

    def weights(rows):
        x, m = z[rows], n[rows]
        return np.where(np.abs(x) > l1, -(x - np.sign(x) * l1) / ((beta + np.sqrt(m)) / rate + l2), 0.0)

    def row(i):
        return np.append(examples[i][1], 1 << _BITS), np.append(value[i], 1.0)

    for _ in range(epochs):
        for i in random.permutation(used):
            grams, x = row(i)
            w = weights(grams)
            error = _softmax(x @ w)
            error[languages.index(examples[i][0])] -= 1
            gradient = x[:, None] * error
            grown = n[grams] + gradient**2
            z[grams] += gradient - (np.sqrt(grown) - np.sqrt(n[grams])) / rate * w
            n[grams] = grown
    everything = weights(np.arange(1 + (1 << _BITS)))
    score = np.array([row(i)[1] @ everything[row(i)[0]] for i in held])
    truth = [languages.index(examples[i][0]) for i in held]
    steps = np.geomspace(0.05, 20, 60)
    loss = [-np.log(_softmax(score / t)[range(len(held)), truth] + 1e-12).mean() for t in steps]
    scaled = (everything[:-1] * idf[:, None] * 30).astype(np.float32)
    return LanguageModel(languages, scaled, everything[-1], float(steps[int(np.argmin(loss))]))


def train_on(docs: DataFrame, seed: int = 1) -> LanguageModel:
    """Learn from up to ``EXAMPLES`` texts of each language in ``docs(doc_id, text, lang)``.

    The texts are chosen by a hash of their id. N-grams are counted on the
    executors; the driver gets at most that many count vectors.
    """
    chosen = docs.where("lang is not null and text is not null").select("doc_id", "lang", (F.spark_partition_id() % GROUPS).alias("part"))
    # First the best of each group of input partitions, then the best of those: no task ranks a whole language.
    for keys in (["lang", "part"], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id"))
        chosen = chosen.withColumn("rank", rank).where(F.col("rank") <= EXAMPLES).drop("rank")

    def count(batches):
        for batch in batches:
            rows = [np.unique(ngrams(t), return_counts=True) for t in batch.column("text").to_pylist()]
            grams = pa.array([g.astype("<i4").tobytes() for g, _ in rows], pa.binary())
            counts = pa.array([c.astype("<i4").tobytes() for _, c in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("lang"), grams, counts], names=["lang", "grams", "counts"])

    # At most EXAMPLES ids per language: small enough to send to every executor.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "lang")), "doc_id")
    rows = texts.where(F.col("text").rlike(r"\p{L}")).select("text", "lang").mapInArrow(count, "lang string, grams binary, counts binary")
    found = sorted(tuple(r) for r in rows.collect())
    return train([(lang, np.frombuffer(g, "<i4"), np.frombuffer(c, "<i4")) for lang, g, c in found])


def held_out() -> Column:
    """Whether a document is kept from training: a quarter of all ids, by checksum."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2


def predicted_language(text, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score`` for whole texts."""

    @F.pandas_udf("lang string, score double")
    def predict(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in text], columns=["lang", "score"])

    return predict(text)


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predict the language of every text from its characters alone.

    Learns from ``text`` and ``lang`` of the rows that ``held_out`` leaves, then reads each
    whole text. Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score`` (probability, 0 to 1).
    Texts that are null or have no letters are ``und`` with score 0, as is every text
    when no row has a language to learn from. A row without an id is never held out.
    """
    own = docs.select("doc_id", "text", "lang", F.coalesce(held_out(), F.lit(False)).alias("held_out"))
    model = train_on(own.where(~F.col("held_out")))
    found = own.select("doc_id", "held_out", predicted_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
