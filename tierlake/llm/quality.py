"""Quality of texts: fixed rules, then boosted trees over statistics of each text.

The trees are trained on labelled texts and kept as flat numpy arrays, one row per
tree, so that a whole batch of texts is scored in a few array steps. For some
statistics the trees may only ever raise the suspicion as the value grows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm import words

# Labelled texts that the trees learn from, at most.
EXAMPLES = 20_000
DEPTH, TREES, BINS, RATE = 3, 40, 32, 0.3
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Shares that describe a text, and whether more of it can only be worse.
FEATURES = {
    "words": 0,
    "word_length": 0,
    "symbols": 1,
    "duplicate_lines": 1,
    "repeated_words": 1,
    "upper_case": 1,
    "digits": 1,
    "distinct_words": 0,
    "marks": 1,
}
_WORD_CHAR = np.array([b & 0xC0 != 0x80 for b in range(256)])
_CLASSES = {
    "symbols": np.isin(np.arange(256), list(b"#*$%&|<>")),
    "upper": np.isin(np.arange(256), list(range(65, 91))),
    "letters": np.isin(np.arange(256), [*range(65, 91), *range(97, 123)]),
    "digits": np.isin(np.arange(256), list(range(48, 58))),
    "marks": np.isin(np.arange(256), list(b"!?=+~^_{}[]\\/")),
}
WINDOW = 8


def _repeated(windows: np.ndarray, n_words: int) -> int:
    """Words covered by windows that occur more than once."""
    if n_words <= WINDOW:
        return 0
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    again = np.zeros(len(windows), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    edge = np.zeros(n_words + 1, np.int64)
    np.add.at(edge, np.flatnonzero(again), 1)
    np.add.at(edge, np.flatnonzero(again) + WINDOW, -1)
    return int((np.cumsum(edge) > 0).sum())


def _duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\r\v\f")]
    return len(lines) - len(set(lines))


def statistics(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """``COUNTS`` and ``FEATURES`` of each text, one row per text."""
    counts, features = [], []
    for block in words.blocks(texts):
        hashes = words.word_hashes(block)
        windows, begin = words.shingles(hashes, block.first, WINDOW)
        n_words = np.diff(block.first)

        def per_text(flags):
            return np.diff(np.concatenate([[0], np.cumsum(flags)])[block.offset])

        chars = per_text(_WORD_CHAR[block.data] & ~words.SPACE[block.data])
        share = {name: per_text(flags[block.data]) for name, flags in _CLASSES.items()}
        repeats = [_repeated(windows[a:b], n) for a, b, n in zip(begin[:-1], begin[1:], n_words.tolist())]
        lines = [_duplicate_lines(texts[i]) for i in block.rows]
        breaks = per_text(block.data == 10)
        distinct = [len(np.unique(hashes[a:b])) / max(b - a, 1) for a, b in zip(block.first[:-1], block.first[1:])]
        count = np.stack([n_words, chars, share["symbols"], lines, repeats], axis=1)
        counts.append(count)
        some, many = np.maximum(chars, 1), np.maximum(n_words, 1)
        features.append(
            np.stack(
                [
                    np.log1p(n_words), chars / many, share["symbols"] / some, count[:, 3] / np.maximum(breaks, 1), count[:, 4] / many,
                    share["upper"] / np.maximum(share["letters"], 1), share["digits"] / some, distinct, share["marks"] / some,
                ],
                axis=1,
            )
        )
    return np.concatenate(counts or [np.zeros((0, len(COUNTS)), int)]), np.concatenate(features or [np.zeros((0, len(FEATURES)))])


@dataclass(frozen=True)
class Trees:
    """Complete binary trees: node ``k`` has the children ``2k + 1`` and ``2k + 2``."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    leaf: np.ndarray  # trees x leaves
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds that a text is bad."""
        node = np.zeros((len(x), len(self.feature)), np.int64)
        tree, row = np.arange(len(self.feature)), np.arange(len(x))[:, None]
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.threshold[tree, node])
        return self.start + self.leaf[tree, node - self.feature.shape[1]].sum(axis=1)


def train(x: np.ndarray, bad: np.ndarray) -> Trees:
    """Gradient-boosted trees for the log-odds of ``bad`` with monotonic constraints.

    A split on a constrained statistic needs a higher value on its right side, and the
    middle of both sides bounds all that is split below it.
    """
    inner, signs = (1 << DEPTH) - 1, list(FEATURES.values())
    if len(x) == 0 or bad.min() == bad.max():
        return Trees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), -10.0 if len(x) == 0 or not bad[0] else 10.0)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)], axis=1)
    start = float(np.log(bad.mean() / (1 - bad.mean())))
    total, trees = np.full(len(x), start), []
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        gradient, weight = bad - chance, chance * (1 - chance)
        feature, threshold, value = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(2 * inner + 1)
        node, bounds = np.zeros(len(x), int), {0: (-4.0, 4.0)}
        for k in range(inner):
            rows, (low, high) = np.flatnonzero(node == k), bounds[k]
            best = (1e-3, None)
            for f, sign in enumerate(signs):
                size = len(cuts[f]) + 1
                g = np.cumsum(np.bincount(binned[rows, f], gradient[rows], size))
                w = np.cumsum(np.bincount(binned[rows, f], weight[rows], size))
                n = np.cumsum(np.bincount(binned[rows, f], minlength=size))
                left, right = g[:-1] / (w[:-1] + 1), (g[-1] - g[:-1]) / (w[-1] - w[:-1] + 1)
                gain = left * g[:-1] + right * (g[-1] - g[:-1]) - g[-1] ** 2 / (w[-1] + 1)
                allowed = (n[:-1] >= 10) & (n[-1] - n[:-1] >= 10) & ((sign == 0) | (right >= left))
                if allowed.any() and (top := np.where(allowed, gain, -np.inf)).max() > best[0]:
                    at = int(top.argmax())
                    best = (top[at], (f, at, np.clip(left[at], low, high), np.clip(right[at], low, high)))
            bounds[2 * k + 1] = bounds[2 * k + 2] = (low, high)
            value[2 * k + 1] = value[2 * k + 2] = value[k]
            goes_right = np.zeros(len(rows), bool)
            if best[1]:
                f, at, a, b = best[1]
                feature[k], threshold[k] = f, cuts[f][at]
                value[2 * k + 1], value[2 * k + 2] = a, b
                if signs[f]:
                    bounds[2 * k + 1], bounds[2 * k + 2] = (low, (a + b) / 2), ((a + b) / 2, high)
                goes_right = binned[rows, f] > at
            node[rows] = 2 * k + 1 + goes_right
        total += RATE * value[node]
        trees.append((feature, threshold, RATE * value[inner:]))
    return Trees(*(np.array(part) for part in zip(*trees)), start)


def _train_on(docs: DataFrame, labels: DataFrame) -> Trees:
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("good"))
    # A sample by hash of fixed size: small enough to send to every executor.
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES)

    def run(batches):
        for batch in batches:
            x = statistics([t or b"" for t in batch.column("text").to_pylist()])[1]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("good"), pa.array(list(x), pa.list_(pa.float64()))], names=["doc_id", "good", "x"])

    rows = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", F.col("good").cast("int").alias("good"), F.col("text").cast("binary").alias("text"))
    found = sorted(tuple(r) for r in rows.mapInArrow(run, "doc_id long, good int, x array<double>").collect())
    return train(np.array([x for _, _, x in found]).reshape(len(found), len(FEATURES)), np.array([1 - g for _, g, _ in found], float))


def rate_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Which texts are worth keeping, with the counts behind it.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad) of some.
    Returns per document the ``COUNTS``, ``base_failed`` (fewer than 20 words, or over 30 % of them in
    eight-word windows that occur again), ``bad_score`` (log-odds of being bad) and ``kept``.
    A null text has no words and fails. Without labels only the fixed rules decide.
    """
    trees = _train_on(docs.select("doc_id", "text"), labels)
    schema = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, bad_score double, kept boolean"

    def run(batches):
        for batch in batches:
            counts, features = statistics([t or b"" for t in batch.column("text").to_pylist()])
            failed = (counts[:, 0] < 20) | (100 * counts[:, 4] > 30 * counts[:, 0])
            score = trees.score(features)
            columns = [*counts.T.astype(np.int64), failed, score, ~failed & (score < 0)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], names=["doc_id", *COUNTS, "base_failed", "bad_score", "kept"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(run, schema)
