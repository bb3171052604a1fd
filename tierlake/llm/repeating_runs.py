"""Stretches of text that repeat themselves word by word, and texts without the repeats.

A run is a stretch of words with a period: words that far apart are identical. Generated
and scraped texts have them where a phrase is repeated over and over. Each period is tried at every multiple of
itself only, which meets every run; a query for the longest common prefix of the text there and
one period later tells how far the run goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.arrow_words import join_words, pieces, split_words
from tierlake.llm.common_prefixes import CommonPrefixes

# A run repeats its period at least so often and has at least so many words.
REPEATS = 4
LEAST_WORDS = 6
# Pairs of positions compared at once.
AT_ONCE = 1 << 21

RUNS = "array<struct<start:long,length:long,period:long>>"


def _grid(first: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, period and position for every period of every text, at multiples of the period."""
    periods = np.where(counts >= LEAST_WORDS, counts // REPEATS, 0)
    text = np.repeat(np.arange(len(counts)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    points = (counts[text] - 1) // period
    total = np.cumsum(points)
    cuts = np.searchsorted(total, np.arange(0, total[-1] if len(total) else 0, AT_ONCE), "right")
    for a, b in zip(cuts, [*cuts[1:], len(text)]):
        n = points[a:b]
        step = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
        t, q = np.repeat(text[a:b], n), np.repeat(period[a:b], n)
        yield t, q, first[t] + step * q


def _first_of_each(*keys: np.ndarray) -> np.ndarray:
    """Marks the rows that differ from the row before them."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([np.diff(k) != 0 for k in keys])
    return new


def find_runs(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, length and period of all runs, by text, start and period.

    ``words`` are whole numbers, equal for equal words, of consecutive texts with ``counts`` words.
    """
    # Each text is closed by an item of its own.
    first = np.concatenate([[0], np.cumsum(counts + 1)])
    items = np.full(first[-1], -1, np.int64)
    items[first[1:] - 1] = int(words.max(initial=0)) + 1 + np.arange(len(counts))
    items[items < 0] = words
    prefixes = None
    found = []
    for text, period, at in _grid(first, counts):
        same = np.flatnonzero(items[at] == items[at + period])
        if not len(same):
            continue
        if prefixes is None:
            prefixes = CommonPrefixes(items, first)
        text, period, at = text[same], period[same], at[same]
        ahead = prefixes(at, at + period)
        # The first multiple of the period inside a run leaves more than half of its repeats ahead.
        long = np.flatnonzero(ahead > (REPEATS - 2) * period)
        found.append((text[long], period[long], at[long], at[long] + period[long] + ahead[long]))
    if not found:
        return (np.zeros(0, np.int64),) * 4
    text, period, at, end = map(np.concatenate, zip(*found))
    # Positions in one run share its end; the first of them is less than a period from its start.
    order = np.lexsort([at, end, period])
    order = order[_first_of_each(end[order], period[order])]
    text, period, at, end = text[order], period[order], at[order], end[order]
    low, high = np.maximum(at - period + 1, first[text]), at.copy()
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        reaches = prefixes(middle, middle + period[open_]) >= at[open_] - middle
        high[open_[reaches]] = middle[reaches]
        low[open_[~reaches]] = middle[~reaches] + 1
    long = end - low >= np.maximum(LEAST_WORDS, REPEATS * period)
    text, start, end, period = text[long], low[long], end[long], period[long]
    # Multiples of a run's period give the same stretch again.
    order = np.lexsort([period, end, start])
    order = order[_first_of_each(start[order], end[order])]
    order = order[np.lexsort([period[order], start[order]])]
    text, start, end, period = text[order], start[order], end[order], period[order]
    return text, start - first[text], end - start, period


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Runs of every text, and the text with each run cut down to its first period.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``runs`` (start, length and period in words, by
    start and period) and ``collapsed``, the kept words joined by single spaces. A null text counts as
    empty: no words, no runs, and an empty ``collapsed``. Repeated rows each give a row, other columns are
    not looked at, and an empty table gives an empty one. Texts are worked on whole, however long.
    """

    def run(batches):
        for batch in batches:
            for some in pieces(batch):
                words, first = split_words(some.column("text"))
                ids = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
                text, start, length, period = find_runs(ids, np.diff(first))
                # A word goes if it lies in any run after that run's first period.
                change = np.zeros(len(ids) + 1, np.int64)
                np.add.at(change, first[text] + start + period, 1)
                np.add.at(change, first[text] + start + length, -1)
                keep = np.cumsum(change)[:-1] == 0
                left = np.concatenate([[0], np.cumsum(keep)])[first]
                runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], ["start", "length", "period"])
                of_text = pa.array(np.searchsorted(text, np.arange(len(some) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id"), pa.array(np.diff(first)), pa.ListArray.from_arrays(of_text, runs), join_words(words.filter(pa.array(keep)), left)],
                    names=["doc_id", "n_words", "runs", "collapsed"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, runs {RUNS}, collapsed string")


def summarize_runs(found: DataFrame) -> DataFrame:
    """The strongest run of each text, and checksums of all runs and of the collapsed text.

    The strongest run has the most periods in its length; of equal ones the first by start, then period.
    """
    best = F.expr("""aggregate(runs, get(runs, 0), (a, x) -> if(x.length * a.period > a.length * x.period, x, a))""")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
