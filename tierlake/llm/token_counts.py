"""Count tokens under a unigram vocabulary, sharing the work of common prefixes.

A text costs as many tokens as its cheapest segmentation into vocabulary pieces. The
distinct words of a batch go through a trie: the best score up to a prefix is
computed once for all words that begin with it, and each word's end stores its count.
"""

from __future__ import annotations

import math
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Words whose counts a worker remembers before it starts anew.
REMEMBERED = 500_000


class UnigramCounter:
    """Token counts of words under piece scores.

    Pieces are in order of frequency, as a vocabulary file lists them, and score by
    Zipf's law: minus the logarithm of their rank. Characters without a piece
    count as one token for each of their UTF-8 bytes.
    """

    def __init__(self, pieces: list[str]):
        self.score = {}
        for rank, piece in enumerate(pieces):
            self.score.setdefault(piece, -math.log(rank + 2))
        self.unknown = -2 * math.log(len(pieces) + 2)
        self.starts = {piece[:n] for piece in self.score for n in range(1, len(piece) + 1)}
        self.counts: dict[bytes, int] = {}

    def learn(self, new: set[bytes]) -> None:
        """Count the tokens of new words.

        Sorted words walk the trie in order: what a word shares with the one before it
        is still on the path. ``path[d]`` is the best (score, tokens) of the first ``d`` characters.
        """
        score, starts, unknown = self.score, self.starts, self.unknown
        texts = sorted((SPACE + w.decode("utf-8", "replace"), w) for w in new)
        path: list[tuple[float, int]] = [(0.0, 0)]
        # Pieces that have begun but not ended at depth d, as their start depths.
        open_at: list[list[int]] = [[]]
        before = ""
        for text, word in texts:
            shared = 0
            for a, b in zip(before, text):
                if a != b:
                    break
                shared += 1
            del path[shared + 1 :], open_at[shared + 1 :]
            for depth in range(shared + 1, len(text) + 1):
                size = len(text[depth - 1].encode("utf-8", "replace"))
                last = path[depth - 1]
                best, still = (last[0] + unknown * size, last[1] + size), []
                for start in (*open_at[depth - 1], depth - 1):
                    piece = text[start:depth]
                    if piece in starts:
                        still.append(start)
                        if piece in score:
                            total = path[start][0] + score[piece]
                            if total > best[0]:
                                best = (total, path[start][1] + 1)
                path.append(best)
                open_at.append(still)
            self.counts[word] = path[len(text)][1]
            before = text

    def count(self, texts: list[bytes]) -> list[tuple[int, int]]:
        """Words and tokens of each text."""
        if len(self.counts) > REMEMBERED:
            self.counts.clear()
        split = [t.split() for t in texts]
        self.learn(set().union(*split) - self.counts.keys())
        known = self.counts.__getitem__
        return [(len(ws), sum(map(known, ws))) for ws in split]


@lru_cache(maxsize=1)
def unigram_counter(model_path: str) -> UnigramCounter:
    """Counter for the pieces of a SentencePiece model file, one for all tasks of a worker."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return UnigramCounter([model.id_to_piece(i) for i in plain])


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Number of words and tokens of every whole text: ``doc_id, n_words, n_tokens``.

    Words are runs of anything but ASCII white space and begin with a space
    mark, as in the vocabulary. Null and empty texts have no tokens.
    """

    def run(batches):
        counter = unigram_counter(model_path)
        for batch in batches:
            texts = [t or b"" for t in batch.column("text").to_pylist()]
            found = [x for at in range(0, len(texts), 1000) for x in counter.count(texts[at : at + 1000])]
            columns = [pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_words", "n_tokens"])

    own = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return own.mapInArrow(run, "doc_id long, n_words long, n_tokens long")
