"""Quality rules: simple limits first, then isolation forests over rule statistics.

Each statistic has a forest, which cuts a sample of documents at random values of
it. Documents that few cuts set apart are unusual. How few is too few comes from
the labels: per statistic, the limit that rejects most documents while rejecting
at most ``GOOD_LOST`` of those labelled good. One forest over all statistics
would hide a document that is odd in one of them only.

Fitting reads at most ``LABELLED`` labelled documents, so the sample is safe to
send to every executor. All documents are then judged in one pass, without a
shuffle.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm import words as W
from tierlake.llm.frames import add_columns

LABELLED = 20_000
GOOD_LOST = 0.0005
TREES, TREE_ROWS, SEED = 50, 256, 7
LEAST_WORDS, MOST_REPEATED = 50, 50

SYMBOLS = b"#*$%&|<>"
MARKS = b"!?.,;:"
CAPITALS = bytes(range(65, 91))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
ADDED = ", ".join(f"{c} long" for c in [*COUNTS, "n_marks", "n_capitals", "n_lines"]) + ", base_failed boolean, scores array<double>, kept boolean"


def statistics(text: bytes) -> tuple[int, ...]:
    """Words, code points in them, symbols, repeated lines, words in repeated 3-word
    windows, punctuation marks, capitals A-Z, and lines with a word."""
    words = text.split()
    joined = b"".join(words)
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(windows) < len(words) - 2:
        end = 0
        for i, window in enumerate(zip(words, words[1:], words[2:])):
            if windows[window] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    without = lambda marks: len(joined) - len(joined.translate(None, marks))
    return len(words), len(joined.decode()), without(SYMBOLS), len(lines) - len(set(lines)), repeated, without(MARKS), without(CAPITALS), len(lines)


def features(counts: np.ndarray) -> np.ndarray:
    """Ratios of the statistics, which don't depend on a document's length."""
    words, chars, symbols, dup_lines, repeated, marks, capitals, lines = counts.T.astype(float)
    words, chars, lines = (np.maximum(x, 1) for x in (words, chars, lines))
    return np.stack([chars / words, symbols / words, dup_lines / lines, repeated / words, marks / words, capitals / chars], axis=1)


def base_failed(counts: np.ndarray) -> np.ndarray:
    return (counts[:, 0] < LEAST_WORDS) | (100 * counts[:, 4] > MOST_REPEATED * counts[:, 0])


class Forest(NamedTuple):
    """Trees as arrays of (tree, node); a leaf has no cut and holds its path length."""

    cut: np.ndarray
    below: np.ndarray
    length: np.ndarray
    usual: float

    def score(self, values: np.ndarray) -> np.ndarray:
        """From 0 to 1; unusual values, which short paths isolate, score high."""
        total = np.zeros(len(values))
        for cut, below, length in zip(self.cut, self.below, self.length, strict=True):
            node = np.zeros(len(values), np.int64)
            while (inner := below[node] > 0).any():
                node = np.where(inner, below[node] + (values > cut[node]), node)
            total += length[node]
        return 2.0 ** (-total / len(self.cut) / self.usual)


def _usual_length(n: int) -> float:
    """The mean path length of a search that fails among ``n`` rows."""
    return 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def grow(values: np.ndarray) -> Forest:
    """An isolation forest; each tree splits its own sample of ``values``."""
    rng = np.random.default_rng(SEED)
    size, depth = min(TREE_ROWS, len(values)), int(np.ceil(np.log2(TREE_ROWS)))
    cut, length = np.zeros((2, TREES, 2 * size + 1))
    below = np.zeros(cut.shape, np.int64)
    for tree in range(TREES):
        nodes, free = [(0, rng.choice(values, size, replace=False), 0)], 1
        while nodes:
            node, own, at = nodes.pop()
            if at == depth or own.min() == own.max():
                length[tree, node] = at + _usual_length(len(own))
                continue
            value = rng.uniform(own.min(), own.max())
            cut[tree, node], below[tree, node] = value, free
            nodes += [(free, own[own <= value], at + 1), (free + 1, own[own > value], at + 1)]
            free += 2
    return Forest(cut, below, length, max(_usual_length(size), 1.0))


class Model(NamedTuple):
    forests: list[Forest]
    limits: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([f.score(x) for f, x in zip(self.forests, rows.T, strict=True)], axis=1)


def train(rows: np.ndarray, good: np.ndarray) -> Model:
    """Forests over the columns of ``rows``, and the score above which each rejects.

    At most ``GOOD_LOST`` of the good rows score above a limit. A statistic whose
    unusual values are mostly those of good rows rejects nothing.
    """
    model = Model([grow(x) for x in rows.T], np.zeros(0))
    scores = model.scores(rows)
    limits = np.sort(scores[good], axis=0)[int(good.sum()) - 1 - int(GOOD_LOST * good.sum())]
    above = scores > limits
    return model._replace(limits=np.where(above[~good].sum(0) > above[good].sum(0), limits, np.inf))


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> Model | None:
    """Forests and limits from at most ``LABELLED`` documents with a quality label."""
    known = labels.select(F.col(id_column).alias("id"), F.col("quality").cast("int").alias("quality")).dropna()
    known = known.groupBy("id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("id"), "id").limit(LABELLED)
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text")).join(F.broadcast(known), "id")
    counted = add_columns(texts, ["text"], "counts array<long>", lambda column: [[statistics(x) for x in W.raw(column)]])
    found = counted.select("id", "quality", "counts").orderBy("id", "counts").limit(LABELLED).toPandas()
    counts = np.array(found["counts"].tolist(), np.int64).reshape(len(found), 8)
    judged = ~base_failed(counts)
    rows, good = features(counts)[judged], (found["quality"] == 1).to_numpy()[judged]
    return train(rows, good) if good.any() else None


def judge(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with rule statistics, ``base_failed``, the forests' ``scores`` and ``kept``.

    ``base_failed`` rejects texts under 50 words and texts more than half of whose
    words lie in repeated 3-word windows. The forests judge the others. Without
    any document labelled good there are none, and those others are kept with
    NULL scores. ``labels`` has an id and ``quality``, 1 for good and 0 for poor;
    a document with both labels counts as poor.
    """
    model = fit(docs, labels, id_column, text_column)

    def compute(column: pa.Array) -> list:
        counts = np.array([statistics(x) for x in W.raw(column)], np.int64).reshape(len(column), 8)
        failed = base_failed(counts)
        if model is None:
            return [*counts.T, failed, pa.nulls(len(counts), pa.list_(pa.float64())), ~failed]
        scores = model.scores(features(counts))
        return [*counts.T, failed, scores.tolist(), ~failed & (scores <= model.limits).all(1)]

    return add_columns(docs, [text_column], ADDED, compute)
