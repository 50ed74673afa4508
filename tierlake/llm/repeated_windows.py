"""Substring de-duplication: drop word windows that an earlier document has.

A count-min sketch over all partitions tells which windows may be repeated. Only
those are grouped exactly; see :mod:`tierlake.llm.sketch`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm import sketch
from tierlake.llm import words as W
from tierlake.llm.frames import add_columns, id_key, text_key, without

WORD_BYTES = 6  # about, to size the sketch
WINDOWS_PER_GROUP = 1_000_000
ADDED = "n_words long, n_removed long, kept_text string"


def _hashed(texts: list[bytes], n: int) -> tuple[np.ndarray, ...]:
    """Of each window in some texts: two hashes, its text's row and its first word."""
    words, counts = W.split(texts)
    hashed = W.hashes(words, int(counts.sum()))
    del words
    row, place = W.places(counts)
    starts = np.flatnonzero(place <= counts[row] - n)
    return W.windows(hashed, n, W.FIRST)[starts], W.windows(hashed, n, W.SECOND)[starts], row[starts], place[starts]


def _after_smallest(first: np.ndarray, second: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that a document with a smaller id has too; the others go on to meet more."""
    order, ends = sketch.same_hashes(first, second, ids)
    sizes = np.diff(ends, prepend=0)
    later = np.empty(len(ids), bool)
    later[order] = ids[order] > np.repeat(ids[order][ends - sizes], sizes)
    return later, ~later


def remove_repeated_windows(docs: DataFrame, n: int = 13, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove each word covered by ``n`` words that a document with a smaller id has in a row too.

    Windows are judged on the input. Adds ``n_words``, ``n_removed`` and
    ``kept_text`` (the kept words, joined by one space) to the columns of
    ``docs``. A NULL text has no words; texts shorter than a window stay whole.
    Of rows with the same id neither is the earlier one, so both keep their
    words; a NULL id counts as the largest.
    """
    keys = {"_input_id": id_key(id_column), "_input_hash": text_key(text_column)}
    texts = docs.select(keys["_input_id"].alias("id"), keys["_input_hash"].alias("hash"), F.col(f"`{text_column}`").alias("text"))
    expected = (texts.agg(F.sum(F.octet_length("text"))).head()[0] or 0) // WORD_BYTES

    def hashed(batch: pa.RecordBatch) -> Iterator[tuple]:
        column = W.raw(batch.column("text"))
        for start, end in W.slices(column):
            first, second, row, place = _hashed(column[start:end], n)
            yield first, second, row + start, place

    estimated = sketch.estimate(texts.select("text"), lambda batch: (found[0] for found in hashed(batch)), expected)

    def candidates(batch: pa.RecordBatch) -> Iterator[tuple]:
        for found in hashed(batch):
            maybe = sketch.maybe_repeated(estimated.value, found[0])
            yield tuple(x[maybe] for x in found)

    later = sketch.group_exactly(texts, candidates, _after_smallest, 1 + expected // WINDOWS_PER_GROUP)
    later = later.toDF("_input_id", "_input_hash", "_input_places")

    def cut(text: pa.Array, places: pa.Array) -> list:
        counts, removed, kept = [], [], []
        for own, found in zip(map(bytes.split, W.raw(text)), places.to_pylist(), strict=True):
            stays = own
            if found:
                starts = sketch.from_steps(found).astype(np.int64)
                edges = np.bincount(starts, minlength=len(own) + 1) - np.bincount(starts + n, minlength=len(own) + 1)
                stays = [own[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            counts.append(len(own))
            removed.append(len(own) - len(stays))
            kept.append(b" ".join(stays))
        return [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]

    rows = without(docs, ADDED).withColumns(keys).join(later, ["_input_id", "_input_hash"], "left")
    return add_columns(rows, [text_column, "_input_places"], ADDED, cut)
