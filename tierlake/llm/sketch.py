"""Find repeated hashes of a corpus: a count-min estimate first, then exact groups.

Most windows of a corpus occur once, so moving all of them to find the few repeated
ones wastes the shuffle.

* :func:`estimate` has every partition count its hashes in a sketch of ``DEPTH``
  rows. It is sent sparsely, about a byte for each filled cell, and merged per block of
  cells. What remains is one bit per cell: counted twice or more. A hash whose cells
  are all set may be repeated; no repeated one is missed.
* :func:`group_exactly` groups by 96 bits of hash. A batch settles what it can among
  its own documents and passes on one document of each window, so a passage that a
  third of all documents share costs a row per batch, not per document.

The sketch grows with the input up to ``MOST_CELLS`` cells a row (64 MB each as
bits), which bounds what is broadcast. Beyond that the estimate gets looser and the
exact pass larger, while results stay the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm import words as W

DEPTH = 2
BLOCK = 1 << 16
MOST_CELLS = 1 << 29


def _cells(hashed: np.ndarray, row: int, cells: int) -> np.ndarray:
    """The cell of each hash in one row of the sketch."""
    mixed = (hashed >> np.uint64(29 * row)) * (W.SECOND if row else W.FIRST)
    return (mixed >> np.uint64(33)).astype(np.uint32) & np.uint32(cells - 1)


def _gaps(cells: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Sorted cells of consecutive blocks as the gaps between them, a byte each; 255 means 255 cells on."""
    gaps = np.diff(cells, prepend=cells[:1])
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)[: len(ends)]
    gaps[starts] = cells[starts]
    last = np.cumsum(gaps // 255 + 1, dtype=np.int64)
    sent = np.full(last[-1] if len(last) else 0, 255, np.uint8)
    sent[last - 1] = gaps % 255
    return W.binaries(sent, last[ends - 1])


def _from_gaps(sent: bytes) -> np.ndarray:
    steps = np.frombuffer(sent, np.uint8)
    return np.cumsum(steps, dtype=np.int64)[steps < 255]


def steps(places: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Consecutive slices of 32-bit places as binary values that hold each place's distance from
    the one before. Places that follow each other become equal numbers, which compress well."""
    places = places.astype(np.uint32)
    out = np.diff(places, prepend=np.uint32(0))
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)[: len(ends)]
    out[starts] = places[starts]
    return W.binaries(out, ends)


def from_steps(sent: bytes | None) -> np.ndarray:
    """The places in one value of :func:`steps`; none for NULL."""
    return np.cumsum(np.frombuffer(sent or b"", np.uint32), dtype=np.uint32)


def estimate(docs: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]], expected: int):
    """A broadcast sketch of the hashes that ``hashes`` yields for batches of ``docs``."""
    cells = min(MOST_CELLS, max(BLOCK, 1 << (2 * expected).bit_length()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashed = np.concatenate([np.zeros(0, np.uint64), *hashes(batch)])
            for row in range(DEPTH):
                found = np.sort(_cells(hashed, row, cells))
                if len(found) > 2:  # a third copy adds nothing
                    found = found[np.concatenate([[True, True], found[2:] != found[:-2]])]
                ends = W.ends_of_runs(found >> np.uint32(16))
                blocks = (found[ends - 1] >> np.uint32(16)).astype(np.int32) + row * (cells // BLOCK)
                yield pa.record_batch({"block": blocks, "cells": _gaps((found & np.uint32(BLOCK - 1)).astype(np.uint16), ends)})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, counts = None, np.zeros(BLOCK, np.int64)
        done = lambda: pa.record_batch({"block": pa.array([block], pa.int32()), "bits": pa.array([np.packbits(counts > 1).tobytes()], pa.binary())})
        for batch in batches:
            for at, sent in zip(batch.column("block").to_pylist(), batch.column("cells").to_pylist(), strict=True):
                if at != block:
                    if block is not None:
                        yield done()
                    block, counts = at, np.zeros(BLOCK, np.int64)
                np.add.at(counts, _from_gaps(sent), 1)
        if block is not None:
            yield done()

    sent = docs.mapInArrow(count, "block int, cells binary")
    merged = sent.repartition("block").sortWithinPartitions("block").mapInArrow(merge, "block int, bits binary")
    sketch = np.zeros((DEPTH, cells // 8), np.uint8)
    for block, bits in merged.toLocalIterator():
        row, at = divmod(block, cells // BLOCK)
        sketch[row, at * BLOCK // 8 : (at + 1) * BLOCK // 8] = np.frombuffer(bits, np.uint8)
    return docs.sparkSession.sparkContext.broadcast(sketch)


def maybe_repeated(sketch: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    """Whether each hash may occur twice or more; never false for one that does."""
    maybe = np.ones(len(hashed), bool)
    for row, bits in enumerate(sketch):
        cell = _cells(hashed, row, 8 * len(bits))
        maybe &= (bits[cell >> np.uint32(3)] >> (7 - (cell & np.uint32(7))).astype(np.uint8) & 1).astype(bool)
    return maybe


def same_hashes(first: np.ndarray, second: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by hashes, then ids; and the end of each run of equal hashes in it."""
    order = np.lexsort((ids, second, first))
    return order, W.ends_of_runs(first[order], second[order])


def shares(ids: np.ndarray, texts: np.ndarray, groups: int) -> np.ndarray:
    """The group of each document by its id and text together, so that copies of one text spread over all groups."""
    mixed = (ids.view(np.uint64) * W.FIRST) ^ texts.view(np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * W.SECOND
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(groups)).astype(np.int32)


def _one_of_equals(row: np.ndarray, ids: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Whether each window is in the first of the rows that agree in id and text; ``row`` ascends."""
    rows = row[W.ends_of_runs(row) - 1][::-1]
    order = np.lexsort((texts[rows], ids[rows]))
    first = np.zeros(len(ids), bool)
    first[rows[order][W.ends_of_runs(ids[rows][order], texts[rows][order]) - 1]] = True
    return first[row]


Rule = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def group_exactly(docs: DataFrame, windows: Callable[[pa.RecordBatch], Iterator[tuple]], rule: Rule, groups: int) -> DataFrame:
    """``(id, hash, places)``: per document, the places that ``rule`` marks; read them by :func:`from_steps`.

    ``docs`` has ``id`` and ``hash``, which name a document. ``windows`` yields arrays:
    two hashes of each window, the row of its document in the batch, and its place.
    ``rule`` gets both hashes and the ids, and returns which windows are marked and
    which must meet those of other batches. ``groups`` is the number of groups of
    hashes that are compared at a time. Rows that agree in id and text have the same
    places marked, so a batch sends those of one.
    """

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [batch.column(k).to_numpy(zero_copy_only=False) for k in ("id", "hash")]
            for first, second, row, place in windows(batch):
                second = second.astype(np.uint32)
                ids, texts = (x[row] for x in names)
                marked, sent = rule(first, second, ids)
                one = _one_of_equals(row, *names)
                for settled, chosen in ((True, np.flatnonzero(marked & one)), (False, np.flatnonzero(sent & one))):
                    # What is settled goes by document, so that its places stay together.
                    group = shares(ids[chosen], texts[chosen], groups) if settled else (second[chosen] % np.uint32(groups)).astype(np.int32)
                    order = chosen[np.lexsort((place[chosen], row[chosen], group))]
                    group = np.sort(group)
                    ends = W.ends_of_runs(group)
                    part = lambda x, kind: W.binaries(x[order].astype(kind), ends)
                    hashed = [pa.nulls(len(ends), pa.binary())] * 2 if settled else [part(first, np.uint64), part(second, np.uint32)]
                    yield pa.RecordBatch.from_arrays([pa.array(group[ends - 1]), *hashed, part(ids, np.int64), part(texts, np.int64), steps(place[order], ends)], ["part", "first", "second", "ids", "texts", "places"])

    read = lambda name, kind, rows: np.frombuffer(b"".join(rows.column(name).to_pylist()), kind)

    def marks(rows: pa.Table) -> list[np.ndarray]:
        """Ids, text hashes and places."""
        places = [np.zeros(0, np.uint32), *map(from_steps, rows.column("places").to_pylist())]
        return [read("ids", np.int64, rows), read("texts", np.int64, rows), np.concatenate(places)]

    def compare(found: pa.Table) -> pa.Table:
        settled, met = found.filter(pc.is_null(found.column("first"))), found.filter(pc.is_valid(found.column("first")))
        columns = marks(met)
        marked = rule(read("first", np.uint64, met), read("second", np.uint32, met), columns[0])[0]
        ids, texts, places = (np.concatenate([x[marked], y]) for x, y in zip(columns, marks(settled), strict=True))
        share = shares(ids, texts, groups)
        order = np.lexsort((places, ids, texts, share))
        ends = W.ends_of_runs(share[order])
        return pa.table({"part": share[order][ends - 1], "ids": W.binaries(ids[order], ends), "texts": W.binaries(texts[order], ends), "places": steps(places[order], ends)})

    def gather(found: pa.Table) -> pa.Table:
        ids, texts, places = marks(found)
        order = np.lexsort((places, texts, ids))
        ids, texts = ids[order], texts[order]
        ends = W.ends_of_runs(ids, texts)
        return pa.table({"id": ids[ends - 1], "hash": texts[ends - 1], "places": steps(places[order], ends)})

    blobs = "ids binary, texts binary, places binary"
    found = docs.mapInArrow(candidates, "part int, first binary, second binary, " + blobs)
    marked = found.groupBy("part").applyInArrow(compare, "part int, " + blobs)
    return marked.groupBy("part").applyInArrow(gather, "id long, hash long, places binary")
