"""SimHash near-duplicates found by covering the fingerprint space with anchors.

A covering code is a set of anchors such that every fingerprint lies within a
fixed radius of one. If every fingerprint goes to its own anchor, and also to
every anchor within that radius plus the link distance, then two linked
fingerprints meet at the anchor of either. No candidate is lost.

The code here is the perfect binary Golay code of length 23 (radius 3, one
anchor for each word), once for each of the two lowest 23-bit blocks; the other
18 bits are free. Radius and distance are counted per block, so a fingerprint
goes to about 60 of 16 million anchors at distance 2.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm import words as W
from tierlake.llm.components import connected_components
from tierlake.llm.frames import add_columns
from tierlake.session import cut_lineage

LENGTH, RADIUS, GENERATOR = 23, 3, 0b101011100011
SEED = 42
TASK_FINGERPRINTS = 20_000  # each becomes about 60 rows


def fingerprints(docs: DataFrame, shingle: int = 3, text_column: str = "text") -> DataFrame:
    """``docs`` with ``fingerprint``, a 64-bit SimHash as a long.

    Texts are lower-cased in A-Z and cut into words; each run of ``shingle``
    words, repeats included, votes with the bits of its XXH64. A bit is set if
    more than half the votes have it. A shorter text is one shingle; a text
    without words has fingerprint 0.
    """
    bits = (np.arange(256)[:, None] >> np.arange(8)) & 1

    def compute(column: pa.Array) -> list:
        out = np.zeros(len(column), np.uint64)
        for i, text in enumerate(W.raw(column)):
            words = text.lower().split()
            if not words:
                continue
            joined = memoryview(b" ".join(words))
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
            starts = [0, *ends[:-1].tolist()][: max(1, len(words) - shingle + 1)]
            stops = (ends - 1)[min(shingle, len(words)) - 1 :].tolist()
            votes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, stops, strict=True)], np.uint64).view(np.uint8).reshape(-1, 8)
            counts = np.stack([np.bincount(votes[:, k], minlength=256) @ bits for k in range(8)])
            out[i] = np.packbits(2 * counts.ravel() > len(votes), bitorder="little").view(np.uint64)[0]
        return [out.view(np.int64)]

    return add_columns(docs, [text_column], "fingerprint long", compute)


@cache
def _errors(distance: int) -> tuple[np.ndarray, ...]:
    """For each Golay syndrome, the ways to reach an anchor within the radius plus ``distance``.

    Flips, and by how many bits they exceed the radius, sorted by syndrome and
    excess; then where each syndrome starts.
    """
    flips = np.array([sum(1 << i for i in c) for w in range(RADIUS + distance + 1) for c in combinations(range(LENGTH), w)], np.int64)
    excess = np.maximum(np.bitwise_count(flips).astype(np.int64) - RADIUS, 0)
    syndromes = _syndrome(flips)
    order = np.lexsort((excess, syndromes))
    return flips[order], excess[order], np.searchsorted(syndromes[order], np.arange(2 ** (LENGTH - 12) + 1))


def _syndrome(values: np.ndarray) -> np.ndarray:
    """The remainder of 23-bit polynomials by the code's generator."""
    values = values.copy()
    for i in range(LENGTH - 1, 10, -1):
        values ^= np.where(values >> i & 1, GENERATOR << (i - 11), 0)
    return values


def anchors(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of (index into ``values``, anchor, whether it is the value's own) within reach."""
    flips, excess, first = _errors(distance)
    index, anchor, over = np.arange(len(values)), np.zeros(len(values), np.int64), np.zeros(len(values), np.int64)
    for shift in (0, LENGTH):
        block = (values[index].view(np.uint64) >> np.uint64(shift)).astype(np.int64) & (1 << LENGTH) - 1
        syndrome = _syndrome(block)
        which, place = W.places(first[syndrome + 1] - first[syndrome])
        error = first[syndrome][which] + place
        near = over[which] + excess[error] <= distance
        which, error = which[near], error[near]
        index, anchor, over = index[which], anchor[which] | (block[which] ^ flips[error]) << shift, over[which] + excess[error]
    return index, anchor, over == 0


def links(fingerprint: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs ``(a, b)``, a < b, of distinct fingerprints that differ in at most ``distance`` bits."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            for start in range(0, len(values), 4096):
                index, anchor, own = anchors(part := values[start : start + 4096], distance)
                yield pa.record_batch({"anchor": anchor, "value": part[index], "own": own})

    tasks = 1 + fingerprint.count() // TASK_FINGERPRINTS
    dealt = fingerprint.select("fingerprint").distinct().repartition(tasks, "fingerprint")
    placed = dealt.mapInArrow(spread, "anchor long, value long, own boolean")
    own = placed.where("own").select("anchor", F.col("value").alias("a"))
    # Spark expects as many rows as there are fingerprints, so without the hint it may broadcast all 60 times as many.
    met = own.join(placed.select("anchor", F.col("value").alias("b")).hint("merge"), "anchor")
    return met.where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)).select("a", "b")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links of at most
    ``distance`` differing bits, the row's own included. Rows with a NULL id are
    linked like others but give no component its name; a component of only such
    rows has a NULL ``component_id``.
    """
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    prints = cut_lineage(fingerprints(texts, shingle).select("id", "fingerprint"))
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("id").alias("least")))
    roots = connected_components(links(distinct, distance)).withColumnRenamed("node", "fingerprint")
    # Each side grows with the corpus. Just below its broadcast limit, Spark would build several of them on the driver at once.
    rooted = distinct.join(roots.hint("merge"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")).hint("merge"), "root")
    found = prints.join(named.select("fingerprint", "component_id").hint("merge"), "fingerprint")
    return found.select(F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
