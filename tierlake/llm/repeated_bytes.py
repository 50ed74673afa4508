"""Exact substring de-duplication: drop bytes of strings that occur twice or more.

A full suffix array takes eight bytes or more for each byte of text. This one is
sparse. Prefix polynomial hashes give the hash of any range in one step. Within
every string of ``length`` bytes, the smallest hash of a long gram marks an anchor,
which equal strings have at the same place. Neighbouring strings with one anchor
form a run, and a run stands for all suffixes that start in it:

1. A sketch drops runs whose gram occurs once: nothing in them is repeated.
2. Runs are compared as a whole. If the range of a run occurs twice, all its strings do.
3. Only where equal grams stand in different ranges, which is where a repeated
   passage begins or ends, the suffixes themselves are sorted by the hashes of their
   first ``length`` bytes, 96 bits in all, and compared with their neighbours.

Polynomials modulo 2**64 agree on some different texts of a regular build, whatever
their base. They choose anchors and candidates; what is removed also agrees in XXH3
of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm import sketch
from tierlake.llm import words as W
from tierlake.llm.frames import add_columns, id_key, text_key, without
from tierlake.session import cut_lineage

SLICE_BYTES = 1 << 19  # their hashes take many times as much
SUFFIXES_PER_GROUP = 1_000_000
BYTES_PER_SUFFIX = 20  # about, of those sorted one by one
ADDED = "n_bytes long, n_removed long, n_spans long, kept binary"


class Prefixes:
    """Prefix polynomial hashes (modulo 2**64) of a byte array."""

    def __init__(self, data: np.ndarray, base: np.uint64):
        powers, inverse = np.full(len(data) + 1, base), np.full(len(data) + 1, np.uint64(pow(int(base), -1, 1 << 64)))
        powers[0] = inverse[0] = 1
        self.inverse = np.multiply.accumulate(inverse)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * np.multiply.accumulate(powers)[:-1], out=self.sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each range; equal for equal bytes."""
        out = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
        out = (out ^ (out >> np.uint64(31))) * W.SECOND
        return out ^ (out >> np.uint64(32))


def digests(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """XXH3 of the bytes of each range."""
    view = memoryview(data)
    return np.fromiter((xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)), np.uint64, len(starts))


def anchors(text: Prefixes, length: int, gram: int) -> np.ndarray:
    """For each string of ``length`` bytes, where its smallest gram hash is; the first of equals."""
    at = np.arange(len(text.sums) - gram)
    keys = text.ranges(at, at + gram) & ~np.uint64(0xFFFFFFFF) | at.astype(np.uint64)
    width = length - gram + 1
    blocks = np.pad(keys, (0, -len(keys) % width), constant_values=np.uint64(2**64 - 1)).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(keys) - width + 1
    return (np.minimum(back[:count], ahead[width - 1 : width - 1 + count]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _slices(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts of about ``SLICE_BYTES`` together, as bytes, with their rows and where each starts."""
    rows, size = [], 0
    for row, text in enumerate(texts):
        if len(text) >= length:
            rows.append(row)
            size += len(text)
        if rows and (size > SLICE_BYTES or row == len(texts) - 1):
            own = [texts[r] for r in rows]
            yield np.frombuffer(b"".join(own), np.uint8), np.array(rows), np.cumsum([0, *map(len, own)])
            rows, size = [], 0


def _runs(batch: pa.RecordBatch, length: int, gram: int) -> Iterator[tuple[np.ndarray, tuple[np.ndarray, ...]]]:
    """Bytes, and the runs in them: row, first place, number of strings, hash of the gram, and start in the bytes."""
    for data, rows, starts in _slices(W.raw(batch.column("text")), length):
        text = Prefixes(data, W.FIRST)
        anchor = anchors(text, length, gram)
        own, place = W.places(np.diff(starts))
        string = np.flatnonzero(place[: len(anchor)] + length <= np.diff(starts)[own[: len(anchor)]])
        ends = W.ends_of_runs(anchor[string], own[string])
        first, last = string[np.concatenate([[0], ends[:-1]])], string[ends - 1]
        grams = text.ranges(anchor[first], anchor[first] + gram)
        yield data, (rows[own[first]], place[first], last - first + 1, grams, first)


def _repeated(first: np.ndarray, second: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes whose neighbour in the sorted order is equal; the first of each kind goes on."""
    order, ends = sketch.same_hashes(first, second, ids)
    sizes = np.diff(ends, prepend=0)
    repeated, leads = np.empty(len(ids), bool), np.zeros(len(ids), bool)
    repeated[order] = np.repeat(sizes > 1, sizes)
    leads[order[ends - sizes]] = True
    return repeated, leads


def remove_repeated_bytes(docs: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts elsewhere.

    Elsewhere is any other place in any text, the same one included; strings overlap
    freely, don't cross texts, and are judged on the input. Adds ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed ranges) and ``kept``, the remaining
    bytes. A NULL text is empty. Of two equal rows both lose what they share.
    """
    gram = length * 5 // 6
    keys = {"_input_id": id_key(id_column), "_input_hash": text_key(text_column)}
    keyed = without(docs, ADDED).withColumns(keys)
    texts = keyed.select(F.col("_input_id").alias("id"), F.col("_input_hash").alias("hash"), F.col(f"`{text_column}`").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    estimated = sketch.estimate(texts.select("text"), lambda batch: (run[3] for _, run in _runs(batch, length, gram)), 2 * size // (length - gram))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = (batch.column(k).to_numpy(zero_copy_only=False) for k in ("id", "hash"))
            for data, run in _runs(batch, length, gram):
                maybe = sketch.maybe_repeated(estimated.value, run[3])
                row, place, count, grams, start = (x[maybe] for x in run)
                ranges = digests(data, start, start + count - 1 + length)
                yield pa.record_batch({"id": ids[row], "hash": texts[row], "place": place.astype(np.int32), "count": count.astype(np.int32), "gram": grams.view(np.int64), "range": ranges.view(np.int64)})

    runs = cut_lineage(texts.mapInArrow(suspects, "id long, hash long, place int, count int, gram long, range long"))
    ranges = cut_lineage(runs.groupBy("gram", "range").agg(F.count("*").alias("n"), F.min(F.struct("id", "hash", "place", "count")).alias("one")))
    whole = runs.join(ranges.where("n > 1").select("gram", "range"), ["gram", "range"]).select("id", "hash", "place", "count")
    mixed = ranges.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1").select("gram")
    open_runs = ranges.join(mixed, "gram").select("one.*").groupBy("id", "hash").agg(F.collect_list(F.struct("place", "count")).alias("_input_runs"))
    open_runs = open_runs.withColumnsRenamed({"id": "_input_id", "hash": "_input_hash"})

    def suffixes(batch: pa.RecordBatch) -> Iterator[tuple]:
        """The suffixes of open runs, which equal ranges have only once."""
        texts, runs = W.raw(batch.column("text")), batch.column("runs").to_pylist()
        for data, rows, starts in _slices(texts, length):
            place = np.array([(k, run["place"], run["count"]) for k, row in enumerate(rows) for run in runs[row]], np.int64)
            own, offset = W.places(place[:, 2])
            at = place[own, 1] + offset
            begin = starts[place[own, 0]] + at
            yield digests(data, begin, begin + length), Prefixes(data, W.SECOND).ranges(begin, begin + length), rows[place[own, 0]], at

    # Both joins deal out the same columns by the same keys, so that the texts move once.
    pair = ["_input_id", "_input_hash"]
    names = {"_input_id": "id", "_input_hash": "hash", text_column: "text"}
    columns = [F.col(f"`{c}`").alias(names.get(c, f"_other_{i}")) for i, c in enumerate(keyed.columns)]
    opened = keyed.join(open_runs, pair).select(*columns, F.col("_input_runs").alias("runs"))
    single = sketch.group_exactly(opened, suffixes, _repeated, 1 + size // BYTES_PER_SUFFIX // SUFFIXES_PER_GROUP)
    single = single.withColumnRenamed("places", "_input_places")
    whole = whole.groupBy("id", "hash").agg(F.collect_list(F.struct("place", "count")).alias("_input_runs"))
    found = whole.join(single, ["id", "hash"], "full").withColumnsRenamed({"id": "_input_id", "hash": "_input_hash"})

    def cut(column: pa.Array, runs: pa.Array, places: pa.Array) -> list:
        out = []
        for text, whole, single in zip(W.raw(column), runs.to_pylist(), places.to_pylist(), strict=True):
            if not whole and not single:
                out.append((len(text), 0, 0, text))
                continue
            starts = sketch.from_steps(single).astype(np.int64)
            begins = np.concatenate([starts, np.array([r["place"] for r in whole or []], np.int64)])
            ends = np.concatenate([starts + length, np.array([r["place"] + r["count"] - 1 + length for r in whole or []], np.int64)])
            edges = np.bincount(begins, minlength=len(text) + 1) - np.bincount(ends, minlength=len(text) + 1)
            gone = np.cumsum(edges[:-1]) > 0
            spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            out.append((len(text), int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()))
        kinds = [pa.int64()] * 3 + [pa.binary()]
        return [pa.array([x[i] for x in out], kind) for i, kind in enumerate(kinds)]

    return add_columns(keyed.join(found, pair, "left"), [text_column, "_input_runs", "_input_places"], ADDED, cut)
