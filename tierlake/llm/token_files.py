"""Token ids of a corpus in files of 64-bit words, packed by Simple-8b.

Each word holds as many ids as fit: its upper four bits select a width, the other
60 hold ids of that width. An id of more than 60 bits has its upper bits in a word
of its own before it. Every ``BLOCK`` ids start a new word, and the file lists where,
so any range of ids can be read alone and decoded for many words at once.

A file holds the words, then as 64-bit integers the first word of every block, the
ids of its documents and their lengths, then how many blocks, documents and ids
there are, and ``MAGIC``. All numbers are little-endian.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlake.llm import words as W
from tierlake.llm.tokens import BYTE_LEVEL
from tierlake.session import cut_lineage
from tierlake.sources.landing import arrow_filesystem

# Ids in a word and bits of each, by selector; selector 0 holds the upper bits of the next id.
COUNTS = np.array([0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1], np.int64)
WIDTHS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint64)
PAYLOAD = np.uint64(60)
LIMITS = (np.uint64(1) << WIDTHS[1:]) - np.uint64(1)
NARROW = (np.searchsorted(LIMITS, np.arange(1 << 16, dtype=np.uint64)) + 1).astype(np.uint8)

# Where byte-level vocabularies cut a text into words.
WORD = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

BLOCK = 1024
MAGIC = b"TOKENS8B"
FLUSH_IDS = 1 << 20
SHARD_BYTES = 32 << 20
NO_ID = -(1 << 63)


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of some ids, and how many words each block of them takes."""
    count = -(-len(ids) // BLOCK)
    most = int(COUNTS.max())
    padded = np.zeros((count, BLOCK + most), np.uint64)
    # What follows a block stays zero, which fits any width.
    padded[:, :BLOCK] = np.pad(ids.astype(np.uint64), (0, count * BLOCK - len(ids))).reshape(count, BLOCK)
    need = NARROW[padded & np.uint64(0xFFFF)]
    wide = padded > 0xFFFF
    if wide.any():
        need[wide] = np.searchsorted(LIMITS, padded[wide]) + 1
    large = need > len(LIMITS)
    need[large] = len(LIMITS)
    # The widest id among the next n, from that among fewer. Where n fit, fewer fit too.
    selector, widest, n = np.full(need.shape, len(LIMITS), np.uint8), need, 1
    for k in range(len(LIMITS) - 1, 0, -1):
        more = int(COUNTS[k]) - n
        widest = np.maximum(widest, np.pad(widest[:, more:], ((0, 0), (0, more))))
        selector -= widest <= k
        n += more
    # All blocks advance word by word together.
    sizes = np.full(count, BLOCK)
    sizes[-1:] = len(ids) - (count - 1) * BLOCK
    at, every, starts = np.zeros(count, np.int64), np.arange(count), []
    while (left := at < sizes).any():
        starts.append(np.where(left, at, -1))
        at = np.where(left, at + COUNTS[selector[every, at]], at)
    starts = np.array(starts, np.int64).reshape(len(starts), count).T
    block, start = np.nonzero(starts >= 0)[0], starts[starts >= 0]
    chosen = selector[block, start]
    words = chosen.astype(np.uint64) << PAYLOAD
    flat, first = padded.ravel(), block * padded.shape[1] + start
    for k in np.unique(chosen):
        own = np.flatnonzero(chosen == k)
        at, part = first[own], words[own]
        for place in range(COUNTS[k]):
            part |= (flat[at + place] & LIMITS[k - 1]) << np.uint64(place) * WIDTHS[k]
        words[own] = part
    sizes = np.bincount(block, minlength=count)
    if large.any():
        own = np.flatnonzero(large[block, start])
        sizes += np.bincount(block[own], minlength=count)
        words = np.insert(words, own, flat[first[own]] >> PAYLOAD)
    return words, sizes


def unpack(words: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """``length`` ids from the words of consecutive blocks; ``sizes`` are the words of each."""
    selector = (words >> PAYLOAD).astype(np.int64)
    ends = np.cumsum(COUNTS[selector])
    out = np.zeros(ends[-1] if len(ends) else 0, np.uint64)
    for k in np.unique(selector):
        own = np.flatnonzero(selector == k)
        at, part = ends[own] - COUNTS[k], words[own]
        for place in range(COUNTS[k]):
            out[at + place] = part >> np.uint64(place) * WIDTHS[k] & LIMITS[k - 1]
    upper = np.flatnonzero(selector == 0)
    out[ends[upper]] |= words[upper] << PAYLOAD
    stops = np.append(0, ends)[np.cumsum(sizes)]  # a block's last word may have room left
    block, place = W.places(np.maximum(np.diff(stops, prepend=0) - BLOCK, 0))
    return np.delete(out, stops[block] - 1 - place)[:length]


class Encoder:
    """Ids of whole texts as the tokenizers library gives them for a byte-level vocabulary.

    Tiktoken merges the same pairs several times faster. Its pattern matcher gives up on
    very long white space; such a text goes to the tokenizers library.
    """

    def __init__(self, tokenizer: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(tokenizer)
        content = json.loads(tokenizer)
        added = {t["content"]: t["id"] for t in content["added_tokens"]}
        byte = {chr(BYTE_LEVEL.get(b, b)): b for b in range(256)}
        ranks = {bytes(map(byte.__getitem__, token)): rank for token, rank in content["model"]["vocab"].items() if token not in added}
        self.fast = Encoding("byte-level", pat_str=WORD, mergeable_ranks=ranks, special_tokens=added)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)


class _Writer:
    """Packs the ids of documents into a file as they come."""

    def __init__(self, out):
        self.out, self.waiting, self.held = out, [], 0
        self.sizes, self.documents, self.lengths = [np.zeros(0, np.int64)], [], []

    def add(self, document: int | None, ids: np.ndarray) -> None:
        self.documents.append(NO_ID if document is None else document)
        self.lengths.append(len(ids))
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= FLUSH_IDS:
            self._flush(self.held - self.held % BLOCK)

    def _flush(self, count: int) -> None:
        ids = np.concatenate([np.zeros(0, np.uint32), *self.waiting])
        words, sizes = pack(ids[:count])
        self.out.write(words.astype("<u8").tobytes())
        self.sizes.append(sizes)
        self.waiting, self.held = [ids[count:]], len(ids) - count

    def close(self) -> None:
        self._flush(self.held)
        sizes = np.concatenate(self.sizes)
        counts = [len(sizes), len(self.lengths), sum(self.lengths)]
        for part in (np.append(0, np.cumsum(sizes)), self.documents, self.lengths, counts):
            self.out.write(np.array(part, "<i8").tobytes())
        self.out.write(MAGIC)


class TokenFile:
    """A file of packed ids, of which any range can be read; ``file`` needs ``size()`` and ``read_at``."""

    def __init__(self, file):
        self.file, size = file, file.size()
        tail = file.read_at(32, size - 32) if size >= 32 else b""
        if tail[24:] != MAGIC:
            raise ValueError("not a token file")
        blocks, documents, self.length = np.frombuffer(tail[:24], "<i8").tolist()
        count = blocks + 1 + 2 * documents
        lists = np.frombuffer(file.read_at(8 * count, size - 32 - 8 * count), "<i8")
        self.first_words, self.documents, lengths = np.split(lists, [blocks + 1, blocks + 1 + documents])
        self.starts = np.append(0, np.cumsum(lengths))

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` to ``end`` of the whole file."""
        first, last = start // BLOCK, -(-end // BLOCK)
        begin, stop = self.first_words[[first, last]].tolist()
        words = np.frombuffer(self.file.read_at(8 * (stop - begin), 8 * begin), "<u8")
        skipped = first * BLOCK
        return unpack(words, np.diff(self.first_words[first : last + 1]), end - skipped)[start - skipped :]


def write(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0, shard_bytes: int = SHARD_BYTES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode whole texts, each with ``end_id`` after it, into files under ``folder``.

    ``tokenizer`` is the path of a tokenizers JSON file with a byte-level vocabulary.
    Returns a row per file, ``(part, path, start)``; documents ascend by id over all
    files in order of ``part``, and ``start`` counts the ids in the files before. A
    NULL text is empty and has ``end_id`` alone. Rows without an id come first; rows
    with one id are ordered by a hash of their texts. Files of about ``shard_bytes``
    of text are written; one left by a task that failed is not among those returned.
    """
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    # The number of the row lets copies under one id spread over files too.
    order = [F.col("id").asc_nulls_first(), F.xxhash64("text"), F.col("row")]
    ordered = rows.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(1 + size // shard_bytes, *order).sortWithinPartitions(*order)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        system, root = arrow_filesystem(folder)
        system.create_dir(root, recursive=True)
        part = TaskContext.get().partitionId()
        name = f"tokens-{part:06d}-{uuid.uuid4().hex[:12]}.bin"
        with system.open_output_stream(f"{root}/{name}") as out:
            writer = _Writer(out)
            for batch in batches:
                for document, text in zip(batch.column("id"), batch.column("text"), strict=True):
                    writer.add(document.as_py(), np.append(encoder.encode(text.as_py() or ""), np.uint32(end_id)))
            writer.close()
        yield pa.record_batch({"part": pa.array([part], pa.int32()), "path": [f"{folder.rstrip('/')}/{name}"], "ids": pa.array([sum(writer.lengths)], pa.int64())})

    files = cut_lineage(ordered.select("id", "text").mapInArrow(encode, "part int, path string, ids long"))
    start = F.sum("ids").over(Window.orderBy("part")) - F.col("ids")  # a row per file, not per document
    return files.select("part", "path", start.alias("start"))


def read(files: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document in files as :func:`write` returns them.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian
    unsigned 32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, before in ((p, s) for b in batches for p, s in zip(b.column("path").to_pylist(), b.column("start").to_pylist(), strict=True)):
            system, name = arrow_filesystem(path)
            with system.open_input_file(name) as file:
                tokens, at = TokenFile(file), 0
                while at < len(tokens.documents):
                    end = max(at + 1, int(np.searchsorted(tokens.starts, tokens.starts[at] + FLUSH_IDS)) - 1)
                    starts = tokens.starts[at : end + 1]
                    ids = tokens.ids(*starts[[0, -1]].tolist()).astype("<u4")
                    documents = tokens.documents[at:end]
                    yield pa.RecordBatch.from_arrays([pa.array(documents, mask=documents == NO_ID), pa.array(before + starts[:-1]), pa.array(np.diff(starts)), W.binaries(ids, starts[1:] - starts[0])], ["doc_id", "start", "n_tokens", "ids"])
                    at = end

    spread = files.repartitionByRange(max(1, files.count()), "part")
    return spread.select("path", "start").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
