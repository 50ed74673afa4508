"""SentencePiece ids of whole texts, with the span of source bytes of every piece.

A model first rewrites the text: at each place, the longest prefix that its
compiled character map knows is replaced. The normaliser here does so itself and
records which source byte each byte of the result comes from. Piece boundaries
are found in the normalised text and projected back through that record.

No piece of the usual models reaches over the start of a run of spaces or over a
line end, so each stretch between them is encoded once per task.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tierlake.llm import words as W
from tierlake.llm.frames import add_columns, without

SPACE = "▁".encode()
STRETCH = re.compile(rb" *[^ \n]+|\n| +")
MOST_STRETCHES = 200_000
ROWS = 500


class CharacterMap:
    """The compiled map of a model: a double-array trie of prefixes, then their replacements."""

    def __init__(self, blob: bytes):
        size = struct.unpack_from("<I", blob)[0] if blob else 0
        self.units = struct.unpack_from(f"<{size // 4}I", blob, 4) if blob else ()
        self.replacements = blob[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[bytes, int]:
        """What replaces the text at a place, and how many bytes it replaces."""
        best = None
        if self.units:
            step = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
            node = step(self.units[0])
            for end in range(at, len(text)):
                node ^= text[end]
                if node >= len(self.units) or self.units[node] & 0x800000FF != text[end]:
                    break
                unit = self.units[node]
                node ^= step(unit)
                if unit >> 8 & 1:
                    best = self.units[node] & 0x7FFFFFFF, end + 1 - at
        if best:
            return self.replacements[best[0] : self.replacements.index(b"\0", best[0])], best[1]
        lead = text[at]
        size = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
        return text[at : at + size], size


class Encoder:
    """Ids and source spans as the sentencepiece library gives them for a model."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        proto = ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if not rules.add_dummy_prefix or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only models that put a space before the text are supported")
        self.map, self.squeeze = CharacterMap(rules.precompiled_charsmap), rules.remove_extra_whitespaces
        self.plain = not rules.precompiled_charsmap and not self.squeeze
        normal = [p.piece for p in proto.pieces if p.type == p.NORMAL]
        self.splits = not any("▁" in p.lstrip("▁") or "\n" in p for p in normal) and all(p.type != p.USER_DEFINED for p in proto.pieces)
        rules.precompiled_charsmap, rules.remove_extra_whitespaces = b"", False
        self.library = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.line = self.library.encode("\n")
        self.surfaces = [b"?" if p.type == p.BYTE else p.piece.replace("▁", " ").encode() for p in proto.pieces]
        self.known: dict[bytes, tuple[bytes, bytes]] = {}

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each byte of it and its end the source byte."""
        out, source, at, after_space = bytearray(), [], 0, self.squeeze
        while at < len(text):
            new, size = self.map.longest(text, at)
            if after_space:
                new = new.lstrip(b" ")
            out += new
            source += [at] * len(new)
            at += size
            after_space = self.squeeze and (new.endswith(b" ") or after_space and not new)
        if self.squeeze:
            kept = len(re.sub(rb"(?: |\xe2\x96\x81)+\Z", b"", out))
            at = source[kept] if kept < len(out) else at
            out, source = out[:kept], source[:kept]
        return bytes(out), np.array([*source, at], np.int64)

    def _stretch(self, text: bytes) -> tuple[bytes, bytes]:
        """32-bit ids of a stretch, and the bytes of text that each piece covers."""
        found = self.known.get(text)
        if found is None:
            if text.startswith(b" "):  # the library puts one space before a text itself
                ids = self.library.encode(text[1:].decode()) or [self.library.piece_to_id("▁")]
            else:
                ids = self.library.encode("\n" + text.decode())[len(self.line) :]
            sizes = [len(self.surfaces[i]) for i in ids]
            if sum(sizes) != len(text):
                sizes = self._sizes(ids, text)
            found = np.array(ids, np.int32).tobytes(), np.array(sizes, np.int32).tobytes()
            if len(self.known) > MOST_STRETCHES:
                self.known.clear()
            self.known[text] = found
        return found

    def _sizes(self, ids: list[int], text: bytes) -> list[int]:
        """Sizes where a piece is unknown or the text itself has the model's sign for a space."""
        sizes, at = [], 0
        for k, i in enumerate(ids):
            if self.library.is_unknown(i):  # as much as the pieces after it leave
                end = len(text) - sum(len(self.surfaces[j]) for j in ids[k + 1 :])
            else:
                end = at + len(self.surfaces[i])
                while not self.library.is_byte(i) and text[at:end].replace(SPACE, b" ") != self.surfaces[i] and end < len(text):
                    end += 2
            sizes.append(end - at)
            at = end
        return sizes

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a text, and where each piece ends in its bytes."""
        source = None
        if not self.plain:
            text, source = self.normalise(text)
        if not text:
            return np.zeros(0, np.int32), np.zeros(0, np.int32)
        text = b" " + text
        found = list(map(self._stretch, STRETCH.findall(text) if self.splits and SPACE not in text else [text]))
        ids = np.frombuffer(b"".join([x[0] for x in found]), np.int32)
        ends = np.cumsum(np.frombuffer(b"".join([x[1] for x in found]), np.int32)) - 1
        return ids, (ends if source is None else source[ends]).astype(np.int32)


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *values])))


def encode(docs: DataFrame, model: str, text_column: str = "text") -> DataFrame:
    """``docs`` with ``ids`` and ``ends`` in place of the text.

    ``model`` is the path of a SentencePiece model. Piece ``k`` covers the UTF-8
    bytes from ``ends[k-1]`` (0 for the first) to ``ends[k]``. A NULL text is
    empty and has no ids.
    """
    with open(model, "rb") as file:
        blob = docs.sparkSession.sparkContext.broadcast(file.read())
    added = "ids array<int>, ends array<int>"
    kept = without(docs, added)
    names = [c for c in kept.columns if c != text_column]
    schema = StructType([kept.schema[c] for c in names] + StructType.fromDDL(added).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(blob.value)
        for batch in batches:
            for at in range(0, len(batch), ROWS):  # ids take more room than texts
                part = batch.slice(at, ROWS)
                found = [encoder.encode(x) for x in W.raw(part.column(text_column))]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), _lists([x[0] for x in found]), _lists([x[1] for x in found])], schema.names)

    return kept.mapInArrow(run, schema)


def decode(encoded: DataFrame, model: str, ids_column: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the text that the ids stand for; NULL ids give an empty one."""
    with open(model, "rb") as file:
        blob = encoded.sparkSession.sparkContext.broadcast(file.read())
    library = []

    def texts(ids: pa.Array) -> list:
        from sentencepiece import SentencePieceProcessor

        if not library:
            library.append(SentencePieceProcessor(model_proto=blob.value))
        out = []
        for row in ids:
            out.append(library[0].decode(row.values.to_numpy().tolist()) if row.is_valid and len(row.values) else "")
        return [pa.array(out, pa.string())]

    return add_columns(encoded, [ids_column], "decoded string", texts)
