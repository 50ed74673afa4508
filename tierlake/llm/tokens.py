"""Token ids of whole documents, cut into pieces that fit a sequence.

White space ends every token of the vocabularies used here, so a word's ids don't
depend on its neighbours. Each task encodes a word once and joins the ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm import words as W

# Byte-level vocabularies write printable bytes as themselves, others as characters from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LEVEL = {b: 256 + i for i, b in enumerate(sorted({*range(256)} - {*PRINTABLE}))}
MARKS = b".,#*$%&"
MOST_WORDS = 200_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"


class WordIds(dict):
    """Little-endian 32-bit ids of each word as bytes, encoded when first asked for."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.whole = Tokenizer.from_str(tokenizer)
        self.model = self.whole.model

    def __missing__(self, word: bytes) -> bytes:
        letters = word.rstrip(MARKS)
        if len(letters) < len(word) and letters[-1:].isalpha():  # marks after a letter are encoded on their own
            return self[letters] + self[word[len(letters) :]]
        if len(self) > MOST_WORDS:
            self.clear()
        text = word.decode()
        lower = text.lower()
        if lower != text and lower.isascii() and lower.isalpha():
            ids = self[lower.encode()]
        elif lower.isalpha() and max(text) < "̀":  # Latin letters only: nothing to normalise but the case
            ids = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(lower.encode().decode("latin-1").translate(BYTE_LEVEL))])
        else:
            ids = np.array(self.whole.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()
        self[word] = ids
        return ids


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = 4096, keep_ids: bool = True, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's ids with ``end_id`` after them, cut after every ``length`` ids.

    ``tokenizer`` is the path of a tokenizers JSON file whose vocabulary is
    lower-case, ends words at white space and works on bytes. One row per piece,
    with its checksum and, if ``keep_ids``, its ids as little-endian 32-bit
    integers. A NULL text is empty and gives one piece with ``end_id`` alone.
    """
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], np.uint32).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds(vocabulary.value)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), W.raw(batch.column(1)), strict=True):
                every = b"".join(map(ids.__getitem__, text.split())) + end
                for piece, at in enumerate(range(0, len(every), 4 * length)):
                    own = every[at : at + 4 * length]
                    rows.append((doc, piece, at // 4, len(own) // 4, zlib.crc32(own), own if keep_ids else None))
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.record_batch([pa.array(x, k) for x, k in zip(zip(*rows), kinds, strict=True)], names) if rows else pa.record_batch([pa.array([], k) for k in kinds], names)

    return docs.select(F.col(f"`{id_column}`").cast("long"), F.col(f"`{text_column}`")).mapInArrow(cut, PIECES)
