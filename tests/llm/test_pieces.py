"""Piece ids, spans and decoded texts against the sentencepiece library."""

from __future__ import annotations

import os
import struct

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tests.conftest import data_dir
from tierlake.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", " ", "  ", "a", " a", "a ", "a  b\n\n c\n  \n", "\n", "▁ x ▁▁", "né 你好 🙂🙂 \x00 \t x\r\n", "<s> </s> <unk> <0x0A>", "Ａｂ ﬁ Ａ", "x" * 5000, "ab " * 9000]


def compiled(replacements: dict[str, str]) -> bytes:
    """A character map; every node of its trie has a block of 256 units to itself."""
    units, blocks, strings = {}, {b"": 256}, b""
    keys = {k.encode(): v.encode() for k, v in replacements.items()}
    prefixes = sorted({k[:i] for k in keys for i in range(1, len(k) + 1)})
    for i, prefix in enumerate(prefixes, 2):
        blocks[prefix] = 256 * i
    units[0] = 256 << 10
    for prefix in prefixes:
        at = blocks[prefix[:-1]] ^ prefix[-1]
        units[at] = prefix[-1] | (prefix in keys) << 8 | (at ^ blocks[prefix]) << 10
    for key, new in keys.items():
        units[blocks[key]] = 1 << 31 | len(strings)
        strings += new + b"\0"
    size = 256 * (len(blocks) + 2)
    return struct.pack(f"<I{size}I", 4 * size, *(units.get(i, 0) for i in range(size))) + strings


@pytest.mark.parametrize("squeeze", [False, True])
@pytest.mark.parametrize("replacements", [{}, {"Ａ": "A", "ﬁ": "fi", "Ａｂ": "ab c", "\t": " ", "\x00": ""}])
def test_normalising_models(squeeze, replacements):
    with open(MODEL, "rb") as file:
        model = ModelProto.FromString(file.read())
    model.normalizer_spec.remove_extra_whitespaces = squeeze
    if replacements:
        model.normalizer_spec.precompiled_charsmap = compiled(replacements)
    library = SentencePieceProcessor(model_proto=model.SerializeToString())
    encoder = pieces.Encoder(model.SerializeToString())
    for text in ODD:
        ids, ends = encoder.encode(text.encode())
        assert ids.tolist() == library.encode(text), text[:40]
        spans = [text.encode()[a:b] for a, b in zip([0, *ends], ends)]
        expected = [p.surface.encode() for p in library.encode(text, return_type="proto").pieces]
        if not set("🙂你Ａ") & set(text) and not squeeze:  # bytes of one character share its span in the library
            assert spans == expected, text[:40]


def test_documents_match_the_library(spark, documents):
    made = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("doc_id", "text")
    docs = made.union(documents([(-i, t) for i, t in enumerate([None, *ODD], 1)]).select("doc_id", "text"))
    got = {r.doc_id: r for r in pieces.decode(pieces.encode(docs, MODEL), MODEL).collect()}
    library = SentencePieceProcessor(model_file=MODEL)
    for doc_id, text in docs.collect():
        ids = library.encode(text or "")
        assert got[doc_id].ids == ids and got[doc_id].decoded == library.decode(ids)
        assert not ids or got[doc_id].ends[-1] == len(text.encode())
