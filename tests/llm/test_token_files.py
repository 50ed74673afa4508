"""Packed ids read back, and whole files against the tokenizers library."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.conftest import data_dir
from tierlake.llm import token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(TOKENIZER)


@pytest.mark.parametrize("count", [0, 1, 59, 1023, 1024, 1025, 5000])
@pytest.mark.parametrize("bits", [0, 1, 8, 16, 32, 60, 61, 64])
def test_every_width_comes_back(count, bits):
    rng = np.random.default_rng(count)
    ids = rng.integers(0, 1 << 64, count, dtype=np.uint64) >> np.uint64(64 - bits) if bits else np.zeros(count, np.uint64)
    ids[::7] = 3
    words, sizes = token_files.pack(ids)
    assert sizes.sum() == len(words)
    assert np.array_equal(token_files.unpack(words, sizes, count), ids)


def test_small_ids_share_words():
    words, _ = token_files.pack(np.ones(1020, np.uint32))
    assert len(words) == 17


def test_ranges_of_a_file(tmp_path):
    class File:
        def __init__(self, data):
            self.data = data

        def size(self):
            return len(self.data)

        def read_at(self, count, offset):
            return self.data[offset : offset + count]

    ids = np.random.default_rng(1).integers(0, 50_000, 9000).astype(np.uint32)
    path = tmp_path / "ids.bin"
    with path.open("wb") as out:
        writer = token_files._Writer(out)
        for document, part in zip((5, None, 7), np.split(ids, [2000, 2000]), strict=True):
            writer.add(document, part)
        writer.close()
    found = token_files.TokenFile(File(path.read_bytes()))
    assert found.documents.tolist() == [5, token_files.NO_ID, 7] and found.starts.tolist() == [0, 2000, 2000, 9000]
    for start, end in ((0, 9000), (0, 0), (1023, 1025), (2048, 3072), (8999, 9000)):
        assert np.array_equal(found.ids(start, end), ids[start:end])
    with pytest.raises(ValueError, match="not a token file"):
        token_files.TokenFile(File(b"x" * 40))


def test_files_hold_the_ids_of_the_library(spark, documents, tmp_path):
    odd = [None, "", " ", "a  b\n\n c\n", "<|endoftext|> x<|endoftext|>", "It's １２ né 你好　 🙂\x1c\x85", " " * 400_000, "x" * 9000, "ab " * 60_000, "ab", "ab"]
    made = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("doc_id", "text")
    docs = made.union(documents([(None if i == 3 else -i, t) for i, t in enumerate(odd, 1)]).select("doc_id", "text"))
    docs = docs.union(docs.where("doc_id = -9")).selectExpr("*", "7 AS start", "'x' AS row")
    files = token_files.write(docs, TOKENIZER, str(tmp_path / "ids"), shard_bytes=100_000)
    assert files.count() > 3
    start, last = 0, None
    rows = token_files.read(files).orderBy("start").collect()
    expected = {}
    for doc_id, text in docs.select("doc_id", "text").collect():
        expected.setdefault(doc_id, []).append([*LIBRARY.encode(text or "", add_special_tokens=False).ids, 0])
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.start == start and row.n_tokens == len(ids)
        expected[row.doc_id].remove(ids)
        assert last is None or row.doc_id >= last
        start, last = start + len(ids), row.doc_id
    assert not any(expected.values())


def test_empty_table(documents, tmp_path):
    files = token_files.write(documents([]), TOKENIZER, str(tmp_path / "ids"))
    assert token_files.read(files).collect() == []
