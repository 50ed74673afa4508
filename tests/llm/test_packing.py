"""Token pieces against the tokenizers library, and packings against their bounds."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tests.conftest import data_dir
from tests.llm.conftest import prose
from tierlake.llm import packing
from tierlake.llm.tokens import WordIds, token_pieces

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


LIBRARY = Tokenizer.from_file(TOKENIZER)


def ids_of(text):
    return [*LIBRARY.encode(text or "", add_special_tokens=False).ids, 1]


def test_ids_match_the_library(spark, documents):
    odd = [
        None, "", "  ", "The end. It's <|endoftext|> done, isn't it?", "<|ENDOFTEXT|>.", "ΣΑΣ İstanbul Été, ́x Ａ １２3a", "a b c\u0085d\x1ce",
        "x" * 9000 + " " + "déjà,vu.. 'S don'T", "hundred,, marks.!, 你好 мир. ſtraße ǅ ŉ", "word " * 9000,
    ]
    made = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("doc_id", "text")
    docs = made.union(documents([(-i, t) for i, t in enumerate(odd, 1)]).select("doc_id", "text"))
    got = defaultdict(dict)
    for r in token_pieces(docs, TOKENIZER).collect():
        got[r.doc_id][r.piece] = r
    for doc_id, text in docs.collect():
        expected = np.array(ids_of(text), np.uint32)
        for piece, at in enumerate(range(0, len(expected), 4096)):
            own = expected[at : at + 4096].tobytes()
            r = got[doc_id].pop(piece)
            assert (r.start, r.length, bytes(r.ids), r.ids_crc32) == (at, len(own) // 4, own, zlib.crc32(own)), text[:50]
        assert not got[doc_id]


def test_packing_is_whole_and_tight(spark):
    rng = np.random.default_rng(1)
    lengths = [*rng.integers(1, 4096, 700).tolist(), *[4096] * 9, *[1] * 300]
    pieces = spark.createDataFrame([(i % 50, n, "x") for i, n in enumerate(lengths)], "doc_id long, length long, offset string").repartition(4)
    rows = packing.pack(pieces).collect()
    assert sorted((r.doc_id, r.length) for r in rows) == sorted((i % 50, n) for i, n in enumerate(lengths))
    bins = defaultdict(list)
    for r in rows:
        bins[r.sequence_id].append((r.offset, r.length))
    for own in bins.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= 4096
    assert len(bins) <= 1.02 * sum(lengths) / 4096 + 1
    assert packing.pack(pieces.limit(0)).count() == 0


def test_crossover_keeps_every_piece():
    rng = np.random.default_rng(3)
    sizes = rng.integers(400, 3000, 200)
    parents = [packing.first_packing(sizes, rng.permutation(200), 4096) for _ in range(2)]
    child = packing.cross(sizes, *parents, 4096, rng)
    fill = np.bincount(child, sizes)
    assert len(child) == 200 and fill.max() <= 4096 and fill.min() > 0
    best = packing.evolve(sizes, parents, 4096, 1)
    assert packing.fitness(sizes, best) >= max(packing.fitness(sizes, p) for p in parents)


def test_sequences_hold_the_ids(documents):
    texts = {i: " ".join(prose(i, 300 + 50 * i)) for i in range(12)}
    packed = packing.pack(token_pieces(documents(texts.items()), TOKENIZER))
    made = {r.sequence_id: np.frombuffer(r.ids, np.uint32).tolist() for r in packing.sequences(packed).collect()}
    for r in packed.collect():
        assert made[r.sequence_id][r.offset : r.offset + r.length] == ids_of(texts[r.doc_id])[r.start : r.start + r.length]


def test_words_with_marks_share_the_ids_of_the_word():
    words = "Made made, MADE$$$ made.&& <|endoftext|>. a1. it's. été# 12%".split()  # made up for the test
    ids = WordIds(LIBRARY.to_str())
    assert [np.frombuffer(ids[w.encode()], np.uint32).tolist() for w in words] == [ids_of(w)[:-1] for w in words]
    assert b"made" in ids and not {b"made,", b"MADE$$$", b"made.&&"} & ids.keys()
