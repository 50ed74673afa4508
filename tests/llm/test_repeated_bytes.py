"""Repeated byte strings against a brute-force version."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import pyarrow as pa

from tests.llm.conftest import prose
from tierlake.llm import repeated_bytes
from tierlake.llm.repeated_bytes import remove_repeated_bytes


def brute(rows, length=400):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[k : k + length] for _, t in texts for k in range(len(t) - length + 1))
    out = []
    for i, t in texts:
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if seen[t[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        spans = len([x for x in bytes(gone).split(b"\0") if x])
        out.append((i, len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(out)


def test_matches_brute_force(documents):
    rng = random.Random(3)
    text = lambda seed, n: "".join(random.Random(seed).choices("abcdefghij é", k=n))
    shared = [text(k, 900) for k in range(6)]
    rows = []
    for i in range(90):
        passage = shared[i % 6]
        a, b = rng.randrange(300), rng.randrange(600, 900)
        rows.append((i, text(100 + i, rng.randrange(500)) + passage[a:b] + text(300 + i, rng.randrange(500))))
    rows += [(100 + i, shared[0]) for i in range(20)]
    rows += [(200, shared[1][:390]), (201, shared[2] + "x" + shared[2]), (202, "ab" * 1500), (203, "a" * 400), (204, "a" * 399), (205, None), (206, "")]
    edited = text(999, 3000)
    rows += [(300, edited), (301, edited[:1000] + "!" + edited[1001:]), (302, edited[:1000] + "?" + edited[1001:2000])]
    got = remove_repeated_bytes(documents(rows)).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    assert sorted((*r[:4], bytes(r[4])) for r in got) == brute(rows)


def test_odd_rows(documents):
    text = " ".join(prose(3, 200))
    docs = documents([(1, text), (1, text), (None, text + "x"), (None, None)]).selectExpr("*", "1 AS n_bytes", "2 AS place", "3 AS runs")
    got = remove_repeated_bytes(docs)
    assert set(got.columns) == {*docs.columns, "n_removed", "n_spans", "kept"}
    assert sorted((r.doc_id or 0, bytes(r.kept)) for r in got.collect()) == [(0, b""), (0, b"x"), (1, b""), (1, b"")]
    assert remove_repeated_bytes(docs.limit(0)).count() == 0


def test_texts_with_equal_polynomials_stay(documents):
    # Made up: a Thue-Morse text and its complement agree in every polynomial modulo 2**64 with an odd base.
    regular = ["".join("ab"[k.bit_count() + flip & 1] for k in range(2048)) for flip in (0, 1)]
    around = [" ".join(prose(seed, 200))[:512] for seed in (5, 6)]
    rows = [(i, around[0] + text + around[1]) for i, text in enumerate(regular)]
    got = remove_repeated_bytes(documents(rows), length=3072).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    assert sorted((*r[:4], bytes(r[4])) for r in got) == brute(rows, 3072) == [(i, 3072, 0, 0, text.encode()) for i, text in rows]


def test_hashing_a_batch_takes_little_memory():
    texts = [random.Random(i).randbytes(100_000).hex().encode() for i in range(12)]  # made up for the test
    tracemalloc.start()
    try:
        for _ in repeated_bytes._runs(pa.record_batch({"text": texts}), 400, 333):
            pass
        assert tracemalloc.get_traced_memory()[1] < 120e6
    finally:
        tracemalloc.stop()
