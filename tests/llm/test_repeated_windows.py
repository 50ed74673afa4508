"""Repeated word windows against a brute-force version."""

from __future__ import annotations

import re
from collections import defaultdict

from tests.llm.conftest import prose
from tierlake.llm.repeated_windows import remove_repeated_windows


def brute(rows, n=13):
    first = defaultdict(lambda: float("inf"))
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    for i, w in split:
        for k in range(len(w) - n + 1):
            first[tuple(w[k : k + n])] = min(first[tuple(w[k : k + n])], i)
    out = []
    for i, w in split:
        gone = {j for k in range(len(w) - n + 1) if first[tuple(w[k : k + n])] < i for j in range(k, k + n)}
        out.append((i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return sorted(out)


def test_matches_brute_force(documents):
    shared = prose(1, 40)
    rows = [(i, " ".join(prose(10 + i, 30) + shared[i % 9 : 40 - i % 5] + prose(90 + i, 20))) for i in range(40)]
    rows += [(50 + i, "\t".join(shared)) for i in range(30)]
    rows += [(90, None), (91, ""), (92, " ".join(shared[:12])), (93, "eins zwei " * 30), (94, "eins zwei\n" * 14)]
    rows += [(95, "x " * 40000), (96, "x " * 13)]
    got = remove_repeated_windows(documents(rows)).select("doc_id", "n_words", "n_removed", "kept_text").collect()
    assert sorted(map(tuple, got)) == brute(rows)


def test_odd_rows(spark, documents):
    text = " ".join(prose(3, 30))
    docs = documents([(1, text), (1, text), (1, text + " more"), (None, text), (None, None)]).selectExpr("*", "1 AS n_removed", "'x' AS places")
    got = remove_repeated_windows(docs)
    assert got.columns == [*(c for c in docs.columns if c != "n_removed"), "n_words", "n_removed", "kept_text"]
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got.collect()) == [(0, 0, 0), (0, 30, 30), (1, 30, 0), (1, 30, 0), (1, 31, 0)]
    assert remove_repeated_windows(docs.limit(0)).count() == 0
