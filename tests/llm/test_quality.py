"""Rule statistics against plain loops; forests against held-out labels."""

from __future__ import annotations

import re

from tests.llm.conftest import prose
from tierlake.llm import quality


def brute(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = (text or "").split("\n")
    dup = sum(1 for i, x in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", x) and x in lines[:i])
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), dup, len(covered)


def test_statistics_match_plain_loops():
    texts = ["", "a", "a b c a b c", "x x x x x", "né à\nné à\n \n \nb |#|\r\nb |#|\r\n", "a b c d a b c a b c x y a b", "\n".join(prose(1, 60, 3))]
    for text in texts:
        assert quality.statistics(text.encode())[:5] == brute(text)


def test_held_out_junk_is_rejected_and_good_texts_stay(spark, documents):
    # Texts and labels are made up: junk has symbols after every third word.
    junk = lambda words: " ".join(w + "###" * (i % 3 == 0) for i, w in enumerate(words))
    rows = [(i, " ".join(prose(i, 200)) if i % 5 else junk(prose(i, 200))) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(0, 200)], "doc_id long, quality int")
    got = {r.doc_id: r.kept for r in quality.judge(documents(rows), labels).collect()}
    held_out = range(200, 400)
    assert sum(got[i] for i in held_out if i % 5 == 0) == 0
    assert sum(got[i] for i in held_out if i % 5) >= 155


def test_odd_rows(spark, documents):
    docs = documents([(1, None), (1, ""), (None, " ".join(prose(2, 80))), (4, "same old words " * 90)]).selectExpr("*", "3 AS kept", "4 AS quality")
    no_labels = spark.createDataFrame([(4, None), (None, 1.0)], "doc_id long, quality double")
    got = quality.judge(docs, no_labels)
    assert sorted((r.doc_id or 0, r.quality, r.base_failed, r.kept) for r in got.collect()) == [(0, 4, False, True), (1, 4, True, False), (1, 4, True, False), (4, 4, True, False)]
    assert quality.judge(docs.limit(0), no_labels).count() == 0
