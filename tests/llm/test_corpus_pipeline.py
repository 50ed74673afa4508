"""Stages from documents to sequences."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from tests.llm.conftest import prose
from tests.llm.test_packing import ids_of
from tierlake.llm import packing


def test_one_row_of_each_group_stays_whatever_the_ids(spark, documents):
    a, b, c, d = (" ".join(prose(seed, 60)) for seed in range(4))
    rows = [(1, a), (1, a), (2, a), (2, b), (3, b), (None, c), (None, c), (None, a), (4, d), (None, d)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents(rows), "")
    assert kept.columns == documents(rows).columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(1, a), (2, b), (0, c), (4, d)])


def test_packed_sequences_hold_every_token(spark, documents):
    texts = {i: " ".join(prose(i, 300 + 400 * i)) for i in range(9)}
    packed = corpus_pipeline.pack_sequences(spark, documents(texts.items()), "").checkpoint()
    made = {r.sequence_id: np.frombuffer(r.ids, np.uint32) for r in packing.sequences(packed).collect()}
    found = {i: [] for i in texts}
    for r in packed.orderBy("doc_id", "piece").collect():
        found[r.doc_id] += made[r.sequence_id][r.offset : r.offset + r.length].tolist()
    assert found == {i: ids_of(text) for i, text in texts.items()}


def test_junk_documents_go(spark, documents, tmp_path):
    # Made up: junk repeats a few words.
    rows = [(i, " ".join(prose(i, 120)) if i % 4 else "buy it now " * 60) for i in range(40)]
    spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 40, 2)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.keep_good(spark, documents(rows), str(tmp_path))
    assert {i for i, _ in rows if i % 4} >= {r.doc_id for r in kept.collect()} and kept.count() >= 25


def test_repeated_passages_go_and_other_texts_stay_as_they_are(spark, documents):
    passage, one, two = (prose(seed, 30) for seed in range(3))
    rows = [(1, "\n".join([*one, *passage])), (2, " ".join([*two, *passage])), (3, "as  it\nis"), (4, None)]
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.cut_repeated_passages(spark, documents(rows), "").collect()}
    assert got == {1: (rows[0][1], len(rows[0][1])), 2: (" ".join(two), len(" ".join(two))), 3: ("as  it\nis", 9), 4: (None, None)}


def test_other_columns_come_through(spark, documents, tmp_path):
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = documents([(i, " ".join(prose(i, 90))) for i in range(5)])
    docs = docs.selectExpr("*", "'own' AS kept", "concat('w', doc_id) AS n_words", "-doc_id AS _row", "1.5D AS fingerprint", "'x' AS `a.b`", "array(7) AS others")
    expected = sorted(map(repr, docs.collect()))
    for stage in (corpus_pipeline.keep_good, corpus_pipeline.keep_one_of_each_group, corpus_pipeline.cut_repeated_passages):
        found = stage(spark, docs, str(tmp_path))
        assert found.dtypes == docs.dtypes and sorted(map(repr, found.collect())) == expected


def test_empty_tables(spark, documents, tmp_path):
    documents([]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
