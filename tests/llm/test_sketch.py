"""How marked windows are dealt out and gathered."""

from __future__ import annotations

import numpy as np

from tests.llm.conftest import prose
from tierlake.llm import sketch
from tierlake.llm.repeated_windows import remove_repeated_windows


def test_copies_of_one_text_land_in_many_groups(spark, documents, monkeypatch):
    dealt = []
    frame = type(spark.range(0))
    run = frame.mapInArrow

    def watched(self, func, schema, *args, **options):
        if "first binary" in str(schema):
            dealt.append(run(self, func, schema, *args, **options))
            return dealt[-1]
        return run(self, func, schema, *args, **options)

    monkeypatch.setattr(frame, "mapInArrow", watched)
    monkeypatch.setattr("tierlake.llm.repeated_windows.WINDOWS_PER_GROUP", 200)
    text = " ".join(prose(1, 60))
    got = remove_repeated_windows(documents([(i, text) for i in range(300)]))
    assert {r.doc_id: r.n_removed for r in got.collect()} == {i: 60 if i else 0 for i in range(300)}
    settled = [r.part for r in dealt[0].where("first IS NULL").select("part").distinct().collect()]
    assert len(settled) > 50


def test_rows_with_one_id_and_text_send_their_places_once():
    ids, texts = np.array([7, 7, 7, 8]), np.array([1, 1, 2, 1])
    row = np.array([0, 0, 1, 1, 2, 3])
    assert sketch._one_of_equals(row, ids, texts).tolist() == [True, True, False, False, True, True]
    assert not len(sketch._one_of_equals(row[:0], ids, texts))
