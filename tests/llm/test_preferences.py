"""Preference pairs. All conversations are made up for the tests."""

from __future__ import annotations

from tierlake.llm.preferences import format_pairs

SCHEMA = "pair_id long, side string, turn int, role string, text string"


def test_common_turns_are_the_prompt(spark):
    both = [(0, "system", "Be kind."), (1, "user", "Hi"), (2, "assistant", "Hello")]
    chosen = [*both, (3, "user", "Name a fruit"), (4, "assistant", "Fig"), (5, "user", "Ta"), (6, "assistant", "Sure")]
    rejected = [*both, (3, "user", "Name a fruit"), (4, "assistant", "Née")]
    rows = [(1, "chosen", *t) for t in chosen] + [(1, "rejected", *t) for t in rejected] + [(1, "chosen", *chosen[0])]
    r = format_pairs(spark.createDataFrame(rows, SCHEMA).repartition(5)).head()
    assert r.n_common == 4
    assert r.prompt == "<|system|>\nBe kind.<|end|>\n<|user|>\nHi<|end|>\n<|assistant|>\nHello<|end|>\n<|user|>\nName a fruit<|end|>\n"
    assert r.chosen == "<|assistant|>\nFig<|end|>\n<|user|>\nTa<|end|>\n<|assistant|>\nSure<|end|>\n"
    assert r.rejected == "<|assistant|>\nNée<|end|>\n"
    assert [r.chosen[s.start : s.end] for s in r.chosen_learned] == ["Fig<|end|>\n", "Sure<|end|>\n"]
    assert [r.rejected[s.start : s.end] for s in r.rejected_learned] == ["Née<|end|>\n"]


def test_odd_pairs(spark):
    rows = [
        (1, "chosen", 0, "user", "a"), (1, "rejected", 0, "user", "a"),
        (2, "chosen", 0, "user", "a"),
        (3, "chosen", None, None, None), (3, "rejected", 0, "assistant", "x" * 100_000),
        (None, "chosen", 0, "user", "a"), (4, "other", 0, "user", "a"),
    ]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS place", "2 AS turns")
    got = {r.pair_id: r for r in format_pairs(turns).collect()}
    assert set(got) == {1, 2, 3}
    assert (got[1].prompt, got[1].chosen, got[1].rejected, got[1].chosen_learned) == ("<|user|>\na<|end|>\n", "", "", [])
    assert (got[2].prompt, got[2].chosen, got[2].rejected) == ("", "<|user|>\na<|end|>\n", "")
    assert got[3].chosen == "<||>\n<|end|>\n" and len(got[3].rejected) > 100_000
    assert format_pairs(turns.limit(0)).count() == 0
