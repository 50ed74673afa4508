"""Repairs against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import heapq
import random
import re

from tierlake.llm import conversations as C


def brute(turns):
    """Cost and first letters of the cheapest repair, by trying edits in order of cost and letters."""
    waiting = [(0, "", 0, "")]
    while waiting:
        cost, letters, done, roles = heapq.heappop(waiting)
        if done == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters
        if not re.fullmatch("(s?(ua)*u?)?", roles):
            continue
        steps = [("I", 2, 0, "u"), ("I", 2, 0, "a")]
        if done < len(turns):
            role, fault = turns[done]
            steps.append(("D", 3, 1, ""))
            if fault in ("", "truncated"):
                more = fault == "truncated"
                steps += [("K", more, 1, role or "?"), ("R", 2 + more, 1, "u"), ("R", 2 + more, 1, "a")]
        for letter, price, step, role in steps:
            heapq.heappush(waiting, (cost + price, letters + letter, done + step, roles + role))


def test_cheapest_edits_match_a_search_over_all():
    rng = random.Random(5)
    for _ in range(400):
        turns = tuple((rng.choice("suuuaaa "), rng.choice(["", "", "", "truncated", "blank", "duplicate"])) for _ in range(rng.randrange(7)))
        assert C.cheapest_edits(turns) == brute(turns), turns


def test_long_conversation():
    turns = tuple(("uuas"[i % 4], "") for i in range(40_000))
    cost, letters = C.cheapest_edits(turns)
    assert cost > 0 and sum(map(letters.count, "DKR")) == len(turns)


def test_faults_and_repaired_turns(spark):
    made = {
        1: [(0, "user", "Hi."), (1, "assistant", "Yes!")],
        2: [(0, "system", "Be kind."), (3, "user", "Why"), (3, "user", "Why"), (None, "user", " \t")],
        3: [(1, None, None), (2, "tool", "Done. "), (2, "assistant", "Yes. ")],
    }
    rows = [(i, n, role, text, "x") for i, turns in made.items() for n, role, text in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost string").repartition(3)
    empty = spark.createDataFrame([(4, None), (5, [])], "conv_id long, turns array<struct<turn:long,role:string,text:string>>")
    table = C.gather(turns).unionByName(empty).selectExpr("*", "'x' AS audit", "7 AS other")
    got = {r.conv_id: r for r in C.repair(table).collect()}
    values = lambda i: tuple(got[i][c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))
    assert values(1) == (0, 0, 0, 0, 0, 0, "KK")
    assert values(2) == (2, 1, 1, 1, 2, 3 + 0 + 1 + 3 + 2, "DKKDI")
    assert [tuple(t) for t in got[2].repaired] == [("system", "Be kind."), ("user", "Why"), ("assistant", "")]
    assert values(3) == (0, 1, 0, 0, 2, 3 + 2 + 2, "DRR")
    assert [tuple(t) for t in got[3].repaired] == [("user", "Yes. "), ("assistant", "Done. ")]
    assert values(4) == values(5) == (0, 0, 0, 0, 0, 0, "") and got[4].repaired == [] and got[1].other == 7
    assert C.repair(table.limit(0)).count() == 0
