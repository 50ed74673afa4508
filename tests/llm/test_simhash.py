"""SimHash fingerprints and components against brute-force versions."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from tests.llm.conftest import prose
from tierlake.llm import components, simhash


def brute_print(text, k=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    votes = [xxhash.xxh64_intdigest(" ".join(words[i : i + k]).encode(), 42) for i in range(max(1, len(words) - k + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in votes) > len(votes))


def brute_components(prints):
    names = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 2 and names[j] < names[i]:
                    names[i], changed = names[j], True
    return names


def test_linked_fingerprints_share_an_anchor():
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(300)]
    near = [v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for v in values]
    signed = lambda x: np.array(x, np.uint64).view(np.int64)
    index, anchor, own = simhash.anchors(signed(values), 2)
    assert sorted(index[own]) == list(range(300))
    home = dict(zip(index[own], anchor[own]))
    reached = set(zip(*simhash.anchors(signed(near), 2)[:2]))
    assert all((i, home[i]) in reached for i in range(300))


def test_components_match_brute_force(documents):
    base = prose(2, 120)
    rows = []
    for i in range(60):
        words = list(base)
        words[i % 100] = "changed" if i % 3 else words[i % 100]
        rows.append((i + 7, " ".join(words)))
    rows += [(100 + i, " ".join(prose(i, 5 + i))) for i in range(40)]
    rows += [(200, None), (201, ""), (202, "Ein"), (203, "EIN"), (204, "a b"), (205, "É a b c D"), (3, "w " * 50000)]
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(rows)).collect()}
    prints = {i: brute_print(t) for i, t in rows}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == brute_components(prints)


def test_long_chains_and_odd_rows(spark, documents):
    chain = [(i * 7919 % 1009, (i + 1) * 7919 % 1009) for i in range(200)]
    found = simhash.connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert len(found) == 201 and {r.root for r in found} == {min(min(c) for c in chain)}
    text = " ".join(prose(3, 30))
    docs = documents([(5, text), (5, text), (None, text), (None, "other words here")]).selectExpr("*", "1 AS fingerprint", "2 AS root")
    got = simhash.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 5), (5, 5), (5, 5)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_fingerprints_are_spread_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TASK_FINGERPRINTS", 100)
    tasks = []
    deal = type(spark.range(0)).repartition
    monkeypatch.setattr(type(spark.range(0)), "repartition", lambda self, n, *columns: tasks.append(n) or deal(self, n, *columns))
    values = [(i << 40,) for i in range(1000)]
    assert simhash.links(spark.createDataFrame(values, "fingerprint long")).count() > 1000
    assert tasks == [11]


def test_fingerprints_are_not_joined_on_the_driver(spark):
    found = simhash.links(spark.range(50).withColumnRenamed("id", "fingerprint"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == sum((a ^ b).bit_count() <= 2 for a in range(50) for b in range(a))


def test_groups_are_not_named_on_the_driver(documents):
    found = simhash.near_duplicates(documents([(i, " ".join(prose(i % 20, 30))) for i in range(40)]))
    assert {(r.doc_id, r.component_id) for r in found.collect()} == {(i, i % 20) for i in range(40)}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_many_links_are_not_joined_on_the_driver(spark, monkeypatch):
    monkeypatch.setattr(components, "FEW_LINKS", 10, raising=False)
    plans, cut = [], components.cut_lineage

    def kept(df):
        stored = cut(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored

    monkeypatch.setattr(components, "cut_lineage", kept)
    edges = spark.range(100).selectExpr("id AS a", "id - id % 5 AS b")
    assert {tuple(r) for r in components.connected_components(edges).collect()} == {(i, i - i % 5) for i in range(100)}
    assert len(plans) > 1 and not any("Broadcast" in plan for plan in plans)
