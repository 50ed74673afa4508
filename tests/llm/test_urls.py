"""URL parsing and rules against plain Python; held-out accuracy of the trees."""

from __future__ import annotations

import random

from tierlake.llm import urls

RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")]


PARSED = [
    ("http://A.com/x?y=/z", "a.com", "/x", "com/", "allow"),
    ("http://a.com", "a.com", "", None, None),
    ("http://m.Example.com/en/1#a", "m.example.com", "/en/1", "example.com/en/", "block"),
    ("https://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("ftp://x.net/es/a://b", "x.net", "/es/a://b", "net/es/", "block"),
    ("x.net/es/", "", "", None, None),
    ("://É.NET/EN\n?", "É.net", "/EN\n", None, None),
    (None, "", "", None, None),
    ("a://?b", "", "", None, None),
]


def test_rules(spark):
    pages = spark.createDataFrame([(i, row[0]) for i, row in enumerate(PARSED)], "page_id long, url string")
    got = {r.page_id: r for r in urls.judge(pages, RULES).collect()}
    for i, (url, host, path, rule, verdict) in enumerate(PARSED):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), url
        assert got[i].verdict == verdict if rule else got[i].verdict in ("allow", "block")


def test_held_out_accuracy(spark):
    # Made-up URLs: blocked hosts get long paths with digits and parameters.
    rng = random.Random(2)
    word = lambda n: "".join(rng.choice("abcdefghij") for _ in range(n))
    digits = lambda: str(rng.randrange(10**9, 10**10))
    bad = lambda host: f"http://{word(6)}-{word(5)}.{host}/{digits()}/{word(4)}?a={digits()}&b=1"
    good = lambda host: f"http://{word(6)}.{host}/{word(5)}"
    rows = [(i, bad("bad.org") if i % 2 else good("good.org")) for i in range(600)]
    rows += [(i, bad("new.org") if i % 2 else good("new.org")) for i in range(600, 800)]
    got = urls.judge(spark.createDataFrame(rows, "page_id long, url string"), [("bad.org/", "block"), ("good.org/", "allow")])
    held_out = got.where("rule IS NULL").collect()
    assert len(held_out) == 200
    assert sum((r.verdict == "block") == (r.page_id % 2 == 1) for r in held_out) >= 190


def test_held_out_suffixes(spark):
    # Made-up URLs: every labelled one under .net is blocked, as are those with parameters elsewhere.
    rng = random.Random(4)
    word = lambda n: "".join(rng.choice("abcdefghij") for _ in range(n))
    plain = lambda host: f"http://{word(6)}.{host}/{word(rng.randrange(4, 12))}"
    spam = lambda host: f"http://{word(6)}.{host}/{word(rng.randrange(4, 12))}?a={rng.randrange(99)}&b={word(3)}"
    labelled = [spam("bad.com") for _ in range(300)] + [plain("good.com") for _ in range(300)] + [spam("bad.net") for _ in range(300)]
    others = [make(host) for host in ("new.net", "new.org") for make in (plain, spam) for _ in range(150)]
    pages = spark.createDataFrame(list(enumerate(labelled + others)), "page_id long, url string")
    got = urls.judge(pages, [("bad.com/", "block"), ("good.com/", "allow"), ("bad.net/", "block")]).where("rule IS NULL").collect()
    assert len(got) == 600
    assert sum((r.verdict == "block") == ("?" in r.url) for r in got) >= 590


def test_a_frequent_page_leaves_room_for_others(spark, monkeypatch):
    # Made-up URLs: one page of each verdict has most rows, as copies and with many queries.
    monkeypatch.setattr(urls, "LABELLED", 300)
    sampled = []
    fit = urls.GBTClassifier.fit
    monkeypatch.setattr(urls.GBTClassifier, "fit", lambda self, rows: sampled.extend(rows.select("_depth").collect()) or fit(self, rows))
    often = [f"http://{host}.org/a/b/c/d/e?q={i % 200}" for i in range(2000) for host in ("bad", "good")]
    others = [f"http://{host}.org/{i}" for i in range(400) for host in ("bad", "good")]
    pages = spark.createDataFrame([*enumerate([*often, *others, "http://new.org/"])], "page_id long, url string")
    assert urls.judge(pages, [("bad.org/", "block"), ("good.org/", "allow")]).count() == len(often) + len(others) + 1
    assert len(sampled) == 300
    assert 150 < sum(r[0] == 1 for r in sampled) < 250


def test_no_labelled_urls(spark):
    pages = spark.createDataFrame([(1, "http://x.org/"), (1, None)], "page_id long, url string").selectExpr("*", "5 AS host", "6 AS n")
    got = urls.judge(pages, RULES)
    assert got.columns == ["page_id", "url", "n", "host", "path", "rule", "verdict", "block_score"]
    assert [r.verdict for r in got.collect()] == ["allow", "allow"]
    assert urls.judge(pages.limit(0), RULES).count() == 0
