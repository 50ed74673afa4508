"""URL filtering: host and path rules first, boosted trees for what no rule covers.

URLs that a rule decides are the labelled ones. The trees learn from lexical
features: lengths, path depth, share of digits, entropy, parameters, and the length
and commonness of a host's suffix. How often a suffix is blocked is no feature: rules
often cover a suffix with one verdict only, which says nothing of its other URLs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlake.llm.frames import without
from tierlake.session import cut_lineage

LABELLED = 20_000
TREES, DEPTH, SEED = 10, 4, 11
# Suffixes with at least this share of all URLs are told apart by how common they are; there are few.
COMMON = 0.001
SHAPE = ["length", "host_length", "labels", "depth", "digits", "entropy", "parameters", "hyphens"]
SUFFIX = ["suffix_length", "suffix_rarity"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path; both empty without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    lower = lambda text: F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lower(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, or NULLs.

    A rule is ``(host/path, verdict)``. It fits its host and all subdomains if the
    path starts with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for text, value in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, value).otherwise(verdict)
    return rule, verdict


def _features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    url = F.coalesce(url, F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    count = lambda text, pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    share = lambda c: (size - F.length(F.replace(url, c, F.lit("")))) / size
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda total, c: F.when(share(c) > 0, total - share(c) * F.log2(share(c))).otherwise(total))
    made = [F.length(url), F.length(host), count(host, r"\."), count(path, "/"), count(url, "[0-9]") / size, entropy, count(url, "[=]"), count(host, "-")]
    return {name: column.cast("double") for name, column in zip(SHAPE, made, strict=True)}


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]], url_column: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``block_score``.

    Where no rule fits, ``rule`` is NULL and the trees decide; they are trained on at
    most ``LABELLED`` different URLs that rules decide, however often each occurs. If
    those all have one verdict, it holds for the others too; without any, the others are allowed. A NULL URL has an
    empty host and path.
    """
    added = "host string, path string, rule string, verdict string, block_score double"
    host, path = host_and_path(F.col(f"`{url_column}`"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    rows = without(pages, added).withColumns({"host": host, "path": path}).withColumns({"rule": rule, "verdict": verdict})
    names = rows.columns
    suffix = F.regexp_extract("host", r"[^.]*$", 0)
    rows = rows.withColumns({f"_{k}": v for k, v in _features(F.col(f"`{url_column}`"), F.col("host"), F.col("path")).items()} | {"_suffix": suffix, "_blocked": (F.col("verdict") == "block").cast("double")})

    suffixes = cut_lineage(rows.groupBy("_suffix").agg(F.count("*").alias("n"), F.count("_blocked").alias("known"), F.sum("_blocked").alias("blocked")))
    total = suffixes.agg(F.sum("n"), F.sum("known"), F.coalesce(F.sum("blocked"), F.lit(0.0))).head()
    if not total[1] or total[2] in (0, total[1]):
        same = "block" if total[2] else "allow"
        return rows.select(*names[:-1], F.coalesce("verdict", F.lit(same)).alias("verdict"), F.lit(None).cast("double").alias("block_score"))
    # The power of ten of a suffix's share: suffixes about as common look the same to the trees.
    common = suffixes.where(F.col("n") >= COMMON * total[0]).select("_suffix", F.floor(-F.log10(F.col("n") / total[0])).cast("double")).collect()
    rarity = F.create_map(*(F.lit(x) for pair in common for x in pair))[F.col("_suffix")]
    rows = rows.withColumns({"_suffix_length": F.length("_suffix").cast("double"), "_suffix_rarity": F.coalesce(rarity, F.lit(-math.log10(COMMON)))})

    inputs = [f"_{c}" for c in SHAPE + SUFFIX]
    assemble = VectorAssembler(inputCols=inputs, outputCol="_features").transform
    known = rows.where("_blocked IS NOT NULL").select(F.col(f"`{url_column}`").alias("_url"), *inputs, "_blocked").dropDuplicates(["_url"])
    known = cut_lineage(known.orderBy(F.xxhash64("_url"), "_url").select(*inputs, "_blocked").limit(LABELLED))
    # Both verdicts weigh the same, however the rules are spread.
    blocked = F.avg("_blocked").over(Window.partitionBy())
    known = known.withColumn("_weight", F.when(F.col("_blocked") == 1, 0.5 / blocked).otherwise(0.5 / (1 - blocked)))
    trees = GBTClassifier(featuresCol="_features", labelCol="_blocked", weightCol="_weight", predictionCol="_block", maxIter=TREES, maxDepth=DEPTH, seed=SEED)
    trees = trees.setProbabilityCol("_odds").setRawPredictionCol("_raw")
    found = trees.fit(assemble(known)).transform(assemble(rows))
    score = vector_to_array("_odds")[1]
    return found.select(*names[:-1], F.coalesce("verdict", F.when(score > 0.5, "block").otherwise("allow")).alias("verdict"), score.alias("block_score"))
