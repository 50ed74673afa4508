"""Preference pairs for training: one prompt, two completions, and what to learn of each.

The turns that the chosen and the rejected conversation begin with in common are
rendered once, as the prompt. What follows in either is its completion. Only
answers count in training, so a completion comes with the spans of its assistant
turns; the rest of it is masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED = "assistant"
SIDES = ("chosen", "rejected")


def render(role: Column, text: Column) -> tuple[Column, Column]:
    """What stands before a turn's text, and the text with its end mark."""
    return F.concat(F.lit("<|"), role, F.lit("|>\n")), F.concat(text, F.lit("<|end|>\n"))


def format_pairs(turns: DataFrame) -> DataFrame:
    """``(pair_id, n_common, prompt, chosen, rejected, chosen_learned, rejected_learned)``.

    ``turns`` has ``pair_id``, ``side`` (chosen or rejected), ``turn``, ``role`` and
    ``text``. The ``*_learned`` columns list the spans of a completion to learn, as
    characters ``start`` to ``end``. A NULL role or text is empty. Turns without a
    number come first; repeated rows count once; turns with the same number are
    ordered by role and text. Rows without a pair or a known side are left out. If
    both sides are equal, or one is missing, the completions are as short as that
    makes them.
    """
    text = lambda name: F.coalesce(name, F.lit("")).alias(name)
    known = turns.where(F.col("side").isin(*SIDES) & F.col("pair_id").isNotNull())
    # One shuffle: a pair's turns make up its example anyway.
    rows = known.groupBy("pair_id").agg(F.sort_array(F.collect_set(F.struct("turn", text("role"), text("text"), "side"))).alias("_turns"))

    def turns_of(side: str) -> Column:
        def turn(t: Column) -> Column:
            head, body = render(t["role"], t["text"])
            return F.struct(t["role"].alias("role"), head.alias("head"), body.alias("body"))

        return F.transform(F.filter("_turns", lambda t: t["side"] == side), turn)

    rows = rows.select("pair_id", *(turns_of(side).alias(f"_{side}") for side in SIDES))
    differ = F.array_position(F.zip_with("_chosen", "_rejected", lambda a, b: a.eqNullSafe(b)), False)
    rows = rows.withColumn("n_common", F.when(differ > 0, differ - 1).otherwise(F.size("_chosen")).cast("int"))
    whole = lambda t: F.concat(t["head"], t["body"])
    prompt = F.array_join(F.transform(F.slice("_chosen", F.lit(1), F.col("n_common")), whole), "")
    completion = lambda side: F.filter(f"_{side}", lambda t, i: i >= F.col("n_common"))

    def learned(side: str) -> Column:
        """Adds up the lengths of the turns, and notes the span of each that is learned."""
        none = F.array().cast("array<struct<start:int,end:int>>")
        span = lambda at, t: F.struct((at + F.length(t["head"])).alias("start"), (at + F.length(whole(t))).alias("end"))
        step = lambda s, t: F.struct((s["at"] + F.length(whole(t))).alias("at"), F.when(t["role"] == LEARNED, F.concat(s["spans"], F.array(span(s["at"], t)))).otherwise(s["spans"]).alias("spans"))
        return F.aggregate(f"_{side}", F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])

    rows = rows.withColumns({"prompt": prompt} | {f"_{side}": completion(side) for side in SIDES})
    texts = [F.array_join(F.transform(f"_{side}", whole), "").alias(side) for side in SIDES]
    return rows.select("pair_id", "n_common", "prompt", *texts, *(learned(side).alias(f"{side}_learned") for side in SIDES))
