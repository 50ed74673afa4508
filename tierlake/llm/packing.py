"""Best-fit packing of pieces into sequences by a grouping genetic algorithm.

Pieces are dealt at random into shards. Several islands each evolve packings of
one shard: crossover puts well-filled sequences of one parent whole into the
other, drops the sequences there that held the same pieces, and best-fits the
displaced pieces. Between epochs the best packing of each island migrates to the
other islands of its shard. A shard stops once its packing is proven minimal.

A shard has a bounded number of pieces, so tasks don't grow with the input. Each
shard may leave one sequence half empty, about one in ten thousand.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierlake.llm.frames import without
from tierlake.session import cut_lineage

SHARD_PIECES = 20_000
ISLANDS, EPOCHS, GENERATIONS, POPULATION = 2, 2, 4, 3
INJECTED = 0.1


def best_fit(sizes: np.ndarray, items: np.ndarray, free: np.ndarray, room: int) -> tuple[np.ndarray, int]:
    """Put each item into the fullest bin that has room for it, else into a new one.

    ``free`` holds the room left in the bins there are. Returns each item's bin
    and the number of bins.
    """
    open_bins = sorted((int(f), b) for b, f in enumerate(free) if f > 0)
    placed, bins = np.empty(len(items), np.int64), len(free)
    for k, size in enumerate(sizes[items].tolist()):
        at = bisect_left(open_bins, (size, -1))
        if at < len(open_bins):
            left, target = open_bins.pop(at)
        else:
            left, target, bins = room, bins, bins + 1
        placed[k] = target
        if left > size:
            insort(open_bins, (left - size, target))
    return placed, bins


def first_packing(sizes: np.ndarray, order: np.ndarray, room: int) -> np.ndarray:
    """The bin of each item when all are best-fitted in this order."""
    packing = np.empty(len(sizes), np.int64)
    packing[order], _ = best_fit(sizes, order, np.zeros(0), room)
    return packing


def cross(sizes: np.ndarray, mother: np.ndarray, father: np.ndarray, room: int, rng: np.random.Generator) -> np.ndarray:
    """The mother's packing with some well-filled bins of the father in it."""
    fill = np.bincount(father, sizes)
    order = np.argsort(-(fill + rng.uniform(0, room * 0.02, len(fill))))
    chosen = np.zeros(len(fill), bool)
    chosen[order[: max(1, int(INJECTED * len(fill)))]] = True
    injected = chosen[father]
    broken = np.zeros(int(mother.max()) + 1, bool)
    broken[mother[injected]] = True
    displaced = np.flatnonzero(broken[mother] & ~injected)
    child = np.where(injected, father + len(broken), mother)
    stay = np.ones(len(sizes), bool)
    stay[displaced] = False
    _, child[stay] = np.unique(child[stay], return_inverse=True)
    free = room - np.bincount(child[stay], sizes[stay])
    displaced = displaced[np.argsort(-sizes[displaced], kind="stable")]
    child[displaced], _ = best_fit(sizes, displaced, free, room)
    return child


def fitness(sizes: np.ndarray, packing: np.ndarray) -> tuple[int, float]:
    """Fewer bins are better; among equals, uneven ones, which have a bin to give up."""
    fill = np.bincount(packing, sizes)
    return -len(fill), float((fill**2).sum())


def evolve(sizes: np.ndarray, elites: list[np.ndarray], room: int, seed: int) -> np.ndarray:
    """The best packing that one island finds in an epoch."""
    rng = np.random.default_rng(seed)
    least = -(-int(sizes.sum()) // room)
    score = lambda packing: fitness(sizes, packing)
    population = list(elites)
    while len(population) < POPULATION and not any(-score(x)[0] == least for x in population):
        noise = rng.uniform(1, 1 + 0.05 * len(population), len(sizes))
        population.append(first_packing(sizes, np.argsort(-sizes * noise, kind="stable"), room))
    for _ in range(GENERATIONS):
        population.sort(key=score, reverse=True)
        if -score(population[0])[0] == least:
            break
        parents = rng.choice(len(population), 2, replace=False)
        population[-1] = max(population[-1], cross(sizes, population[parents[0]], population[parents[1]], room, rng), key=score)
    return max(population, key=score)


def pack(pieces: DataFrame, room: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences of ``room`` as found.

    ``pieces`` needs a ``length`` from 1 to ``room``. Within a sequence, pieces lie
    without gaps from offset 0. Other columns stay as they are.
    """
    added = "sequence_id long, offset long"
    pieces = without(pieces, added)
    numbered = cut_lineage(pieces.withColumn("_order", F.monotonically_increasing_id()))
    shards = 1 + numbered.count() // SHARD_PIECES
    dealt = numbered.withColumn("_shard", F.pmod(F.xxhash64("_order"), F.lit(shards)).cast("long"))
    loose = dealt.where(F.col("length") < room)

    def island(key: tuple, rows: pd.DataFrame, elites: pd.DataFrame) -> pd.DataFrame:
        sizes = rows.sort_values("_order")["length"].to_numpy()
        if not len(sizes):
            return pd.DataFrame({"_shard": [], "bins": [], "packing": []})
        before = [np.frombuffer(x, np.int32).astype(np.int64) for x in elites.sort_values("packing")["packing"]]
        best = evolve(sizes, before, room, int(key[0]) * ISLANDS + int(key[1]) + 1000 * len(before))
        return pd.DataFrame({"_shard": [key[0]], "bins": [best.max() + 1], "packing": [best.astype(np.int32).tobytes()]})

    everywhere = F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("_island")
    copies = loose.select("_shard", "_order", "length", everywhere).groupBy("_shard", "_island")
    found = dealt.sparkSession.createDataFrame([], "_shard long, bins long, packing binary")
    for _ in range(EPOCHS):
        migrants = found.select("_shard", "packing", everywhere).groupBy("_shard", "_island")
        found = cut_lineage(copies.cogroup(migrants).applyInPandas(island, found.schema))
    best = found.groupBy("_shard").agg(F.min_by("packing", "bins").alias("packing"))

    def place(key: tuple, rows: pd.DataFrame, packing: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_order")
        rows["sequence_id"] = np.frombuffer(packing["packing"].iloc[0], np.int32).astype(np.int64) * shards + key[0]
        rows["offset"] = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
        return rows[["_order", "sequence_id", "offset"]]

    placed = loose.select("_shard", "_order", "length").groupBy("_shard").cogroup(best.groupBy("_shard")).applyInPandas(place, "_order long, " + added)
    schema = StructType(pieces.schema.fields)
    full = dealt.where(F.col("length") == room).select(*schema.names, (-1 - F.col("_order")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return loose.join(placed, "_order").select(*schema.names, "sequence_id", "offset").unionByName(full)


def sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids)``: the token ids of each sequence, joined in order of their offsets."""
    parts = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return parts.select("sequence_id", F.aggregate("parts.ids", F.lit(b"").cast("binary"), lambda a, b: F.concat(a, b)).alias("ids"))
