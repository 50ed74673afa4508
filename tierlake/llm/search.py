"""Exact top-k inner products over an impact-ordered index, score at a time.

Vectors are split into blocks. In a block, every dimension has its rows sorted into
posting segments by quantised value. For a query, a segment's impact is the most
that its rows can gain there. Segments are processed in ``PASSES`` levels of impact,
the highest first, which adds up lower bounds of the scores; one matrix product does
so for many queries. What a row can still gain is bounded by the impacts that are
left. Once few rows can reach the k-th best lower bound, the query needs no further
pass. Rows that can still reach it are scored exactly, few or many, so the result is
exact in any case.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

LEVELS = 32
# Every vector moves once for each block of queries, so those are large.
BLOCK_ROWS, BLOCK_QUERIES = 8192, 32_768
PASSES, TOGETHER = 2, 128
SMALL = 1 << 24  # larger components may give products beyond a long


class Index:
    """Posting segments of a block of integer vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order].astype(np.int64)
        self.largest = int(np.abs(self.vectors.astype(float)).max())
        if self.largest > SMALL:  # scored in floating point first
            return
        rows, low, high, self.first = [], [], [], []
        for values in self.vectors.T:
            self.first.append(len(low))
            level = (values - values.min()) * LEVELS // (values.max() - values.min() + 1)
            for one in np.unique(level):
                rows.append(own := level == one)
                low.append(values[own].min())
                high.append(values[own].max())
        self.low, self.high = np.array(low), np.array(high)
        self.members = np.array(rows, np.float32)

    def search(self, queries: np.ndarray, k: int, own: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per query the ids and scores of the ``k`` best rows but its own; ties go to the smaller id."""
        queries = queries.astype(np.int64)
        large = np.abs(queries.astype(float)).max(1) > SMALL
        if self.largest > SMALL or large.any():
            alone = large | (self.largest > SMALL)
            rest = iter(self.search(queries[~alone], k, own[~alone]) if not alone.all() else [])
            return [self._large(query, k, name) if one else next(rest) for query, name, one in zip(queries, own, alone, strict=True)]
        # Sums of whole numbers are exact in floating point below these limits.
        most = 2 * self.largest * int(np.abs(queries).max()) * queries.shape[1]
        members = self.members if most < 1 << 24 else self.members.astype(np.float64)
        vectors = self.vectors.astype(np.float64) if most < 1 << 53 else self.vectors
        found = []
        for start in range(0, len(queries), TOGETHER):
            part = queries[start : start + TOGETHER]
            for query, near, name in zip(part, self._possible(part, k, members), own[start : start + TOGETHER], strict=True):
                near = near[self.ids[near] != name]
                scores = ((vectors if len(near) > len(vectors) // 2 else vectors[near]) @ query.astype(vectors.dtype)).astype(np.int64)
                scores = scores[near] if len(scores) > len(near) else scores
                if len(near) > k:
                    best = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
                    near, scores = near[best], scores[best]
                best = np.lexsort((self.ids[near], -scores))[:k]
                found.append((self.ids[near][best], scores[best]))
        return found

    def _large(self, query: np.ndarray, k: int, own: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best rows for a query where products may not fit a long.

        Rounded scores and their errors tell which rows may be among them; those are scored
        exactly. A score beyond a long counts as the nearest long.
        """
        vectors, rounded = self.vectors.astype(float), query.astype(float)
        scores, errors = vectors @ rounded, np.abs(vectors) @ np.abs(rounded) * (len(query) + 2) * np.finfo(float).eps
        least, most = (np.clip(scores + sign * errors, -(2.0**63), 2.0**63) for sign in (-1, 1))
        others = np.flatnonzero(self.ids != own)
        if len(others) > k:
            others = others[most[others] >= np.partition(least[others], len(others) - k)[len(others) - k]]
        product = lambda i: sum(a * b for a, b in zip(self.vectors[i].tolist(), query.tolist(), strict=True))
        exact = np.array([min(max(product(i), -(1 << 63)), (1 << 63) - 1) for i in others], np.int64)
        best = np.lexsort((self.ids[others], ~exact))[:k]
        return self.ids[others][best], exact[best]

    def _possible(self, queries: np.ndarray, k: int, members: np.ndarray) -> list[np.ndarray]:
        """Per query the rows that may be among its ``k`` best."""
        dims = np.repeat(np.arange(queries.shape[1]), np.diff([*self.first, len(self.low)]))
        ends = np.stack([self.low * queries[:, dims], self.high * queries[:, dims]])
        floor = np.minimum.reduceat(ends.min(0), self.first, axis=1)[:, dims]
        least, most = ends.min(0) - floor, ends.max(0) - floor
        width = np.maximum.reduceat(most - least, self.first, axis=1)
        level = most * PASSES // (most.max(1, keepdims=True) + 1)
        near = [np.arange(len(self.ids))] * len(queries)
        sums = np.zeros((len(queries), len(self.ids)), members.dtype)
        active = np.arange(len(queries) if len(self.ids) > k + 1 else 0)
        for at in reversed(range(PASSES)):
            if not len(active):
                break
            now = level[active] == at
            sums[active] += np.where(now, least[active], 0).astype(members.dtype) @ members
            # In each dimension a row still gains the rest of its segment, or a whole one of those left.
            left = np.maximum.reduceat(np.where(level[active] < at, most[active], 0), self.first, axis=1)
            gain = np.maximum(left, width[active]).sum(1)
            # One more than k, as the query's own row may be among the best.
            bounds = np.partition(sums[active], len(self.ids) - k - 1, axis=1)[:, len(self.ids) - k - 1]
            for i, bound, more in zip(active, bounds, gain, strict=True):
                near[i] = np.flatnonzero(sums[i] >= bound - more)
            active = active[[len(near[i]) > max(4 * k, len(self.ids) // 50) for i in active]]
        return near


def quantise(vectors: DataFrame, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``(id, vector)`` with each component as ``floor(scale * x)``.

    Rows whose vector is NULL or empty, or has a NULL or non-finite component, are left out.
    A component beyond a long becomes the nearest one.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    found = vectors.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{vector_column}`").cast("array<double>").alias("vector"))
    found = found.where("id IS NOT NULL AND size(vector) > 0").where(F.forall("vector", finite))
    return found.select("id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"))


def _blocks(rows: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """``rows`` with the number of a block of about ``size`` rows, and how many blocks there are."""
    count = 1 + rows.count() // size
    # Vectors of different lengths have no product, so they never share a block.
    return rows.withColumns({name: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"), "length": F.size("vector")}), count


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best inner products of each query.

    Both inputs have an ``id`` and an integer ``vector``. A query meets the vectors of its
    length; rows with the query's own id are no result. Equal queries count once, while
    queries that share an id but not a vector get ``k`` results each; repeated vectors are
    results of their own. Every block of queries meets every block of vectors
    in a task of its own, and passes on ``k`` rows for each query.
    """
    placed, parts = _blocks(vectors.select("id", "vector"), BLOCK_ROWS, "part")
    asked, groups = _blocks(queries.select("id", "vector").distinct().withColumn("query", F.xxhash64("vector")), BLOCK_QUERIES, "group")
    everywhere = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    placed = placed.select("*", everywhere(groups, "group")).groupBy("part", "group", "length")
    asked = asked.select("*", everywhere(parts, "part")).groupBy("part", "group", "length")

    def search(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if len(rows) and len(wanted):
            index = Index(rows["id"].to_numpy(), np.stack(rows["vector"]))
            results = index.search(np.stack(wanted["vector"]), k, wanted["id"].to_numpy())
            counts = [len(ids) for ids, _ in results]
            columns = {name: np.repeat(wanted[column].to_numpy(), counts) for name, column in (("query_id", "id"), ("query", "query"))}
            return pd.DataFrame(columns | {"vec_id": np.concatenate([x for x, _ in results]), "score": np.concatenate([x for _, x in results])})
        return pd.DataFrame({"query_id": [], "query": [], "vec_id": [], "score": []})

    found = placed.cogroup(asked).applyInPandas(search, "query_id long, query long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
