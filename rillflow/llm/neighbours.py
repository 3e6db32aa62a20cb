"""Nearest neighbours by cosine: rough products of small integers, then exact ones where they could matter.

Vectors are rounded to 8-bit steps. A tile of products of the rounded vectors gives every cosine with a bound
on its error. Only pairs that may still belong to the nearest are computed again in double precision; a heap
for each query keeps the best of all tiles.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.common import table
from rillflow.llm.vectors import best_partners, finite

#: Candidates in a tile of products.
TILE = 1024


def _rounded(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Vectors in 127 steps each way, the size of a step, the length of what was rounded off and of what is left."""
    step = np.abs(unit).max(axis=1) / 127
    steps = np.rint(unit / step[:, None]).astype(np.int8)
    left = steps * step[:, None]
    return steps, step, np.linalg.norm(unit - left, axis=1), np.linalg.norm(left, axis=1)


def nearest_in_block(q_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, c: np.ndarray, k: int):
    """Places and cosines of the ``k`` nearest rows of ``c`` for each row of ``q``, leaving out its own id."""
    q, c = q.astype(float), c.astype(float)
    q_norm, c_norm = np.sqrt((q * q).sum(axis=1)), np.sqrt((c * c).sum(axis=1))
    q_steps, q_step, q_off, _ = _rounded(q / q_norm[:, None])
    steps, step, off, left = _rounded(c / c_norm[:, None])
    # Sums of these products are whole numbers that single precision holds exactly up to 1,040 components.
    kind = np.float32 if q.shape[1] <= 1040 else np.float64
    heaps: list[list[tuple[float, int, int]]] = [[] for _ in q]
    worst = np.full(len(q), -np.inf)
    for start in range(0, len(c), TILE):
        t = slice(start, start + TILE)
        rough = (q_steps.astype(kind) @ steps[t].astype(kind).T) * q_step[:, None] * step[t]
        error = q_off[:, None] * left[t] + off[t] + 1e-9
        rough[q_ids[:, None] == ids[t]] = -np.inf
        low = rough - error
        if low.shape[1] > k:
            worst = np.maximum(worst, -np.partition(-low, k - 1, axis=1)[:, k - 1])
        of, at = np.nonzero((rough + error >= worst[:, None]) & (rough > -np.inf))
        for i in range(0, len(of), 1 << 16):
            a, b = of[i : i + (1 << 16)], at[i : i + (1 << 16)] + start
            exact = (q[a] * c[b]).sum(axis=1) / (q_norm[a] * c_norm[b])
            for query, place, cosine in zip(a.tolist(), b.tolist(), exact.tolist()):
                item = (cosine, -int(ids[place]), place)
                if len(heaps[query]) < k:
                    heapq.heappush(heaps[query], item)
                elif item > heaps[query][0]:
                    heapq.heapreplace(heaps[query], item)
        worst = np.maximum(worst, [h[0][0] - 1e-9 if len(h) == k else -np.inf for h in heaps])
    found = [(query, place, cosine) for query, heap in enumerate(heaps) for cosine, _, place in heap]
    of, at, score = zip(*found) if found else ((), (), ())
    return np.array(of, np.int64), np.array(at, np.int64), np.array(score, float)


def nearest(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``candidates`` with the largest cosine to each query: query_id, rank, vec_id, score.

    Both tables have vec_id and vector. Vectors that are null, empty or zero or hold null or non-finite
    components take no part; a query that has none of its own width to compare with gives no rows.
    """
    usable = finite(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    return best_partners(queries.where(usable), candidates.where(usable), k, "double", nearest_in_block)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows to every fiftieth embedding."""
    rows = table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(rows.where("vec_id % 50 = 0"), rows, 5)
