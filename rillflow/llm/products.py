"""Largest inner products by length buckets.

Candidates are ordered by length and cut into buckets. The worst score among a query's best so far, divided by
the lengths of the query and of the bucket's longest vector, is the cosine that a partner in the bucket must
reach. No vector reaches more than 1, so that ends the search. A high cosine confines the partner's share in
the query's strongest coordinate; a low one leaves the vectors that are long enough. What passes is multiplied out.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.common import table
from rillflow.llm.vectors import best_partners, finite

#: Vectors in a bucket.
BUCKET = 512
#: Cosine from which on the strongest coordinate rules out more than length does.
STEEP = 0.3


def largest_in_block(q_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, c: np.ndarray, k: int):
    """Places and scores of the ``k`` largest products with rows of ``c`` for each row of ``q``, without its own id."""
    q, c = q.astype(np.int64), c.astype(np.int64)
    norm = np.sqrt((c.astype(float) ** 2).sum(axis=1))
    order = np.argsort(-norm, kind="stable")
    norm, ids, rows = norm[order], ids[order], c[order]
    shares = np.ascontiguousarray((rows / np.maximum(norm, 1e-300)[:, None]).T)
    of, at, scores = [], [], []
    for query, vector in enumerate(q):
        length = float(np.sqrt((vector.astype(float) ** 2).sum()))
        strongest = int(np.abs(vector).argmax())
        share = vector[strongest] / length if length else 0.0
        best, places = np.empty(0, np.int64), np.empty(0, np.int64)
        for start in range(0, len(rows), BUCKET):
            end = min(start + BUCKET, len(rows))
            least = float(best[-1]) if len(best) == k else -np.inf
            # With a worst score of 0 or less, short vectors may be better than long ones: all are looked at.
            cosine = least / (length * norm[start]) - 1e-9 if least > 0 else -1.0
            if cosine > 1:
                break
            if cosine >= STEEP:
                room = np.sqrt(max(0.0, (1 - share**2) * (1 - cosine**2))) + 1e-9
                own = shares[strongest, start:end]
                # Where the query itself lies within the cosine of the axis, a partner may lie on the axis.
                low = share * cosine - room if abs(share) < cosine or share > 0 else -1.0
                high = share * cosine + room if abs(share) < cosine or share < 0 else 1.0
                chosen = start + np.flatnonzero((own >= low) & (own <= high))
            elif least > 0:
                chosen = np.arange(start, start + int((norm[start:end] * length >= least * (1 - 1e-9)).sum()))
            else:
                chosen = np.arange(start, end)
            chosen = chosen[ids[chosen] != q_ids[query]]
            best, places = np.append(best, rows[chosen] @ vector), np.append(places, chosen)
            top = np.lexsort((ids[places], -best))[:k]
            best, places = best[top], places[top]
        of.append(np.full(len(best), query))
        at.append(order[places])
        scores.append(best)
    return np.concatenate(of), np.concatenate(at), np.concatenate(scores)


def largest_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``candidates`` with the largest inner product with each query: query_id, rank, vec_id, score.

    Both tables have vec_id and vector, of whole numbers whose products stay below 2^63. Vectors that are
    null or empty or hold nulls take no part; zero vectors do, with score 0.
    """
    usable = F.coalesce((F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull()), F.lit(False))
    return best_partners(queries.where(usable), candidates.where(usable), k, "long", largest_in_block)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest integer products of every hundredth embedding, in steps of 1/1,024."""
    steps = F.transform(F.col("embedding"), lambda x: F.floor(x.cast("double") * 1024))
    rows = table(spark, folder, "embeddings").where(finite(F.col("embedding"))).select("vec_id", steps.alias("vector"))
    return largest_products(rows.where("vec_id % 100 = 0"), rows, 10)
