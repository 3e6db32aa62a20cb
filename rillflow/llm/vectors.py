"""Searching a table of vectors for the best partners of a set of queries, block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillflow.llm.common import ready

#: Rows of a block of candidates and of a block of queries.
CANDIDATES, QUERIES = 8192, 2048


def finite(vector: Column) -> Column:
    """True for vectors that have components, all of them finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def few_copies(vectors: np.ndarray, most: int) -> np.ndarray:
    """Rows without those that equal ``most`` rows before them: in a search for fewer partners these can't be among them."""
    if not len(vectors):
        return np.empty(0, np.int64)
    _, kind = np.unique(vectors, axis=0, return_inverse=True)
    order = np.argsort(kind.ravel(), kind="stable")
    kind = kind.ravel()[order]
    return np.sort(order[np.arange(len(kind)) - np.searchsorted(kind, kind) < most])


def best_partners(queries: DataFrame, candidates: DataFrame, k: int, kind: str, search: Callable) -> DataFrame:
    """The ``k`` best partners of each query: query_id, rank from 1, vec_id, score of SQL type ``kind``.

    Both tables have vec_id and vector. Queries and candidates are dealt into blocks by their ids, and each
    pair of blocks is one group, so no task's rows grow with the tables. ``search`` gets the ids and vectors
    of a block of each and ``k``, and returns arrays of query places, candidate places and scores with at
    least the ``k`` best of each query. Only vectors of the same length meet. A row isn't its own partner;
    rows that repeat an id count once. Ties go to the smaller id.
    """
    ready(queries.sparkSession)
    spread = lambda n, size: max(1, -(-n // size))
    across, down = spread(candidates.count(), CANDIDATES), spread(queries.count(), QUERIES)
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    asked = queries.select("vec_id", "vector", F.size("vector").alias("width"), place(down).alias("row"), every(across).alias("column"))
    there = candidates.select("vec_id", "vector", F.size("vector").alias("width"), place(across).alias("column"), every(down).alias("row"))

    def one_block(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = pd.DataFrame({"query_id": np.empty(0, np.int64), "vec_id": np.empty(0, np.int64), "score": []})
        left, right = (x.sort_values("vec_id", kind="stable").drop_duplicates("vec_id") for x in (left, right))
        if not len(left) or not len(right):
            return found
        q_ids, ids = left.vec_id.to_numpy(), right.vec_id.to_numpy()
        vectors = np.stack(right.vector)
        kept = few_copies(vectors, k + 1)
        of, at, score = search(q_ids, np.stack(left.vector), ids[kept], vectors[kept], k)
        found = pd.DataFrame({"query_id": q_ids[of], "vec_id": ids[kept][at], "score": score})
        return found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)

    keys = ("width", "row", "column")
    found = asked.groupBy(*keys).cogroup(there.groupBy(*keys)).applyInPandas(
        one_block, f"query_id long, vec_id long, score {kind}")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
