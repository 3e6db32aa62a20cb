"""Vector searches against all products, with repeated vectors, ties and unusable rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillflow.llm import vectors
from rillflow.llm.neighbours import nearest
from rillflow.llm.products import largest_products


def _rows(kind):
    rng = np.random.default_rng(4)
    table = rng.normal(size=(300, 8)) * rng.lognormal(0, 1, (300, 1))
    table[100:200] = table[7]  # a third of the rows are one vector
    table[250] = 0
    rows = [(i, [kind(x) for x in v]) for i, v in enumerate(table)]
    return rows + [(900, None), (901, []), (902, [kind(1)] * 7 + [None]), (903, [kind(1)] * 3)]


@pytest.mark.parametrize("search,kind,k", [(nearest, float, 5), (largest_products, lambda x: int(x * 1000), 10)])
def test_search_matches_all_products(spark, monkeypatch, search, kind, k):
    monkeypatch.setattr(vectors, "CANDIDATES", 64)
    monkeypatch.setattr(vectors, "QUERIES", 16)
    rows, cosine = _rows(kind), search is nearest
    table = spark.createDataFrame(rows, f"vec_id bigint, vector array<{'double' if cosine else 'bigint'}>")
    found = {}
    for r in search(table.where(F.col("vec_id") % 10 == 0), table.union(table.limit(5)), k).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    usable = {i: np.array(v) for i, v in rows if v and None not in v and len(v) == 8 and (any(v) or not cosine)}
    assert set(found) == {i for i in usable if i % 10 == 0}
    for i, partners in found.items():
        own = usable[i]
        scores = {j: float((own * v).sum() / (np.sqrt((own * own).sum()) * np.sqrt((v * v).sum()))) if cosine else int(own @ v)
                  for j, v in usable.items() if j != i}
        best = sorted(scores, key=lambda j: (-scores[j], j))[:k]
        assert [j for j, _ in partners] == best
        assert [s for _, s in partners] == pytest.approx([scores[j] for j in best], abs=1e-12)
    assert search(table.where("false"), table, k).count() == 0
