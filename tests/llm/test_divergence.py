"""Word shares of sources against a plain Python statement, on made-up rows and the odd documents."""

import random
import re
from collections import Counter, defaultdict

import pytest

from rillflow.llm import divergence
from rillflow.llm.divergence import document_divergence, source_divergence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _expected(rows, least=30, top=50):
    """Rows (text, lang, source) compared word by word in whole numbers."""
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        documents[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)
    out = []
    for lang in documents:
        kept = sorted(w for w, n in documents[lang].items() if n >= least)
        every = {source: c for (of, source), c in counts.items() if of == lang}
        share = lambda c: {w: 1 + 10**9 * (c[w] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for w in kept}
        own = {source: share(c) for source, c in every.items()}
        whole = share(sum(every.values(), Counter()))
        for source, p in own.items():
            terms = [(p[w] - whole[w], w) for w in kept if every[source][w] and p[w] > whole[w]]
            pairs = [(sum(abs(p[w] - q[w]) for w in kept), other) for other, q in own.items() if other != source]
            for part, items, most in (("term", terms, top), ("pair", pairs, len(pairs))):
                ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:most]
                out += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


def _made_up():
    luck = random.Random(8)
    words = ["".join(luck.choice("abcdéß漢") for _ in range(luck.randint(1, 3))) for _ in range(80)]
    rows = [(luck.choice([" ", "-", "\n", "_7"]).join(luck.choices([*words, "Ab", "ÉÀ", "ﬀ", "😀"], k=luck.randint(0, 60))),
             luck.choice(["x", "x", "x", "y", None]), luck.choice(["a", "b", "ç", "", None, "none"])) for _ in range(400)]
    return [*rows, *rows[:5], (None, "x", "no text"), ("", "z", "alone"), ("rare words", "few", "s"), ("other", "few", "t")]


@pytest.mark.parametrize("words, sources", [(50_000, 256), (7, 2)])
def test_shares_are_compared_exactly(spark, monkeypatch, words, sources):
    monkeypatch.setattr(divergence, "SHARD_WORDS", words)
    monkeypatch.setattr(divergence, "SHARD_SOURCES", sources)
    rows = _made_up()
    docs = spark.createDataFrame([(*row, 1, "w") for row in rows], "text string, lang string, source string, value int, word string")
    got = source_divergence(docs.repartition(3), least=12, top=9)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == _expected(rows, 12, 9)
    assert source_divergence(docs.limit(0)).count() == 0


def test_odd_documents(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/documents.parquet").select("text", "lang", "source").collect()
    assert sorted(map(tuple, document_divergence(spark, odd_dir).collect())) == _expected(rows)


def test_shares_of_very_many_words(spark):
    numbers = [(0, 5 * 10**15), (10**15 + 7, 3 * 10**15 + 1), (5, 5), (9 * 10**15, 9 * 10**15)]
    from pyspark.sql import functions as F

    rows = spark.createDataFrame(numbers, "n long, of long").select("n", "of", divergence.billionths(F.col("n"), F.col("of")))
    assert [r[2] for r in rows.collect()] == [10**9 * n // of for n, of in numbers]
