"""Text quality by an additive model with pairwise terms.

Each measure of a text has a table of scores, one for each bin of its values; chosen pairs of measures have
a small grid. The tables are sums of shallow trees, boosted in turn for one measure after another. To score
a text is to add one entry of each table.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.llm.common import (byte_ends, labelled_sample, ready, table, text_slices, training_rows, whole_row,
                                 with_results, words)

#: Classes of bytes whose shares of a text are measured.
BYTE_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".,;:?!'\"()-", "sign": b"#$%&*+/<=>@[\\]^_`{|}~",
    "break": b"\n", "space": b" \t\r\x0b\x0c", "beyond_ascii": bytes(range(128, 256))}
MEASURES = [*BYTE_CLASSES, "words", "word_bytes", "distinct_words", "repeated_neighbours", "commonest_word",
            "short_words", "line_bytes"]


def measures(text: pa.Array) -> np.ndarray:
    """``MEASURES`` of each whole text as a row; all 0 for null and empty texts."""
    data, ends = byte_ends(text)
    sizes = np.diff(ends, prepend=0)
    out = np.zeros((len(text), len(MEASURES)))
    for k, members in enumerate(BYTE_CLASSES.values()):
        kind = np.zeros(256, np.int64)
        kind[list(members)] = 1
        out[:, k] = np.diff(np.append(0, np.cumsum(kind[data]))[ends], prepend=0)
    breaks = out[:, 4].copy()
    out[:, : len(BYTE_CLASSES)] /= np.maximum(sizes, 1)[:, None]

    bounds, codes, distinct = words(text)
    n = np.diff(bounds)
    owner = np.repeat(np.arange(len(text)), n)
    lengths = np.diff(byte_ends(distinct)[1], prepend=0)[codes] if len(distinct) else np.empty(0, np.int64)
    pairs, times = np.unique(owner * max(1, len(distinct)) + codes, return_counts=True)
    of = pairs // max(1, len(distinct))
    most = np.zeros(len(text))
    np.maximum.at(most, of, times)
    same = (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])
    total = lambda values, rows: np.bincount(rows, weights=values, minlength=len(text))
    some = np.maximum(n, 1)
    rest = [np.log1p(n), total(lengths, owner) / some, np.bincount(of, minlength=len(text)) / some,
            total(same, owner[1:]) / some, most / some, total(lengths <= 3, owner) / some, np.log1p(sizes / (breaks + 1))]
    out[:, len(BYTE_CLASSES):] = np.stack(rest, axis=1)
    return out


class AdditiveModel:
    """Tables of log-odds for single measures and pairs of them."""

    def __init__(self, bins: int = 64, coarse: int = 8, pairs: int = 8, rounds: int = 150, rate: float = 0.15):
        self.bins, self.coarse, self.n_pairs, self.rounds, self.rate = bins, coarse, pairs, rounds, rate

    @staticmethod
    def _edges(values: np.ndarray, bins: int) -> np.ndarray:
        return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))

    def _places(self, x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(edges)], axis=1)

    @staticmethod
    def _split(g: np.ndarray, h: np.ndarray) -> int:
        """Where to cut a row of bins so that both sides gain most; 0 for nowhere."""
        a, b = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        if not len(a):
            return 0
        gain = a**2 / (b + 1) + (g.sum() - a) ** 2 / (h.sum() - b + 1)
        return int(gain.argmax()) + 1 if gain.max() > g.sum() ** 2 / (h.sum() + 1) + 1e-9 else 0

    def _tree(self, g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
        """The steps of a tree of at most ``depth`` cuts below one another."""
        cut = self._split(g, h) if depth else 0
        if not cut:
            return np.full(len(g), g.sum() / (h.sum() + 1))
        return np.concatenate([self._tree(g[:cut], h[:cut], depth - 1), self._tree(g[cut:], h[cut:], depth - 1)])

    def _grid_tree(self, g: np.ndarray, h: np.ndarray) -> np.ndarray:
        """One cut across the first measure, then one across the second on either side of it."""
        cut = self._split(g.sum(axis=1), h.sum(axis=1)) or len(g) // 2
        return np.concatenate([np.tile(self._tree(a.sum(axis=0), b.sum(axis=0), 1), (len(a), 1))
                               for a, b in ((g[:cut], h[:cut]), (g[cut:], h[cut:])) if len(a)])

    def fit(self, x: np.ndarray, y: np.ndarray) -> AdditiveModel:
        self.edges = [self._edges(x[:, k], self.bins) for k in range(x.shape[1])]
        self.coarse_edges = [self._edges(x[:, k], self.coarse) for k in range(x.shape[1])]
        fine, coarse = self._places(x, self.edges), self._places(x, self.coarse_edges)
        self.base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        log_odds, c = np.full(len(y), self.base), self.coarse

        def sums(place: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-log_odds))
            return np.bincount(place, y - p, size), np.bincount(place, p * (1 - p), size)

        for _ in range(self.rounds):
            for k, t in enumerate(self.tables):
                step = self.rate * self._tree(*sums(fine[:, k], len(t)))
                t += step
                log_odds += step[fine[:, k]]
        cells = {pair: coarse[:, pair[0]] * c + coarse[:, pair[1]] for pair in combinations(range(x.shape[1]), 2)}
        gains = {}
        for pair, cell in cells.items():
            g, h = sums(cell, c * c)
            gains[pair] = (g**2 / (h + 1)).sum()
        self.grids = {pair: np.zeros((c, c)) for pair in sorted(gains, key=gains.get)[-self.n_pairs :]}
        for _ in range(self.rounds // 3):
            for pair, grid in self.grids.items():
                step = self.rate * self._grid_tree(*(s.reshape(c, c) for s in sums(cells[pair], c * c)))
                grid += step
                log_odds += step.ravel()[cells[pair]]
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        fine, coarse = self._places(x, self.edges), self._places(x, self.coarse_edges)
        log_odds = self.base + sum(t[fine[:, k]] for k, t in enumerate(self.tables))
        for (a, b), grid in self.grids.items():
            log_odds = log_odds + grid[coarse[:, a], coarse[:, b]]
        return 1 / (1 + np.exp(-np.clip(log_odds, -50, 50)))


def learn_quality(docs: DataFrame, labels: DataFrame, each: int = 10_000) -> AdditiveModel | None:
    """A model of ``labels`` (doc_id, quality 0 or 1) from at most about ``each`` rows of either value.

    None if no labelled document is found.
    """
    ready(docs.sparkSession)
    sample = labelled_sample(labels.select("doc_id", "quality"), "quality", each)

    def measure(batches):
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays([batch["quality"], pa.array(list(measures(batch["text"])))], ["quality", "x"])

    # The sample has a bounded number of rows, so every task can hold it.
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(
        F.col("quality").cast("int").alias("quality"), "text").mapInArrow(measure, "quality int, x array<double>").collect()
    if not rows:
        return None
    return AdditiveModel().fit(np.array([r.x for r in rows]), np.array([r.quality for r in rows], float))


def score_quality(docs: DataFrame, model: AdditiveModel | None) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is of good quality; 0.5 without a model.

    Null texts count as empty.
    """
    ready(docs.sparkSession)
    carried = docs.select(whole_row(docs, but="text"), "text")

    def score(batches):
        for batch in text_slices(batches):
            scores = model.predict(measures(batch["text"])) if model else np.full(len(batch), 0.5)
            yield pa.RecordBatch.from_arrays([batch["row"], batch["text"], pa.array(scores)], ["row", "text", "score"])

    schema = T.StructType([*carried.schema, T.StructField("score", T.DoubleType())])
    return with_results(carried.mapInArrow(score, schema), "text", "score", order=docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labels of two thirds of them."""
    docs, held_out = table(spark, folder, "documents").select("doc_id", "text"), training_rows(1, 3)
    model = learn_quality(docs, table(spark, folder, "labels").where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
