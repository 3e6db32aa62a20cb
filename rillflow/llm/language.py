"""Language identification by a convolutional network over bytes.

Filters of several widths slide over fixed windows of a text's bytes; each keeps its strongest answer in
the window, and a softmax layer turns the answers into languages. All windows of a text are scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.llm.common import byte_ends, labelled_sample, ready, table, text_slices, training_rows, whole_row, with_results

UNKNOWN = "und"


class ByteNetwork:
    """Filters as tables: the answer of a filter at a place is a sum with one entry for each byte below it."""

    def __init__(self, languages: list[str], widths: tuple[int, ...] = (2, 3, 4), filters: int = 8, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages, self.widths = languages, widths
        self.weights = [rng.normal(0, 0.3, (w, 256, filters)).astype(np.float32) for w in widths]
        self.weights.append(rng.normal(0, 0.1, (filters * len(widths), len(languages))).astype(np.float32))
        self.weights.append(np.zeros(len(languages), np.float32))

    def pooled(self, windows: np.ndarray, where: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each filter's strongest answer in each window, none below 0, and where it was if asked for."""
        best, places = [], []
        for width, kernel in zip(self.widths, self.weights):
            span = windows.shape[1] - width + 1
            answers = np.take(kernel[0], windows[:, :span], axis=0)
            for j in range(1, width):
                answers += np.take(kernel[j], windows[:, j : j + span], axis=0)
            best.append(answers.max(axis=1))
            if where:
                places.append(answers.argmax(axis=1))
        return np.maximum(np.concatenate(best, axis=1), 0), places

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.weights[-2] + self.weights[-1]
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int = 600, batch: int = 64, rate: float = 0.01) -> None:
        """Stochastic gradient steps with Adam's step sizes."""
        rng = np.random.default_rng(1)
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(windows), batch)
            seen = windows[chosen]
            pooled, places = self.pooled(seen, where=True)
            error = self.probabilities(pooled)
            error[np.arange(batch), labels[chosen]] -= 1
            error /= batch
            back = (error @ self.weights[-2].T) * (pooled > 0)
            slopes = [np.zeros_like(w) for w in self.weights[:-2]] + [pooled.T @ error, error.sum(axis=0)]
            for k, (width, place) in enumerate(zip(self.widths, places)):
                own = back[:, k * place.shape[1] : (k + 1) * place.shape[1]]
                for j in range(width):
                    np.add.at(slopes[k][j], (seen[np.arange(batch)[:, None], place + j], np.arange(place.shape[1])), own)
            for w, slope, m, v in zip(self.weights, slopes, first, second):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope * slope - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def predict(self, data: np.ndarray, ends: np.ndarray, window: int) -> np.ndarray:
        """Mean probabilities of each text over its windows, weighed by their bytes; the last is filled with zeros."""
        sizes = np.diff(ends, prepend=0)
        pieces = -(-sizes // window)
        owner = np.repeat(np.arange(len(ends)), pieces)
        start = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
        length = np.minimum(sizes[owner] - start, window)
        start += (ends - sizes)[owner]
        total = np.zeros((len(ends), len(self.languages)))
        for i in range(0, len(owner), 128):
            s = slice(i, i + 128)
            at = start[s, None] + np.arange(window)
            inside = np.arange(window) < length[s, None]
            windows = np.where(inside, data[np.minimum(at, len(data) - 1)], 0)
            np.add.at(total, owner[s], self.probabilities(self.pooled(windows)[0]) * length[s, None])
        return total / np.maximum(sizes, 1)[:, None]


def learn_languages(docs: DataFrame, each: int = 2000, window: int = 256) -> ByteNetwork | None:
    """A network that has learned the values of ``lang`` from about ``each`` rows of every value.

    A row gives one window from a random place of its text. Rows without a text or ``lang`` teach nothing;
    None if there are no others.
    """
    usable = labelled_sample(docs.where("length(text) > 0").select("doc_id", "lang", "text"), "lang", each)
    luck = F.abs(F.xxhash64("doc_id", F.lit(7)) % F.greatest(F.length("text") - window, F.lit(1))) + 1
    rows = usable.select("lang", F.substring("text", luck.cast("int"), F.lit(window)).alias("text")).collect()
    if not rows:
        return None
    languages = sorted({r.lang for r in rows})
    windows = np.zeros((len(rows), window), np.uint8)
    for i, r in enumerate(rows):
        data = np.frombuffer(r.text.encode().lower()[:window], np.uint8)  # of bytes, lower() changes A to Z alone
        windows[i, : len(data)] = data
    network = ByteNetwork(languages)
    network.fit(windows, np.array([languages.index(r.lang) for r in rows]))
    return network


def identify_languages(docs: DataFrame, network: ByteNetwork | None, window: int = 512) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the mean probability of that language over the whole text.

    Texts that are null or have no letter get ``und`` and 0, as do all texts without a network.
    """
    ready(docs.sparkSession)
    carried = docs.select(whole_row(docs, but="text"), "text")

    def predict(batches):
        for batch in text_slices(batches):
            text = pc.fill_null(batch["text"], "")
            letters = pc.match_substring_regex(text, r"\p{L}").to_numpy(zero_copy_only=False).astype(bool)
            names, score = np.full(len(text), UNKNOWN, dtype=object), np.zeros(len(text))
            if network and letters.any():
                mean = network.predict(*byte_ends(pc.ascii_lower(text)), window)
                names[letters] = np.array(network.languages, dtype=object)[mean[letters].argmax(axis=1)]
                score[letters] = np.minimum(mean[letters].max(axis=1), 1)
            yield pa.RecordBatch.from_arrays([batch["row"], batch["text"], pa.array(names, pa.string()), pa.array(score)],
                                             ["row", "text", "lang_pred", "score"])

    schema = T.StructType([*carried.schema, *T.StructType.fromDDL("lang_pred string, score double")])
    return with_results(carried.mapInArrow(predict, schema), "text", "lang_pred", "score", order=docs.columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = training_rows(1, 3)
    network = learn_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), network).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
