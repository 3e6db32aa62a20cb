"""Text likelihood under a hidden Markov model.

A state of the model chooses the class of the next word, and the class the word. The words of a class share
its probability as they do in a plain count of all words, so the model of the states stays small however many
words there are, while the counts cover every word of the corpus. Each pass of training (Baum-Welch) sums
expected counts over all partitions; a scaled forward recursion gives each text's exact likelihood.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.common import hashed, ready, stored, table, text_slices, training_rows, words

#: Classes of words by their first two and last three letters; two more are the end of a text and unknown words.
CLASSES = 16_384
END, UNKNOWN = CLASSES, CLASSES + 1
#: Tokens of a piece of training text. Each piece starts anew; scoring takes texts whole.
PIECE = 256
#: Training has settled when a pass raises the likelihood of the texts by less than this: log10 for each token.
SETTLED = 1e-4


def _word_classes(distinct: pa.Array) -> np.ndarray:
    if not len(distinct):
        return np.empty(0, np.uint16)
    form = pc.binary_join_element_wise(pc.utf8_slice_codeunits(distinct, 0, 2), pc.utf8_slice_codeunits(distinct, -3), " ")
    return (hashed(form) % np.uint64(CLASSES)).astype(np.uint16)


def _blocks(docs: DataFrame, buckets: int) -> DataFrame:
    """Blocks of texts as codes of their distinct words, and rows with those words' hashes and counts by bucket.

    ``docs`` has doc_id, text and train. A block's own row has bucket -1. Codes follow the order of the buckets,
    and the code after the last word is the end of a text.
    """
    def encode(batches):
        from pyspark import TaskContext

        for n, batch in enumerate(text_slices(batches)):
            block = (TaskContext.get().partitionId() << 32) + n
            bounds, codes, distinct = words(batch["text"])
            train = batch["train"].to_numpy(zero_copy_only=False).astype(bool)
            name = hashed(distinct) if len(distinct) else np.empty(0, np.uint64)
            order = np.argsort(name % np.uint64(buckets), kind="stable")
            renamed = np.empty(len(order), np.int32)
            renamed[order] = np.arange(len(order), dtype=np.int32)
            kinds, name = _word_classes(distinct)[order], name[order]
            size = np.diff(bounds) + 1
            tokens = np.full(size.sum(), len(order), np.int32)
            inside = np.ones(len(tokens), bool)
            inside[np.cumsum(size) - 1] = False
            tokens[inside] = renamed[codes]
            counts = np.bincount(tokens[np.repeat(train, size)], minlength=len(order) + 1)
            row = {"block": block, "bucket": -1, "doc_ids": batch["doc_id"].to_pylist(), "train": train.tolist(),
                   "sizes": size.tolist(), "tokens": tokens.tobytes(), "kinds": kinds.tobytes(), "names": None, "counts": None}
            yield pa.RecordBatch.from_pylist([row], schema)
            cuts = np.searchsorted(name % np.uint64(buckets), np.arange(buckets + 1, dtype=np.uint64))
            yield pa.RecordBatch.from_pylist([
                {"block": block, "bucket": b, "kinds": kinds[u:v].tobytes(), "names": name[u:v].tobytes(),
                 "counts": counts[u:v].tobytes()} for b, (u, v) in enumerate(zip(cuts[:-1], cuts[1:])) if u < v], schema)

    schema = pa.schema([("block", pa.int64()), ("bucket", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                        ("train", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int64())), ("tokens", pa.binary()),
                        ("kinds", pa.binary()), ("names", pa.binary()), ("counts", pa.binary())])
    return docs.select("doc_id", "text", "train").mapInArrow(
        encode, "block long, bucket int, doc_ids array<long>, train array<boolean>, sizes array<long>, "
                "tokens binary, kinds binary, names binary, counts binary")


def _totals(found: pd.DataFrame) -> pd.DataFrame:
    """One bucket's words counted over all blocks: each block's own counts replaced by the totals.

    The first row also has how many words and tokens each class got.
    """
    names, kinds, counts = (np.frombuffer(b"".join(found[c]), kind) for c, kind in (
        ("names", np.uint64), ("kinds", np.uint16), ("counts", np.int64)))
    _, first, place = np.unique(names, return_index=True, return_inverse=True)
    total = np.bincount(place, counts).astype(np.int64)
    known = total > 0
    vocabulary = np.bincount(kinds[first][known], minlength=CLASSES)
    tokens = np.bincount(kinds[first][known], total[known], CLASSES).astype(np.int64)
    ends = np.cumsum([len(x) // 8 for x in found["names"]])[:-1]
    parts = [x.tobytes() for x in np.split(total[place], ends)]
    rest = [None] * (len(found) - 1)
    return pd.DataFrame({"block": found["block"], "bucket": found["bucket"], "totals": parts,
                         "vocabulary": [vocabulary.tolist(), *rest], "tokens": [tokens.tolist(), *rest]})


@dataclass
class StateModel:
    """``start`` and ``move`` between states, and how much more often than usual each class comes from a state."""

    start: np.ndarray
    move: np.ndarray
    lift: np.ndarray

    @classmethod
    def fresh(cls, states: int, seed: int = 0) -> StateModel:
        rng = np.random.default_rng(seed)
        lift = np.exp(rng.normal(0, 0.5, (CLASSES + 2, states)))
        lift[END:] = 1
        return cls(np.full(states, 1 / states), np.full((states, states), 0.05 / (states - 1)) + np.eye(states)
                   * (0.95 - 0.05 / (states - 1)), lift)

    def expect(self, kinds: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, float]:
        """Expected counts of classes, moves and starts by state, in one table, for texts of ``sizes`` tokens.

        Also log10 of how much likelier the texts are, piece by piece, than their words alone.
        """
        states, gain = len(self.start), 0.0
        out = np.zeros((CLASSES + 2 + states + 1, states))
        pieces = -(-sizes // PIECE)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = np.repeat(np.cumsum(sizes) - sizes, pieces) + nth * PIECE
        length = np.minimum(np.repeat(sizes, pieces) - nth * PIECE, PIECE)
        order = np.argsort(-length, kind="stable")
        lift, move = self.lift.astype(np.float32), self.move.astype(np.float32)
        for i in range(0, len(order), 2048):
            own, n = begin[order[i : i + 2048]], length[order[i : i + 2048]]
            live = np.searchsorted(-n, -np.arange(n[0]), side="left")  # texts that have a token at each step
            seen = [kinds[own[:m] + t] for t, m in enumerate(live)]
            ahead = [lift[seen[0]] * self.start.astype(np.float32)]
            scales = [ahead[0].sum(axis=1, keepdims=True)]
            ahead[0] /= scales[0]
            for t in range(1, len(live)):
                now = (ahead[-1][: live[t]] @ move) * lift[seen[t]]
                scales.append(now.sum(axis=1, keepdims=True))
                ahead.append(now / scales[-1])
            gain += float(np.log10(np.concatenate(scales)).sum(dtype=np.float64))
            back = np.ones((len(own), states), np.float32)
            posts = [None] * len(live)
            for t in range(len(live) - 1, -1, -1):
                if t + 1 < len(live):
                    m = live[t + 1]
                    later = lift[seen[t + 1]] * back[:m]
                    pull = later @ move.T
                    scale = (ahead[t][:m] * pull).sum(axis=1, keepdims=True)
                    out[-states - 1 : -1] += move * (ahead[t][:m].T @ (later / scale))
                    back[:m] = pull / scale
                posts[t] = ahead[t] * back[: live[t]]
            out[-1] += posts[0].sum(axis=0)
            every, post = np.concatenate(seen), np.concatenate(posts)
            for s in range(states):
                out[: CLASSES + 2, s] += np.bincount(every, post[:, s], CLASSES + 2)
        return out, gain

    @classmethod
    def fitted(cls, expected: np.ndarray, usual: np.ndarray, prior: float = 200.0) -> StateModel:
        """The model that expected counts suggest, with ``prior`` tokens of the ``usual`` mix added to each state."""
        states = expected.shape[1]
        emitted = expected[: CLASSES + 2] + prior * usual[:, None]
        emitted[UNKNOWN] = prior * usual[UNKNOWN] + expected[: CLASSES + 2].sum(axis=0) * usual[UNKNOWN]
        chance = emitted / emitted.sum(axis=0)
        move, start = expected[-states - 1 : -1] + 1, expected[-1] + 1
        return cls(start / start.sum(), move / move.sum(axis=1, keepdims=True),
                   np.divide(chance, usual[:, None], out=np.ones_like(chance), where=usual[:, None] > 0))

    def gain(self, kinds: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """log10 of how much likelier each whole text is than its words alone: the scaled forward recursion."""
        order = np.argsort(-sizes, kind="stable")
        begin, n = (np.cumsum(sizes) - sizes)[order], sizes[order]
        out, state = np.zeros(len(sizes)), np.tile(self.start, (len(sizes), 1))
        live = np.searchsorted(-n, -np.arange(n[0] if len(n) else 0), side="left")
        for t, m in enumerate(live):
            state = (state[:m] @ self.move if t else state[:m]) * self.lift[kinds[begin[:m] + t]]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            out[:m] += np.log10(scale)
        back = np.empty(len(sizes))
        back[order] = out
        return back


def _token_kinds(row: dict, known: np.ndarray | None = None) -> np.ndarray:
    kinds = np.append(np.frombuffer(row["kinds"], np.uint16), np.uint16(END))
    if known is not None:
        kinds[:-1][~known] = UNKNOWN
    return kinds[np.frombuffer(row["tokens"], np.int32)]


def _training(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Classes and sizes of the training texts of a block."""
    sizes, train = np.array(row["sizes"], np.int64), np.array(row["train"], bool)
    return _token_kinds(row)[np.repeat(train, sizes)], sizes[train]


def _sample(blocks: DataFrame, pieces: int) -> tuple[np.ndarray, np.ndarray]:
    """Classes and sizes of about ``pieces`` training pieces of all blocks, chosen by a hash of doc_id and place."""
    size = F.explode(F.arrays_zip("sizes", "train")).alias("t")
    every = blocks.select(size).where("t.train").agg(F.sum(F.ceil(F.col("t.sizes") / PIECE))).first()[0]
    share = min(1.0, pieces / (every or 1))

    def choose(batches):
        for batch in batches:
            for row in batch.to_pylist():
                kinds, sizes = _training(row)
                ids = np.array([i if d is None else d for i, d in enumerate(row["doc_ids"])], np.int64)
                ids = ids[np.array(row["train"], bool)]
                parts = -(-sizes // PIECE)
                nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
                length = np.minimum(np.repeat(sizes, parts) - nth * PIECE, PIECE)
                names = pd.util.hash_array(np.repeat(pd.util.hash_array(ids), parts) + nth.astype(np.uint64))
                kept = names / 2.0**64 < share if share < 1 else np.ones(len(names), bool)
                yield pa.RecordBatch.from_pydict({
                    "kinds": pa.array([kinds[np.repeat(kept, length)].tobytes()], pa.binary()),
                    "sizes": pa.array([length[kept]], pa.list_(pa.int64()))})

    found = blocks.mapInArrow(choose, "kinds binary, sizes array<long>").collect()
    return (np.frombuffer(b"".join(r.kinds for r in found), np.uint16),
            np.array([n for r in found for n in r.sizes], np.int64))


def _settle(model: StateModel, usual: np.ndarray, expect, passes: int | None = None) -> StateModel:
    """``model`` after passes of ``expect``, which gives its expected counts and gain, until the gain stops rising."""
    last, done = -np.inf, 0
    while passes is None or done < passes:
        expected, gain = expect(model)
        model, done = StateModel.fitted(expected, usual), done + 1
        if not gain - last > SETTLED * expected[: CLASSES + 2].sum():
            break
        last = gain
    return model


def train_states(blocks: DataFrame, usual: np.ndarray, states: int, passes: int | None = None,
                 warm_pieces: int = 2000) -> StateModel:
    """A model trained in passes over all training texts until their likelihood settles, or in at most ``passes``.

    Its first guess settles on about ``warm_pieces`` pieces from all over the texts.
    """
    model, shape = StateModel.fresh(states), (CLASSES + 3 + states, states)
    kinds, sizes = _sample(blocks, warm_pieces)
    if len(sizes):
        model = _settle(model, usual, lambda m: m.expect(kinds, sizes))

    def over_all(model):
        def expect(batches):
            total, gain = np.zeros(shape), 0.0
            for batch in batches:
                for row in batch.to_pylist():
                    own, more = model.expect(*_training(row))
                    total, gain = total + own, gain + more
            yield pa.RecordBatch.from_pydict({"counts": pa.array([np.append(total, gain)], pa.list_(pa.float64()))})

        counted = blocks.drop("doc_ids").mapInArrow(expect, "counts array<double>").select(F.posexplode("counts")).groupBy("pos").agg(
            F.sum("col").alias("n")).toPandas()
        expected = np.zeros(shape[0] * shape[1] + 1)
        expected[counted.pos] = counted.n
        return expected[:-1].reshape(shape), expected[-1]

    return _settle(model, usual, over_all, passes)


def score_texts(docs: DataFrame, train: Column, states: int = 8, passes: int | None = None) -> DataFrame:
    """Each text's likelihood: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    Tokens are words, without regard to the case of A to Z, and the end of the text. The model learns from the
    rows of ``docs`` (doc_id, text) where ``train`` is true, until their likelihood settles or in at most ``passes``
    passes. ``base_score`` is the log10 probability of the tokens
    by their counts alone, each plus one, with one more word for all unknown ones; ``score`` is the model's.
    ``n_known`` counts the tokens that training texts have, ``train_tokens`` all of those. Null texts count as
    empty; rows that repeat an id are scored each; an empty table gives no rows. Without training texts every
    word is unknown. Words are told apart by 64-bit hashes.
    """
    ready(docs.sparkSession)
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(max(8, size >> 24))
    encoded = stored(_blocks(docs.withColumn("train", F.coalesce(train, F.lit(False))), buckets), "token_codes")
    own = encoded.where("bucket < 0")
    totals = stored(encoded.where("bucket >= 0").select("block", "bucket", "names", "kinds", "counts").groupBy(
        "bucket").applyInPandas(_totals, "block long, bucket int, totals binary, vocabulary array<long>, tokens array<long>"),
        "word_totals")
    by_class = totals.where("tokens is not null").select(F.posexplode(F.arrays_zip("vocabulary", "tokens"))).groupBy(
        "pos").agg(F.sum("col.vocabulary").alias("words"), F.sum("col.tokens").alias("tokens")).toPandas()
    ends = own.select(F.explode("train").alias("t")).where("t").count()
    n, v = int(by_class.tokens.sum()) + ends, int(by_class.words.sum()) + (ends > 0)
    usual = np.zeros(CLASSES + 2)
    usual[by_class.pos] = by_class.tokens + by_class.words
    usual[END], usual[UNKNOWN] = ends + (ends > 0), 1
    usual /= n + v + 1
    model = train_states(own.select("doc_ids", "train", "sizes", "tokens", "kinds"), usual, states, passes)

    def score(batches):
        for batch in batches:
            for row in batch.to_pylist():
                held = np.frombuffer(b"".join(t["totals"] for t in row["all"] or []), np.int64)
                counts = np.append(held, ends)[np.frombuffer(row["tokens"], np.int32)]
                sizes = np.array(row["sizes"], np.int64)
                begin = np.cumsum(sizes) - sizes
                base = np.add.reduceat(np.log10((counts + 1) / (n + v + 1)), begin)
                gain = model.gain(_token_kinds(row, held > 0), sizes)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "n_tokens": sizes,
                    "n_known": np.add.reduceat((counts > 0).astype(np.int64), begin),
                    "train_tokens": np.full(len(sizes), n), "base_score": base, "score": base + gain})

    gathered = totals.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "totals"))).alias("all"))
    return own.select("block", "doc_ids", "sizes", "tokens", "kinds").join(gathered, "block", "left").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """The likelihood of every document under a model of six sevenths of them."""
    held_out = training_rows(2, 7)
    scores = score_texts(table(spark, folder, "documents").select("doc_id", "text"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
