"""Packing tokenised documents into fixed windows by solving for combinations of lengths.

Whole windows are cut from long documents first. The rest of each document is shorter than a window.
Combinations of two or three such lengths that fill a window exactly are the columns of a non-negative
least-squares problem whose right side is the histogram of the lengths: it says how often to use each
combination. The few rests that rounding leaves over are laid end to end and cut at window borders.
A few thousand windows of documents are enough for that, so each task packs what it reads, block by block.
"""

from __future__ import annotations

import base64
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.common import give_back, ready, table, text_slices

#: Id that ends each document.
END = 0
#: Distinct pieces of text whose ids a worker remembers before it starts anew.
REMEMBERED = 200_000

#: How a text falls into parts before byte pairs are merged inside each.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class _Encoder:
    """Token ids of texts, encoding each distinct word once.

    Byte-level vocabularies of this kind never join text across a single space that is followed by
    another character, so a text's ids are those of its parts, each with the space before it.
    """

    def __init__(self, vocabulary: str):
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, vocabulary.splitlines())}
        self.model = tiktoken.Encoding("own", pat_str=PARTS, mergeable_ranks=ranks, special_tokens={})
        self.bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.bytes[list(ranks.values())] = [len(token) for token in ranks]
        self.forget()

    def forget(self) -> None:
        """Give back the memory of all words."""
        self.known: dict[str, int] = {"": 0}
        self.ids, self.ends = [np.empty(0, np.uint32)], [np.zeros(2, np.int64)]

    def plain(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(self.model.encode_ordinary(t), dtype=np.uint32) for t in texts]

    def learn(self, parts: list[str]) -> None:
        """Append the ids of new ``parts``, encoded as one text with a space before each; no token reaches over it."""
        if not parts:
            return
        ids, = self.plain([" " + " ".join(parts)])
        self.known.update(zip(parts, range(len(self.known), len(self.known) + len(parts))))
        self.ids.append(ids)
        upto = np.cumsum([len(p.encode()) + 1 for p in parts])
        self.ends.append(self.ends[-1][-1] + np.searchsorted(np.cumsum(self.bytes[ids]), upto) + 1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` after one another, each text's followed by ``END``, and where each text ends."""
        if len(self.known) > REMEMBERED:
            self.forget()
        double = pc.match_substring_regex(texts, r"\s\s|\s$").to_numpy(zero_copy_only=False).astype(bool)
        split = pc.split_pattern(pc.if_else(pa.array(double), "", texts), " ")
        coded = split.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        self.learn([p for p in distinct if p not in self.known])
        self.ids, self.ends = [np.concatenate(self.ids)], [np.concatenate(self.ends)]
        place = np.fromiter((self.known[p] for p in distinct), np.int64, len(distinct))
        codes = place[coded.indices.to_numpy(zero_copy_only=False)]
        first = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))[:-1]]).astype(np.int64)
        # The first part has no space before it; texts with white space in a row are encoded as they are.
        heads = pc.if_else(pa.array(double), texts, pc.list_element(split, 0)).to_pylist()
        own = self.plain(heads)
        lengths = self.ends[0][codes + 1] - self.ends[0][codes]
        starts = self.ends[0][codes]
        lengths[first] = 0
        sizes = np.add.reduceat(lengths, first) + [len(o) + 1 for o in own]
        ends = np.cumsum(sizes)
        out = np.full(ends[-1], END, np.uint32)
        at = np.cumsum(lengths) - lengths
        text_of = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(codes))))
        before = at[first]
        shift = (ends - sizes + [len(o) for o in own])[text_of] - before[text_of] + at  # where each part goes
        within = np.arange(int(lengths.sum())) - np.repeat(at, lengths)
        out[np.repeat(shift, lengths) + within] = self.ids[0][np.repeat(starts, lengths) + within]
        for start, ids in zip(ends - sizes, own):
            out[start : start + len(ids)] = ids
        return out, ends


def _blocks(batches, encoder: _Encoder, tokens: int):
    """Blocks of at least ``tokens`` tokens, but for the last: document ids, lengths and all token ids."""
    doc_ids, lengths, ids, held = [], [], [], 0
    for batch in text_slices(batches, 2 << 20):
        coded, ends = encoder.encode(pc.fill_null(batch["text"], ""))
        doc_ids.append(batch["doc_id"])
        lengths.append(np.diff(ends, prepend=0))
        ids.append(coded)
        held += len(coded)
        if held >= tokens:
            yield pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(ids)
            doc_ids, lengths, ids, held = [], [], [], 0
    if held:
        yield pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(ids)


def combinations(window: int, counts: np.ndarray, most: int = 4096) -> np.ndarray:
    """Triples of lengths that sum to ``window``; a first length of 0 makes it a pair.

    All pairs are listed; triples take the lengths that occur most often, up to ``most`` rows in all.
    """
    half = np.arange(1, window // 2 + 1)
    pairs = np.stack([np.zeros_like(half), half, window - half], axis=1)
    common = np.argsort(-counts[1:], kind="stable")[:256] + 1
    a, b = np.meshgrid(common, common, indexing="ij")
    triples = np.stack([a.ravel(), b.ravel(), window - a.ravel() - b.ravel()], axis=1)
    triples = triples[(triples[:, 0] <= triples[:, 1]) & (triples[:, 1] <= triples[:, 2])]
    weight = np.minimum.reduce([counts[triples[:, i]] for i in range(3)])
    triples = triples[np.argsort(-weight, kind="stable")][: most - len(pairs)]
    every = np.concatenate([pairs, triples])
    return every[(np.where(every > 0, counts[every], 1) > 0).all(axis=1)]


def repeats(rows: np.ndarray, counts: np.ndarray, rounds: int = 20) -> np.ndarray:
    """How often to use each combination: non-negative least squares against ``counts``, rounded down.

    Solved by coordinate descent; then scaled back wherever rounding would use a length too often.
    """
    left, x = counts.astype(float).tolist(), [0.0] * len(rows)
    used = [sorted(Counter(n for n in row if n).items()) for row in rows.tolist()]
    norms = [sum(times * times for _, times in u) for u in used]
    for _ in range(rounds):
        moved = 0.0
        for k, u in enumerate(used):
            step = max(-x[k], sum(left[n] * times for n, times in u) / norms[k])
            if step:
                x[k] += step
                for n, times in u:
                    left[n] -= step * times
                moved = max(moved, abs(step))
        if moved < 0.1:
            break
    stock, whole = counts.tolist(), [0] * len(rows)
    order = sorted(range(len(rows)), key=lambda k: -x[k])
    for most in ([int(n) for n in x], [int(counts.sum())] * len(rows)):  # then what rounding left
        for k in order:
            more = min(most[k], *(stock[n] // times for n, times in used[k]))
            whole[k] += more
            for n, times in used[k]:
                stock[n] -= more * times
    return np.array(whole, np.int64)


def plan_windows(counts: np.ndarray, window: int) -> dict:
    """Where the n-th rest of each length goes.

    ``length``, ``rank``, ``sequence`` and ``offset`` say from which rank on the rests of a length go
    to consecutive sequences from ``sequence`` on, at ``offset``. From rank ``loose[length]`` on they are
    laid end to end, starting at token ``laid[length]`` after ``used`` sequences.
    """
    rows = combinations(window, counts)
    whole = repeats(rows, counts)
    taken, sequence, out = np.zeros(window, np.int64), 0, []
    for row, times in zip(rows[whole > 0], whole[whole > 0]):
        offset = 0
        for length in row[row > 0]:
            out.append((int(length), int(taken[length]), sequence, offset))
            taken[length] += times
            offset += int(length)
        sequence += int(times)
    left = counts - taken
    left[0] = 0
    size = left * np.arange(window)
    out = np.array(sorted(out), dtype=np.int64).reshape(-1, 4)
    return {"length": out[:, 0], "rank": out[:, 1], "sequence": out[:, 2], "offset": out[:, 3], "loose": taken,
            "laid": np.cumsum(size) - size, "used": sequence, "all": sequence - int(-size.sum() // window)}


def pack(docs: DataFrame, vocabulary: str, window: int = 1024, block: int = 2048) -> DataFrame:
    """Pieces of all ``docs`` (doc_id, text) with their place in sequences of at most ``window`` tokens.

    Each row has the piece's token ``ids`` (little-endian 32-bit), ``doc_id``, ``start`` in its document,
    ``length``, ``doc_tokens``, ``sequence_id`` and ``offset`` there. ``vocabulary`` has the ranks of a
    byte-level tokenizer, one in a line after its token in base 64. Null texts count as empty and have the
    end id alone; rows that repeat an id are packed each for itself; an empty table gives no rows.

    Each partition is packed by itself, in blocks of at least ``block`` windows, so nothing is shuffled. Only
    the last sequence of a block has room left. Sequence ids are distinct but have gaps between partitions.
    """
    ready(docs.sparkSession)

    def place(batches):
        from pyspark import TaskContext

        sequence, encoder = TaskContext.get().partitionId() << 32, _Encoder(vocabulary)
        try:
            for doc_ids, sizes, ids in _blocks(batches, encoder, block * window):
                plan = plan_windows(np.bincount(sizes % window, minlength=window), window)
                yield from _pieces(doc_ids, sizes, ids, plan, window, sequence)
                sequence += plan["all"] + int((sizes // window).sum())
        finally:
            encoder = None
            give_back()

    return docs.select("doc_id", "text").mapInArrow(
        place, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def _pieces(doc_ids: pa.Array, sizes: np.ndarray, ids: np.ndarray, plan: dict, window: int, sequence_id: int):
    """The pieces of one block of documents, in sequences from ``sequence_id`` on."""
    full, rest = sizes // window, sizes % window
    doc = np.repeat(np.arange(len(sizes)), full)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(full) - full, full)
    parts = [(doc, nth * window, np.full(len(doc), window), plan["all"] + np.arange(len(doc)),
              np.zeros(len(doc), np.int64))]

    order = np.argsort(rest, kind="stable")
    order = order[rest[order] > 0]
    length = rest[order]
    rank = np.arange(len(order)) - np.searchsorted(length, length)
    start = full[order] * window
    fits = rank < plan["loose"][length]
    span = np.int64(1) << 44
    at = np.searchsorted(plan["length"] * span + plan["rank"], length[fits] * span + rank[fits], side="right") - 1
    parts.append((order[fits], start[fits], length[fits], plan["sequence"][at] + rank[fits] - plan["rank"][at],
                  plan["offset"][at]))

    doc, start, length = order[~fits], start[~fits], length[~fits]
    laid = plan["laid"][length] + (rank[~fits] - plan["loose"][length]) * length
    head = np.minimum(length, window - laid % window)
    parts.append((doc, start, head, plan["used"] + laid // window, laid % window))
    cut = head < length
    parts.append((doc[cut], (start + head)[cut], (length - head)[cut], plan["used"] + laid[cut] // window + 1,
                  np.zeros(int(cut.sum()), np.int64)))

    doc, start, length, sequence, offset = (np.concatenate(x).astype(np.int64) for x in zip(*parts))
    first = (np.cumsum(sizes) - sizes)[doc] + start
    data = memoryview(ids.astype("<u4").tobytes())
    for i in range(0, len(doc), 1024):
        s = slice(i, i + 1024)
        yield pa.RecordBatch.from_pydict({
            "doc_id": doc_ids.take(pa.array(doc[s])).cast(pa.int64()), "start": start[s], "length": length[s],
            "ids": pa.array([data[4 * a : 4 * (a + n)] for a, n in zip(first[s], length[s])], pa.binary()),
            "doc_tokens": sizes[doc[s]], "sequence_id": sequence_id + sequence[s], "offset": offset[s]})


def whole_sequences(pieces: DataFrame) -> DataFrame:
    """The sequences of :func:`pack`, one row each, ready to train on.

    ``tokens`` has the ids in order, and ``pieces`` says which stretch of which document they come from, so that a
    model can be kept from looking at the document before. A sequence has at most one window of tokens, so groups are
    small. An empty table gives no rows.
    """
    parts = pieces.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))).alias("parts"))
    joined = parts.select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda so_far, part: F.concat(so_far, part["ids"])).alias("data"),
        F.transform("parts", lambda p: F.struct(p["doc_id"].alias("doc_id"), p["start"].alias("start"), p["length"].alias("length"))
                    ).alias("pieces"))

    def unpack(batches):
        for batch in batches:
            data = batch["data"]
            ends = np.cumsum([0, *pc.binary_length(data).to_pylist()]) // 4
            tokens = pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(data.to_pylist()), "<i4"))
            yield pa.RecordBatch.from_arrays([batch["sequence_id"], tokens, batch["pieces"]], ["sequence_id", "tokens", "pieces"])

    return joined.mapInArrow(
        unpack, "sequence_id long, tokens array<int>, pieces array<struct<doc_id: bigint, start: bigint, length: bigint>>")


def vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """The tokenizer file ``name`` of ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_pieces(docs: DataFrame) -> DataFrame:
    """Pieces of ``docs`` in windows of 1,024 tokens, with a checksum of each piece's ids."""
    return pack(docs, vocabulary()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of the whole table of documents."""
    return document_pieces(table(spark, folder, "documents"))
