"""Removing lines that many documents share, by an index of perfect hashes.

Every distinct line that repeats gets a slot in one of many small indexes, without its text: a
minimal perfect hash leads to a fingerprint, the number of documents that hold the line, and the
smallest of their ids. Documents send the hashes of their lines, packed in arrays, to the indexes
and get back which ones to drop; the lines themselves never move.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.llm.common import hashed, ready, stored, table, text_slices, with_results

#: Hashes of lines that one index is planned for.
SHARD_LINES = 1_000_000


def _mixed(hashes: np.ndarray, level: int) -> np.ndarray:
    """Another hash of each hash, for each level."""
    x = hashes + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """A minimal perfect hash of distinct keys, each a pair of 64-bit numbers: their slots are 0 to n - 1.

    Each level is a table of bits, twice as long as the keys that are left. A key that is alone at its
    place sets the bit; the others go to the next level. A key's slot is the number of bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        totals = np.cumsum([0, *[int(bits.sum()) for bits in levels]])
        self.before = [total + np.cumsum(bits, dtype=np.int64) - 1 for total, bits in zip(totals, levels)]

    @staticmethod
    def place(h: np.ndarray, p: np.ndarray, level: int, size: int) -> np.ndarray:
        return (_mixed(h ^ _mixed(p, level), level) % np.uint64(size)).astype(np.int64)

    @classmethod
    def of(cls, h: np.ndarray, p: np.ndarray) -> PerfectHash:
        levels = []
        while len(h):
            place = cls.place(h, p, len(levels), 2 * len(h))
            levels.append(np.bincount(place, minlength=2 * len(h)) == 1)
            left = ~levels[-1][place]
            h, p = h[left], p[left]
        return cls(levels)

    def dump(self) -> list[bytes]:
        return [len(bits).to_bytes(8, "little") + np.packbits(bits).tobytes() for bits in self.levels]

    @classmethod
    def load(cls, dumped: list[bytes]) -> PerfectHash:
        return cls([np.unpackbits(np.frombuffer(d, np.uint8, offset=8), count=int.from_bytes(d[:8], "little")).astype(bool)
                    for d in dumped])

    def slots(self, h: np.ndarray, p: np.ndarray) -> np.ndarray:
        """Each key's slot. Keys that were not among those hashed get any slot, or -1."""
        out, left = np.full(len(h), -1, np.int64), np.arange(len(h))
        for level, (bits, before) in enumerate(zip(self.levels, self.before)):
            place = self.place(h[left], p[left], level, len(bits))
            found = bits[place]
            out[left[found]] = before[place[found]]
            left = left[~found]
        return out


def line_keys(text: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray, pa.Array]:
    """Lines of each text: the text each belongs to, the lines, the code of each one's key, and the keys.

    A key is the line without white space around it, with A to Z in lower case.
    """
    split = pc.split_pattern(pc.fill_null(text, ""), "\n")
    lines = split.flatten()
    owner = np.repeat(np.arange(len(text)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    coded = pc.ascii_lower(pc.ascii_trim_whitespace(lines)).dictionary_encode()
    return owner, lines, coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def _line_hashes(docs: DataFrame, shards: int, parts: int, least: int) -> DataFrame:
    """Hashes of the lines of at least ``least`` characters, packed by index shard.

    ``hashes``, ``prints`` and ``docs`` have an entry for each line and document; ``one_*`` an entry for
    each line, with the number of documents and the smallest id.
    """
    def pack(batches):
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        for n, batch in enumerate(text_slices(batches, 8 << 20)):
            owner, _, codes, keys = line_keys(batch["text"])
            long = pc.greater_equal(pc.utf8_length(keys), least).to_numpy(zero_copy_only=False).astype(bool)
            first, second = hashed(keys), hashed(keys, "fedcba9876543210")
            pairs = pd.DataFrame({"code": codes, "doc": batch["doc_id"].to_numpy(zero_copy_only=False)[owner]})
            pairs = pairs[long[codes]].drop_duplicates()
            h, p, doc = first[pairs.code], second[pairs.code], pairs.doc.to_numpy(np.int64)
            order = np.lexsort((doc, p, h, h % np.uint64(shards)))
            h, p, doc = h[order], p[order], doc[order]
            shard = (h % np.uint64(shards)).astype(np.int64)
            new = np.flatnonzero(np.r_[True, (h[1:] != h[:-1]) | (p[1:] != p[:-1])]) if len(h) else np.empty(0, np.int64)
            held = np.diff(np.append(new, len(h)))
            for s in np.unique(shard):
                a, b = np.searchsorted(shard, [s, s + 1])
                u, v = np.searchsorted(new, [a, b])
                one = new[u:v]
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([s], pa.int32()), "part": pa.array([(part + n) % parts], pa.int32()),
                    **{k: pa.array([x.tobytes()], pa.binary()) for k, x in (
                        ("hashes", h[a:b]), ("prints", p[a:b]), ("docs", doc[a:b]), ("one_hashes", h[one]),
                        ("one_prints", p[one]), ("one_docs", doc[one]), ("one_held", held[u:v].astype(np.int64)))}})

    return docs.select("doc_id", "text").mapInArrow(
        pack, "shard int, part int, hashes binary, prints binary, docs binary, "
              "one_hashes binary, one_prints binary, one_docs binary, one_held binary")


def _joined(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def _index(found: pd.DataFrame) -> pd.DataFrame:
    """One shard's arrays for the lines that at least two documents hold, in the order of their slots."""
    lines = pd.DataFrame({"h": _joined(found.one_hashes, np.uint64), "p": _joined(found.one_prints, np.uint64),
                          "doc": _joined(found.one_docs, np.int64), "held": _joined(found.one_held, np.int64)})
    lines = lines.groupby(["h", "p"], as_index=False).agg({"doc": "min", "held": "sum"})
    lines = lines[lines.held > 1]
    h, p = lines.h.to_numpy(), lines.p.to_numpy()
    perfect = PerfectHash.of(h, p)
    slots, arrays = perfect.slots(h, p), {}
    for name in ("p", "doc", "held"):
        arrays[name] = np.empty(len(lines), lines[name].dtype)
        arrays[name][slots] = lines[name]
    return pd.DataFrame({"shard": [found.shard.iloc[0]], "levels": [perfect.dump()], "prints": [arrays["p"].tobytes()],
                         "held": [arrays["held"].tobytes()], "first_docs": [arrays["doc"].tobytes()]})


def _probe(lines: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    """The lines to drop: those that the index knows from a document with a smaller id."""
    if not len(lines) or not len(index):
        return pd.DataFrame({"doc": np.empty(0, np.int64), "line": np.empty(0, np.int64)})
    row = index.iloc[0]
    prints, first = np.frombuffer(row["prints"], np.uint64), np.frombuffer(row["first_docs"], np.int64)
    h, p, doc = _joined(lines.hashes, np.uint64), _joined(lines.prints, np.uint64), _joined(lines.docs, np.int64)
    slots = PerfectHash.load(list(row["levels"])).slots(h, p)
    known = slots >= 0
    known[known] = prints[slots[known]] == p[known]
    drop = known.copy()
    drop[known] = first[slots[known]] != doc[known]
    return pd.DataFrame({"doc": doc[drop], "line": h[drop].view(np.int64)})


def repeated_lines(docs: DataFrame, least: int = 10, shard_lines: int = SHARD_LINES, parts: int = 16) -> DataFrame:
    """For each document that loses lines, the hashes of those lines (doc, drop).

    A line of very many documents has entries in all ``parts`` of its shard, and each part probes its
    own copy of the shard's index.
    """
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    lines = stored(_line_hashes(docs.where("doc_id is not null"), max(16, size // (100 * shard_lines)), parts, least),
                   "line_hashes")
    index = stored(lines.select("shard", "one_hashes", "one_prints", "one_docs", "one_held").groupBy("shard").applyInPandas(
        _index, "shard int, levels array<binary>, prints binary, held binary, first_docs binary"), "line_index")
    copies = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    drops = lines.select("shard", "part", "hashes", "prints", "docs").groupBy("shard", "part").cogroup(
        copies.groupBy("shard", "part")).applyInPandas(_probe, "doc long, line long")
    return drops.groupBy("doc").agg(F.collect_list("line").alias("drop"))


def drop_repeated_lines(docs: DataFrame, least: int = 10) -> DataFrame:
    """``docs`` without the lines that a document with a smaller ``doc_id`` holds too.

    Lines are compared without white space around them and without regard to the case of A to Z; those
    of fewer than ``least`` characters stay. All columns stay, ``text`` with the lines that are left, and
    ``n_lines`` (before) and ``n_dropped`` follow. A null text counts as one empty line and becomes
    empty. Rows without an id stay whole; rows that repeat an id count as one document.
    """
    ready(docs.sparkSession)
    others = F.struct(*[docs[f"`{c}`"] for c in docs.columns if c != "text"]).alias("row")
    drops = repeated_lines(docs, least)
    joined = docs.select(others, F.col("doc_id").alias("of"), "text").join(
        drops, F.col("of") == F.col("doc"), "left").select("row", "text", "drop")

    def apply(batches):
        for batch in text_slices(batches, 8 << 20):
            owner, lines, codes, keys = line_keys(batch["text"])
            drop = batch["drop"]
            # A line and its document as one number.
            own = hashed(keys)[codes] ^ _mixed(owner.astype(np.uint64), 1)
            of = np.repeat(np.arange(len(drop)), pc.fill_null(pc.list_value_length(drop), 0).to_numpy(zero_copy_only=False))
            gone = np.isin(own, drop.flatten().to_numpy(zero_copy_only=False).view(np.uint64) ^ _mixed(of.astype(np.uint64), 1))
            n_lines = np.bincount(owner, minlength=len(batch))
            n_dropped = np.bincount(owner[gone], minlength=len(batch))
            ends = np.append(0, np.cumsum(n_lines - n_dropped)).astype(np.int32)
            text = pc.binary_join(pa.ListArray.from_arrays(ends, lines.filter(pa.array(~gone))), "\n")
            yield pa.RecordBatch.from_arrays([batch["row"], text, pa.array(n_lines), pa.array(n_dropped)],
                                             ["row", "text", "n_lines", "n_dropped"])

    schema = T.StructType([joined.schema["row"], *T.StructType.fromDDL("text string, n_lines long, n_dropped long")])
    return with_results(joined.mapInArrow(apply, schema), "text", "n_lines", "n_dropped", order=docs.columns)


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines every document has and loses, with a checksum of what stays."""
    return drop_repeated_lines(table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
