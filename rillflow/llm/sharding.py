"""Balanced shards by histogram sort.

Rows are ordered by a hash of their text and then of their id. The places where
the order is cut come from exact byte counts: each round counts the bytes below
evenly spaced candidate keys, keeps the candidates that are close enough to a
wanted share, and spaces the next candidates inside the remaining gaps. Only then
do the rows move, once.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.llm.common import stored, table, whole_row, with_results

#: Hexadecimal digits of the sort key that the candidates of each round spell out; 16 are the text's.
DIGITS = (3, 6, 9, 12, 14, 16, 19, 22, 25, 28, 30, 32)


def sort_key(text: Column, row_id: Column) -> Column:
    """32 hexadecimal digits: equal texts are neighbours, and their ids order them."""
    return F.concat(*[F.lpad(F.hex(F.xxhash64(c)), 16, "0") for c in (F.coalesce(text, F.lit("")), row_id)])


def splitters(sized: DataFrame, wanted: list[tuple[float, float]]) -> list[tuple[str, int]]:
    """Keys that have about the ``wanted`` bytes of ``sized`` (key, size) below them, and the exact bytes.

    ``wanted`` has ascending pairs of bytes and the error they may have. A round's counts come to
    the driver as at most 4,096 sums for each open cut. A group of equal texts is cut only if
    neither of its edges is close enough.
    """
    found: dict[int, tuple[str, int]] = {}
    open_cuts = {i: ("", 0) for i in range(len(wanted))}
    for digits in DIGITS:
        prefixes = sorted({p for p, _ in open_cuts.values()})
        if not prefixes:
            break
        inside = sized if prefixes == [""] else sized.where(F.substring("key", 1, len(prefixes[0])).isin(prefixes))
        counted = defaultdict(list)
        for bin_key, size in inside.groupBy(F.substring("key", 1, digits)).agg(F.sum("size")).collect():
            counted[bin_key[: len(prefixes[0])]].append((bin_key, size))
        sums = {}
        for prefix, bins in counted.items():
            bins.sort()
            sums[prefix] = bins, [0, *accumulate(size for _, size in bins)]
        for i, (prefix, base) in list(open_cuts.items()):
            if prefix not in sums:  # no rows at all
                found[i] = open_cuts.pop(i)
                continue
            (bins, below), (aim, error) = sums[prefix], wanted[i]
            at = min(max(0, bisect_right(below, aim - base) - 1), len(bins) - 1)
            edges = [(bins[at][0], base + below[at]), (bins[at][0] + "G", base + below[at + 1])]  # G follows all digits
            nearest = min(edges, key=lambda edge: abs(edge[1] - aim))
            if abs(nearest[1] - aim) <= error or digits == DIGITS[-1]:
                found[i] = nearest
                del open_cuts[i]
            else:
                open_cuts[i] = edges[0]
    return [found[i] for i in range(len(wanted))]


def shard_by_bytes(docs: DataFrame, shards: int = 24, tolerance: float = 0.005, pieces: int = 16) -> DataFrame:
    """``docs`` with ``size``, ``shard`` and ``slot``: shards of nearly equal bytes, numbered from 0.

    A row's size is its UTF-8 text and 8 bytes for its id. Rows above the mean size are cut into
    shards first; the cuts of the others make up for what long rows leave uneven. Shards differ from
    an equal share by ``tolerance`` of it, or by about one short row. Equal texts share a shard unless
    they span a cut. Slots count a shard's rows from 0, long rows first, each kind in key order. Each
    kind is sorted as ``pieces`` separate parts of a shard, so that no task holds a whole shard,
    however often one text repeats. Null texts count as empty; rows that repeat an id and text stay
    neighbours; an empty table gives no rows.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    key = sort_key(F.col("text"), F.col("doc_id"))
    sized = stored(docs.select(key.alias("key"), size.alias("size")), "shard_keys")
    total, mean = sized.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.avg("size"), F.lit(0.0))).first()
    long_total = sized.where(F.col("size") > mean).agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]

    def cut(kind: DataFrame, edges: list[float]) -> list[tuple[str, int]]:
        """Cuts at the inner ``edges`` of shards, and looser ones that divide each shard into pieces."""
        exact, loose = tolerance / 2 * total / shards, 0.25 * (edges[-1] - edges[0]) / shards / pieces
        return splitters(kind, [
            (edges[s] + (edges[s + 1] - edges[s]) * p / pieces, loose if p else exact)
            for s in range(shards) for p in range(pieces) if s or p])

    long_cuts = cut(sized.where(F.col("size") > mean), [long_total * s / shards for s in range(shards + 1)])
    short_edges = [0.0]
    for s in range(1, shards):
        left = total * s / shards - long_cuts[s * pieces - 1][1]
        short_edges.append(min(max(left, short_edges[-1]), total - long_total))
    short_cuts = cut(sized.where(F.col("size") <= mean), [*short_edges, total - long_total])

    def part(cuts: list[tuple[str, int]]) -> Column:
        return F.size(F.filter(F.array(*[F.lit(c) for c, _ in cuts]), lambda c: c <= F.col("key")))

    parts = shards * pieces
    # Parts are numbered in slot order: a shard's long rows, its short rows, then the next shard.
    own = F.when(F.col("size") > mean, part(long_cuts)).otherwise(part(short_cuts) + parts)
    shard = F.floor(own % parts / pieces).cast("int")
    numbered = (shard * 2 + F.floor(own / parts)) * pieces + own % pieces
    counts = dict(sized.groupBy(numbered.cast("int").alias("part")).count().collect())
    before = []
    for p in range(2 * parts):
        before.append(before[-1] + counts.get(p - 1, 0) if p % (2 * pieces) else 0)
    keyed = docs.select(whole_row(docs), size.alias("size"), key.alias("key")).withColumn("part", numbered.cast("int"))
    rank = F.row_number().over(Window.partitionBy("part").orderBy("key"))
    first = F.element_at(F.array(*[F.lit(b).cast("long") for b in before]), F.col("part") + 1)
    placed = keyed.select("row", "size", F.floor(F.col("part") / (2 * pieces)).cast("int").alias("shard"),
                          (first + rank - 1).alias("slot"))
    return with_results(placed, "size", "shard", "slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards of equal bytes, with a checksum of the text that went there."""
    return shard_by_bytes(table(spark, folder, "documents")).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
