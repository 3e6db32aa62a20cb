"""Joining documents whose sets of word n-grams overlap, and grouping what the join links.

Documents with equal sets are one from the start. Put in one order, rare ones first, the n-grams of two sets that are
similar enough have neighbours in common near the start, so sets without such a partner leave early. Single n-grams
would do as well, but long texts have them in common by chance or from quotations, and the more texts there are, the
larger the groups that this connects. The others meet in tiles of similar size.
There, bitmaps of hashed n-grams bound each overlap from above, and sorted arrays give the exact one where
the bound allows a link.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.common import hashed, ready, stored, table, text_slices, words
from rillflow.llm.components import components

#: N-grams that count as common. They come last when a set's rarest are chosen; this changes the speed, not the result.
COMMON = 300_000
#: Percent of a set's n-grams by which its choice of rare ones is longer than one shared choice needs.
MORE = 5
#: Sets of one group that are compared in one place.
TILE = 2000
#: 64-bit words of a bitmap.
BITMAP = 16
#: Shares and factors below are whole percent, so that no rounding moves a limit.
PERCENT = 100


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def shingles(text: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct n-grams, ascending, and where each text's start and end.

    A text of fewer than ``width`` words has all of them as its only n-gram; one without words has none.
    """
    bounds, codes, distinct = words(text)
    word = hashed(distinct)[codes] if len(codes) else np.empty(0, np.uint64)
    factor = np.uint64(0x9E3779B97F4A7C15)
    rolled = np.zeros(max(0, len(word) - width + 1), np.uint64)
    for j in range(width):
        rolled = rolled * factor + word[j : j + len(rolled)]
    rolled = _mix(rolled)
    parts, ends = [], [0]
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= width:
            own = np.sort(rolled[start : end - width + 1])
            own = own[np.append(True, own[1:] != own[:-1])]
        else:
            own = word[start:end]
            for _ in range(len(own) - 1):
                own = np.append(own[:1] * factor + own[1:2] + np.uint64(len(own)), own[2:])
            own = _mix(own + np.uint64(1))
        parts.append(own)
        ends.append(ends[-1] + len(own))
    return (np.concatenate(parts) if parts else rolled[:0]), np.array(ends, np.int64)


def _set_ids(grams: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 63-bit number for each distinct set."""
    total = np.append(np.uint64(0), np.cumsum(_mix(grams + np.uint64(0x632BE59BD9B4E019)), dtype=np.uint64))
    return (_mix(total[ends[1:]] - total[ends[:-1]] + np.diff(ends).astype(np.uint64)) >> np.uint64(1)).astype(np.int64)


def _once(ids: np.ndarray, grams: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Without repeated and empty sets: places of those that stay, their n-grams, and the place of each n-gram's set."""
    first = np.unique(ids, return_index=True)[1]
    keep = np.zeros(len(ids), bool)
    keep[first] = True
    keep &= np.diff(ends) > 0
    owner = np.repeat(np.arange(len(ids)), np.diff(ends))
    inside = keep[owner]
    return np.flatnonzero(keep), grams[inside], owner[inside]


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """Blocks with each document's id, number of n-grams and set, and the n-grams that several sets of the block hold."""
    def measure(batches):
        for batch in text_slices(batches, 8 << 20):
            grams, ends = shingles(batch["text"], width)
            ids = _set_ids(grams, ends)
            gram, times = np.unique(_once(ids, grams, ends)[1], return_counts=True)
            yield pa.RecordBatch.from_pydict({
                "doc_ids": pa.array([batch["doc_id"].to_pylist()], pa.list_(pa.int64())),
                "sizes": pa.array([np.diff(ends)], pa.list_(pa.int64())), "sets": pa.array([ids], pa.list_(pa.int64())),
                "shared": pa.array([gram[times > 1].view(np.int64)], pa.list_(pa.int64())),
                "times": pa.array([times[times > 1]], pa.list_(pa.int64()))})

    return docs.select("doc_id", "text").mapInArrow(
        measure, "doc_ids array<long>, sizes array<long>, sets array<long>, shared array<long>, times array<long>")


def _rarest(docs: DataFrame, width: int, least: int, common: np.ndarray, buckets: int) -> DataFrame:
    """Neighbours among the rarest n-grams of each set, as one hash for each pair, packed by bucket.

    Of two sets with a link, one lacks at most ``(1 - least) * n`` n-grams of the other. Each of these parts two pairs of
    neighbours, so that ``2 * (1 - least) * n + m`` pairs from each set have ``m`` in common. Sets that may overlap by less
    than three quarters can be too small for that many pairs; then single n-grams are chosen, half as many.
    """
    run = 2 if 4 * least >= 3 * PERCENT else 1
    order = np.argsort(common)
    rank = (len(common) - order).astype(np.uint64)  # the most frequent last
    common = common[order]
    maybe = np.zeros(1 << 20, bool)
    maybe[(common >> np.uint64(44)).astype(np.int64)] = True

    def choose(batches):
        for batch in text_slices(batches, 2 << 20):  # ranking takes many times the size of a slice
            grams, ends = shingles(batch["text"], width)
            ids, sizes = _set_ids(grams, ends), np.diff(ends)
            _, grams, owner = _once(ids, grams, ends)
            place = np.zeros(len(grams), np.uint64)
            check = np.flatnonzero(maybe[(grams >> np.uint64(44)).astype(np.int64)])
            if len(common) and len(check):
                at = np.minimum(np.searchsorted(common, grams[check]), len(common) - 1)
                place[check] = np.where(common[at] == grams[check], rank[at], 0)
            # By set, then rare before common, then by hash; the hashes of a set ascend already.
            moved = np.flatnonzero(np.isin(owner, owner[place > 0]))
            by = moved[np.lexsort((grams[moved], place[moved], owner[moved]))]
            grams[moved] = grams[by]
            within = np.arange(len(owner)) - np.searchsorted(owner, owner)
            n = sizes[owner]
            chosen = within <= run * (PERCENT - least) * n // PERCENT + MORE * n // PERCENT
            if run == 2:
                chosen[:-1] &= owner[1:] == owner[:-1]
                chosen[-1:] = False
                grams = _mix(grams * np.uint64(0x9E3779B97F4A7C15) + np.roll(grams, -1))
            grams, sets, n = grams[chosen], ids[owner[chosen]], n[chosen]
            bucket = (grams % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            for b in np.flatnonzero(np.diff(cuts)):
                own = order[cuts[b] : cuts[b + 1]]
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array([b], pa.int32()), "grams": pa.array([grams[own].tobytes()], pa.binary()),
                    "sets": pa.array([sets[own].tobytes()], pa.binary()),
                    "sizes": pa.array([n[own].astype(np.int32).tobytes()], pa.binary())})

    return docs.select("text").mapInArrow(choose, "bucket int, grams binary, sets binary, sizes binary")


def _stars(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """The links ``a`` - ``b`` as one link from each node to the smallest that it is connected with."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    root, a, b = np.arange(len(nodes)), place[: len(a)], place[len(a) :]
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    hung = root != np.arange(len(nodes))
    return pd.DataFrame({"a": nodes[hung], "b": nodes[root[hung]]})


def _suspects(least: int):
    """Of one bucket: what links sets that share a choice and are neighbours by size, close enough for a link.

    A row with the same set twice has the number of its choices that other sets hold too.
    """
    def pair(found: pd.DataFrame) -> pd.DataFrame:
        grams, sets, sizes = (np.frombuffer(b"".join(found[c]), kind) for c, kind in (
            ("grams", np.uint64), ("sets", np.int64), ("sizes", np.int32)))
        order = np.lexsort((sets, sizes, grams))
        grams, sets, sizes = grams[order], sets[order], sizes[order].astype(np.int64)
        near = (grams[1:] == grams[:-1]) & (sets[1:] != sets[:-1]) & (PERCENT * sizes[:-1] >= least * sizes[1:])
        links = _stars(sets[1:][near], sets[:-1][near])
        held, times = np.unique(sets[np.append(near, False) | np.append(False, near)], return_counts=True)
        return pd.concat([links.assign(times=0), pd.DataFrame({"a": held, "b": held, "times": times})])

    return pair


def linked(sets: np.ndarray, grams: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever sets overlap by ``least`` percent, directly or over others.

    A set that is linked to a group isn't compared with others of that group, so many near copies of one
    text take one comparison each.
    """
    sizes = np.array([len(g) for g in grams])
    order = np.argsort(sizes, kind="stable")
    sets, grams, sizes = sets[order], [grams[i] for i in order], sizes[order]
    bits = np.zeros((len(sets), BITMAP), np.uint64)
    for i, own in enumerate(grams):
        at = (own % np.uint64(64 * BITMAP)).astype(np.int64)
        np.bitwise_or.at(bits[i], at >> 6, np.uint64(1) << (at & 63).astype(np.uint64))
    a, b, left = [], [], np.arange(len(sets))
    while len(left):
        group, left = [left[0]], left[1:]
        while group and len(left):
            i = group.pop()
            # Each bit that the other set lacks stands for at least one n-gram that it lacks.
            close = left[(PERCENT * sizes[left] >= least * sizes[i]) & (PERCENT * sizes[i] >= least * sizes[left])]
            most = sizes[i] - np.bitwise_count(bits[i] & ~bits[close]).sum(axis=1, dtype=np.int64)
            close = close[PERCENT * most >= least * (sizes[i] + sizes[close] - most)]
            hits = []
            for j in close:
                at = np.minimum(np.searchsorted(grams[i], grams[j]), sizes[i] - 1)
                shared = int((grams[i][at] == grams[j]).sum())
                if PERCENT * shared >= least * (sizes[i] + sizes[j] - shared):
                    hits.append(j)
            a += [sets[i]] * len(hits)
            b += sets[hits].tolist()
            group += hits
            left = left[~np.isin(left, hits)]
    return np.array(a, np.int64), np.array(b, np.int64)


def _tiles(suspects: DataFrame, least: int) -> DataFrame:
    """``suspects`` (set, doc_id, root, size) with the tiles in which each set is compared.

    A group of up to ``TILE`` sets is one tile. A larger one is cut into bands of size, and bands into
    blocks; blocks of the same or the next band share a tile, two at a time. A band is so wide that sets which
    overlap by ``least`` percent are never further apart.
    """
    band = F.floor(F.log("size") / F.log(F.lit(max(1.25, PERCENT / least)))).cast("int")
    banded = suspects.withColumn("band", band)
    counts = banded.groupBy("root", "band").count()
    total = counts.groupBy("root").agg(F.sum("count").alias("all"))
    blocks = stored(counts.join(total, "root").where(F.col("all") > TILE).select(
        "root", "band", F.ceil(F.col("count") / (TILE // 2)).cast("int").alias("blocks")), "tile_blocks")
    near = blocks
    for name, step in (("above", 1), ("below", -1)):
        other = blocks.select("root", (F.col("band") - step).alias("band"), F.col("blocks").alias(name))
        near = near.join(other, ["root", "band"], "left")
    joined = banded.join(near, ["root", "band"], "left")
    own = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    pairs = lambda n, low, high: F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.struct(low(i).alias("low"), high(i).alias("high")))
    block = lambda b, i: b * 1_000_000 + i
    here, b = F.col("own"), F.col("band")
    joined = joined.withColumn("own", own)
    nowhere = F.array().cast("array<struct<low:int,high:int>>")
    tiles = F.concat(
        pairs(F.col("blocks"), lambda i: block(b, F.least(here, i)), lambda i: block(b, F.greatest(here, i))),
        F.coalesce(pairs(F.col("above"), lambda i: block(b, here), lambda i: block(b + 1, i)), nowhere),
        F.coalesce(pairs(F.col("below"), lambda i: block(b - 1, i), lambda i: block(b, here)), nowhere))
    whole = F.array(F.struct(F.lit(-1).alias("low"), F.lit(-1).alias("high")))
    return joined.select("set", "doc_id", "root", F.explode(F.coalesce(tiles, whole)).alias("tile")).select(
        "set", "doc_id", F.xxhash64("root", "tile").alias("tile"))


def near_copies(docs: DataFrame, width: int = 5, least: int = 80) -> DataFrame:
    """Groups of ``docs`` (doc_id, text) that links connect: doc_id, n_shingles, component_id.

    Two documents are linked if their sets of distinct n-grams of ``width`` words overlap by at least ``least``
    percent of their union. Words ignore the case of A to Z. A text of fewer words is one n-gram; null and
    empty texts have none and no links. ``component_id`` is the smallest doc_id that links lead to. Rows that
    repeat an id each count, those without an id for themselves; an empty table gives no rows. Sets are told apart by 64-bit hashes.
    """
    ready(docs.sparkSession)
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(max(64, size >> 24))
    blocks = stored(_sets(docs, width), "shingle_sets")
    common = blocks.select(F.explode(F.arrays_zip("shared", "times")).alias("g")).groupBy("g.shared").agg(
        F.sum("g.times").alias("times")).orderBy(F.desc("times"), "shared").limit(COMMON).collect()
    common = np.array([r.shared for r in common], np.int64).view(np.uint64)
    suspects = _rarest(docs, width, least, common, buckets).groupBy("bucket").applyInPandas(
        _suspects(least), "a long, b long, times long")
    suspects = stored(suspects, "suspect_links")
    groups = components(suspects.where("a != b").select("a", "b"))
    held = suspects.where("a = b").groupBy("a").agg(F.sum("times").alias("times"))

    each = blocks.select(F.explode(F.arrays_zip("doc_ids", "sizes", "sets")).alias("d")).select(
        F.col("d.doc_ids").alias("doc_id"), F.col("d.sizes").alias("size"), F.col("d.sets").alias("set"))
    firsts = each.where("size > 0").groupBy("set").agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"))
    there = groups.join(firsts, groups["node"] == firsts["set"]).join(held, F.col("set") == F.col("a"))
    # A partner has at least the share ``least`` of the set's n-grams, and so much of what makes its choice longer.
    enough = 1 + F.floor(F.col("size") * MORE * least / PERCENT**2)
    there = stored(there.where(F.col("times") >= enough).select("set", "root", "size", "doc_id"), "suspects")
    tiles = _tiles(there, least)

    def read(batches):
        for batch in text_slices(batches):
            grams, ends = shingles(batch["text"], width)
            own = np.flatnonzero(_set_ids(grams, ends) == batch["set"].to_numpy())  # an id may have several texts
            packed = pa.array([grams[ends[i] : ends[i + 1]].tobytes() for i in own], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch[c].take(pa.array(own)) for c in ("set", "tile")), packed],
                                             ["set", "tile", "grams"])

    texts = docs.select("doc_id", "text").join(tiles, "doc_id").select("set", "tile", "text")

    def compare(found: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, tile in found.groupby("tile"):
            tile = tile.drop_duplicates("set")
            a, b = linked(tile["set"].to_numpy(), [np.frombuffer(g, np.uint64) for g in tile["grams"]], least)
            links.append(_stars(a, b))
        return pd.concat(links)

    compared = texts.mapInArrow(read, "set long, tile long, grams binary").withColumn("bucket", F.pmod("tile", F.lit(buckets)))
    links = stored(compared.groupBy("bucket").applyInPandas(compare, "a long, b long"), "near_copy_links")
    roots = components(links).join(firsts, F.col("node") == F.col("set")).select("set", "root", "doc_id")
    smallest = roots.groupBy("root").agg(F.min("doc_id").alias("least"))
    of_set = stored(roots.join(smallest, "root").select("set", "least"), "near_copy_groups")
    # Copies of one text are a group of their own, with or without other links.
    alone = firsts.select("set", F.col("doc_id").alias("first"))
    known = alone.join(of_set, "set", "left").select("set", F.coalesce("least", "first").alias("component"))
    return each.join(known, "set", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component")).otherwise(
            F.col("doc_id")).alias("component_id"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies(table(spark, folder, "documents"))
