"""How the words of each source differ from those of its language, and from those of the other sources.

Each task counts the words of its texts with Arrow's own functions and sends one row for each group and word. Words
that enough documents of a language have are kept. Each source then gives every kept word a smoothed share, a whole
number of billionths, and the shares are compared: with the whole language's word by word, and with each other
source's summed over all kept words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.llm.common import ready, stored, table, text_slices

#: What separates words: everything in ASCII but letters.
BETWEEN_WORDS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Words of a shard, and sources that it compares with as many others.
SHARD_WORDS, SHARD_SOURCES = 10_000, 256
SMOOTHING = 5


def word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each word in ``docs`` by ``lang`` and ``source``, and the number of ``documents`` with it.

    Nulls count as ''. Each group also has a row with the empty word, whose ``n`` is 0.
    """
    ready(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(batch["text"], "")), BETWEEN_WORDS)
            flat = words.flatten().dictionary_encode()
            every = pa.table({"doc": pc.list_parent_indices(words), "word": flat.indices})
            in_document = every.group_by(["doc", "word"]).aggregate([([], "count_all")])
            groups = pa.table({"lang": batch["lang"], "source": batch["source"]}).take(in_document["doc"])
            found = groups.append_column("word", in_document["word"]).append_column("n", in_document["count_all"])
            sums = found.group_by(["lang", "source", "word"]).aggregate([("n", "sum"), ([], "count_all")])
            word = pc.take(flat.dictionary, sums["word"])
            yield from pa.table({
                "lang": sums["lang"], "source": sums["source"], "word": word,
                "n": pc.if_else(pc.equal(word, ""), 0, sums["n_sum"]), "documents": sums["count_all"],
            }).combine_chunks().to_batches(max_chunksize=50_000)

    named = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"),
                        F.concat(F.coalesce("text", F.lit("")), F.lit(" ")).alias("text"))
    return named.mapInArrow(count, "lang string, source string, word string, n long, documents long").groupBy(
        "lang", "source", "word").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def billionths(n: Column, of: Column) -> Column:
    """The whole part of 1,000,000,000 * ``n`` / ``of``, exact up to 9 * 10^15: three digits at a time."""
    out, left = F.lit(0).cast("long"), n
    for _ in range(3):
        out, left = out * 1000 + F.call_function("div", left * 1000, of), left * 1000 % of
    return out


def _share(n: Column, total: Column) -> Column:
    return 1 + billionths(n + SMOOTHING, total + SMOOTHING * F.col("words"))


def _distances(shard: pa.Table) -> pa.Table:
    """Summed differences between the shares of two sources over the words of a shard, for all pairs of two tiles.

    A row without a word introduces a source, with the share ``zero`` of a word that it lacks. ``rest`` words of the
    language are in no shard that has rows for them here; the first shard adds their differences.
    """
    lang, first, second = (shard[c][0] for c in ("lang", "first", "second"))
    head = pc.is_null(shard["word"])
    sources = shard.filter(head).sort_by("source")
    rows = shard.filter(pc.invert(head))
    place = pc.index_in(rows["source"], value_set=sources["source"].combine_chunks()).to_numpy()
    word = rows["word"].combine_chunks().dictionary_encode().indices.to_numpy(zero_copy_only=False)
    order = np.argsort(word, kind="stable")
    place, word, share = place[order], word[order], rows["share"].to_numpy()[order]
    zero, tile = sources["zero"].to_numpy(), sources["tile"].to_numpy()
    left, right = np.flatnonzero(tile == first.as_py()), np.flatnonzero(tile == second.as_py())
    n = int(word[-1]) + 1 if len(word) else 0
    absent = sources["words"].to_numpy() if shard["shard"][0].as_py() == 0 else np.zeros(len(zero), np.int64)
    sums = (absent[left][:, None] - n) * np.abs(zero[left][:, None] - zero[right])
    for start in range(0, n, 4096):
        size = min(4096, n - start)
        own = slice(*np.searchsorted(word, [start, start + size]))
        shares = np.repeat(zero[:, None], size, axis=1)
        shares[place[own], word[own] - start] = share[own]
        other = shares[right]
        for k, source in enumerate(left):
            sums[k] += np.abs(other - shares[source]).sum(axis=1)
    a, b = np.repeat(left, len(right)), np.tile(right, len(left))
    a, b, value = a[a != b], b[a != b], sums.ravel()[a != b]
    if first.as_py() != second.as_py():  # a tile met itself both ways already
        a, b, value = np.concatenate([a, b]), np.concatenate([b, a]), np.concatenate([value, value])
    names = sources["source"].combine_chunks()
    return pa.table({"lang": pa.repeat(lang, len(a)), "source": names.take(pa.array(a)), "item": names.take(pa.array(b)),
                     "value": pa.array(value)})


def source_divergence(docs: DataFrame, least: int = 30, top: int = 50) -> DataFrame:
    """How each ``source`` of a ``lang`` differs in its words from the language and from the other sources.

    Words are runs of letters and of any characters outside ASCII, without regard to the case of A to Z. A language
    keeps those that at least ``least`` of its ``docs`` have. A word's share in a group is 1 plus the billionths that
    its count, raised by 5, is of all such raised counts. Rows are ranked by ``value`` within each ``part``:

    * ``term``: the ``top`` words (``item``) that the source has and uses more than its language, by the difference;
    * ``pair``: every other source of the language (``item``), by the differences summed over all kept words.

    Null texts, languages and sources count as ''. Rows count as often as they occur. Sources without any kept word
    are compared too; a language without kept words has pairs of value 0. Columns other than text, lang and source
    don't matter. An empty table gives no rows.
    """
    counts = stored(word_counts(docs), "divergence/counts")
    kept = counts.where("word != ''").groupBy("lang", "word").agg(
        F.sum("n").alias("all"), F.sum("documents").alias("documents")).where(F.col("documents") >= least).drop("documents")
    found = stored(counts.join(kept, ["lang", "word"]), "divergence/kept")

    langs = found.dropDuplicates(["lang", "word"]).groupBy("lang").agg(F.count("*").alias("words"), F.sum("all").alias("lang_total"))
    totals = found.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.where("word = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = stored(groups.fillna(0, ["total", "words", "lang_total"]), "divergence/groups")

    shares = found.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total")))
    over = shares.select("lang", "source", F.col("word").alias("item"),
                         (F.col("share") - _share(F.col("all"), F.col("lang_total"))).alias("value")).where("value > 0")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = over.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    tiles = groups.groupBy("lang").agg(F.ceil(F.count("*") / SHARD_SOURCES).cast("int").alias("tiles"))
    shards = F.greatest(F.lit(1), F.ceil(F.col("words") / SHARD_WORDS)).cast("int")
    placed = groups.join(tiles, "lang").select(
        "lang", "source", "words", "total", "tiles", shards.alias("shards"), F.pmod(F.xxhash64("source"), "tiles").cast("int").alias("tile"),
        F.when(F.col("words") > 0, _share(F.lit(0).cast("long"), F.col("total"))).otherwise(0).alias("zero"))
    heads = placed.select("*", F.lit(None).cast("string").alias("word"), F.lit(None).cast("long").alias("share"),
                          F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"))
    rows = shares.select("lang", "source", "word", "share").join(placed, ["lang", "source"]).withColumn(
        "shard", F.pmod(F.xxhash64("word"), "shards").cast("int"))
    meeting = heads.unionByName(rows).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    sums = meeting.select(
        "lang", "shard", F.least("tile", "with").alias("first"), F.greatest("tile", "with").alias("second"), "source", "tile",
        "words", "zero", "word", "share",
    ).groupBy("lang", "shard", "first", "second").applyInArrow(_distances, "lang string, source string, item string, value long")
    pairs = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("rank", F.row_number().over(order))

    part = lambda rows, name: rows.select("lang", "source", F.lit(name).alias("part"), "item", "value", "rank")
    return part(terms, "term").unionByName(part(pairs, "pair"))


def document_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The words and sources that set each source of the documents apart, by language."""
    return source_divergence(table(spark, folder, "documents"))
