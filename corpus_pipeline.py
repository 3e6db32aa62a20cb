"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written before the next one reads it.
All stages but the last return the columns of ``docs``, whatever their names. Null texts count as empty. Rows that
repeat a ``doc_id`` are decided about by their texts, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.common import stored, table
from rillflow.llm.language import UNKNOWN, identify_languages, learn_languages
from rillflow.llm.lines import drop_repeated_lines
from rillflow.llm.mixing import mix_sources
from rillflow.llm.near_copies import near_copies
from rillflow.llm.packing import pack, vocabulary, whole_sequences


def _apart(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with the ``used`` columns, and the others in one struct, where no result can replace them."""
    others = [docs[f"`{name}`"].alias(str(n)) for n, name in enumerate(docs.columns) if name not in used]
    return docs.select(*used, F.struct(F.lit(True).alias("-"), *others).alias("others"))


def _together(rows: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """``rows`` made by :func:`_apart` with the columns of ``docs`` again."""
    return rows.select(*[F.col(name) if name in used else F.col("others")[str(n)].alias(name) for n, name in enumerate(docs.columns)])


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; those without any letters go, null texts too.

    A document without a label has to be as surely in one of the languages as all but one in a thousand labelled
    ones are. Without any labels, all documents with letters stay.
    """
    network = learn_languages(docs)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    used = ("doc_id", "lang", "text")
    found = stored(identify_languages(_apart(docs, *used), network).where(F.col("lang_pred") != UNKNOWN), "corpus/identified")
    least = found.where("lang is not null").agg(F.percentile_approx("score", 0.001, 100_000)).first()[0] or 0.0
    return _together(found.where(F.col("lang").isNotNull() | (F.col("score") >= least)), docs, *used)


def own_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that an earlier one has; those with no text left go. ``n_chars`` follows the text."""
    used = ("doc_id", "text")
    left = drop_repeated_lines(_apart(docs, *used)).where((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    kept = _together(left, docs, *used)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; repeated rows count as copies.

    An id and its text make a document here, so two texts with one id are judged each for itself.
    """
    key = F.xxhash64("doc_id", F.lit("/"), "text")
    owners = stored(docs.select("doc_id", key.alias("key")).groupBy("doc_id", "key").count(), "corpus/owners")
    groups = near_copies(docs.select(key.alias("doc_id"), "text")).select(F.col("doc_id").alias("key"), "component_id").distinct()
    first = F.min(F.struct("doc_id", "key"))
    members = stored(owners.join(groups, "key"), "corpus/members")
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first.key")
    gone = members.join(kept, "key", "left_anti").select(F.col("key").alias("gone"))
    left = docs.join(gone, key == F.col("gone"), "left_anti")
    return left if owners.where("count > 1").isEmpty() else left.dropDuplicates(["doc_id", "text"])


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    used = ("doc_id", "source", "text")
    taken = mix_sources(_apart(docs, *used)).where("copies > 0")
    return _together(taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))), docs, *used)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents with their token ids and places in training sequences."""
    return pack(docs, vocabulary())


STAGES = [
    ("language", known_languages),
    ("lines", own_lines),
    ("near copies", one_of_each),
    ("mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), f"corpus/{name.replace(' ', '_')}")
    return STAGES[-1][1](spark, docs, folder)


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The packed documents of :func:`run` as whole token arrays, one row a sequence."""
    return whole_sequences(run(spark, folder))
