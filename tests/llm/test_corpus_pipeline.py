"""Stages of the corpus pipeline."""

import corpus_pipeline
from corpus_pipeline import known_languages, mixed, one_of_each, own_lines, run, training_sequences
from rillflow.llm.common import table


def test_unlabelled_documents_stay_if_their_language_is_known(spark, small_dir):
    from pyspark.sql import functions as F

    docs = table(spark, small_dir, "documents").select("doc_id", "text", "lang")
    # Made-up texts without a label: one in another language, one without letters.
    other = spark.createDataFrame([(-1, "Kaikki onnelliset perheet ovat toistensa kaltaisia. " * 9, None), (-2, "12 !", None)],
                                  docs.schema)
    every = docs.withColumn("lang", F.when(F.col("doc_id") % 9 != 0, F.col("lang"))).union(other)
    left = {r.doc_id for r in known_languages(spark, every, small_dir).collect()}
    assert not left & {-1, -2} and len(left) > 0.95 * docs.count()

    unlabelled = every.withColumn("lang", F.lit(None).cast("string"))
    assert known_languages(spark, unlabelled, small_dir).count() == docs.count() + 1


def test_limit_for_unlabelled_documents_comes_from_all_labelled_ones(spark, monkeypatch):
    from pyspark.sql import functions as F

    monkeypatch.setattr(corpus_pipeline, "learn_languages", lambda docs: "network")
    monkeypatch.setattr(corpus_pipeline, "identify_languages", lambda docs, network: docs.withColumns(
        {"lang_pred": F.lit("en"), "score": F.abs(F.when(F.col("doc_id") > 0, F.col("doc_id")).otherwise(F.col("doc_id") + 0.5)) / 6000}))
    docs = spark.range(-20, 6001).where("id != 0").select(F.col("id").alias("doc_id"), F.expr("if(id > 0, 'en', null)").alias("lang"),
                                                          F.lit("text").alias("text"))
    left = known_languages(spark, docs, "").where("doc_id < 0").collect()
    assert sorted(r.doc_id for r in left) == list(range(-20, -6))


# Made-up documents whose further columns have the names of results; ids 3 and 8 are there twice.
WORDS = [f"word{n}" for n in range(40)]
ROWS = [
    (1, "A title\n" + " ".join(WORDS)), (2, "A title indeed\nanother text of its own"), (3, " ".join(WORDS[:-1])), (3, "a text apart"),
    (4, "A title indeed"), (5, None), (6, ""), (7, "a text apart"), (8, "said twice in full"), (8, "said twice in full"),
]
NAMES = ["score", "size", "copy", "target", "taken", "copies", "n_lines", "lang_pred", "others", "row", "key"]


def _docs(spark):
    rows = [(i, text, "en", "s", -1, *[f"{i} {name}" for name in NAMES]) for i, text in ROWS]
    return spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", "n_chars", *NAMES]).repartition(2)


def _kept(stage, docs):
    """What a stage keeps, after a look at all columns that it must not touch."""
    out = stage(docs.sparkSession, docs, "")
    assert out.columns == docs.columns and stage(docs.sparkSession, docs.limit(0), "").count() == 0
    rows = out.collect()
    assert all(r[name] == f"{r.doc_id} {name}" for r in rows for name in NAMES)
    return sorted(((r.doc_id, r.text) for r in rows), key=repr)


def test_language_stage_keeps_columns(spark):
    assert _kept(known_languages, _docs(spark)) == sorted(((i, t) for i, t in ROWS if t), key=repr)


def test_line_stage(spark):
    kept = dict(_kept(own_lines, _docs(spark).where("doc_id < 7")))
    assert 4 not in kept and kept[2] == ROWS[1][1] and kept[6] == "" and 5 in kept


def test_copies_are_judged_by_id_and_text(spark):
    assert _kept(one_of_each, _docs(spark)) == sorted(
        [ROWS[0], ROWS[1], (3, "a text apart"), ROWS[4], ROWS[5], ROWS[6], ROWS[8]], key=repr)


def test_mix_stage_keeps_columns(spark):
    kept = _kept(mixed, _docs(spark))
    assert kept and set(kept) <= set(ROWS)


def test_whole_pipeline(spark, small_dir):
    pieces = run(spark, small_dir).drop("ids").collect()
    documents = {r.doc_id for r in table(spark, small_dir, "documents").select("doc_id").collect()}
    assert pieces and {r.doc_id for r in pieces} <= documents
    assert all(0 < r.length <= 1024 and r.start + r.length <= r.doc_tokens for r in pieces)


def test_training_sequences(spark, small_dir):
    rows = training_sequences(spark, small_dir).collect()
    assert rows and all(0 < len(r.tokens) == sum(p.length for p in r.pieces) <= 1024 for r in rows)
