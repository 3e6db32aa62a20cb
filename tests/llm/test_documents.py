"""Operators on documents against plain Python statements of their results, on small made-up rows."""

import hashlib
import itertools
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from rillflow.llm import near_copies as copies_module
from rillflow.llm.common import table
from rillflow.llm.components import components
from rillflow.llm.language import identify_languages, learn_languages
from rillflow.llm.likelihood import CLASSES, StateModel, score_texts
from rillflow.llm.lines import PerfectHash, drop_repeated_lines
from rillflow.llm.mixing import mix_sources
from rillflow.llm.near_copies import _tiles, near_copies
from rillflow.llm.packing import pack, vocabulary, whole_sequences
from rillflow.llm.quality import AdditiveModel, learn_quality, measures, score_quality
from rillflow.llm.sharding import shard_by_bytes

# Columns after source have names that operators use for their results or for work.
SCHEMA = "doc_id bigint, text string, source string, size string, row int, score string, `drop` int, slot string"
SPACE = " \t\n\r\x0b\x0c"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _documents():
    """Random words with near copies, shared lines, a text that a third of the rows have, and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abdeéilnorstuß") for _ in range(rng.randint(1, 7)))
    texts = [None, "", " \t ", "One", "two words", "A b c d e", "x" * 30_000, "\n\n", "ok\r\nThe shared line \n"]
    for _ in range(40):
        words = [word() for _ in range(rng.randint(6, 120))]
        texts.append(" ".join(words) + "\n" + rng.choice([" the SHARED line", "Another line of many", "short"]))
        if rng.random() < 0.5:
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += ["the same text in a third of all rows\nand its second line"] * 30
    rows = [(i, t, rng.choice(["b", "a", None]), "s", i, None, 0, "x") for i, t in enumerate(texts)]
    return rows + [rows[12], (None, "a row without an id", "a", None, None, None, None, None)]


ROWS = _documents()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").translate(LOWER)) if w]


def test_shards_have_equal_bytes_and_gapless_slots(spark, docs, nothing):
    many = spark.createDataFrame([(i, "same" if i % 3 else f"text {i}" * (i % 50)) for i in range(3000)], "doc_id int, text string")
    for given, n in ((docs, len(ROWS)), (many, 3000)):
        rows = shard_by_bytes(given, shards=6, pieces=2).collect()
        assert len(rows) == n
        by = {s: [r for r in rows if r.shard == s] for s in {r.shard for r in rows}}
        assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in by.values())
    sizes = [sum(r["size"] for r in own) for own in by.values()]
    assert len(sizes) == 6 and max(sizes) - min(sizes) < 0.02 * sum(sizes) / 6
    assert shard_by_bytes(nothing).count() == 0


def test_mix_meets_targets_and_repeats(docs, nothing):
    rows = mix_sources(docs).collect()
    assert len(rows) == len(ROWS) and sorted(map(str, rows)) == sorted(map(str, mix_sources(docs).collect()))
    total = sum(len(_words(r[1])) for r in ROWS)
    own = {s: [r for r in rows if r.source == s] for s in ("a", "b", None)}
    assert sum(x[0].target for x in own.values()) == pytest.approx(total)
    for x in own.values():
        assert x[0].source_size == sum(r["size"] for r in x) and x[0].target <= 3 * x[0].source_size
        # Rows that repeat an id are taken together.
        assert abs(sum(r.taken for r in x) - x[0].target) <= 2 * max(r["size"] for r in x)
        assert all(r.taken == r.copies * r["size"] and r.copies <= 3 for r in x)
    assert mix_sources(nothing).count() == 0


def test_repeated_lines_go_except_from_the_first_document(docs, nothing):
    key = lambda line: line.strip(SPACE).translate(LOWER)
    held = {}
    for i, text, *_ in ROWS:
        for line in (text or "").split("\n") if i is not None else []:
            held.setdefault(key(line), set()).add(i)
    expected = []
    for i, text, *_ in ROWS:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(key(x)) < 10 or min(held[key(x)]) == i]
        expected.append((str(i), "\n".join(kept), len(lines), len(lines) - len(kept)))
    found = drop_repeated_lines(docs)
    assert found.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert sorted((str(r.doc_id), r.text, r.n_lines, r.n_dropped) for r in found.collect()) == sorted(expected)
    assert drop_repeated_lines(nothing).count() == 0


def test_perfect_hash_gives_each_key_a_slot():
    keys = np.random.default_rng(0).integers(0, 2**63, (2, 5000)).astype(np.uint64)
    perfect = PerfectHash.load(PerfectHash.of(*keys).dump())
    assert sorted(perfect.slots(*keys)) == list(range(5000))


def _roots(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_ranking_rare_ngrams_holds_few_texts_at_once():
    class Table:
        """Stands in for a table and runs what is mapped over its batches here."""
        def select(self, *columns):
            return self

        def mapInArrow(self, function, schema):
            return function

    words = np.random.default_rng(0).integers(0, 5000, (2000, 800))
    batch = pa.RecordBatch.from_pydict({"text": [" ".join(map(str, row)) for row in words.tolist()]})
    choose = copies_module._rarest(Table(), 5, 80, np.empty(0, np.uint64), 64)
    tracemalloc.start()
    try:
        assert sum(rows.num_rows for rows in choose(iter([batch])))
        assert tracemalloc.get_traced_memory()[1] < 60 << 20
    finally:
        tracemalloc.stop()


def test_long_texts_are_read_in_small_batches(spark, small_dir):
    table(spark, small_dir, "documents")
    assert int(spark.conf.get("spark.sql.parquet.columnarReaderBatchSize")) <= 256


def test_near_copies_match_all_pairs(docs, nothing):
    rows = [(i, text) for i, text, *_ in ROWS if i is not None]
    sets = []
    for _, text in rows:
        words = _words(text)
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [(rows[a][0], rows[b][0]) for a, b in itertools.combinations(range(len(rows)), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    roots = _roots([i for i, _ in rows], links)
    found = near_copies(docs).where("doc_id is not null").collect()
    assert sorted(map(tuple, found)) == sorted((i, len(s), roots[i]) for (i, _), s in zip(rows, sets))
    assert near_copies(nothing).count() == 0


def test_sets_of_a_large_group_meet_if_they_can_overlap_enough(spark):
    from pyspark.sql import functions as F

    sets = spark.range(2100).select(F.col("id").alias("set"), F.col("id").alias("doc_id"), F.lit(0).alias("root"),
                                    F.when(F.col("id") % 2 == 0, 100).otherwise(190).alias("size"))
    tiles = {}
    for r in _tiles(sets, 50).where("set < 20").collect():
        tiles.setdefault(r.set, set()).add(r.tile)
    assert all(tiles[a] & tiles[b] for a, b in itertools.combinations(range(20), 2))


def test_texts_that_share_short_passages_are_not_compared(spark, monkeypatch):
    # Made up for the test: any two texts have one of 23 passages in common at most, and each passage is in several texts.
    passage = lambda j, k: " ".join(f"w{j}.{k}.{i}" for i in range(10))
    texts = [" ".join(passage(j, (a * j + b) % 23) for j in range(23)) for a in range(20) for b in range(2)]
    texts.append(texts[7] + " and one more")
    compared = []
    monkeypatch.setattr(copies_module, "_tiles", lambda sets, least: compared.extend(r.doc_id for r in sets.collect()) or _tiles(sets, least))
    found = near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted(compared) == [7, 40]
    assert {r.doc_id: r.component_id for r in found} == {i: i for i in range(40)} | {40: 7}


def test_components_of_chains_and_random_links(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(0, 60)] + [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(150)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == _roots({n for link in links for n in link}, links)


def test_packed_pieces_restore_every_document(docs, nothing):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack(docs, vocabulary(), window=64).collect()
    texts = {i: np.array([*model.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes() for i, t, *_ in ROWS}
    for i, ids in texts.items():
        own = sorted((r.start, r.ids) for r in rows if r.doc_id == i)
        if i == 12:  # in two rows, which may be cut in different places
            assert sum(len(x) for _, x in own) == 2 * len(ids)
        else:
            assert b"".join(x for _, x in own) == ids
    lengths = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == lengths.get(r.sequence_id, 0) and len(r.ids) == 4 * r.length
        lengths[r.sequence_id] = r.offset + r.length
    assert max(lengths.values()) == 64
    short = [sequence >> 32 for sequence, n in lengths.items() if n < 64]  # the task that packed each
    assert len(short) == len(set(short))
    together = pack(docs.coalesce(1), vocabulary(), window=64).groupBy("sequence_id").sum("length").collect()
    assert sum(n < 64 for _, n in together) <= 1 and sum(n for _, n in together) == sum(lengths.values())
    assert pack(nothing, vocabulary()).count() == 0


def test_languages_of_held_out_texts(spark, docs, nothing):
    rng = random.Random(3)
    parts = {"xa": ["ka", "to", "mi", "ru"], "xb": ["sch", "ein", "ung", "ber"]}  # made-up languages
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(rng.randint(5, 200)))
    rows = [(i, lang, text(lang)) for i, lang in enumerate(["xa", "xb"] * 150)] + [(900, None, "x"), (901, "xa", None)]
    network = learn_languages(spark.createDataFrame(rows, "doc_id int, lang string, text string"))
    fresh = [(lang, text(lang)) for lang in ["xa", "xb"] * 50] + [("und", None), ("und", ""), ("und", "12 + 3")]
    found = identify_languages(spark.createDataFrame(fresh, "lang string, text string"), network).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 101 and all(0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in identify_languages(docs, None).collect()} == {"und"}
    assert learn_languages(nothing.selectExpr("doc_id", "text", "source lang")) is None


def test_quality_of_held_out_texts(spark, docs, nothing):
    good = lambda i: " ".join(f"word{i * j % 97}" for j in range(60))
    rows = [(i, good(i) if i % 2 else "### buy $$$ " * (i % 20 + 1), i % 2) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id int, text string, quality int")
    model = learn_quality(table.select("doc_id", "text"), table.where("doc_id < 200"))
    found = score_quality(table, model).where("doc_id >= 200").collect()
    assert all((r.score >= 0.5) == bool(r.quality) for r in found)
    assert all(0 <= float(r.score) <= 1 for r in score_quality(docs, model).collect())
    assert learn_quality(docs, nothing.selectExpr("doc_id", "row quality")) is None


def test_additive_model_learns_a_pairwise_term():
    x = np.random.default_rng(0).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    assert ((AdditiveModel().fit(x[:3000], y[:3000]).predict(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9  # each measure alone tells nothing


def test_likelihood_counts_and_scores(docs, nothing):
    from pyspark.sql import functions as F

    rows = score_texts(docs, F.col("doc_id") % 4 != 0, states=2, passes=1).where("doc_id is not null").collect()
    tokens = {i: [*_words(t), "\n"] for i, t, *_ in ROWS}
    counts = {}
    for i, _text, *_ in ROWS:
        for token in tokens[i] if i is not None and i % 4 else []:
            counts[token] = counts.get(token, 0) + 1
    n, v = sum(counts.values()), len(counts)
    for r in rows:
        own = [counts.get(t, 0) for t in tokens[r.doc_id]]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(c > 0 for c in own), n)
        assert r.base_score == pytest.approx(sum(np.log10((c + 1) / (n + v + 1)) for c in own)) and r.score < 0
    assert score_texts(nothing, F.lit(True)).count() == 0


def test_states_part_languages_of_an_ordered_table(spark):
    """Made-up languages that follow one another in the table all gain from the states, not the first alone."""
    from pyspark.sql import functions as F

    rng = random.Random(3)
    rows = [(1000 * k + i, " ".join(f"{c}{rng.choice('abdefghi')}{rng.choice('klmno')}{c}" for _ in range(60)))
            for k, c in enumerate("pqrstuvw") for i in range(300)]
    ordered = spark.createDataFrame(spark.sparkContext.parallelize(rows, 8), "doc_id long, text string")
    scores = score_texts(ordered, F.lit(True)).groupBy(F.floor(F.col("doc_id") / 1000)).agg(
        F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")).collect()
    assert len(scores) == 8 and min(gain for _, gain in scores) > 0.5


def test_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(2)
    model = StateModel(np.array([0.3, 0.7]), np.array([[0.9, 0.1], [0.4, 0.6]]), rng.random((CLASSES + 2, 2)) * 2)
    kinds, sizes = np.array([5, 9, 5, 7, 1, 2]), np.array([4, 2])
    expected = []
    for own in (kinds[:4], kinds[4:]):
        total = 0.0
        for path in itertools.product(range(2), repeat=len(own)):
            p = model.start[path[0]] * model.lift[own[0], path[0]]
            for t in range(1, len(own)):
                p *= model.move[path[t - 1], path[t]] * model.lift[own[t], path[t]]
            total += p
        expected.append(np.log10(total))
    assert model.gain(kinds, sizes) == pytest.approx(expected)


def test_measures_of_empty_texts_are_zero():
    import pyarrow as pa

    assert not measures(pa.array([None, ""])).any()
    assert hashlib.sha256(measures(pa.array(["a b\nc"])).tobytes()).digest() == hashlib.sha256(
        measures(pa.array(["x", "a b\nc"]).slice(1)).tobytes()).digest()


def test_sequences_join_their_pieces(docs, nothing):
    pieces = pack(docs, vocabulary(), window=64).persist()
    want = {}
    for r in sorted(pieces.collect(), key=lambda r: (r.sequence_id, r.offset)):
        tokens, parts = want.setdefault(r.sequence_id, ([], []))
        tokens.extend(np.frombuffer(r.ids, "<u4").tolist())
        parts.append((r.doc_id, r.start, r.length))
    got = {r.sequence_id: (r.tokens, [tuple(p) for p in r.pieces]) for r in whole_sequences(pieces).collect()}
    pieces.unpersist()
    assert got == want and max(len(tokens) for tokens, _ in got.values()) == 64
    assert whole_sequences(pack(nothing, vocabulary())).count() == 0
