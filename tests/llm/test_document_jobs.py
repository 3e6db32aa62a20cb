"""The corpus jobs over whole tables with nulls and repeated rows, against plain statements of their results."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from rillflow.llm import language, likelihood, lines, mixing, near_copies, neighbours, packing, products, quality, sharding

SPACE = "\t\n\x0b\x0c\r "
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module")
def docs(odd_dir):
    return {r["doc_id"]: r for r in _rows(odd_dir, "documents")}


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def _held_out(doc_id, folds, fold):
    return zlib.crc32(str(doc_id).encode()) % folds == fold


def _by_id(df, docs):
    rows = df.collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    return {r.doc_id: r for r in rows}


def test_shards(spark, odd_dir, docs):
    got = _by_id(sharding.document_shards(spark, odd_dir), docs)
    slots, sizes = defaultdict(list), Counter()
    for i, r in got.items():
        data = (docs[i]["text"] or "").encode()
        assert (r.size, r.text_crc32 or 0) == (len(data) + 8, zlib.crc32(data)) and r.law == "bytes" and r.grown_shard is None
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert set(slots) <= set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes[k] for k in range(24)) <= 2 * max(r.size for r in got.values())


def test_quality(spark, odd_dir, docs):
    got = _by_id(quality.document_quality(spark, odd_dir), docs)
    assert all(r.held_out == _held_out(i, 3, 1) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for i, r in got.items())
    marks = {r["doc_id"]: r["quality"] for r in _rows(odd_dir, "labels") if r["quality"] is not None}
    right = [got[i].predicted == mark for i, mark in marks.items() if i in got and got[i].held_out]
    assert len(right) > 50 and np.mean(right) > 0.9


def test_likelihood(spark, odd_dir, docs):
    got = _by_id(likelihood.document_likelihood(spark, odd_dir), docs)
    tokens = {i: [*_words(d["text"]), None] for i, d in docs.items()}
    seen = Counter(t for i, ts in tokens.items() if not _held_out(i, 7, 2) for t in ts)
    total = sum(seen.values())
    for i, r in got.items():
        base = sum(math.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in tokens[i])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (_held_out(i, 7, 2), len(tokens[i]), total)
        assert r.n_known == sum(t in seen for t in tokens[i]) and math.isclose(r.base_score, base, rel_tol=1e-9)
        assert r.score <= 0 and math.isfinite(r.score)


def test_mix(spark, odd_dir, docs):
    got = _by_id(mixing.document_mix(spark, odd_dir), docs)
    sizes, taken = Counter(), Counter()
    for i, d in docs.items():
        sizes[d["source"]] += len(_words(d["text"]))
        taken[d["source"]] += got[i].taken
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[n % 3] for n, s in enumerate(order)}
    target, open_to = {}, [s for s in order]
    while True:
        left = sum(sizes.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[o] for o in open_to) for s in open_to}
        full = [s for s in open_to if share[s] > 3 * sizes[s]]
        if not full:
            break
        target |= {s: 3 * sizes[s] for s in full}
        open_to = [s for s in open_to if s not in full]
    target |= share
    for i, r in got.items():
        source = docs[i]["source"]
        assert (r.size, r.source_size) == (len(_words(docs[i]["text"])), sizes[source]) and 0 <= r.taken <= 3 * r.size
        assert math.isclose(r.target, target[source], rel_tol=1e-9)
    assert all(abs(taken[s] - target[s]) <= max(r.size for r in got.values()) for s in order)


def test_languages(spark, odd_dir, docs):
    got = _by_id(language.document_languages(spark, odd_dir), docs)
    known = {d["lang"] for i, d in docs.items() if d["lang"] and not _held_out(i, 3, 1)}
    for i, r in got.items():
        letters = any(c.isalpha() for c in docs[i]["text"] or "")
        assert r.held_out == _held_out(i, 3, 1) and 0 <= r.score <= 1 and (r.lang_pred in known if letters else r.lang_pred == "und")
    right = [r.lang_pred == docs[i]["lang"] for i, r in got.items() if r.held_out and docs[i]["lang"] and r.lang_pred != "und"]
    assert np.mean(right) > 0.9


def test_lines(spark, odd_dir, docs):
    got = _by_id(lines.document_lines(spark, odd_dir), docs)
    split = {i: [(line, line.strip(SPACE).translate(LOWER)) for line in (d["text"] or "").split("\n")] for i, d in docs.items()}
    holders = defaultdict(set)
    for i, parts in split.items():
        for _, key in parts:
            holders[key].add(i)
    for i, parts in split.items():
        kept = [line for line, key in parts if len(key) < 10 or min(holders[key]) == i]
        digest = hashlib.sha256("\n".join(kept).encode()).hexdigest()
        assert (got[i].n_lines, got[i].n_dropped, got[i].kept_sha256) == (len(parts), len(parts) - len(kept), digest)


def test_copies(spark, odd_dir, docs):
    got = _by_id(near_copies.document_copies(spark, odd_dir), docs)
    sets = {}
    for i, d in docs.items():
        words = _words(d["text"])
        sets[i] = {tuple(words[n:n + 5]) for n in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in docs}
    for a, b in combinations(sorted(docs), 2):
        small, large = sorted((len(sets[a]), len(sets[b])))
        if group[a] != group[b] and small and 100 * small >= 80 * large and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in docs}


def _vectors(folder):
    rows = [(r["vec_id"], np.array(r["embedding"], np.float64)) for r in _rows(folder, "embeddings")
            if r["embedding"] is not None and None not in r["embedding"]]
    return {i: v for i, v in rows if np.isfinite(v).all()}


def _best(vectors, every, most, score):
    for query in sorted(q for q in vectors if q % every == 0):
        found = sorted((-score(vectors[query], v), i) for i, v in vectors.items() if i != query)
        yield from ((query, n + 1, i, -s) for n, (s, i) in enumerate(found[:most]))


def test_nearest(spark, odd_dir):
    vectors = {i: v for i, v in _vectors(odd_dir).items() if v.any()}
    want = list(_best(vectors, 50, 5, lambda a, b: round(float(a @ b / np.sqrt((a @ a) * (b @ b))), 12)))
    got = sorted((r.query_id, r["rank"], r.vec_id, round(r.score, 12)) for r in neighbours.nearest_embeddings(spark, odd_dir).collect())
    assert [g[:3] for g in got] == [w[:3] for w in want] and np.allclose([g[3] for g in got], [w[3] for w in want], atol=1e-11)


def test_products(spark, odd_dir):
    vectors = {i: np.floor(1024 * v).astype(np.int64) for i, v in _vectors(odd_dir).items()}
    got = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in products.top_products(spark, odd_dir).collect())
    assert got == list(_best(vectors, 100, 10, lambda a, b: int(a @ b)))


def test_packing(spark, odd_dir, docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.packed_documents(spark, odd_dir).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(docs)
    for i, parts in pieces.items():
        ids = np.array([*tokenizer.encode(docs[i]["text"] or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for r in sorted(parts, key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 1024
