"""Token ids against those of another library, and round trips, on small made-up texts."""

import hashlib
import random

import numpy as np
import pytest
import tiktoken

from rillflow.llm.byte_pairs import (PairEncoder, decode_ids, document_tokens, encode_texts, newer_characters,
                                     sentencepiece_model, tokens_by_rank)
from rillflow.llm.packing import PARTS, vocabulary

RANKS = vocabulary(name="byte_bpe_multi_50k.tiktoken")
TOKENS = tokens_by_rank(RANKS)
# Made-up text: letters of several scripts, symbols, all kinds of white space, and letters of recent Unicode versions.
ALPHABETS = ["abcdefg ", "the and of ", " \n\t\r\x0b\x1c\x85 　", "éüßñ日本語한국어русский", "😀👨‍👩‍👧", "0123١٢", "'st?!.,-_\x00\x7f",
             "՘\U000323b0\U00011de0", "<|endoftext|>"]


@pytest.fixture(scope="module")
def other():
    return tiktoken.Encoding("other", pat_str=PARTS, mergeable_ranks={t: n for n, t in enumerate(TOKENS)}, special_tokens={})


def _texts(n):
    luck = random.Random(4)
    texts = ["".join(luck.choice(luck.choice(ALPHABETS)) for _ in range(luck.randint(0, 60))) for _ in range(n)]
    return [*texts, "", " ", "  ", "\n", "a  b ", "don't 's", "word " * 30_000, "x" * 20_000, *texts[:9]]


def test_ids_equal_those_of_another_library(spark, other):
    rows = [(n, text, "s", 1) for n, text in enumerate(_texts(3000))] + [(1, None, None, None), (None, "no id", "t", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, ids int").repartition(3)
    coded = encode_texts(docs, RANKS)
    assert coded.columns == docs.columns
    decoded = decode_ids(coded, RANKS)
    assert decoded.columns == [*docs.columns, "decoded"]
    got = sorted(decoded.collect(), key=lambda r: (r.doc_id is None, r.doc_id, r.text is None))
    assert [r.text for r in got] == [t for _, t, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0], r[1] is None))]
    for r in got:
        assert np.frombuffer(r.ids, "<u4").tolist() == other.encode_ordinary(r.text or "")
        assert bytes(r.decoded).decode() == (r.text or "")
    assert encode_texts(docs.limit(0), RANKS).count() == 0


def test_a_token_keeps_its_rank_where_merging_misses_it():
    import pyarrow as pa

    tokens = [bytes([n]) for n in range(256)] + [b"abc", b"bc"]  # "bc" merges after "abc" could have: a + bc is abc
    tokens.append(b"wxyz")  # no pair of tokens makes it
    encoder = PairEncoder(tokens, sentencepiece_model(tokens), newer_characters())
    ids = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(["wxyz", "abc", "wxyza", "b  abc"]))]
    same = tiktoken.Encoding("same", pat_str=PARTS, mergeable_ranks={t: n for n, t in enumerate(tokens)}, special_tokens={})
    assert ids == [same.encode_ordinary(t) for t in ("wxyz", "abc", "wxyza", "b  abc")]
    assert ids[0] == [258]


def test_ranks_have_no_gaps():
    with pytest.raises(ValueError):
        tokens_by_rank("YQ== 0\nYg== 2\n")


def test_digests_of_the_odd_documents(spark, odd_dir, other):
    texts = {}
    for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect():
        ids = np.array(other.encode_ordinary(r.text or ""), "<u4")
        texts.setdefault(r.doc_id, []).append((len(ids), *[hashlib.sha256(b).hexdigest() for b in (ids.tobytes(), (r.text or "").encode())]))
    rows = document_tokens(spark, odd_dir).collect()
    assert len(rows) == sum(map(len, texts.values()))
    assert all((r.n_tokens, r.ids_sha256, r.decoded_sha256) in texts[r.doc_id] for r in rows)
