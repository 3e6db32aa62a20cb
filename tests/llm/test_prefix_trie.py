"""Prefix trees against a plain Python statement, on made-up conversations."""

import hashlib
import random

import pytest

from rillflow.llm import prefix_trie as P


def expected_tree(conversations):
    """Nodes of ``conversations``: lists of (role, text) by id."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out = []
    for node, own in members.items():
        below = [other for other in members if other[: len(node)] == node]
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        parents = {other[:-1] for other in members if other}
        out.append((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
            sum(len(other) == len(node) + 1 for other in below), sum(other not in parents for other in below),
            sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other),
            hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("stretch, short", [(4096, 4096), (3, 40)])
def test_tree_of_made_up_conversations(spark, monkeypatch, stretch, short):
    monkeypatch.setattr(P, "STRETCH", stretch)
    monkeypatch.setattr(P, "SHORT_LIST", short)
    luck = random.Random(3)
    rows = []
    for conv in [*range(-6, 40), 10**15]:
        common = conv % 3 == 0
        for turn in range(luck.choice([1, 2, 5, 9])):
            text = f"é {turn}" if common and turn < 4 else luck.choice(["a", "b", "", None, "long " * 9])
            rows.append((conv, turn if turn or conv % 2 else None, luck.choice(["user", None]) if turn == 5 else "user", text, "x"))
    rows += rows[:7]
    by_id = {c: [] for c in [*range(-6, 45), 10**15]}  # some have no turns
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        by_id[conv].append((role or "", text or ""))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(3)
    every = spark.createDataFrame([(c,) for c in by_id], "conv_id long")
    got = P.prefix_trie(turns, every)
    assert sorted(map(tuple, got.collect()), key=repr) == expected_tree(by_id)
    assert P.prefix_trie(turns.limit(0)).count() == 0
    alone = P.prefix_trie(turns.limit(0), every.limit(1)).collect()
    assert [(r.depth, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in alone] == [(0, 1, 0, 1, 0)]


def test_sums_along_a_list(spark, monkeypatch):
    monkeypatch.setattr(P, "SHORT_LIST", 50)
    order = random.Random(1).sample(range(2**60, 2**60 + 10**6), 700)
    rows = [(arc, after, n) for n, (arc, after) in enumerate(zip(order, [*order[1:], None]))]
    got = {r.arc: r.n for r in P.list_sums(spark.createDataFrame(rows, "arc long, next long, n long"), ["n"]).collect()}
    assert got == {arc: sum(range(n, 700)) for arc, _, n in rows}
