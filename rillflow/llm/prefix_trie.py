"""The tree of everything that conversations begin with, to see what shared prefixes save.

A node is a distinct sequence of first turns; its members are the conversations that start with it. A tour of the
tree enters each node, visits its subtree and leaves it, which makes a linked list of two arcs for each node. The list
is ranked without following it from end to end: in each round about a third of the arcs leave it, no two of them
neighbours, and each hands its sums to the arc before it; what is left at last is short. Then the arcs return in
reverse order and take their sums from the arc behind them. What a subtree holds is the difference between the sums
at the two arcs of its top.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillflow.llm.common import ready, stored
from rillflow.operators.sequence import previous_value, running_totals

#: Turns of one conversation, or numbers between ids of conversations that end at one node, that are worked on together.
STRETCH = 4096
#: A list of at most this many arcs is followed from end to end.
SHORT_LIST = 4096


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every turn with its ``depth`` and 128 bits, ``a`` and ``b``, that stand for its conversation up to it.

    They combine a hash of each turn and its depth, so stretches of a long conversation are worked on side by side.
    """
    named = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    hashes = [F.xxhash64(F.lit(seed), "role", "text").alias(name) for seed, name in enumerate("xy")]
    # The position within the conversation decides; equal positions go by role and text.
    short = named.select("conv_id", "turn", "role", "text", *hashes, F.octet_length("text").cast("long").alias("bytes"))
    numbered = running_totals(short, ["conv_id"], "turn", position_col="depth", tiebreak=[F.col("role"), F.col("text")])
    placed = numbered.select(
        "conv_id", "depth", "bytes", *[F.xxhash64("depth", name).alias(name) for name in "xy"],
        F.call_function("div", F.col("depth") - 1, F.lit(STRETCH).cast("long")).alias("stretch"))
    placed = stored(placed, "trie/turns")
    sofar = Window.partitionBy("conv_id", "stretch").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    ends = placed.groupBy("conv_id", "stretch").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"), F.count("*").alias("n"))
    whole = Window.partitionBy("conv_id")
    before = ends.select("conv_id", "stretch", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in "xy"],
                         F.sum("n").over(whole).alias("turns"))
    up_to = lambda c: F.bit_xor(c).over(sofar).bitwiseXOR(F.col(f"{c}_before"))
    joined = placed.join(before, ["conv_id", "stretch"])
    return joined.select("conv_id", "depth", "bytes", (F.col("depth") == F.col("turns")).alias("last"), "x", "y",
                         up_to("x").alias("a"), up_to("y").alias("b"))


def _digests(ends: DataFrame) -> DataFrame:
    """The SHA-256 of all ``conv_id`` that end at a node, in ascending order with commas between.

    Ids are first joined in stretches of neighbours, so that only those texts of a common node meet in one task.
    """
    stretch = F.call_function("div", F.col("conv_id"), F.lit(STRETCH).cast("long"))
    signed = F.when(F.col("conv_id") < 0, stretch - 1).otherwise(stretch)
    texts = ends.groupBy("a", "b", signed.alias("stretch")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            out = []
            for a, b, ids in zip(*[batch[c].to_pylist() for c in ("a", "b", "ids")]):
                if (a, b) != node:
                    if node:
                        out.append((*node, state.hexdigest()))
                    node, state = (a, b), hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(("a", "b", "ends_sha256"), row)) for row in out], schema=schema)
        if node:
            yield pa.RecordBatch.from_pylist([{"a": node[0], "b": node[1], "ends_sha256": state.hexdigest()}], schema=schema)

    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    return texts.repartition("a", "b").sortWithinPartitions("a", "b", "stretch").drop("stretch").mapInArrow(
        digest, "a long, b long, ends_sha256 string")


def _mixed(arc: Column, seed: int) -> Column:
    return F.xxhash64(arc, F.lit(seed))


def list_sums(arcs: DataFrame, sums: list[str]) -> DataFrame:
    """For each ``arc`` of a linked list, the sums of columns ``sums`` from it to the end of the list.

    ``next`` is the arc that follows, null at the end. Each round joins the list with itself once and leaves about
    two thirds of it, so all rounds together move a few times the list.
    """
    gone, seed = [], 0
    left = stored(arcs.select("arc", "next", *sums), "trie/list")
    while left.count() > SHORT_LIST:
        # An arc leaves if its number is smaller than those of both neighbours. The last one stays.
        drawn = left.withColumn("up", F.col("next").isNotNull() & (_mixed(F.col("arc"), seed) < _mixed(F.col("next"), seed)))
        down, up = drawn.where(~F.col("up")), drawn.where("up").select(*[F.col(c).alias(f"_{c}") for c in left.columns])
        met = stored(down.drop("up").join(up, F.col("next") == F.col("_arc"), "full"), "trie/round")
        both = F.col("arc").isNotNull() & F.col("_arc").isNotNull()
        gone.append(met.where(both).select(*[F.col(f"_{c}").alias(c) for c in left.columns]))
        left = met.select(
            F.coalesce("arc", "_arc").alias("arc"), F.when(F.col("_arc").isNull(), F.col("next")).otherwise(F.col("_next")).alias("next"),
            *[(F.coalesce(c, F.lit(0)) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in sums])
        seed += 1

    def follow(part: pa.Table) -> pa.Table:
        rows = {row["arc"]: row for row in part.to_pylist()}
        before = {row["next"]: arc for arc, row in rows.items()}
        arc, so_far, out = before.get(None), dict.fromkeys(sums, 0), []
        while arc is not None:
            so_far = {c: so_far[c] + rows[arc][c] for c in sums}
            out.append({"arc": arc, **so_far})
            arc = before.get(arc)
        return pa.Table.from_pylist(out, schema=pa.schema([(c, pa.int64()) for c in ("arc", *sums)]))

    schema = ", ".join(["arc long", *[f"{c} long" for c in sums]])
    known = stored(left.groupBy().applyInArrow(follow, schema), "trie/known")
    for removed in reversed(gone):
        behind = known.select(F.col("arc").alias("next"), *[F.col(c).alias(f"_{c}") for c in sums])
        back = removed.join(behind, "next").select("arc", *[(F.col(c) + F.col(f"_{c}")).alias(c) for c in sums])
        known = stored(known.unionByName(back), "trie/known")
    return known


def _tour(nodes: DataFrame, pieces: int) -> DataFrame:
    """``nodes`` with their parent, number of children, first child and next sibling.

    The children of a node are dealt to up to ``pieces`` groups; only one row of each group is matched with its parent.
    """
    children = nodes.where("depth > 0").withColumn("piece", F.pmod(F.xxhash64("node"), F.lit(pieces)))
    group = ["up_a", "up_b", "piece"]
    across = Window.partitionBy("up_a", "up_b").orderBy("piece")
    groups = children.groupBy(*group).agg(F.min("node").alias("head"), F.count("*").alias("n")).withColumn(
        "next_head", F.lead("head").over(across))
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("node").alias("parent"),
                           F.col("conv_id").alias("parent_conv_id"))
    groups = stored(groups.join(parents, ["up_a", "up_b"]), "trie/siblings")
    linked = children.withColumn("following", F.lead("node").over(Window.partitionBy(*group).orderBy("node"))).join(groups, group).select(
        "node", "parent", "parent_conv_id", F.coalesce("following", "next_head").alias("sibling"))
    below = groups.groupBy(F.col("parent").alias("node")).agg(F.sum("n").alias("n_children"), F.min_by("head", "piece").alias("child"))
    return nodes.join(linked, "node", "left").join(below, "node", "left").fillna(0, ["n_children"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the prefix tree of all conversations in ``turns`` (conv_id, turn, role, text).

    A conversation's turns are ordered by ``turn``, null first, then by role and text; a repeated row is a turn of its
    own. Null roles and texts count as empty. ``conversations`` may list every ``conv_id``; those without turns belong
    to the root alone. Other columns don't matter. One row for each distinct sequence of first turns:

    * ``conv_id``: its smallest member, ``depth``: its length, 0 for the root, ``n_convs``: its members;
    * ``parent_conv_id``: the parent's ``conv_id``, null for the root, ``n_children``: nodes one turn longer;
    * ``n_leaves``: nodes without children in its subtree, itself included;
    * ``saved_tokens``: over its subtree, the bytes of each node's last text times its members but one;
    * ``ends_sha256``: of the ids, ascending and joined by commas, of the members that have no more turns.

    No conversation gives no rows.
    """
    ready(turns.sparkSession)
    prefixes = stored(_prefixes(turns), "trie/prefixes")
    every = prefixes.where("depth = 1").select("conv_id")
    if conversations is not None:
        every = every.union(conversations.select("conv_id")).distinct()
    zero = F.lit(0).cast("long")
    root = every.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        zero.alias("a"), zero.alias("b"), zero.alias("depth"), "conv_id", "n_convs", zero.alias("bytes"),
        F.lit(None).cast("long").alias("up_a"), F.lit(None).cast("long").alias("up_b"))
    below = prefixes.groupBy("a", "b").agg(
        F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("bytes").alias("bytes"),
        F.min(F.col("a").bitwiseXOR(F.col("x"))).alias("up_a"), F.min(F.col("b").bitwiseXOR(F.col("y"))).alias("up_b"))
    nodes = stored(root.unionByName(below).withColumn("node", F.monotonically_increasing_id()), "trie/nodes")
    tree = stored(_tour(nodes, 1 + nodes.count() // STRETCH), "trie/tree")

    enter = F.struct(
        (2 * F.col("node")).alias("arc"), F.coalesce(2 * F.col("child"), 2 * F.col("node") + 1).alias("next"),
        (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    leave = F.struct(
        (2 * F.col("node") + 1).alias("arc"), F.coalesce(2 * F.col("sibling"), 2 * F.col("parent") + 1).alias("next"),
        zero.alias("leaves"), zero.alias("saved"))
    sums = list_sums(tree.select(F.inline(F.array(enter, leave))), ["leaves", "saved"])
    within = lambda c: F.sum(F.when(F.col("arc") % 2 == 0, F.col(c)).otherwise(-F.col(c)))
    subtrees = sums.groupBy(F.call_function("div", F.col("arc"), F.lit(2)).alias("node")).agg(
        within("leaves").alias("n_leaves"), within("saved").alias("saved_tokens"))

    ends = prefixes.where("last").select("conv_id", "a", "b")
    if conversations is not None:
        silent = conversations.select("conv_id").distinct().join(prefixes.where("depth = 1"), "conv_id", "left_anti")
        ends = ends.union(silent.select("conv_id", zero, zero))
    return tree.join(subtrees, "node").join(_digests(ends), ["a", "b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
