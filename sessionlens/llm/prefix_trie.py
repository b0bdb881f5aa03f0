"""Prefix trie of conversations: which openings they share, and what sharing them saves.

A node is a distinct sequence of first turns.  Sequences are told apart by 128 bits of
turn hashes, so texts are read once and never shuffled.  Values of whole subtrees come
from an Euler tour: each node is entered and left once, the tour is ranked as a linked
list, and a subtree's total is the difference of two prefix sums.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.list_ranking import FEW, list_positions
from sessionlens.llm.texts import stored
from sessionlens.operators.ranges import global_rank, group_running

#: Children of one node, or conversations of one list, that are handled in one row group.
BLOCK = 1024

_NODE = ["depth", "a", "b"]


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Turns as (conv_id, depth, role_text, text_role, size): place from 1, two hashes and
    code points of the text, and a row of depth 0 for each conversation.

    ``conversations`` has conv_id, turn, role and text.  Turns are in order of ``turn``, null
    first; ties are in an order that depends on their content alone.  A null role or text is
    taken as empty.  Rows without a conv_id take no part.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("role_text"),
        F.xxhash64(text, role).alias("text_role"), F.char_length(text).cast("long").alias("size"))
    placed = group_running(turns, ["conv_id"], ["turn", "role_text", "text_role"], sums={"depth": F.lit(1)})
    placed = stored(placed.select("conv_id", F.col("depth").cast("long").alias("depth"), "role_text", "text_role", "size"), "turns")
    none = F.lit(0).cast("long")
    return placed.union(placed.select("conv_id", none, none, none, none).distinct())


def _nodes(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes, numbered so that siblings follow one another, and the node at which each conversation ends."""
    # The depth is part of each hash, so the turns of a sequence can't change places.
    real = F.col("depth") > 0
    hashed = turns.select(
        "conv_id", "depth", "size", F.when(real, F.xxhash64("depth", "role_text", "text_role")).otherwise(0).alias("own_a"),
        F.when(real, F.xxhash64("text_role", "role_text", "depth")).otherwise(0).alias("own_b"))
    prefixes = stored(group_running(hashed, ["conv_id"], ["depth"], xors={"a": F.col("own_a"), "b": F.col("own_b")}),
                      "trie-prefixes")
    nodes = prefixes.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.min("size").alias("size"),
        F.min(F.col("a").bitwiseXOR(F.col("own_a"))).alias("up_a"), F.min(F.col("b").bitwiseXOR(F.col("own_b"))).alias("up_b"))
    ends = prefixes.groupBy("conv_id").agg(F.max(F.struct(*_NODE)).alias("end")).select("conv_id", "end.*")
    return stored(global_rank(nodes, ["depth", "up_a", "up_b", "conv_id"], "node"), "trie-nodes"), ends


def _families(nodes: DataFrame) -> DataFrame:
    """Nodes with the range of their children, their parent and its last child.

    A parent meets its children in blocks, so that one with very many doesn't burden one task.
    """
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
        F.min("node").alias("first_child"), F.max("node").alias("last_child"))
    nodes = stored(nodes.join(children, _NODE, "left"), "trie-children")
    parents = nodes.where("first_child is not null").select(
        (F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("node").alias("parent"),
        F.col("conv_id").alias("parent_conv_id"), F.col("last_child").alias("last_sibling"),
        F.explode(F.expr(f"sequence(first_child div {BLOCK}, last_child div {BLOCK})")).alias("block"))
    return stored(nodes.withColumn("block", F.expr(f"node div {BLOCK}"))
                  .join(parents, ["depth", "up_a", "up_b", "block"], "left").drop("block"), "trie-families")


def _tour(families: DataFrame) -> DataFrame:
    """The arcs of the Euler tour: entering node n is 2n, leaving it 2n + 1."""
    enter, leave = F.col("node") * 2, F.col("node") * 2 + 1
    after = (F.when(F.col("parent").isNull(), -1).when(F.col("node") == F.col("last_sibling"), F.col("parent") * 2 + 1)
             .otherwise(enter + 2))
    arcs = F.array(F.struct(enter.alias("id"), F.coalesce(F.col("first_child") * 2, leave).alias("next")),
                   F.struct(leave.alias("id"), after.alias("next")))
    return families.select("conv_id", "depth", F.explode(arcs).alias("arc")).select("conv_id", "depth", "arc.*")


def _subtree_totals(families: DataFrame, few: int) -> DataFrame:
    """Childless nodes and saved code points of each node's subtree, itself included."""
    values = families.select((F.col("node") * 2 + 1).alias("id"), F.col("first_child").isNull().cast("long").alias("leaf"),
                             ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    arcs = list_positions(_tour(families), ["conv_id", "depth"], few).join(values, "id", "left")
    sums = group_running(arcs, [], ["position"], sums={
        "leaves_so_far": F.coalesce("leaf", F.lit(0)), "saved_so_far": F.coalesce("saved", F.lit(0))})
    sign = F.when(F.col("id") % 2 == 1, 1).otherwise(-1)
    return sums.groupBy(F.expr("id div 2").alias("node")).agg(
        F.sum(sign * F.col("leaves_so_far")).alias("n_leaves"), F.sum(sign * F.col("saved_so_far")).alias("saved_tokens"))


def _hash_lists(batches):
    """SHA-256 of each node's list, whose pieces come in order, over batches of any size."""
    schema = pa.schema([("depth", pa.int64()), ("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    node, digest, done = None, None, []

    def result():
        return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*done), schema)], schema=schema)

    for batch in batches:
        *keys, pieces = (c.to_pylist() for c in batch.columns)
        for key, piece in zip(zip(*keys), pieces):
            if key == node:
                digest.update(b"," + piece.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(piece.encode())
        if done:
            yield result()
            done.clear()
    if node:
        done.append((*node, digest.hexdigest()))
        yield result()


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the conversations that end at each node, ascending and comma-joined."""
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string"))
    pieces = ends.groupBy(*_NODE, F.expr(f"conv_id div {BLOCK}").alias("block")).agg(F.array_join(ids, ",").alias("ids"))
    return (pieces.repartition(*_NODE).sortWithinPartitions(*_NODE, "block").select(*_NODE, "ids")
            .mapInArrow(_hash_lists, "depth long, a long, b long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, few: int = FEW) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one on.

    ``turns`` is as ``numbered_turns`` returns it.  Columns: conv_id (smallest conversation
    that starts so) and depth (turns), which together name the node; parent_conv_id; n_convs;
    n_children; n_leaves (childless nodes in the subtree); saved_tokens (code points that the
    subtree's shared turns would take up again); ends_sha256 (digest of the conversations that
    end here).  No conversations make no nodes.  ``few`` is the number of list elements that
    one task may rank.
    """
    nodes, ends = _nodes(turns)
    families = _families(nodes)
    n_children = F.coalesce(F.col("last_child") - F.col("first_child") + 1, F.lit(0))
    return (families.join(_subtree_totals(families, few), "node").join(_end_digests(ends), _NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", n_children.alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
