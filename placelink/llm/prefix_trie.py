"""Prefix trie of conversations: which beginnings are shared, and what sharing saves.

A node stands for a sequence of first turns, and its members are the
conversations that start with it. What a subtree holds is found by the
Euler-tour technique. Every node has an arc that enters its subtree and one
that leaves it, and each arc knows the next one of the tour around the tree.
Ranking that list gives running totals along the tour, and a subtree's total
is the difference between its two arcs.

The list is ranked in two steps. Arcs are sorted by conversation, where long
stretches of the tour lie together, and each task links up the stretches in
its part. What remains is one row per stretch, ranked by pointer doubling. No
step needs a subtree, a node's children or the tour in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.operators.sequence import previous_value
from placelink.session import work_root

# Arcs that are linked up at once in a task.
ARCS = 1 << 20
# Conversation ids that are sorted together among a node's children.
_BUCKET = 1 << 16
_ROOT = b""


# ------------------------------------------------------------------- nodes

def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of every prefix of each conversation; turns come in order."""
    current, node, depth = None, _ROOT, 0
    for batch in batches:
        rows = []
        for key, role, text in zip(*[c.to_pylist() for c in batch.columns]):
            if key != current:
                current, node, depth = key, _ROOT, 0
            role = role.encode()
            parent, depth = node, depth + 1
            node = hashlib.blake2b(b"%b%d:%b%b" % (parent, len(role), role, text.encode()), digest_size=16).digest()
            rows.append((key, depth, node, parent, len(text)))
        columns = zip(*rows) if rows else [()] * 5
        types = [batch.schema.field(0).type, pa.int64(), pa.binary(), pa.binary(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         ["conv_id", "depth", "node", "parent", "characters"])


def prefixes(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
             role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation and prefix: ``conv_id``, ``depth``, ``node``, ``parent``,
    ``characters`` of the last turn, and whether the conversation ``ends`` there.

    Turns are ordered by ``turn`` (null first), then role and text; a null
    role or text counts as empty. ``conversations`` lists the ids of all
    conversations if some have no turns. Rows without an id are left out.
    """
    work_root(turns.sparkSession)
    rows = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    # Dealt out by a hash of the id: Spark leaves out a repartition by a column
    # that a union claims to be partitioned by, though its sides may not line up.
    ordered = rows.repartition(F.xxhash64("conv_id")).sortWithinPartitions("conv_id", "turn", "role", "text")
    found = ordered.select("conv_id", "role", "text").mapInArrow(
        _digests, "conv_id long, depth long, node binary, parent binary, characters long").checkpoint()
    length = found.groupBy("conv_id").agg(F.max("depth").alias("length"))
    if conversations is not None:
        every = conversations.where(F.col(conv_id).isNotNull()).select(F.col(conv_id).cast("long").alias("conv_id"))
        length = every.distinct().join(length, "conv_id", "left").select(
            "conv_id", F.coalesce("length", F.lit(0).cast("long")).alias("length"))
    roots = length.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(_ROOT).alias("node"),
                          F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("characters"),
                          (F.col("length") == 0).alias("ends"))
    return found.join(length, "conv_id").select(
        *found.columns, (F.col("depth") == F.col("length")).alias("ends")).unionByName(roots)


def trie_nodes(members: DataFrame) -> DataFrame:
    """The trie's nodes from ``prefixes``, one row each.

    ``conv_id`` is the smallest member and, with ``depth``, names the node;
    ``parent_conv_id`` does so for its parent. ``n_convs`` counts members,
    ``n_children`` children and ``n_leaves`` the childless nodes of the
    subtree. ``saved`` adds up, over the subtree, the characters that need not
    be kept again because members share them. No conversations, no nodes.
    """
    nodes = members.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("depth").alias("depth"),
        F.max("parent").alias("parent"), F.max("characters").alias("characters")).checkpoint()
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = nodes.groupBy("parent").agg(F.count(F.lit(1)).alias("n_children"), F.max("conv_id").alias("last_child"))
    nodes = nodes.join(above, "parent", "left").join(
        below.select(F.col("parent").alias("node"), "n_children", "last_child"), "node", "left")
    nodes = nodes.withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))).withColumn(
        "own_saved", (F.col("n_convs") - 1) * F.col("characters"))
    nodes = previous_value(nodes, "parent", ["conv_id"], "conv_id", F.floor(F.col("conv_id") / _BUCKET),
                           out="sibling", has_previous="_has_sibling").drop("_has_sibling").checkpoint()
    return nodes.join(subtree_totals(nodes), ["conv_id", "depth"]).select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved")


# -------------------------------------------------------------- Euler tour

def tour_arcs(nodes: DataFrame) -> DataFrame:
    """Both arcs of every node with the next arc of the tour.

    An arc is named by ``conv_id`` and ``side``: twice the node's depth, plus
    one for the arc that leaves. Children are visited from the last to the first.
    """
    arc = lambda conv, side, next_conv, next_side, leaves, saved: F.struct(
        conv.alias("conv_id"), side.alias("side"), next_conv.alias("next_conv"), next_side.alias("next_side"),
        leaves.cast("long").alias("leaves"), saved.cast("long").alias("saved"))
    conv, enter, leaf = F.col("conv_id"), 2 * F.col("depth"), F.col("n_children") == 0
    first = F.col("sibling").isNull()
    return nodes.select(F.inline(F.array(
        arc(conv, enter, F.coalesce("last_child", "conv_id"), enter + F.when(leaf, 1).otherwise(2), leaf,
            F.col("own_saved")),
        arc(conv, enter + 1, F.coalesce("sibling", "parent_conv_id"), F.when(first, enter - 1).otherwise(enter),
            F.lit(0), F.lit(0)))))


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link arcs to the first arc of their stretch and add up the totals along it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= ARCS:
            yield _stretches(held)
            held = []
    if held:
        yield _stretches(held)


def _stretches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches).combine_chunks()
    column = lambda name: table.column(name).fill_null(-1).to_numpy()
    conv, side, next_conv, next_side = (column(c) for c in ("conv_id", "side", "next_conv", "next_side"))
    has_next = table.column("next_conv").is_valid().to_numpy()
    ids, width = np.unique(conv), int(side.max(initial=0)) + 1
    key = np.searchsorted(ids, conv) * width + side
    order = np.argsort(key)
    place = np.minimum(np.searchsorted(ids, next_conv), len(ids) - 1)
    wanted = place * width + next_side
    found = order[np.minimum(np.searchsorted(key[order], wanted), len(key) - 1)]
    inside = has_next & (ids[place] == next_conv) & (next_side < width) & (key[found] == wanted)

    before = np.full(len(key), -1)
    before[found[inside]] = np.flatnonzero(inside)
    head = np.arange(len(key))
    leaves, saved = column("leaves").copy(), column("saved").copy()
    while len(on := np.flatnonzero(before >= 0)):
        back = before[on]
        leaves[on], saved[on] = leaves[on] + leaves[back], saved[on] + saved[back]
        head[on], before[on] = head[back], before[back]
    return pa.RecordBatch.from_arrays(
        [pa.array(conv), pa.array(side), pa.array(conv[head]), pa.array(side[head]), pa.array(leaves), pa.array(saved),
         pa.array(next_conv, mask=inside | ~has_next), pa.array(next_side, mask=inside | ~has_next)],
        ["conv_id", "side", "head_conv", "head_side", "leaves", "saved", "next_conv", "next_side"])


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, ``n_leaves`` and ``saved`` of every node's subtree."""
    arcs = tour_arcs(nodes).repartitionByRange("conv_id", "side").mapInArrow(
        _link, "conv_id long, side long, head_conv long, head_side long, leaves long, saved long, "
               "next_conv long, next_side long").checkpoint()
    # One row per stretch but the first: the stretch before it, and the totals up to that one's end.
    state = arcs.where("next_conv is not null").select(
        F.struct("next_conv", "next_side").alias("stretch"), F.struct("head_conv", "head_side").alias("before"),
        "leaves", "saved").checkpoint()
    while not state.where("before is not null").isEmpty():
        back = state.select(F.col("stretch").alias("before"), F.col("before").alias("_before"),
                            F.col("leaves").alias("_leaves"), F.col("saved").alias("_saved"))
        state = state.join(back, "before", "left").select(
            "stretch", F.col("_before").alias("before"),
            (F.col("leaves") + F.coalesce("_leaves", F.lit(0))).alias("leaves"),
            (F.col("saved") + F.coalesce("_saved", F.lit(0))).alias("saved")).checkpoint()
    earlier = state.select(F.col("stretch.next_conv").alias("head_conv"), F.col("stretch.next_side").alias("head_side"),
                           F.col("leaves").alias("_leaves"), F.col("saved").alias("_saved"))
    ranked = arcs.join(earlier, ["head_conv", "head_side"], "left")
    sign = F.when(F.col("side") % 2 == 1, 1).otherwise(-1)
    total = lambda c: F.sum(sign * (F.col(c) + F.coalesce("_" + c, F.lit(0))))
    between = ranked.groupBy("conv_id", F.floor(F.col("side") / 2).alias("depth")).agg(
        total("leaves").alias("_leaves"), total("saved").alias("_saved"))
    # The entering arc's own share lies before the difference.
    return nodes.join(between, ["conv_id", "depth"]).select(
        "conv_id", "depth", (F.col("_leaves") + (F.col("n_children") == 0).cast("long")).alias("n_leaves"),
        (F.col("_saved") + F.col("own_saved")).alias("saved"))
