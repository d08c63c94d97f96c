"""What conversations that begin alike have in common, as a trie of their turns.

Each distinct sequence of first turns is a node.  Sums over subtrees come from
an Euler tour: every node has an arc that enters it and one that leaves it, the
arcs form one long list, and what a subtree holds lies between its two arcs.
The list is ranked across tasks by splicing: in each round a random quarter of
the arcs is taken out, each remembered with the arc before it, until one task
can hold the rest; then they are put back in reverse order.  The work of all
rounds together grows with the number of arcs, whatever the shape of the trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.running import running_totals
from shoplens.sources.interim import keep

# Arcs that one task ranks on its own.
LAST_ARCS = 1 << 16
# Ids joined into one text before they are hashed together.
_RUN = 1000
_NODE = ["k1", "k2"]


def _rank_rest(arcs: pd.DataFrame) -> pd.DataFrame:
    """Positions of a short list, by following each arc's links back in steps that double."""
    order = np.argsort(arcs["arc"].to_numpy())
    arc, after, steps = (arcs[c].to_numpy(np.int64)[order] for c in ("arc", "next", "steps"))
    has_next = after >= 0
    target = np.searchsorted(arc, after[has_next])
    before, far = np.arange(len(arc)), np.zeros(len(arc), np.int64)
    before[target], far[target] = np.flatnonzero(has_next), steps[has_next]
    while (before[before] != before).any():
        far, before = far + far[before], before[before]
    return pd.DataFrame({"arc": arc, "position": far})


def rank_list(links: DataFrame, last_arcs: int = LAST_ARCS) -> DataFrame:
    """The ``position`` of each ``arc`` in the one list that their ``next`` arcs form, from 0; -1 ends it."""
    rest, removed = keep(links.select("arc", "next", F.lit(1).cast("long").alias("steps"))), []
    while rest.count() > last_arcs:
        stays = F.xxhash64("arc", F.lit(len(removed))) % 2 == 0
        left = rest.where(stays)
        right = rest.where(~stays).select(F.col("arc").alias("arc2"), F.col("next").alias("next2"), F.col("steps").alias("steps2"))
        # An arc goes if it may and the one before it stays.
        met = keep(left.join(right, F.col("next") == F.col("arc2"), "full_outer"))
        both = F.col("arc").isNotNull() & F.col("arc2").isNotNull()
        removed.append(met.where(both).select(F.col("arc2").alias("gone"), "arc", "steps"))
        rest = keep(met.select(F.coalesce("arc", "arc2").alias("arc"), F.coalesce("next2", "next").alias("next"),
                               (F.coalesce("steps", F.lit(0)) + F.coalesce("steps2", F.lit(0))).alias("steps")))
    placed = keep(rest.groupBy().applyInPandas(_rank_rest, "arc long, position long"))
    for gone in reversed(removed):
        placed = keep(placed.union(gone.join(placed, "arc").select("gone", F.col("position") + F.col("steps"))))
    return placed


def subtree_totals(tree: DataFrame, last_arcs: int = LAST_ARCS) -> DataFrame:
    """Add ``leaves`` and ``total``, the childless nodes and the sum of ``value`` in each node's subtree.

    ``tree`` has one root; ``node`` and ``parent`` number its nodes from 0, and
    the root's parent is null.
    """
    # A node's children stand next to each other in this order, which tells each its next sibling.
    children = keep(running_totals(tree.where("parent is not null").select("node", "parent"),
                                   [F.col("parent"), F.col("node")], {"place": F.lit(1)}))
    sibling = children.select((F.col("place") - 1).alias("place"), F.col("parent").alias("of"), F.col("node").alias("sibling"))
    leaves_to = children.join(sibling, "place", "left").select(
        "node", F.when(F.col("of") == F.col("parent"), 2 * F.col("sibling")).otherwise(2 * F.col("parent") + 1).alias("out"))
    first = children.groupBy(F.col("parent").alias("node")).agg(F.min("node").alias("child"))
    nodes = keep(tree.select("node", "value").join(first, "node", "left").join(leaves_to, "node", "left"))

    enter = nodes.select((2 * F.col("node")).alias("arc"), F.coalesce(2 * F.col("child"), 2 * F.col("node") + 1).alias("next"))
    leave = nodes.select(2 * F.col("node") + 1, F.coalesce("out", F.lit(-1)))
    held = nodes.select((2 * F.col("node")).alias("arc"), F.col("child").isNull().cast("long").alias("leaf"), "value")
    tour = rank_list(enter.union(leave), last_arcs).join(held, "arc", "left").fillna(0, ["leaf", "value"])
    sums = running_totals(tour, [F.col("position")], {"leaves": F.col("leaf"), "total": F.col("value")})
    # What was added up on leaving a node, less what was before entering it.
    way = F.when(F.col("arc") % 2 == 1, 1).otherwise(-1)
    spans = sums.groupBy(F.floor(F.col("arc") / 2).alias("node")).agg(
        F.sum(way * F.col("leaves") + F.col("leaf")).alias("leaves"), F.sum(way * F.col("total") + F.col("value")).alias("total"))
    return tree.join(spans, "node")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (k1, k2, id) rows as runs of ids of one node, joined by commas."""
    for batch in batches:
        k1, k2, ids = (c.to_numpy() for c in batch.columns)
        new = np.flatnonzero(np.append(True, (k1[1:] != k1[:-1]) | (k2[1:] != k2[:-1]))) if len(ids) else []
        cuts = [at for a, b in zip(new, [*new[1:], len(ids)]) for at in range(a, b, _RUN)]
        texts = [",".join(map(str, ids[a:b].tolist())) for a, b in zip(cuts, [*cuts[1:], len(ids)])]
        yield pa.RecordBatch.from_arrays([pa.array(k1[cuts]), pa.array(k2[cuts]), pa.array(ids[cuts]),
                                          pa.array(texts, pa.string())], ["k1", "k2", "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per node over its sorted runs of ids."""
    key, digest = None, None
    for batch in batches:
        done = []
        for k1, k2, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if key == (k1, k2):
                digest.update(b",")
            else:
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = (k1, k2), hashlib.sha256()
            digest.update(ids.encode())
        yield _digest_rows(done)
    if key:
        yield _digest_rows([(*key, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    k1, k2, digests = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(k1, pa.int64()), pa.array(k2, pa.int64()), pa.array(digests, pa.string())],
                                      ["k1", "k2", "ends_sha256"])


def numbered_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """(conversation, place, role, text) with places from 1, in order of ``turn``, then role and text.

    A null turn comes first; a null role or text counts as empty.  Turns of no
    conversation are left out.
    """
    plain = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).cast("long").alias("conversation"), F.col(turn).alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    return running_totals(plain, [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")], {"place": F.lit(1)},
                          ["conversation"]).drop("turn")


def prefix_trie(turns: DataFrame, conversations: DataFrame, last_arcs: int = LAST_ARCS) -> DataFrame:
    """The trie of all ``conversations`` (ids, each once), whose ``turns`` come as :func:`numbered_turns` gives them.

    Returns a row per node, the root standing for no turns at all:

    - ``conv_id``, the smallest conversation that begins so, and ``depth``, the number of turns; the two name the node;
    - ``parent_conv_id``, which with ``depth`` - 1 names the parent, null for the root;
    - ``n_convs`` conversations that begin so, ``n_children``, and ``n_leaves``, the childless nodes in the subtree;
    - ``saved_tokens``, the characters that sharing saves in the subtree: those of each node's last text, once for
      every conversation but one;
    - ``ends_sha256``, a digest of the ids of the conversations that end here, in ascending order.

    Conversations without turns end at the root; without conversations there is no node.
    """
    # A node's name is made of the hashes of its turns, each with its place.
    turn = keep(turns.select("conversation", "place", F.char_length("text").cast("long").alias("size"),
                             F.xxhash64("place", "role", "text").alias("h1"),
                             F.xxhash64("text", F.lit(7), "role", "place").alias("h2")))
    paths = keep(running_totals(turn, [F.col("place")], {}, ["conversation"], {"k1": F.col("h1"), "k2": F.col("h2")}))
    nodes = paths.groupBy(*_NODE).agg(
        F.min("conversation").alias("conv_id"), F.first("place").cast("long").alias("depth"), F.count("*").alias("n_convs"),
        F.first("size").alias("size"), F.first(F.struct(
            F.col("k1").bitwiseXOR(F.col("h1")).alias("k1"), F.col("k2").bitwiseXOR(F.col("h2")).alias("k2"))).alias("up"))
    zero = F.lit(0).cast("long")
    root = conversations.select(F.col(conversations.columns[0]).cast("long").alias("c")).agg(
        F.min("c").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        zero.alias("k1"), zero.alias("k2"), "conv_id", zero.alias("depth"), "n_convs", zero.alias("size"),
        F.lit(None).cast("struct<k1: long, k2: long>").alias("up"))
    nodes = keep(running_totals(nodes.union(root), [F.col("conv_id"), F.col("depth")], {"number": F.lit(1)})
                 .withColumn("node", F.col("number") - 1).drop("number"))

    parents = nodes.select(F.struct(*_NODE).alias("up"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    named = keep(nodes.join(parents, "up", "left").withColumn("value", (F.col("n_convs") - 1) * F.col("size")))
    children = named.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))

    length = paths.groupBy("conversation").agg(F.max("place").alias("place"))
    ends = paths.join(length, ["conversation", "place"]).select(*_NODE, F.col("conversation").alias("id")).union(
        conversations.select(zero, zero, F.col(conversations.columns[0]).cast("long").alias("conversation"))
        .join(length, "conversation", "left_anti").select(zero, zero, "conversation"))
    runs = keep(ends.repartitionByRange(*_NODE, "id").sortWithinPartitions(*_NODE, "id").mapInArrow(
        _runs, "k1 long, k2 long, first long, ids string"))
    digests = runs.repartition(*_NODE).sortWithinPartitions(*_NODE, "first").mapInArrow(
        _digests, "k1 long, k2 long, ends_sha256 string")

    return (subtree_totals(named, last_arcs).join(children, "node", "left").join(digests, _NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"),
                    F.col("leaves").alias("n_leaves"), F.col("total").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
