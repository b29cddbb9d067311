"""The trie of shared conversation beginnings, measured with an Euler tour.

Every distinct sequence of first turns is a node; conversations that begin with
it are its members. The tree is turned into one linked list: each node has an
enter and an exit arc, and the arcs follow each other as a walk around the tree
would pass them. List ranking finds every arc's place on that walk together
with the totals of everything passed before it, so the leaves and savings of a
subtree are the difference between its node's two arcs. No step follows a path
from node to node, and a tree as deep as it has nodes costs no more rounds than
a flat one.

Ranking contracts the list: by coin toss some arcs take over the arc behind
them, until few enough are left to walk through in one task; the arcs taken
over then get their places back in reverse order. Children of one node are
chained per partition first and the partitions' chains are joined, so a node
with very many children is never gathered in one task. Members are counted
before they are shuffled.

Turns are ordered by number, NULL first; turns with one number by a hash of
their content. NULL role and text count as empty, repeated rows as repeated
turns, and rows without a conversation id are left out. An empty table has no
nodes. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.sources.workspace import checkpoint_dir

WALKED_ARCS = 100_000
TOTALS = ("leaves", "saved")


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: the 128-bit key of the conversation up to it, that of the turn before, and the text's bytes."""
    content = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    narrow = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        "turn",
        F.xxhash64(*content).alias("c1"),
        F.xxhash64(F.lit(1), *content).alias("c2"),
        F.octet_length(content[1]).cast("bigint").alias("bytes"),
    )
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "c1", "c2")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        narrow.withColumns(
            {"depth": F.row_number().over(in_order).cast("bigint"), "ends": F.lead("c1").over(in_order).isNull()}
        )
        .withColumns({"t1": F.xxhash64("depth", "c1", "c2"), "t2": F.xxhash64(F.lit(1), "depth", "c1", "c2")})
        .withColumns({"k1": F.bit_xor("t1").over(so_far), "k2": F.bit_xor("t2").over(so_far)})
        .select(
            "conv_id", "depth", "ends", "bytes", "k1", "k2",
            F.col("k1").bitwiseXOR(F.col("t1")).alias("p1"),
            F.col("k2").bitwiseXOR(F.col("t2")).alias("p2"),
        )
    )


def _ends_sha256(ends: DataFrame) -> DataFrame:
    """(k1, k2, ends_sha256): hash of the comma-joined ids that end at a node, in ascending order.

    Ids are joined in blocks of 65,536 possible values; the blocks then stream
    through the hash, so a node where very many conversations end needs no
    memory for them.
    """
    blocks = ends.groupBy("k1", "k2", F.shiftright("conv_id", 16).alias("block")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",").alias("ids")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest, done = None, None, []
        for batch in batches:
            for k1, k2, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3))):
                if node == (k1, k2):
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (k1, k2), hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], ["k1", "k2", "ends_sha256"])
                done = []
        if node:
            yield pa.RecordBatch.from_arrays(
                [pa.array([x]) for x in (*node, digest.hexdigest())], ["k1", "k2", "ends_sha256"]
            )

    ordered = blocks.repartition("k1", "k2").sortWithinPartitions("k1", "k2", "block")
    return ordered.mapInArrow(run, "k1 bigint, k2 bigint, ends_sha256 string")


def _family(nodes: DataFrame) -> DataFrame:
    """Adds each node's parent, next sibling, first child and number of children (any order of siblings will do)."""
    family = ["p1", "p2", "block"]
    children = nodes.filter("depth > 0").withColumn("block", F.shiftright("node", 33))
    blocks = children.groupBy(*family).agg(F.min("node").alias("first"), F.count("*").alias("n"))
    parents = nodes.select(
        F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("node").alias("parent"),
        F.col("conv_id").alias("parent_conv_id"),
    )
    blocks = (
        blocks.join(parents, ["p1", "p2"])
        .withColumn("next_block", F.lead("first").over(Window.partitionBy("p1", "p2").orderBy("block")))
        .checkpoint()
    )
    first = blocks.groupBy(F.col("parent").alias("node")).agg(
        F.min("first").alias("first_child"), F.sum("n").alias("n_children")
    )
    following = F.lead("node").over(Window.partitionBy(*family).orderBy("node"))
    linked = (
        children.select(*family, "node", following.alias("following"))
        .join(blocks.select(*family, "parent", "parent_conv_id", "next_block"), family)
        .select("node", "parent", "parent_conv_id", F.coalesce("following", "next_block").alias("sibling"))
    )
    return nodes.join(linked, "node", "left").join(first, "node", "left").fillna(0, ["n_children"])


def _tour(nodes: DataFrame) -> DataFrame:
    """The arcs in a linked list: node n is entered by arc 2n and left by arc 2n + 1. Weights lie on the enter arcs."""

    def enter(node: str) -> Column:
        return F.col(node) * 2

    def leave(node: str) -> Column:
        return F.col(node) * 2 + 1

    zero = F.lit(0).cast("bigint")
    arcs = F.array(
        F.struct(
            enter("node").alias("arc"),
            F.coalesce(enter("first_child"), leave("node")).alias("next"),
            (F.col("n_children") == 0).cast("bigint").alias("leaves"),
            ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"),
        ),
        F.struct(
            leave("node").alias("arc"),
            F.coalesce(enter("sibling"), leave("parent")).alias("next"),
            zero.alias("leaves"),
            zero.alias("saved"),
        ),
    )
    return nodes.select(F.inline(arcs))


def _walk(arcs: DataFrame) -> DataFrame:
    """Totals before each arc of a short list, found by following it in one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = {row["arc"]: row for batch in batches for row in batch.to_pylist()}
        if not rows:
            return
        (arc,) = rows.keys() - {row["next"] for row in rows.values()}
        leaves = saved = 0
        places = []
        while arc is not None:
            row = rows[arc]
            places.append((arc, leaves, saved))
            leaves, saved, arc = leaves + row["leaves"], saved + row["saved"], row["next"]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*places)], ["arc", *TOTALS])

    return arcs.select("arc", "next", *TOTALS).repartition(1).mapInArrow(run, "arc bigint, leaves bigint, saved bigint")


def rank_list(arcs: DataFrame, walked_arcs: int = WALKED_ARCS) -> DataFrame:
    """(arc, leaves, saved): the sums of both weights over all arcs before each one.

    ``arcs`` (arc, next, leaves, saved) is one linked list whose last ``next``
    is NULL. At most ``walked_arcs`` arcs are followed one by one.
    """
    def heads(arc: str, toss: int) -> Column:
        return F.xxhash64(F.col(arc), F.lit(toss)) % 2 == 0

    arcs = arcs.checkpoint()
    taken_over = []
    while arcs.count() > walked_arcs:
        toss = len(taken_over)
        takes = F.coalesce(heads("arc", toss) & ~heads("next", toss), F.lit(False)) & F.col("next").isNotNull()
        behind = arcs.filter(~heads("arc", toss)).select(*(F.col(name).alias(f"{name}_b") for name in arcs.columns))
        met = arcs.filter(takes).join(behind, F.col("next") == F.col("arc_b"), "full_outer").checkpoint()
        pairs = met.filter("arc IS NOT NULL")
        taken_over.append(pairs.select("arc", "arc_b", *TOTALS))
        arcs = (
            arcs.filter(heads("arc", toss) & ~takes)
            .unionByName(met.filter("arc IS NULL").select(*(F.col(f"{name}_b").alias(name) for name in arcs.columns)))
            .unionByName(
                pairs.select(
                    "arc", F.col("next_b").alias("next"), *((F.col(x) + F.col(f"{x}_b")).alias(x) for x in TOTALS)
                )
            )
            .checkpoint()
        )
    placed = _walk(arcs)
    for pairs in reversed(taken_over):
        own = F.struct("arc", *TOTALS)
        other = F.struct(F.col("arc_b").alias("arc"), *((F.col(x) + F.col(f"{x}_b")).alias(x) for x in TOTALS))
        pairs = pairs.withColumnsRenamed({x: f"{x}_b" for x in TOTALS})
        both = F.when(F.col("arc_b").isNull(), F.array(own)).otherwise(F.array(own, other))
        placed = placed.join(pairs, "arc", "left").select(F.inline(both)).checkpoint()
    return placed


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, walked_arcs: int = WALKED_ARCS) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    A node is named by its smallest member ``conv_id`` and its ``depth`` in
    turns; the root has depth 0 and all conversations as members.
    ``saved_tokens`` counts the UTF-8 bytes that need not be processed again
    when members share the node's last text, summed over the subtree.
    ``conversations`` (conv_id) names conversations that may have no turns.
    """
    checkpoint_dir(turns.sparkSession)
    prefixes = _prefixes(turns).checkpoint()
    ids = prefixes.filter("depth = 1").select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint")))
        ids = ids.distinct().checkpoint()
    no_key = [F.lit(0).cast("bigint").alias(name) for name in ("k1", "k2")]
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0")
    below = prefixes.groupBy("k1", "k2").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *(F.first(name).alias(name) for name in ("depth", "bytes", "p1", "p2")),
    )
    nodes = (
        below.unionByName(root.select("*", *no_key, F.lit(0).alias("depth"), F.lit(0).alias("bytes")), True)
        .withColumn("node", F.monotonically_increasing_id())
        .checkpoint()
    )
    nodes = _family(nodes).checkpoint()
    subtrees = (
        rank_list(_tour(nodes), walked_arcs)
        .groupBy(F.shiftright("arc", 1).alias("node"))
        .agg(*((F.max(x) - F.min(x)).alias(x) for x in TOTALS))
    )
    ends = prefixes.filter("ends").select("k1", "k2", "conv_id")
    if conversations is not None:
        ends = ends.unionByName(ids.join(prefixes.filter("depth = 1"), "conv_id", "left_anti").select(*no_key, "conv_id"))
    return (
        nodes.join(subtrees, "node")
        .join(_ends_sha256(ends), ["k1", "k2"], "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
            F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
