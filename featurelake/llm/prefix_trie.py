"""The prefix trie of conversations, counted by one SQL ROLLUP over columns of turns.

A node is a distinct sequence of first turns. Conversations are laid out in blocks of eight
turns, one column for each place, and a ROLLUP over those columns counts all prefixes
together. Longer conversations go on in further blocks. A block is keyed by the node that the
one before ends in: the combined 128-bit hashes of all turns so far, so that the blocks of all
depths are counted at once.

A second ROLLUP, over the nodes, sums up what lies in each node's subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelake.session import store

BLOCK_TURNS = 8
_TURNS_OF_A_PART = 1024
WORD = r"[^\x20\x09-\x0D]+"


def number_turns(
    conversations: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text"
) -> DataFrame:
    """``id``, ``place`` (from 1), ``role`` and ``text`` of every turn.

    Turns are ordered by number, null first, and equal numbers by role and text. A null role or text counts as
    empty, repeated rows are repeated turns, and rows without an id belong to no conversation and are left out.
    A long conversation is numbered in parts of about a thousand turn numbers.
    """
    empty = lambda column: F.coalesce(F.col(column), F.lit("")).alias(column)
    rows = conversations.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(turn_column).alias("turn"), empty(role_column).alias("role"), empty(text_column).alias("text"),
        F.floor(F.col(turn_column) / _TURNS_OF_A_PART).alias("part"),
    )
    by_part = Window.partitionBy("id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("id", "part").agg(F.count(F.lit(1)).alias("n"))
    begins = counts.select("id", F.col("part").alias("begun"), F.coalesce(F.sum("n").over(by_part), F.lit(0)).alias("begin"))
    within = F.row_number().over(Window.partitionBy("id", "part").orderBy("turn", "role", "text"))
    numbered = rows.withColumn("within", within).alias("r").join(
        begins.alias("b"), (F.col("r.id") == F.col("b.id")) & F.col("part").eqNullSafe(F.col("begun"))
    )
    return numbered.select("r.id", (F.col("begin") + F.col("within")).alias("place"), "role", "text")


def _root() -> Column:
    """The node without any turn."""
    return F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))


def _combined(nodes: list[Column]) -> Column:
    """The node reached from a node by further turns; null turns change nothing."""
    half = lambda name: reduce(lambda x, y: x.bitwiseXOR(y), [F.coalesce(n[name], F.lit(0).cast("long")) for n in nodes])
    return F.struct(half("a").alias("a"), half("b").alias("b"))


def _blocks(turns: DataFrame) -> DataFrame:
    """Conversations in blocks of turns: ``id``, ``block``, the node it ``start``s from, ``t1`` to ``t8``, ``end`` and ``length``.

    A turn is its hash, in two halves, and its number of words; past the end it is null.
    """
    turn = F.struct(
        F.xxhash64("place", "role", "text").alias("a"), F.xxhash64(F.lit("second half"), "place", "role", "text").alias("b"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
    )
    placed = turns.select("id", "place", F.floor((F.col("place") - 1) / BLOCK_TURNS).alias("block"), turn.alias("turn"))
    columns = [f"t{k + 1}" for k in range(BLOCK_TURNS)]
    blocks = (
        placed.groupBy("id", "block")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "turn"))).alias("turns"), F.max("place").alias("length"),
            F.bit_xor("turn.a").alias("a"), F.bit_xor("turn.b").alias("b"),
        )
        .select("id", "block", "length", "a", "b", *[F.get("turns", F.lit(k))["turn"].alias(c) for k, c in enumerate(columns)])
    )
    so_far = Window.partitionBy("id").orderBy("block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.struct(F.bit_xor("a").over(so_far).alias("a"), F.bit_xor("b").over(so_far).alias("b"))
    ended = blocks.withColumn("end", end)
    start = F.struct(*[F.col(f"end.{h}").bitwiseXOR(F.col(h)).alias(h) for h in "ab"])
    return ended.select("id", "block", start.alias("start"), *columns, "end", "length")


def _rollup(rows: DataFrame, measures: str) -> DataFrame:
    """``measures`` of every prefix of every block: its ``node``, its last ``turn`` and its ``level`` in the block.

    Where a conversation ends, the ROLLUP goes on with null turns; those are no nodes.
    """
    turns = [f"t{k + 1}" for k in range(BLOCK_TURNS)]
    listed = ", ".join(turns)
    rolled = rows.sparkSession.sql(
        f"SELECT start, {listed}, grouping_id(start, {listed}) AS missing, {measures} FROM {{rows}} GROUP BY start, ROLLUP ({listed})", rows=rows
    )
    level = F.lit(BLOCK_TURNS) - F.bit_count("missing")
    last = F.get(F.array(*turns), level - 1)
    nodes = rolled.select("*", _combined([F.col("start"), *map(F.col, turns)]).alias("node"), level.alias("level"), F.when(level > 0, last).alias("turn"))
    return nodes.where("level = 0 OR turn IS NOT NULL").drop("missing")


def _listed_ids(ends: DataFrame) -> DataFrame:
    """Per ``node`` the SHA-256 of the ids of the conversations that end there, ascending and joined by commas.

    The ids pass through in order and are never held together, so that any number may end in one node.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            a, b, ids = (batch.column(k).to_numpy() for k in range(3))
            cuts = np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1
            done = []
            for begin, end in zip([0, *cuts], [*cuts, len(ids)]) if len(ids) else []:
                text = ",".join(map(str, ids[begin:end].tolist())).encode()
                if (a[begin], b[begin]) == node:
                    digest.update(b"," + text)
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a[begin], b[begin]), hashlib.sha256(text)
            yield _digest_rows(done)
        if node:
            yield _digest_rows([(*node, digest.hexdigest())])

    ordered = ends.select("node.a", "node.b", F.col("id").cast("long")).repartition("a", "b").sortWithinPartitions("a", "b", "id")
    return ordered.mapInArrow(digests, "a long, b long, ends string").select(F.struct("a", "b").alias("node"), "ends")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], ["a", "b", "ends"])


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (as ``number_turns`` gives them), the textless root included.

    ``conversations`` may list all ids, in a column ``id``, to count those without any turn at the root. Ids are
    whole numbers. Columns: ``conv_id`` (the node's smallest conversation), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (words that need no second computation when each
    prefix is stored once, in the whole subtree), ``ends_sha256``, and the node's last ``role`` and ``text`` can
    be looked up with ``conv_id`` and ``depth``. Without any conversation there is no node.
    """
    blocks = store(_blocks(turns), "turn-blocks")
    turnless = blocks.limit(0)
    if conversations is not None:
        absent = conversations.select("id").where("id IS NOT NULL").distinct().join(blocks.where("block = 0"), "id", "left_anti")
        turnless = absent.select(
            "id", F.lit(0).cast("long").alias("block"), _root().alias("start"),
            *[F.lit(None).cast(blocks.schema[f"t{k + 1}"].dataType).alias(f"t{k + 1}") for k in range(BLOCK_TURNS)],
            _root().alias("end"), F.lit(0).cast("long").alias("length"),
        )
    rows = blocks.unionByName(turnless)
    last = F.max_by(F.struct("end", "length"), "block")
    ends = rows.groupBy("id").agg(last.alias("last")).select("id", F.col("last.end").alias("node"), F.col("last.length").alias("length"))
    rows = rows.join(ends.select("id", F.col("length").alias("whole")), "id")

    counted = _rollup(rows, "min(id) AS conv_id, count(*) AS n_convs, max(whole) AS longest, min(block) AS block")
    depth = F.col("block") * BLOCK_TURNS + F.col("level")
    # The start of a later block is the end of the one before, where it has been counted.
    nodes = store(counted.withColumn("depth", depth).where("level > 0 OR block = 0"), "trie-nodes")

    # What each node adds to the sums of all nodes above it. Blocks further down add theirs at the place
    # where they start, by way of the conversation that is the smallest of their nodes.
    own = nodes.withColumns({
        "leaves": (F.col("longest") == F.col("depth")).cast("long"),
        "saved": (F.col("n_convs") - 1) * F.coalesce(F.col("turn.words"), F.lit(0)),
    })
    deeper = Window.partitionBy("id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    by_block = own.where(F.col("longest") > BLOCK_TURNS).groupBy(F.col("conv_id").alias("id"), "block").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    below = (
        blocks.where((F.col("block") > 0) | (F.col("length") == BLOCK_TURNS)).join(by_block, ["id", "block"], "left")
        .withColumns({v: F.sum(v).over(deeper) for v in ("leaves", "saved")})
        .where("leaves IS NOT NULL")
    )
    turns_and_sums = ["start", *[f"t{k + 1}" for k in range(BLOCK_TURNS)], "leaves", "saved"]
    sums = _rollup(own.select(turns_and_sums).unionByName(below.select(turns_and_sums)), "sum(leaves) AS leaves, sum(saved) AS saved")
    sums = sums.where((F.col("level") > 0) | (F.col("start") == _root())).select("node", "leaves", "saved")

    parent = F.when(F.col("depth") > 0, _combined([F.col("node"), F.col("turn")]))
    nodes = nodes.select("node", parent.alias("parent"), "conv_id", "depth", "n_convs")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(sums, "node").join(children, "node", "left").join(_listed_ids(ends), "node", "left").join(above, "parent", "left")
        .select(
            "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
            F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
            F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
