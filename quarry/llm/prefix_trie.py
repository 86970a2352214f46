"""The trie of all beginnings of conversations, counted by one ROLLUP.

A conversation's turns stand side by side in columns, one for each position, so
``GROUP BY ROLLUP`` over these columns counts all beginnings of all lengths in one pass, and
``grouping_id`` tells how many turns a group has.  Conversations longer than one block of
columns go on in rows for the next blocks.  Such a row is grouped together with the node at
which the block before it ended, so the blocks of one conversation need not wait for each other.

A node is known by the XOR of its turns' hashes, each taken with its position.  A turn's node
is thus its parent's with one more hash, and a block can name the node before it from the
blocks' totals alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.running import SUM, XOR, totals_before
from quarry.session import checkpoint_root

# Turns that stand side by side.  Every row is counted once for each of them and once more.
BLOCK = 8
# Turns, blocks and nodes of one conversation are dealt out in stretches of 2**12.
STRETCH = 12

TURNS = [f"turn_{i}" for i in range(BLOCK)]
ROLLUP = """
SELECT block, prior_a, prior_b, {names}, grouping_id() AS absent, {totals}
FROM {{rows}} GROUP BY block, prior_a, prior_b, ROLLUP ({names})
"""


def number_turns(df: DataFrame) -> DataFrame:
    """Columns ``conv_id, position, role, text``: the turns of each conversation from 0 on.

    They are ordered by ``turn``, null first, and by role and text where that is equal.  Null
    roles and texts are empty.  Turns without a conversation id are left out.
    """
    turns = df.filter("conv_id is not null").select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    stretch = F.coalesce(F.shiftright(F.col("turn").cast("long"), STRETCH), F.lit(-(2**62)))
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    numbered = totals_before(turns, "conv_id", stretch, order, position=(SUM, F.lit(1).cast("long")))
    return numbered.select("conv_id", "position", "role", "text")


def _xor(values: list[Column]) -> Column:
    return reduce(Column.bitwiseXOR, [F.coalesce(v, F.lit(0).cast("long")) for v in values])


def _blocks(turns: DataFrame, members: DataFrame | None) -> DataFrame:
    """One row per conversation and block: its turns as columns, and the node before them."""
    slot = F.pmod("position", F.lit(BLOCK))
    hashed = turns.select(
        "conv_id", F.floor(F.col("position") / BLOCK).alias("block"), slot.alias("slot"),
        F.xxhash64("position", "role", "text").alias("a"), F.xxhash64("text", "role", "position").alias("b"), F.length("text").alias("size"),
    )
    if members is not None:
        none = [F.lit(None).cast(t) for t in ("long", "long", "long", "int")]
        hashed = hashed.union(members.filter("conv_id is not null").select("conv_id", F.lit(0).cast("long"), *none))
    at = lambda i, c: F.when(F.col("slot") == i, F.col(c))
    wide = hashed.groupBy("conv_id", "block").agg(
        *[fold(at(i, c)).alias(f"{c}_{i}") for i in range(BLOCK) for c, fold in (("a", F.bit_xor), ("b", F.bit_xor), ("size", F.max))]
    )
    turn = lambda i: F.when(F.col(f"a_{i}").isNotNull(), F.struct(*[F.col(f"{c}_{i}").alias(c) for c in ("a", "b", "size")]))
    whole = [_xor([F.col(f"{c}_{i}") for i in range(BLOCK)]).alias(c) for c in ("a", "b")]
    wide = wide.select("conv_id", "block", *whole, *[turn(i).alias(name) for i, name in enumerate(TURNS)])
    return totals_before(wide, "conv_id", F.shiftright("block", STRETCH), ["block"], prior_a=(XOR, F.col("a")), prior_b=(XOR, F.col("b")))


def _roll_up(blocks: DataFrame, **totals: str) -> DataFrame:
    """``totals`` for every node: its hash ``a, b``, its depth and its last turn."""
    query = ROLLUP.format(names=", ".join(TURNS), totals=", ".join(f"{sql} AS {name}" for name, sql in totals.items()))
    groups = blocks.sparkSession.sql(query, rows=blocks).withColumn("n_turns", F.lit(BLOCK) - F.bit_count("absent"))
    last = F.get(F.array(*TURNS), F.col("n_turns") - 1)
    # Where the last column of a group is empty, the conversation has ended before it.
    nodes = groups.withColumn("last", last).filter("last is not null or (n_turns = 0 and block = 0)")
    key = [_xor([F.col(f"prior_{c}"), *[F.col(f"{t}.{c}") for t in TURNS]]).alias(c) for c in ("a", "b")]
    return nodes.select(*key, (F.col("block") * BLOCK + F.col("n_turns")).alias("depth"), "last", *totals)


def _digests(ends: DataFrame) -> DataFrame:
    """``a, b, ends_sha256`` of ``ends(a, b, conv_id)``: the ids in order, joined by commas.

    The ids of a node pass through one task in order, and only a batch of them is held there.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, done = None, None, []

        def finished() -> pa.RecordBatch:
            columns = list(zip(*done)) or [[], [], []]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], names=["a", "b", "ends_sha256"])

        for batch in batches:
            a, b, ids = (batch.column(i) for i in range(3))
            keys, names = list(zip(a.to_pylist(), b.to_pylist())), pc.cast(ids, pa.string()).to_pylist()
            changes = [i for i in range(1, len(keys)) if keys[i] != keys[i - 1]]
            for start, end in zip([0, *changes], [*changes, len(keys)]):
                if start == end:
                    continue
                joined = ",".join(names[start:end]).encode()
                if keys[start] == node:
                    state.update(b"," + joined)
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = keys[start], hashlib.sha256(joined)
            yield finished()
            done = []
        if node:
            done = [(*node, state.hexdigest())]
            yield finished()

    ordered = ends.select("a", "b", F.col("conv_id").cast("long")).repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    return ordered.mapInArrow(digest, "a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns(conv_id, turn, role, text)``.

    The root is the beginning without turns.  A conversation is a member of all nodes on its
    way.  ``members(conv_id)`` may name conversations that have no turns; they belong to the
    root alone.  Other columns are ignored; see :func:`number_turns` for nulls and ties.  An
    empty table has no nodes.

    ``conv_id`` is a node's smallest member, ``parent_conv_id`` its parent's (null at the
    root), ``n_convs`` the number of members, ``n_children`` that of nodes one turn longer and
    ``n_leaves`` that of nodes without children in its subtree, itself included.
    ``saved_tokens`` is what sharing saves there, in characters: for each node those of its
    last text, once for every member but the first.  ``ends_sha256`` is the digest of the
    members that end at the node.
    """
    checkpoint_root(turns.sparkSession)
    blocks = _blocks(number_turns(turns), members).checkpoint()
    nodes = _roll_up(blocks, conv_id="min(conv_id)", n_convs="count(*)")
    parent = [F.when(F.col("depth") > 0, F.col(c).bitwiseXOR(F.col(f"last.{c}"))).alias(f"parent_{c}") for c in ("a", "b")]
    saved = ((F.col("n_convs") - 1) * F.coalesce("last.size", F.lit(0))).alias("saved")
    nodes = nodes.select("a", "b", "depth", "conv_id", "n_convs", saved, *parent).checkpoint()
    children = nodes.filter("depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, ["a", "b"], "left").fillna(0, ["n_children"]).checkpoint()

    # A node's subtree holds what its members stand for as smallest members, except that the
    # smallest member of the node itself may also stand for nodes above.
    stands_for = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    below = _roll_up(blocks.join(stands_for, "conv_id"), subtree="sum(saved)", n_leaves="sum(leaves)").drop("depth", "last")
    placed = totals_before(nodes, "conv_id", F.shiftright("depth", STRETCH), ["depth"], above=(SUM, F.col("saved")))

    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    digests = _digests(blocks.groupBy("conv_id").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")))
    found = placed.join(below, ["a", "b"]).join(digests, ["a", "b"], "left").join(parents, ["parent_a", "parent_b"], "left")
    return found.select(
        *[F.col(c).cast("long") for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves")],
        (F.col("subtree") - F.col("above")).cast("long").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
