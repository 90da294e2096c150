"""The trie of conversation beginnings, by ROLLUP over columns of turn ids.

Conversations that begin with the same turns share a path in the trie, and its
nodes say what sharing that beginning would save.  A conversation is laid out in
blocks of a few turns, one column per place.  ``ROLLUP`` over these columns
aggregates all beginnings at once, ``grouping_id`` tells how many turns a group
has.  Longer conversations go on in further blocks, keyed by the node that the
block before ended in, so any length takes the same number of steps.

A node is owned by its smallest member.  Once a conversation owns a node it owns
all further ones on its way, so what a whole subtree holds is the sum of one
number per member: the bytes that the member shares with smaller ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import written
from tessera.operators.ranking import global_positions, running_totals
from tessera.session import prepare

BLOCK_TURNS = 8
# A turn's id: three numbers of 40 bits from a digest of its place, role and text, and the bytes of
# the text.  The ids of all turns up to a node, added up, name the node.
_PARTS = ("x", "y", "z", "bytes")


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` with turns numbered from 0 within each conversation.

    Turns are ordered by ``turn`` (null first); ties, also repeated rows, by a
    digest of role and text.  A null role or text becomes empty; rows without
    ``conv_id`` belong to no conversation and are left out.
    """
    prepare(turns.sparkSession)
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.filter("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"))
    rows = rows.withColumn("_tie", F.sha2(F.concat_ws(" ", F.length("role").cast("string"), "role", "text"), 256))
    # Positions over the whole table, so that one huge conversation is numbered by many tasks.
    placed = global_positions(rows, ["conv_id", "turn", "_tie"], "_at")
    firsts = placed.groupBy("conv_id").agg(F.min("_at").alias("_first"))
    return placed.join(firsts, "conv_id").select("conv_id", (F.col("_at") - F.col("_first")).alias("turn"), "role", "text")


def _turn_id() -> Column:
    digest = F.sha2(F.concat_ws(" ", F.col("turn").cast("string"), F.length("role").cast("string"), "role", "text"), 256)
    numbers = [F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 10).cast("long").alias(part) for i, part in enumerate(_PARTS[:3])]
    return F.struct(*numbers, F.octet_length("text").cast("long").alias("bytes"))


def _blocks(turns: DataFrame, conversations: DataFrame, width: int) -> DataFrame:
    """One row per conversation and block: the ids of its turns in ``t0``, ``t1``..., and the node before them."""
    ids = turns.select("conv_id", "turn", _turn_id().alias("id"))
    # A row without a turn makes sure that conversations without turns have their block.
    ids = ids.unionByName(conversations.select("conv_id", F.lit(0).cast("long").alias("turn"), F.lit(None).cast(ids.schema["id"].dataType).alias("id")))
    columns = [F.max(F.when(F.col("turn") % width == i, F.col("id"))).alias(f"t{i}") for i in range(width)]
    sums = [F.coalesce(F.sum(f"id.{part}"), F.lit(0)).alias(f"_{part}") for part in _PARTS]
    blocks = ids.groupBy("conv_id", F.floor(F.col("turn") / width).alias("block")).agg(*columns, *sums, F.count("id").alias("turns"))
    blocks = running_totals(blocks, ["conv_id"], "block", {part: F.col(f"_{part}") for part in _PARTS})
    before = F.struct(*[(F.col(part) - F.col(f"_{part}")).alias(part) for part in _PARTS])
    return blocks.select("conv_id", "block", before.alias("before"), "turns", *[f"t{i}" for i in range(width)])


def _along(start: Column, path: Column) -> Column:
    """The node reached from ``start`` by the turns of ``path``."""

    def total(part: str) -> Column:
        return F.aggregate(path, start[part], lambda so_far, turn: so_far + turn[part])

    return F.struct(*[total(part).alias(part) for part in _PARTS])


def _all_beginnings(blocks: DataFrame, width: int, *measures: str) -> DataFrame:
    """Aggregate ``measures`` over the members of every node: ``depth, node, parent`` and the measures."""
    places = ", ".join(f"t{i}" for i in range(width))
    groups = blocks.sparkSession.sql(
        f"""SELECT block, before, array_compact(array({places})) AS path, {width} - bit_count(grouping_id()) AS steps, {", ".join(measures)}
        FROM {{blocks}} GROUP BY block, before, ROLLUP ({places})""",
        blocks=blocks,
    )
    # Conversations that ended earlier have no turn in the last place of a group; a block's start is the last node before it.
    groups = groups.filter("size(path) = steps AND (steps > 0 OR block = 0)")
    shorter = F.slice("path", F.lit(1), F.greatest(F.col("steps") - 1, F.lit(0)))
    parent = F.when((F.col("block") > 0) | (F.col("steps") > 0), _along(F.col("before"), shorter))
    found = groups.columns[4:]
    return groups.select((F.col("block") * width + F.col("steps")).alias("depth"), _along(F.col("before"), F.col("path")).alias("node"), parent.alias("parent"), *found)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, width: int = BLOCK_TURNS) -> tuple[DataFrame, DataFrame]:
    """All nodes of the trie, and the node in which every conversation ends.

    ``turns`` has ``conv_id, turn, role, text`` and is read as ``numbered_turns``
    says; ``conversations`` may add ``conv_id`` without turns, which belong to
    the root only.  Other columns are not read.  No conversations give no nodes.

    The nodes have ``node`` (their id), ``depth`` (0: the root, without a text),
    ``conv_id`` (the smallest member), ``parent_conv_id`` (null for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes of the subtree)
    and ``saved_bytes`` (over the subtree, the bytes of each node's last text
    times its members but one).  The second table has ``conv_id, node``.
    """
    turns = numbered_turns(turns)
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long")))
    blocks = written(_blocks(turns, ids.distinct(), width), "turn-blocks")

    nodes = written(_all_beginnings(blocks, width, "min(conv_id) AS conv_id"), "prefix-owners")
    # Where each conversation leaves the way of smaller ones; copies of a smaller one never do.
    entries = nodes.groupBy("conv_id").agg(F.min(F.struct("depth", "parent")).alias("e")).select("conv_id", F.col("e.depth").alias("own"), F.col("e.parent").alias("parent"))
    entries = entries.join(nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent", "left")
    entries = written(entries, "prefix-entries")
    branches = entries.filter("own > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("own") - 1).alias("depth")).agg(F.count(F.lit(1)).alias("branches"))
    branches = written(branches, "prefix-branches")

    path = F.array_compact(F.array(*[f"t{i}" for i in range(width)]))
    last = blocks.groupBy("conv_id").agg(F.sum("turns").alias("length"), F.max_by(F.struct("before", path.alias("path")), "block").alias("b"))
    ends = written(last.select("conv_id", "length", _along(F.col("b.before"), F.col("b.path")).alias("node")), "conversation-ends")
    members = ends.join(entries, "conv_id", "left").join(branches.withColumnRenamed("depth", "length"), ["conv_id", "length"], "left")
    shared = F.when(F.col("own") == 0, 0).otherwise(F.coalesce("parent.bytes", "node.bytes"))
    leaf = F.col("own").isNotNull() & F.col("branches").isNull()
    members = members.select("conv_id", "length", "own", "parent_conv_id", shared.alias("shared"), leaf.cast("long").alias("leaf"))

    owner = "min(struct(conv_id, length, own, parent_conv_id, shared)) AS owner"
    trie = _all_beginnings(blocks.join(members, "conv_id"), width, owner, "count(*) AS n_convs", "sum(leaf) AS n_leaves", "sum(shared) AS shared")
    trie = trie.withColumn("conv_id", F.col("owner.conv_id")).join(branches, ["conv_id", "depth"], "left")
    own_way = (F.col("owner.length") > F.col("depth")).cast("long")
    trie = trie.select(
        "node",
        "conv_id",
        "depth",
        F.when(F.col("depth") > F.col("owner.own"), F.col("conv_id")).otherwise(F.col("owner.parent_conv_id")).alias("parent_conv_id"),
        "n_convs",
        (own_way + F.coalesce("branches", F.lit(0))).alias("n_children"),
        "n_leaves",
        (F.col("shared") - F.col("owner.shared") - (F.col("n_convs") - 1) * F.coalesce("parent.bytes", F.lit(0))).alias("saved_bytes"),
    )
    return trie, ends.select("conv_id", "node")
