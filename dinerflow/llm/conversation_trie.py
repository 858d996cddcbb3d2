"""The prefix trie of conversations: which openings are shared, and what sharing saves.

Every distinct sequence of first turns is a node.  The turns of a conversation are laid
out as columns, and one SQL ``ROLLUP`` over them aggregates all its prefixes at once;
``grouping_id`` tells how many turns a prefix has.  Conversations longer than ``WIDTH``
turns continue in further blocks of columns.  A block is keyed by the node where the
one before it ended, so all blocks of all conversations are rolled up together.

A node is known by its smallest conversation and its depth.  A conversation is the
smallest one of a node and of everything below it on its own path.  So each node's
value belongs to one conversation, and a second ``ROLLUP`` adds the conversations'
values up to the sums of whole subtrees, without walking from node to node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinerflow.session import materialize

#: Turns in a block of columns.
WIDTH = 8
TURNS = [f"t{i}" for i in range(WIDTH)]
#: A node's key: two 64-bit hashes of its block's turns, each added to those of the blocks before.
KEY = ["key_1", "key_2"]

ROLLUP_SQL = f"""
SELECT block, before_1, before_2, {", ".join(TURNS)}, {WIDTH} - bit_count(grouping_id()) AS level, {{values}}
FROM {{blocks}}
GROUP BY block, before_1, before_2, ROLLUP({", ".join(TURNS)})
"""


def turn_id(role: str = "role", text: str = "text") -> Column:
    """A turn's identity: the MD5 of its role and text, and the length of the text."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text))
    digest = F.md5(F.concat_ws(":", F.char_length(role).cast("string"), role, text))
    return F.unhex(F.concat(digest, F.lpad(F.hex(F.char_length(text)), 8, "0")))


def _key(turns: list[Column]) -> list[Column]:
    """The key of the node that ``turns`` lead to from the node before their block."""
    hashes = F.xxhash64("block", *turns), F.xxhash64(*reversed(turns), "block", F.lit("second"))
    return [F.col(f"before_{i}") + h.cast("decimal(30,0)") for i, h in enumerate(hashes, 1)]


def _named(columns: list[Column], names: list[str]) -> list[Column]:
    return [c.cast("decimal(38,0)").alias(n) for c, n in zip(columns, names)]


def turn_blocks(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation and ``WIDTH`` turns: ``conv_id, block``, the turns' ids
    ``t0, t1, ...`` and the key of the node before them."""
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turn").alias("turn"), turn_id().alias("id"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "id")
    placed = rows.withColumn("at", F.row_number().over(order) - 1).withColumn("block", F.floor(F.col("at") / WIDTH).cast("int"))
    columns = [F.max(F.when(F.col("at") % WIDTH == i, F.col("id"))).alias(t) for i, t in enumerate(TURNS)]
    blocks = placed.groupBy("conv_id", "block").agg(*columns)
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        silent = silent.join(rows.select("conv_id").distinct(), "conv_id", "left_anti")
        blocks = blocks.unionByName(silent.withColumn("block", F.lit(0)), allowMissingColumns=True)
    zero = F.lit(0).cast("decimal(38,0)")
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    own = blocks.withColumns({"before_1": zero, "before_2": zero})
    own = own.withColumns(dict(zip(["own_1", "own_2"], _key([F.col(t) for t in TURNS]))))
    before = {f"before_{i}": F.coalesce(F.sum(f"own_{i}").over(earlier), zero).cast("decimal(38,0)") for i in (1, 2)}
    return own.withColumns(before).drop("own_1", "own_2")


def _rolled_up(blocks: DataFrame, values: str) -> DataFrame:
    """``values`` aggregated for every node, with its key, depth and last turn, and its parent's key."""
    rolled = blocks.sparkSession.sql(ROLLUP_SQL.replace("{values}", values), blocks=blocks)
    turns, level = [F.col(t) for t in TURNS], F.col("level")
    last = F.get(F.array(*turns), level - 1)
    # A conversation that has ended adds nothing, and a block's start is the end of the one before.
    nodes = rolled.where(F.when(level == 0, F.col("block") == 0).otherwise(last.isNotNull()))
    above = [F.when(level > i + 1, t) for i, t in enumerate(turns)]
    parent = [F.when(level > 1, k).when((level == 1) & (F.col("block") > 0), F.col(f"before_{i}")).when(level == 1, k) for i, k in enumerate(_key(above), 1)]
    chars = F.conv(F.hex(F.substring(last, 17, 4)), 16, 10).cast("long")
    depth = (F.col("block") * WIDTH + level).cast("long").alias("depth")
    kept = [c for c in rolled.columns if c not in ["block", "before_1", "before_2", "level", *TURNS]]
    return nodes.select(*_named(_key(turns), KEY), *_named(parent, ["parent_1", "parent_2"]), depth, F.coalesce(chars, F.lit(0)).alias("chars"), *kept)


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join sorted ids with commas, one row per node and batch."""
    for batch in batches:
        rows, ids = [], []
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if not rows or rows[-1][:2] != row[:2]:
                rows.append(row)
                ids.append([])
            ids[-1].append(str(row[2]))
        columns = [*(zip(*rows) if rows else [[]] * 3), [",".join(i) for i in ids]]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.decimal128(38, 0), pa.decimal128(38, 0), pa.int64(), pa.string()))], names=[*KEY, "first", "ids"])


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the joined ids of each node as they come, in constant memory."""
    key, digest = None, None
    for batch in batches:
        done = []
        for *own, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if own == key:
                digest.update(b"," + ids.encode())
                continue
            if key is not None:
                done.append((*key, digest.hexdigest()))
            key, digest = own, hashlib.sha256(ids.encode())
        yield _digests(done)
    yield _digests([] if key is None else [(*key, digest.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * 3
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.decimal128(38, 0), pa.decimal128(38, 0), pa.string()))], names=[*KEY, "ends_sha256"])


def _digest_of_ends(blocks: DataFrame) -> DataFrame:
    """For every node where conversations end, the SHA-256 of their ids in ascending
    order.  Ids are joined in sorted parts first, so the one task that has to hash all
    of a node's ids reads few rows."""
    last = blocks.groupBy("conv_id").agg(F.max("block").alias("block"))
    ends = blocks.join(last, ["conv_id", "block"]).select(*_named(_key([F.col(t) for t in TURNS]), KEY), "conv_id")
    parts = ends.repartitionByRange(*KEY, "conv_id").sortWithinPartitions(*KEY, "conv_id")
    key = "key_1 decimal(38,0), key_2 decimal(38,0), "
    joined = parts.mapInArrow(_joined_ids, key + "first long, ids string").repartition(*KEY).sortWithinPartitions(*KEY, "first")
    return joined.mapInArrow(_hashed_ids, key + "ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of ``turns`` (``conv_id, turn, role, text``).

    ``conversations`` may list further ``conv_id``, of conversations without turns.
    Turns are taken in order of ``turn``, null first, equal ones in order of their
    content's hash; a null role or text is empty; rows without ``conv_id`` belong to no
    conversation.  Every node, from the root of depth 0, has a row:

    * ``conv_id``, its smallest conversation, ``depth``, and ``parent_conv_id``;
    * ``n_convs``, the conversations that start with it, and ``n_children``;
    * ``n_leaves``, the nodes without children in its subtree (itself included);
    * ``saved_tokens``: the characters that its subtree saves by storing each node's
      last text once and not for each conversation;
    * ``ends_sha256``: the SHA-256 of the ids, ascending and joined by commas, of the
      conversations that end there."""
    blocks = materialize(turn_blocks(turns, conversations), "turn_blocks")
    nodes = materialize(_rolled_up(blocks, "min(conv_id) AS conv_id, count(*) AS n_convs"), "trie_nodes")
    parents = nodes.select(F.col("key_1").alias("parent_1"), F.col("key_2").alias("parent_2"), F.col("conv_id").alias("parent_conv_id"))
    children = materialize(nodes.where("depth > 0").groupBy("parent_1", "parent_2").agg(F.count("*").alias("n_children")), "trie_children")
    counted = nodes.join(children.toDF(*KEY, "n_children"), KEY, "left").fillna(0, ["n_children"])
    saved = (F.col("n_convs") - 1) * F.col("chars")
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    counted = materialize(counted.withColumns({"saved_below": F.sum(saved).over(below)}), "trie_counts")
    values = counted.groupBy("conv_id").agg(F.max("saved_below").alias("saved"), F.max((F.col("n_children") == 0).cast("int")).alias("leaf"))
    valued = blocks.join(materialize(values, "conversation_values"), "conv_id")
    sums = _rolled_up(valued, "sum(saved) AS saved_sum, sum(leaf) AS n_leaves").select(*KEY, "saved_sum", "n_leaves")
    own = materialize(values.select("conv_id", F.col("saved").alias("own_saved")), "own_values")
    whole = counted.join(sums, KEY).join(own, "conv_id").join(_digest_of_ends(blocks), KEY, "left")
    # Read back from files, so that Spark can split the children of one busy node.
    whole = materialize(whole, "trie_sums").join(materialize(parents, "trie_parents"), ["parent_1", "parent_2"], "left")
    return whole.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        (F.col("saved_sum") - F.col("own_saved") + F.col("saved_below")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
