"""A prefix trie of conversations, to see which openings are shared and what sharing them saves.

Each distinct sequence of first turns is a node; the conversations that start
with it are its members. A conversation is cut into blocks of ``BLOCK_TURNS``
positional columns, one turn each, and one SQL ``ROLLUP`` over these columns
aggregates all prefixes together. A later block is grouped under the node that
its conversation has reached before it, so conversations may be of any length.

A node's key is the pair of two 64-bit values: the exclusive or of two
independent hashes of each turn with its position. All sums of a node over its
subtree are sums over its members, so no level of the trie waits for another:

- The members' least id owns a node. What a conversation has in common with
  smaller ids are the words before the first node that it owns. Their sum over
  the members tells how many words sharing saves below a node.
- A node without children is owned by one member, which counts it as a leaf.

Turns are ordered by ``turn`` (null first), then role and text; null roles and
texts are empty. Repeated rows are turns of their own. Rows without a
conversation id take no part. No conversations give no nodes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turns of one block of columns.
BLOCK_TURNS = 8
#: Words are what ASCII blanks separate.
WORD = r"[^\x20\x09-\x0D]+"

PREFIXES_SQL = """
SELECT block, key_a, key_b, key_words, {turns}, {turn_count} - bit_count(grouping_id()) AS level,
       count(*) AS n_convs, min(conv_id) AS conv_id, max(reach) AS reach, {totals}
FROM {{blocks}}
GROUP BY block, key_a, key_b, key_words, ROLLUP({turns})
"""


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, at, role, text``: every turn with its position in its conversation, from 0."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    given = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                                      F.coalesce("text", F.lit("")).alias("text"))
    return given.select("conv_id", (F.row_number().over(order) - 1).cast("long").alias("at"), "role", "text")


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every turn's hashes and word count, with those of all turns before it; a row at -1 begins each conversation."""
    hashed = numbered_turns(turns).select("conv_id", "at", *[F.xxhash64(F.lit(i), "at", "role", "text").alias(c) for i, c in enumerate("ab")],
                                          F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"))
    start = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct().select(
        "conv_id", F.lit(-1).cast("long").alias("at"), *[F.lit(0).cast("long").alias(c) for c in ("a", "b", "words")])
    order = Window.partitionBy("conv_id").orderBy("at")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return hashed.unionByName(start).select(
        "*", F.bit_xor("a").over(so_far).alias("path_a"), F.bit_xor("b").over(so_far).alias("path_b"),
        F.sum("words").over(so_far).alias("path_words"), F.lead("at").over(order).isNull().alias("is_last"))


def _blocks(paths: DataFrame, width: int) -> DataFrame:
    """One row per conversation and block of turns: the node before it, and a column for each turn."""
    slot = F.pmod(F.col("at"), F.lit(width))
    first = F.col("at") % width == 0
    before = {"key_a": F.col("path_a").bitwiseXOR(F.col("a")), "key_b": F.col("path_b").bitwiseXOR(F.col("b")),
              "key_words": F.col("path_words") - F.col("words")}
    parts = [F.max(F.when((F.col("at") >= 0) & (slot == i), F.col(c))).alias(f"{c}{i}") for i in range(width) for c in ("a", "b", "words")]
    grouped = paths.groupBy("conv_id", F.greatest(F.floor(F.col("at") / width), F.lit(0)).alias("block")).agg(
        *[F.coalesce(F.max(F.when(first, v)), F.lit(0)).alias(k) for k, v in before.items()],
        # One more than the turns so far if another one follows.
        F.max(F.col("at") + F.when(F.col("is_last"), 1).otherwise(2)).alias("reach"), *parts)
    turns = [F.when(F.col(f"a{i}").isNotNull(), F.struct(F.col(f"a{i}").alias("a"), F.col(f"b{i}").alias("b"), F.col(f"words{i}").alias("words")))
             .alias(f"t{i}") for i in range(width)]
    return grouped.select("conv_id", "block", *before, "reach", *turns)


def _prefixes(blocks: DataFrame, width: int, totals: str) -> DataFrame:
    """All nodes of the trie, by one rollup over the turn columns."""
    names = [f"t{i}" for i in range(width)]
    rolled = blocks.sparkSession.sql(PREFIXES_SQL.format(turns=", ".join(names), turn_count=width, totals=totals), blocks=blocks)
    last = F.get(F.array(*names), F.col("level") - 1)
    # A null turn stands for conversations that have ended; their prefixes are there already, as are those of the block before.
    real = rolled.withColumn("last", last).where("last IS NOT NULL OR level = 0 AND block = 0")

    def along(part: str, combine) -> Column:
        return reduce(combine, [F.coalesce(F.col(f"{t}.{part}"), F.lit(0)) for t in names], F.col(f"key_{part}"))

    xor = lambda x, y: x.bitwiseXOR(y)
    node = real.select("*", along("a", xor).alias("node_a"), along("b", xor).alias("node_b"), along("words", lambda x, y: x + y).alias("path_words"),
                       (F.col("block") * width + F.col("level")).alias("depth"))
    return node.select("conv_id", "depth", "node_a", "node_b", "n_convs", (F.col("reach") == F.col("depth")).alias("childless"),
                       *[F.when(F.col("depth") > 0, F.col(f"node_{c}").bitwiseXOR(F.col(f"last.{c}"))).alias(f"parent_{c}") for c in "ab"],
                       (F.col("path_words") - F.coalesce("last.words", F.lit(0))).alias("words_before"),
                       *[c for c in ("shared", "n_leaves") if c in rolled.columns])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, width: int = BLOCK_TURNS) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the node where each conversation ends.

    ``turns`` has the columns ``conv_id`` (long), ``turn``, ``role`` and
    ``text``. ``conversations`` names conversations by ``conv_id`` that count
    even without a turn.

    Nodes have the columns ``node_a, node_b`` (their key), ``conv_id`` (the
    least member), ``depth, parent_conv_id, n_convs, n_children, n_leaves`` and
    ``saved_words``: over the node's subtree, the words of each node's last
    turn times its members but one. Ends have ``conv_id, node_a, node_b``.
    """
    given = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    paths = _paths(turns, given)
    blocks = _blocks(paths, width).checkpoint()
    ends = paths.where("is_last").select("conv_id", F.col("path_a").alias("node_a"), F.col("path_b").alias("node_b"), "path_words").checkpoint()

    # What each conversation has in common with smaller ids, and whether it owns a leaf.
    owners = _prefixes(blocks, width, "true AS counted").groupBy("conv_id").agg(
        F.min("words_before").alias("own_from"), F.max(F.col("childless").cast("long")).alias("leaf"))
    shares = ends.join(owners, "conv_id", "left").select(
        "conv_id", F.coalesce("own_from", "path_words").alias("in_common"), F.coalesce("leaf", F.lit(0)).alias("leaf")).checkpoint()

    totals = "sum(in_common) AS shared, sum(leaf) AS n_leaves"
    nodes = _prefixes(blocks.join(shares, "conv_id"), width, totals).checkpoint()
    own = shares.select("conv_id", F.col("in_common").alias("own"))
    children = nodes.where("depth > 0").groupBy(F.col("parent_a").alias("node_a"), F.col("parent_b").alias("node_b")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node_a").alias("parent_a"), F.col("node_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    saved = F.col("shared") - F.col("own") - F.col("words_before") * (F.col("n_convs") - 1)
    found = (nodes.join(parents, ["parent_a", "parent_b"], "left").join(children, ["node_a", "node_b"], "left").join(own, "conv_id")
             .select("node_a", "node_b", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                     "n_leaves", saved.alias("saved_words")))
    return found, ends.drop("path_words")
