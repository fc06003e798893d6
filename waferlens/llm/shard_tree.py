"""Place rows on shards by descending a weighted hash tree.

Shards stand in racks and racks in regions. At each level a row draws a number
for every branch from its key, -ln(u) / weight, and takes the least; a branch is
so chosen in proportion to the shards' weights below it. When a weight changes,
only draws of the branches that hold it change: rows move into (or out of)
those branches, and nothing moves between the others. A new shard that opens a
region of its own therefore takes rows only into itself.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARDS_PER_RACK = 4
RACKS_PER_REGION = 2
#: Rows numbered together in one group, about; more groups are made for more rows.
ROWS_PER_GROUP = 10_000


@dataclass(frozen=True)
class Shard:
    """A shard's number, where it stands and its share relative to others."""

    number: int
    region: int
    rack: int
    weight: float = 1.0


def even_tree(shards: int) -> list[Shard]:
    """``shards`` equal shards in full racks and regions, filled in order."""
    rack = [i // SHARDS_PER_RACK for i in range(shards)]
    return [Shard(i, r // RACKS_PER_REGION, r) for i, r in enumerate(rack)]


def with_new_region(tree: list[Shard]) -> list[Shard]:
    """The tree with one more shard, alone in a new region."""
    return [*tree, Shard(*(max(getattr(s, level) for s in tree) + 1 for level in ("number", "region", "rack")))]


def with_weight(tree: list[Shard], number: int, weight: float) -> list[Shard]:
    return [replace(s, weight=weight) if s.number == number else s for s in tree]


def _draw(key: Column, level: str, shards: list[Shard], below: dict[str, str | None]) -> Column:
    branches = sorted({getattr(s, level) for s in shards})
    weight = {b: sum(s.weight for s in shards if getattr(s, level) == b) for b in branches}

    def distance(branch: int) -> Column:
        # The top 53 bits of the hash as a number in (0, 1).
        u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{level} {branch}")), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(u) / F.lit(float(weight[branch]))).alias("distance"), F.lit(branch).alias("branch"))

    chosen = F.least(*[distance(b) for b in branches])["branch"] if len(branches) > 1 else F.lit(branches[0])
    if below[level] is None:
        return chosen
    inner = None
    for b in branches:
        rest = _draw(key, below[level], [s for s in shards if getattr(s, level) == b], below)
        inner = F.when(chosen == b, rest) if inner is None else inner.when(chosen == b, rest)
    return inner


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The number of the shard that ``key`` belongs to; all null keys share one shard."""
    live = [s for s in tree if s.weight > 0]
    return _draw(key, "region", live, {"region": "rack", "rack": "number", "number": None})


def with_slots(df: DataFrame, order_by: list[str], shard_col: str = "shard", slot_col: str = "slot") -> DataFrame:
    """Number each shard's rows from 0 without gaps.

    A shard's rows are numbered in hashed groups, each shifted by the sizes of
    those before it, so that no task sees a whole shard. Rows are equal in
    ``order_by`` only if they may swap slots.
    """
    shards = F.lit(ROWS_PER_GROUP)
    groups = df.groupBy(shard_col).count().agg(F.ceil(F.max("count") / shards)).first()[0] or 1
    placed = df.withColumn("_group", F.pmod(F.xxhash64(*order_by), F.lit(groups)))
    before = Window.partitionBy(shard_col).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    shift = placed.groupBy(shard_col, "_group").count().select(
        F.col(shard_col).alias("_shard"), F.col("_group").alias("_of"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_shift"))
    within = F.row_number().over(Window.partitionBy(shard_col, "_group").orderBy(*order_by))
    joined = placed.withColumn("_within", within).join(
        shift, (F.col(shard_col) == F.col("_shard")) & (F.col("_group") == F.col("_of")))
    return joined.withColumn(slot_col, F.col("_shift") + F.col("_within") - 1).select(*df.columns, slot_col)


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, size, text_crc32, shard, slot, grown_shard`` of every row.

    ``size`` is the text's UTF-8 length (null: none) plus 16 bytes for the row;
    ``grown_shard`` is the row's shard once one more has opened.
    """
    tree = even_tree(shards)
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.col(id_col)
    placed = docs.select(key.alias("id"), (F.octet_length(text) + 16).cast("long").alias("size"),
                         F.crc32(text).alias("text_crc32"), shard_of(key, tree).alias("shard"),
                         shard_of(key, with_new_region(tree)).alias("grown_shard"))
    return with_slots(placed, ["id", "text_crc32", "size"]).select("id", "size", "text_crc32", "shard", "slot", "grown_shard")
