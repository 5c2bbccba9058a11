"""Assignment of documents to shards by a hierarchical weighted hash tree.

A cluster is a tree of regions, racks and shards.  A document descends it: at each level every
child draws an exponential clock from a hash of the document id and the child's name, slowed by
its weight, and the earliest clock wins.  A child is therefore chosen in proportion to its weight,
and its clock depends on nothing but the id, its own name and its own weight.  So when a weight
changes, documents move only into or out of the subtree whose weight changed.

Only DataFrame functions are used; nothing leaves the JVM."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.shared import load

#: Numbering groups per shard.  Slots are numbered within a group and shifted by the sizes of the
#: groups before it, so no task has to order a whole shard.
SLOT_GROUPS = 1024


@dataclass(frozen=True)
class Node:
    """A region or rack (with children) or a shard (with its number)."""

    name: str
    weight: float
    children: tuple[Node, ...] = ()
    shard: int | None = None


def group(name: str, children: list[Node]) -> Node:
    """A region or rack; it weighs what its children weigh together."""
    return Node(name, sum(c.weight for c in children), tuple(children))


def cluster(regions: int, racks: int, shards: int) -> Node:
    """A regular cluster of ``regions * racks * shards`` shards of weight 1."""
    return group(
        "cluster",
        [
            group(
                f"region{r}",
                [
                    group(
                        f"region{r}/rack{k}",
                        [
                            Node(f"shard{(r * racks + k) * shards + s}", 1.0, shard=(r * racks + k) * shards + s)
                            for s in range(shards)
                        ],
                    )
                    for k in range(racks)
                ],
            )
            for r in range(regions)
        ],
    )


def with_new_shard(tree: Node, shard: int) -> Node:
    """The cluster with one more shard, in a region of its own.

    No existing weight changes, so documents move into the new shard and nowhere else.  A shard
    added to an existing rack would raise the weights above it as well and draw documents into its
    neighbours."""
    rack = group(f"region-of-{shard}/rack0", [Node(f"shard{shard}", 1.0, shard=shard)])
    return group(tree.name, [*tree.children, group(f"region-of-{shard}", [rack])])


def _winner(key: Column, children: tuple[Node, ...]) -> Column:
    """Position of the child with the earliest clock."""
    if len(children) == 1:
        return F.lit(0)
    clocks = []
    for i, child in enumerate(children):
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(child.name)), 11)
        uniform = (bits.cast("double") + F.lit(0.5)) / F.lit(float(2**53))
        clocks.append(F.struct((-F.log(uniform) / F.lit(child.weight)).alias("clock"), F.lit(i).alias("child")))
    return F.array_min(F.array(*clocks))["child"]


def place(key: Column, tree: Node) -> Column:
    """Shard number of a document id.  Equal ids share a shard; so do all null ids."""
    if tree.shard is not None:
        return F.lit(tree.shard)
    children = tuple(c for c in tree.children if c.weight > 0)
    if len(children) == 1:
        return place(key, children[0])
    if all(c.shard is not None for c in children):
        return F.element_at(F.array(*[F.lit(c.shard) for c in children]), _winner(key, children) + 1)
    winner = _winner(key, children)
    chosen = F.when(winner == 0, place(key, children[0]))
    for i, child in enumerate(children[1:], start=1):
        chosen = chosen.when(winner == i, place(key, child))
    return chosen


def assign_shards(docs: DataFrame, tree: Node, grown: Node | None = None) -> DataFrame:
    """Put every document (``doc_id``, ``text``) into a shard of ``tree``.

    Returns one row per row of ``docs``: ``doc_id``, ``size`` (UTF-8 bytes plus 1),
    ``text_crc32``, ``shard``, ``slot`` (position in the shard, without gaps from 0) and
    ``grown_shard`` (the shard in ``grown``, null without one).  A null text counts as empty;
    repeated rows each get a slot; other columns are ignored; an empty table gives no rows."""
    group_of = F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(SLOT_GROUPS)).cast("int")
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        place(F.col("doc_id"), tree).alias("shard"),
        (place(F.col("doc_id"), grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
        group_of.alias("slots"),
    )
    before = Window.partitionBy("shard").orderBy("slots").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        docs.select(place(F.col("doc_id"), tree).alias("shard"), group_of.alias("slots"))
        .groupBy("shard", "slots")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("shard", "slots", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy("shard", "slots").orderBy("doc_id", "text_crc32", "size")
    return (
        placed.withColumn("place", F.row_number().over(within) - 1)
        .join(offsets, ["shard", "slots"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            "shard",
            (F.col("offset") + F.col("place")).cast("long").alias("slot"),
            "grown_shard",
        )
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents over 16 shards in 2 regions of 2 racks, and their shard once a 17th is added."""
    tree = cluster(regions=2, racks=2, shards=4)
    placed = assign_shards(load(spark, folder, "documents"), tree, with_new_shard(tree, 16))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
