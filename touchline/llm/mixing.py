"""Mixing of document sources to target weights.

Every source becomes a stream of words: its documents in hashed order, repeated as often as the
target needs.  The stream is cut into blocks, and a splitting tree deals each source's exact number
of blocks to the output shards: at every node a multivariate hypergeometric draw decides how many
blocks of each source go left.  So each shard is a fair sample of the whole mix, no block is dealt
twice, and any task can follow the tree for its own rows from the seed alone.  Within a shard,
documents are ordered by hash."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.shared import load, stored, word_count

#: Parts of a source's hashed order.  Positions are summed within a part and shifted by the parts
#: before it, so no task has to order a whole source.
PARTS = 4096
BLOCK_WORDS = 65_536
SHARD_WORDS = 4_000_000


def capped_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight, none above ``most`` times its size; the excess is shared again."""
    targets = [0.0] * len(sizes)
    open_ = [i for i, n in enumerate(sizes) if n > 0]
    while open_:
        weight = sum(weights[i] for i in open_)
        full = [i for i in open_ if total * weights[i] / weight > most * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = total * weights[i] / weight
            break
        for i in full:
            targets[i] = float(most * sizes[i])
        total -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return targets


class SplittingTree:
    """Deals blocks of several sources to ``shards`` shards of equal size."""

    def __init__(self, blocks: Sequence[int], shards: int, seed: int = 0) -> None:
        self.blocks = np.asarray(blocks, np.int64)
        self.shards = shards
        self.seed = seed
        self._drawn: dict[tuple[int, int], np.ndarray] = {}

    def _left(self, low: int, high: int, blocks: np.ndarray) -> np.ndarray:
        """How many blocks of each source the left half of shards ``low`` to ``high`` gets."""
        if (low, high) not in self._drawn:
            share = int(blocks.sum()) * ((high - low) // 2) // (high - low)
            draw = np.random.default_rng([self.seed, low, high])
            self._drawn[low, high] = draw.multivariate_hypergeometric(blocks, share, method="marginals")
        return self._drawn[low, high]

    def shard_of(self, source: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Shard of each block, given as its source's number and its rank among that source's blocks."""
        shard = np.zeros(len(rank), np.int32)
        nodes = [(0, self.shards, self.blocks, np.arange(len(rank)), np.asarray(rank, np.int64))]
        while nodes:
            low, high, blocks, rows, at = nodes.pop()
            if high - low == 1:
                shard[rows] = low
            elif len(rows):
                left, middle = self._left(low, high, blocks), low + (high - low) // 2
                quota = left[source[rows]]
                goes = at < quota
                nodes.append((low, middle, left, rows[goes], at[goes]))
                nodes.append((middle, high, blocks - left, rows[~goes], (at - quota)[~goes]))
        return shard


def _step(blocks: int) -> int:
    """A multiplier that permutes ``0 .. blocks - 1``: coprime, near the golden section."""
    step = max(1, round(blocks * 0.6180339887))
    while math.gcd(step, blocks) != 1:
        step += 1
    return step


def mix(
    docs: DataFrame,
    carry: Sequence[str],
    weights: Sequence[float] = (5.0, 2.0, 1.0),
    share: float = 1.5,
    most: int = 2,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    seed: int = 0,
    whole: bool = False,
) -> DataFrame:
    """Draw a mix of ``share`` times all words of ``docs`` (``doc_id``, ``text``, ``source``).

    Sources in code-point order (null last) get ``weights`` in turn, repeated; none is repeated
    more than ``most`` times.  Per source one row of totals comes to the Spark driver, so sources must
    be a catalogue, not a free-text field.

    Returns a row for every copy in the mix: ``doc`` (struct of the ``carry`` columns), ``size``,
    ``source_size``, ``target``, ``copy`` (from 0), ``words`` (those taken from the start of the
    text: all, except in the one document per source that meets the target; with ``whole``, that one is taken whole
    or left out, whichever ends nearer to the target), ``shard`` and
    ``position`` (sort key in the shard), with ``part`` and ``row`` naming the document.  Documents
    that are not drawn, such as empty ones, have one row with 0 words and no shard.  Rows repeated in
    ``docs`` are mixed as documents of their own; an empty table gives no rows."""
    spark = docs.sparkSession
    sized = docs.select(
        F.struct(*[F.col(c) for c in carry]).alias("doc"),
        F.col("source").alias("source"),
        word_count(F.col("text")).alias("size"),
        F.xxhash64("doc_id", F.crc32(F.col("text").cast("binary")), F.lit(seed)).alias("key"),
    ).withColumn("part", F.pmod("key", F.lit(PARTS)).cast("int"))
    parts = stored(sized.groupBy("source", "part").agg(F.sum("size").alias("words")))
    totals = {r["source"]: r["words"] for r in parts.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    names = sorted((s for s in totals if s is not None)) + [None] * (None in totals)
    sizes = [totals[s] for s in names]
    targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(names))], share * sum(sizes), most)
    blocks = [math.ceil(t / block_words) for t in targets]
    table = [
        (i, s, size, t, n, _step(n)) for i, (s, size, t, n) in enumerate(zip(names, sizes, targets, blocks, strict=True))
    ]
    sources = F.broadcast(
        spark.createDataFrame(table, "number int, name string, source_size long, target double, blocks long, step long")
    )
    tree = SplittingTree(blocks, max(1, math.ceil(sum(targets) / shard_words)), seed)

    @F.pandas_udf("int")
    def shard_of(number: pd.Series, rank: pd.Series) -> pd.Series:
        shard = pd.Series(pd.NA, index=rank.index, dtype="Int32")
        drawn = rank.notna().to_numpy()
        shard[drawn] = tree.shard_of(number[drawn].to_numpy(np.int64), rank[drawn].to_numpy(np.int64))
        return shard

    earlier = Window.partitionBy("number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.join(sources, F.col("source").eqNullSafe(F.col("name"))).select(
        "number", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset")
    )
    order = Window.partitionBy("number", "part").orderBy("key", "size", "doc")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sized.join(sources, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("row", F.row_number().over(order))
        .withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
        .join(offsets, ["number", "part"])
        .withColumn("start", F.col("start") + F.col("offset"))
    )
    wanted = F.round("target").cast("long")

    def words(left):
        """Words taken of a document before which ``left`` words are still wanted."""
        return F.when(F.col("size") < 2 * left, F.col("size")).otherwise(0) if whole else F.least("size", left)

    copies = F.filter(
        F.transform(
            F.sequence(F.lit(0), F.lit(most - 1)),
            lambda n: F.struct(
                n.alias("copy"),
                words(wanted - n * F.col("source_size") - F.col("start")).alias("words"),
                (n * F.col("source_size") + F.col("start")).alias("at"),
            ),
        ),
        lambda c: c["words"] > 0,
    )
    block = F.floor(F.col("taken.at") / block_words)
    rank = F.when(F.col("taken").isNotNull(), F.pmod(block * F.col("step"), F.col("blocks")))
    return placed.withColumn("taken", F.explode_outer(copies)).select(
        "doc",
        "number",
        "part",
        "row",
        "size",
        "source_size",
        "target",
        F.col("taken.copy").alias("copy"),
        F.coalesce("taken.words", F.lit(0)).cast("long").alias("words"),
        shard_of("number", rank).alias("shard"),
        F.xxhash64("key", F.col("taken.copy")).alias("position"),
    )


def mixed_texts(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, repeated or left out as ``mix`` decides, shard by shard
    in shuffled order.  Every text is whole."""
    drawn = mix(docs, docs.columns, whole=True, **options).filter("words > 0")
    return drawn.repartition("shard").sortWithinPartitions("shard", "position").select("doc.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all documents takes from each: sources weigh 5, 2 and 1 in turn and share one
    and a half times all words, none of them repeated more than twice."""
    docs = load(spark, folder, "documents")
    per_document = mix(docs, ["doc_id"]).groupBy("number", "part", "row").agg(
        F.first("doc.doc_id").alias("doc_id"),
        F.first("size").alias("size"),
        F.first("source_size").alias("source_size"),
        F.first("target").alias("target"),
        F.sum("words").alias("taken"),
        F.sort_array(F.collect_list("shard")).alias("shards"),
    )
    return per_document.drop("number", "part", "row")
