"""Exact deduplication that takes heavy groups of copies out before the shuffle.

Texts are compared by the SHA-256 digest of their normalised form.  A Misra-Gries summary finds
every digest that could hold a large share of the rows.  The exact size and smallest id of those
few groups are then counted and broadcast, so their copies are settled where they lie.  All other
digests are rare by construction and meet in an ordinary shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.shared import SPACE, load, stored

#: Counters of a summary, so also the most digests that are ever broadcast.
COUNTERS = 1000


def _summary(counts: dict[bytes, int], counters: int) -> dict[bytes, int]:
    """Misra-Gries reduction: subtract the largest count that does not fit, keep what is left."""
    if len(counts) <= counters:
        return counts
    cut = int(np.partition(np.fromiter(counts.values(), np.int64), -counters - 1)[-counters - 1])
    return {k: n - cut for k, n in counts.items() if n > cut}


def frequent_values(df: DataFrame, column: str, counters: int = COUNTERS) -> DataFrame:
    """Candidates for the frequent values of a binary column: at most ``counters`` rows.

    Each task summarises its rows with ``counters`` counters, which undercount a value by at most
    its rows / counters.  A value with more than 2 / counters of all rows is always returned."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bytes, int] = {}
        rows = 0
        for batch in batches:
            rows += batch.num_rows
            for x in batch.column(0).value_counts().to_pylist():
                counts[x["values"]] = counts.get(x["values"], 0) + x["counts"]
            counts = _summary(counts, counters)
        yield pa.RecordBatch.from_pydict(
            {"value": [None, *counts], "seen": [rows, *counts.values()]},
            pa.schema([("value", pa.binary()), ("seen", pa.int64())]),
        )

    summaries = (
        df.select(column).filter(F.col(column).isNotNull()).mapInArrow(summarise, "value binary, seen long")
        .groupBy("value").agg(F.sum("seen").alias("seen"))
    )
    summaries = stored(summaries)
    rows = summaries.filter("value is null").select("seen").first()
    if rows is None:
        return summaries.select("value").limit(0)
    return summaries.filter(F.col("value").isNotNull() & (F.col("seen") * counters > rows["seen"])).select("value")


def exact_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Group documents (``doc_id``, ``text``) whose texts are equal up to white space.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (smallest id with that text),
    ``group_size``, ``kept`` and ``text_sha256``.  Each run of white space counts as one space and
    a null text as empty.  If the smallest id itself is repeated, all its rows are marked kept;
    null ids are never preferred to others.  An empty table gives no rows."""
    text = F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), f"[{SPACE}]+", " ")
    prints = stored(docs.select("doc_id", F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest")))
    group = (F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))

    candidates = frequent_values(prints, "digest", counters).withColumnRenamed("value", "digest")
    winners = stored(prints.join(F.broadcast(candidates), "digest").groupBy("digest").agg(*group))
    heavy = prints.join(F.broadcast(winners), "digest")
    same = Window.partitionBy("digest")
    light = prints.join(F.broadcast(winners.select("digest")), "digest", "left_anti").select(
        "digest", "doc_id", *[x.over(same).alias(n) for x, n in ((F.min("doc_id"), "keep_id"), (F.count(F.lit(1)), "group_size"))]
    )
    return heavy.select(light.columns).unionByName(light).select(
        "doc_id",
        "keep_id",
        F.col("group_size").cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the group of equal texts each belongs to and whether it stays."""
    return exact_duplicates(load(spark, folder, "documents"))
