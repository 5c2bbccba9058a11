"""Exact nearest neighbours of points in a few dimensions, without comparing all pairs.

A tree of median cuts splits space into leaves of about equal size.  Each point first finds its neighbours in its
own leaf.  The farthest of these bounds the search: only leaves closer than that can hold nearer ones, and the point
visits those.  Equal points are one point throughout, however many there are."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.sources.tables import checkpoint_dir

#: Points of a leaf; points from which the cuts are taken, and most levels of cuts.  Beyond these, leaves grow.
LEAF, SAMPLE, LEVELS = 1000, 200_000, 14
#: Distances computed at once.
TOGETHER = 4_000_000


@dataclass(frozen=True)
class Cuts:
    """A complete binary tree: node ``n`` sends points up to ``at[n]`` in dimension ``axis[n]`` to ``2n + 1``, others to
    ``2n + 2``."""

    axis: np.ndarray
    at: np.ndarray

    @staticmethod
    def through(points: np.ndarray, levels: int) -> Cuts:
        axis, at = np.zeros(2**levels - 1, np.int64), np.zeros(2**levels - 1)
        inside = {0: points}
        for node in range(len(axis)):
            here = inside.pop(node)
            if len(here):
                axis[node] = np.ptp(here, axis=0).argmax()
                at[node] = np.median(here[:, axis[node]])
            low = here[:, axis[node]] <= at[node]
            inside[2 * node + 1], inside[2 * node + 2] = here[low], here[~low]
        return Cuts(axis, at)

    def leaves(self, points: np.ndarray, reach: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of points and the leaves that each is in, or comes closer to than its ``reach``."""
        rows, node = np.arange(len(points)), np.zeros(len(points), np.int64)
        for _ in range(int(math.log2(len(self.at) + 1))):
            past = points[rows, self.axis[node]] - self.at[node]
            own = 2 * node + 1 + (past > 0)
            if reach is None:
                node = own
                continue
            both = np.abs(past) <= reach[rows]
            other = 4 * node + 3 - own
            rows, node = np.append(rows, rows[both]), np.append(own, other[both])
        return rows, node


def _closest(asking: np.ndarray, there: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """For each asking point, the numbers and distances of the ``count`` closest of ``there``."""
    count, step = min(count, len(there)), max(1, TOGETHER // max(1, len(there)))
    numbers, distances = [np.empty((0, count), np.int64)], [np.empty((0, count))]
    for start in range(0, len(asking), step):
        apart = np.sqrt(sum((asking[start : start + step, None, d] - there[None, :, d]) ** 2 for d in range(there.shape[1])))
        best = np.argpartition(apart, count - 1, axis=1)[:, :count]
        numbers.append(best)
        distances.append(np.take_along_axis(apart, best, 1))
    return np.concatenate(numbers), np.concatenate(distances)


def _pairs(asking: pd.DataFrame, there: pd.DataFrame, axes: list[str], count: int) -> pd.DataFrame:
    """Close pairs of points as rows of ``point``, ``other`` and ``distance``."""
    numbers, distances = _closest(asking[axes].to_numpy(), there[axes].to_numpy(), count)
    points = np.repeat(asking["point"].to_numpy(), numbers.shape[1])
    others = there["point"].to_numpy()[numbers.ravel()]
    found = pd.DataFrame({"point": points, "other": others, "distance": distances.ravel()})
    return found[found["point"] != found["other"]]


def nearest(rows: DataFrame, key: str, axes: list[str], count: int = 5, leaf: int = LEAF) -> DataFrame:
    """The ``count`` rows nearest to each row by the Euclidean distance of their ``axes`` (doubles without nulls).

    ``key`` (long) is unique.  Returns ``key``, ``rank`` from 1, ``other`` (the neighbour's key) and ``distance``; rows at
    one distance come in order of their keys."""
    spark = rows.sparkSession
    checkpoint_dir(spark)
    rows = rows.select(key, *axes).checkpoint()
    # One row stands for all equal ones, with as many keys as their neighbours can need.
    few = rows.withColumn("n", F.row_number().over(Window.partitionBy(*axes).orderBy(key))).filter(F.col("n") <= count + 1)
    points = few.groupBy(*axes).agg(F.min(key).alias("point"), F.sort_array(F.collect_list(key)).alias("keys")).checkpoint()
    size = points.count()
    levels = min(LEVELS, max(0, math.ceil(math.log2(max(size, 1) / leaf))))
    sample = points.select(axes).sample(min(1.0, SAMPLE / max(size, 1)), seed=1).limit(2 * SAMPLE).toPandas().to_numpy()
    cuts = spark.sparkContext.broadcast(Cuts.through(sample, levels))
    at = ", ".join(f"{a} double" for a in axes)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(leaf=cuts.value.leaves(batch[axes].to_numpy())[1])

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            there, reach = batch[axes].to_numpy(), batch["reach"].to_numpy()
            number, leaves = cuts.value.leaves(there, reach)
            out = batch.iloc[number].assign(leaf=leaves)
            yield out[out["leaf"].to_numpy() != cuts.value.leaves(there)[1][number]].drop(columns="reach")

    def within(group: pd.DataFrame) -> pd.DataFrame:
        return _pairs(group, group, axes, count + 1)

    def visited(asking: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        return _pairs(asking, there, axes, count) if len(there) else asking.assign(other=0, distance=0.0)[:0][["point", "other", "distance"]]

    pair = "point long, other long, distance double"
    leaves = points.select("point", *axes).mapInPandas(placed, f"point long, {at}, leaf long").checkpoint()
    own = leaves.groupBy("leaf").applyInPandas(within, pair).checkpoint()
    bounds = own.groupBy("point").agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("far"))
    # A leaf with too few points bounds nothing.
    reach = F.when(F.col("n") >= count, F.col("far")).otherwise(F.lit(math.inf))
    asking = leaves.drop("leaf").join(bounds, "point", "left").select("point", *axes, F.coalesce(reach, F.lit(math.inf)).alias("reach"))
    moved = asking.mapInPandas(visits, f"point long, {at}, leaf long")
    others = moved.groupBy("leaf").cogroup(leaves.groupBy("leaf")).applyInPandas(visited, pair)
    order = Window.partitionBy("point").orderBy("distance", "other")
    best = own.union(others).withColumn("n", F.row_number().over(order)).filter(F.col("n") <= count)
    named = points.select(F.col("point").alias("other"), "keys")
    near = (
        best.join(named, "other").select("point", "distance", F.explode("keys").alias("other"))
        .groupBy("point").agg(F.collect_list(F.struct("distance", "other")).alias("near"))
    )
    equal = F.transform("keys", lambda k: F.struct(F.lit(0.0).alias("distance"), k.alias("other")))
    all_near = F.concat(equal, F.coalesce("near", F.array().cast("array<struct<distance:double,other:bigint>>")))
    lists = points.join(near, "point", "left").select(*axes, F.array_sort(all_near).alias("near"))
    found = rows.join(lists, axes).select(
        key, F.posexplode(F.slice(F.filter("near", lambda o: o["other"] != F.col(key)), 1, count)).alias("place", "found")
    )
    return found.select(key, (F.col("place") + 1).alias("rank"), "found.other", "found.distance")
