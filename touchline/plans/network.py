"""The transfer network: club names linked by player moves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.graph import connected_components, pagerank


def moves(transfers: DataFrame) -> DataFrame:
    """Weighted edges from selling to buying club name, one unit per transfer row."""
    return transfers.groupBy(F.col("from_club_name").alias("src"), F.col("to_club_name").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight")
    )


def transfer_network_pagerank(transfers: DataFrame) -> DataFrame:
    """PageRank of each club name in the weighted network of player moves, with the
    incoming and outgoing move counts."""
    edges = moves(transfers)
    ranks = pagerank(edges)
    incoming = edges.groupBy(F.col("dst").alias("node")).agg(F.sum("weight").alias("in_moves"))
    outgoing = edges.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("out_moves"))
    return (
        ranks.join(incoming, "node", "left")
        .join(outgoing, "node", "left")
        .select(
            F.col("node").alias("club_name"),
            "rank",
            F.coalesce(F.col("in_moves"), F.lit(0)).cast("bigint").alias("in_moves"),
            F.coalesce(F.col("out_moves"), F.lit(0)).cast("bigint").alias("out_moves"),
        )
    )


def transfer_network_components(transfers: DataFrame) -> DataFrame:
    """Club names grouped into communities linked by any move (direction ignored),
    each labelled by its smallest name, with the community size."""
    labelled = connected_components(moves(transfers).select("src", "dst"))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component").select(
        F.col("node").alias("club_name"), "component", "component_size"
    )
