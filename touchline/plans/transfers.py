"""Transfer reports: fees by year and club, career paths, club name resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import name_key, ratio
from touchline.operators.joins import expand_roles
from touchline.operators.ranking import top_n



def fee() -> Column:
    return F.col("transfer_fee")


def fee_to_value_by_year(transfers: DataFrame) -> DataFrame:
    """Per year: paid transfers with a known market value, their fees, values and the
    fee-to-value ratio."""
    paid = transfers.filter((fee() > 0) & (F.col("market_value_in_eur") > 0))
    return (
        paid.groupBy(F.year("transfer_date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("transfers"),
            F.sum("transfer_fee").alias("total_fee"),
            F.sum("market_value_in_eur").alias("total_value"),
        )
        .withColumn("fee_to_value", ratio(F.col("total_fee"), F.col("total_value")))
    )


def club_spend_by_year(clubs: DataFrame, transfers: DataFrame) -> DataFrame:
    """Per club and year: paid transfer income, spending, net balance and the number of
    transfers, matching clubs by exact name (clubs sharing a name each get the row)."""
    paid = expand_roles(
        transfers.filter(fee() > 0).select(
            F.year("transfer_date").alias("year"), "from_club_name", "to_club_name", "transfer_fee"
        ),
        ["from_club_name", "to_club_name"],
        "name",
    )
    by_name = paid.groupBy("name", "year").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.sum(F.when(F.col("from_club_name") == F.col("name"), fee()).otherwise(0)).alias("sales"),
        F.sum(F.when(F.col("to_club_name") == F.col("name"), fee()).otherwise(0)).alias("purchases"),
    )
    return (
        clubs.select("club_id", "name")
        .join(by_name, "name")
        .groupBy("club_id", "year")
        .agg(F.sum("transfers").alias("transfers"), F.sum("sales").alias("sales"), F.sum("purchases").alias("purchases"))
        .withColumn("net", F.col("sales") - F.col("purchases"))
    )


def top_transfers_by_year(transfers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest paid fees of each year (ties by date, player and club names)."""
    ranked = top_n(
        transfers.filter(fee() > 0).withColumn("year", F.year("transfer_date")),
        ["year"],
        [F.desc("transfer_fee"), F.asc("transfer_date"), F.asc("player_id"), F.asc("from_club_name"), F.asc("to_club_name")],
        n,
    )
    return ranked.select("year", "rank", "player_id", "transfer_date", "from_club_name", "to_club_name", "transfer_fee")


def transfer_paths(transfers: DataFrame) -> DataFrame:
    """Each player's career path: the clubs moved to in order (by date, then club
    names), the club first left, the number of moves and the first and last date.

    The path is the result itself, so its entries are gathered per player; the
    ordering is a sort of that list, not of the player's rows."""
    moves = transfers.groupBy("player_id").agg(
        F.sort_array(F.collect_list(F.struct("transfer_date", "to_club_name", "from_club_name"))).alias("m"),
        F.count(F.lit(1)).alias("moves"),
        F.min("transfer_date").alias("first_date"),
        F.max("transfer_date").alias("last_date"),
    )
    return moves.select(
        "player_id",
        F.col("m")[0]["from_club_name"].alias("first_from_club"),
        F.transform("m", lambda x: x["to_club_name"]).alias("path"),
        "moves",
        "first_date",
        "last_date",
    )


def keyed_club_names(clubs: DataFrame, key: str = "key") -> DataFrame:
    """Clubs with the name key of their name, normalised once per distinct name text."""
    names = clubs.select("name").distinct().withColumn(key, name_key(F.col("name")))
    return clubs.select("club_id", "name").join(names, "name")


def unique_name_keys(clubs: DataFrame) -> DataFrame:
    """Club name keys (NFKC, trimmed, case-folded) held by exactly one club id."""
    keyed = keyed_club_names(clubs)
    return (
        keyed.groupBy("key")
        .agg(F.count_distinct("club_id").alias("ids"), F.min("club_id").alias("club_id"))
        .filter(F.col("ids") == 1)
        .select("key", "club_id")
    )


def name_resolution(transfers: DataFrame, clubs: DataFrame) -> DataFrame:
    """Distinct club name texts of the transfers, each with its resolved club id.

    Names are normalised once per distinct text, not once per transfer row."""
    names = (
        transfers.select(F.col("from_club_name").alias("name"))
        .unionByName(transfers.select(F.col("to_club_name").alias("name")))
        .distinct()
    )
    keyed = names.withColumn("key", name_key(F.col("name")))
    return keyed.join(unique_name_keys(clubs), "key", "left").select("name", "club_id")


def transfer_club_resolution(transfers: DataFrame, clubs: DataFrame) -> DataFrame:
    """Every transfer row with club ids for its free-text club names, tolerant of
    case, surrounding blanks and Unicode form; NULL when no single club matches."""
    resolved = name_resolution(transfers, clubs)
    sellers = resolved.select(F.col("name").alias("from_club_name"), F.col("club_id").alias("from_club_id"))
    buyers = resolved.select(F.col("name").alias("to_club_name"), F.col("club_id").alias("to_club_id"))
    return (
        transfers.select("player_id", "transfer_date", "from_club_name", "to_club_name", "transfer_fee")
        .join(sellers, "from_club_name", "left")
        .join(buyers, "to_club_name", "left")
        .select("player_id", "transfer_date", "from_club_name", "to_club_name", "transfer_fee", "from_club_id", "to_club_id")
    )


def transfer_flows_between_countries(transfers: DataFrame, clubs: DataFrame, competitions: DataFrame) -> DataFrame:
    """Transfers and paid fees from the selling club's league country to the buying
    club's, for transfers whose clubs both resolve to a club with a known league."""
    countries = clubs.select("club_id", F.col("domestic_competition_id").alias("competition_id")).join(
        competitions.select("competition_id", "country_name"), "competition_id"
    )
    located = name_resolution(transfers, clubs).join(countries, "club_id").select("name", "country_name")
    sellers = located.select(F.col("name").alias("from_club_name"), F.col("country_name").alias("from_country"))
    buyers = located.select(F.col("name").alias("to_club_name"), F.col("country_name").alias("to_country"))
    return (
        transfers.select("from_club_name", "to_club_name", "transfer_fee")
        .join(sellers, "from_club_name")
        .join(buyers, "to_club_name")
        .groupBy("from_country", "to_country")
        .agg(
            F.count(F.lit(1)).alias("transfers"),
            F.count_if(fee() > 0).alias("paid_transfers"),
            F.coalesce(F.sum(F.when(fee() > 0, fee())), F.lit(0)).cast("bigint").alias("total_fee"),
        )
    )


def club_name_collisions(clubs: DataFrame) -> DataFrame:
    """Name keys (NFKC, trimmed, case-folded) shared by two or more club ids, with the
    ids and the number of distinct spellings."""
    keyed = keyed_club_names(clubs, "name_key")
    return (
        keyed.groupBy("name_key")
        .agg(
            F.count_distinct("club_id").alias("clubs"),
            F.sort_array(F.collect_set("club_id")).alias("club_ids"),
            F.count_distinct("name").alias("spellings"),
        )
        .filter(F.col("clubs") >= 2)
        .select("name_key", "clubs", "club_ids", "spellings")
    )
