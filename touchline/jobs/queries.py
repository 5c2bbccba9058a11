"""SQL texts over the stage tables, each of which goes by its name: ``<entity>_stage``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs.common import published
from touchline.plans.contracts import CONTRACTS, ENTITIES
from touchline.sources.tables import warehouse_for

#: Transfers by calendar month, and how many cost more than the player was ever valued at.
TRANSFERS_ABOVE_PEAK = """
WITH peak AS (
    SELECT player_id, MAX(market_value_in_eur) AS top FROM player_valuations_stage GROUP BY player_id
)
SELECT month(t.transfer_date) AS month,
       COUNT(*) AS transfers,
       COUNT(p.top) AS valued,
       SUM(CASE WHEN t.transfer_fee > p.top THEN 1 ELSE 0 END) AS above_peak
FROM transfers_stage t
LEFT JOIN peak p ON t.player_id = p.player_id
GROUP BY month(t.transfer_date)
"""


def sql_over_stage_tables(spark: SparkSession, source_dir: str, text: str) -> DataFrame:
    """The rows that ``text`` defines.  Stage tables that it may mean are cleaned first where needed.  A table
    that does not exist is an error."""
    named = [e for e in ENTITIES if f"{e}_stage" in text.lower()]
    for entity in named:
        published(spark, source_dir, CONTRACTS[entity])
    return warehouse_for(spark, source_dir).sql(text, [f"{e}_stage" for e in named])


def transfers_above_peak(spark: SparkSession, source_dir: str) -> DataFrame:
    """When in the year clubs overpay."""
    return sql_over_stage_tables(spark, source_dir, TRANSFERS_ABOVE_PEAK)
