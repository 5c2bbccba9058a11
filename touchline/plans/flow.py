"""The whole flow: CSV sources -> raw tables -> stage tables and rejects -> marts.

Every table is written by replacement, so a rerun leaves the same tables and
never appends.  A run can be resumed: each table keeps the id of the run that made
it, and a rerun with the same id skips those.  A write that was cut short made no
table, so it is done again whole.  A stage table and its reject set appear together.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from touchline.plans import marts
from touchline.plans.contracts import CONTRACTS, ENTITIES
from touchline.plans.stage import run_stage
from touchline.sources.csv_ingest import csv_path, read_csv_inferred
from touchline.operators.quality import clean
from touchline.sources.tables import TableStore

MART_INPUTS: dict[str, tuple[str, ...]] = {
    "clubs_stats": ("clubs", "games"),
    "player_stats": ("appearances", "clubs", "players"),
    "clubs_transfers": ("clubs", "players", "competitions", "transfers"),
    "transfers_summary": ("players", "transfers"),
}

MARTS: dict[str, Callable[..., DataFrame]] = {
    "clubs_stats": marts.clubs_stats,
    "player_stats": marts.player_stats,
    "clubs_transfers": marts.clubs_transfers,
    "transfers_summary": lambda players, transfers: marts.transfers_summary(players, transfers, ordered=False),
}


def run_all_layers(
    spark: SparkSession,
    csv_root: str,
    store: TableStore,
    run_id: str | None = None,
    parallel: int = 4,
) -> DataFrame:
    """Run raw load, the ten cleaning jobs and the four marts, in that order.

    Returns one row per table written: ``(layer, table_name, rows)`` for the raw,
    stage, rejects and analytics layers (34 rows).  Jobs within a layer run
    concurrently; a missing required or default column fails the run."""
    results: list[tuple[str, str, int]] = []
    run_id = run_id or uuid.uuid4().hex

    def made(layer: str, name: str) -> int | None:
        """Rows of a table that this run has finished."""
        table = store.find(layer, name)
        return table.rows if table and table.by == run_id else None

    def raw(entity: str) -> list[tuple[str, str, int]]:
        name = f"{entity}_raw"
        rows = made("raw", name)
        if rows is None:
            rows = store.overwrite(read_csv_inferred(spark, csv_path(csv_root, entity)), "raw", name, run_id)
        return [("raw", name, rows)]

    def stage(entity: str) -> list[tuple[str, str, int]]:
        name, errors = f"{entity}_stage", f"{entity}_stage_errors"
        if made("stage", name) is None:
            run_stage(store, store.read("raw", f"{entity}_raw"), CONTRACTS[entity], by=run_id)
        return [("stage", name, made("stage", name)), ("rejects", errors, made("rejects", errors))]

    def mart(name: str) -> list[tuple[str, str, int]]:
        rows = made("analytics", name)
        if rows is None:
            inputs = [store.read("stage", f"{e}_stage") for e in MART_INPUTS[name]]
            rows = store.overwrite(MARTS[name](*inputs), "analytics", name, run_id)
        return [("analytics", name, rows)]

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for step, names in ((raw, ENTITIES), (stage, ENTITIES), (mart, tuple(MARTS))):
            for rows in pool.map(step, names):
                results.extend(rows)
    return spark.createDataFrame(results, "layer string, table_name string, rows bigint")


def merge_stage(store: TableStore, batch: DataFrame, entity: str, table: str | None = None) -> int:
    """Clean a later raw batch and upsert it into an existing stage table by key.

    Keys only in the existing table keep their rows unchanged; keys in the batch
    take the batch's cleaned row.  The batch's rejects replace the entity's reject
    set.  Returns the row count."""
    contract = CONTRACTS[entity]
    table = table or f"{entity}_stage"
    cleaned = clean(batch, contract)
    # The batch is cleaned once, and read again from where it is written.
    rejects = store.write(cleaned.rejects, "rejects", f"{table}_errors")
    part = store.write(cleaned.stage, "stage", table)
    replaced = store.load(part).select(*contract.key)
    kept = store.write(store.read("stage", table).join(replaced, list(contract.key), "left_anti"), "stage", table)
    merged = kept.plus(part)
    store.commit({f"rejects/{table}_errors": rejects, f"stage/{table}": merged})
    return merged.rows
