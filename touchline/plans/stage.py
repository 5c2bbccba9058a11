"""Stage layer: clean raw tables by their contracts and publish them.

``stage_frames`` gives lazy stage DataFrames for reports that only need the
cleaned rows.  ``run_stage`` is the publishing job: it writes the reject set
and the stage table, collecting every count while writing, so the raw table is
read once per output and never counted separately.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from touchline.operators.quality import Contract, clean, cleaning_counts, missing_value
from touchline.plans.contracts import CONTRACTS, ENTITIES
from touchline.sources.tables import TableStore, source_table


LOG = logging.getLogger("touchline.stage")


@dataclass(frozen=True)
class StageRun:
    """What one cleaning run wrote."""

    entity: str
    table: str
    rejected_rows: int
    valid_rows: int
    stage_rows: int

    @property
    def duplicate_rows(self) -> int:
        return self.valid_rows - self.stage_rows


def stage(raw: DataFrame, entity: str, contract: Contract | None = None) -> DataFrame:
    """Lazy stage rows of ``raw`` under the entity's contract."""
    return clean(raw, contract or CONTRACTS[entity]).stage


def stage_frames(spark: SparkSession, source_dir: str, entities: Iterable[str]) -> dict[str, DataFrame]:
    """Lazy stage DataFrames for ``entities``, cleaned from the raw tables in ``source_dir``."""
    return {e: stage(source_table(spark, source_dir, e), e) for e in entities}


def run_stage(store: TableStore, raw: DataFrame, contract: Contract, table: str | None = None, by: str = "") -> StageRun:
    """Replace the stage table ``table`` (default ``<entity>_stage``) and its reject set, both at once."""
    table = table or f"{contract.entity}_stage"
    valid_metrics = Observation(f"valid_{uuid.uuid4().hex}")
    cleaned = clean(raw, contract, valid_metrics=valid_metrics)
    rejects = store.write(cleaned.rejects, "rejects", f"{table}_errors", by)
    written = store.write(cleaned.stage, "stage", table, by)
    store.commit({f"rejects/{table}_errors": rejects, f"stage/{table}": written})
    valid = int(valid_metrics.get["valid_rows"])
    run = StageRun(contract.entity, table, rejects.rows, valid, written.rows)
    LOG.info(
        "%s: %d rows rejected for missing required values, %d repeated keys removed, %d rows kept",
        table,
        run.rejected_rows,
        run.duplicate_rows,
        run.stage_rows,
    )
    return run


def reject_counts(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Per entity: raw, rejected, duplicate and stage row counts (raw = sum of the rest)."""
    frames = [cleaning_counts(df, CONTRACTS[e]) for e, df in raw_tables.items()]
    return reduce(DataFrame.unionByName, frames)


def duplicate_keys(raw: DataFrame, contract: Contract) -> DataFrame:
    """Repeated keys among the valid rows of ``raw``, split into exact copies and
    conflicting versions.

    Keys are counted first (a partial aggregate over the key columns only); whole
    rows are compared only for keys that repeat, by grouping those rows by every
    column (NULL matches NULL, NaN matches NaN), so rows of unique keys never move
    with all their columns."""
    key = list(contract.key)
    valid = raw.filter(~missing_value(raw, contract.required))
    per_key = valid.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    repeated = per_key.filter(F.col("n") > 1).select(*key)
    versions = (
        valid.join(repeated, key, "left_semi")
        .groupBy(*valid.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("versions"))
    )
    totals = per_key.join(versions, key, "left").agg(
        F.sum("n").alias("valid_rows"),
        F.count_if(F.col("n") > 1).alias("repeated_keys"),
        F.count_if(F.col("versions") > 1).alias("conflicting_keys"),
        F.count(F.lit(1)).alias("keys"),
    )
    return totals.select(
        F.lit(contract.entity).alias("entity"),
        F.coalesce(F.col("valid_rows"), F.lit(0)).cast("bigint").alias("valid_rows"),
        F.col("repeated_keys").cast("bigint").alias("repeated_keys"),
        F.col("conflicting_keys").cast("bigint").alias("conflicting_keys"),
        (F.col("repeated_keys") - F.col("conflicting_keys")).cast("bigint").alias("exact_keys"),
        F.coalesce(F.col("valid_rows") - F.col("keys"), F.lit(0)).cast("bigint").alias("removed_rows"),
    )


KEYED_ENTITIES = tuple(e for e in ENTITIES if CONTRACTS[e].key)
