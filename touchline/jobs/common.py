"""Stage tables shared by the jobs: cleaned once per raw input, then read by all.

A published stage table is reused while a digest of its raw input (file names,
sizes, modification times) and of its contract's rules matches the one it was made
by; otherwise the cleaning job runs again.  Reading the published Parquet lets every
report prune columns and push filters into the scan, instead of re-cleaning the
raw rows (whose dedup needs every column) for each report.
"""

from __future__ import annotations

import hashlib
import threading
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.quality import Contract
from touchline.plans.contracts import CONTRACTS
from touchline.plans.stage import run_stage
from touchline.sources.tables import TableStore, fingerprint, source_table, warehouse_for

_LOCKS: defaultdict[tuple[str, str], threading.Lock] = defaultdict(threading.Lock)


def _digest(spark: SparkSession, source_dir: str, contract: Contract) -> str:
    rules = hashlib.sha1(contract.signature().encode()).hexdigest()
    return f"{fingerprint(spark, f'{source_dir.rstrip("/")}/{contract.entity}.parquet')}:{rules}"


def published(spark: SparkSession, source_dir: str, contract: Contract, table: str | None = None) -> tuple[TableStore, str]:
    """The store and name of the stage table that ``contract`` makes of ``source_dir``, cleaned first when it is
    missing or older than its raw input or rules."""
    store = warehouse_for(spark, source_dir)
    table = table or f"{contract.entity}_stage"
    with _LOCKS[(store.root, table)]:
        digest, found = _digest(spark, source_dir, contract), store.find("stage", table)
        if found is None or found.by != digest:
            run_stage(store, source_table(spark, source_dir, contract.entity), contract, table, digest)
    return store, table


def stage_table(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    """The published stage table of ``entity``."""
    store, table = published(spark, source_dir, CONTRACTS[entity])
    return store.read("stage", table)


def stage_tables(spark: SparkSession, source_dir: str, *entities: str) -> list[DataFrame]:
    return [stage_table(spark, source_dir, e) for e in entities]
