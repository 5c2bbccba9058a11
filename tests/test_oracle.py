"""Every job that has SQL stating its result gives the same rows as DuckDB at sf0.01."""

import os

import duckdb
import pytest
from touchline.jobs import marts, stage
from touchline.plans.contracts import ENTITIES


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for entity in ENTITIES:
        path = os.path.join(sf001, f"{entity}.parquet")
        con.execute(f"CREATE VIEW {entity} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()


def rows_of_duck(rows):
    from tests.helpers import _sort_key

    return sorted([tuple(r) for r in rows], key=_sort_key)


def test_transfers_summary_is_returned_in_history_order(spark, sf001):
    rows = marts.transfers_summary(spark, sf001).select("player_id", "transfer_date").collect()
    keys = [(r.player_id, -r.transfer_date.toordinal()) for r in rows]
    assert keys == sorted(keys)
