"""Invariants of cleaning over the small tables full of NULLs, repeated rows and keys."""

import os

import pytest

from touchline.jobs import stage
from touchline.jobs.common import stage_table
from touchline.plans.contracts import CONTRACTS, ENTITIES


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_counts_reconcile_and_match_the_stage_tables(spark, odd):
    counts = {r.entity: r for r in stage.stage_reject_counts(spark, odd).collect()}
    removed = {r.entity: r.removed_rows for r in stage.duplicate_key_report(spark, odd).collect()}
    assert set(counts) == set(ENTITIES)
    for entity in ENTITIES:
        c = counts[entity]
        assert c.raw_rows == c.rejected_rows + c.duplicate_rows + c.stage_rows
        table = stage_table(spark, odd, entity)
        assert table.count() == c.stage_rows
        key = CONTRACTS[entity].key
        if key:
            assert table.select(*key).distinct().count() == c.stage_rows
            assert removed[entity] == c.duplicate_rows
        else:
            assert c.duplicate_rows == 0
        required = CONTRACTS[entity].required
        assert table.dropna(subset=list(required)).count() == c.stage_rows
