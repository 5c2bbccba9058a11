"""Tables with states: replaced, restored and cleaned up while others read them."""

import os
import threading

import pytest
from pyspark.errors import AnalysisException

from touchline.jobs import reports, stage
from touchline.plans.contracts import CONTRACTS
from touchline.plans.stage import run_stage
from touchline.sources.tables import MissingTableError, Table, TableStore, read_text, warehouse_for, write_new_text


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "x bigint")


def test_a_query_begun_before_a_table_is_replaced_reads_the_old_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    assert store.overwrite(numbers(spark, 1, 2), "stage", "t") == 2
    begun = store.read("stage", "t")
    store.overwrite(numbers(spark, 3), "stage", "t")
    assert (rows(begun), rows(store.read("stage", "t"))) == ([(1,), (2,)], [(3,)])


def test_a_report_survives_a_rerun_of_the_stage_tables_it_reads(spark, sf0001):
    planned = reports.orphan_references(spark, sf0001)
    store = warehouse_for(spark, sf0001)
    run_stage(store, spark.read.parquet(os.path.join(sf0001, "players.parquet")), CONTRACTS["players"])
    assert stage.stage_players(spark, sf0001).count() > 0
    assert len(planned.collect()) > 0


def test_an_unchanged_input_is_not_cleaned_again(spark, sf0001):
    stage.stage_clubs(spark, sf0001)
    before = warehouse_for(spark, sf0001).find("stage", "clubs_stage")
    stage.stage_clubs(spark, sf0001)
    assert warehouse_for(spark, sf0001).find("stage", "clubs_stage") == before


def test_an_unfinished_write_makes_no_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    table = store.write(numbers(spark, 1), "stage", "t")
    with pytest.raises(MissingTableError):
        store.read("stage", "t")
    store.commit({"stage/t": table})
    store.commit({"stage/t": table.plus(store.write(numbers(spark, 2), "stage", "t"))})
    assert rows(store.read("stage", "t")) == [(1,), (2,)]


def test_states_are_read_while_others_are_committed(spark, tmp_path):
    store, done = TableStore(spark, str(tmp_path / "wh")), threading.Event()

    def commit():
        try:
            for n in range(150):
                store.commit({f"stage/t{n}": Table((), n)})
        finally:
            done.set()

    writer = threading.Thread(target=commit)
    writer.start()
    try:
        while not done.is_set():
            state = store.state()
            assert len(state.tables) == state.number
    finally:
        writer.join()
    assert len(store.state().tables) == 150


def test_a_text_file_is_written_once(spark, tmp_path):
    path = str(tmp_path / "texts" / "a")
    write_new_text(spark, path, "first")
    with pytest.raises(FileExistsError):
        write_new_text(spark, path, "second")
    assert read_text(spark, path) == "first"
    assert [p.name for p in (tmp_path / "texts").iterdir() if not p.name.startswith(".")] == ["a"]


def test_all_tables_are_restored_together(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    first = store.commit({f"stage/{n}": store.write(numbers(spark, 1, 1), "stage", n) for n in ("a", "b")}, "first")
    store.commit({"stage/a": store.write(numbers(spark), "stage", "a")}, "second")
    begun = store.read("stage", "a")
    assert store.state().deliveries == ("first", "second")
    restored = store.restore(first.number)
    assert (restored.tables, restored.deliveries) == (first.tables, ("first",))
    assert (rows(store.read("stage", "a")), rows(begun)) == ([(1,), (1,)], [])


def test_replaced_folders_go_once_their_time_is_over(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"), keep_seconds=0)
    for value in range(3):
        store.overwrite(numbers(spark, value), "stage", "t")
    other = tmp_path / "wh" / "stage" / "t" / "by-others"
    other.mkdir()
    store.overwrite(numbers(spark, 3), "stage", "u")
    left = {p.name for p in (tmp_path / "wh" / "stage" / "t").iterdir()}
    assert left == {"by-others", os.path.basename(store.find("stage", "t").folders[0])}


def test_sql_names_hide_nothing(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    store.overwrite(numbers(spark, 1, 2, 3), "stage", "t_stage")
    numbers(spark, 9).createOrReplaceTempView("t_stage")
    try:
        found = store.sql("SELECT sum(x) AS s FROM t_stage", ["t_stage"])
        assert (rows(found), rows(spark.table("t_stage"))) == ([(6,)], [(9,)])
        with pytest.raises(AnalysisException):
            store.sql("SELECT * FROM nobody_stage", ["t_stage"])
    finally:
        spark.catalog.dropTempView("t_stage")
