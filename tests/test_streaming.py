"""Streaming cleaning on a folder of small made-up raw files."""

import datetime as dt

from touchline.plans.contracts import CONTRACTS
from touchline.streaming import jobs

# Match events in this module are made up for the test.
EVENTS = (
    "game_event_id string, date date, game_id bigint, minute bigint, type string, club_id bigint, "
    "player_id bigint, description string, player_in_id bigint, player_assist_id bigint"
)


def write_batches(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, EVENTS).coalesce(1).write.parquet(f"{folder}/chunk-{i:02d}")
    return f"{folder}/chunk-*"


def event(i, day, kind="Goals", description=", x", player=1):
    return (f"E{i}", day, 7, 10, kind, 1, player, description, None, None)


def test_stream_dedups_across_batches_and_rejects_once(spark, tmp_path):
    d = dt.date(2020, 1, 1)
    source = write_batches(
        spark,
        tmp_path / "raw",
        [[event(1, d), event(2, d, player=None)], [event(1, d, kind="Cards"), event(3, d)], [event(3, d), event(4, d)]],
    )
    schema = spark.read.parquet(source).schema
    run = jobs.start_clean_stream(
        jobs.read_stream(spark, source, schema), CONTRACTS["game_events"], str(tmp_path / "stage"),
        str(tmp_path / "rejects"), str(tmp_path / "checkpoint"),
    )
    run.wait()
    stage = spark.read.parquet(str(tmp_path / "stage"))
    assert sorted(r.game_event_id for r in stage.collect()) == ["E1", "E3", "E4"]
    assert {r.description for r in stage.collect()} == {"x"}
    rejects = spark.read.options(header="true", nullValue="\\N").csv(str(tmp_path / "rejects")).collect()
    assert [r.game_event_id for r in rejects] == ["E2"]


def test_watermarked_dedup_forgets_keys_after_the_lateness(spark, tmp_path):
    early, late = dt.date(2020, 1, 1), dt.date(2020, 6, 1)
    # Batch 2 moves the watermark past E1's day; batch 3 runs under it and drops E1's
    # state at its end; the repeat in batch 4 is then no longer recognised.
    source = write_batches(
        spark, tmp_path / "raw", [[event(1, early)], [event(9, late)], [event(10, late)], [event(1, late)]]
    )
    schema = spark.read.parquet(source).schema
    stage, _ = jobs.clean_stream(
        jobs.read_stream(spark, source, schema), CONTRACTS["game_events"], event_time="date", lateness="10 days"
    )
    query = (
        stage.writeStream.format("parquet").option("path", str(tmp_path / "stage"))
        .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    ids = sorted(r.game_event_id for r in spark.read.parquet(str(tmp_path / "stage")).collect())
    # The repeat of E1 arrives long after its first row's day closed, so it is kept again.
    assert ids == ["E1", "E1", "E10", "E9"]


def test_watermarked_daily_counts_drop_events_after_their_day_closed(spark, tmp_path):
    day = dt.date(2020, 1, 1)

    def on(offset, i):
        return event(i, day + dt.timedelta(days=offset))

    # Batch 2 moves the watermark to day 17 (day 20 less three days); in batch 3 an event
    # of day 1 arrives after its day closed and is dropped, while day 18 is still open.
    source = write_batches(spark, tmp_path / "raw", [[on(10, 1)], [on(20, 2)], [on(1, 3), on(18, 4), on(18, 4)]])
    schema = spark.read.parquet(source).schema
    rows = jobs.watermarked_daily_events(jobs.read_stream(spark, source, schema), lateness="3 days")
    jobs.start_update_stream(rows, str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
    counts = {(r.date - day).days: r.events for r in jobs.count_daily_ids(spark, str(tmp_path / "out")).collect()}
    assert counts == {10: 1, 20: 1, 18: 1}
