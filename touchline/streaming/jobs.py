"""Streaming cleaning and match-event aggregates.

Sources are folders (or globs) of raw Parquet files read with Structured
Streaming; file sinks and checkpoints make every query exactly-once and
restartable: a stopped query restarted on the same checkpoint continues where
it stopped, with no row lost or repeated.  Dedup state lives in the state store
inside the checkpoint (for very large key sets, configure the RocksDB state
store provider).

Aggregates whose rows change over time are emitted in update mode through
``foreachBatch`` into one folder per micro-batch, overwritten if that batch is
retried, so the current value of each key is its row from the latest batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from touchline.operators.quality import Contract, check_columns, fill_defaults, missing_value
from touchline.sources.tables import REJECT_CSV_OPTIONS


def read_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """Raw Parquet files under ``source`` as a stream, oldest files first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def arrival_order(by_name: bool = False) -> list:
    """Columns ordering rows as they arrive: file age, file path, row within file.

    With ``by_name`` the age is left out.  Use it when several tasks write the files
    of one delivery at once, so that their names, not their ages, give their order."""
    age = [] if by_name else [F.col("_metadata.file_modification_time").alias("file_time")]
    return [*age, F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.row_index").alias("row_index")]


@dataclass
class StreamingClean:
    """The running queries of one streaming cleaning job."""

    stage: StreamingQuery
    rejects: StreamingQuery

    def wait(self) -> None:
        self.stage.awaitTermination()
        self.rejects.awaitTermination()

    def stop(self) -> None:
        self.stage.stop()
        self.rejects.stop()


def clean_stream(
    raw: DataFrame, contract: Contract, event_time: str | None = None, lateness: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Stage rows and rejected rows of a raw stream under ``contract``.

    Keys are deduplicated across micro-batches by Spark's streaming dedup, which
    keeps the first row seen for each key in its state store.  By default every key
    is remembered for the life of the stream, so repeats are caught however late
    they come.  With ``event_time`` (a date or timestamp column) and ``lateness``
    (such as ``"30 days"``), a key is forgotten once the watermark passes its first
    row plus that delay, which bounds the state for endless streams."""
    check_columns(raw, contract)
    bad = missing_value(raw, contract.required)
    rejects = raw.filter(bad)
    kept = raw.filter(~bad)
    if contract.key and event_time and lateness:
        timed = kept.withColumn("__event_time", F.col(event_time).cast("timestamp"))
        kept = (
            timed.withWatermark("__event_time", lateness)
            .dropDuplicatesWithinWatermark(list(contract.key))
            .drop("__event_time")
        )
    elif contract.key:
        kept = kept.dropDuplicates(list(contract.key))
    kept = fill_defaults(kept, contract.defaults)
    if contract.transforms:
        kept = kept.withColumns({c: fn(F.col(c)) for c, fn in contract.transforms.items()})
    return kept.drop(*contract.drop), rejects


def start_clean_stream(
    raw: DataFrame,
    contract: Contract,
    stage_path: str,
    rejects_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingClean:
    """Start the stage and reject sinks of a streaming cleaning job.

    With ``available_now`` the queries process everything present and stop;
    otherwise they run on ``interval`` until stopped."""
    stage, rejects = clean_stream(raw, contract)

    def trigger(writer):
        return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "0 seconds")

    stage_query = trigger(
        stage.writeStream.format("parquet")
        .option("path", stage_path)
        .option("checkpointLocation", f"{checkpoint}/stage")
        .outputMode("append")
    ).start()
    reject_query = trigger(
        rejects.writeStream.format("csv")
        .options(**REJECT_CSV_OPTIONS)
        .option("path", rejects_path)
        .option("checkpointLocation", f"{checkpoint}/rejects")
        .outputMode("append")
    ).start()
    return StreamingClean(stage_query, reject_query)


def _batch_folders(out_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    return write


def start_update_stream(rows: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run an aggregating stream in update mode, one output folder per micro-batch."""
    writer = rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        _batch_folders(out_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def latest_state(spark: SparkSession, out_path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Current value of every key of an update-mode output: its row from the latest batch."""
    updates = spark.read.parquet(out_path)
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{v}").alias(v) for v in values])


def live_scores(stage_events: DataFrame) -> DataFrame:
    """Goal events per game and club from a cleaned event stream: goals and the
    minute of the latest goal."""
    return (
        stage_events.filter(F.col("type") == "Goals")
        .groupBy("game_id", "club_id")
        .agg(F.count(F.lit(1)).alias("goals"), F.max("minute").alias("last_goal_minute"))
    )


def first_arrivals(raw_events: DataFrame, by_name: bool = False) -> DataFrame:
    """Per event id with a date, the date and type of its first row to arrive.

    The state per id is the minimum of :func:`arrival_order`, date and type, so the
    earliest row wins however the stream is cut into batches."""
    return (
        raw_events.filter(F.col("game_event_id").isNotNull() & F.col("date").isNotNull())
        .select("game_event_id", F.struct(*arrival_order(by_name), "date", "type").alias("first"))
        .groupBy("game_event_id")
        .agg(F.min("first").alias("first"))
        .select("game_event_id", F.col("first.date").alias("date"), F.col("first.type").alias("type"))
    )


def daily_counts(first_rows: DataFrame) -> DataFrame:
    """Events per date and type from one row per event id."""
    return first_rows.groupBy("date", "type").agg(F.count(F.lit(1)).alias("events"))


def watermarked_daily_events(raw_events: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Distinct event ids per day and type, dropping events that arrive after their
    day closed: more than ``lateness`` behind the latest event time seen.

    One stateful aggregation keyed by day, type and id does both the dedup and the
    lateness check; its state for a day is dropped once the watermark passes it."""
    timed = raw_events.filter(F.col("game_event_id").isNotNull() & F.col("date").isNotNull()).withColumn(
        "event_time", F.col("date").cast("timestamp")
    )
    return (
        timed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day").alias("day"), "type", "game_event_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .select(F.to_date(F.col("day.start")).alias("date"), "type", "game_event_id")
    )


def count_daily_ids(spark: SparkSession, out_path: str) -> DataFrame:
    """Final daily counts from the update-mode output of :func:`watermarked_daily_events`."""
    seen = spark.read.parquet(out_path).select("date", "type", "game_event_id").distinct()
    return seen.groupBy("date", "type").agg(F.count(F.lit(1)).alias("events"))


