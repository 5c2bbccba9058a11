"""Helpers shared by the corpus operators: loading tables and storing intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources.tables import checkpoint_dir

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACE = r"\x20\x09-\x0D"
#: The same characters as text.
SPACE_CHARS = " \t\n\v\f\r"


def load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def new_path(spark: SparkSession) -> str:
    """A new folder in the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{uuid.uuid4().hex}"


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """``df`` written once as Parquet to a new folder in the session's shared checkpoint folder and
    read back.

    This cuts the lineage: a lost executor costs the reading tasks only, and every later use
    reads the columns it needs instead of computing the rows again."""
    spark = df.sparkSession
    path = path or new_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a table that ``stored`` wrote to a ``new_path`` in this run, once all that was to be built
    from it is stored itself."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def sent_if_few(rows: DataFrame, most: int = 2_000_000) -> DataFrame:
    """``rows`` of a few numbers each, to be sent to all tasks of a join if there are at most ``most``.  That spares
    moving the texts that they are joined with; more rows are joined by a shuffle."""
    return F.broadcast(rows) if rows.count() <= most else rows


def word_count(text: Column) -> Column:
    """Number of words (runs of anything but white space); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")
