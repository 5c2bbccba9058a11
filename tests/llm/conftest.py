import os

import pytest
from pyspark.sql.types import LongType, StringType, StructType


@pytest.fixture(scope="session")
def documents(spark, data_root):
    """The small documents table as a DataFrame and as rows."""
    df = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    return df, df.collect()


@pytest.fixture(scope="session")
def odd(spark):
    """Made-up rows with nulls, empty and long texts, copies, repeated rows and clashing columns."""
    shared = "This made-up line is long enough to be found in many documents."
    base = " ".join(f"w{i}" for i in range(120))
    rows = [
        (1, None, None, "x", 0, None),
        (2, "", "a", "x", 0, "k"),
        (3, " \t\n", "a", "x", 1, "k"),
        (4, "one two", "b", None, 1, "k"),
        (5, "one  two", "b", "x", 1, None),
        (6, "one two", "b", "x", 1, None),
        (6, "one two", "b", "x", 1, None),
        (None, "no id here at all", "a", "x", 1, None),
        (None, None, None, None, None, None),
        (7, "long " * 60_000, "a", "x", 1, None),
        (8, base, "c", "x", 1, None),
        (9, base.replace("w50 ", "z "), "c", "x", 1, None),
        (10, base.replace("w", "v"), "c", "x", 1, None),
        *[(20 + i, f"first {i}\n  {shared.upper() if i % 2 else shared} \nlast\n{shared}", "d", "x", 1, None) for i in range(7)],
        (40, "naïve ▁ text 日本\r\n\n  end ", "é", "x", 1, None),
    ]
    schema = StructType().add("doc_id", LongType())
    for name in ("text", "source", "node"):
        schema = schema.add(name, StringType())
    schema = schema.add("size", LongType()).add("shard", StringType())
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="session")
def none(odd):
    return odd.filter("false")
