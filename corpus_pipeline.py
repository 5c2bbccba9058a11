"""From raw documents to training ids: drop toxic texts, shared lines and near copies, mix the sources
and encode the result.

Each stage takes the documents that the one before it kept.  Stages are written as Parquet between, so
a lost executor or a stopped run costs one stage at most."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import line_dedup, mixing, pieces, similarity_join, toxicity
from touchline.llm.shared import load, sent_if_few, stored
from touchline.sources.tables import checkpoint_dir


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if there is such a column, brought up to date."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier chain, fitted on the labelled ones, does not find toxic."""
    chain = toxicity.fit_on_labels(docs, load(spark, sf_dir, "labels"))
    return chain.score(docs, docs.columns).filter("probability.toxic <= 0.5").select("doc.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long lines that five or more of them share; one document keeps each."""
    found = line_dedup.without_shared_lines(docs, docs.columns)
    return _measured(found.select(*[F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns]))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies.  Documents without words
    or without an id stay, and so does another text under the id of a copy."""
    groups = similarity_join.similar_documents(docs, words=5, percent=80)
    copies = stored(groups.filter("doc_id != component_id").select("doc_id", "text_hash").distinct())
    same = (docs["doc_id"] == copies["doc_id"]) & (F.xxhash64(docs["text"]) == copies["text_hash"])
    return docs.join(sent_if_few(copies), same, "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of sources in shuffled order; documents may be repeated or left out."""
    return _measured(mixing.mixed_texts(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every text, and whether decoding them restores it."""
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode(docs, model, ["doc_id", "source"]).select("doc.*", "ids", "restored")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_copies", drop_near_copies),
    ("source_mix", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` in ``sf_dir``."""
    docs = load(spark, sf_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
