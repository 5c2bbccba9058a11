"""Quality rules: how much a text reads like trusted text rather than like the raw corpus.

Words and word pairs are hashed, and two multinomials over them are counted: one from all documents known to
be good, one from all documents.  An n-gram that makes up a fixed share of the corpus has a log ratio of its own;
the rarer ones share one for words and one for pairs.  So the model stays small however large the corpus is, and
means the same at every size.  A text's score is its log-likelihood ratio between the two, divided by its number of
n-grams, so long and short texts compare.  The threshold is a constant: each document is judged on its own, and
always alike."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.shared import SPACE_CHARS, load, new_path, remove, sent_if_few, stored
from touchline.llm.words import WordHashes, ngrams

#: Least share of the corpus's n-grams for a log ratio of its own, which bounds how many there are.
LEAST_SHARE = 3e-6
#: N-grams a task holds before it sends their counts.
HELD = 4_000_000
#: A text is dropped when its n-grams are on average a fifth rarer in trusted text.
LEAST_SCORE = -0.2


def _grams(words: list[bytes], hashes: WordHashes) -> np.ndarray:
    """32-bit hashes of all words (odd) and word pairs (even)."""
    known = hashes.of(words)
    return np.concatenate([ngrams(known, 1).astype(np.uint32) | np.uint32(1), ngrams(known, 2).astype(np.uint32) & ~np.uint32(1)])


def _packed(values: np.ndarray) -> bytes:
    """Small numbers compressed, first bytes first."""
    return zstandard.compress(values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(content: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(content), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def _added(grams: np.ndarray, corpus: np.ndarray, trusted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts of sorted distinct n-grams from counts in any order."""
    order = np.argsort(grams, kind="stable")
    grams = grams[order]
    starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])) if len(grams) else order
    if not len(grams):
        return grams, corpus, trusted
    return grams[starts], np.add.reduceat(corpus[order], starts), np.add.reduceat(trusted[order], starts)


def _counter(parts: int):
    """Count n-grams, and send the counts of each part of the hashes as one packed row."""
    borders = np.arange(parts + 1, dtype=np.int64) * 2**32 // parts

    def totals(found: list[np.ndarray], trusted: list[np.ndarray]) -> pa.RecordBatch:
        grams, corpus = np.unique(np.concatenate(found), return_counts=True)
        good, times = np.unique(np.concatenate([*trusted, found[0][:0]]), return_counts=True)
        of_good = np.zeros(len(grams), np.int64)
        of_good[np.searchsorted(grams, good)] = times
        cuts = np.searchsorted(grams, borders)
        rows = [
            (part, _packed(np.diff(grams[a:b], prepend=np.uint32(0))), _packed(corpus[a:b]), _packed(of_good[a:b]), int(corpus[a:b].sum()))
            for part, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))
            if b > a
        ]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["part", "grams", "corpus", "trusted", "total"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        found: list[np.ndarray] = []
        trusted: list[np.ndarray] = []
        held = 0
        for batch in batches:
            for text, good in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                grams = _grams(text.encode().split(), hashes)
                if not len(grams):
                    continue
                found.append(grams)
                if good:
                    trusted.append(grams)
                held += len(grams)
                if held >= HELD:
                    yield totals(found, trusted)
                    found, trusted, held = [], [], 0
        if found:
            yield totals(found, trusted)

    return count


def _frequent(least: float):
    """N-grams with at least ``least`` occurrences, and for words and pairs one row with the rest."""

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, counts = None, (np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64))

        def sifted() -> pa.RecordBatch:
            grams, corpus, trusted = counts
            own = corpus >= least
            rest = [[c[~own & (grams % 2 == kind)].sum() for kind in (0, 1)] for c in (corpus, trusted)]
            columns = [np.append(grams[own], np.array([0, 1], np.uint32)), np.append(corpus[own], rest[0]), np.append(trusted[own], rest[1])]
            arrays = [pa.array(c.astype(np.int64)) for c in columns]
            alone = pa.array(np.arange(len(columns[0])) < own.sum())
            return pa.RecordBatch.from_arrays([*arrays, alone], names=["gram", "corpus", "trusted", "alone"])

        for batch in batches:
            for row in batch.to_pylist():
                if part not in (None, row["part"]):
                    yield sifted()
                    counts = tuple(c[:0] for c in counts)
                part = row["part"]
                new = (np.cumsum(_unpacked(row["grams"]), dtype=np.uint32), *(_unpacked(row[n]).astype(np.int64) for n in ("corpus", "trusted")))
                counts = _added(*(np.concatenate(both) for both in zip(counts, new, strict=True)))
        if part is not None:
            yield sifted()

    return sift


@dataclass(frozen=True)
class Ratios:
    """Log of trusted over corpus frequency: of frequent n-grams, sorted by hash, and of the other pairs and words."""

    grams: np.ndarray
    own: np.ndarray
    rest: np.ndarray

    def of(self, grams: np.ndarray) -> np.ndarray:
        if not len(self.grams):
            return self.rest[grams % 2]
        place = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        return np.where(self.grams[place] == grams, self.own[place], self.rest[grams % 2])


def log_ratios(docs: DataFrame, trusted_ids: DataFrame, least_share: float = LEAST_SHARE) -> Ratios:
    """Ratios counted over all of ``docs``.

    ``trusted_ids`` (``doc_id``) names the trusted documents.  Without any, all ratios are 0 and the score
    tells nothing.  At most ``1 / least_share`` n-grams have a ratio of their own."""
    spark = docs.sparkSession
    ids = trusted_ids.select(F.col("doc_id").alias("id")).filter("id is not null").distinct()
    texts = docs.select("doc_id", "text").filter("text is not null").join(sent_if_few(ids), F.col("doc_id") == F.col("id"), "left")
    path = new_path(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = texts.select("text", F.col("id").isNotNull().alias("trusted")).mapInArrow(
        _counter(parts), "part long, grams binary, corpus binary, trusted binary, total long"
    )
    counts = stored(counted, path)
    total = counts.agg(F.sum("total")).first()[0] or 0
    found = (
        counts.drop("total").repartition("part").sortWithinPartitions("part")
        .mapInArrow(_frequent(least_share * total), "gram long, corpus long, trusted long, alone boolean")
        .groupBy("gram", "alone").agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted"))
        .toPandas().sort_values("gram")
    )
    remove(spark, path)
    own, rest = found[found["alone"]], found[~found["alone"]]
    trusted = found["trusted"].sum()
    if not trusted:
        return Ratios(np.empty(0, np.uint32), np.empty(0), np.zeros(2))
    level = np.log((total + len(own)) / (trusted + len(own)))
    ratio = [np.log((t["trusted"].to_numpy() + 1) / (t["corpus"].to_numpy() + 1)) + level for t in (own, rest)]
    return Ratios(own["gram"].to_numpy().astype(np.uint32), ratio[0], ratio[1])


def repeated_words(hashes: np.ndarray) -> int:
    """Words inside runs of three that occur at least twice in the text."""
    _, place, times = np.unique(ngrams(hashes, 3), return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[place] > 1) if len(place) else place
    inside = np.zeros(len(hashes), bool)
    for i in range(3):
        inside[starts + i] = True
    return int(inside.sum())


def _measure(ratios: Ratios):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows: dict[str, list] = {n: [] for n in MEASURES}
            for text in batch.column("text").to_pylist():
                text = text or ""
                words = text.encode().split()
                lines = [line for line in text.split("\n") if line.strip(SPACE_CHARS)]
                grams = _grams(words, hashes)
                measures = (
                    len(words),
                    len(text) - sum(text.count(c) for c in SPACE_CHARS),
                    sum(text.count(c) for c in "#*$%&|<>"),
                    len(lines) - len(set(lines)),
                    repeated_words(hashes.of(words)),
                    float(ratios.of(grams).mean()) if len(grams) else 0.0,
                )
                for values, value in zip(rows.values(), measures, strict=True):
                    values.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), *(pa.array(rows[n], t) for n, t in MEASURES.items())], names=["doc", *MEASURES]
            )

    return measure


MEASURES = {
    "n_words": pa.int64(),
    "word_chars": pa.int64(),
    "n_symbols": pa.int64(),
    "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(),
    "score": pa.float64(),
}


def judge_quality(docs: DataFrame, trusted_ids: DataFrame, carry: list[str], least_score: float = LEAST_SCORE) -> DataFrame:
    """Measure every document and decide whether it stays.

    Returns a row for every row of ``docs``: ``doc`` (struct of the ``carry`` columns), the counts
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``, the ``score``,
    ``base_failed`` (under 50 words, or over half of them repeated) and ``kept``.  A null text has no
    words and fails."""
    ratios = log_ratios(docs, trusted_ids)
    rows = docs.select(F.struct(*[F.col(c) for c in carry]).alias("doc"), "text")
    schema = rows.select("doc").schema
    for name, kind in MEASURES.items():
        schema = schema.add(name, "double" if kind == pa.float64() else "long")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        rows.mapInArrow(_measure(ratios), schema)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least_score))
    )


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their quality measures; labelled good documents define trusted text."""
    good = load(spark, folder, "labels").filter("quality = 1")
    judged = judge_quality(load(spark, folder, "documents"), good, ["doc_id"])
    return judged.select("doc.doc_id", *[n for n in MEASURES if n != "score"], "base_failed", "kept", "score")
