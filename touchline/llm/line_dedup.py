"""Removal of lines that many documents share.

Long lines are hashed and range-partitioned by hash, then document, so that the holders of one line
stand in a row, largest id first, and a very common line spreads over several partitions.  One pass
streams each partition: the first document of a line keeps it, later ones lose it once enough
documents are known to hold it.  What travels back to the documents is one compressed bitmap per
document, not text."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.shared import load, new_path, remove, stored

LINES = "high long, low long, doc_id long, version long, lines array<int>"


def _long_lines(least_chars: int):
    """Map documents to one row per distinct long line, with the line's places in the document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[int, int, int, int, list[int]]] = []
            for doc, version, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                found: dict[bytes, list[int]] = {}
                # On bytes, strip() and lower() know the ASCII characters only.
                for place, line in enumerate(text.encode().split(b"\n")):
                    key = line.strip().lower()
                    if len(key) >= least_chars and len(key.decode()) >= least_chars:
                        found.setdefault(hashlib.blake2b(key, digest_size=16).digest(), []).append(place)
                for digest, places in found.items():
                    high, low = np.frombuffer(digest, np.int64)
                    rows.append((int(high), int(low), doc, version, places))
            columns = list(zip(*rows, strict=True)) if rows else [[]] * 5
            kinds = [pa.int64()] * 4 + [pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["high", "low", "doc_id", "version", "lines"]
            )

    return read


def _runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of a sorted batch, and where a new line and a new document of a line begin."""
    high, low, doc = (batch.column(n).to_numpy() for n in ("high", "low", "doc_id"))
    line = np.ones(len(high), bool)
    line[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    holder = line.copy()
    holder[1:] |= doc[1:] != doc[:-1]
    return np.stack([high, low], 1), line, holder


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of documents holding the first and the last line of a partition: at most two rows."""
    first = last = None
    counts = {}
    previous = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, line, holder = _runs(batch)
        starts = np.flatnonzero(line)
        held = np.add.reduceat(holder.astype(np.int64), starts)
        doc = batch.column("doc_id")
        for at, n in ((0, held[0]), (len(starts) - 1, held[-1])) if len(starts) > 1 else ((0, held[0]),):
            key = tuple(map(int, keys[starts[at]]))
            again = at == 0 and previous == (key, doc[0].as_py())
            first = first or key
            last = key
            counts[key] = counts.get(key, 0) + int(n) - again
        counts = {k: v for k, v in counts.items() if k in (first, last)}
        previous = (last, doc[-1].as_py())
    part = TaskContext.get().partitionId()
    rows = [(part, *k, n) for k, n in counts.items()]
    yield pa.RecordBatch.from_pylist(
        [dict(zip(("part", "high", "low", "holders"), r, strict=True)) for r in rows],
        pa.schema([("part", pa.int32()), ("high", pa.int64()), ("low", pa.int64()), ("holders", pa.int64())]),
    )


def _repeats(least_docs: int, spread: dict[tuple[int, int], tuple[int, int]]):
    """Stream sorted lines and pass on those their document loses.

    ``spread`` tells, for lines that cross partitions, how many documents hold them and in which
    partition the first one stands."""

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        waiting: list[pa.RecordBatch] = []  # rows of one line held by fewer than least_docs so far
        settled = None  # a common line whose first document has passed: (key, first document or None)

        def decide(table: pa.RecordBatch, whole: bool) -> tuple[pa.RecordBatch, pa.RecordBatch | None]:
            nonlocal settled
            keys, line, holder = _runs(table)
            starts = np.flatnonzero(line)
            group = np.cumsum(line) - 1
            held = np.add.reduceat(holder.astype(np.int64), starts)
            nth = np.cumsum(holder) - np.repeat(np.cumsum(holder)[starts], np.diff([*starts, len(line)]))
            doc = table.column("doc_id").to_numpy()
            common, loses = held >= least_docs, nth > 0
            for at in {0, len(starts) - 1}:
                key = tuple(map(int, keys[starts[at]]))
                if key in spread:
                    holders, begins = spread[key]
                    common[at] = holders >= least_docs
                    if begins < part:
                        loses |= group == at
            if settled and settled[0] == tuple(map(int, keys[0])):
                common[0] = True
                loses |= (group == 0) & (doc != settled[1])
                loses &= (group != 0) | (doc != settled[1])
            end = len(line)
            last = tuple(map(int, keys[-1]))
            if not whole and not common[-1] and last not in spread:
                end = int(starts[-1])
            elif common[-1]:
                inherited = settled and settled[0] == last
                absent = last in spread and spread[last][1] < part
                settled = (last, settled[1] if inherited else None if absent else int(doc[starts[-1]]))
            lost = np.flatnonzero((common[group] & loses)[:end])
            rest = table.slice(end) if end < len(line) else None
            return table.select(["doc_id", "version", "lines"]).take(pa.array(lost)), rest

        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_batches([*waiting, batch]).combine_chunks().to_batches()[0]
                lost, rest = decide(table, whole=False)
                waiting = [rest] if rest is not None else []
                yield lost
        if waiting:
            yield decide(waiting[0], whole=True)[0]

    return stream


def _bitmap(counts_and_lines: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in counts_and_lines:
        maps = []
        for lines in batch.column("lost").to_pylist():
            places = np.array([p for part in lines for p in part], np.int64)
            kept = np.ones((int(places.max()) // 8 + 1) * 8, np.uint8)
            kept[places] = 0
            maps.append(zlib.compress(np.packbits(kept).tobytes()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("version"), pa.array(maps, pa.binary())], names=["doc_id", "version", "keep"]
        )


def keep_bitmaps(docs: DataFrame, least_chars: int = 40, least_docs: int = 5) -> DataFrame:
    """Find lines of at least ``least_chars`` characters that at least ``least_docs`` documents hold.

    Lines are compared without white space at their ends and with A-Z in lower case.  All but the
    document with the largest ``doc_id`` lose the line, wherever it stands in them.

    Returns a row for each document that loses lines: ``doc_id``, ``version`` (hash of its text,
    which tells apart different texts under one id) and ``keep``, a compressed bitmap: line n stays if
    bit n is set or past the end.  Rows with a null id or text take no part and keep their lines."""
    lines = docs.filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text"
    )
    spark, unsorted = docs.sparkSession, new_path(docs.sparkSession)
    lines = stored(lines.mapInArrow(_long_lines(least_chars), LINES), unsorted)
    # Partitions are cut by line and document, so a line that very many documents hold spans several.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col("high"), F.col("low"), F.col("doc_id").desc()]
    ranged = lines.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys, "version").checkpoint()
    remove(spark, unsorted)
    edges = ranged.mapInArrow(_edges, "part int, high long, low long, holders long").collect()
    spread: dict[tuple[int, int], tuple[int, int]] = {}
    crossing: dict[tuple[int, int], int] = {}
    for e in edges:
        key = (e["high"], e["low"])
        holders, begins = spread.get(key, (0, e["part"]))
        spread[key] = (holders + e["holders"], min(begins, e["part"]))
        crossing[key] = crossing.get(key, 0) + 1
    spread = {k: v for k, v in spread.items() if crossing[k] > 1}
    lost = ranged.mapInArrow(_repeats(least_docs, spread), "doc_id long, version long, lines array<int>")
    return (
        lost.groupBy("doc_id", "version")
        .agg(F.collect_set("lines").alias("lost"))
        .mapInArrow(_bitmap, "doc_id long, version long, keep binary")
    )


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, lines, dropped = [], [], []
        for text, keep in zip(batch.column("text").to_pylist(), batch.column("keep").to_pylist(), strict=True):
            parts = (text or "").split("\n")
            lines.append(len(parts))
            if keep is not None:
                bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
                flags = [*bits[: len(parts)].tolist(), *[1] * (len(parts) - len(bits))]
                parts = [line for line, stays in zip(parts, flags, strict=True) if stays]
                text = "\n".join(parts)
            texts.append(text)
            dropped.append(lines[-1] - len(parts))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), pa.array(texts, pa.string()), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())],
            names=["doc", "text", "n_lines", "n_dropped"],
        )


def without_shared_lines(docs: DataFrame, carry: list[str], least_chars: int = 40, least_docs: int = 5) -> DataFrame:
    """Every document with its shared lines removed: ``doc`` (struct of the ``carry`` columns),
    ``text`` (what stays, joined by line feeds), ``n_lines`` (before) and ``n_dropped``.

    A null text stays null and counts as one empty line; repeated rows are treated alike."""
    keep = keep_bitmaps(docs, least_chars, least_docs).withColumnRenamed("doc_id", "id")
    texts = docs.select(F.struct(*[F.col(c) for c in carry]).alias("doc"), "text", F.col("doc_id").cast("long").alias("id"))
    joined = texts.withColumn("version", F.xxhash64("text")).join(keep, ["id", "version"], "left")
    schema = texts.select("doc", "text").schema.add("n_lines", "long").add("n_dropped", "long")
    return joined.select("doc", "text", "keep").mapInArrow(_apply, schema)


def line_deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the long lines that at least five documents share."""
    docs = load(spark, folder, "documents")
    return without_shared_lines(docs, ["doc_id"]).select(
        "doc.doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256).alias("kept_sha256"),
    )
