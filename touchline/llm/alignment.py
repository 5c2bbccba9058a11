"""Alignment of the tokens of two tokenizers over a corpus.

Both encodings of a text spell the same bytes.  Where a token of one ends together with a token of the
other, the two are linked and a group of tokens is complete.  How often two ids are linked in the whole
corpus tells how well they translate into each other.

Counting works on sorted runs outside of memory.  Each task sorts the links of a block of documents by
pair of ids and document, and splits them by the second tokenizer's id into compressed runs.  A merge takes
the pairs of one split from all blocks, lowest id first: all links of one id pass together, so its highest
count is known before the next one comes.  The counts go back to the blocks they came from, where
documents add them up.  A pair travels once for each block, however many documents hold it, so frequent
tokens fill no task."""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.llm.shared import load, new_path, remove, stored
from touchline.llm.vocabularies import ByteLevel, Pieces, encoder, read_file, tokenizer_path

#: Bytes of text encoded together, and links and documents of one block.
TEXT_BYTES, BLOCK_LINKS, BLOCK_DOCS = 2_000_000, 2_000_000, 2**18
#: Bits for the id of the first tokenizer, and for a document's place in its block.
ID_BITS, PLACE_BITS = 20, 18
SEPARATORS = (b",", b"|", b";")


def packed(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 1)


def unpacked(content: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(content), kind)


@dataclass
class Aligned:
    """Tokens of some texts.  ``a_last`` and ``b_last`` are the places of the tokens that end a group, and
    ``text`` is the number of the text that each group is in."""

    a: np.ndarray
    b: np.ndarray
    a_last: np.ndarray
    b_last: np.ndarray
    text: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray


class Aligner:
    """Encodes texts twice and finds where tokens end together."""

    def __init__(self, first: bytes, second: bytes) -> None:
        self.sides = encoder(first), encoder(second)
        self.spelled = [pa.array(s.bytes, pa.large_binary()) for s in self.sides]
        size = max(len(s.bytes) for s in self.sides)
        self.written = pa.array([str(i).encode() + s for i in range(size) for s in SEPARATORS], pa.large_binary())

    def _ids(self, side: Pieces | ByteLevel, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text with a space in front, which some tokenizers add themselves."""
        return side.encode(texts if side.added else [" " + t for t in texts])

    def align(self, texts: list[str]) -> Aligned:
        """Texts whose tokens do not spell the text have none."""
        wanted = [b" " + t.encode() if t else b"" for t in texts]
        ids = [self._ids(side, texts) for side in self.sides]
        fits = np.array([len(w) > 0 for w in wanted], bool)
        for side, spelled in zip(ids, self.spelled, strict=True):
            joined = spelled.take(pa.array(np.concatenate([np.empty(0, np.int32), *side])))
            ends = np.frombuffer(joined.buffers()[1], np.int64)[np.cumsum([0, *map(len, side)])] if len(joined) else [0] * (len(texts) + 1)
            content = memoryview(joined.buffers()[2] or b"").cast("B")
            fits &= [content[a:b] == w for a, b, w in zip(ends, ends[1:], wanted, strict=False)]
        a, b = ([i if fit else i[:0] for i, fit in zip(side, fits, strict=True)] for side in ids)
        n_a, n_b = (np.array([len(i) for i in side], np.int64) for side in (a, b))
        a, b = (np.concatenate([np.empty(0, np.int32), *side]) for side in (a, b))
        a_ends, b_ends = (np.cumsum(self._lengths(side)[i]) for side, i in zip((0, 1), (a, b), strict=True))
        ends, a_last, b_last = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
        sizes = np.cumsum([len(w) if fit else 0 for w, fit in zip(wanted, fits, strict=True)])
        return Aligned(a, b, a_last, b_last, np.searchsorted(sizes, ends), n_a, n_b)

    def _lengths(self, side: int) -> np.ndarray:
        return np.diff(np.frombuffer(self.spelled[side].buffers()[1], np.int64))

    def groups(self, found: Aligned) -> list[memoryview]:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
        a_ends, b_ends = np.zeros(len(found.a), np.int64), np.zeros(len(found.b), np.int64)
        a_ends[found.a_last] = b_ends[found.b_last] = 1
        # Within a group, the first tokenizer's tokens come before the second one's.
        before_a = np.append(0, found.b_last + 1)[np.cumsum(a_ends) - a_ends]
        before_b = (found.a_last + 1)[np.cumsum(b_ends) - b_ends]
        tokens = np.empty(len(found.a) + len(found.b), np.int64)
        tokens[np.arange(len(found.a)) + before_a] = found.a.astype(np.int64) * 3 + a_ends
        tokens[np.arange(len(found.b)) + before_b] = found.b.astype(np.int64) * 3 + 2 * b_ends
        text = self.written.take(pa.array(tokens))
        at = np.cumsum([0, *(found.n_a + found.n_b)])
        ends = np.frombuffer(text.buffers()[1], np.int64)[at].tolist() if len(tokens) else [0] * len(at)
        content = memoryview(text.buffers()[2] or b"").cast("B")
        return [content[start : max(start, end - 1)] for start, end in zip(ends, ends[1:], strict=False)]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Rows whose texts together are not much longer than ``TEXT_BYTES``."""
    for batch in batches:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        start = held = 0
        for n, text in enumerate(texts):
            held += len(text)
            if held >= TEXT_BYTES or n == len(texts) - 1:
                yield batch.slice(start, n + 1 - start), texts[start : n + 1]
                start, held = n + 1, 0


def token_groups(docs: DataFrame, first: bytes, second: bytes, carry: list[str]) -> DataFrame:
    """The aligned groups of every ``text``: ``doc`` (struct of the ``carry`` columns) and ``groups``, which
    reads ``a1,a2|b1;a3|b2,b3``: ids of the first tokenizer, then those of the second for the same bytes.

    ``first`` and ``second`` are the contents of tokenizer files.  Texts that are null or empty, or that
    either tokenizer does not spell byte for byte, have empty groups."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(first, second)
        for part, texts in _slices(batches):
            groups = [bytes(g).decode() for g in aligner.groups(aligner.align(texts))]
            yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(groups, pa.string())], names=["doc", "groups"])

    rows = docs.select(F.struct(*[F.col(c) for c in carry]).alias("doc"), "text")
    return rows.mapInArrow(run, rows.select("doc").schema.add("groups", "string"))


DOC_COUNTS = {"n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64()}
RUN = {"pairs": np.int64, "links": np.int64, "sizes": np.uint32, "places": np.uint32, "times": np.uint32}


def _runs(records: np.ndarray, of_part: int) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
    """Links sorted by pair of ids and document, in one run for each part of the second tokenizer's ids.

    A run has its ``pairs``, the ``links`` and the number of documents (``sizes``) of each, and for each of
    these documents its place in the block and the ``times`` that it links the pair."""
    records, times = np.unique(records, return_counts=True)
    pairs, starts = np.unique(records >> PLACE_BITS, return_index=True)
    if not len(pairs):
        return
    ends = np.append(starts, len(records))
    links, sizes, places = np.add.reduceat(times, starts), np.diff(ends), records & (2**PLACE_BITS - 1)
    part = (pairs >> ID_BITS) // of_part
    cuts = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(pairs))
    for low, high in zip(cuts, cuts[1:], strict=False):
        inside = slice(ends[low], ends[high])
        columns = (pairs[low:high], links[low:high], sizes[low:high], places[inside], times[inside])
        yield int(part[low]), dict(zip(RUN, columns, strict=True))


def _spilled(first: bytes, second: bytes, parts: int, out: pa.Schema):
    """Rows of two kinds: documents (``part`` -1), and runs of sorted links."""

    def rows(count: int, block: int, part: int, **columns: pa.Array) -> pa.RecordBatch:
        columns |= {"block": pa.array([block] * count, pa.int64()), "part": pa.array([part] * count, pa.int32())}
        return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(count, f.type)) for f in out], schema=out)

    def spill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(first, second)
        of_part = -(-len(aligner.sides[1].bytes) // parts)
        block, docs, links = TaskContext.get().partitionId() << 32, 0, []

        def sorted_runs() -> Iterator[pa.RecordBatch]:
            for part, run in _runs(np.concatenate([np.empty(0, np.int64), *links]), of_part):
                columns = {n: pa.array([packed(run[n].astype(kind))], pa.binary()) for n, kind in RUN.items()}
                yield rows(1, block, part, **columns)

        for batch, texts in _slices(batches):
            found = aligner.align(texts)
            digests = [hashlib.sha256(g).hexdigest() if len(g) else "" for g in aligner.groups(found)]
            counts = (found.n_a, found.n_b, np.bincount(found.text, minlength=len(texts)))
            columns = {n: pa.array(c, kind) for (n, kind), c in zip(DOC_COUNTS.items(), counts, strict=True)}
            columns["place"] = pa.array(np.arange(docs, docs + len(texts)), pa.int32())
            yield rows(len(texts), block, -1, doc=batch.column("doc"), groups_sha256=pa.array(digests, pa.string()), **columns)
            a, b = found.a[found.a_last].astype(np.int64), found.b[found.b_last].astype(np.int64)
            # Ids are dealt out in turn, as frequent ones are often neighbours.
            pair = (b % parts * of_part + b // parts) << ID_BITS | a
            links.append(pair << PLACE_BITS | (found.text + docs))
            docs += len(texts)
            if sum(map(len, links)) >= BLOCK_LINKS or docs >= BLOCK_DOCS:
                yield from sorted_runs()
                block, docs, links = block + 1, 0, []
        yield from sorted_runs()

    return spill


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[int, np.ndarray, np.ndarray, list]]:
    """Merge sorted ``(pairs, links)`` of several blocks, one id of the second tokenizer at a time.

    Yields that id's code, the first tokenizer's ids linked with it, their links in all blocks, and for each
    block that has the id its number, its slice of pairs and where in the result these stand."""
    cuts = []
    for pairs, _ in runs:
        side = pairs >> ID_BITS
        cuts.append(np.append(np.flatnonzero(np.diff(side, prepend=-1)), len(side)).tolist())
    waiting = [(int(pairs[0] >> ID_BITS), n, 0) for n, (pairs, _) in enumerate(runs)]
    heapq.heapify(waiting)
    while waiting:
        code, met = waiting[0][0], []
        while waiting and waiting[0][0] == code:
            _, n, at = waiting[0]
            met.append((n, slice(cuts[n][at], cuts[n][at + 1])))
            if at + 2 < len(cuts[n]):
                heapq.heapreplace(waiting, (int(runs[n][0][cuts[n][at + 1]] >> ID_BITS), n, at + 1))
            else:
                heapq.heappop(waiting)
        ids, place = np.unique(np.concatenate([runs[n][0][s] for n, s in met]) & (2**ID_BITS - 1), return_inverse=True)
        links = np.zeros(len(ids), np.int64)
        np.add.at(links, place, np.concatenate([runs[n][1][s] for n, s in met]))
        ends = np.cumsum([s.stop - s.start for _, s in met])[:-1]
        yield code, ids, links, [(n, s, p) for (n, s), p in zip(met, np.split(place, ends), strict=True)]


def _by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[int], list[tuple[np.ndarray, np.ndarray]]]]:
    """Runs of each part, from rows sorted by part."""
    at, blocks, runs = None, [], []
    for batch in batches:
        for row in batch.to_pylist():
            if row["part"] != at and runs:
                yield at, blocks, runs
                blocks, runs = [], []
            at = row["part"]
            blocks.append(row["block"])
            runs.append((unpacked(row["pairs"], np.int64), unpacked(row["links"], np.int64)))
    if runs:
        yield at, blocks, runs


def _answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each run, its pairs' links in the corpus, and whether these are the most of the second id."""
    for part, blocks, runs in _by_part(batches):
        totals = [np.empty(len(p), np.int64) for p, _ in runs]
        best = [np.empty(len(p), bool) for p, _ in runs]
        for _, _, links, met in merge_runs(runs):
            most = links == links.max()
            for n, inside, place in met:
                totals[n][inside], best[n][inside] = links[place], most[place]
        for block, total, most in zip(blocks, totals, best, strict=True):
            answer = {"block": block, "part": part, "totals": packed(total), "best": packed(most)}
            yield pa.RecordBatch.from_pylist([answer], ANSWER)


ANSWER = pa.schema({"block": pa.int64(), "part": pa.int32(), "totals": pa.binary(), "best": pa.binary()})


def _dictionary(parts: int, of_part: int):
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, runs in _by_part(batches):
            for code, ids, links, _ in merge_runs(runs):
                b = code % of_part * parts + code // of_part
                columns = [ids, np.full(len(ids), b), links, links == links.max()]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["a_id", "b_id", "links", "best"])

    return entries


#: What a run keeps of its documents, and what the merge answers.
HALVES = ["sizes", "places", "times", "totals", "best"]


def _summed(out: pa.Schema):
    """Documents with the sums over their links, from all rows of a block one after another."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, docs = None, []
        sums = best = np.zeros(0, np.int64)
        run: dict[str, bytes] = {}

        def ended() -> Iterator[pa.RecordBatch]:
            start = 0
            for rows in docs:
                inside = slice(start, start := start + rows.num_rows)
                columns = {"n_best": pa.array(best[inside]), "count_sum": pa.array(sums[inside])}
                yield pa.RecordBatch.from_arrays([columns[n] if n in columns else rows.column(n) for n in out.names], schema=out)

        for batch in batches:
            blocks, parts = (batch.column(n).to_numpy() for n in ("block", "part"))
            starts = np.flatnonzero(np.append(True, (np.diff(blocks) != 0) | (np.diff(parts) != 0)))
            for low, high in zip(starts, [*starts[1:], batch.num_rows], strict=True):
                if blocks[low] != at:
                    yield from ended()
                    at, docs = blocks[low], []
                    sums = best = np.zeros(0, np.int64)
                rows = batch.slice(low, high - low)
                if parts[low] < 0:
                    docs.append(rows)
                    sums, best = np.zeros((2, len(sums) + rows.num_rows), np.int64)
                    continue
                for row in rows.select(HALVES).to_pylist():
                    run |= {n: v for n, v in row.items() if v is not None}
                if len(run) < len(HALVES):
                    continue  # the other half comes with the next batch
                sizes, places, times = (unpacked(run[n], np.uint32) for n in ("sizes", "places", "times"))
                np.add.at(sums, places, np.repeat(unpacked(run["totals"], np.int64), sizes) * times)
                np.add.at(best, places, np.repeat(unpacked(run["best"], bool), sizes) * times.astype(np.int64))
                run = {}
        yield from ended()

    return add


class Spill:
    """The sorted runs of a corpus, written as a table."""

    def __init__(self, docs: DataFrame, first: bytes, second: bytes, carry: list[str]) -> None:
        spark = docs.sparkSession
        rows = docs.select(F.struct(*[F.col(c) for c in carry]).alias("doc"), "text")
        schema = StructType().add("block", "long").add("part", "integer").add("place", "integer").add("doc", rows.schema["doc"].dataType)
        for name in DOC_COUNTS:
            schema = schema.add(name, "long")
        schema = schema.add("groups_sha256", "string")
        for name in RUN:
            schema = schema.add(name, "binary")
        self.parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.of_part = -(-len(encoder(second).bytes) // self.parts)
        self.path = new_path(spark)
        spilled = rows.mapInArrow(_spilled(first, second, self.parts, to_arrow_schema(schema)), schema)
        self.table = stored(spilled, self.path)

    def pairs(self) -> DataFrame:
        """Pairs of ids of every run, each part's together."""
        runs = self.table.filter("part >= 0").select("part", "block", "pairs", "links")
        return runs.repartition("part").sortWithinPartitions("part", "block")


def linked_ids(docs: DataFrame, first: bytes, second: bytes) -> DataFrame:
    """How often the ids of two tokenizers end together in the texts of ``docs``: ``a_id``, ``b_id``, ``links``
    and ``best``, whether no other ``a_id`` has more links with this ``b_id``.  Each pair has one row."""
    spill = Spill(docs, first, second, [docs.columns[0]])
    schema = "a_id long, b_id long, links long, best boolean"
    found = stored(spill.pairs().mapInArrow(_dictionary(spill.parts, spill.of_part), schema))
    remove(docs.sparkSession, spill.path)
    return found


def align_tokens(docs: DataFrame, first: bytes, second: bytes, carry: list[str]) -> DataFrame:
    """How well the tokens of every ``text`` by two tokenizers translate into each other.

    Returns a row for every row of ``docs``, repeated ones included: ``doc`` (struct of the ``carry``
    columns), the number of tokens ``n_a`` and ``n_b``, ``n_groups``, ``groups_sha256`` (of the text that
    ``token_groups`` gives; empty without tokens), ``n_best``, the links whose pair of ids is the most
    frequent one of its second id in all of ``docs``, and ``count_sum``, the sum over links of how often the
    corpus has their pair.  Each group ends in one link.  Texts that are null or empty, or that either
    tokenizer does not spell byte for byte, have no tokens and count nowhere."""
    spill = Spill(docs, first, second, carry)
    answers = spill.pairs().mapInArrow(_answered, "block long, part integer, totals binary, best binary")
    rows = spill.table.drop("pairs", "links").unionByName(answers, allowMissingColumns=True)
    schema = StructType().add(spill.table.schema["doc"])
    for name in (*DOC_COUNTS, "n_best", "count_sum"):
        schema = schema.add(name, "long")
    schema = schema.add("groups_sha256", "string")
    summed = rows.repartition("block").sortWithinPartitions("block", "part", "place").mapInArrow(_summed(to_arrow_schema(schema)), schema)
    found = stored(summed)
    remove(docs.sparkSession, spill.path)
    return found


def aligned_documents(spark: SparkSession, folder: str, first: str | None = None, second: str | None = None) -> DataFrame:
    """All documents with the alignment of a byte-level tokenizer with a SentencePiece one, by default
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``."""
    contents = (read_file(first or tokenizer_path("byte_bpe_50k.json")), read_file(second or tokenizer_path("piece_bpe_32k.model")))
    aligned = align_tokens(load(spark, folder, "documents"), *contents, ["doc_id"])
    return aligned.select(
        "doc.doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )
