"""Token counts of whole texts, huge ones included.

A text too long to encode at once is encoded in chunks that overlap.  Two chunks are spliced where both
have the same two tokens side by side: in byte-pair encoding, neighbours alone decide whether a border
holds, so the tokens up to that border from one chunk and after it from the other are those of the whole
text.  Where an overlap has no such border, it is widened, at the end until both chunks are one."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.shared import load
from touchline.llm.vocabularies import SPACE_MARK, Pieces, encoder, read_file, tokenizer_path

#: Bytes of a chunk, and of the first overlap of two chunks.
CHUNK, OVERLAP = 4_000_000, 2_000
#: Texts encoded together.
TEXTS = 500


@dataclass
class Chunk:
    """Tokens of a part of a text; those from ``first`` up to ``last`` count."""

    start: int
    end: int
    ids: np.ndarray
    ends: np.ndarray
    first: int = 0
    last: int = 0


def splice(left: Chunk, right: Chunk) -> tuple[int, int] | None:
    """Number of tokens before the last border that holds in both chunks, in each of them."""
    from_ = np.searchsorted(left.ends, right.start, "right")
    _, a, b = np.intersect1d(left.ends[from_:], right.ends, assume_unique=True, return_indices=True)
    a += from_
    same = left.ids[a] == right.ids[b]
    # Two tokens side by side, in both chunks, with nothing else between them.
    pairs = same[1:] & same[:-1] & (np.diff(a) == 1) & (np.diff(b) == 1) & (a[:-1] >= left.first)
    found = np.flatnonzero(pairs)
    return (int(a[found[-1]]) + 1, int(b[found[-1]]) + 1) if len(found) else None


def count_in_chunks(text: str, pieces: Pieces, lengths: np.ndarray, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Number of tokens of ``text`` by a model whose ids are ``local``; ``lengths`` has the bytes of each."""
    data = text.replace(SPACE_MARK, " ").encode()

    def at_character(place: int) -> int:
        while 0 < place < len(data) and data[place] & 0xC0 == 0x80:
            place -= 1
        return max(0, min(place, len(data)))

    def encoded(start: int, end: int) -> Chunk:
        ids = pieces.encode([data[start:end].decode()])[0]
        return Chunk(start, end, ids, np.cumsum(lengths[ids]) + start - pieces.added, last=len(ids))

    done: list[Chunk] = []
    at = 0
    while at < len(data):
        size = max(chunk, done[-1].end - done[-1].start if done else 0)
        start, end = at_character(at - overlap), at_character(at + size)
        right, wider = encoded(start, end), overlap
        while done:
            if border := splice(done[-1], right):
                done[-1].last, right.first = border
                break
            if right.start <= done[-1].start:
                # The overlap covers the whole chunk before, which is then no longer needed.
                done.pop()
                continue
            wider *= 4
            right = encoded(max(done[-1].start, at_character(at - wider)), end)
        done.append(right)
        at = end
    return sum(c.last - c.first for c in done)


def _counter(content: bytes, chunk: int, overlap: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(content)
        lengths = np.array([len(b) for b in encode.bytes], np.int64) if encode.local else None
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                texts = [t or "" for t in part.column("text").to_pylist()]
                sizes = [len(t.encode()) for t in texts]
                whole = [n <= chunk or lengths is None for n in sizes]
                short = iter(encode.encode([t for t, w in zip(texts, whole, strict=True) if w]))
                found = [
                    len(next(short)) if w else count_in_chunks(t, encode, lengths, chunk, overlap)
                    for t, w in zip(texts, whole, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), pa.array(sizes, pa.int64()), pa.array(found, pa.int64())],
                    names=["doc", "n_bytes", "n_tokens"],
                )

    return count


def count_tokens(docs: DataFrame, tokenizer: bytes, carry: list[str], chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Count the tokens of every ``text``, without special ones, by a tokenizer file's content.

    Returns a row for every row of ``docs``, repeated ones included: ``doc`` (struct of the ``carry``
    columns), ``n_bytes`` of the text in UTF-8 and ``n_tokens``.  A null text counts as an empty one, with
    no tokens.  Texts of more than ``chunk`` bytes are encoded in overlapping chunks if the tokenizer is a
    byte-pair SentencePiece model that leaves texts as they are; any other encodes every text at once."""
    rows = docs.select(F.struct(*[F.col(c) for c in carry]).alias("doc"), "text")
    schema = rows.select("doc").schema.add("n_bytes", "long").add("n_tokens", "long")
    return rows.mapInArrow(_counter(tokenizer, chunk, overlap), schema)


def token_counts_of_documents(spark: SparkSession, folder: str, path: str | None = None, limit: int = 4096) -> DataFrame:
    """All documents with their number of tokens, and whether it is over a model's ``limit``.  The tokenizer
    defaults to ``piece_bpe_32k.model``."""
    content = read_file(path or tokenizer_path("piece_bpe_32k.model"))
    counted = count_tokens(load(spark, folder, "documents"), content, ["doc_id"])
    return counted.select("doc.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
