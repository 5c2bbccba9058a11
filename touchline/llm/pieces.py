"""Encoding of texts into SentencePiece ids and back, with a batched Viterbi search.

The words of a batch are encoded together: all words of one length advance a character at a time
through one numpy array.  At each position every substring that ends there is hashed and looked up in
the sorted hashes of the vocabulary, and the best piece is kept as a backpointer.

The vocabularies are byte-pair ones, in which merge order and not a sum of scores decides.  The score
of a step is therefore the length of the piece if it may follow the piece before it, and nothing
otherwise.  Two pieces may stand side by side when no merge across their border would have come before
the merges that made them.  At each position exactly one piece passes, and the path through them is
the one that merging would give.

Long words are cut into overlapping parts that advance together.  Neighbours alone decide whether a border
holds, so two parts are spliced at any piece that both have at the same place."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from touchline.llm.shared import load
from touchline.llm.vocabularies import Pieces

SPACE_MARK = "▁"
BASE = np.uint64(0x9E3779B97F4A7C15)
NEVER = np.iinfo(np.int64).max
#: Encoded words that a task remembers.
REMEMBERED = 400_000
#: Texts encoded together.
TEXTS = 2_000
#: Characters of a long word that are encoded at once, and those before them that overlap with the last part.
PART, OVERLAP = 192, 64


def _code_points(words: list[str]) -> np.ndarray:
    """Words of one length as rows of code points."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1).astype(np.uint64)


def _hashes(codes: np.ndarray) -> np.ndarray:
    """Hash of every prefix of each row; column 0 is the empty prefix."""
    out = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
    for i in range(codes.shape[1]):
        out[:, i + 1] = out[:, i] * BASE + codes[:, i] + np.uint64(1)
    return out


class Keys:
    """Sorted 64-bit keys with an index over their leading bits, so that a probe looks at a few
    neighbouring keys only."""

    BITS = 20

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.uint64(0))
        self.values = np.append(values[order], -1)
        leading = keys[order] >> np.uint64(64 - self.BITS)
        self.first = np.searchsorted(leading, np.arange(2**self.BITS, dtype=np.uint64)).astype(np.int32)
        counts = np.bincount(leading.astype(np.int64), minlength=2**self.BITS)
        self.used = counts > 0
        self.most = int(counts.max(initial=0))

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``wanted`` of known keys, and their values."""
        leading = (wanted >> np.uint64(64 - self.BITS)).astype(np.int64)
        rows = np.flatnonzero(self.used[leading])
        wanted, at = wanted[rows], self.first[leading[rows]]
        for _ in range(self.most - 1):
            at = np.minimum(at + (self.keys[at] < wanted), len(self.keys) - 1)
        found = self.keys[at] == wanted
        return rows[found], self.values[at[found]]


class Vocabulary:
    """A byte-pair SentencePiece model as arrays, small enough to send to every task."""

    def __init__(self, model: bytes) -> None:
        if not Pieces(model).local:
            raise ValueError("only byte-pair SentencePiece models that leave texts as they are can be used")
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(source.vocab_size())
        text = [source.id_to_piece(i) for i in ids]
        special = [source.is_control(i) or source.is_unknown(i) or source.is_unused(i) for i in ids]
        self.size = len(text)
        self.bytes = {int(text[i][3:5], 16): i for i in ids if source.is_byte(i)}
        self.output = [
            bytes([int(text[i][3:5], 16)]) if source.is_byte(i) else b"" if special[i] else text[i].replace(SPACE_MARK, " ").encode()
            for i in ids
        ]
        normal = {text[i]: i for i in ids if not special[i] and not source.is_byte(i)}
        self.longest = max(map(len, normal))
        #: Characters of each piece; the last one stands for an unknown character.
        self.lengths = [len(t) for t in text] + [1]
        # Merges run from the best score down; pieces of one score are the same string or all spaces.
        self.rank = np.full(self.size + 1, -1, np.int64)
        for place, i in enumerate(sorted((i for t, i in normal.items() if len(t) > 1), key=lambda i: -source.get_score(i))):
            self.rank[i] = place
        self._merges(normal)
        self._borders(normal)
        pieces = [(t, i) for t, i in normal.items() if i in self.made]
        prefix = {n: _hashes(_code_points([t for t, _ in pieces if len(t) == n]))[:, -1] for n in {len(t) for t, _ in pieces}}
        keys = np.concatenate([prefix[n] for n in prefix])
        values = np.concatenate([[i for t, i in pieces if len(t) == n] for n in prefix])
        self.pieces = Keys(keys * BASE, values.astype(np.int64))

    def _merges(self, normal: dict[str, int]) -> None:
        """Table of all pairs of pieces that join into a piece, with its rank."""
        pairs = {
            normal[t[:n]] * (self.size + 1) + normal[t[n:]]: self.rank[i]
            for t, i in normal.items()
            for n in range(1, len(t))
            if t[:n] in normal and t[n:] in normal
        }
        self.pairs = Keys(np.array(list(pairs), np.uint64) * BASE, np.array(list(pairs.values()), np.int64))

    def _borders(self, normal: dict[str, int]) -> None:
        """For each piece, the smaller pieces that stood at its left and at its right border while it was
        being merged, from a character to the piece itself.  A piece that merging never makes is left out."""
        self.made: dict[int, tuple[list[int], list[int]]] = {}
        for text, i in sorted(normal.items(), key=lambda x: (len(x[0]), x[1])):
            parts = list(text)
            while len(parts) > 1:
                ranked = [
                    (self.rank[normal[a + b]], n) for n, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in normal
                ]
                if not ranked:
                    break
                n = min(ranked)[1]
                if len(parts) == 2:
                    left, right = (self.made.get(normal.get(p, -1)) for p in parts)
                    if left and right:
                        self.made[i] = ([*left[0], i], [*right[1], i])
                parts[n : n + 2] = [parts[n] + parts[n + 1]]
            if len(text) == 1:
                self.made[i] = ([i], [i])
        deepest = max(len(b) for both in self.made.values() for b in both)
        self.left = np.full((self.size + 1, deepest), -1, np.int32)
        self.right = self.left.copy()
        # One more row stands for characters outside the vocabulary, which merge with nothing.
        self.left[-1, 0] = self.right[-1, 0] = self.size
        for i, (left, right) in self.made.items():
            self.left[i, : len(left)], self.right[i, : len(right)] = left, right
        # Each stays until the merge that makes the next one; the piece itself stays for good.
        self.left_ends, self.right_ends = (
            np.where(after < 0, NEVER, self.rank[after]).ravel()
            for after in (np.pad(side[:, 1:], ((0, 0), (0, 1)), constant_values=-1) for side in (self.left, self.right))
        )

    def _joined(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the merge of two pieces."""
        rank = np.full(len(a), NEVER, np.int64)
        rows, found = self.pairs.find((a.astype(np.uint64) * np.uint64(self.size + 1) + b.astype(np.uint64)) * BASE)
        rank[rows] = found
        return rank

    def may_follow(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether merging leaves each pair of neighbours as they are."""
        fits = np.ones(len(piece), bool)
        rows = np.arange(len(piece))
        a, b = before * self.right.shape[1], piece * self.left.shape[1]
        while len(rows):
            ends_a, ends_b = self.right_ends[a], self.left_ends[b]
            across = self._joined(self.right.ravel()[a], self.left.ravel()[b])
            # Of merges of one rank, the left one comes first.
            broken = (across < ends_a) & (across <= ends_b)
            fits[rows[broken]] = False
            first = ends_a <= ends_b
            on = ~broken & (np.where(first, ends_a, ends_b) < NEVER)
            rows, a, b = rows[on], (a + first)[on], (b + ~first)[on]
        return fits

    def segment(self, words: list[str]) -> list[list[int]]:
        """Pieces of words that all have the same length; ``size`` stands for an unknown character."""
        codes = _code_points(words)
        count, length = codes.shape
        prefix = np.asfortranarray(_hashes(codes))
        power = np.cumprod(np.append(np.uint64(1), np.full(self.longest, BASE)), dtype=np.uint64)
        last = np.full((count, length + 1), self.size, np.int64, order="F")
        step = np.ones((count, length + 1), np.int64, order="F")
        for end in range(1, length + 1):
            # Exactly one piece fits, so the search for the longest ends at the first.
            open_ = np.arange(count)
            for n in range(min(end, self.longest), 0, -1):
                found, piece = self.pieces.find((prefix[open_, end] - prefix[open_, end - n] * power[n]) * BASE)
                if end > n and len(found):
                    fits = self.may_follow(last[open_[found], end - n], piece)
                    found, piece = found[fits], piece[fits]
                if len(found):
                    last[open_[found], end], step[open_[found], end] = piece, n
                    open_ = np.delete(open_, found)
        paths: list[list[int]] = [[] for _ in words]
        ends, pieces = step.tolist(), last.tolist()
        for path, steps, ids in zip(paths, ends, pieces, strict=True):
            at = length
            while at:
                path.append(ids[at])
                at -= steps[at]
            path.reverse()
        return paths


def _parts(word: str) -> list[tuple[int, str]]:
    """Overlapping parts of a word with their places; a short word is one part."""
    starts = [max(0, at - OVERLAP) for at in range(0, len(word), PART)]
    return [(start, word[start : at + PART]) for start, at in zip(starts, range(0, len(word), PART), strict=True)]


class Encoder:
    """Encodes and decodes batches of texts with one vocabulary.

    A batch of ids is one array with the offsets at which its texts begin and end."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}
        self.runs = {n: i for i, t in enumerate(vocabulary.output) if (n := len(t)) and t == b" " * n}
        self.output = pa.array(vocabulary.output, pa.large_binary())

    def _spaces(self, count: int) -> bytes:
        """A run of spaces: merges grow it from the left."""
        ids = []
        while count:
            n = max(x for x in self.runs if x <= count)
            ids.append(self.runs[n])
            count -= n
        return np.array(ids, np.int32).tobytes()

    def _learn(self, words: set[str]) -> None:
        by_length: dict[int, list[str]] = {}
        for part in {part for word in words for _, part in _parts(word)}:
            by_length.setdefault(len(part), []).append(part)
        paths: dict[str, list[int]] = {}
        for alike in by_length.values():
            paths.update(zip(alike, self.vocabulary.segment(alike), strict=True))
        for word in words:
            path = paths[word] if len(word) <= PART else self._spliced(word, paths)
            if self.vocabulary.size in path:
                path = self._with_bytes(word, path)
            self.known[word] = array("i", path).tobytes()

    def _spliced(self, word: str, paths: dict[str, list[int]]) -> list[int]:
        """Pieces of a long word from those of its parts.  Where two parts have no piece in common, as in a
        long run of one character, the word is encoded at once."""
        done: list[tuple[int, int]] = []  # place and piece
        for start, part in _parts(word):
            path, place = [], start
            for piece in paths[part]:
                path.append((place, piece))
                place += self.vocabulary.lengths[piece]
            if done:
                places = {found: n for n, found in enumerate(path)}
                while done and done[-1] not in places and done[-1][0] >= start:
                    done.pop()
                if not done or done[-1] not in places:
                    return self.vocabulary.segment([word])[0]
                path = path[places[done.pop()] :]
            done += path
        return [piece for _, piece in done]

    def _with_bytes(self, word: str, path: list[int]) -> list[int]:
        """Spell unknown characters in bytes."""
        ids, at = [], 0
        for piece in path:
            if piece == self.vocabulary.size:
                ids += [self.vocabulary.bytes[b] for b in word[at].encode()]
                at += 1
            else:
                ids.append(piece)
                at += len(self.vocabulary.output[piece].decode())
        return ids

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and offsets of the texts.  An empty text has no ids."""
        # A word carries the mark of the space before it, and the first word of a text has one too.
        # Nothing merges across a line feed, so what follows one is a word of its own.
        split = [
            (SPACE_MARK + t.replace(" ", f" {SPACE_MARK}").replace("\n", " \n ")).split(" ") if t else []
            for t in (t.replace(SPACE_MARK, " ") for t in texts)
        ]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn({w for words in split for w in words if w and w not in self.known})
        ids = [self._joined(words) for words in split]
        return np.frombuffer(b"".join(ids), np.int32), np.cumsum([0, *(len(x) // 4 for x in ids)])

    def _joined(self, words: list[str]) -> bytes:
        if SPACE_MARK not in words:
            return b"".join([self.known[w] for w in words if w])
        ids, spaces, space = [], 0, self.known[SPACE_MARK]
        for word in words:
            if word == SPACE_MARK:
                spaces += 1
            elif word:
                path = self.known[word]
                if spaces and path[:4] == space:
                    spaces, path = spaces + 1, path[4:]
                ids += [self._spaces(spaces), path]
                spaces = 0
        return b"".join([*ids, self._spaces(spaces)])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Texts of the ids."""
        pieces = self.output.take(pa.array(ids))
        _, ends, data = pieces.buffers()
        at = np.frombuffer(ends, np.int64)[offsets].tolist() if len(ids) else [0] * len(offsets)
        content = data.to_pybytes() if data else b""
        return [content[a:b].decode(errors="replace").removeprefix(" ") for a, b in zip(at, at[1:], strict=False)]


def encode(docs: DataFrame, model: bytes, carry: list[str]) -> DataFrame:
    """Encode every ``text`` with the SentencePiece ``model`` (the content of its file).

    Returns a row for every row of ``docs``: ``doc`` (struct of the ``carry`` columns), ``ids`` (null for
    a null text) and ``restored``, whether decoding gives the text back.  That fails only where the text
    holds the space mark U+2581 itself, which the format reads as a space."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                texts = part.column("text").to_pylist()
                ids, offsets = encoder.encode([t or "" for t in texts])
                missing = pa.array([t is None for t in texts])
                restored = [None if t is None else r == t for t, r in zip(texts, encoder.decode(ids, offsets), strict=True)]
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids), mask=missing)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), lists, pa.array(restored, pa.bool_())], names=["doc", "ids", "restored"]
                )

    rows = docs.select(F.struct(*[F.col(c) for c in carry]).alias("doc"), "text")
    schema = rows.select("doc").schema.add("ids", ArrayType(IntegerType())).add("restored", "boolean")
    return rows.mapInArrow(run, schema)


def decode(encoded: DataFrame, model: bytes, carry: list[str]) -> DataFrame:
    """Texts of the ``ids`` of every row: ``doc`` (struct of the ``carry`` columns) and ``text``, null for
    null ids."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(Vocabulary(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Encoder(vocabulary.value)
        for batch in batches:
            lists = batch.column("ids")
            lengths = [0 if n is None else n for n in lists.value_lengths().to_pylist()]
            texts = decoder.decode(lists.flatten().to_numpy(), np.cumsum([0, *lengths]))
            found = [t if there else None for t, there in zip(texts, lists.is_valid().to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(found, pa.string())], names=["doc", "text"])

    rows = encoded.select(F.struct(*[F.col(c) for c in carry]).alias("doc"), "ids")
    return rows.mapInArrow(run, rows.select("doc").schema.add("text", "string"))


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """All documents as SentencePiece ids.  The model defaults to ``piece_bpe_32k.model`` in the folder
    that the environment variable TOKENIZER_DIR names."""
    model = read_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = encode(load(spark, folder, "documents"), model, ["doc_id"])
    return encoded.select("doc.doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", "restored")
