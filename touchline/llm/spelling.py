"""Spelling variants: words that differ by one letter from a much more frequent one.

Every word is a path through two tries, one of all words and one of all words reversed.  With their nodes
numbered, a pair of numbers (a prefix, a suffix) stands for a word with one letter skipped between them, or
for a whole word split there.  Words that share such a pair are one letter apart, and all that are share
one, so a join on integers finds exactly the neighbours.  A pair has one word for each letter of the alphabet
at most, which bounds its rows whatever the corpus.

Letters have code points below 256, so the first seven of a word fit into one integer, which is their node's
number.  Deeper nodes are counted by the task that holds all words with the same first seven letters."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.shared import load, stored

#: Letters whose code points are a node's number, and fewest letters of a word.
DIRECT = 7
#: One in so many words of a document loses a letter.
ONE_IN = 31
#: Distinct words a task counts before it sends them on.
HELD = 500_000
#: Numbers of a task's own nodes and words start at its number times this.
TASK = 1 << 36
#: How a row of a pair came about: a letter skipped, the same letter as the one before skipped, or none.
SKIP, SKIP_AGAIN, WHOLE = 0, 1, 2
#: A Latin-1 byte as a lower-case letter, or as a blank.  Only A-Z are lower-cased.
LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256)
)


def _damaged(words: Counter, doc_id: str, one_in: int) -> Iterator[tuple[bytes, int]]:
    """Words with their counts, where some have lost a letter."""
    start = zlib.crc32(f"{doc_id}:".encode())
    for word, n in words.items():
        h = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
        if h % one_in == 0:
            place = h % len(word)
            word = word[:place] + word[place + 1 :]
        yield word, n


def _counted(one_in: int | None):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()

        def sent() -> pa.RecordBatch:
            words = [w.decode("latin-1") for w in total]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(total.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text, doc_id in zip(*(batch.column(n).to_pylist() for n in ("text", "doc_id")), strict=True):
                # Characters outside of Latin-1 become question marks, which are no letters.
                words = Counter((text or "").encode("latin-1", "replace").translate(LETTERS).split())
                for word, n in _damaged(words, "" if doc_id is None else doc_id, one_in) if one_in else words.items():
                    if len(word) >= DIRECT:
                        total[word] += n
                if len(total) >= HELD:
                    yield sent()
                    total.clear()
        yield sent()

    return count


def word_counts(docs: DataFrame, damaged: bool = False) -> DataFrame:
    """Runs of letters (A-Z in lower case, and U+00C0 to U+00FF) of at least seven in all of ``docs``:
    ``word`` and ``n``.  Null texts have none.

    With ``damaged``, every document writes some of its words with one letter missing, chosen by a checksum
    of its ``doc_id`` and the word.  That gives known misspellings to find."""
    rows = docs.select("text", (F.col("doc_id") if damaged else F.lit(None)).cast("string").alias("doc_id"))
    counted = rows.mapInArrow(_counted(ONE_IN if damaged else None), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


class Trie:
    """Numbers the nodes of sorted words' prefixes."""

    def __init__(self, task: int) -> None:
        self.next = (1 << 62) | task * TASK
        self.word = b""
        self.nodes = [0]

    def add(self, word: bytes) -> list[int]:
        """Number of the node of every prefix of ``word``, from the empty one on."""
        if word[:DIRECT] != self.word[:DIRECT]:
            nodes = [0]
            for letter in word[:DIRECT]:
                nodes.append(nodes[-1] << 8 | letter)
        else:
            shared, least = DIRECT, min(len(word), len(self.word))
            while shared < least and word[shared] == self.word[shared]:
                shared += 1
            nodes = self.nodes[: shared + 1]
        new = len(word) + 1 - len(nodes)
        nodes += range(self.next, self.next + new)
        self.next += new
        self.word, self.nodes = word, nodes
        return nodes


def _with_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number sorted words and the nodes of their prefixes."""
    task = TaskContext.get().partitionId()
    trie, number = Trie(task), task * TASK
    for batch in batches:
        nodes = [trie.add(w.encode("latin-1")) for w in batch.column("word").to_pylist()]
        ids = pa.array(range(number, number := number + len(nodes)), pa.int64())
        columns = [batch.column("word"), batch.column("n"), ids, pa.array(nodes, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["word", "n", "id", "prefixes"])


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All pairs of a prefix and a suffix of each word with one letter or none between them."""
    trie = Trie(TaskContext.get().partitionId())
    for batch in batches:
        columns: tuple[list[int], ...] = ([], [], [], [], [])
        for word, n, number, prefixes in zip(*(c.to_pylist() for c in batch.columns[:4]), strict=True):
            letters, size = word.encode("latin-1"), len(word)
            suffixes = trie.add(letters[::-1])[::-1]
            columns[0].extend(prefixes[:-1] + prefixes)
            columns[1].extend(suffixes[1:] + suffixes)
            columns[2].extend([number] * (2 * size + 1))
            columns[3].extend([n] * (2 * size + 1))
            columns[4].extend([SKIP, *(SKIP_AGAIN if a == b else SKIP for a, b in zip(letters, letters[1:], strict=False))])
            columns[4].extend([WHOLE] * (size + 1))
            if len(columns[0]) > 200_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, PAIR.types, strict=True)], schema=PAIR)
                columns = ([], [], [], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, PAIR.types, strict=True)], schema=PAIR)


PAIR = pa.schema({"prefix": pa.int64(), "suffix": pa.int64(), "id": pa.int64(), "n": pa.int64(), "kind": pa.int8()})


def _neighbours(words: DataFrame) -> DataFrame:
    """For each word with neighbours its ``id``, their number ``n_near`` and the most frequent of them,
    ``best`` (``less``, its count below zero, and ``id``)."""
    backwards = F.reverse("word")
    pairs = (
        words.select("word", "n", "id", "prefixes", backwards.alias("back"))
        .repartition(F.substring("back", 1, DIRECT))
        .sortWithinPartitions("back")
        .mapInArrow(_pairs, "prefix long, suffix long, id long, n long, kind byte")
    )
    same = Window.partitionBy("prefix", "suffix")
    shared = pairs.withColumn("rows", F.count(F.lit(1)).over(same)).filter("rows > 1")
    this = F.struct((-F.col("n")).alias("less"), "id")
    whole, skipped, once = (F.when(c, this) for c in (F.col("kind") == WHOLE, F.col("kind") != WHOLE, F.col("kind") == SKIP))
    # Where letters repeat, leaving out either gives the same word, which counts once.
    every = same.orderBy(skipped.asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    met = shared.select(
        "id", "kind", this.alias("this"),
        F.count(skipped).over(every).alias("n_skipped"), F.count(once).over(every).alias("n_once"), F.count(whole).over(every).alias("n_whole"),
        F.first(skipped).over(every).alias("first"), F.nth_value(skipped, 2).over(every).alias("second"),
        F.min(once).over(every).alias("first_once"), F.min(whole).over(every).alias("whole"),
    )
    other = F.when(F.col("first") == F.col("this"), F.col("second")).otherwise(F.col("first"))
    near = met.select(
        "id",
        F.when(F.col("kind") == WHOLE, F.col("n_once"))
        .otherwise(F.col("n_skipped") - 1 + F.when(F.col("kind") == SKIP, F.col("n_whole")).otherwise(0))
        .alias("n_near"),
        F.when(F.col("kind") == WHOLE, F.col("first_once"))
        .when(F.col("kind") == SKIP, F.least(other, "whole"))
        .otherwise(other)
        .alias("best"),
    )
    return near.filter("n_near > 0").groupBy("id").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def spelling_variants(counts: DataFrame, least: int = 2, times: int = 10) -> DataFrame:
    """Group the words of ``counts`` (``word``, ``n``, as ``word_counts`` gives them) by spelling.

    Takes words of at least seven letters that occur ``least`` times.  Two are near if they differ by one
    letter inserted, deleted or replaced.  Returns for each word ``n``, ``n_near`` (number of near words),
    its ``form`` (the most frequent near word, the first in code-point order of several, if it is ``times``
    as frequent as the word) with ``form_n``, and its ``root``: where forms lead, the word itself if it has
    none."""
    known = counts.filter((F.col("n") >= least) & (F.char_length("word") >= DIRECT))
    # Ranges of first letters keep words in order over all tasks, so the smaller id is the earlier word.
    words = stored(
        known.withColumn("start", F.substring("word", 1, DIRECT))
        .repartitionByRange("start")
        .sortWithinPartitions("word")
        .select("word", "n")
        .mapInArrow(_with_prefixes, "word string, n long, id long, prefixes array<long>")
    )
    near = words.select("id", "word", "n").join(_neighbours(words), "id", "left")
    frequent = -F.col("best.less") >= times * F.col("n")
    found = stored(
        near.select(
            "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, F.col("best.id")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n"),
        )
    )
    # A form is ``times`` as frequent as its word, so the highest count bounds the way to the root.  Each
    # round doubles the steps taken.
    most = found.agg(F.max("form_n")).first()[0] or 0
    steps = max(1, math.floor(math.log(max(most, 1) / least, times) + 1e-9)) if most else 0
    leads = found.filter("form is not null").select("id", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        on = leads.select(F.col("id").alias("root"), F.col("root").alias("next"))
        leads = leads.join(on, "root", "left").select("id", F.coalesce("next", "root").alias("root"))
    names = found.select(F.col("id").alias("form"), F.col("word").alias("form_word"))
    roots = names.select(F.col("form").alias("root"), F.col("form_word").alias("root_word"))
    return (
        found.join(leads, "id", "left").join(names, "form", "left").join(roots, "root", "left")
        .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
    )


def variants_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all documents, each of which misspells some."""
    return spelling_variants(word_counts(load(spark, folder, "documents"), damaged=True))
