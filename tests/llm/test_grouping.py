"""Exact dedup, line dedup and the similarity join against plain Python."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from touchline.llm.exact_dedup import exact_duplicates, frequent_values
from touchline.llm.line_dedup import without_shared_lines
from touchline.llm.similarity_join import Sketches, shingles, signatures, similar_documents, sketch, spanning_links
from touchline.llm.words import WordHashes

WS = re.compile(r"[\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def check_exact(df):
    rows = [(r.doc_id, WS.sub(" ", r.text or "")) for r in df.select("doc_id", "text").collect()]
    groups = defaultdict(list)
    for i, text in rows:
        groups[text].append(i)
    expected = []
    for i, text in rows:
        ids = [x for x in groups[text] if x is not None]
        keep = min(ids, default=None)
        expected.append((i, keep, len(groups[text]), i == keep, hashlib.sha256(text.encode()).hexdigest()))
    for counters in (3, 1000):
        found = exact_duplicates(df, counters).collect()
        assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_exact_duplicates(documents, odd, none):
    check_exact(documents[0])
    check_exact(odd)
    assert exact_duplicates(none).count() == 0


def test_frequent_values_are_never_missed(spark):
    values = spark.range(3000).selectExpr("cast(if(id % 3 = 0, 'hot', cast(id as string)) as binary) as v")
    found = [bytes(r.value) for r in frequent_values(values, "v", 10).collect()]
    assert b"hot" in found and len(found) <= 10


def brute_lines(rows, least_chars=40, least_docs=5):
    holders = defaultdict(set)
    split = []
    for i, text in rows:
        lines = (text or "").split("\n")
        keys = [lower(x.strip(" \t\n\v\f\r")) for x in lines]
        split.append((i, text, lines, keys))
        if i is not None and text is not None:
            for key in keys:
                if len(key) >= least_chars:
                    holders[key].add(i)
    for i, text, lines, keys in split:
        stays = [
            line for line, key in zip(lines, keys, strict=True) if i is None or len(holders[key]) < least_docs or max(holders[key]) == i
        ]
        yield i, len(lines), len(lines) - len(stays), None if text is None else "\n".join(stays)


@pytest.mark.parametrize("partitions", ["2", "40"])
def test_shared_lines(spark, documents, odd, none, partitions):
    """Many partitions make lines cross their borders."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        for df in (documents[0].repartition(5), odd):
            found = without_shared_lines(df, ["doc_id"]).select("doc.doc_id", "n_lines", "n_dropped", "text").collect()
            expected = brute_lines([(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()])
            assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
        assert without_shared_lines(none, ["doc_id"]).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_a_line_spread_over_partitions_and_batches(spark):
    """Made-up text: one line in every document, repeated within each."""
    line = "the same long line stands in each and every one of these documents"
    df = spark.range(3000).selectExpr("id as doc_id", f"concat('{line}\\n', id, '\\n{line}') as text")
    names = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7", "spark.sql.shuffle.partitions": "9"}
    before = {n: spark.conf.get(n) for n in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    try:
        found = without_shared_lines(df, ["doc_id"])
        assert {r.doc.doc_id for r in found.filter("n_dropped = 0").collect()} == {2999}
        assert found.filter("n_dropped = 2").count() == 2999
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def brute_groups(rows, words, percent):
    sets = []
    for i, text in rows:
        w = [x for x in WS.split(lower(text or "")) if x]
        sets.append({tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set())
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = defaultdict(list)
    for n, s in enumerate(sets):
        for x in s:
            holders[x].append(n)
    for n, s in enumerate(sets):
        shared = defaultdict(int)
        for x in s:
            for m in holders[x]:
                if m < n:
                    shared[m] += 1
        for m, both in shared.items():
            if 100 * both >= percent * (len(s) + len(sets[m]) - both) and None not in (rows[m][0], rows[n][0]):
                root[top(n)] = top(m)
    smallest = {}
    for n, (i, _) in enumerate(rows):
        if i is not None:
            smallest[top(n)] = min(i, smallest.get(top(n), i))
    return [(i, len(sets[n]), smallest.get(top(n)) if sets[n] else i) for n, (i, _) in enumerate(rows)]


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_similar_documents(documents, odd, none, words, percent):
    for df in (documents[0], odd):
        rows = [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]
        found = similar_documents(df, words, percent).drop("text_hash").collect()
        assert sorted(map(tuple, found), key=str) == sorted(brute_groups(rows, words, percent), key=str)
    assert similar_documents(none).count() == 0


@pytest.mark.parametrize("percent", [80, 85, 95])
def test_linked_sets_share_a_signature(percent):
    draw = np.random.default_rng(7)
    for _ in range(1500):
        size = int(draw.choice([6, 7, 8, 10, 13, 20, 40, 100, 400, 1500]))
        a = draw.integers(0, 2**63, size, dtype=np.uint64)
        kept = a[draw.random(size) < draw.uniform(percent / 100, 1)]
        b = np.append(kept, draw.integers(0, 2**63, int(draw.integers(0, 2 + size // 12)), dtype=np.uint64))
        a, b = np.unique(a), np.unique(b)
        shared = len(np.intersect1d(a, b))
        if 100 * shared >= percent * (len(a) + len(b) - shared) and not np.array_equal(a, b):
            assert np.intersect1d(signatures(a, percent), signatures(b, percent)).size


def test_spanning_links_of_a_chain():
    hashes = WordHashes()
    words = [f"w{i}" for i in range(130)]
    sets = [shingles(" ".join(words[i : i + 100]), 4, hashes).view(np.int64) for i in range(0, 30, 5)]
    assert len(spanning_links(sets, 85)) == 5
    assert spanning_links(sets, 99) == []


def test_many_near_copies_are_compared_with_few(spark):
    """Made-up texts: near copies of one text, each with a word of its own, and some that only their neighbours link."""
    words = [f"w{i}" for i in range(120)]
    texts = [" ".join([*words[:60], f"x{i}", *words[61:]]) for i in range(3000)]
    texts += [" ".join([f"y{k}" for k in range(n)] + words[n:]) for n in range(2, 60, 4)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = similar_documents(df, 4, 85).collect()
    assert {r.component_id for r in found} == {0}


def test_only_strays_are_compared():
    draw = np.random.default_rng(2)
    base = np.unique(draw.integers(0, 2**62, 300))
    sets = [np.unique(np.append(base[draw.random(300) < 0.97], draw.integers(0, 2**62, 3))) for _ in range(40)]
    assert spanning_links(sets, 80, [5] * 40) == []
    assert len(spanning_links(sets, 80, [5] * 30 + list(range(10, 20)))) == 10


def test_sketches_tell_large_sets_apart_and_lose_no_link():
    draw = np.random.default_rng(3)
    sets = []
    for size in (300, 1000, 3000, 20_000):
        base = draw.integers(0, 2**62, size, dtype=np.uint64)
        sets += [base, np.append(base, draw.integers(0, 2**62, size // 10, dtype=np.uint64))]
    sketches = Sketches([sketch(s) for s in sets], np.array([len(s) for s in sets]), np.arange(len(sets)))
    for i in range(len(sets)):
        close, apart = sketches.close_to(i, 80)
        assert close.tolist() == [i ^ 1]
        assert apart[0] <= abs(len(sets[i]) - len(sets[i ^ 1]))
