"""Spelling variants against plain Python."""

import re
import zlib
from collections import Counter

import pytest

from touchline.llm.spelling import spelling_variants, word_counts

RUN = re.compile("[A-Za-zÀ-ÿ]+")


def brute_counts(rows, damaged):
    counts = Counter()
    for doc_id, text in rows:
        for run in RUN.findall(text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            if damaged:
                h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
                if h % 31 == 0:
                    word = word[: h % len(word)] + word[h % len(word) + 1 :]
            if len(word) >= 7:
                counts[word] += 1
    return counts


def brute_variants(counts, least=2):
    counts = {w: n for w, n in counts.items() if n >= least}
    letters = sorted({c for w in counts for c in w})
    forms, out = {}, []
    for word in counts:
        cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        near = {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters}
        near = (near | {a + c + b for a, b in cuts for c in letters}) & counts.keys() - {word}
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= 10 * counts[word]:
            forms[word] = best
        out.append((word, len(near)))
    for word, n_near in out:
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        yield word, form, root, counts[word], n_near, counts.get(form)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("damaged", [False, True])
def test_variants_in_documents(documents, odd, none, damaged):
    for df in (documents[0].repartition(5), odd):
        counts = word_counts(df, damaged)
        expected = brute_counts([(r.doc_id, r.text) for r in df.collect()], damaged)
        assert dict(counts.collect()) == expected
        assert rows(spelling_variants(counts)) == sorted(brute_variants(expected), key=str)
    assert spelling_variants(word_counts(none, damaged)).count() == 0


def test_repeated_letters_chains_and_ties(spark):
    """Made-up words in which a letter can be left out in several places, or that lead on to others."""
    long = "ab" * 2000
    counts = {
        "aaaaaaa": 5, "aaaaaaaa": 700, "aaaaaaaaa": 70, "baaaaaaa": 700, "committee": 90_000, "comittee": 9_000, "comitee": 900,
        "comitte": 90, "comiteée": 9, "zzzzzzzz": 2, "zzzzzzzy": 20, "zzzzzzzx": 20, "onceÿonce": 1, long: 3, long + "a": 30,
    }
    df = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(4)
    assert rows(spelling_variants(df)) == sorted(brute_variants(counts), key=str)
