"""Token counts and the alignment of tokenizers against the libraries' own encodings."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers
from sentencepiece import sentencepiece_model_pb2 as model_format

from touchline.llm.alignment import align_tokens, aligned_documents, linked_ids, merge_runs, token_groups
from touchline.llm.pieces import Vocabulary
from touchline.llm.token_counts import count_in_chunks, count_tokens, token_counts_of_documents
from touchline.llm.vocabularies import encoder, read_file, tokenizer_path

BYTES, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def libraries():
    first = tokenizers.Tokenizer.from_file(tokenizer_path(BYTES))
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(PIECES))


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_token_counts(spark, data_root, documents, odd, none, libraries):
    pieces = libraries[1]
    found = token_counts_of_documents(spark, os.path.join(data_root, "sf0.01"))
    texts = [(r.doc_id, r.text or "") for r in documents[1]]
    sizes = [len(pieces.encode(t)) for _, t in texts]
    assert rows(found) == sorted(((i, len(t.encode()), n, n > 4096) for (i, t), n in zip(texts, sizes, strict=True)), key=str)
    expected = [(r.doc_id, r.size, len((r.text or "").encode()), len(pieces.encode(r.text or ""))) for r in odd.collect()]
    cut = count_tokens(odd, read_file(tokenizer_path(PIECES)), ["doc_id", "size"], chunk=900, overlap=20)
    assert rows(cut.select("doc.*", "n_bytes", "n_tokens")) == sorted(expected, key=str)
    by_bytes = count_tokens(odd, read_file(tokenizer_path(BYTES)), ["doc_id", "size"])
    expected = [(*e[:3], len(libraries[0].encode(r.text or "").ids)) for e, r in zip(expected, odd.collect(), strict=True)]
    assert rows(by_bytes.select("doc.*", "n_bytes", "n_tokens")) == sorted(expected, key=str)
    assert count_tokens(none, read_file(tokenizer_path(PIECES)), ["doc_id"]).count() == 0


def test_spliced_chunks_have_the_tokens_of_the_whole_text(documents, libraries):
    """Made-up texts include some in which chunks can hardly be aligned."""
    pieces = encoder(read_file(tokenizer_path(PIECES)))
    lengths = np.array([len(b) for b in pieces.bytes])
    draw = np.random.default_rng(1)
    texts = [r.text or "" for r in documents[1][:80]]
    texts += ["a" * 3000, " " * 3000, "\n" * 900, "日本語のテキスト" * 200, "▁ ▁▁a" * 300, "é" * 900, "\U0001f600a" * 500]
    texts += ["".join(draw.choice(list(letters), 3000)) for letters in ("ab ", "the in", "a \n")]
    for text in texts:
        whole = len(libraries[1].encode(text))
        assert [count_in_chunks(text, pieces, lengths, *sizes) for sizes in ((40, 5), (700, 20))] == [whole] * 2


def brute_alignment(texts, libraries):
    """Groups and links of each text, by walking along both encodings."""
    first, second = libraries
    space, letters = tokenizers.decoders.ByteLevel(), {i: t for t, i in first.get_vocab().items()}
    out = []
    for text in texts:
        a = first.encode(" " + text).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [len(letters[i]) for i in a]
        b_bytes = [1 if second.is_byte(i) else len(second.id_to_piece(i).replace("▁", " ").encode()) for i in b]
        if "▁" in text or not text:
            out.append(([], [], [], []))
            continue
        assert space.decode([letters[i] for i in a]) == " " + text
        groups, links, i, at_a, at_b, low, start = [], [], 0, 0, 0, 0, 0
        for j, size in enumerate(b_bytes):
            at_b += size
            while at_a < at_b:
                at_a += a_bytes[i]
                i += 1
            if at_a == at_b:
                groups.append((a[low:i], b[start : j + 1]))
                links.append((a[i - 1], b[j]))
                low, start = i, j + 1
        out.append((a, b, groups, links))
    return out


def check_alignment(df, libraries):
    contents = [read_file(tokenizer_path(n)) for n in (BYTES, PIECES)]
    given = df.collect()
    found = brute_alignment([r.text or "" for r in given], libraries)
    count = Counter(x for *_, links in found for x in links)
    best = defaultdict(int)
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    expected = []
    for row, (a, b, groups, links) in zip(given, found, strict=True):
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        top = sum(count[x] == best[x[1]] for x in links)
        expected.append((row.doc_id, len(a), len(b), len(groups), top, sum(count[x] for x in links), digest, text))
    columns = ["doc.doc_id", "n_a", "n_b", "n_groups", "n_best", "count_sum", "groups_sha256"]
    assert rows(align_tokens(df, *contents, ["doc_id"]).select(columns)) == sorted((e[:-1] for e in expected), key=str)
    texts = token_groups(df, *contents, ["doc_id"]).select("doc.doc_id", "groups")
    assert rows(texts) == sorted(((e[0], e[-1]) for e in expected), key=str)
    pairs = [(a, b, n, n == best[b]) for (a, b), n in count.items()]
    assert rows(linked_ids(df, *contents)) == sorted(pairs, key=str)


def test_alignment(spark, data_root, documents, odd, none, libraries):
    check_alignment(documents[0].repartition(5), libraries)
    check_alignment(odd, libraries)
    contents = [read_file(tokenizer_path(n)) for n in (BYTES, PIECES)]
    assert align_tokens(none, *contents, ["doc_id"]).count() == 0
    assert aligned_documents(spark, os.path.join(data_root, "sf0.001")).columns[4:6] == ["n_links", "n_best"]


def test_runs_merge_by_id():
    runs = [(np.array([1 << 20 | 5, 1 << 20 | 7, 3 << 20 | 5]), np.array([2, 1, 4])), (np.array([1 << 20 | 7]), np.array([9]))]
    merged = [(code, ids.tolist(), links.tolist()) for code, ids, links, _ in merge_runs(runs)]
    assert merged == [(1, [5, 7], [2, 10]), (3, [5], [4])]


def test_models_that_do_not_merge_are_refused():
    """The given model, declared to be of another kind for the test."""
    form = model_format.ModelProto()
    form.ParseFromString(read_file(tokenizer_path(PIECES)))
    form.trainer_spec.model_type = 1
    with pytest.raises(ValueError, match="byte-pair"):
        Vocabulary(form.SerializeToString())
