"""Sharding and mixing."""

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from touchline.llm.mixing import SplittingTree, capped_targets, mix, mixed_texts
from touchline.llm.sharding import Node, assign_shards, cluster, group, place, with_new_shard


def test_every_document_gets_one_slot(documents, odd, none):
    tree = cluster(2, 2, 4)
    for df in (documents[0], odd):
        found = assign_shards(df, tree, with_new_shard(tree, 16)).collect()
        texts = Counter((r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in df.collect())
        assert Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == texts
        slots = defaultdict(list)
        for r in found:
            slots[r.shard].append(r.slot)
            assert r.grown_shard in (r.shard, 16)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(none, tree).count() == 0


def test_shares_follow_weights_and_moves_stay_in_the_changed_subtree(spark):
    def tree(weight):
        racks = [
            group("a", [Node("a0", 1.0, shard=0), Node("a1", 3.0, shard=1)]),
            group("b", [Node("b0", weight, shard=2), Node("b1", 4.0, shard=3)]),
        ]
        return group("all", racks)

    ids = spark.range(40_000)
    rows = ids.select(place(ids.id, tree(4.0)).alias("old"), place(ids.id, tree(2.0)).alias("new")).collect()
    share = Counter(r.old for r in rows)
    assert [share[i] / 40_000 for i in range(4)] == pytest.approx([1 / 12, 3 / 12, 4 / 12, 4 / 12], abs=0.01)
    # Only documents of the rack whose weight fell move; between the shards of the other none do.
    assert not any(r.old in (0, 1) and r.new != r.old for r in rows)
    assert any(r.old == 2 and r.new != 2 for r in rows)


def test_capped_targets():
    assert capped_targets([100, 100, 100], [5, 2, 1], 450, 2) == [200, 500 / 3, 250 / 3]
    assert capped_targets([0, 10], [5, 2], 15, 2) == [0, 15]
    assert capped_targets([], [], 0, 2) == []


def test_splitting_tree_deals_each_block_once():
    blocks = [1000, 37, 0, 300]
    tree = SplittingTree(blocks, 13, seed=3)
    source = np.repeat(np.arange(4), blocks)
    rank = np.concatenate([np.arange(n) for n in blocks])
    shard = tree.shard_of(source, rank)
    sizes = np.bincount(shard, minlength=13)
    assert sizes.max() - sizes.min() <= 3
    # Any part of the rows gives the same answer.
    assert np.array_equal(SplittingTree(blocks, 13, seed=3).shard_of(source[::7], rank[::7]), shard[::7])
    assert np.bincount(shard[source == 0], minlength=13).min() > 40


def test_mix_meets_targets(documents, odd, none):
    for df in (documents[0], odd):
        rows = mix(df, ["doc_id"], block_words=500, shard_words=20_000).collect()
        assert sorted(map(str, rows)) == sorted(map(str, mix(df.repartition(3), ["doc_id"], block_words=500, shard_words=20_000).collect()))
        taken, target, documents_ = Counter(), {}, defaultdict(int)
        for r in rows:
            taken[r.number] += r.words
            target[r.number] = r.target
            documents_[r.number, r.part, r.row] += r.words
            assert documents_[r.number, r.part, r.row] <= 2 * r["size"]
        assert len(documents_) == df.count()
        assert all(abs(taken[n] - t) <= 1 for n, t in target.items())
        total = sum(len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in df.collect())
        assert sum(target.values()) == pytest.approx(1.5 * total)
    assert mix(none, ["doc_id"]).count() == 0


def test_mixed_texts_are_whole_and_meet_targets(documents):
    df, rows = documents
    texts, words = {r.doc_id: r.text for r in rows}, defaultdict(int)
    found = mixed_texts(df).collect()
    assert all(r.text == texts[r.doc_id] for r in found)
    assert max(Counter(r.doc_id for r in found).values()) == 2
    for r in found:
        words[r.source] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text))
    targets = {r.doc.source: r.target for r in mix(df, ["source"]).collect()}
    largest = max(len((t or "").split()) for t in texts.values())
    assert all(abs(words[s] - t) <= largest / 2 + 1 for s, t in targets.items())
