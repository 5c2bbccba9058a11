"""Exact similarity join of documents on word shingles, by partition-and-enumerate signatures.

Two sets of shingles whose Jaccard similarity reaches the threshold differ in few elements, and how
few follows from their sizes.  So sets are sorted into bands of like size; in each band the space of
shingles is cut into groups of parts, more groups than the allowed differences can spoil.  In at
least one group, then, all parts but ``SPARE`` are equal, and one signature per subset of parts is
bound to be shared.  No linked pair is missed.

Documents that share a signature are gathered around the smallest of them (the hub).  First, each document is
compared with one hub alone, which connects most near copies in time that grows with their number.  What is
connected around a hub then needs no more comparing.  Elsewhere, short sketches rule out, without error,
documents that can link to nobody not yet connected with them, and the rest are compared exactly, on their
whole sets.  So a large group of near copies yields a spanning tree and not all of its pairs.  Exact copies
count as one set throughout."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.shared import load, new_path, remove, sent_if_few, stored
from touchline.llm.words import WordHashes, mixed, ngrams
from touchline.operators.graph import connected_components

#: Parts in each group of the shingle space, and how many of them may differ.
PARTS, SPARE = 3, 1
#: Upper size of a band over its lower size.
BAND = 1.6
#: Shingles of a hub's documents that are compared in one task; larger groups are compared by
#: pairs of blocks of that size.
BLOCK_SHINGLES = 1_000_000
#: The same for sketches, in documents.
BLOCK_SKETCHES = 10_000
#: Documents that are compared with one hub in one task.
WITH_HUB = 1_000
#: Least bits of the sketch that rules out most pairs before their sets are compared.  It has as many bits as
#: the set has elements, or up to twice as many, since a fuller sketch tells sets apart no more.
SKETCH_BITS = 1024
#: Sets whose signatures a task remembers having sent.
REMEMBERED = 200_000
#: Texts whose signatures are sent on together.
TOGETHER = 500


def shingles(text: str, words: int, hashes: WordHashes) -> np.ndarray:
    """The distinct runs of ``words`` words, hashed and sorted, with A-Z in lower case.  A shorter text
    is one run; a text without words has none."""
    known = hashes.of(text.encode().lower().split())
    return np.unique(ngrams(known, min(words, len(known)))) if len(known) else known


def set_id(elements: np.ndarray) -> int:
    """64-bit identity of a set."""
    return int(mixed(mixed(elements).sum(keepdims=True) + np.uint64(len(elements)))[0].astype(np.int64))


def most_apart(a: int, b: int, percent: int) -> int:
    """Most elements in which linked sets of sizes ``a`` and ``b`` can differ."""
    return (100 - percent) * (a + b) // (100 + percent)


def _band(size: int) -> int:
    """Number of the band of a set size."""
    return int(np.floor(np.log(size) / np.log(BAND) + 1e-9))


def _band_end(band: int) -> int:
    """Largest size in a band."""
    size = int(np.ceil(BAND ** (band + 1)))
    while _band(size) > band:
        size -= 1
    return size


def _needed(size: int, percent: int) -> int:
    """Groups of parts that a pair whose smaller set has ``size`` elements cannot spoil all."""
    return most_apart(size, 100 * size // percent, percent) // (SPARE + 1) + 1


def _spared(needed):
    """Groups to sign so that ``needed`` of them hold enough elements, as a rule."""
    return needed + needed // 8 + 1


def signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a set.  Any two different sets with a similarity of at least ``percent`` per cent
    share one."""
    size = len(elements)
    if most_apart(size, 100 * size // percent, percent) == 0:
        return np.empty(0, np.uint64)
    found = []
    # A pair is compared in the band of its smaller set, so a set also goes to the bands of the
    # smaller sets that it could link to.
    smallest = -(-percent * size // 100)
    for at in range(_band(smallest), _band(size) + 1):
        groups = _spared(_needed(_band_end(at), percent))
        values = mixed(elements + np.uint64(at))
        part = (values % np.uint64(groups * PARTS)).astype(np.int64)
        sums = np.zeros(groups * PARTS, np.uint64)
        np.add.at(sums, part, mixed(values))
        filled = np.bincount(part, minlength=groups * PARTS).reshape(groups, PARTS) > 0
        # The smaller set of a pair decides how many groups, from the first on, the pair has to share.
        needed = np.arange(_needed(smallest, percent), _needed(min(_band_end(at), size), percent) + 1)
        signed = _spared(needed[-1])
        sums, telling = sums.reshape(groups, PARTS)[:signed], np.cumsum(filled.sum(1) > SPARE)
        # A subset of empty parts says nothing, and is left out as long as enough other groups remain,
        # whatever the partner's size, for one of them to be equal.
        spread = (telling[_spared(needed) - 1] < needed).any()
        for n, subset in enumerate(combinations(range(PARTS), PARTS - SPARE)):
            place = np.uint64(at * 64 + n) + (np.arange(signed, dtype=np.uint64) << np.uint64(32))
            signature = mixed(sums[:, subset].sum(1) + mixed(place))
            found.append(signature if spread else signature[filled[:signed, subset].any(1)])
    return np.concatenate(found)


def sketch(elements: np.ndarray) -> np.ndarray:
    """Parity of the number of elements that fall on each of the sketch's bits.  Sketches of one width differ in
    at most as many bits as the sets differ in elements."""
    bits = SKETCH_BITS
    while bits < len(elements):
        bits *= 2
    counts = np.bincount((elements % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(bool))


class Sketches:
    """The sketches of several sets, with their ``sizes`` and ``roots``.  Sets with one root are connected already."""

    def __init__(self, sketches: list[np.ndarray], sizes: np.ndarray, roots: np.ndarray) -> None:
        self.sizes, self.roots = sizes, roots
        self.widths = np.array([len(s) for s in sketches])
        #: For each width, the sets whose sketches are at least as wide, and these folded to that width.
        self.folded: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for width in np.unique(self.widths).tolist():
            rows = np.flatnonzero(self.widths >= width)
            both = [np.bitwise_xor.reduce(sketches[i].reshape(-1, width), axis=0) for i in rows.tolist()]
            self.folded[width] = rows, np.stack(both).view(np.uint64)

    def close_to(self, i: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Sets of other roots that may link to the ``i``-th by their sketches, and how far apart those are."""
        found = []
        for width, (rows, sketches) in self.folded.items():
            if width > self.widths[i]:
                continue
            own = sketches[np.searchsorted(rows, i)]
            if width < self.widths[i]:  # wider ones are compared at a greater width
                narrow = self.widths[rows] == width
                rows, sketches = rows[narrow], sketches[narrow]
            # Sets differ in at least as many elements as their sizes do.
            apart = np.maximum(np.bitwise_count(sketches ^ own).sum(1, dtype=np.int64), abs(self.sizes[rows] - self.sizes[i]))
            most = (100 - percent) * (self.sizes[rows] + self.sizes[i]) // (100 + percent)
            close = (apart <= most) & (self.roots[rows] != self.roots[i])
            found.append((rows[close], apart[close]))
        rows, apart = (np.concatenate(x) for x in zip(*found, strict=True))
        return rows, apart


def strays(roots: np.ndarray) -> np.ndarray:
    """Places of all sets but those of the most frequent root.  Every pair with two roots has one of them."""
    values, place, times = np.unique(roots, return_inverse=True, return_counts=True)
    return np.flatnonzero(place != times.argmax()) if len(values) > 1 else np.empty(0, np.int64)


def _described(words: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingles(text or "", words, hashes) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_hash"),
                    pa.array(map(len, sets), pa.int64()),
                    pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([sketch(s).tobytes() for s in sets], pa.binary()),
                ],
                names=["doc_id", "text_hash", "n_shingles", "node", "sketch"],
            )

    return describe


def _signed(words: int, percent: int):
    """Send every signature of each text on its own, with the identity of the text's set."""

    def gathered(nodes: list[int], found: list[np.ndarray]) -> pa.RecordBatch:
        each = np.repeat(np.array(nodes, np.int64), [len(f) for f in found])
        both = [pa.array(each), pa.array(np.concatenate([np.empty(0, np.int64), *found]))]
        return pa.RecordBatch.from_arrays(both, names=["node", "signature"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        sent: set[int] = set()
        for batch in batches:
            nodes: list[int] = []
            found: list[np.ndarray] = []
            for text in batch.column("text").to_pylist():
                elements = shingles(text or "", words, hashes)
                # Copies met again in this task need no second set of signatures.
                if not len(elements) or (node := set_id(elements)) in sent:
                    continue
                if len(sent) >= REMEMBERED:
                    sent.clear()
                sent.add(node)
                nodes.append(node)
                found.append(signatures(elements, percent).view(np.int64))
                if len(nodes) == TOGETHER:
                    yield gathered(nodes, found)
                    nodes, found = [], []
            yield gathered(nodes, found)

    return sign


def _sets_by_hub(words: int):
    """Send a document's set to each of its hubs; where a hub has several blocks, to every pair of
    blocks that holds the document's."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for text, node, root, hubs in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                elements = shingles(text or "", words, hashes)
                if not len(elements) or set_id(elements) != node:
                    continue  # another text under a repeated id
                elements, rows = elements.view(np.int64), []
                for hub in hubs:
                    blocks, own = hub["blocks"], node % hub["blocks"]
                    pairs = [(min(own, b), max(own, b)) for b in range(blocks) if b != own] or [(0, 0)]
                    rows += [(hub["hub"], low, high) for low, high in pairs]
                hub_column, low, high = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hub_column, pa.int64()),
                        pa.array(low, pa.int32()),
                        pa.array(high, pa.int32()),
                        pa.array([node] * len(rows), pa.int64()),
                        pa.array([root] * len(rows), pa.int64()),
                        pa.ListArray.from_arrays(
                            np.arange(len(rows) + 1, dtype=np.int32) * len(elements), np.tile(elements, len(rows))
                        ),
                    ],
                    names=["hub", "low", "high", "node", "root", "elements"],
                )

    return send


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the Jaccard similarity of two sorted sets is at least ``percent`` per cent."""
    both = np.sort(np.concatenate([a, b]), kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def spanning_links(sets: list[np.ndarray], percent: int, roots: list[int] | None = None) -> list[tuple[int, int]]:
    """Links that connect exactly those of ``sets`` that all links together would connect, where sets with one
    root are connected already."""
    known = np.arange(len(sets)) if roots is None else np.array(roots)
    _, first, place = np.unique(known, return_index=True, return_inverse=True)
    root = first[place].tolist()

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    links = []
    apart_from = strays(known).tolist()
    if not apart_from:
        return links
    sketches = Sketches([sketch(s.view(np.uint64)) for s in sets], np.array([len(s) for s in sets]), known)
    for i in apart_from:
        close, apart = sketches.close_to(i, percent)
        for j in close[np.argsort(apart, kind="stable")].tolist():
            if top(i) != top(j) and similar(sets[i], sets[j], percent):
                root[top(i)] = top(j)
                links.append((i, j))
    return links


def _with_hub(words: int, percent: int):
    """Compare each text with its hub's; rows with one hub mostly stand together."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        at, center = None, np.empty(0, np.uint64)
        for batch in batches:
            links = []
            for node, text, hub, hub_text in zip(*(batch.column(n).to_pylist() for n in ("node", "text", "hub", "hub_text")), strict=True):
                if (hub, hub_text) != at:
                    at, center = (hub, hub_text), shingles(hub_text or "", words, hashes)
                elements = shingles(text or "", words, hashes)
                # Another text under a repeated id is no set of this pair.
                if len(elements) and len(center) and set_id(elements) == node and set_id(center) == hub:
                    if similar(elements, center, percent):
                        links.append((node, hub))
            ends = list(zip(*links, strict=True)) or [(), ()]
            yield pa.RecordBatch.from_arrays([pa.array(e, pa.int64()) for e in ends], names=["src", "dst"])

    return compare


def links_with_hubs(texts: DataFrame, sets: DataFrame, around: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between each document and the smallest of its hubs, if they are similar: ``src``, ``dst``."""
    first = around.groupBy("node").agg(F.min("hub").alias("hub"))
    # A hub's text goes to as many tasks as its documents need.
    hubs = first.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / WITH_HUB).alias("parts"))
    ids = sets.select("node", F.col("doc_id").alias("id"))
    own = first.join(hubs, "hub").join(ids, "node").select("id", "node", "hub", F.pmod("node", "parts").alias("part"))
    centers = hubs.join(ids.withColumnRenamed("node", "hub"), "hub").select(
        "id", "hub", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    )
    named = F.col("doc_id") == F.col("id")
    rows = texts.join(sent_if_few(own), named).select("node", "hub", "part", "text")
    centers = texts.join(sent_if_few(centers), named).select("hub", "part", F.col("text").alias("hub_text"))
    return rows.join(centers, ["hub", "part"]).mapInArrow(_with_hub(words, percent), "src long, dst long").distinct()


def _open_groups(around: DataFrame, links: DataFrame) -> DataFrame:
    """Documents (``hub``, ``node``) of the hubs around which not all are connected by ``links`` yet, with a ``root``
    that only connected ones share."""
    up = links.select(F.col("src").alias("node"), F.col("dst").alias("root"))
    above = up.select(F.col("node").alias("root"), F.col("root").alias("above"))
    roots = up.join(above, "root", "left").select("node", F.coalesce("above", "root").alias("root"))
    members = around.unionByName(around.select("hub", F.col("hub").alias("node")).distinct())
    rooted = members.join(roots, "node", "left").select("hub", "node", F.coalesce("root", "node").alias("root"))
    still = rooted.groupBy("hub").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high")
    return rooted.join(still.select("hub"), "hub", "left_semi")


def _partnered(percent: int):
    """Pass on the documents of each hub that may link to another there; rows arrive sorted by hub and
    block pair."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def passed(group: pa.RecordBatch) -> pa.RecordBatch:
            roots = group.column("root").to_numpy()
            found = [np.frombuffer(s, np.uint8) for s in group.column("sketch").to_pylist()]
            sketches = Sketches(found, group.column("n_shingles").to_numpy(), roots)
            partnered = np.zeros(len(roots), bool)
            for i in strays(roots).tolist():
                close, _ = sketches.close_to(i, percent)
                partnered[close] = True
                partnered[i] |= len(close) > 0
            return group.select(["hub", "node", "root"]).filter(pa.array(partnered))

        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([*waiting, batch]).combine_chunks().to_batches()[0]
            keys = np.stack([table.column(n).to_numpy().astype(np.int64) for n in ("hub", "low", "high")])
            starts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist()]
            for start, end in zip(starts, starts[1:], strict=False):
                if end - start > 1:
                    yield passed(table.slice(start, end - start))
            waiting = [table.slice(starts[-1])]
        if waiting:
            yield passed(waiting[0])

    return compare


def _compared(percent: int):
    """Compare the sets of each hub; rows arrive sorted by hub and block pair."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, nodes, roots, sets = None, [], [], []

        def linked() -> pa.RecordBatch:
            links = spanning_links(sets, percent, roots) if len(sets) > 1 else []
            ends = [[nodes[pair[side]] for pair in links] for side in (0, 1)]
            return pa.RecordBatch.from_arrays([pa.array(e, pa.int64()) for e in ends], names=["src", "dst"])

        for batch in batches:
            keys = zip(*[batch.column(n).to_pylist() for n in ("hub", "low", "high")], strict=True)
            values, offsets = batch.column("elements").values.to_numpy(), batch.column("elements").offsets.to_numpy()
            both = (batch.column(n).to_pylist() for n in ("node", "root"))
            for n, (at, node, root) in enumerate(zip(keys, *both, strict=True)):
                if at != key:
                    yield linked()
                    key, nodes, roots, sets = at, [], [], []
                nodes.append(node)
                roots.append(root)
                sets.append(values[offsets[n] : offsets[n + 1]].copy())
        yield linked()

    return compare


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (``doc_id``, ``text``) linked by near-equal texts.

    Two documents link when their sets of ``words``-word shingles have a Jaccard similarity of at
    least ``percent`` per cent.  Returns a row for every row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id``, the smallest ``doc_id`` that links lead to, and ``text_hash`` (``xxhash64``), which tells
    rows of one id apart.  A document without words is
    linked with nothing, and neither is one without an id.  Repeated rows are returned as often as they
    occur."""
    texts = docs.select("doc_id", "text")
    described = stored(
        texts.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
            _described(words),
            docs.select("doc_id").schema.add("text_hash", "long").add("n_shingles", "long").add("node", "long").add("sketch", "binary"),
        )
    ).withColumn("node", F.when(F.col("doc_id").isNotNull(), F.col("node")))
    prints = described.select("doc_id", "text_hash", "n_shingles", "node")
    # Signatures take more room than texts, so they go straight to where they meet and are not stored.
    sharing = Window.partitionBy("signature")
    around = (
        texts.filter("doc_id is not null")
        .mapInArrow(_signed(words, percent), "node long, signature long")
        .select("node", F.min("node").over(sharing).alias("hub"))
        .filter("node != hub")
        .distinct()
    )
    spark, paths = docs.sparkSession, [new_path(docs.sparkSession) for _ in range(4)]
    around = stored(around, paths[0])
    sets = described.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")
    )
    near = stored(links_with_hubs(texts, sets, around, words, percent), paths[1])
    members = stored(_open_groups(around, near), paths[2])
    sketched = members.join(sets, "node").join(
        members.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SKETCHES).cast("int").alias("blocks")), "hub"
    )
    own = F.pmod("node", "blocks").cast("int")
    partnered = (
        sketched.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .filter((F.col("other") != own) | (F.col("blocks") == 1))
        .select("hub", F.least("other", own).alias("low"), F.greatest("other", own).alias("high"), "node", "root", "n_shingles", "sketch")
        .repartition("hub", "low", "high")
        .sortWithinPartitions("hub", "low", "high", "node")
        .mapInArrow(_partnered(percent), "hub long, node long, root long")
        .distinct()
    )
    left = stored(partnered.join(sets.drop("sketch"), "node"), paths[3])
    blocks = left.groupBy("hub").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    wanted = (
        left.join(blocks, "hub")
        .groupBy("node", "root", F.col("doc_id").alias("id"))
        .agg(F.collect_list(F.struct("hub", "blocks")).alias("hubs"))
    )
    links = (
        texts.join(sent_if_few(wanted), F.col("doc_id") == F.col("id"))
        .select("text", "node", "root", "hubs")
        .mapInArrow(_sets_by_hub(words), "hub long, low int, high int, node long, root long, elements array<long>")
        .repartition("hub", "low", "high")
        .sortWithinPartitions("hub", "low", "high", "node")
        .mapInArrow(_compared(percent), "src long, dst long")
    )
    links = stored(links.union(near).distinct())
    for path in paths:
        remove(spark, path)
    components = sets.join(connected_components(links), "node", "left").select(
        "node", "doc_id", F.coalesce("component", "node").alias("component")
    )
    smallest = components.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = components.join(smallest, "component").select("node", "component_id")
    return prints.join(found, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_hash"
    )


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the group that a similarity of 85 per cent on four-word shingles puts
    them in."""
    return similar_documents(load(spark, folder, "documents"), words=4, percent=85).drop("text_hash")
