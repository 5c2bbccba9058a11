"""Secret scan that links the parts of a credential.

Strong findings stand alone: assigned secrets, access key ids and long hexadecimal runs.  Weak
candidates (an account name, an opaque string, an address) are common in harmless text, so each is
reported only when the parts that complete it stand within its scope: the record around it (lines
without an empty one between them) and the characters next to it.  The search for them is an interval
join: both sides are sorted and non-overlapping, so one binary search per candidate does it."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm.shared import load

#: Kinds in the order in which findings at one place are listed.
KINDS = ("assign", "access", "hex", "account", "opaque", "endpoint")
#: Characters on either side of a part that belong to its scope, whatever lines they are on.
REACH = 200
#: A record: lines that are neither empty nor as long as those of running text.
RECORD = re.compile(r"(?:^[^\n]{1,200}+(?:\n|\Z))++", re.M)

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
ACCOUNT = re.compile(r"""\b(?ai:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[\w.@+-]{3,}""")
ACCOUNT_WORDS = ("user", "login", "account", "client")
OPAQUE = re.compile(r"(?<![A-Za-z0-9/+=])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])")
ENDPOINT = re.compile(r"""[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]+""")

Spans = list[tuple[int, int]]


def _found(pattern: re.Pattern[str], text: str) -> Spans:
    return [m.span() for m in pattern.finditer(text)]


def _scopes(candidates: Spans, text: str, reach: int) -> Spans:
    """The scope of each candidate."""
    records = _found(RECORD, text) if candidates else []
    scopes = []
    for start, end in candidates:
        n = bisect_right(records, (start, len(text))) - 1
        first, last = records[n] if n >= 0 and start < records[n][1] else (start, end)
        scopes.append((min(first, start - reach), max(last, end + reach)))
    return scopes


def _meeting(candidates: Spans, scopes: Spans, parts: Spans) -> Spans:
    """Candidates with one of ``parts`` in their scope."""
    if not candidates or not parts:
        return []
    starts, ends = np.array(sorted(parts)).T
    begin, end = np.array(scopes).T
    first = np.searchsorted(np.maximum.accumulate(ends), begin, "right")
    near = (first < len(starts)) & (starts[np.minimum(first, len(starts) - 1)] < end)
    return [c for c, n in zip(candidates, near.tolist(), strict=True) if n]


def find_secrets(text: str, reach: int = REACH) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every finding, by start and then in the order of ``KINDS``."""
    lower = text.lower()
    found: dict[str, Spans] = {}
    if any(w in lower for w in ASSIGN_WORDS):
        found["assign"] = [m.span() for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found["access"] = _found(ACCESS, text)
    found["hex"] = _found(HEX, text)
    assigned, access = found.get("assign", []), found["access"]
    accounts = _found(ACCOUNT, text) if any(w in lower for w in ACCOUNT_WORDS) else []
    identifiers = [*access, *accounts]
    if identifiers:
        taken = [*assigned, *access, *found["hex"]]
        opaque = _found(OPAQUE, text)
        overlapping = set(_meeting(opaque, opaque, taken))
        opaque = [span for span in opaque if span not in overlapping]
        secrets = [*assigned, *found["hex"], *opaque]
        found["account"] = _meeting(accounts, _scopes(accounts, text, reach), secrets)
        found["opaque"] = _meeting(opaque, _scopes(opaque, text, reach), identifiers)
        if secrets:
            endpoints = _meeting(addresses := _found(ENDPOINT, text), _scopes(addresses, text, reach), identifiers)
            found["endpoint"] = _meeting(endpoints, _scopes(endpoints, text, reach), secrets)
    rows = [(start, KINDS.index(kind), end) for kind, spans in found.items() for start, end in spans]
    return [(start, end, KINDS[kind]) for start, kind, end in sorted(rows)]


def _scan(reach: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        for batch in batches:
            spans = [
                [{"start": s, "end": e, "kind": k} for s, e, k in find_secrets(text or "", reach)]
                for text in batch.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(spans, kind)], names=["doc", "secrets"])

    return scan


def scan_secrets(docs: DataFrame, carry: list[str], reach: int = REACH) -> DataFrame:
    """Find secrets in every ``text``.

    Returns a row for every row of ``docs``: ``doc`` (struct of the ``carry`` columns) and
    ``secrets``, an array of ``start``, ``end`` (code points, end exclusive) and ``kind``, empty where
    the text is null or clean."""
    rows = docs.select(F.struct(*[F.col(c) for c in carry]).alias("doc"), "text")
    span = T.StructType().add("start", "integer").add("end", "integer").add("kind", "string")
    schema = rows.select("doc").schema.add("secrets", T.ArrayType(span))
    return rows.mapInArrow(_scan(reach), schema)


def documents_with_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the number and the places of the secrets in them."""
    found = scan_secrets(load(spark, folder, "documents"), ["doc_id"])

    def listed(spans):
        places = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.array_join(places, ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc.doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
