"""Secrets in texts, with the parts of multipart credentials linked to each other.

Strong spans stand alone: an assignment to a secret's name, an AWS-style access key, a long run of
hexadecimal digits. Weaker candidates are common in ordinary text: account identifiers, random
looking strings, service addresses. They are reported only as parts of one credential: an
identifier and a secret within REACH characters of each other, and a service address near both.
Strong spans count as parts as well, but are reported either way.

Spans are character positions with an exclusive end. Missing and empty texts have no spans.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.text import read_table

# Kind, pattern, the group whose length counts, and the least length. Kinds sort in this order.
STRONG = (
    ("assign", re.compile(
        r"((?ai:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
)
# Runs of at least the least length: the same spans as above, found without visiting short runs.
LONG_HEX = re.compile(r"[0-9a-f]{24,}")

IDENTIFIER = re.compile(
    r"(?:(?ai:(?<![a-z0-9])(?:access[_ -]?key|access|client|account|user|key)[_ -]?(?:id|name)\b)"
    r"|(?<=[a-z0-9])(?:AccessKey|Access|Client|Account|User|Key)(?:Id|ID|Name)\b)[\"']?\x20{0,4}[:=]\x20{0,4}[\"']?[A-Za-z0-9._@-]{4,}")
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}(?![A-Za-z0-9+/_-])")
ENDPOINT = re.compile(r"(?<![A-Za-z0-9])https?://[^\s\"'<>]+")
KINDS = ("assign", "access", "hex", "identifier", "credential", "endpoint")
REACH = 300

Span = tuple[int, int, str]


def strong_spans(text: str) -> list[Span]:
    spans = []
    for kind, pattern, group, least in STRONG:
        for m in (LONG_HEX if kind == "hex" else pattern).finditer(text):
            if len(m[group]) >= least:
                spans.append((m.start(), m.end(), kind))
    return spans


def _looks_random(text: str) -> bool:
    """Digits, capitals and small letters together, and no character very frequent."""
    kinds = any(map(str.isdigit, text)) + any(map(str.isupper, text)) + any(map(str.islower, text))
    return kinds == 3 and max(Counter(text).values()) <= len(text) / 4


def _within_reach(spans: list[Span], others: list[Span]) -> list[bool]:
    """For each span, whether one of the others begins within REACH of its beginning."""
    starts = np.sort(np.array([s[0] for s in others], np.int64))
    at = np.array([s[0] for s in spans], np.int64)
    return list(np.searchsorted(starts, at + REACH, "right") > np.searchsorted(starts, at - REACH, "left"))


def _free(spans: list[Span], strong: list[Span]) -> list[Span]:
    """The spans that overlap no strong one. Time grows with the number of spans, not of pairs."""
    strong = sorted(strong)
    starts = np.array([s[0] for s in strong], np.int64)
    # The furthest end of the strong spans up to each one.
    ends = np.maximum.accumulate(np.array([0, *(s[1] for s in strong)], np.int64))
    before = np.searchsorted(starts, np.array([s[1] for s in spans], np.int64), "left")
    return [s for s, end in zip(spans, ends[before], strict=True) if end <= s[0]]


def linked_spans(text: str, strong: list[Span]) -> list[Span]:
    """Weak candidates that complete a credential, without those that overlap a strong span."""
    identifiers = [(m.start(), m.end(), "identifier") for m in IDENTIFIER.finditer(text)]
    known_ids = [s for s in strong if s[2] == "access"]
    if not identifiers and not known_ids:
        return []
    secrets = _free([(m.start(), m.end(), "credential") for m in RANDOM.finditer(text) if _looks_random(m[0])], strong)
    identifiers = _free(identifiers, strong)
    every_id = identifiers + known_ids
    every_secret = secrets + [s for s in strong if s[2] != "access"]
    found = [s for s, near in zip(identifiers, _within_reach(identifiers, every_secret), strict=True) if near]
    found += [s for s, near in zip(secrets, _within_reach(secrets, every_id), strict=True) if near]
    ends = [(m.start(), m.end(), "endpoint") for m in ENDPOINT.finditer(text)]
    near_both = zip(ends, _within_reach(ends, every_id), _within_reach(ends, every_secret), strict=True)
    return found + _free([s for s, near_id, near_secret in near_both if near_id and near_secret], strong)


def scan(text: str | None) -> tuple[list[Span], list[Span]]:
    """The strong spans, and all spans, by start and then kind."""
    order = lambda s: (s[0], KINDS.index(s[2]))
    strong = strong_spans(text or "")
    return sorted(strong, key=order), sorted(strong + linked_spans(text or "", strong), key=order)


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def secret_spans(text: Column) -> Column:
    """An array of `kind, start, end` for each text."""

    @F.pandas_udf("array<struct<kind string, start long, end long>>")
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"kind": k, "start": a, "end": b} for a, b, k in scan(t)[1]])

    return find(text)


def secret_summary(text: Column) -> Column:
    """Counts of the strong kinds, a digest of their spans, and the list of all spans."""

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def summarise(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for strong, spans in map(scan, texts):
            kinds = Counter(s[2] for s in strong)
            rows.append((*(kinds[k] for k, *_ in STRONG), hashlib.sha256(_listed(strong).encode()).hexdigest(), _listed(spans)))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return summarise(text)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """The secrets of every document."""
    documents = read_table(spark, tables, "documents")
    return documents.select("doc_id", secret_summary(F.col("text")).alias("s")).select("doc_id", "s.*")
