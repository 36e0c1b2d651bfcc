"""Secrets in texts: credential patterns and random-looking strings.

A key is random, and random characters have a high Shannon entropy. Windows of
fixed width slide over every long unbroken string of letters, digits and a few
signs; the entropy of each is updated from the one character that leaves and
the one that enters. How much entropy is suspicious depends on the class of
characters, as hex digits can carry less than base64. Strings of a known
harmless form (words, plain numbers, web and file paths) are allowed.

Strings behind a keyword such as ``password=``, access key ids and long hex
strings are reported whatever their entropy. What stands beside them in the
same unbroken string is judged like any other.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.llm.common import documents

# Kind, pattern, group whose length counts, least length. In this order where spans start together.
PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
]
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WORD = re.compile(r"[A-Za-z0-9]{20,}")
WINDOW = 20
# Classes of characters from narrow to wide, with the bits per character of a window that are suspicious.
CLASSES = [
    ("digits", re.compile(r"[0-9]+"), math.inf),
    ("hex", re.compile(r"[0-9a-fA-F]+"), 3.0),
    ("letters", re.compile(r"[a-z]+|[A-Z]+|[A-Za-z][a-z]+"), 3.7),
    ("base64", re.compile(r".+"), 3.6),
]
# Harmless strings: words and numbers, alone or joined by signs as in names and paths. Long ones are judged by their
# class, since keys can consist of letters of one case.
JOINTS = re.compile(r"[/=_+-]+")
HARMLESS = re.compile(r"[A-Za-z]?[a-z]*|[A-Z]+|[0-9]+")
KINDS = {"assign": 0, "access": 1, "hex": 2, "entropy": 3}
Span = tuple[int, int, str]


def peak_entropy(s: str, width: int = WINDOW) -> float:
    """The largest Shannon entropy, in bits per character, of the windows of ``width`` characters of ``s``."""
    width = min(width, len(s))
    if not width:
        return 0.0
    weight = [0.0] + [n * math.log2(n) for n in range(1, width + 1)]
    seen = Counter(s[:width])
    total = least = sum(weight[n] for n in seen.values())
    for gone, new in zip(s, s[width:], strict=False):
        n = seen[gone]
        total += weight[n - 1] - weight[n]
        seen[gone] = n - 1
        n = seen[new]
        total += weight[n + 1] - weight[n]
        seen[new] = n + 1
        least = min(least, total)
    return math.log2(width) - least / width


def above_limit(s: str) -> bool:
    """Whether the entropy of some window of ``s`` is suspicious for its class of characters."""
    limit = next(bits for _, p, bits in CLASSES if p.fullmatch(s))
    return limit < math.inf and peak_entropy(s) >= limit


def random_looking(s: str) -> bool:
    """Whether some window of ``s`` has more entropy than its class of characters has in ordinary strings."""
    parts = JOINTS.split(s)
    if all(HARMLESS.fullmatch(part) for part in parts):
        return any(above_limit(part) for part in parts if len(part) >= WINDOW)
    return above_limit(s)


def merged(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """``ranges`` in order, those that overlap or touch as one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def random_beside(text: str, start: int, end: int, known: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The random-looking parts of ``text[start:end]``, in which the ranges ``known`` are reported already.

    Words without signs that are known only in part count whole; then what lies between known ranges and these.
    """
    parts, i = [], 0
    for w in WORD.finditer(text, start, end):
        while i < len(known) and known[i][1] <= w.start():
            i += 1
        if i < len(known) and known[i][0] < w.end() and not (known[i][0] <= w.start() and w.end() <= known[i][1]) \
                and random_looking(w[0]):
            parts.append(w.span())
    at = start
    for a, b in [*merged([*known, *parts]), (end, end)]:
        if a - at >= WINDOW and random_looking(text[at:a]):
            parts.append((at, a))
        at = b
    return parts


def secret_spans(text: str | None) -> list[Span]:
    """``(start, end, kind)`` of all secrets in a text, in order; ends are exclusive, null has none."""
    if not text:
        return []
    found = [(m.start(), m.end(), kind) for kind, pattern, group, least in PATTERNS
             for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    known = merged((a, b) for a, b, _ in found)
    starts, ends = [a for a, _ in known], [b for _, b in known]
    for m in CANDIDATE.finditer(text):
        inside = known[bisect_right(ends, m.start()):bisect_left(starts, m.end())]
        if inside:
            found += [(a, b, "entropy") for a, b in random_beside(text, m.start(), m.end(), inside)]
        elif random_looking(m[0]):
            found.append((m.start(), m.end(), "entropy"))
    return sorted(found, key=lambda s: (s[0], KINDS[s[2]]))


def redact(text: str | None, mark: str = "[secret]") -> str | None:
    """``text`` with every secret replaced by ``mark``; overlapping ones by a single mark."""
    spans = secret_spans(text)
    if not spans:
        return text
    out, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def find_secrets(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, spans`` of every row, ``spans`` an array of ``start, end, kind`` in code points.

    Null and empty texts have no spans; repeated rows each get a row.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"id": b["id"], "spans": [
                [{"start": s, "end": e, "kind": k} for s, e, k in secret_spans(t)] for t in b["text"]]})

    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInPandas(scan, f"id {kind}, spans array<struct<start: bigint, end: bigint, kind: string>>"))


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked and ``n_chars``, if there is one, brought up to date."""

    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(redact, na_action="ignore")

    clean = docs.withColumn("text", F.pandas_udf(mask, "string")("text"))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: counts by pattern, a digest of the pattern hits, and all spans as text."""

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    by_pattern = F.filter("spans", lambda s: s["kind"] != "entropy")
    return find_secrets(documents(spark, data_dir)).select(
        F.col("id").alias("doc_id"), count("assign"), count("access"), count("hex"),
        F.sha2(joined(by_pattern), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
