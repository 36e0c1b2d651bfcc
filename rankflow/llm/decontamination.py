"""Benchmark items that leaked into documents.

An item is looked for in windows of its own number of words. Only windows that
share a run of words with some item of that size can be similar to one, so
only these get a SimHash fingerprint. The fingerprints of the items are cut
into blocks and indexed by each block: two fingerprints within the radius must
agree in one block up to a single bit, so none within it is missed. What the
index returns is verified by the weighted Jaccard similarity of the word runs,
each weighted by how often it occurs. Items shorter than a run are looked for
as exact copies.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.llm.common import documents
from rankflow.sources.tables import read_table

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
# A pair of similarity 0.8 differs in 10 of 64 bits on average, and in more than 21 about once in 10,000 times.
RADIUS = 21
# Items are sent to the tasks in portions of at most this many characters.
PORTION_CHARS = 32_000_000
BETWEEN_WORDS = re.compile(r"[^\w\s]+")
MATCH = "array<struct<item_id: bigint, similarity: double, first_word: bigint, last_word: bigint>>"


def words(text: str | None) -> list[str]:
    """The words of a text in lower case, without punctuation."""
    return BETWEEN_WORDS.sub(" ", (text or "").lower()).split()


def run_hashes(word_ids: np.ndarray, n: int) -> np.ndarray:
    """A well-mixed 64-bit hash of every run of ``n`` words."""
    h = np.zeros(max(0, len(word_ids) - n + 1), dtype="uint64")
    for k in range(n):
        h *= np.uint64(0x9E3779B97F4A7C15)
        h += word_ids[k:k + len(h)]
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h ^= h >> np.uint64(shift)
        h *= np.uint64(factor)
    return h ^ (h >> np.uint64(31))


def fingerprint(hashes: np.ndarray) -> int:
    """The bits set in more than half of the hashes, repeats counted."""
    votes = np.unpackbits(hashes.astype(">u8").view("uint8").reshape(-1, 8), axis=1).sum(axis=0, dtype="int64")
    return int(np.packbits(2 * votes > len(hashes)).view(">u8")[0])


class HammingIndex:
    """Finds all stored fingerprints within ``radius`` bits of a given one.

    With (radius + 1) / 2 blocks or more, a pair within the radius has a block
    in which it differs in one bit at most.
    """

    def __init__(self, prints: dict[int, int], radius: int) -> None:
        self.prints, self.radius = prints, radius
        edges = np.linspace(0, 64, min(64, radius // 2 + 1) + 1).astype(int).tolist()
        self.blocks = list(zip(edges, edges[1:], strict=False))
        self.table: dict[tuple[int, int], list[int]] = defaultdict(list)
        for key, fp in prints.items():
            for i, (a, b) in enumerate(self.blocks):
                self.table[i, fp >> a & (1 << b - a) - 1].append(key)

    def near(self, fp: int) -> list[int]:
        found: set[int] = set()
        for i, (a, b) in enumerate(self.blocks):
            part = fp >> a & (1 << b - a) - 1
            for probe in (part, *(part ^ 1 << j for j in range(b - a))):
                found.update(self.table.get((i, probe), ()))
        return sorted(k for k in found if (self.prints[k] ^ fp).bit_count() <= self.radius)


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity of two bags."""
    shared = sum((a & b).values())
    return shared / (a.total() + b.total() - shared)


@dataclass
class ItemSearch:
    """Benchmark items prepared for search; ``items`` holds pairs of id and text."""

    items: list[tuple[int | None, str]]
    shingle_words: int = SHINGLE_WORDS
    least: float = LEAST_SIMILARITY
    radius: int = RADIUS

    def __post_init__(self) -> None:
        split = [words(text) for _, text in self.items]
        self.ids = {w: i for i, w in enumerate(sorted({w for ws in split for w in ws}), 1)}
        runs = [run_hashes(self.word_ids(ws), self.shingle_words) for ws in split]
        self.size = [len(ws) for ws in split]
        self.bags = [Counter(h.tolist()) for h in runs]
        self.windows: dict[int, set[tuple[int, int]]] = defaultdict(set)  # run: its place in items, and their size
        by_size: dict[int, dict[int, int]] = defaultdict(dict)
        for i, h in enumerate(runs):
            if len(h):
                by_size[self.size[i]][i] = fingerprint(h)
                for at, run in enumerate(h.tolist()):
                    self.windows[run].add((at, self.size[i]))
        self.index = {n: HammingIndex(prints, self.radius) for n, prints in by_size.items()}
        self.known = np.array(sorted(self.windows), dtype="uint64")
        self.short: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))  # size: whole run: items
        for i, ws in enumerate(split):
            if 0 < len(ws) < self.shingle_words:
                self.short[len(ws)][int(run_hashes(self.word_ids(ws), len(ws))[0])].append(i)

    def word_ids(self, ws: list[str]) -> np.ndarray:
        return np.fromiter(map(self.ids.get, ws, repeat(0)), dtype="uint64", count=len(ws))

    def shared_runs(self, h: np.ndarray) -> np.ndarray:
        """The places of the runs ``h`` that some item has."""
        if not len(self.known):
            return np.zeros(0, dtype="int64")
        place = np.minimum(np.searchsorted(self.known, h), len(self.known) - 1)
        return np.nonzero(self.known[place] == h)[0]

    def matches(self, text: str | None) -> list[tuple[int | None, float, int, int]]:
        """Per item found its id, best similarity, and the first and last word of that window."""
        ids = self.word_ids(words(text))
        best: dict[int, tuple[float, int, int]] = {}
        for n, whole in self.short.items():
            runs = run_hashes(ids, n)
            for p in np.nonzero(np.isin(runs, np.fromiter(whole, dtype="uint64")))[0].tolist():
                for i in whole[int(runs[p])]:
                    best.setdefault(i, (1.0, p, p + n - 1))
        h = run_hashes(ids, self.shingle_words)
        shared = self.shared_runs(h)
        windows = {(min(max(0, p - at), max(0, len(ids) - n)), n)
                   for p in shared.tolist() for at, n in self.windows[int(h[p])]}
        for start, n in sorted(windows):
            inside = h[start:start + n - self.shingle_words + 1]
            bag = None
            for i in self.index[n].near(fingerprint(inside)):
                bag = bag or Counter(inside.tolist())
                s = similarity(bag, self.bags[i])
                if s >= self.least and s > best.get(i, (0.0,))[0]:
                    best[i] = (s, start, min(start + n, len(ids)) - 1)
        return [(self.items[i][0], *found) for i, found in sorted(best.items())]


def searches(items: DataFrame, portion_chars: int = PORTION_CHARS) -> list[Callable[[Column], Column]]:
    """For each portion of ``items`` (``item_id, text``) a function from a text column to its matches.

    Portions have a bounded size, so each can be sent to all tasks; every text
    is compared with every portion.
    """
    rows = items.where(F.col("text").isNotNull()).select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    portions = math.ceil(total / portion_chars)
    out = []
    for i in range(portions):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(portions)) == i).distinct().collect()
        out.append(_matcher(sorted(map(tuple, part), key=lambda r: (r[0] is None, r[0] or 0, r[1]))))
    return out


def _matcher(items: list[tuple[int | None, str]]) -> Callable[[Column], Column]:
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        search = ItemSearch(items)
        names = ("item_id", "similarity", "first_word", "last_word")
        for texts in batches:
            yield pd.Series([[dict(zip(names, m, strict=True)) for m in search.matches(t)] for t in texts],
                            dtype="object")

    return F.pandas_udf(find, MATCH)


def leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, similarity, first_word, last_word`` for every item found in a row of ``docs``.

    Words are compared in lower case. Items of fewer than five words are found
    as exact copies only; null and empty texts match nothing.
    Repeated rows of ``docs`` give repeated results, repeated items one.
    """
    found = None
    for match in searches(items):
        part = docs.select("doc_id", F.explode(match(F.col("text"))).alias("m")).select("doc_id", "m.*")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return docs.select("doc_id", F.explode(F.lit(None).cast(MATCH)).alias("m")).select("doc_id", "m.*")
    return found


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no item is found, columns unchanged."""
    for match in searches(items):
        docs = docs.where(F.size(match(F.col("text"))) == 0)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that occurs, whole or nearly so, in a document."""
    return leaks(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
