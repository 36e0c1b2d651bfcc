"""Document quality from a linear-chain conditional random field over lines.

Every line of a text is good or bad. How a line looks (letters, capitals,
signs, repeated words, length), how its neighbours look, and the labels of its
neighbours all count. The field is trained on documents whose quality is
labelled; each line takes the label of its document. A document's score is the
mean of its lines' marginal probabilities of being good, weighted by their
lengths.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.llm.common import documents
from rankflow.sources.tables import read_table

# Labelled documents the field is trained on, at most.
TRAINING_DOCUMENTS = 3000
THRESHOLD = 0.3
# Characters whose features are computed at a time, unless one text is longer.
CHARS_AT_ONCE = 1 << 20

LOWER, UPPER, DIGIT, SPACE, STOP, SIGN = range(6)


def _classes() -> np.ndarray:
    """The class of every character."""
    table = np.full(0x110000, SIGN, dtype="uint8")
    for i in range(0x3000):
        c = chr(i)
        table[i] = (UPPER if c.isupper() else LOWER if c.isalpha() else DIGIT if c.isdigit() else SPACE if c.isspace()
                    else STOP if c in ".,;:'\"()-?" else SIGN)
    table[0x3000:0xD800] = LOWER  # scripts without capitals
    return table


CLASSES = _classes()
OWN = 9  # features of one line, before those of its neighbours


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and weight of every line of ``texts``, and how many lines each text has (one at least)."""
    lines = [t.split("\n") for t in texts]
    counts = np.array([len(x) for x in lines])
    flat = [x for group in lines for x in group]
    size = np.array([len(x) for x in flat])
    # One more space behind each line, so that none is empty.
    chars = np.frombuffer((" ".join(flat) + " ").encode("utf-32-le", "surrogatepass"), dtype="<u4")
    kind, at = CLASSES[chars], np.concatenate([[0], np.cumsum(size + 1)[:-1]])
    share = [np.add.reduceat(kind == k, at, dtype="int64") / (size + 1) for k in (LOWER, UPPER, DIGIT, STOP, SIGN)]
    words = [x.lower().split() for x in flat]
    n = np.array([len(w) for w in words])
    distinct = np.array([len(set(w)) for w in words])
    own = np.column_stack([*share, distinct / np.maximum(n, 1), np.log1p(n) - np.log1p(distinct), np.log1p(size) / 8,
                           size / np.maximum(n, 1) / 20])
    first = np.concatenate([[0], np.cumsum(counts)[:-1]])
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first] = own[first]
    after[first + counts - 1] = own[first + counts - 1]
    return np.column_stack([np.ones(len(own)), own, before, after]), size + 1.0, counts


@dataclass(frozen=True)
class LineField:
    """Weights of the field: of a line's features for being good, and of each pair of labels in a row."""

    line: np.ndarray
    pair: np.ndarray


def messages(steps: np.ndarray) -> np.ndarray:
    """What a chain of 2 x 2 matrices of logarithms passes on after each step, up to a constant of the step.

    The chain is cut into blocks of equal length. All blocks multiply their
    matrices at the same time, and each then starts from what the one before
    it passes on, so the loops take about twice the square root of its length.
    """
    width = math.isqrt(len(steps)) + 1
    blocks = np.zeros((-(-len(steps) // width), width, 2, 2))
    blocks.reshape(-1, 2, 2)[:len(steps)] = steps
    for t in range(1, width):
        before, now = blocks[:, t - 1], blocks[:, t]
        blocks[:, t] = np.logaddexp(before[:, :, :1] + now[:, None, 0], before[:, :, 1:] + now[:, None, 1])
    start = np.zeros((len(blocks), 2))
    for i in range(1, len(blocks)):
        passed = np.logaddexp(*(start[i - 1][:, None] + blocks[i - 1, -1]))
        start[i] = passed - passed.max()
    return np.logaddexp(start[:, None, :1] + blocks[:, :, 0], start[:, None, 1:] + blocks[:, :, 1]
                        ).reshape(-1, 2)[:len(steps)]


def marginals(lift: np.ndarray, counts: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all texts at once: each line's probability of being good, and expected label pairs.

    ``lift`` is the log-odds of each line on its own; lines of a text stand
    together. All texts form one chain, in which nothing passes from one text
    to the next.
    """
    if not len(lift):
        return np.zeros(0), np.zeros((2, 2))
    inside = np.ones(len(lift), dtype=bool)  # lines with one before them in their text
    inside[np.concatenate([[0], np.cumsum(counts)[:-1]]).astype("int64")] = False
    alone = np.column_stack([np.zeros(len(lift)), lift])
    steps = alone[:, None, :] + np.where(inside[:, None, None], pair, 0.0)
    ahead = messages(steps)
    back = np.where(inside[:, None, None], steps, 0.0).transpose(0, 2, 1)
    behind = messages(np.roll(back, -1, axis=0)[::-1])[::-1]
    at = np.flatnonzero(inside)
    both = ahead[at - 1][:, :, None] + steps[at] + behind[at][:, None, :]
    both = np.exp(both - both.max(axis=(1, 2), keepdims=True))
    odds = ahead + behind
    return (1 / (1 + np.exp(np.clip(odds[:, 0] - odds[:, 1], -500, 500))),
            (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0))


def fit(texts: list[str], good: list[int], steps: int = 300, decay: float = 1e-4) -> LineField:
    """Maximum likelihood by gradient steps (Adam); both classes weigh the same."""
    order = np.argsort(good, kind="stable")
    texts, y = [texts[i] for i in order], np.array(good)[order]
    split = int((y == 0).sum())
    parts = [(line_features(part), label) for part, label in ((texts[:split], 0.0), (texts[split:], 1.0)) if part]
    width = 1 + 3 * OWN
    w, m, v = np.zeros(width + 4), np.zeros(width + 4), np.zeros(width + 4)
    for step in range(1, steps + 1):
        slope = -decay * w
        for (x, _, counts), label in parts:
            p, pairs = marginals(x @ w[:width], counts, w[width:].reshape(2, 2))
            true = np.zeros((2, 2))
            true[int(label), int(label)] = len(x) - len(counts)
            slope = slope + np.concatenate([(label - p) @ x, (true - pairs).ravel()]) / len(x)
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
        w = w + 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return LineField(w[:width], w[width:].reshape(2, 2))


def scores(field: LineField, texts: list[str | None]) -> np.ndarray:
    """Quality of each whole text from 0 to 1; null counts as empty."""
    out, part, size = [], [], 0
    for i, text in enumerate(texts):
        part.append(text or "")
        size += len(part[-1])
        if size >= CHARS_AT_ONCE or i == len(texts) - 1:
            x, weight, counts = line_features(part)
            p, _ = marginals(x @ field.line, counts, field.pair)
            at = np.concatenate([[0], np.cumsum(counts)[:-1]])
            out.append(np.add.reduceat(p * weight, at) / np.add.reduceat(weight, at))
            part, size = [], 0
    return np.clip(np.concatenate(out), 0, 1) if out else np.array([])


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, at_most: int = TRAINING_DOCUMENTS) -> LineField:
    """A field learned from at most ``at_most`` labelled documents outside the held-out fifth.

    They are picked by a hash of their id, half of each class where there are
    enough. Of repeated labels and of texts with one id the least counts.
    Without labels every text scores 0.5.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
    usable = usable.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    picked = {r["doc_id"]: r["quality"] for label in (0, 1) for r in
              usable.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(at_most // 2).collect()}
    rows = (docs.where(F.col("doc_id").isin(list(picked))).groupBy("doc_id").agg(F.min("text").alias("text"))
            .collect() if picked else [])
    rows = sorted(rows, key=lambda r: r["doc_id"])
    if not rows:
        return LineField(np.zeros(1 + 3 * OWN), np.zeros((2, 2)))
    return fit([r["text"] or "" for r in rows], [picked[r["doc_id"]] for r in rows])


def scored(docs: DataFrame, field: LineField, column: str = "score") -> DataFrame:
    """``docs`` with the quality of ``text`` as ``column``; repeated rows score alike."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(scores(field, texts.tolist()))

    return docs.withColumn(column, F.pandas_udf(score, "double")("text"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document and whether it reaches the threshold."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    field = train(docs, read_table(spark, data_dir, "labels"))
    return scored(docs, field).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                      (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose score reaches the threshold, columns unchanged."""
    name = "quality_score"
    while name in docs.columns:
        name += "_"
    return scored(docs, train(docs, labels), name).where(F.col(name) >= THRESHOLD).drop(name)
