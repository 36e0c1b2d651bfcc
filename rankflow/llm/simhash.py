"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint has a bit set where more than half of its shingle
hashes have it set. Fingerprints are linked when they differ in at most
``radius`` bits. To find all such pairs, every fingerprint is looked up in a
few tables, each under some of its bits. The bits are chosen so that for any
``radius`` positions there is a table that uses none of them: a pair within
the radius meets there for certain.

Large groups of near copies fill single buckets. The fingerprints in such
buckets go to a second family of tables that leaves out a few bits only, so
that no bucket can hold more than 2^8 different fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.llm.common import documents, look_up, written
from rankflow.llm.components import components

BITS = 64
SHINGLE_WORDS = 3
RADIUS = 2
SPACES = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Buckets with more fingerprints go to the second family of tables.
BUCKET = 256
# Hashes whose bits are unpacked at a time.
HASHES_AT_ONCE = 1 << 16


def shingle_hashes(text: Column, n: int) -> Column:
    """64-bit hashes of all runs of ``n`` words; a shorter text is one run, an empty or null one has none."""
    words = F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SPACES), "")
    return F.transform(F.array(words), lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - (n - 1), F.lit(1))),
        lambda first, i: F.xxhash64(F.concat_ws(" ", first, *[F.get(w, i + k) for k in range(1, n)]))))[0]


def majority(hashes: np.ndarray) -> int:
    """The bits set in more than half of ``hashes``, as a signed 64-bit number; 0 for none."""
    votes = np.zeros(BITS, dtype="int64")
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[at:at + HASHES_AT_ONCE].astype(">i8").view("uint8").reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype="int64")
    return int(np.packbits(2 * votes > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, *, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``id, text_key, fp`` for every row: a hash of its text, and the SimHash of the whole text.

    Texts without words have fingerprint 0.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lists = b.column("h")
            flat, at = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            fp = [majority(flat[i:j]) for i, j in zip(at, at[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([b.column("id"), b.column("text_key"), pa.array(fp, pa.int64())],
                                             names=["id", "text_key", "fp"])

    return (docs.select(F.col(id_column).cast("bigint").alias("id"), F.xxhash64(text_column).alias("text_key"),
                        shingle_hashes(F.col(text_column), shingle_words).alias("h"))
            .mapInArrow(vote, "id bigint, text_key bigint, fp bigint"))


def covering_masks(radius: int) -> list[int]:
    """2^(radius+1) - 1 masks; for any ``radius`` bit positions one of them has none of these bits.

    Position i stands for a non-zero vector of radius+1 bits, and each mask
    for another: it has the positions whose product with it is odd. Some
    non-zero vector has an even product with any ``radius`` given ones.
    """
    vectors = range(1, 2 ** (radius + 1))
    return [sum(1 << i for i in range(BITS) if (vectors[i % len(vectors)] & v).bit_count() % 2) for v in vectors]


def narrow_masks(radius: int, free_bits: int = 8) -> list[int]:
    """Masks that leave out ``radius`` of equal blocks of bits, ``free_bits`` in all."""
    width = max(1, free_bits // max(1, radius))
    blocks = [((1 << width) - 1) << at & (1 << BITS) - 1 for at in range(0, BITS, width)]
    return [(1 << BITS) - 1 - sum(left) for left in combinations(blocks, radius)]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _buckets(prints: DataFrame, masks: list[int]) -> DataFrame:
    """Each fingerprint under its masked bits, once per mask: ``bucket, fp, rep``."""
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("bits"))
                     for i, m in enumerate(masks)])
    return prints.select("fp", "rep", F.explode(keys).alias("bucket"))


def linked(mask: np.ndarray, bits: np.ndarray, fp: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Pairs of rows that join all fingerprints of a bucket that are linked, directly or not.

    Rows are sorted by bucket. Pairs that close a circle are left out.
    """
    above = list(range(len(fp)))

    def top(i: int) -> int:
        while above[i] != i:
            above[i] = i = above[above[i]]
        return i

    i, step = np.arange(len(fp)), 1
    while len(i):
        i = i[i + step < len(fp)]
        i = i[(mask[i] == mask[i + step]) & (bits[i] == bits[i + step])]
        near = i[np.bitwise_count((fp[i] ^ fp[i + step]).view("uint64")) <= radius]
        for a, b in zip(near.tolist(), (near + step).tolist(), strict=True):
            if (x := top(a)) != (y := top(b)):
                above[y] = x
                yield a, b
        step += 1


def _links(buckets: DataFrame, radius: int) -> DataFrame:
    """Links ``u, v`` between fingerprints in buckets of bounded size, each named by ``rep`` and ``fp``."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for b in batches:
            if not len(b):
                continue
            b = b if rest is None else pd.concat([rest, b], ignore_index=True)
            # The last bucket may go on in the next batch.
            last = (b["mask"] == b["mask"].iloc[-1]) & (b["bits"] == b["bits"].iloc[-1])
            rest = b[last]
            yield found(b[~last])
        if rest is not None:
            yield found(rest)

    def found(b: pd.DataFrame) -> pd.DataFrame:
        pairs = list(linked(*(b[c].to_numpy() for c in ("mask", "bits", "fp")), radius))
        u, v = [a for a, _ in pairs], [b for _, b in pairs]
        return pd.DataFrame({f"{c}_{end}": b[c].to_numpy()[at] for end, at in (("u", u), ("v", v))
                             for c in ("rep", "fp")}, dtype="int64")

    def node(end: str) -> Column:
        return F.struct(F.col(f"rep_{end}").alias("rep"), F.col(f"fp_{end}").alias("fp")).alias(end)

    return (buckets.select("bucket.mask", "bucket.bits", "fp", "rep").repartition("mask", "bits")
            .sortWithinPartitions("mask", "bits")
            .mapInPandas(search, "rep_u bigint, fp_u bigint, rep_v bigint, fp_v bigint").select(node("u"), node("v")))


def near_duplicates(docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, text_key, fp, component, first`` for every row: its fingerprint and the least id reachable over links.

    ``first`` marks the rows that stand for their group: they have its least
    id and, of the fingerprints under that id, the least. Ids are whole
    numbers; different texts under one id are grouped apart. Rows without an id
    have a fingerprint and belong to the component of the rows like them, null
    if none has an id. Repeated rows each get a row.
    """
    prints = written(fingerprints(docs, shingle_words, id_column=id_column, text_column=text_column), "fingerprints")
    distinct = written(prints.groupBy("fp").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("n")),
                       "distinct")
    named = distinct.where(F.col("rep").isNotNull())
    buckets = _buckets(named, covering_masks(radius))
    sizes = (buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
             .withColumnRenamed("bucket", "b"))
    shared = written(buckets.join(sizes, F.col("bucket") == F.col("b")).select("bucket", "fp", "rep", "n"), "buckets")
    crowded = shared.where(F.col("n") > BUCKET).select("fp", "rep").distinct()
    links = (_links(shared.where(F.col("n") <= BUCKET), radius)
             .unionByName(_links(_buckets(crowded, narrow_masks(radius)), radius)))
    groups = components(links)
    labelled = (distinct.join(groups.select(F.col("id.fp").alias("f"), F.col("component").alias("least")),
                              F.col("fp") == F.col("f"), "left")
                .select("fp", "n", F.coalesce("least", F.struct("rep", "fp")).alias("least")))
    return (look_up(prints, written(labelled, "groups"), ["fp"], "n")
            .select("id", "text_key", "fp", F.col("least.rep").alias("component"),
                    F.coalesce(F.struct("id", "fp") == F.col("least"), F.lit(False)).alias("first")))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    found = near_duplicates(documents(spark, data_dir))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of every near-duplicate group: that with the least ``doc_id``.

    Repeated rows of one id and text become one row; texts that differ under
    one id are documents of their own. Documents without an id cannot be named
    as copies and all stay.
    """
    kept = (near_duplicates(docs).where(F.col("first") & F.col("id").isNotNull())
            .groupBy("id", "fp").agg(F.min("text_key").alias("text_key"))
            .groupBy("id").agg(F.collect_set("text_key").alias("text_keys")))
    same = (docs["doc_id"] == kept["id"]) & F.array_contains(kept["text_keys"], F.xxhash64(docs["text"]))
    named = docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return named.unionByName(docs.where(F.col("doc_id").isNull()))
