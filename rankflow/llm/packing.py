"""Packing of tokenized documents into training sequences by minimum bin slack.

Documents longer than a sequence are cut into full pieces and one rest. Which
pieces share a sequence depends on their lengths alone, so the plan is made
from the count of pieces of each length: at most as many numbers as a
sequence has tokens, whatever the size of the corpus. For every sequence the
longest piece left is joined by the fullest combination of the others, found
by subset sums in a bitset; that combination is taken out as often as the
counts allow. Spark then numbers the pieces of each length and looks up their
places in the plan.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.llm.common import documents, number_in_groups, written

SEQUENCE_TOKENS = 1024
# Stands behind every document.
END_ID = 2
# The byte-level BPE vocabulary as ranks, the strings that are one token wherever they stand, and the pattern that
# splits the text between them.
VOCABULARY = "byte_bpe_50k.tiktoken"
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def encoding(path: str):
    """The tokenizer whose ranks are in the file ``path``, with the special tokens."""
    import tiktoken

    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


@lru_cache(maxsize=2)
def tokenizer(path: str):
    """The same tokenizer from its JSON file ``path``; slower, but no text is too much for it."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def token_ids(text: str, vocabulary: str) -> list[int]:
    """The token ids of a text of any length, without an end token."""
    try:
        return encoding(vocabulary).encode(text, allowed_special="all")
    except ValueError:  # about a million spaces or line breaks in a row
        return tokenizer(os.path.splitext(vocabulary)[0] + ".json").encode(text, add_special_tokens=False).ids


def cut(n: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of the pieces of a document of ``n`` tokens: a rest first, then full pieces."""
    rest = n % capacity
    edges = [0, *range(rest or capacity, n + 1, capacity)]
    return list(zip(edges, np.diff(edges).tolist(), strict=False))


def token_pieces(docs: DataFrame, vocabulary: str, *, id_column: str = "doc_id", text_column: str = "text",
                 capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID, with_ids: bool = True) -> DataFrame:
    """The pieces of every row's text: ``id, piece, start, length, ids_crc32`` and, ``with_ids``, the ``ids``.

    ``vocabulary`` is the path of the rank file; the tokenizer's JSON file lies
    beside it under the same name. A null or empty text is one piece that holds
    the end token alone. Repeated rows give repeated pieces.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, texts = [], batch["text"]
            for key, text in zip(batch["id"], texts, strict=True):
                ids = np.array([*token_ids(text or "", vocabulary), end_id], dtype="<u4")
                for i, (start, n) in enumerate(cut(len(ids), capacity)):
                    part = ids[start:start + n]
                    rows.append((key, i, start, n, zlib.crc32(part)) + ((part.astype("int32"),) if with_ids else ()))
            names = ["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
            yield pd.DataFrame(rows, columns=names).astype({"id": batch["id"].dtype})

    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInPandas(pieces, schema + ", ids array<int>" * with_ids))


def fullest(counts: dict[int, int], capacity: int) -> list[int]:
    """The lengths of the fullest sequence that holds the longest piece left, by bitset subset sums."""
    first = max(counts)
    room = capacity - first
    reach = [(0, 1)]  # after each length: the length, and a bit for every sum that can be made
    mask = (1 << (room + 1)) - 1
    for n in sorted((k for k in counts if k <= room), reverse=True):
        sums = reach[-1][1]
        left = min(counts[n] - (n == first), room // n)
        step = 1
        while left > 0:  # 1, 2, 4, ... pieces at a time reach every number of them
            take = min(step, left)
            sums |= (sums << (n * take)) & mask
            left -= take
            step *= 2
        reach.append((n, sums))
        if sums >> room & 1:
            break
    total = reach[-1][1].bit_length() - 1
    chosen = [first]
    for (n, _), (_, before) in zip(reversed(reach), reversed(reach[:-1]), strict=False):
        while not before >> total & 1:
            chosen.append(n)
            total -= n
    return chosen


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces, given how many there are of each length.

    Each entry ``(length, first, last, sequence, per_sequence, offset)`` says:
    the pieces of this length numbered first to last go to the sequences from
    ``sequence`` on, ``per_sequence`` to each, one behind the other from
    ``offset`` on.
    """
    left = {n: c for n, c in counts.items() if c}
    used = dict.fromkeys(left, 0)
    out, sequence = [], 0
    while left:
        chosen = fullest(left, capacity)
        per = {n: chosen.count(n) for n in chosen}
        times = min(left[n] // m for n, m in per.items())
        offset = 0
        for n, m in per.items():
            out.append((n, used[n], used[n] + times * m - 1, sequence, m, offset))
            offset += n * m
            used[n] += times * m
            left[n] -= times * m
            if not left[n]:
                del left[n]
        sequence += times
    return out


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (with ``id, piece, length``) with the ``sequence_id`` and ``offset`` of each.

    Lengths lie in 1 .. capacity. ``pieces`` is read twice, so it should be a
    stored table. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    if any(not n or not 1 <= n <= capacity for n in counts):
        raise ValueError("a piece is empty or longer than a sequence")
    # A few entries for each length; their number does not grow with the corpus.
    places = spark.createDataFrame(plan(counts, capacity), "len bigint, first bigint, last bigint, base bigint, "
                                                           "per bigint, at bigint")
    numbered = number_in_groups(pieces, "length", ["id", "piece"])
    nth = F.col("position") - F.col("first")
    return (numbered.join(F.broadcast(places), (F.col("length") == F.col("len"))
                          & F.col("position").between(F.col("first"), F.col("last")))
            .select(*[pieces[c] for c in pieces.columns],
                    (F.col("base") + F.expr("(position - first) div per")).alias("sequence_id"),
                    (F.col("at") + nth % F.col("per") * F.col("length")).alias("offset")))


def token_sequences(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Ready training sequences ``sequence_id, ids``: the packed pieces' tokens one behind the other."""
    packed = pack(written(token_pieces(docs, vocabulary, capacity=capacity), "token-pieces"), capacity)
    return (packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
            .select("sequence_id", F.flatten("parts.ids").alias("ids")))


def pack_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The place of every piece of every document, with a checksum of its tokens.

    ``vocabulary`` is the path of the rank file on all nodes; by default it
    lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    packed = pack(written(token_pieces(docs, vocabulary, with_ids=False), "pieces"))
    return packed.select(F.col("id").alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into as few sequences of at most 1024 tokens as the method finds."""
    return pack_documents(documents(spark, data_dir))
