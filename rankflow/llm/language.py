"""Language identification by compression.

A text compresses best with a dictionary of its own language. One raw-content
zstandard dictionary per language is filled with labelled texts; a text's
language is that of the dictionary which makes it smallest. Narrow margins
are rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankflow.llm.common import documents

UNKNOWN = "und"
# Labelled texts looked at for each language, and the bytes of them that a dictionary holds.
TEXTS_PER_LANGUAGE = 400
DICTIONARY_BYTES = 110_000
# Long texts are compressed in pieces of this size, each with the dictionary anew: further on, a dictionary no longer
# helps, and only the beginning of a text would tell its language.
PIECE_BYTES = 1 << 16
# Least share by which the best dictionary must beat the second.
LEAST_MARGIN = 0.01
NO_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str | None) -> bytes:
    """What is compressed: the words of a text in lower case, without digits and signs; nothing without a letter."""
    if not any(map(str.isalpha, text or "")):
        return b""
    return NO_LETTERS.sub(" ", (text or "").lower()).strip().encode()


def coder(content: bytes) -> zstandard.ZstdCompressor:
    """A fast compressor that also finds matches of four bytes, the length of short syllables."""
    how = zstandard.ZstdCompressionParameters(
        window_log=18, hash_log=16, chain_log=16, min_match=4, target_length=8, strategy=zstandard.STRATEGY_FAST)
    raw = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    raw.precompute_compress(compression_params=how)
    return zstandard.ZstdCompressor(compression_params=how, dict_data=raw)


def compressed_size(how: zstandard.ZstdCompressor, data: bytes) -> int:
    """The bytes that all pieces of ``data`` take together."""
    return sum(len(how.compress(data[i:i + PIECE_BYTES])) for i in range(0, len(data), PIECE_BYTES))


def fit_dictionaries(labelled: DataFrame, texts: int = TEXTS_PER_LANGUAGE,
                     size: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """A dictionary for every language in ``labelled`` (``id, text, lang``).

    Uses at most ``texts`` texts of each language, picked by a hash of the id,
    and of these as many as fit ``size`` bytes; rows without language or
    letters are left out. Of rows with one id and language the least text counts.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("id").isNotNull())
    # The pick reads ids and languages only; the texts of the few picked rows are read afterwards. Of a language with
    # n rows, those with the lowest 4 * texts / n of all hashes are ranked, so its ranking stays small.
    # There are no more sizes than dictionaries, which all tasks get as well.
    sizes = rows.groupBy(F.col("lang").alias("of")).agg(F.count(F.lit(1)).alias("n"))
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 40)) / (1 << 40)
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "id"))
    picked = [r["id"] for r in rows.select("id", "lang", draw.alias("draw"))
              .join(F.broadcast(sizes), F.col("lang") == F.col("of"))
              .where(F.col("draw") * F.col("n") < 4 * texts)
              .withColumn("nth", nth).where(F.col("nth") <= texts).select("id").collect()]
    parts: dict[str, list[bytes]] = {}
    room: dict[str, int] = {}
    # One text for each id and language, however often the id is repeated.
    chosen = rows.where(F.col("id").isin(picked)).groupBy("id", "lang").agg(F.min("text").alias("text"))
    for r in sorted(chosen.collect(), key=lambda r: (str(r["id"]), r["lang"])) if picked else []:
        text = letters(r["text"])
        if text and len(text) <= room.setdefault(r["lang"], size):
            parts.setdefault(r["lang"], []).append(text)
            room[r["lang"]] -= len(text)
    return {lang: b" ".join(texts) for lang, texts in sorted(parts.items())}


def languages(docs: DataFrame, dictionaries: dict[str, bytes], *, id_column: str = "doc_id",
              text_column: str = "text", least_margin: float = LEAST_MARGIN) -> DataFrame:
    """``id, best, margin, lang`` of every row.

    ``best`` is the language whose dictionary compresses the whole text most,
    ``margin`` the share by which it beats the second, from 0 to 1. ``lang`` is
    ``best``, or ``und`` where the margin is below ``least_margin``. Texts that
    are null or have no letter, and all texts when there is no dictionary, are
    ``und`` with margin 0. Repeated rows each get a row.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coders = [(lang, coder(content)) for lang, content in dictionaries.items()]
        for b in batches:
            best, margin = [], []
            for text in b["text"]:
                data = letters(text)
                if not coders or not data:
                    best.append(UNKNOWN)
                    margin.append(0.0)
                    continue
                first, *others = sorted((compressed_size(c, data), lang) for lang, c in coders)
                best.append(first[1])
                margin.append(1 - first[0] / others[0][0] if others else 1.0)
            yield pd.DataFrame({"id": b["id"], "best": best, "margin": margin})

    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInPandas(sizes, f"id {kind}, best string, margin double")
            .withColumn("lang", F.when(F.col("margin") >= least_margin, F.col("best")).otherwise(UNKNOWN)))


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents that no dictionary may learn from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likeliest language of every document, learned from two thirds of them.

    ``lang_accepted`` is ``und`` where the decision was too close.
    """
    docs = documents(spark, data_dir)
    learn = docs.where(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("id"), "text", "lang")
    return languages(docs, fit_dictionaries(learn)).select(
        F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), F.col("best").alias("lang_pred"),
        F.col("margin").alias("score"), F.col("lang").alias("lang_accepted"))
