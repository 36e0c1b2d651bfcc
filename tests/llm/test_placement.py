"""Sharding and packing: every row has one place, and the places fit together."""

from __future__ import annotations

import itertools
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankflow.llm import packing, sharding

TEXTS = [None, "", "a", "b " * 5000, "Über — 你好 <|endoftext|>  two  spaces\n\n end ", "same", "same"]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard string, offset int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 3 else "en", f"s{i % 4}", None if i == 1 else len(t or ""), "x", 0)
            for i, t in enumerate(TEXTS * 20)]
    return spark.createDataFrame([*rows, rows[4], rows[4]], SCHEMA)


@pytest.mark.parametrize(("dims", "bits"), [(2, 3), (3, 2), (3, 1)])
def test_hilbert_curve_visits_all_cells_in_single_steps(spark, dims, bits):
    cells = [(list(p),) for p in itertools.product(range(1 << bits), repeat=dims)]
    on_curve = (spark.createDataFrame(cells, "a array<bigint>")
                .withColumn("h", sharding.hilbert_index(F.col("a"), dims, bits)).orderBy("h").collect())
    assert [r["h"] for r in on_curve] == list(range(len(cells)))
    assert all(sum(abs(x - y) for x, y in zip(p["a"], q["a"], strict=True)) == 1
               for p, q in itertools.pairwise(on_curve))


def test_shards_are_even_and_slots_have_no_gaps(docs):
    got = sharding.hilbert_shards(docs, ["lang", "source", "n_chars"], ["doc_id"], 5).toPandas()
    assert len(got) == len(TEXTS) * 20 + 2
    sizes = got.groupby("shard").size()
    assert len(sizes) == 5 and sizes.max() - sizes.min() <= 1
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])
    assert got.sort_values(["shard", "slot"])["curve_index"].is_monotonic_increasing


def test_no_rows(docs, spark):
    none = docs.limit(0)
    assert sharding.hilbert_shards(none, ["lang"], ["doc_id"], 5).count() == 0
    assert packing.pack_documents(none).count() == 0


def test_shards_have_narrow_ranges_and_can_be_written(spark, tmp_path):
    grid = spark.range(4096).selectExpr("id", "id % 64 x", "id div 64 y")
    got = sharding.hilbert_shards(grid, ["x", "y"], ["id"], 16)
    ranges = sharding.shard_ranges(got, ["x", "y"]).collect()
    assert all(r["max_x"] - r["min_x"] < 20 and r["max_y"] - r["min_y"] < 20 for r in ranges)
    sharding.write_shards(got, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 4096


def test_dates_and_texts_with_a_long_common_beginning_are_spread(spark):
    days = spark.range(2800).selectExpr(
        "id", "date_add(date'2026-02-01', cast(id % 28 as int)) day", "timestamp_seconds(id % 28) at",
        "id % 2 = 0 flag", "if(id % 7 = 0, null, concat('https://www.example.org/page-', char(97 + id % 26))) url")
    for name, cells in (("day", 14), ("at", 14), ("flag", 2), ("url", 14)):
        got = sharding.hilbert_shards(days, [name], ["id"], 7)
        assert got.select("curve_index").distinct().count() >= cells
        # With one dimension the curve keeps its order, nulls first.
        ends = sharding.shard_ranges(got, [name]).orderBy("shard").collect()
        known = [(r[f"min_{name}"], r[f"max_{name}"]) for r in ends if r[f"min_{name}"] is not None]
        assert known[0][0] < known[-1][0] and known[0][1] < known[-1][1] or name == "flag"


def test_text_cuts_part_rows_evenly(spark):
    words = spark.range(1000).selectExpr("if(id < 500, 'same', concat('w', lpad(id, 4, '0'))) word")
    assert sharding._text_cuts(F.col("word"), words.repartition(5), 4) == ["same", "w0749"]
    assert sharding._text_cuts(F.col("word"), words.limit(0), 4) == []


def test_pieces_restore_the_token_ids(docs):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    tok = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    got = packing.token_pieces(docs, os.path.join(folder, packing.VOCABULARY)).toPandas()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for doc_id, pieces in got.drop_duplicates(["id", "piece"]).sort_values("piece").groupby("id"):
        ids = [t for part in pieces["ids"] for t in part]
        assert ids == [*tok.encode(texts[doc_id] or "", add_special_tokens=False).ids, packing.END_ID]
        assert list(pieces["start"]) == [0, *pieces["length"].cumsum()[:-1]]
        assert all(n == 1024 for n in pieces["length"][1:])
        assert all(zlib.crc32(np.array(p, dtype="<u4")) == c
                   for p, c in zip(pieces["ids"], pieces["ids_crc32"], strict=True))


def test_special_tokens_are_single_ids():
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    tok = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    enc = packing.encoding(os.path.join(folder, packing.VOCABULARY))
    for text in ("<|endoftext|>", "a  <|endoftext|>  b\n<|endoftext|><|endoftext|>", "<|endoftext|", "é<|endoftext|>'s"):
        assert enc.encode(text, allowed_special="all") == tok.encode(text, add_special_tokens=False).ids


def test_very_long_runs_of_spaces_and_line_breaks(spark):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    tok = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = [f"a{c * 1_100_000}b" for c in (" ", "\n")]
    packed = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    for doc_id, pieces in packed.toPandas().sort_values("piece").groupby("doc_id"):
        ids = np.array([*tok.encode(texts[doc_id], add_special_tokens=False).ids, packing.END_ID], dtype="<u4")
        assert [zlib.crc32(ids[a:a + n]) for a, n in zip(pieces["start"], pieces["length"], strict=True)] == list(
            pieces["ids_crc32"])
        assert pieces["length"].sum() == len(ids)


def test_packing_fills_sequences_without_gaps(docs):
    got = packing.pack_documents(docs).toPandas().sort_values(["sequence_id", "offset"])
    filled = got.groupby("sequence_id")["length"]
    assert (filled.cumsum() - got["length"] == got["offset"]).all() and filled.sum().max() <= 1024
    assert filled.ngroups <= -(-got["length"].sum() // 1024) + 1


def test_fullest_combination_against_all_subsets():
    for lengths in ([7, 5, 4, 4, 3], [9, 8, 8, 2], [6, 6, 6], [10, 1, 1, 1], [3]):
        chosen = packing.fullest(dict(Counter(lengths)), 12)
        rest = sorted(lengths)[:-1]
        best = max(sum(c) for k in range(len(rest) + 1) for c in itertools.combinations(rest, k)
                   if sum(c) + max(lengths) <= 12)
        assert sum(chosen) == best + max(lengths) and not Counter(chosen) - Counter(lengths)


def test_plan_places_every_piece_once():
    counts = {1024: 3, 700: 10, 324: 9, 100: 50, 1: 7}
    seen = Counter()
    for length, first, last, *_ in packing.plan(counts, 1024):
        seen.update((length, i) for i in range(first, last + 1))
    assert seen == Counter({(n, i): 1 for n, c in counts.items() for i in range(c)})
