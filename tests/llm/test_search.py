"""Licenses, neighbours, near-duplicates, leaks and chats against brute force on rows made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rankflow.llm import chat, decontamination, licenses, neighbours, simhash
from rankflow.llm.components import components

LOWER = str.maketrans(simhash.UPPER, simhash.LOWER)


def texts(spark, values, ids=None):
    rows = [(ids[i] if ids else i, t, "clash") for i, t in enumerate(values)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, component string")


def test_license_phrases_and_notices(spark):
    mit = licenses.NOTICES[0][1]
    values = [None, "", "Under the MIT-license, under the mit\nlicense", "cc by", "É cc BY nc. cc by nc cc by nc!",
              mit.replace("free of charge", "without any fee"), "apache license version 2 " * 3000,
              "under thé mit license"]
    rows = licenses.license_spans(texts(spark, [*values, values[2]], [*range(len(values)), 2])).collect()
    assert sorted(r["id"] for r in rows) == sorted([*range(len(values)), 2])
    got = {r["id"]: r for r in rows}
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for i, text in enumerate(values):
        ws = word.findall((text or "").translate(LOWER))
        want = sorted((at, label) for label, phrase in licenses.PHRASES for p in [phrase.split()]
                      for at in range(len(ws)) if ws[at:at + len(p)] == p)
        spans = got[i]["spans"]
        assert got[i]["n_words"] == len(ws)
        assert sorted((s["first_word"], s["label"]) for s in spans if s["phrase"]) == want
    assert [s["label"] for s in got[5]["spans"]] == ["mit"] and got[5]["spans"][0]["share"] < 1
    assert licenses.license_spans(texts(spark, ["x"]).limit(0)).count() == 0


def test_short_license_statements(spark):
    given = {"This work is licensed under the GNU General Public License, version 3.": {"gpl"},
             "Released under the terms of the GNU GPL.": {"gpl"},
             "This work is licensed under the GNU Lesser General Public License.": {"lgpl"},
             "Used under the terms of the GNU Affero General Public License": {"agpl"},
             "This text is under CC BY-SA 4.0": {"cc-by-sa"}, "This text is dedicated to the public domain under CC0":
             {"cc0"}, "This law is in the public domain under some conditions": set(),
             "The GNU General Public License was first published in 1989.": set()}
    rows = licenses.license_spans(texts(spark, list(given))).collect()
    assert {r["id"]: {s["label"] for s in r["spans"]} for r in rows} == dict(enumerate(given.values()))
    assert not any(s["phrase"] for r in rows for s in r["spans"])


def test_licenses_of_like_wording_are_told_apart(spark):
    start = "This work is licensed under a Creative Commons Attribution"
    notice = dict(reversed(licenses.NOTICES))
    apache, gpl, granted = notice["apache-2"], notice["gpl"], notice["mit"]
    given = {f"{start} 4.0 International License": {"cc-by"}, f"{start} 3.0 Unported License": {"cc-by"},
             f"{start}.": {"cc-by"}, f"{start}-NonCommercial 4.0 International License": {"cc-by-nc"},
             f"{start}-Non-Commercial 4.0 License": {"cc-by-nc"},
             f"{start}-ShareAlike 4.0 International License": {"cc-by-sa"},
             f"{start}-NoDerivatives 4.0 International License": {"cc-by-nd"},
             f"{start}-NonCommercial-ShareAlike 4.0 International License": {"cc-by-nc-sa"},
             f"{start}-NonCommercial-NoDerivatives 4.0 International License": {"cc-by-nc-nd"},
             gpl: {"gpl"}, gpl.replace("GNU", "GNU Affero"): {"agpl"},
             gpl.replace("GNU", "GNU Lesser").replace("program", "library"): {"lgpl"},
             granted: {"mit"}, granted.replace("deal in", "deal with"): {"ncsa"}, notice["isc"]: {"isc"},
             notice["isc"].split(", provided")[0]: set(),
             "To the extent possible under law, Ann Example has waived all copyright and related or neighboring rights "
             "to Example Songs.": {"cc0"},
             apache: {"apache-2"}, apache.replace("Apache", "Educational Community"): set()}
    rows = licenses.license_spans(texts(spark, list(given))).collect()
    assert {r["id"]: {s["label"] for s in r["spans"]} for r in rows} == dict(enumerate(given.values()))


def test_neighbours_against_all_products(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((700, 24)).round(3)
    x[100:160] = x[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None, *[1.0] * 23]), (904, [1.0]),
           (None, [1.0] * 24)]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    got = neighbours.nearest(df, F.col("vec_id") % 20 == 0, 10).toPandas()
    hits = 0
    for q in range(0, 700, 20):
        score = x @ x[q]
        score[q] = -np.inf
        want = np.lexsort((np.arange(700), -score))[:10]
        mine = got[got["query_id"] == q].sort_values("rank")
        assert np.allclose(mine["score"], score[mine["vec_id"]]) and list(mine["rank"]) == list(range(1, 11))
        hits += len(set(want) & set(mine["vec_id"]))
    assert hits >= 0.98 * 350
    assert set(got["query_id"]) == set(range(0, 700, 20))
    few = neighbours.nearest(df.where("vec_id < 3 or vec_id > 899"), F.col("vec_id") == 0, 10)
    assert few.count() == 2
    repeated = df.where("vec_id < 3").unionByName(df.where("vec_id = 0"))
    assert neighbours.nearest(repeated, F.col("vec_id") == 0, 10).count() == 2
    assert neighbours.nearest(df.limit(0), F.col("vec_id") == 0, 10).count() == 0


@pytest.mark.parametrize("radius", [1, 2])
def test_some_mask_avoids_any_bits_within_the_radius(radius):
    for masks in (simhash.covering_masks(radius), simhash.narrow_masks(radius)):
        assert all(any(not any(m >> i & 1 for i in bits) for m in masks)
                   for bits in itertools.combinations(range(64), radius))


def fingerprint(text):
    ws = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    runs = [" ".join(ws[i:i + 3]) for i in range(max(1, len(ws) - 2))] if ws else []
    h = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_near_duplicates_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET", 8)  # sends the group of near copies to the narrow tables
    rnd = random.Random(2)
    base = [f"w{rnd.randrange(900)}" for _ in range(300)]
    copies = []
    for i in range(120):
        copy = list(base)
        copy[rnd.randrange(300)] = f"x{i}"
        copies.append(" ".join(copy))
    values = [None, "", "  ", "One", "one", "one two", *copies, copies[0], "unlike " * 9, "É é"]
    got = simhash.near_duplicates(texts(spark, values)).toPandas().set_index("id")
    prints = [fingerprint(t) for t in values]
    assert [int(x) & (1 << 64) - 1 for x in got["fp"].sort_index()] == prints
    near = [(a, b) for a, b in itertools.combinations(range(len(values)), 2)
            if (prints[a] ^ prints[b]).bit_count() <= 2]
    group, before = list(range(len(values))), None
    while group != before:
        before = list(group)
        for a, b in near:
            group[a] = group[b] = min(group[a], group[b])
    assert list(got["component"].sort_index()) == group
    assert len(set(group)) < 60


def test_one_document_of_each_group_stays(spark):
    docs = texts(spark, ["a b c", "a b c", "other words here", "kept without id", "other words here"],
                 [4, 2, 7, None, 7]).withColumn("id", F.lit(1)).withColumn("fp", F.lit(2))
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == [
        (0, "kept without id"), (2, "a b c"), (7, "other words here")]


def test_different_texts_under_one_id_are_grouped_apart(spark):
    docs = texts(spark, ["one text here", "another one entirely", "another one entirely", "one text here"],
                 [5, 5, 3, 8])
    got = sorted((r["id"], r["component"]) for r in simhash.near_duplicates(docs).collect())
    assert got == [(3, 3), (5, 3), (5, 5), (8, 5)]
    kept = sorted((r["doc_id"], r["text"]) for r in simhash.one_of_each_group(docs).collect())
    assert kept == [(3, "another one entirely"), (5, "one text here")]


def test_components_of_a_long_path(spark):
    path, loop = spark.range(1, 60).selectExpr("id u", "id + 1 v"), spark.range(100, 101).selectExpr("id u", "id v")
    edges = path.unionByName(loop)
    assert {(r["id"], r["component"]) for r in components(edges).collect()} == {(i, 1) for i in range(1, 61)}


def test_benchmark_items_in_documents(spark):
    rnd = random.Random(4)
    item = " ".join(f"q{rnd.randrange(500)}" for _ in range(60))
    near = item.split()
    near[30] = "changed"
    far = [w if i % 6 else "changed" for i, w in enumerate(item.split())]
    noise = " ".join(f"n{rnd.randrange(500)}" for _ in range(200))
    docs = texts(spark, [f"{noise} {item.upper()}, {noise}", f"{noise} {' '.join(near)}", " ".join(far), noise, None,
                         "", item[:40]])
    items = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "too short"), (None, "a b c d e f g h")],
                                  "item_id bigint, text string")
    got = sorted((r["doc_id"], r["item_id"], round(r["similarity"], 2), r["first_word"])
                 for r in decontamination.leaks(docs, items).collect())
    assert got == [(0, 1, 1.0, 200), (1, 1, 0.84, 200)]
    clean = decontamination.clean_documents(docs, items)
    assert clean.columns == docs.columns and sorted(r["doc_id"] for r in clean.collect()) == [2, 3, 4, 5, 6]
    assert decontamination.leaks(docs, items.limit(0)).count() == 0
    assert decontamination.clean_documents(docs, items.limit(0)).count() == 7


def test_short_benchmark_items_are_found_as_exact_copies():
    items = [(1, "Only three words."), (2, "four words are here"), (3, "..."), (4, "one two three four five six")]
    search = decontamination.ItemSearch(items)
    assert search.matches("only THREE words") == [(1, 1.0, 0, 2)]
    assert search.matches("a b four words are here, only three words; only three words") == [
        (1, 1.0, 6, 8), (2, 1.0, 2, 5)]
    assert search.matches("only three more words") == search.matches(None) == search.matches("...") == []
    assert decontamination.ItemSearch(items[:1]).matches("these are only three words here") == [(1, 1.0, 2, 4)]


def test_hamming_index_finds_all_within_the_radius():
    rnd = random.Random(6)
    prints = {i: rnd.getrandbits(64) for i in range(200)}
    index = decontamination.HammingIndex(prints, 21)
    for _ in range(50):
        fp = prints[rnd.randrange(200)]
        for bit in rnd.sample(range(64), rnd.randrange(22)):
            fp ^= 1 << bit
        assert index.near(fp) == [k for k, p in prints.items() if (p ^ fp).bit_count() <= 21]


def test_only_maximal_conversations_are_rendered(spark):
    # Invented chat turns.
    full = [("user", "hi"), ("assistant", "hello"), ("user", "bye")]
    logs = {1: full[:1], 2: full[:2], 3: full, 4: full, 5: [("user", "hi"), ("assistant", "other")],
            6: [(None, None)], 7: [("user", "<|im_end|>")]}
    rows = [(c, i, role, text) for c, turns in logs.items() for i, (role, text) in enumerate(turns)]
    df = spark.createDataFrame([*rows, rows[3], (None, 0, "user", "lost")],
                               "conv_id bigint, turn bigint, role string, text string")
    got = {r["conv_id"]: r["text"] for r in chat.transcripts(df).collect()}
    assert set(got) == {3, 5, 6, 7}
    assert got[3] == ("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
                      "<|im_start|>user\nbye<|im_end|>")
    assert got[7].count("<|im_end|>") == 1
    assert chat.transcripts(df.limit(0)).count() == 0
