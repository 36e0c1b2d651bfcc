"""The jobs over a data folder, column by column, against plain versions over the same rows.

The tables are the small folder with odd rows (nulls, repeated rows), together
with rows made up for what it lacks.
"""

from __future__ import annotations

import hashlib
import itertools
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from rankflow.llm import chat, decontamination, licenses, neighbours, secrets, sharding, simhash
from rankflow.sources.tables import read_table

AZ = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def docs(spark, odd):
    return [(r["doc_id"], r["text"] or "") for r in read_table(spark, odd, "documents").collect()]


def rows_of(df, columns):
    assert df.columns[:len(columns.split())] == columns.split()
    return Counter(tuple(r)[:len(columns.split())] for r in df.collect())


def test_document_shards(spark, odd, docs):
    got = sharding.document_shards(spark, odd).toPandas()
    assert Counter(zip(got["doc_id"], got["size"], got["text_crc32"], strict=True)) == Counter(
        (i, len(t.encode()) + 8, zlib.crc32(t.encode())) for i, t in docs)
    counts = got["shard"].value_counts()
    assert set(counts.index) == set(range(24)) and counts.max() - counts.min() <= 1
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in got.groupby("shard"))
    assert set(got["law"]) == {"rows"} and got["grown_shard"].isna().all()


def test_document_licenses(spark, odd, docs):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    want = Counter()
    for i, text in docs:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(AZ))
        at = sorted((k, label) for p, label in phrases.items() for n in [len(p.split())]
                    for k in range(len(words)) if words[k:k + n] == p.split())
        want[i, len(words), len(at), at[0][0] if at else None, at[-1][0] if at else None,
             ",".join(sorted({label for _, label in at}))] += 1
    df = licenses.document_licenses(spark, odd)
    assert rows_of(df, "doc_id n_words n_base first_word last_word base_labels") == want
    assert all(set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1
               for r in df.collect())


def test_embedding_neighbours(spark, odd):
    rows = [(r["vec_id"], r["embedding"]) for r in read_table(spark, odd, "embeddings").collect()]
    rows = [(i, e) for i, e in rows if e and None not in e and np.isfinite(e).all() and any(e)]
    ids, x = np.array([i for i, _ in rows]), np.array([e for _, e in rows], dtype=float)
    want = Counter()
    for q in {i for i in ids.tolist() if i % 20 == 0}:
        score = x @ x[ids == q][0]
        order = [k for k in np.lexsort((ids, -score)) if ids[k] != q][:20]
        want.update((q, n, int(ids[k]), round(float(score[k]), 12)) for n, k in enumerate(order, 1))
    df = neighbours.embedding_neighbours(spark, odd)
    assert df.columns == ["query_id", "rank", "vec_id", "score"]
    got = Counter((*tuple(r)[:3], round(r["score"], 12)) for r in df.collect())
    assert (got & want).total() >= 0.95 * want.total() and got.total() == want.total()


def test_document_components(spark, odd, docs):
    prints = []
    for _, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(AZ))
        runs = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        votes = np.zeros(64, dtype=int)
        for run in runs:
            h = np.array([xxhash.xxh64_intdigest(run.encode(), seed=42)], dtype=">u8")
            votes += np.unpackbits(h.view("uint8"))
        prints.append(int("".join("1" if 2 * v > len(runs) else "0" for v in votes), 2))
    group = [i for i, _ in docs]
    for a, b in itertools.combinations(range(len(docs)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert rows_of(simhash.document_components(spark, odd), "doc_id fingerprint component_id") == Counter(
        (i, f"{p:016x}", g) for (i, _), p, g in zip(docs, prints, group, strict=True))


def test_document_secrets(spark, odd, docs):
    patterns = [("assign", re.compile(r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                                      r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII), 2, 12),
                ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18), ("hex", re.compile(r"[0-9a-f]+"), 0, 16)]
    want = Counter()
    for i, text in docs:
        found = [(m.start(), k, m.end()) for k, (_, p, g, least) in enumerate(patterns)
                 for m in p.finditer(text) if len(m[g]) >= least]
        spans = ",".join(f"{patterns[k][0]}:{a}:{b}" for a, k, b in sorted(found))
        want[i, *(sum(f[1] == k for f in found) for k in range(3)), hashlib.sha256(spans.encode()).hexdigest()] += 1
    df = secrets.document_secrets(spark, odd)
    assert rows_of(df, "doc_id n_assign n_access n_hex base_sha256") == want
    assert sum(len(r["spans"].split(",")) for r in df.collect()) >= sum(sum(k[1:4]) * n for k, n in want.items())


def test_conversation_transcripts(spark, odd, tmp_path):
    logs = read_table(spark, odd, "conversations")
    # Made-up chats: the first is continued by the second, the third repeats the second.
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "bye")]
    made = [(-9, turns[:1]), (-8, turns), (-7, turns)]
    more = spark.createDataFrame([(c, k, role, text) for c, said in made for k, (role, text) in enumerate(said)],
                                 "conv_id bigint, turn int, role string, text string")
    logs.select("conv_id", "turn", "role", "text").unionByName(more).write.parquet(f"{tmp_path}/conversations.parquet")
    chats = {}
    for r in read_table(spark, str(tmp_path), "conversations").distinct().collect():
        if r["conv_id"] is not None:
            turn = (r["turn"] is not None, r["turn"] or 0, r["role"] or "", r["text"] or "")
            chats.setdefault(r["conv_id"], set()).add(turn)
    said = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in chats.items()}
    longer = {t[:k] for t in said.values() for k in range(1, len(t))}
    first = {t: min(c for c, other in said.items() if other == t) for t in set(said.values()) - longer}
    got = {r["conv_id"]: r["n_turns"] for r in chat.conversation_transcripts(spark, str(tmp_path)).collect()}
    assert got == {c: len(t) for t, c in first.items()} and -8 not in {-9, -7} & got.keys() and -8 in got


def data_folder(spark, path):
    """Documents with copies, a benchmark item and a key, all made up."""
    good = [" ".join(f"word{(i * 37 + k * k) % 991}" for k in range(80)) + "." for i in range(60)]
    item = " ".join(f"item{k}" for k in range(30))
    texts = [*good, *good[:5], f"{good[7]} {item}", f"{good[8]}\npassword = Zx9kQ2mN7pL4vT8w", None, ""]
    bad = ["!!! $$$ ### click click click\n" * 6 + str(i) for i in range(60)]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate([*texts, *bad])]
    tables = {"documents": (rows, "doc_id bigint, text string, lang string, source string, n_chars bigint"),
              "labels": ([(i, int(i < 60), 0) for i in [*range(60), *range(len(texts), len(rows))]],
                         "doc_id bigint, quality int, toxic int"),
              "benchmark": ([(1, item)], "item_id bigint, text string")}
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).write.parquet(f"{path}/{name}.parquet")
    return len(texts)


def test_pipeline_and_leaks(spark, tmp_path):
    n = data_folder(spark, tmp_path)
    leaks = decontamination.benchmark_leaks(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in leaks] == [(65, 1, 1.0, 80, 109)]
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    kept = set(packed["doc_id"])
    assert set(range(60)) <= kept <= set(range(n)) - {60, 61, 62, 63, 64, 65}  # no copies, no leak, nothing bad
    ends = packed["offset"] + packed["length"]
    assert ends.groupby(packed["sequence_id"]).max().equals(packed["length"].groupby(packed["sequence_id"]).sum())
    docs = read_table(spark, str(tmp_path), "documents")
    masked = corpus_pipeline.mask_secrets(spark, docs.where("doc_id = 66"), str(tmp_path)).first()
    assert "Zx9kQ2mN7pL4vT8w" not in masked["text"] and masked["n_chars"] == len(masked["text"])
