"""Near-duplicate groups against all pairs of full shingle sets."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from souklake.llm import near_duplicates as nd
from souklake.llm.hashing import shingle_sets

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def shingles(text):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(docs):
    sets = {i: shingles(t) for i, t in docs}
    up = {i: i for i in sets}

    def root(x):
        while up[x] != x:
            x = up[x]
        return x

    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                up[b] = a
    return {i: (len(sets[i]), root(i), root(i) == i) for i in sets}


def made_up_documents(seed):
    """Groups of random texts with changed words, around and over the limit."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdeéXY") for _ in range(r.randrange(1, 7)))
    texts = ["", None, " \n\t", "One two", "one  TWO", "one two three four five", " ", "É", "é"]
    for _ in range(14):
        base = [word() for _ in range(r.choice([6, 12, 40, 150, 1500]))]
        for _ in range(r.choice([1, 2, 5, 25])):
            copy = list(base)
            for _ in range(r.randrange(0, 1 + len(base) // 18)):
                copy[r.randrange(len(copy))] = word()
            texts.append(r.choice([" ", "\n", " \r\n"]).join(copy))
    ids = r.sample(range(10_000), len(texts))
    return list(zip(ids, texts))


def test_groups_match_all_pairs(spark):
    for seed in (1, 2):
        docs = made_up_documents(seed)
        frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as kept", "2 as id").repartition(4)
        got = {x.doc_id: (x.n_shingles, x.component_id, x.kept) for x in nd.near_duplicates(frame).collect()}
        assert got == brute(docs)


def test_large_keys_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 7)
    docs = made_up_documents(3)
    got = nd.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id, x.kept) for x in got} == brute(docs)


def test_missing_ids_repeated_rows_and_no_rows(spark):
    text = "one two three four five six"
    rows = nd.near_duplicates(spark.createDataFrame([(None, text), (2, text), (2, text), (1, text), (3, None)], "doc_id int, text string")).collect()
    assert sorted((str(x.doc_id), x.component_id, x.kept) for x in rows) == [
        ("1", 1, True), ("2", 1, False), ("2", 1, False), ("3", 3, True), ("None", None, True)]
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_sketches_estimate_the_similarity():
    r = random.Random(5)
    for size in (30, 400, 5000):
        off = []
        for _ in range(60):
            base = [str(r.random()) for _ in range(size)]
            copy = list(base)
            for _ in range(max(1, size // 33)):
                copy[r.randrange(size)] = "x"
            texts = pa.array([" ".join(base), " ".join(copy)])
            a, b = shingles(texts[0].as_py()), shingles(texts[1].as_py())
            prints = nd._fingerprints(texts, 5)
            sketches = np.frombuffer(b"".join(prints["sketch"].to_pylist()), np.uint64).reshape(2, -1)
            got = nd.estimate(prints["n_shingles"].to_numpy(), prints["samples"].to_numpy(), sketches, 0, np.array([1]))[0]
            off.append(got - len(a & b) / len(a | b))
            assert np.diff(shingle_sets(texts)[1]).tolist() == [len(a), len(b)]
        assert np.std(off) < nd.MARGIN / 3.5 and max(map(abs, off)) < nd.MARGIN + 3 / (2 * size)


def test_margin_covers_estimates_of_very_long_texts():
    r, n, off = np.random.default_rng(6), 60_000, []
    for _ in range(100):
        base = r.integers(0, 1 << 60, n)
        copy = base.copy()
        copy[r.choice(n, n // 35, replace=False)] = r.integers(0, 1 << 60, n // 35)
        texts = pa.array([" ".join(map(str, x.tolist())) for x in (base, copy)])
        a, b = (set(shingle_sets(texts.slice(k, 1))[0].tolist()) for k in (0, 1))
        prints = nd._fingerprints(texts, 5)
        sketches = np.frombuffer(b"".join(prints["sketch"].to_pylist()), np.uint64).reshape(2, -1)
        got = nd.estimate(prints["n_shingles"].to_numpy(), prints["samples"].to_numpy(), sketches, 0, np.array([1]))[0]
        off.append(got - len(a & b) / len(a | b))
    assert np.std(off) < nd.margin(n, n) / 4
