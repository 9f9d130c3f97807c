"""Benchmark passages against a plain search for every run of words."""

from __future__ import annotations

import hashlib
import random
import re

from souklake.llm import jobs
from souklake.llm.benchmark_hits import find_passages, without_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute(text, items):
    own, hit, names = words(text), set(), set()
    for item, other in items:
        other = words(other)
        n = min(10, len(other))
        runs = {tuple(other[i : i + n]) for i in range(len(other) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i : i + n]) in runs:
                hit.update(range(i, i + n))
                names.add(str(item))
    return len(own), len(hit), sorted(names)


def odd_rows(r):
    phrase = lambda n: " ".join(r.choice(["a", "B", "é", "x1", "İ", "\U0001f600", "ab"]) for _ in range(n))
    items = [(i, phrase(r.choice([1, 4, 10, 11, 25]) if i else 4)) for i in range(12)]
    items += [(20, None), (21, ""), (22, "?!"), (3, items[3][1]), (23, items[3][1]), (24, phrase(12) + " " + items[4][1])]
    texts = [None, "", " .", items[1][1].upper(), items[2][1][:-1]]
    for _ in range(150):
        parts = [phrase(r.choice([0, 3, 30])) for _ in range(3)] + [(r.choice(items)[1] or "") for _ in range(r.choice([0, 1, 2]))]
        r.shuffle(parts)
        texts.append(r.choice([" ", ", ", "\n\x85"]).join(parts))
    return items, texts


def test_equals_plain_search(spark, tmp_path):
    items, texts = odd_rows(random.Random(3))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as n_hit", "2 as row", "3 as found")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = {i: brute(t, items) for i, t in enumerate(texts)}
    assert any(w[1] for w in want.values()) and not all(w[1] for w in want.values())
    for block in (1 << 20, 60):  # the second takes several passes
        got = find_passages(docs, benchmark, block=block)
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got.collect()} == want
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in jobs.benchmark_contamination(spark, str(tmp_path)).collect()}
    assert got == {i: (n, h, len(x), hashlib.sha256(",".join(x).encode()).hexdigest(), h > 0) for i, (n, h, x) in want.items()}


def test_cutting_and_dropping(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"Before, {passage.upper()}! After.", 7), (1, "clean", 7), (None, None, None), (4, passage, 8)],
                                 "doc_id int, text string, n_words int")
    benchmark = spark.createDataFrame([(None, passage)], "item_id int, text string")
    cut = sorted(map(tuple, without_passages(docs, benchmark).collect()), key=repr)
    assert cut == sorted([(1, "Before, ! After.", 7), (1, "clean", 7), (None, None, None), (4, "", 8)], key=repr)
    assert sorted(map(tuple, without_passages(docs, benchmark, drop=True).collect()), key=repr) == sorted([(1, "clean", 7), (None, None, None)], key=repr)
    assert find_passages(docs, benchmark).where("n_hit > 0 and size(items) = 0").count() == 2
    assert find_passages(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert find_passages(docs.limit(0), benchmark).count() == 0


def test_very_long_text(spark):
    filler, passage = "lorem " * 400_000, " ".join(f"w{i}" for i in range(15))
    docs = spark.createDataFrame([(1, filler + passage + " " + filler), (2, "é" * 2_000_000)], "doc_id int, text string")
    found = {r.doc_id: (r.n_words, r.n_hit) for r in find_passages(docs, spark.createDataFrame([(5, passage)], "item_id int, text string")).collect()}
    assert found == {1: (800_015, 15), 2: (1, 0)}
