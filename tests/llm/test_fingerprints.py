"""Fingerprints: equality, order independence, increments and likeness."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from souklake.llm.fingerprints import combined, fingerprints, likeness


def by_id(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumn("fingerprint", F.lit(0)).withColumn("row", F.lit(0))
    return fingerprints(docs.repartition(3))


def test_equal_texts_and_paragraphs_in_any_order(spark):
    rows = [(1, "One thing. Two.\nThree"), (2, "One thing. Two.\nThree"), (3, "Two.\nOne thing. Three"), (4, "b\na\n"), (5, "a\nb\n"), (6, "a\nb\nb\n"),
            (7, None), (8, ""), (None, "a\nb\n"), (9, "a\nb\n"), (9, "a\nb\n")]
    got = [(r[0], r[1]) for r in by_id(spark, rows).collect()]
    f = dict(got)
    assert len(got) == len(rows) and f[1] == f[2] != f[3]
    assert f[4] == f[5] == f[9] == f[None] != f[6]
    assert f[7] == f[8] == "0" * len(f[1])
    assert by_id(spark, []).collect() == []


def test_equal_exactly_when_the_paragraphs_are(spark):
    r = random.Random(5)
    texts = ["", "A\nB", "B\nA", "...abc", "abc", "?!", "\n", "\n\n", "x" * 100_000, "." * 1_000_000, "." * 999_999, "a" * 32 + "b", "a" * 32 + "\nb"]
    texts += ["".join(r.choice("a.\n\n") for _ in range(r.randrange(7))) for _ in range(300)]
    prints = dict(by_id(spark, list(enumerate(texts))).collect())
    paragraphs = [tuple(sorted((t[:-1] if t.endswith("\n") else t).split("\n"))) if t else () for t in texts]
    pairs = {(p, prints[i]) for i, p in enumerate(paragraphs)}
    assert len(pairs) == len(set(paragraphs)) == len(set(prints.values()))


def test_add_and_remove_paragraphs(spark):
    f = by_id(spark, [(1, "a\nb\n"), (2, "c. d\n"), (3, "a\nb\nc. d\n")]).groupBy().pivot("doc_id", [1, 2, 3]).agg(F.first("fingerprint")).toDF("a", "b", "ab")
    row = f.select("*", combined(F.col("a"), F.col("b")).alias("sum"), combined(F.col("ab"), F.col("b"), -1).alias("rest")).first()
    assert row["sum"] == row["ab"] and row["rest"] == row["a"]


def test_likeness_follows_the_shared_part(spark):
    r = random.Random(3)
    rows, expected = [], {}
    for i in range(0, 400, 2):
        n, share = r.choice([10, 50, 400]), r.choice([0.0, 0.5, 0.9])
        parts = [f"{r.getrandbits(60)}\n" for _ in range(n)]
        kept = int(n * share)
        rows += [(i, "".join(parts)), (i + 1, "".join(parts[:kept] + [f"{r.getrandbits(60)}\n" for _ in range(n - kept)]))]
        expected[i] = share
    f = by_id(spark, rows)
    pairs = f.alias("a").join(f.alias("b"), F.expr("a.doc_id = b.doc_id - 1 and a.doc_id % 2 = 0"))
    got = pairs.select("a.doc_id", likeness(F.col("a.fingerprint"), F.col("b.fingerprint")).alias("x")).collect()
    for share, off in ((0.0, 0.15), (0.5, 0.05), (0.9, 0.02)):
        same = [x.x for x in got if expected[x.doc_id] == share]
        assert abs(sum(same) / len(same) - share) < off and all(0 <= x <= 1 for x in same)
