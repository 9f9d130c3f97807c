"""Vector codes against a plain version that always searches whole codebooks."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np

from souklake.llm import jobs, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(rows, parts=16, entries=64, rounds=2):
    kept = sorted((i, [math.floor(256 * x) for x in v], y) for i, v, y in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def assign():
        return [[min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(books[p])) for p, x in enumerate(c)] for c in cut]

    for _ in range(rounds):
        members = defaultdict(list)
        for c, found in zip(cut, assign()):
            for p, (_, k) in enumerate(found):
                members[p, k].append(c[p])
        for (p, k), xs in members.items():
            books[p][k] = [sum(x) // len(xs) for x in zip(*xs)]
    sha = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    found = assign()
    by_label = defaultdict(int)
    for (_, _, y), f in zip(kept, found):
        by_label[y] += sum(d for d, _ in f)
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f), by_label[y], sha) for (i, _, y), f in zip(kept, found)}


def rows_of(n, r):
    rows = [(i * 3, [float(np.float32(r.choice([r.gauss(0, 0.1), 0.0, -0.00390625]))) for _ in range(32)], r.choice([1, 2, None])) for i in range(n)]
    rows += [(10_001, None, 1), (10_002, [None] + [0.0] * 31, 1), (10_003, [math.nan] + [0.0] * 31, 2), (10_004, [-math.inf] + [0.0] * 31, 2)]
    rows += [(20_000 + i, rows[5][1], None) for i in range(5)]
    r.shuffle(rows)
    return rows


def test_equals_whole_searches(spark, tmp_path):
    for n, seed in ((300, 1), (20, 2)):
        rows = rows_of(n, random.Random(seed))
        spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as code", "2 as id", "3 as v").write.parquet(f"{tmp_path}/{n}/embeddings.parquet")
        got = {r.vec_id: tuple(r)[1:] for r in jobs.compressed_embeddings(spark, f"{tmp_path}/{n}").collect()}
        assert got == brute(rows)


def test_codes_stand_for_close_vectors(spark, mid_dir):
    vectors = spark.read.parquet(f"{mid_dir}/embeddings.parquet")
    coded, books = vector_codes.compress(vectors)
    back = vector_codes.decoded(coded, books).join(vectors.withColumnRenamed("vec_id", "id"), "id").select("vector", "embedding").toPandas()
    a, b = np.stack(back["vector"]), np.stack(back["embedding"])
    assert ((a - b) ** 2).sum() < 0.35 * ((b - b.mean(0)) ** 2).sum()


def test_empty_repeated_and_null_rows(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.compressed_embeddings(spark, str(tmp_path)).collect() == []
    rows = spark.createDataFrame([(None, [1.0] * 16, None), (1, [2.0] * 16, 1), (1, [2.0] * 16, 1)], SCHEMA)
    coded, _ = vector_codes.compress(rows)
    assert sorted((r.id or 0, r.codes[0], sum(r.errors)) for r in coded.collect()) == [(0, 2, 0), (1, 0, 0), (1, 0, 0)]
