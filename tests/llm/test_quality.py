"""Word statistics against plain Python, and the compression bands on clear cases."""

from __future__ import annotations

import random
import re
from collections import Counter

from souklake.llm.quality import judge

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text):
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(runs)
    covered = {i + k for i, r in enumerate(runs) if seen[r] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    n = len(words)
    return n, sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered), n < 50 or 100 * len(covered) > 50 * n


def test_statistics(spark):
    r = random.Random(1)
    texts = [None, "", "\n\n", " a", "a b c a b c", "a\na\r\na\n a\na", "é€\U0001f600 x", "\x85 \x1f", "x\n" * 70]
    for _ in range(300):
        texts.append("".join(r.choice(["a", "b", "é", "#", "<", " ", " ", "\n", "\t", "word "]) for _ in range(r.choice([3, 40, 600]))))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").selectExpr("*", "1 as id", "2 as kept")
    got = {x.doc_id: tuple(x)[1:7] for x in judge(docs).collect()}
    assert got == {i: brute(t) for i, t in enumerate(texts)}
    assert judge(docs.limit(0)).collect() == []


def test_bands_keep_prose_and_reject_repetition_and_noise(spark, mid_dir):
    r = random.Random(2)
    prose = [x.text for x in spark.read.parquet(f"{mid_dir}/documents.parquet").join(spark.read.parquet(f"{mid_dir}/labels.parquet"), "doc_id").where(
        "quality = 1").collect()]
    noise = ["".join(chr(r.randrange(33, 127)) + " " * (r.random() < 0.2) for _ in range(1500)) for _ in range(5)]
    looped = [" ".join(f"{w}{i % 7}" for i, w in enumerate("one two three four five six".split() * 60)) for _ in range(5)]
    stretch = [" ".join(prose)[:20_000] + " " + "=" * 9_000]
    ending = [" ".join(prose).encode()[: 4096 * n].decode(errors="ignore") + "=" * 4000 for n in (1, 2, 3)]
    docs = spark.createDataFrame([(k, t) for k, ts in enumerate((prose, noise, looped, stretch, ending)) for t in ts], "doc_id int, text string")
    kept = {(x.doc_id, x.kept): x["count"] for x in judge(docs).where("n_words >= 50").groupBy("doc_id", "kept").count().collect()}
    assert (0, False) not in kept and {k for k in kept if k[0]} == {(1, False), (2, False), (3, False), (4, False)}
