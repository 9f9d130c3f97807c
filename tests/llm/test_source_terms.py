"""Source comparison against plain Python over odd small texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from souklake.llm import jobs
from souklake.llm.source_terms import audit, sorted_pointers

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string"


def brute(rows, top=200):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or "")]
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
        groups[lang].add(source)
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= 3]

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        own = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum((own[s][t] - own[o][t]) ** 2 // own[o][t] for t in kept), o.encode()) for o in sources - {s}]
            terms = [(-((own[s][t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept if counts[lang, s][t] and own[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, i.decode(), -v, k) for k, (v, i) in enumerate(found, 1)}
    return out


def odd_rows(r):
    words = ["a", "B", "b", "é", "É", "\U0001f600", "￿", "x" * 8, "x" * 9, "x" * 16, "X" * 17, "y" * 70 + "a", "y" * 70 + "b", "don't", "r2d2"]
    words += ["".join(r.choice("abcdé") for _ in range(r.choice([2, 3, 9, 12]))) for _ in range(60)]
    rows = [(i, r.choice([" ", "\n", "-"]).join(r.choices(words, k=r.choice([0, 1, 5, 60]))), r.choice(["en", "de", None]), r.choice(["s1", "s2", "S1", None, "é"])) for i in range(200)]
    return rows + [(300, None, "en", "none"), (301, "", "fr", "s1"), (302, "rare", "fr", "s2"), (303, "alone", "it", "s1")] + [(304, "same same", "es", "s1")] * 3


def test_equals_plain_counts(spark, tmp_path):
    rows = odd_rows(random.Random(4))
    spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as term", "2 as n", "3 as docs").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = [tuple(r) for r in jobs.source_divergence(spark, str(tmp_path)).collect()]
    want = brute(rows)
    assert len(got) == len(set(got)) and set(got) == want
    few = [tuple(r) for r in audit(spark.createDataFrame(rows, SCHEMA), top=3).collect()]
    assert set(few) == brute(rows, 3)


def test_empty(spark):
    assert audit(spark.createDataFrame([], SCHEMA)).collect() == []


def test_pointer_order():
    r = random.Random(5)
    words = ["".join(r.choice("ab") for _ in range(r.choice([1, 7, 8, 9, 16, 17, 80]))).encode() for _ in range(500)]
    words += [b"a" * n for n in (63, 64, 65, 100_000, 100_000)] * 2
    data = np.frombuffer(b" ".join(words), np.uint8)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    order, first = sorted_pointers(data, ends - [len(w) for w in words], ends)
    assert [words[i] for i in order] == sorted(words)
    assert [words[i] for i in order[first]] == sorted(set(words))
    assert all(a < b or words[a] != words[b] for a, b in zip(order, order[1:]))
