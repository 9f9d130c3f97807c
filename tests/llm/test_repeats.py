"""Removal of repeated passages against a dictionary of all strings."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from souklake.llm.jobs import documents_without_repeats
from souklake.llm.repeats import readable, remove_repeats


def brute(texts: list[str | None], length: int) -> list[tuple[bytes, int, int]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((kept, sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))))
    return out


def made_up_texts(seed: int) -> list[str | None]:
    """Random texts that share pieces, with changed characters, at random places."""
    r = random.Random(seed)
    letters = "abcdeé ü\n"
    piece = lambda n: "".join(r.choice(letters) for _ in range(n))
    pool = [piece(r.randrange(60, 500)) for _ in range(6)]
    texts: list[str | None] = [None, "", "short", "a" * 700, "ab" * 300]
    for _ in range(60):
        t = ""
        for _ in range(r.randrange(1, 5)):
            p = r.choice(pool)
            a = r.randrange(len(p))
            p = r.choice([p, p[a:], p[:a], p[:a] + "#" + p[a + 1 :]])
            t += p + piece(r.randrange(0, 80))
        texts.append(t)
    texts += texts[10:14] + [pool[0] * 3]
    return texts


@pytest.mark.parametrize(("seed", "length"), [(1, 100), (2, 100), (3, 60), (4, 400)])
def test_removes_exactly_the_bytes_of_repeated_strings(spark, seed, length):
    texts = made_up_texts(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept_bytes string").repartition(3)
    rows = {r.doc_id: (bytes(r.kept_bytes), r.n_removed, r.n_spans) for r in remove_repeats(docs, length=length).collect()}
    assert [rows[i] for i in range(len(texts))] == brute(texts, length)


def test_repeated_and_missing_ids(spark):
    a, b = "".join(map(str, range(200))), "".join(map(str, range(900, 1100)))
    docs = spark.createDataFrame([(1, a), (1, a), (None, b), (2, "x" + b), (2, "other")], "doc_id int, text string")
    rows = sorted((str(r.doc_id), r.n_removed, bytes(r.kept_bytes)) for r in remove_repeats(docs, length=100).collect())
    assert rows == [("1", len(a), b""), ("1", len(a), b""), ("2", 0, b"other"), ("2", len(b), b"x"), ("None", len(b), b"")]


def test_empty_table_and_readable_bytes(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    cut = spark.createDataFrame([(bytearray("é".encode()[1:] + b"ab"),), (None,)], "kept binary")
    assert [r[0] for r in cut.select(readable(cut.kept)).collect()] == ["ab", None]


def test_passages_of_many_short_words(spark):
    r = random.Random(7)
    word = lambda: "".join(r.choice("abcdefghé") for _ in range(r.randrange(3, 6)))
    some = lambda n: [word() for _ in range(n)]
    long, short, wide = some(51), some(40), ["".join(some(30)) for _ in range(5)]
    parts = [(a, p, b) for p in (long, short, wide) for a, b in ((some(90), some(70)), (some(20), some(30)))]
    docs = spark.createDataFrame([(i, " \n"[i % 2].join(a + p + b)) for i, (a, p, b) in enumerate(parts)] + [(6, None), (7, " ")], "doc_id int, text string")
    kept = {x.doc_id: bytes(x.kept_bytes).decode(errors="ignore").split() for x in remove_repeats(docs, words=51).collect()}
    for i, (a, p, b) in enumerate(parts):
        rest = len(a + b) + (len(p) if p is short else 0)
        assert rest - 2 <= len(kept[i]) <= rest + 1 and kept[i][:10] == a[:10] and kept[i][-10:] == b[-10:]
    assert kept[6] == kept[7] == []


def test_documents_come_with_their_remaining_text(spark, tmp_path):
    passage = " ".join(f"word{i}" for i in range(90))  # texts made up for the test
    rows = [("a", f"first {passage}"), ("b", f"{passage} last"), ("c", "short"), ("d", None)]
    spark.createDataFrame(rows, "doc_id string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r.text for r in documents_without_repeats(spark, str(tmp_path)).collect()}
    assert {k: v and v.strip() for k, v in found.items()} == {"a": "first", "b": "last", "c": "short", "d": None}
