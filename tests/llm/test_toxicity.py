"""Toxicity scores: word values against a plain count of all beginnings, and large tables."""

from __future__ import annotations

import random
from math import log

from pyspark.sql import functions as F

from souklake.llm import toxicity as tx


def brute(words):
    """Values of ``words[word] = (toxic, ordinary)`` from one table of all beginnings."""
    counts, after = {}, {}
    for word, tokens in words.items():
        for i in range(len(word) + 1):
            old = counts.get(word[:i], (0, 0, 0))
            counts[word[:i]] = (old[0] + tokens[0], old[1] + tokens[1], old[2] + 1)
    for begin, c in counts.items():
        if begin:
            old = after.get(begin[:-1], (0, 0))
            after[begin[:-1]] = (old[0] + (c[0] > 0), old[1] + (c[1] > 0))

    def chance(begin, k):
        up, kinds = counts[begin[:-1]], after[begin[:-1]][k]
        back = tx.DISCOUNT * kinds / up[k] if kinds else 1
        return max(counts[begin][k] - tx.DISCOUNT, 0) / max(up[k], 1) + back * counts[begin][2] / up[2]

    return {w: sum(log(chance(w[:i], 0) / chance(w[:i], 1)) for i in range(1, len(w) + 1)) for w in words}


def test_values_do_not_depend_on_the_parts(spark):
    r = random.Random(1)
    words = {"".join(r.choice("abéz\U00010400") for _ in range(r.randrange(1, 12))): (r.choice([0, 0, 1, 9]), r.choice([0, 1, 40])) for _ in range(900)}
    frame = spark.createDataFrame([(w, *c, sum(c)) for w, c in words.items()], "word string, toxic long, ordinary long, tokens long")
    expected = brute(words)
    for part in (40, 10_000):
        got = {x.word: x.value for x in tx.word_values(frame, part).collect()}
        assert got.keys() == expected.keys() and all(abs(got[w] - max(-tx.CLIP, min(tx.CLIP, v))) < 1e-5 for w, v in expected.items())


def test_features_do_not_depend_on_the_words_looked_up_without_a_join(spark):
    texts = spark.createDataFrame([(1, 1, "Aa b c c dd"), (2, 1, "dd"), (2, 1, "dd"), (3, 1, None), (4, 1, "1 _")], "a long, b long, text string")
    values = spark.createDataFrame([("aa", 9, 1.0), ("b", 8, -1.0), ("c", 7, 3.0), ("dd", 1, 2.0)], "word string, tokens long, value double")
    for frequent in (1, 2, 9):
        got = {r.a: r.x for r in tx.text_features(texts, values, frequent).collect()}
        assert got == {1: [8 / 5, 8 / 3, 3.0], 2: [2.0, 2 / 3, 2.0], 3: [0.0] * 3, 4: [0.0] * 3}


def test_finds_toxic_texts_when_very_many_beginnings_are_frequent(spark):
    """Texts made up for the test: 160,000 beginnings occur over 1000 times each, and one
    word, also made up, marks the toxic texts."""
    letters = "abcdefghijklmnopqrst"
    vocabulary = [a + b + c + d for a in letters for b in letters for c in letters for d in letters]
    counts = spark.createDataFrame([(w, 100, 1000, 1100) for w in vocabulary] + [("zorgl", 5000, 0, 5000)], "word string, toxic long, ordinary long, tokens long")
    value = {r.word: r.value for r in tx.word_values(counts).where(F.col("word").isin("zorgl", "abcd")).collect()}
    assert value["zorgl"] > 5 > 1 > abs(value["abcd"])


def test_scores_of_all_rows(spark):
    r = random.Random(2)
    plain = lambda: " ".join(r.choice(["stone", "river", "green", "walk", "seven"]) for _ in range(30))
    rows = [(i, plain() + " zorgl" * (i % 4 == 0), (i % 4 == 0) * 1 if i % 3 else None, "x") for i in range(600)] + [(None, None, None, "x"), (7, "", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, label int, score string")
    got = tx.score_toxicity(docs).collect()
    assert len(got) == len(rows) and all((x.score >= 0.5) == ("zorgl" in (x.text or "")) for x in got)
    assert tx.score_toxicity(docs.limit(0)).collect() == []


def test_only_the_calibration_sample_is_left_out_of_the_counts(spark, monkeypatch):
    counted = []
    monkeypatch.setattr(tx, "count_words", lambda docs, count=tx.count_words: counted.append(docs.where("label is not null").count()) or count(docs))
    docs = spark.range(2000).selectExpr("id as doc_id", "concat('word ', id % 7) as text", "int(id % 2) as label")
    tx.score_toxicity(docs, calibration_rows=20)
    assert 1950 < counted[0] < 2000


def test_words_are_read_to_their_end(spark):
    assert tx.WORD.findall("ab1abcdefghij_abcdefghijk") == ["ab", "abcdefghij", "abcdefghij", "fghijk"]
    for size in (11, 14, 15, 16, 29, 1000):
        word = "".join(chr(0x4E00 + i) for i in range(size))
        pieces = tx.WORD.findall(word)
        assert all(p == word[5 * i : 5 * i + 10] for i, p in enumerate(pieces)) and pieces[-1][-1] == word[-1]
    # Compounds made up for the test, which differ after their tenth letter only.
    rows = [(i, "a quiet " + "steinbruchsee" + ("zorgl" if i % 2 else "stelle"), i % 2 if i % 3 else None) for i in range(300)]
    got = tx.score_toxicity(spark.createDataFrame(rows, "doc_id int, text string, label int")).collect()
    assert len(got) == 300 and all((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in got)
