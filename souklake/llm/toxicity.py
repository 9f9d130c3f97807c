"""Toxicity scores from two class-conditional Kneser-Ney models.

A word is read letter by letter, a long one in overlapping pieces up to its end, so
that each letter has some, but not too many, before it. Each class (toxic, ordinary) has its own counts of
the letters that follow a word's beginning, discounted as Kneser and Ney do; the
discounted mass falls back on continuation counts that both classes share: in how
many different words of the whole corpus a beginning goes on with the letter. A rare
or unknown word thus looks alike to both classes, while an insult, inflected or not,
is far more likely under one of them.

A text's score compares its length-normalised log-likelihoods under both classes,
over the whole text and over its most telling words. A logistic curve, fitted on
labelled texts that the counts have not seen, turns the differences into 0 to 1.

The counts grow with the corpus, so no worker holds them all. Words are dealt out in
alphabetical order: nearly all words with a common beginning are in one part, and only
the beginnings at the parts' ends are added up over all parts. Texts look up the most
frequent words in a table of fixed size, and a join finds all others.
"""

from __future__ import annotations

import re
from collections import Counter
from heapq import nlargest
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souklake.llm.frames import map_tables, packed, settled, stored, unpacked

DISCOUNT = 0.75
LONGEST = 10  # letters of a piece
LETTER = r"[^\W\d_]"
# Whole words of up to LONGEST letters. Of longer ones, a piece from every fifth letter on, the last one up to the word's end.
WORD = re.compile(rf"(?=({LETTER}{{1,{LONGEST}}}))(?:\1(?!{LETTER})|{LETTER}{{{LONGEST // 2}}})")
TELLING = 3  # words that are most likely toxic, taken together
CLIP = 25.0
PART = 200_000  # words in a part of the alphabet
FREQUENT = 200_000  # words that texts look up without a join
TEXTS = 1_000_000  # scores up to this number are sent to all tasks, else the join shuffles


def count_words(docs: DataFrame) -> DataFrame:
    """``docs(text, label)`` -> each word or piece of one, with its tokens in toxic, in ordinary and in all texts."""

    def count(batch: pa.RecordBatch) -> dict:
        seen = {1: Counter(), 0: Counter(), None: Counter()}
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
            seen[label].update(WORD.findall((text or "").lower()))
        words = list(seen[1] | seen[0] | seen[None])
        toxic, ordinary, other = (np.array([seen[k][w] for w in words], np.int64) for k in (1, 0, None))
        return {"word": pa.array(words, pa.string()), "toxic": pa.array(toxic), "ordinary": pa.array(ordinary), "tokens": pa.array(toxic + ordinary + other)}

    counts = map_tables(docs.select("text", "label"), count, "word string, toxic long, ordinary long, tokens long", 5000)
    return counts.groupBy("word").agg(*[F.sum(c).alias(c) for c in ("toxic", "ordinary", "tokens")])


def _beginnings(words: pa.Table) -> tuple[dict[str, list[int]], set[str]]:
    """For each beginning of the words its toxic and ordinary tokens, its different words,
    and the different letters that follow in toxic and in ordinary texts. Also the
    beginnings that other parts may share: letters that lead to one are not counted."""
    tree: dict[str, list[int]] = {}
    names = words["word"].to_pylist()
    for word, toxic, ordinary in zip(names, words["toxic"].to_pylist(), words["ordinary"].to_pylist()):
        for i in range(len(word) + 1):
            node = tree.setdefault(word[:i], [0, 0, 0, 0, 0])
            node[0] += toxic
            node[1] += ordinary
            node[2] += 1
    # The order of code points is that of UTF-8 bytes, by which the words were dealt out.
    ends = {word[:i] for word in (min(names), max(names)) for i in range(len(word) + 1)}
    for begin, node in tree.items():
        if begin not in ends:
            tree[begin[:-1]][3] += node[0] > 0
            tree[begin[:-1]][4] += node[1] > 0
    return tree, ends


def word_values(words: DataFrame, part: int = PART) -> DataFrame:
    """``words(word, toxic, ordinary, tokens)`` -> ``(word, tokens, value)``: by how much a
    word's log-likelihood is higher in toxic texts than in ordinary ones."""
    words = stored(words, "words")
    dealt = stored(words.repartitionByRange(words.count() // part + 1, "word").withColumn("part", F.spark_partition_id()), "parts")
    names = ["begin", "toxic", "ordinary", "words", "after_toxic", "after_ordinary"]

    def at_ends(table: pa.Table) -> pa.Table:
        tree, ends = _beginnings(table)
        return pa.table(dict(zip(names, zip(*[(b, *tree[b]) for b in sorted(ends)]))))

    partial = dealt.groupBy("part").applyInArrow(at_ends, "begin string, " + ", ".join(f"{n} long" for n in names[1:]))
    shared = {r[0]: list(r[1:]) for r in partial.groupBy("begin").agg(*[F.sum(n) for n in names[1:]]).collect()}
    for begin, node in shared.items():
        if begin:
            shared[begin[:-1]][3] += node[0] > 0
            shared[begin[:-1]][4] += node[1] > 0
    shared_everywhere = words.sparkSession.sparkContext.broadcast(shared)

    def values(table: pa.Table) -> pa.Table:
        tree, ends = _beginnings(table)
        tree.update((b, shared_everywhere.value[b]) for b in ends)
        known = {"": 0.0}
        for begin, node in tree.items():  # each after its own beginning
            if begin:
                up = tree[begin[:-1]]
                back = [DISCOUNT * k / n if k else 1.0 for n, k in zip(up[:2], up[3:])]
                chance = [max(c - DISCOUNT, 0) / max(n, 1) + b * node[2] / up[2] for c, n, b in zip(node[:2], up, back)]
                known[begin] = known[begin[:-1]] + log(chance[0] / chance[1])
        value = np.clip([known[w] for w in table["word"].to_pylist()], -CLIP, CLIP)
        # In steps of 2^-20, sums are exact, so they do not depend on the order of the words.
        return pa.table({"word": table["word"], "tokens": table["tokens"], "value": np.round(value * 2**20) / 2**20})

    return stored(dealt.groupBy("part").applyInArrow(values, "word string, tokens long, value double"), "values")


def text_features(texts: DataFrame, values: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """``texts(a, b, text, ...)``, where ``a`` and ``b`` identify the text -> for each
    different text ``x``: the mean value of all words, of the most telling ones, and the largest."""
    most = values.orderBy(F.desc("tokens"), "word").limit(frequent).select("word", "value").toArrow()
    common = texts.sparkSession.sparkContext.broadcast(dict(zip(*(c.to_pylist() for c in most.columns))))

    def look_up(batch: pa.RecordBatch) -> dict:
        known, rows = common.value.get, []
        for text in batch["text"].to_pylist():
            words = WORD.findall((text or "").lower())
            found = [known(w) for w in words]
            rare = [w for w, v in zip(words, found) if v is None]
            found = [v for v in found if v is not None] if rare else found
            rows.append((len(words), sum(found), nlargest(TELLING, found), rare))
        n, total, top, rare = zip(*rows)
        return {"a": batch["a"], "b": batch["b"], "n": pa.array(n, pa.int64()), "total": pa.array(total, pa.float64()),
                "top": pa.array(top, pa.list_(pa.float64())), "rare": pa.array(rare, pa.list_(pa.string()))}

    key = ["a", "b"]
    read = map_tables(texts.select(*key, "text"), look_up, "a long, b long, n long, total double, top array<double>, rare array<string>")
    read = stored(read.groupBy(*key).agg(F.any_value(F.struct("n", "total", "top", "rare")).alias("r")).select(*key, "r.*"), "read")
    top = lambda values: F.slice(F.sort_array(values, asc=False), 1, TELLING)
    rare = read.select(*key, F.explode("rare").alias("word")).join(values.select("word", "value"), "word").groupBy(*key).agg(
        F.sum("value").alias("more"), top(F.collect_list("value")).alias("others"))
    telling = top(F.concat("top", F.coalesce("others", F.array().cast("array<double>"))))
    both = read.join(rare, key, "left").select(*key, "n", (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"), telling.alias("top"))
    x = F.array(F.col("total") / F.col("n"), F.aggregate("top", F.lit(0.0), lambda s, v: s + v) / TELLING, F.get("top", F.lit(0)))
    return both.select(*key, F.when(F.col("n") > 0, x).otherwise(F.array(*[F.lit(0.0)] * 3)).alias("x"))


def fit(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, slightly held towards zero."""
    x = np.column_stack([np.ones(len(features)), features])
    w = np.zeros(x.shape[1])
    hold = np.diag([1e-6, 1.0, 0.01, 0.01])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + hold, x.T @ (p - labels) + hold @ w)
    return w


def _score(x: Column, weights: np.ndarray) -> Column:
    z = sum((float(w) * F.get(x, F.lit(i)) for i, w in enumerate(weights[1:])), F.lit(float(weights[0])))
    return 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), z))))


def score_toxicity(docs: DataFrame, label: str = "label", text: str = "text", doc_id: str = "doc_id", calibration_rows: int = 10_000) -> DataFrame:
    """Add ``score`` (0 to 1, higher is more likely toxic) to every row of ``docs``, whose
    ``label`` is 1 (toxic), 0 or null (unknown).

    Unlabelled texts add to the shared counts only. One labelled text in five, and
    about ``calibration_rows`` at most, fits the curve; all others are counted. Null and empty
    texts get the score of a text without telling words. Without both labels in the data
    every text scores 0.5 or the share of the one label. An input column ``score`` is
    replaced."""
    key = {"a": F.xxhash64(text), "b": F.xxhash64(text, F.lit(1))}
    place = F.pmod(F.xxhash64(F.col(doc_id).cast("string")), F.lit(1 << 30))
    texts = docs.select(F.col(text).alias("text"), F.when(F.col(label).isin(0, 1), F.col(label)).cast("int").alias("label"), place.alias("place"),
                        *[c.alias(k) for k, c in key.items()])

    def scored() -> DataFrame:
        n = texts.where("label is not null").count()
        held = F.col("place") < int((1 << 30) * min(1 / 5, calibration_rows / max(n, 1)))
        values = word_values(count_words(texts.withColumn("label", F.when(~held, F.col("label")))))
        features = stored(text_features(texts, values), "features")
        rows = sorted(texts.where(held & F.col("label").isNotNull()).select("a", "b", "label").join(features, ["a", "b"]).select("x", "label").collect())
        weights = fit(np.array([r.x for r in rows]), np.array([r.label for r in rows], float)) if rows else np.zeros(4)
        return features.select("a", "b", _score(F.col("x"), weights).alias("score"))

    scores = settled(scored, "scores")
    scores = F.broadcast(scores) if scores.count() <= TEXTS else scores
    return unpacked(packed(docs, **key).join(scores, ["a", "b"]), score=F.col("score"))
