"""Language identification: held-out accuracy and odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from souklake.llm.languages import identify, learn


def test_held_out_accuracy(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    held = F.expr("doc_id % 4 = 1")
    found = identify(docs.where(held & (F.length("text") > 100)), learn(docs.where(~held)))
    right, rows = found.select(F.count_if(F.col("language") == F.col("lang")), F.count("*")).first()
    assert rows > 150 and right >= 0.95 * rows


def test_odd_rows(spark):
    rows = [(1, "the cat sat on the mat and the dog", "en"), (2, "der Hund und die Katze sind nicht da", "de"), (3, None, "de"),
            (4, "123 !?", "en"), (5, "", None), (5, "the dog and the cat", None), (None, "der Hund und die Katze", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string").withColumn("score", F.lit("old"))
    got = [(r.doc_id, r.language) for r in identify(docs, learn(docs)).collect()]
    assert got == [(1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (5, "en"), (None, "de")]
    assert {r.language for r in identify(docs, {}).collect()} == {"und"}
    assert identify(docs.limit(0), learn(docs.limit(0))).collect() == []
