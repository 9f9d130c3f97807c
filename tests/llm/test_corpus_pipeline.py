"""Stages of the corpus pipeline on rows that share an id or have none."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_one_row_of_each_group_stays(spark):
    texts = [" ".join(f"{letter}{i}" for i in range(200)) for letter in "abcd"]
    rows = [(1, texts[0]), (1, texts[0]), (None, texts[1]), (None, texts[1]), (2, texts[1]), (3, texts[2]), (3, texts[3]), (None, None)]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id int, text string, n_chars int").repartition(3)
    once = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r.text or "" for r in once.collect()) == ["", *texts]
    assert sorted(r.text or "" for r in corpus_pipeline.cut_repeats(spark, once, "").collect()) == ["", *texts]


def test_stages_keep_clashing_columns(spark, small_dir):
    extra = ["label", "score", "n_removed", "n_replaced", "kept_bytes", "row", "id", "spans"]
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("*", *[F.concat(F.lit(c), F.col("doc_id").cast("string")).alias(c) for c in extra])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert 0.5 * docs.count() < len(rows) and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in extra), name


def test_whole_run(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    full = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert full.where("n != end or n > 2048").count() == 0 < full.count()
