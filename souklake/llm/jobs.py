"""Jobs that apply the text operators to whole tables.

Each takes ``(spark, tables_dir)`` and reads ``documents`` (and ``labels``) there.
Tokenizer files lie in the folder that ``TOKENIZER_DIR`` names, unless a path is given.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souklake.llm import benchmark_hits, bpe, languages, near_duplicates, packing, private_data, quality, repeats, source_terms, toxicity, vector_codes
from souklake.llm.frames import stored

LABEL_ROWS = 4_000_000  # labels up to this number are sent to all tasks, else the join shuffles


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def tokenizer_text(path: str | None = None) -> str:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def fold(doc_id: Column, folds: int) -> Column:
    """A fixed share of documents, by the checksum of the id's text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-duplicate documents and mark the one to keep of each group."""
    return near_duplicates.near_duplicates(documents(spark, tables_dir))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics of each document, and whether it passes the quality rules."""
    return quality.judge(documents(spark, tables_dir))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without passages of 400 bytes that occur elsewhere: its
    ``text``, sizes and a digest of the remaining bytes."""
    cut = repeats.remove_repeats(documents(spark, tables_dir).select("doc_id", "text"))
    text = F.when(F.col("n_removed") > 0, repeats.readable(F.col("kept_bytes"))).otherwise(F.col("text"))
    return cut.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_removed", "n_spans",
                      F.sha2("kept_bytes", 256).alias("kept_sha256"), text.alias("text"))


def token_round_trip(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode each document and decode it again: number of tokens and digests of both."""
    vocabulary = bpe.Vocabulary(tokenizer_text(tokenizer))
    encoded = bpe.encode(documents(spark, tables_dir).select("doc_id", "text"), vocabulary).select("doc_id", "ids")
    return bpe.with_digests(encoded, vocabulary).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids_sha256", "decoded_sha256")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language with dictionaries learned on three quarters of them."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 4) == 2
    found = languages.identify(docs.drop("lang"), languages.learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score", "clear")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Place all documents' tokens in training sequences of 2048."""
    return packing.pack(documents(spark, tables_dir), tokenizer_text(tokenizer))


def labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` with the labels' ``toxic``, null where there is none."""
    labels = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("label"))
    return docs.join(F.broadcast(labels) if labels.count() <= LABEL_ROWS else labels, "doc_id", "left")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's toxicity with models trained on four fifths of the labels."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 5) == 0
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out)
    scored = toxicity.score_toxicity(labelled(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def pseudonym_key(spark: SparkSession) -> str:
    """The secret that the session's ``spark.souklake.pseudonymKey`` holds. Without it each run
    draws its own and forgets it: nobody can then link pseudonyms back, or across runs."""
    return spark.conf.get("spark.souklake.pseudonymKey", None) or secrets.token_hex(32)


def documents_with_pseudonyms(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """All documents with personal data replaced by pseudonyms."""
    return private_data.pseudonymise(documents(spark, tables_dir), key or pseudonym_key(spark))


def compressed_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code each embedding in 16 bytes, with its error and the error of all with its label."""
    coded, books = vector_codes.compress(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    code = F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    rows = coded.select("id", "label", code.alias("code"), F.aggregate("errors", F.lit(0).cast("long"), lambda a, b: a + b).alias("error"))
    # Read back from files, the sums have a known size, by which Spark picks the join.
    sums = stored(rows.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors").withColumnRenamed("label", "of")
    return rows.join(sums, F.col("label").eqNullSafe(F.col("of")), "left").select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(vector_codes.digest(books)).alias("codebooks_sha256"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of which items."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    found = benchmark_hits.find_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of each language differ from one another, and the words each prefers."""
    return source_terms.audit(documents(spark, tables_dir))
