"""A corpus made ready for training: ``documents`` in, packed sequences out.

Stages run in order. Each reads what the one before has written, so a run can go on
from the last complete stage and no stage depends on machines that held earlier data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souklake.llm import jobs, near_duplicates, packing, private_data, repeats, toxicity
from souklake.llm.frames import settled, stored
from souklake.session import new_work_dir


def _apart(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with all but the ``used`` columns named by their place, so that none clashes
    with a column that an operator adds."""
    return docs.select(*[F.col(f"`{c}`").alias(c if c in used else f"_{k}") for k, c in enumerate(docs.columns)])


def _again(rows: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The columns of ``docs`` with their own names."""
    return rows.select(*[F.col(c if c in used else f"_{k}").alias(c) for k, c in enumerate(docs.columns)])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the documents that the models, trained on all labels, call toxic. Null and
    empty texts hold nothing toxic; repeated rows stay or go together."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = toxicity.score_toxicity(jobs.labelled(_apart(docs, "doc_id", "text"), labels))
    return _again(scored.where("score < 0.5"), docs, "doc_id", "text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates. Rows are told apart by a number, as
    some may share an id or have none. Null and empty texts all stay."""
    rows = stored(_apart(docs, "text").withColumn("row", F.monotonically_increasing_id()), "numbered")
    dropped = settled(lambda: near_duplicates.near_duplicates(rows, doc_id="row").where("not kept").select("row"), "dropped")
    return _again(rows.join(dropped, "row", "left_anti"), docs, "text")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of over 50 words, or of 400 bytes or more, that still occur in several
    places, and the documents of which nothing is left by that. Null and empty texts stay.
    Rows that are repeated in full lose all long passages, so drop near duplicates first."""
    used = ("doc_id", "text", "n_chars")
    cut = repeats.remove_repeats(_apart(docs, *used), words=51)
    text = F.when(F.col("n_removed") > 0, repeats.readable(F.col("kept_bytes"))).otherwise(F.col("text"))
    kept = cut.where("n_removed = 0 or length(kept_bytes) > 0").withColumn("text", text)
    return _again(kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)), docs, *used)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same format, with the session's secret
    ``spark.souklake.pseudonymKey`` or one of this run. Null and empty texts stay; repeated
    rows get equal pseudonyms."""
    return _again(private_data.pseudonymise(_apart(docs, "text"), jobs.pseudonym_key(spark)), docs, "text")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all tokens in sequences of 2048. Null and empty texts are one token that ends
    them; repeated rows are packed each for itself."""
    return packing.pack(docs, jobs.tokenizer_text())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result. Each stage's
    output is a Parquet folder under the session's shared work folder."""
    work = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
