"""From raw documents to tokens, in five stages.

Each stage is a function of the session, the documents that the stage before
it kept, and the folder of the tables. All but the last return the columns of
``documents``, whatever further columns they have. Rows that repeat an id are one document to every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import jobs
from basketry.llm.byte_bpe import encode_documents
from basketry.llm.decontamination import find_leaks
from basketry.llm.ngram_join import similar_documents
from basketry.llm.secrets import find_secrets, redact_secrets
from basketry.llm.text import read_table
from basketry.llm.toxicity import score_toxicity
from basketry.session import new_run_folder


def _without(spark: SparkSession, docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """``docs`` without the given ids, which are stored first so that the join knows their number."""
    folder = new_run_folder(spark, name)
    ids.select("doc_id").distinct().write.parquet(folder)
    return docs.join(spark.read.parquet(folder), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects."""
    scores = score_toxicity(docs, jobs.toxicity_model(spark, root))
    return _without(spark, docs, scores.filter("predicted = 1"), "toxic")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones."""
    return _without(spark, docs, similar_documents(docs).filter("doc_id != class_id"), "near-duplicates")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return _without(spark, docs, find_leaks(docs, read_table(spark, root, "benchmark")), "leaks")


def remove_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays, and ``n_chars`` follows where a text changes."""
    # The other columns travel as one, so that none of their names can clash.
    clean = redact_secrets(find_secrets(docs.select("doc_id", "text", F.struct("*").alias("row"))))
    same = F.col("text").eqNullSafe(F.col("row.text"))
    length = F.when(same, F.col("row")["n_chars"]).otherwise(F.length("text")) if "n_chars" in docs.columns else None
    changed = {"text": F.col("text"), "n_chars": length}
    return clean.select(*[changed.get(name, F.col("row")[name]).alias(name) for name in docs.columns])


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of each document, as little-endian 32-bit integers."""
    ids = encode_documents(docs, jobs.vocabulary())
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", remove_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``; each one's result is stored and read by the next."""
    folder = new_run_folder(spark, "pipeline")
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
