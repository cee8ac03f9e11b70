"""Corpus jobs over a folder of tables: each takes the session and the folder, and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import byte_bpe, decontamination, language, language_model, licenses, near_copies, ngram_join, secrets, spelling, toxicity, warc
from basketry.llm.text import fold, read_table, whole_text
from basketry.session import new_run_folder

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose five-word runs are at least 80% alike, with each document's number of links."""
    return ngram_join.similar_documents(read_table(spark, root, "documents"))


def group_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word runs are at least 85% alike, each with the one document to keep."""
    return near_copies.group_near_copies(read_table(spark, root, "documents"))


def group_spellings(spark: SparkSession, root: str) -> DataFrame:
    """The common words of all documents, each with the more frequent word that it may be a misspelling of."""
    words = read_table(spark, root, "documents").select(F.explode(spelling.text_words(whole_text())).alias("word"))
    return spelling.group_spellings(words)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all web pages as WARC records and read the archives back, one row for each record."""
    return warc.archive_pages(read_table(spark, root, "pages"), new_run_folder(spark, "archives"))


def vocabulary(folder: str | None = None) -> dict[bytes, int]:
    """The token ranks in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return byte_bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def tokenize_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text decoded from them."""
    return byte_bpe.token_digests(byte_bpe.encode_documents(read_table(spark, root, "documents"), vocabulary(), decode=True))


def score_language_model(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is under a model of four fifths of them; the others are marked as held out."""
    docs = read_table(spark, root, "documents")
    held_out = fold("doc_id", 5) == 1
    model = language_model.train_language_model(docs.filter(~held_out))
    return language_model.score_documents(docs, model).select("doc_id", held_out.alias("held_out"), *language_model.SCORES)


def toxicity_model(spark: SparkSession, root: str) -> toxicity.ToxicityModel:
    """The toxicity classifier, trained on four fifths of the labelled documents; one with several labels is toxic if any says so."""
    labels = read_table(spark, root, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return toxicity.train_toxicity(docs.join(labels, "doc_id").filter(fold("doc_id", 5) != 0))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores of every document; the fifth that the classifier never saw is marked as held out."""
    scored = toxicity.score_toxicity(read_table(spark, root, "documents"), toxicity_model(spark, root))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def find_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License texts and notices in all documents, with coverage and place."""
    return licenses.find_licenses(read_table(spark, root, "documents"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by profiles of three quarters of them; the others are marked as held out."""
    docs = read_table(spark, root, "documents")
    held_out = fold("doc_id", 4) == 2
    profiles = language.train_profiles(docs.filter(~held_out))
    return language.identify_languages(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the place of its best match."""
    return decontamination.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, a digest of their spans, and all spans."""
    found = secrets.find_secrets(read_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["rank"] < len(secrets.BASE_RULES))
    return found.select(
        "doc_id",
        *[count(rule.kind) for rule in secrets.BASE_RULES],
        F.sha2(secrets.written_spans(base), 256).alias("base_sha256"),
        secrets.written_spans(F.col("secrets")).alias("spans"),
    )
