"""The operators applied to the tables of a data folder, one function per result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import (bpe, fingerprints, hash_index, html_templates, katz, language_id, packing, shingle_join, topk,
                       toxicity, warc)
from tally.sources.tables import read_table

#: A document is toxic from this score on.
TOXIC_FROM = 0.3


def held_out(folds: int, fold: int) -> Column:
    """Whether a document's id puts it into the fold that models do not learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_templates.extract_main_text(read_table(spark, data_dir, "pages"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces in sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), bpe.vocabulary_file(), 4096, 1)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, and how alike they are."""
    return fingerprints.edited_fingerprints(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives and read back."""
    return warc.archived_records(read_table(spark, data_dir, "pages"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from three quarters of the labels."""
    docs, unseen = read_table(spark, data_dir, "documents"), held_out(4, 2)
    model = toxicity.train(docs, read_table(spark, data_dir, "labels").where(~unseen))
    return toxicity.score(docs, model).select(
        "doc_id", unseen.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from two thirds of them."""
    docs, unseen = read_table(spark, data_dir, "documents"), held_out(3, 1)
    return language_id.identify(docs, language_id.train(docs.where(~unseen))).select(
        "doc_id", unseen.alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 3-word shingle sets are at least 90% alike."""
    return shingle_join.near_duplicate_groups(read_table(spark, data_dir, "documents"), 3, 0.9)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, and digests of its ids and of what they decode to."""
    return bpe.encode_and_decode(read_table(spark, data_dir, "documents"), bpe.vocabulary_file())


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector with all others."""
    return topk.nearest_by_inner_product(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding",
                                         F.col("vec_id") % 20 == 0, 20, 64)


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model learnt from six sevenths of them."""
    return katz.log_probabilities(read_table(spark, data_dir, "documents"), held_out(7, 2))


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text apart from the case of A-Z."""
    return hash_index.duplicate_groups(read_table(spark, data_dir, "documents"))
