"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and is written as
Parquet before the next one reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.llm import bpe, language_id, packing, shingle_join, toxicity
from tally.llm.queries import TOXIC_FROM
from tally.session import stored
from tally.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised; null texts, texts without letters and unclear ones go.

    Every row is judged by its own text, so repeated rows stay or go together.
    """
    return language_id.keep_recognised(docs, language_id.train(docs))


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold, learnt from the label table.

    Every row is judged by its own text; null and empty texts have nothing toxic.
    """
    return toxicity.keep_below(docs, toxicity.train(docs, read_table(spark, sf_dir, "labels")), TOXIC_FROM)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, repeated rows of it included; null and empty texts stay."""
    return shingle_join.keep_one_per_group(docs, 5, 0.8)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 4096 tokens."""
    return packing.pack_documents(docs, bpe.vocabulary_file(), 4096, 1)


STAGES = [("language", known_language), ("toxicity", not_toxic), ("near duplicates", one_of_each),
          ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
