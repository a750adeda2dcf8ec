"""From raw documents to token ids for training a language model.

Each stage takes what the one before it kept: low-quality texts go, one document of
each group of near duplicates stays, secrets are blotted out, sources are mixed to
their target weights, and the texts are encoded, and decoded again to show what the
ids stand for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewsmith.llm import piece_tokens, quality_rules, secret_scan, simhash_links, source_mixing
from viewsmith.llm.tables import written
from viewsmith.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality_rules.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash_links.keep_first(docs, shingle=3, distance=3)


def documents_without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return secret_scan.redact_secrets(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return source_mixing.mix_tempered(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return piece_tokens.tokenize(docs, piece_tokens.read_model(), decode=True)


STAGES = [
    ("quality_rules", good_documents),
    ("near_duplicates", distinct_documents),
    ("secrets", documents_without_secrets),
    ("source_mixing", mixed_documents),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
