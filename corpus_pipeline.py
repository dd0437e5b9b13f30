"""From raw documents to token ids: filter, deduplicate, clean, mix and encode.

Each stage takes all that the one before kept and returns the columns of ``documents``;
the last returns digests of the encoded documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from enrolscope.llm import mixing, ngram_join, quality, queries, secret_scan
from enrolscope.session import TableSpool


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.drop_near_duplicates(docs)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return secret_scan.remove_secrets(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for."""
    return mixing.mix_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts and prove that they decode again."""
    return queries.digest_tokens(docs, queries.read_vocabulary(spark))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("secrets", secrets),
    ("source mix", source_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written as a table and read again by the next."""
    spool = TableSpool(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = spool.save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
