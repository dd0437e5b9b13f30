"""The corpus operators applied to a folder of tables, each over the whole of its table.

The folder holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrolscope.llm import bpe, html_text, line_dedup, mixing, ngram_join, quality, secret_scan, source_audit, suffix_dedup, topk, toxicity, url_filter

#: Which sites to take pages from; the longest rule that fits decides.
SITE_RULES = [
    url_filter.UrlRule("allow", "org/"),
    url_filter.UrlRule("block", "example.org/es/"),
    url_filter.UrlRule("block", "example.org/en/1"),
    url_filter.UrlRule("allow", "com/fr/"),
    url_filter.UrlRule("block", "com/de/"),
]


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def read_vocabulary(spark: SparkSession, folder: str | None = None) -> bpe.Vocabulary:
    """The 50,000-token byte-level vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return bpe.Vocabulary.read(spark, f"{folder or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")


def held_out(doc_id: Column) -> Column:
    """Whether a labelled document is kept from training: a third of them, by checksum."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labels that are not held out."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    model = toxicity.train_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(_table(spark, sf_dir, "pages"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether to take each page, by the rules for its site."""
    return url_filter.judge_urls(_table(spark, sf_dir, "pages"), SITE_RULES)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document remains without passages that occur earlier, with a digest of the rest."""
    found = suffix_dedup.remove_repeats(_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = _table(spark, sf_dir, "embeddings")
    return topk.top_matches(vectors, vectors.where("vec_id % 50 = 0"))


def leaked_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in the documents."""
    return secret_scan.scan_secrets(_table(spark, sf_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    return ngram_join.ngram_classes(_table(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a mix of the sources takes from each document."""
    docs = _table(spark, sf_dir, "documents")
    mixed = mixing.mix(docs.select("doc_id", "source", mixing.count_words(F.col("text")).alias("size")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, distances from normal prose and the verdict for every document."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "lang", "text")
    return quality.judge_quality(docs, keep_text=False).select("doc_id", "quality.*")


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and a digest of the text decoded from them."""
    return digest_tokens(_table(spark, sf_dir, "documents"), read_vocabulary(spark))


def digest_tokens(docs: DataFrame, vocabulary: bpe.Vocabulary) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` after encoding and decoding."""
    decoded = bpe.encode_documents(docs, vocabulary, decode=True)
    return decoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the vocabularies of the sources of a language lie apart, and what each source says more than others."""
    return source_audit.audit_sources(_table(spark, sf_dir, "documents"))


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines each document loses because an earlier one has them, with a digest of the rest."""
    kept = line_dedup.drop_repeated_lines(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
