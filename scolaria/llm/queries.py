"""Corpus jobs over a folder of Parquet tables, each applied to its whole table."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scolaria.llm import (
    decontamination,
    license_scan,
    main_text,
    mixing,
    packing,
    pseudonyms,
    quality_model,
    ranked_search,
    repeated_spans,
    repetition,
    simhash,
    token_alignment,
    url_rules,
)

#: Session setting that holds the secret for pseudonyms.
KEY_SETTING = "spark.scolaria.pseudonym.key"
SEQUENCE_TOKENS = 1024


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def pseudonym_key(spark: SparkSession) -> str:
    """The session's secret. Without one a new secret is drawn, so that nobody can
    undo the result; it links equal values in this run only."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def masked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts with personal data replaced by keyed pseudonyms of the same format."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    masked = pseudonyms.pseudonymise(F.col("text"), pseudonym_key(spark))
    return docs.select("doc_id", masked.alias("text"))


def document_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition counts of every document and whether it passes the quality rules."""
    return repetition.document_repetition(table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.document_fingerprints(table(spark, tables_dir, "documents"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block for every page's url, shared among its aliases."""
    return url_rules.page_verdicts(table(spark, tables_dir, "pages"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in documents, with their edits."""
    return decontamination.contaminated_documents(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return packing.packed_documents(
        table(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"], SEQUENCE_TOKENS
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned quality score of every document."""
    return quality_model.document_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that stand earlier in the corpus."""
    return repeated_spans.documents_without_repeats(table(spark, tables_dir, "documents"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License mentions of every document."""
    return license_scan.document_licenses(table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text.page_texts(table(spark, tables_dir, "pages"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from every document."""
    return mixing.mixed_documents(table(spark, tables_dir, "documents"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item by weighted common words."""
    return ranked_search.best_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers' cuts of every document agree."""
    return token_alignment.aligned_documents(table(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])
