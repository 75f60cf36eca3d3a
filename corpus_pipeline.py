"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and works on all that the stage
before it kept. Its result is written as Parquet in the shared folder and read
again, so a lost executor never costs more than one stage. A run with a name can
be started again after a stop: it goes on after the last stage that finished.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from scolaria.llm import decontamination, packing, pseudonyms, repetition, simhash
from scolaria.llm.queries import SEQUENCE_TOKENS, pseudonym_key, table
from scolaria.storage import completed, new_run_dir, shared_root, write_then_read

SHINGLE_WORDS, MAX_BITS = 4, 4


def drop_repetitive(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return repetition.keep_unrepetitive(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs, SHINGLE_WORDS, MAX_BITS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontamination.drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with pseudonyms for personal data."""
    return pseudonyms.mask_documents(docs, pseudonym_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in training sequences."""
    pieces = packing.document_pieces(docs, os.environ["TOKENIZER_DIR"], SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", drop_repetitive),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str, run_name: str | None = None) -> DataFrame:
    """All stages over the documents table, or those that run ``run_name`` has left to do."""
    folder = f"{shared_root(spark)}/scolaria/corpus/{run_name}" if run_name else new_run_dir(spark, "corpus")
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        docs = spark.read.parquet(path) if completed(spark, path) else write_then_read(stage(spark, docs, tables_dir), path)
    return docs
