"""From raw documents to token ids: filter, de-duplicate, decontaminate, pseudonymise, encode.

Every stage takes all that the one before it kept.  Each but the last returns the columns it
was given.  Set the environment variable SURROGATE_KEY to a secret of your own, or surrogates
differ from run to run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import benchmark_leaks, byte_bpe, near_copies, quality, surrogates
from quarry.llm.vocabulary import load_ranks
from quarry.session import work_path
from quarry.sources.tables import load_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Only documents that pass every rule stay."""
    return quality.keep_good(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies stays: the one with the smallest id."""
    return near_copies.keep_first_of_class(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return benchmark_leaks.drop_leaking(docs, load_table(spark, sf_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data in the texts becomes surrogates; ``n_chars`` follows the new text."""
    key = surrogates.distinct_key(docs, os.environ.get("SURROGATE_KEY"))
    replaced = surrogates.replace_entities(docs, key)
    return replaced.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else replaced


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``token_ids`` (little-endian unsigned 32-bit integers)."""
    encoded = byte_bpe.encode(docs, load_ranks())
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality rules", quality_rules),
    ("near-copy removal", near_dedup),
    ("benchmark decontamination", decontaminate),
    ("personal data surrogates", replace_personal_data),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each result stored below the shared folder."""
    docs = load_table(spark, sf_dir, "documents", spread_narrow=True)
    for name, stage in STAGES[:-1]:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
