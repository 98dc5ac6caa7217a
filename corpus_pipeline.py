"""Turn raw documents into packed training sequences.

``STAGES`` lists the steps in order. Each takes the rows that the one before
kept, written as Parquet, and all but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.llm import ngram_join, packing, phrase_index, quality_rules, secret_scan
from pedalcast.llm.tables import free_name, stored
from pedalcast.llm.tokens import read_tokenizer
from pedalcast.sources import read_table


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents under a key that tells rows with the same id but other texts
    apart, and the name of its column."""
    key = free_name(docs, "row_key")
    return docs.withColumn(key, secret_scan.row_key()), key


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that no quality rule rejects."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one with the least id, of each group that a
    five-word shingle similarity of 0.8 connects."""
    keyed, key = _keyed(docs)
    groups = ngram_join.ngram_components(keyed.select(F.struct("doc_id", key).alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(f"doc_id.{key}").distinct()
    return keyed.join(first, key, "left_semi").dropDuplicates([key]).drop(key)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents without a ten-word passage of a benchmark item."""
    keyed, key = _keyed(docs)
    found = phrase_index.contamination(keyed.select(F.col(key).alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    leaked = found.where("n_hit > 0").select(F.col("doc_id").alias(key)).distinct()
    return keyed.join(leaked, key, "left_anti").drop(key)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    return secret_scan.redact(docs, secret_scan.train(secret_scan.example_findings(spark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all tokens in sequences of 2048; each piece has its ids beside its place."""
    return packing.pack(packing.token_pieces(docs, read_tokenizer("byte_bpe_50k.json"), keep_ids=True))


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("secret scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the placed pieces with their token ids."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
