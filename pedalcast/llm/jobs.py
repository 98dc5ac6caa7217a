"""Corpus jobs: each applies one operator to whole tables of a folder.

Every job takes a session and a folder of Parquet tables and returns one row
per document (or page, or piece of a document).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalcast.llm import (
    collocations,
    html_text,
    language,
    mixing,
    ngram_join,
    packing,
    phrase_index,
    quality_model,
    quality_rules,
    secret_scan,
    spelling,
    token_codes,
    token_counts,
)
from pedalcast.llm.tables import stored
from pedalcast.llm.tokens import read_tokenizer
from pedalcast.sources import read_table
from pedalcast.workspace import output_path


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in a ten-word passage of a benchmark item."""
    found = phrase_index.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents connected by a similarity of 0.8 of their five-word shingles."""
    return ngram_join.ngram_components(read_table(spark, folder, "documents"), percent=80, words=5)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document's tokens in sequences of 2048."""
    pieces = packing.token_pieces(read_table(spark, folder, "documents"), read_tokenizer("byte_bpe_50k.json"))
    return packing.pack(pieces)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of each document's words and lines, and whether it is worth keeping."""
    return quality_rules.assess(read_table(spark, folder, "documents")).drop("failed")


def token_code_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to addressable code files and read them back."""
    path = output_path(spark, "llm", f"codes-{uuid.uuid4().hex}")
    token_codes.write_codes(read_table(spark, folder, "documents"), read_tokenizer("byte_bpe_50k.json"), path)
    return token_codes.read_documents(spark, path)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether it exceeds a context of 2048."""
    counts = token_counts.count_tokens(read_table(spark, folder, "documents"), read_tokenizer("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document."""
    model = secret_scan.train(secret_scan.example_findings(spark))
    return secret_scan.secrets_by_document(read_table(spark, folder, "documents"), model)


def _held_out() -> Column:
    """Whether a document is kept from training: a fifth of all ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality as the labelled ones show it."""
    found = stored(quality_model.document_statistics(read_table(spark, folder, "documents")), "statistics")
    found = found.withColumn("held_out", _held_out())
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_model.train(found.where("not held_out").join(labels, "doc_id"))
    scored = quality_model.score(found, model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language."""
    docs = read_table(spark, folder, "documents")
    found = language.identify(docs, language.train(docs.where(~_held_out())))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(read_table(spark, folder, "pages"), html_text.train(html_text.example_pages()))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Lead misspelt words of all documents to their usual spelling.

    A letter is taken out of one in 31 words, chosen by document and word, so
    that even clean texts hold known misspellings by which to judge the result.
    """
    runs = spelling.letter_runs(read_table(spark, folder, "documents"), 7)
    chance = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), "run"))
    at = (F.col("chance") % F.length("run")).cast("int")
    shortened = F.concat(F.substr("run", F.lit(1), at), F.substr("run", at + 2))
    words = runs.withColumn("chance", chance).select(F.when(F.col("chance") % 31 == 0, shortened).otherwise(F.col("run")).alias("word"))
    return spelling.spelling_groups(spelling.count_words(words, 7, 2)).select("word", "form", "root", "n", "n_near", "form_n")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources takes of each document.

    In the order of their names, sources weigh 3, 1, 2 and so on. The mix has
    half as many words again as the documents, and none is used over twice.
    """
    streams = stored(mixing.word_streams(read_table(spark, folder, "documents")), "streams")
    sizes = streams.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    # One row per source stands in the window.
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, (3, 1, 2))), (order - 1) % 3 + 1)
    sources = stored(mixing.fill_targets(stored(sizes.withColumn("weight", weight), "weights")), "targets")
    taken = mixing.mix_sources(streams, sources).groupBy("row").agg(F.sum("length").alias("taken"))
    found = streams.join(taken, "row", "left").join(sources.select("key", "source_size", "target"), "key")
    return found.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 firmest phrases of each language."""
    return collocations.collocations(read_table(spark, folder, "documents"))
