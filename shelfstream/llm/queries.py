"""Corpus jobs over the stored tables; each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.llm.centroid_clusters import cluster
from shelfstream.llm.contamination import contaminated
from shelfstream.llm.language_scores import score_language
from shelfstream.llm.mixing import copies, fit_mixture
from shelfstream.llm.near_duplicates import near_duplicate_groups
from shelfstream.llm.quality_rules import fit_quality_rules, with_statistics
from shelfstream.llm.repeated_lines import repeated_lines
from shelfstream.llm.resharding import reshard
from shelfstream.llm.sequence_packing import pack, token_pieces
from shelfstream.llm.storage import documents
from shelfstream.llm.token_counts import count_tokens
from shelfstream.llm.token_files import token_file_digest, write_token_files
from shelfstream.llm.vector_search import nearest
from shelfstream.session import run_folder
from shelfstream.sources.tables import read_table

PASSAGE_WORDS = 30  # from how many words on a repeated passage is more than a set phrase
LANGUAGE_SHARES = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


def document_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 30 words or more that stand in the corpus before, to be cut."""
    return repeated_lines(documents(spark, folder), PASSAGE_WORDS)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; a third of the labels is held out."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, folder, "labels").where(~held_out)
    score = fit_quality_rules(docs, labels)
    scored = with_statistics(docs.select("doc_id", "text")).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_groups(documents(spark, folder))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item."""
    return contaminated(documents(spark, folder), read_table(spark, folder, "benchmark"))


def document_token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as token-id files, read back: place, length and checksum of each."""
    path = run_folder(spark, "token-files")
    write_token_files(documents(spark, folder), f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", path)
    return token_file_digest(spark, path)


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Exact token counts of all documents, and what fits into 1,024 tokens."""
    return count_tokens(documents(spark, folder), f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents moved from 20 shards by source to 24 of equal size."""
    rows = reshard(documents(spark, folder), by_source(20), 20, 24)
    return rows.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def by_source(shards: int) -> Column:
    """The present layout: each source whole in one shard."""
    return F.pmod(F.xxhash64("source"), F.lit(shards))

def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that the languages' tokens reach their shares."""
    mixture = fit_mixture(documents(spark, folder), "lang", LANGUAGE_SHARES)
    return mixture.documents.select(
        "doc_id", "n_tokens", *(F.col("posterior")[k].alias(f"p_{n}") for k, n in enumerate(mixture.domains)),
        "rate", copies(F.col("rate"), F.col("doc_id")).alias("copies"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, F.col("vec_id") % 50 == 0)


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is by a model of nine tenths of them."""
    return score_language(documents(spark, folder), F.crc32(F.col("doc_id").cast("string")) % 10 == 0)


def document_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens: place, length and checksum of each piece."""
    pieces = token_pieces(documents(spark, folder), f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector with 64 sound components, among 40."""
    return cluster(read_table(spark, folder, "embeddings"))
