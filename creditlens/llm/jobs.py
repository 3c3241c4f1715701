"""The text jobs over a folder of tables: each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm import (decontamination, importance_sampling, interpolated_lm, lexical_search, line_quality, ngram_join,
                            repeated_bytes, shard_shuffle, simhash, source_mix, token_files)
from creditlens.session import new_work_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents; a seventh of them, chosen by id, is not learned from."""
    documents = read_table(spark, data_dir, "documents")
    training = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    return interpolated_lm.score_texts(documents, training)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return ngram_join.near_duplicate_classes(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much of it are benchmark passages, and of which items."""
    marked = decontamination.mark_benchmark_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return marked.select(
        "doc_id", "n_words", decontamination.n_hit().alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort(items)), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"))


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token-id files and report what reading them back gives.

    The tokenizer is ``byte_bpe_50k.json`` in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``).
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    documents = read_table(spark, data_dir, "documents")
    folder = new_work_dir(spark, "token-files")
    encoded = token_files.encode_documents(documents, tokenizer)
    ranks = token_files.token_ranks(encoded, tokenizer)
    token_files.write_token_files(encoded, ranks, folder)
    return token_files.read_token_files(spark, folder, ranks)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, what is left once byte strings seen earlier are removed."""
    rest = repeated_bytes.remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return rest.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-level quality verdicts on all documents, by a field trained on the labelled ones."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    field = line_quality.train_line_field(documents, read_table(spark, data_dir, "labels"))
    return line_quality.judge_texts(documents, field).drop("text")


def source_mix_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return source_mix.mix_sizes(read_table(spark, data_dir, "documents")).drop("_key", "_copy")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents shuffled into 16 shards whose row counts differ by one at most."""
    shuffled = shard_shuffle.shuffle_into_shards(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    text = F.coalesce("text", F.lit(""))
    return shuffled.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of all documents of 20 words or more, drawn by likeness to the benchmark texts; scores of all."""
    return importance_sampling.draw_like_target(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matching documents of every benchmark item."""
    return lexical_search.search_documents(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def fingerprint_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document, and the class of fingerprints close to it."""
    return simhash.fingerprint_classes(read_table(spark, data_dir, "documents"))
