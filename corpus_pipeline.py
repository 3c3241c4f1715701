"""From raw documents to shuffled training shards: quality, duplicates, benchmark passages, mix, shards.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that go on; its
result is stored as Parquet and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm import decontamination, line_quality, ngram_join, shard_shuffle, source_mix
from creditlens.llm.jobs import read_table
from creditlens.session import new_work_dir, reliable_checkpoint


def keep_content(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the line-level quality rules reject."""
    field = line_quality.train_line_field(docs, read_table(spark, data_dir, "labels"))
    return line_quality.judge_texts(docs, field).where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of smallest id in each near-duplicate class; of its repeated rows, the first in column order."""
    kept = reliable_checkpoint(ngram_join.near_duplicate_classes(docs).groupBy("doc_id").agg(
        F.count("*").alias("_rows"), F.max(F.col("doc_id") == F.col("component_id")).alias("_first")).where("_first"))
    # only rows that repeat an id have to meet
    repeated = docs.join(kept.where("_rows > 1"), "doc_id", "left_semi").groupBy("doc_id").agg(
        F.min(F.struct(*docs.columns)).alias("row")).select("row.*")
    return docs.join(kept.where("_rows = 1"), "doc_id", "left_semi").select(*docs.columns).union(repeated)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are benchmark passages."""
    marked = decontamination.mark_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))
    return marked.where(~decontamination.is_contaminated()).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat, drop or cut documents so that sources reach their target shares of all words."""
    return source_mix.mix_documents(docs)


def deal_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Shuffle all documents into 16 equal shards; adds ``shard`` and ``slot``."""
    return shard_shuffle.shuffle_into_shards(docs)


STAGES = [
    ("quality rules", keep_content),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("shards", deal_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``."""
    docs, folder = read_table(spark, data_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
