"""Cleans the documents table for training and encodes what is left.

Each stage takes (spark, docs, data_dir) and works on all rows that the stage before kept. Stages
are written and read again one by one, so a lost executor or driver never costs more than one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearlake.llm import jobs, leaks, lines, overlap, quality
from wearlake.llm.staging import save


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality vote rejects."""
    row = docs.select("text", F.struct(*docs.columns).alias("row"))
    return quality.score(row, jobs.fit_quality(spark, data_dir)).where(F.col("score") >= jobs.KEEP_QUALITY).select("row.*")


def drop_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops passages that an earlier place already has, and documents with nothing left."""
    short = lines.drop_repeated_windows(docs)
    return _counted(short.where((F.col("lines_removed") == 0) | (F.length(F.trim("text")) > 0)), docs)


def keep_one(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return overlap.keep_one(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    # Texts go by their digest, so ids may be NULL or repeated, and copies are judged alike.
    digest = F.sha2("text", 256)
    found = leaks.find_leaks(docs.select("text", digest.alias("key")), spark.read.parquet(f"{data_dir}/benchmark.parquet"), key="key")
    leaking = save(found.select(F.col("key").alias("leaking")).distinct(), "leaking-texts")
    return docs.join(leaking, digest == leaking["leaking"], "left_anti")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds packed token ids and their count."""
    return jobs.encode_texts(docs)


def _counted(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of docs, with n_chars, if there is one, counted again."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeats),
    ("n-gram Jaccard join", keep_one),
    ("benchmark decontamination", drop_leaks),
    ("byte-level BPE encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
