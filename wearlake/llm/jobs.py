"""One job per operator over a folder of text tables; each takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearlake.llm import bpe, hamming, leaks, lines, overlap, quality, resampling, scoring, secrets, sharding, urls, webtext

SHARDS = 8
KEEP_QUALITY = 0.3
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "net/fr/": "block"}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = webtext.extract(_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def fit_quality(spark: SparkSession, data_dir: str) -> quality.Vote:
    """A quality vote learnt from labelled documents, without those held out for testing.

    The sample is chosen by id before any text is read."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").where(~held_out() & F.col("quality").isNotNull()).select("doc_id", F.col("quality").alias("label"))
    chosen = labels.join(docs, "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "label").limit(quality.SAMPLE)
    return quality.fit(docs.join(F.broadcast(chosen), "doc_id"))


def held_out() -> Column:
    """A fifth of the documents, by their id; a NULL id is never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score from 0 to 1 for every document; from 0.3 on it is worth keeping."""
    scored = quality.score(_table(spark, data_dir, "documents").select("doc_id", "text"), fit_quality(spark, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= KEEP_QUALITY).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings, by sign code, of every fiftieth one."""
    codes = _table(spark, data_dir, "embeddings").select("vec_id", hamming.sign_code(F.col("embedding")).alias("code"))
    return hamming.nearest(codes.where(F.col("vec_id") % 50 == 0), codes, k=10)


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page: by the longest fitting rule, else by its path template.

    URLs that a rule covers are the labelled ones from which templates are judged."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    rule = urls.matching_rule(*urls.host_and_path(F.col("url")), URL_RULES)
    verdict = F.create_map(*[F.lit(x) for pair in URL_RULES.items() for x in pair])[F.col("rule")]
    ruled = pages.withColumn("rule", rule).withColumn("given", verdict)
    judged = urls.judge_templates(ruled.withColumn("blocked", F.col("given") == "block"))
    own = F.when(F.col("rejected"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("given", own).alias("verdict"),
                         "template", "purity")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in one of eight shards that all have the corpus mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.interleave(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of credentials in every document, with counts and a digest of the certain ones."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))
    certain = F.filter("secrets", lambda s: s["kind"] < len(secrets.ROLES))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, i)).alias(k) for i, k in enumerate(secrets.ROLES)]
    counts = [(F.size(kinds) - n).cast("long").alias(f"n_{k}") for n, k in zip(counts, secrets.ROLES)]
    return found.select("doc_id", *counts, F.sha2(secrets.listed(certain), 256).alias("base_sha256"),
                        secrets.listed(F.col("secrets")).alias("spans"))


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the three-line passages that an earlier place already has."""
    return lines.drop_repeated_windows(_table(spark, data_dir, "documents"))


def encode_texts(docs: DataFrame, vocabulary_dir: str | None = None) -> DataFrame:
    """Adds token ids of the vocabulary in the folder, by default the one that TOKENIZER_DIR names."""
    return bpe.encode(docs, bpe.read_ranks(f"{vocabulary_dir or os.environ['TOKENIZER_DIR']}/{VOCABULARY}"))


def encode_documents(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    ranks = bpe.read_ranks(f"{vocabulary_dir or os.environ['TOKENIZER_DIR']}/{VOCABULARY}")
    coded = bpe.decode(bpe.encode(_table(spark, data_dir, "documents").select("doc_id", "text"), ranks), ranks)
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return overlap.link(_table(spark, data_dir, "documents").select("doc_id", "text"))


def find_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it was found."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return leaks.find_leaks(docs, _table(spark, data_dir, "benchmark"))


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its likeness to the benchmark texts; a quarter of those long enough is drawn by it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return resampling.resample(docs, _table(spark, data_dir, "benchmark"), percent=25)


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model learnt from nine tenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", held_out.alias("held_out"), (~held_out).alias("train"))
    return scoring.score(docs).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
