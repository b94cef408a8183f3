"""Drawing documents that resemble a target text collection."""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from wearlake.llm.staging import save

SEPARATORS = regex.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Whole runs of n words between single spaces; a search that overlaps finds one from every word.
RUN = rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])"


def features(text: str | None, orders: int, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of 1 to `orders` words.

    A-Z count as a-z. Words are runs of letters, digits and anything beyond ASCII."""
    plain = SEPARATORS.sub(b" ", (text or "").encode().lower()).strip(b" ")
    found = [np.fromiter((crc32(run[0]) for run in regex.finditer(RUN % n, plain, overlapped=True)), np.uint32)
             for n in range(orders)]
    return found[0].size, np.concatenate(found) % buckets


def _coded(texts: DataFrame, orders: int, buckets: int) -> DataFrame:
    """Adds `n_words` and `buckets` (packed 32-bit numbers) to a table with `text`, which goes."""
    kept = [f for f in texts.schema if f.name != "text"]
    added = [StructField("n_words", LongType()), StructField("buckets", BinaryType())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                counts, coded = [], []
                for text in batch.column("text"):
                    n, found = features(text.as_py(), orders, buckets)
                    counts.append(n)
                    coded.append(found.tobytes())
                columns = [batch.column(f.name) for f in kept] + [pa.array(counts, pa.int64()), pa.array(coded, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in kept + added])

    return texts.mapInArrow(run, StructType(kept + added))


def _histogram(coded: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs; tasks send one number for each, and so does the cluster to the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch.column(0):
                total += np.bincount(np.frombuffer(packed.as_py(), np.uint32), minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in coded.select("buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between target and corpus frequency of each bucket, smoothed by one."""
    s, t, size = float(corpus.sum()), float(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((b + 1.0) * (s + size) / ((a + 1.0) * (t + size))))
                     for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def _weighed(coded: DataFrame, gain: np.ndarray) -> DataFrame:
    """Replaces `buckets` by their number and by the mean gain of them, rounded down."""
    kept = [f for f in coded.schema if f.name != "buckets"]
    added = [StructField("n_features", LongType()), StructField("weight", LongType())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(packed.as_py(), np.uint32) for packed in batch.column("buckets")]
            weight = [int(gain[f].sum()) // max(f.size, 1) for f in found]
            columns = [batch.column(f.name) for f in kept] + [pa.array([f.size for f in found], pa.int64()), pa.array(weight, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in kept + added])

    return coded.mapInArrow(run, StructType(kept + added))


def _luck(key: str, seed: int) -> Column:
    """A Gumbel variable in thousandths, fixed by the row's key and the seed."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(4294967296.0))))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, key: str = "doc_id", orders: int = 2,
             buckets: int = 10_000, fewest_words: int = 20, seed: int = 7) -> DataFrame:
    """Draws `percent` of the documents, without replacement, so that they resemble the target texts.

    Both tables hold whole texts in `text`. A document's weight compares how often its runs of 1 to
    `orders` words, hashed into buckets, occur in the target and in all documents. Adding Gumbel noise
    and taking the highest scores draws in proportion to the weights. Only documents of `fewest_words`
    or more can be drawn.

    Returns every row without its text, with n_features, weight, score and rank (from 1; NULL if not
    drawn). A NULL or empty text has no features and weight 0. Ties go to the smaller key, NULL
    first; rows that repeat a key share its noise. An empty target leaves every bucket as unlikely as it is
    common. An empty table gives no rows."""
    others = [c for c in docs.columns if c not in ("text", "n_features", "weight", "score", "rank")]
    rows = docs.select(F.struct(*others).alias("row"), F.struct(F.col(key).alias("key")).alias("id"), "text")
    coded = save(_coded(rows, orders, buckets), "document-features")
    wanted = _histogram(_coded(target.select("text"), orders, buckets), buckets)
    weighed = _weighed(coded, gains(_histogram(coded, buckets), wanted))
    scored = weighed.select("*", (F.col("weight") + _luck("id.key", seed)).alias("score"), (F.col("n_words") < fewest_words).alias("short"))

    # Rows keep their place in the sorted partitions; the rows of earlier partitions are then added.
    # The row itself comes last in the order, so that no number of equal scores or keys stays in one task.
    ordered = scored.sort("short", F.desc("score"), "id", F.xxhash64("row")).withColumn("at", F.monotonically_increasing_id())
    ordered = save(ordered.withColumn("part", F.shiftright("at", 33)), "documents-by-score")
    parts = ordered.groupBy("part").agg(F.count("*").alias("n"), F.count_if(~F.col("short")).alias("long"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
                         F.expr(f"sum(long) over () * {int(percent)} div 100").alias("drawn"))
    rank = F.col("before") + F.col("at") - F.shiftleft("part", 33) + 1
    return ordered.join(parts, "part").select("row.*", "n_features", "weight", "score", F.when(rank <= F.col("drawn"), rank).alias("rank"))
