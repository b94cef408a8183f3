"""Text quality by a vote of the nearest labelled documents in a latent space."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearlake.llm.staging import text_batches
from wearlake.llm.words import word_hashes

#: Byte classes: lower, upper, digit, space, line end, full stop, comma, quote or mark,
#: symbol, bracket, dash or slash, non-ASCII, control.
_CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".", ",",
            "!?;:'\"", "#$%&*+=<>@^`|~", "()[]{}", "-_/\\"]
_CLASS = np.full(256, 12, np.int64)
_CLASS[128:] = 11
for _i, _chars in enumerate(_CLASSES):
    _CLASS[[ord(c) for c in _chars]] = _i
SHAPES = 16**3
#: A word that repeats the one before counts as often as so many byte triples.
REPEAT = 30
SAMPLE, LATENT, NEIGHBOURS, BLOCK = 6000, 32, 15, 512


def style(text: str | None) -> np.ndarray:
    """Counts of the document's style terms: byte-class triples and repeated words."""
    raw = np.frombuffer((text or "").encode("utf-8"), np.uint8)
    out = np.zeros(SHAPES + 1, np.float32)
    if raw.size < 3:
        return out
    kind = _CLASS[raw]
    out[:SHAPES] = np.bincount(kind[:-2] * 256 + kind[1:-1] * 16 + kind[2:], minlength=SHAPES)
    words = word_hashes(text)
    out[SHAPES] = REPEAT * np.count_nonzero(words[1:] == words[:-1])
    return out


@dataclass
class Vote:
    """Labelled documents as unit vectors in the latent space, ready to be broadcast."""

    weight: np.ndarray  # inverse document frequency of each term
    axes: np.ndarray  # terms x latent dimensions
    vectors: np.ndarray  # labelled documents x latent dimensions
    labels: np.ndarray
    neighbours: int

    def embed(self, counts: np.ndarray) -> np.ndarray:
        return unit(unit(np.sqrt(counts) * self.weight) @ self.axes)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Share of label 1 among the nearest neighbours, weighted by similarity."""
        out = []
        for at in range(0, len(texts), BLOCK):
            near = self.embed(np.stack([style(t) for t in texts[at:at + BLOCK]])) @ self.vectors.T
            k = min(self.neighbours, near.shape[1])
            best = np.argpartition(near, -k, axis=1)[:, -k:]
            weight = np.maximum(np.take_along_axis(near, best, 1), 0) ** 8 + 1e-9
            out.append(np.clip((weight * self.labels[best]).sum(1) / weight.sum(1), 0, 1))
        return np.concatenate(out) if out else np.zeros(0)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def fit(labelled: DataFrame, text: str = "text", label: str = "label", key: str = "doc_id", sample: int = SAMPLE,
        latent: int = LATENT, neighbours: int = NEIGHBOURS) -> Vote:
    """Learns the latent space and its labelled vectors from at most `sample` rows.

    The sample is the rows of least key hash, so it doesn't depend on partitioning. Rows without
    a label are left out. Without any labelled row there is nothing to vote, which is an error."""
    def present(texts: pd.Series) -> pd.DataFrame:
        """Only the terms that occur: the driver holds the whole sample."""
        every = [style(t) for t in texts]
        terms = [np.flatnonzero(x) for x in every]
        return pd.DataFrame({"terms": [t.astype("<i4").tobytes() for t in terms],
                             "counts": [x[t].astype("<f4").tobytes() for x, t in zip(every, terms)]})

    counts = F.pandas_udf(present, "terms binary, counts binary")
    chosen = (labelled.where(F.col(label).isNotNull()).orderBy(F.xxhash64(key), F.xxhash64(text), label).limit(sample))
    rows = chosen.select(counts(text).alias("x"), F.col(label).alias("y")).toPandas()  # bounded by `sample`
    if rows.empty:
        raise ValueError("no labelled rows to learn from")
    terms = [np.frombuffer(r["terms"], "<i4") for r in rows["x"]]
    used = np.unique(np.concatenate(terms))
    x = np.zeros((len(rows), max(used.size, 1)), np.float32)
    for row, own, r in zip(x, terms, rows["x"]):
        row[np.searchsorted(used, own)] = np.sqrt(np.frombuffer(r["counts"], "<f4"))
    seen = np.zeros(SHAPES + 1)
    seen[used] = np.count_nonzero(x, axis=0)[:used.size]
    weight = (np.log((1 + len(x)) / (1 + seen)) + 1).astype(np.float32)
    x = unit(x[:, :used.size] * weight[used])
    _, main = np.linalg.eigh(x.T @ x)
    space = main[:, -latent:].astype(np.float32)
    axes = np.zeros((SHAPES + 1, space.shape[1]), np.float32)
    axes[used] = space
    vote = Vote(weight, axes, unit(x @ space), rows["y"].to_numpy(float), neighbours)
    return vote


def score(df: DataFrame, vote: Vote, text: str = "text") -> DataFrame:
    """Adds `score`, from 0 to 1, higher for texts like those labelled 1.

    Every text is compared with all labelled vectors. NULL, empty and very short texts have no
    direction in the latent space, so some labelled documents vote with equal weight. Repeated
    rows score alike; other columns play no part; an empty table gives no rows."""
    table = df.sparkSession.sparkContext.broadcast(vote)
    judge = F.pandas_udf(lambda s: pd.Series(table.value.score(s.tolist())), "double")
    return text_batches(df).withColumn("score", judge(F.col(text)))
