"""Log probability of texts under a language model learnt from the corpus itself."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from wearlake.llm.staging import save, small_batches
from wearlake.llm.tries import STEPS, PairTrie
from wearlake.llm.words import mix, word_hashes

#: The token that ends every text and stands before its first word; it sorts before all words.
END = np.zeros(1, np.uint64)
BLOCK_BYTES = 8 << 20
#: Shorter and empty texts count as this long, so that a block has a bounded number of rows.
LEAST_BYTES = 256
#: Tasks are handed texts and blocks in batches of about this size.
BATCH_BYTES = 4 << 20
SHARD_TOKENS = 1 << 21
#: A shard holds one trie at a time, for first words with about so many pairs.
PART_PAIRS = 1 << 18
#: Words that make up more than this share of all tokens have their followers dealt over all shards.
COMMON = 0.001
UNSEEN = 0.1

BLOCK = "block long, rows array<{row}>, sizes binary, train binary, words binary, codes binary, common array<struct<word:long,n:long>>"
ASKED = "shard long, block long, words binary, seen binary, followers binary, next binary, times binary"
ANSWER = "block long, shard long, seen binary, followers binary, levels binary, tokens long, distinct long, after_common array<long>"
NAMES = [field.split()[0] for field in ANSWER.split(", ")]
LOW = np.uint64(0xFFFFFFFF)


def _array(value: pa.Scalar, kind) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), kind)


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values in ascending order, and the place of each given one among them, in 32 bits."""
    order = np.argsort(values)
    ascending = values[order]
    new = np.ones(values.size, bool)
    np.not_equal(ascending[1:], ascending[:-1], out=new[1:])
    places = np.empty(values.size, np.uint32)
    places[order] = np.cumsum(new, dtype=np.uint32)
    places -= np.uint32(1)
    return ascending[new], places


def _planes(codes: np.ndarray) -> bytes:
    """32-bit codes as all their first bytes, then all second ones and so on, which compresses better."""
    return codes.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes()


def _codes(planes: pa.Scalar) -> np.ndarray:
    return np.ascontiguousarray(_array(planes, np.uint8).reshape(4, -1).T).view(np.uint32).ravel()


def _block(names: list[np.ndarray], rows: list[pa.RecordBatch]) -> pa.RecordBatch:
    """One block of the texts with these words and rows."""
    words, codes = _distinct(np.concatenate([x for n in names for x in (n, END)]))
    counts = np.bincount(codes)
    common = np.flatnonzero(counts > COMMON * codes.size)
    sizes = np.array([n.size + 1 for n in names], np.uint32)
    train = np.array([t for r in rows for t in r.column("train").to_pylist()], bool)
    packed = [sizes.tobytes(), train.tobytes(), words.tobytes(), _planes(codes)]
    frequent = [{"word": int(w), "n": int(n)} for w, n in zip(words[common].view(np.int64), counts[common])]
    return pa.RecordBatch.from_arrays(
        [pa.array([0]), pa.ListArray.from_arrays(pa.array([0, sizes.size], pa.int32()), pa.concat_arrays([r.column("row") for r in rows])),
         *(pa.array([p], pa.binary()) for p in packed),
         pa.array([frequent], pa.list_(pa.struct([("word", pa.int64()), ("n", pa.int64())])))],
        ["block", "rows", "sizes", "train", "words", "codes", "common"])


def _blocks(texts: DataFrame) -> DataFrame:
    """Texts as tokens, in blocks of about BLOCK_BYTES of text: each has its own sorted words and a code into them for every token."""
    schema = BLOCK.format(row=texts.schema["row"].dataType.simpleString())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, rows, size = [], [], 0
        for batch in batches:
            start = 0
            for at, text in enumerate(batch.column("text")):
                text = text.as_py() or ""
                length = max(len(text), LEAST_BYTES)
                if names and size + length > BLOCK_BYTES:
                    yield _block(names, [*rows, batch.slice(start, at - start)])
                    names, rows, size, start = [], [], 0, at
                names.append(word_hashes(text))
                size += length
            rows.append(batch.slice(start))
        if names:
            yield _block(names, rows)

    return texts.mapInArrow(run, schema).withColumn("block", F.monotonically_increasing_id())


class Pairs:
    """The distinct pairs of neighbouring tokens in a block, and the shard that knows each word and pair."""

    def __init__(self, words: np.ndarray, codes: np.ndarray, shards: int, common: np.ndarray):
        both = codes.astype(np.uint64)
        both[1:] |= both[:-1] << np.uint64(32)
        pairs, self.of_token = _distinct(both)
        del both
        self.first, self.second = (pairs >> np.uint64(32)).astype(np.uint32), (pairs & LOW).astype(np.uint32)
        del pairs
        self.home = (mix(words) % np.uint64(shards)).astype(np.uint32)
        self.common = np.isin(words, common)
        spread = (mix(words + np.uint64(1)) % np.uint64(shards)).astype(np.uint32)
        shard = np.where(self.common[self.first], spread[self.second], self.home[self.first])
        self.order = np.argsort(shard, kind="stable")
        self.cuts = np.searchsorted(shard[self.order], np.arange(shards + 1))
        self.homes = np.argsort(self.home, kind="stable")
        self.home_cuts = np.searchsorted(self.home[self.homes], np.arange(shards + 1))

    def of(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the words that the shard is asked about, and places of its pairs, both ascending."""
        pairs = self.order[self.cuts[shard]:self.cuts[shard + 1]]
        return np.union1d(self.homes[self.home_cuts[shard]:self.home_cuts[shard + 1]], self.first[pairs]), pairs


def _ask(blocks: DataFrame, shards: int, common: np.ndarray) -> DataFrame:
    """What each block has counted and wants to know, for each shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, *packed, codes in zip(*batch.columns):
                sizes, train, words = (_array(p, k) for p, k in zip(packed, (np.uint32, bool, np.uint64)))
                codes = _codes(codes)
                pairs, learnt = Pairs(words, codes, shards, common), np.repeat(train, sizes)
                seen = np.bincount(codes[learnt], minlength=words.size)
                times = np.bincount(pairs.of_token[learnt], minlength=pairs.first.size).astype(np.uint32)
                for shard in range(shards):
                    asked, at = pairs.of(shard)
                    if asked.size:
                        ends = np.searchsorted(pairs.first[at], asked, "right")
                        found = [words[asked], seen[asked], np.diff(ends, prepend=0).astype(np.uint32),
                                 (words[pairs.second[at]] >> np.uint64(32)).astype(np.uint32), times[at]]
                        yield pa.RecordBatch.from_arrays([pa.array([shard]), pa.array([block.as_py()])] + [
                            pa.array([f.tobytes()], pa.binary()) for f in found], ASKED.replace(" long", "").replace(" binary", "").split(", "))

    return blocks.select("block", "sizes", "train", "words", "codes").mapInArrow(run, ASKED)


def _answer(asked: DataFrame, shards: int, common: np.ndarray) -> DataFrame:
    """Builds each shard's tries from all counts sent to it, one after another, and looks up what each block asked.

    A shard's first row also says how many different words follow each common word there."""
    def run(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        words, seen, followers, follower, times = (
            np.concatenate([_array(v, kind) for v in table.column(name)]) for name, kind in
            (("words", np.uint64), ("seen", np.int64), ("followers", np.uint32), ("next", np.uint32), ("times", np.uint32)))
        known, place = _distinct(words)
        count = np.bincount(place, seen).astype(np.int64)
        part = np.cumsum(np.bincount(place, followers)) // PART_PAIRS
        first = np.repeat(place, followers)
        different, level = np.zeros(known.size, np.int64), np.zeros(first.size, np.uint8)
        for low, high in pairwise([*np.flatnonzero(np.diff(part, prepend=-1)), known.size]):
            at = np.flatnonzero((first >= low) & (first < high))
            before, after, often = first[at] - np.uint32(low), follower[at], times[at]
            trie = PairTrie(high - low, before[often > 0], after[often > 0], often[often > 0])
            different[low:high] = trie.count_followers(np.arange(high - low))
            level[at] = trie.find(before, after)
        after_common = np.zeros(common.size, np.int64)
        _, ours, theirs = np.intersect1d(common, known, assume_unique=True, return_indices=True)
        after_common[ours] = different[theirs]
        own = count[(mix(known) % np.uint64(shards) == shard)]
        n = table.num_rows
        asked, pairs = (np.cumsum(pc.binary_length(table.column(name)).to_numpy() // size)[:-1] for name, size in (("words", 8), ("next", 4)))
        found = ([x.tobytes() for x in np.split(*x)] for x in ((count[place], asked), (different[place], asked), (level, pairs)))
        return pa.table([table.column("block"), table.column("shard"), *(pa.array(f, pa.binary()) for f in found),
                         pa.array([int(own.sum())] * n), pa.array([int((own > 0).sum())] * n),
                         pa.array([after_common.tolist()] + [None] * (n - 1), pa.list_(pa.int64()))], NAMES)

    return asked.groupBy("shard").applyInArrow(run, ANSWER)


def _scored(blocks: DataFrame, answers: DataFrame, shards: int, common: np.ndarray, after_common: np.ndarray,
            tokens: int, distinct: int) -> DataFrame:
    """Adds up the log probabilities of each text's tokens from the answers to its block."""
    added = [StructField("n_tokens", LongType()), StructField("n_known", LongType()),
             StructField("base_score", DoubleType()), StructField("score", DoubleType())]
    row = blocks.schema["rows"].dataType.elementType

    def run(block: pa.Table, found: pa.Table) -> pa.Table:
        sizes, words = (_array(block.column(c)[0], k) for c, k in (("sizes", np.uint32), ("words", np.uint64)))
        codes = _codes(block.column("codes")[0])
        pairs = Pairs(words, codes, shards, common)
        seen, followers, level = np.zeros(words.size), np.zeros(words.size), np.zeros(pairs.first.size, np.uint8)
        for shard, *packed in zip(*(found.column(c) for c in ("shard", "seen", "followers", "levels"))):
            asked, at = pairs.of(shard.as_py())
            own = pairs.home[asked] == shard.as_py()
            seen[asked[own]], followers[asked[own]] = (_array(p, np.int64)[own] for p in packed[:2])
            level[at] = _array(packed[2], np.uint8)
        followers[pairs.common] = after_common[np.searchsorted(common, words[pairs.common])]
        alone = (seen + UNSEEN) / (tokens + UNSEEN * (distinct + 1))
        times = np.concatenate(([0], STEPS))[level]
        weight, after = followers[pairs.first], alone[pairs.second]
        total = seen[pairs.first] + weight
        np.divide(times + weight * after, total, out=after, where=total > 0)
        starts = np.cumsum(sizes, dtype=np.int64) - sizes
        sums = [np.add.reduceat(value[at], starts) for value, at in (
            ((seen > 0).astype(np.int64), codes), (np.log10(alone), codes), (np.log10(after), pairs.of_token))]
        rows = block.column("rows").combine_chunks().flatten()
        return pa.table([rows, pa.array(sizes, pa.int64()), *map(pa.array, sums)], ["row", *(f.name for f in added)])

    grouped = blocks.select("block", "rows", "sizes", "words", "codes").groupBy("block").cogroup(answers.groupBy("block"))
    return grouped.applyInArrow(run, StructType([StructField("row", row), *added]))


def score(docs: DataFrame, train: str = "train") -> DataFrame:
    """Log10 probability of every whole `text`, learnt from the rows where the column `train` is true.

    Tokens are words, A-Z read as a-z, and an end after each text. A pair of neighbours is as likely as its
    count and its second word's own frequency say; the more different words have followed the first
    one, the more the latter weighs. Counts of pairs lie in compact tries, each for some first words of a shard.
    Texts are read in blocks; each block sends its distinct words and pairs to the shards once, to be counted
    there and looked up. Blocks and shards have a bounded size, so their number grows with the corpus.

    Returns every row without its text, with n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (from single words alone) and score. A NULL or empty text has the end as its only token; a NULL
    in `train` counts as false; repeated rows count each time. Without training rows every token is
    certain. An empty table gives no rows. Words are told apart by 64 bits, following words by 32."""
    given = ("text", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    rows = docs.select(F.struct(*[c for c in docs.columns if c not in given]).alias("row"), "text",
                       F.coalesce(train, F.lit(False)).alias("train"))
    with small_batches(docs.sparkSession, BATCH_BYTES):
        blocks = save(_blocks(rows), "token-blocks")
    size = blocks.agg(F.sum(F.octet_length("codes")) / 4).first()[0] or 0
    often = blocks.select(F.inline("common")).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") > COMMON * size)
    common = np.sort(np.array([r.word for r in often.collect()], np.int64).view(np.uint64))  # fewer than 1 / COMMON
    shards = int(size // SHARD_TOKENS) + 1
    with small_batches(docs.sparkSession, BATCH_BYTES):
        answers = save(_answer(_ask(blocks, shards, common), shards, common), "pair-levels")
    totals = answers.groupBy("shard").agg(F.first("tokens").alias("tokens"), F.first("distinct").alias("distinct"))
    tokens, distinct = totals.agg(F.sum("tokens"), F.sum("distinct")).first()
    after = answers.select(F.posexplode("after_common").alias("place", "n")).groupBy("place").agg(F.sum("n").alias("n"))
    after_common = np.array([r.n for r in after.orderBy("place").collect()], np.int64)
    scored = _scored(blocks, answers.drop("after_common"), shards, common, after_common, tokens or 0, distinct or 0)
    return scored.select("row.*", "n_tokens", "n_known", F.lit(tokens or 0).cast("long").alias("train_tokens"), "base_score", "score")
