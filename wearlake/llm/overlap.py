"""Exact Jaccard join of documents on word shingles, by partitioning the universe of shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearlake.llm.graph import components
from wearlake.llm.staging import save, text_batches, tidy
from wearlake.llm.words import mix, shingles, word_hashes

WIDTH, PERCENT = 5, 80
#: First set size of each size band.
BANDS = [1]
while BANDS[-1] < 1 << 40:
    BANDS.append(max(BANDS[-1] + 1, BANDS[-1] * 3 // 2))
#: Up to this set size, one-deletion neighbourhoods of few segments cost less than many segments.
SMALL = 64
#: 64-bit words of the short sketch that travels with every signature of a set.
SHORT = 16
#: 64-bit words of the table that tells which texts are worth shuffling.
SLOTS = 1 << 18
#: Buckets of more sets than this are split before their sets are compared with each other.
CROWD = 64


def set_of(text: str | None, width: int) -> np.ndarray:
    return shingles(word_hashes(text), width)


def set_id(own: np.ndarray) -> int:
    """A 64-bit name of a set; a billion different sets would share one name with a 3 % chance."""
    total = np.sum(mix(own), dtype=np.uint64) + np.uint64(own.size)
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0])


def sketch(own: np.ndarray, cells: int | None = None) -> np.ndarray:
    """Parity of the number of shingles in each cell; by default about as many cells as shingles."""
    cells = cells or max(64, 1 << int(own.size).bit_length())
    return np.packbits((np.bincount((mix(own) & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1).astype(np.uint8))


def least_difference(x: np.ndarray, y: np.ndarray) -> int:
    """A number of shingles that the sketched sets differ by at least: each flips one cell."""
    while x.size != y.size:
        x, y = (x, y) if x.size < y.size else (y, x)
        y = y[:y.size // 2] ^ y[y.size // 2:]
    return int(np.bitwise_count(x ^ y).sum())


def signatures(own: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(signature, need) of a set: two sets that link share at least `need` signatures.

    Linked sets in a band of sizes up to `top` differ in at most `errors` shingles. Shingles are
    hashed into segments. Small sets use errors // 2 + 1 segments: some segment differs by one
    shingle at most, and shows in the neighbourhoods left by deleting one. Larger sets use
    errors + 1 + spare segments, of which spare + 1 must agree: far more than a few passages in
    common bring about, so long texts that share only these are told apart. Empty segments agree too often
    to be of use and are left out, unless a set has more of them than `spare`; such sets list all
    segments once more among themselves."""
    n, out, needs = own.size, [], []
    first = np.searchsorted(BANDS, -(-n * percent // 100), "right") - 1
    last = np.searchsorted(BANDS, n, "right") - 1
    for band in range(first, last + 1):
        top = BANDS[band + 1] - 1
        errors = (100 - percent) * top // percent
        small = top <= SMALL
        spare = 0 if small else 2 + errors // 3
        parts = errors // 2 + 1 if small else errors + 1 + spare
        salted = mix(own + np.uint64(band * 2 + 1))
        part = (salted >> np.uint64(33)) % np.uint64(parts)
        part = part.astype(np.int64)
        low = np.bincount(part, salted & np.uint64(0xFFFFFFFF), parts).astype(np.uint64)
        high = np.bincount(part, salted >> np.uint64(32), parts).astype(np.uint64)
        place = mix(np.arange(parts, dtype=np.uint64) + np.uint64(band << 32))
        whole = low + (high << np.uint64(32))
        if small:
            kept = [mix(whole ^ place)]
            if errors:
                kept.append(mix((whole[part] - salted) ^ place[part]))
            kept, need = np.concatenate(kept), 1
        else:
            held = np.bincount(part, minlength=parts) > 0
            empty = parts - np.count_nonzero(held)
            kept, need = mix(whole[held] ^ place[held]), max(1, spare + 1 - empty)
            if empty > spare:
                kept = np.concatenate([kept, mix(mix(whole ^ place) + np.uint64(1))])
        out.append(kept)
        needs.append(np.full(kept.size, need, np.int32))
    return np.concatenate(out), np.concatenate(needs)


def _signed(texts: DataFrame, width: int, percent: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["signature", "node", "need"]
        signed: set[int] = set()  # of this task's texts: copies add nothing to the shuffle
        for batch in batches:
            held, size = [], 0
            for i, text in enumerate(batch.column(0)):
                own = set_of(text.as_py(), width)
                if own.size and (node := set_id(own)) not in signed:
                    signed.add(node)
                    marks, need = signatures(own, percent)
                    held.append((marks.view(np.int64), np.full(marks.size, node), need))
                    size += marks.size
                if held and (size > 200_000 or i == batch.num_rows - 1):
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held)], names)
                    held, size = [], 0
            if held:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held)], names)
    return texts.mapInArrow(run, "signature long, node long, need int")


def _texts_of(sets: DataFrame, whole: DataFrame) -> DataFrame:
    """(node, text) of the sets, each from the row it was taken `from`.

    Most other texts are recognised by a few bits of their hash and dropped where they are read,
    so the shuffle carries little more than the texts asked for."""
    slot = F.col("written").bitwiseAND(SLOTS - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright("written", 58).bitwiseAND(63).cast("int"))
    asked = save(sets.select("node", "from.*"), "asked-texts")
    table = asked.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits"))
    likely = (whole.join(F.broadcast(table), slot == F.col("slot")).where(F.col("bits").bitwiseAND(bit) != 0)
              .select(F.col("key").alias("own"), F.col("written").alias("hash"), "text"))
    return asked.join(likely, F.col("key").eqNullSafe(F.col("own")) & (F.col("written") == F.col("hash"))).select("node", "text")


def _rare(rooted: DataFrame) -> DataFrame:
    """The rows of (signature, node, need, root) that sets of different roots must meet by.

    Of the `need` signatures that linked sets share, the rarest is not among either set's need - 1 commonest."""
    apart = (rooted.groupBy("signature").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("size"))
             .where("low < high").select("signature", "size"))
    commonest = Window.partitionBy("node", "need").orderBy(F.desc("size"), "signature")
    return (rooted.join(apart, "signature").withColumn("place", F.row_number().over(commonest)).where("place >= need")
            .select("signature", "node", "root"))


def _refined(crowded: DataFrame, sets: DataFrame, whole: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """(links, signatures) in place of crowded signatures (signature, node, root, least).

    Sets that meet by crowded signatures form a crowd, and its centre holds the shingles of more than
    half of them. Two sets differ by no more than both differ from the centre. If that is little enough they
    link, and then both link with the set nearest to the centre, so no such pair needs a comparison.
    All other pairs that link have differences from the centre in common: these are the new signatures."""
    @F.pandas_udf("array<long>")
    def members(texts: pd.Series) -> pd.Series:
        return pd.Series([set_of(t, width).view(np.int64) for t in texts])

    crowds = components(crowded.select(F.col("least").alias("a"), F.col("node").alias("b"))).withColumnRenamed("root", "crowd")
    crowds = crowds.join(crowded.groupBy("node").agg(F.min("root").alias("root")), "node")
    texts = _texts_of(sets.join(crowds, "node", "left_semi"), whole).dropDuplicates(["node"])
    held = save(texts.select("node", members("text").alias("own")).join(crowds, "node"), "crowds")
    centres = (held.select("crowd", F.explode("own").alias("shingle")).groupBy("crowd", "shingle").agg(F.count("*").alias("n"))
               .join(held.groupBy("crowd").agg(F.count("*").alias("size")), "crowd").where("2 * n > size")
               .groupBy("crowd").agg(F.collect_list("shingle").alias("centre")))
    centre = F.coalesce("centre", F.array().cast("array<long>"))
    # Two sets link if their differences, each less what its size allows, add up to 0 at most.
    n = F.size("own").cast("long")
    over = F.size("differences") * F.lit(100 + percent).cast("long") - n * (100 - percent)
    held = (held.join(centres, "crowd", "left")
            .withColumn("differences", F.concat(F.array_except("own", centre), F.array_except(centre, "own")))
            .select("crowd", "node", "root", "differences", n.alias("n"), over.alias("over")))
    held = save(held, "differences")
    nearest = held.groupBy("crowd").agg(F.min(F.struct("over", "node", "root")).alias("nearest"))
    held = held.join(nearest, "crowd").withColumn("excess", F.col("over") + F.col("nearest.over"))
    links = held.where("excess <= 0 and node <> nearest.node").select(F.col("nearest.node").alias("a"), F.col("node").alias("b"))
    # Linked sets have half of what both are over in common. The other is over by as much as the nearest set
    # at least, and can't be much nearer to the centre than this one.
    alike = F.col("over") * percent - F.col("n") * (100 - percent) * 100
    need = F.greatest(F.lit(1), F.ceil(F.col("excess") / (2 * (100 + percent))), F.ceil(alike / (percent * (100 + percent)))).cast("int")
    root = F.when(F.col("excess") <= 0, F.col("nearest.root")).otherwise(F.col("root"))
    finer = (held.select("crowd", "node", need.alias("need"), root.alias("root"), F.explode("differences").alias("shingle"))
             .select(F.xxhash64("crowd", "shingle").alias("signature"), "node", "need", "root"))
    return save(links, "links"), save(finer, "rooted")


def _linked(pairs: DataFrame, sets: DataFrame, whole: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the similarity, counted on the whole sets."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = [set_of(t.as_py(), width).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(members, pa.binary())], ["node", "members"])

    @F.pandas_udf("boolean")
    def alike(x: pd.Series, y: pd.Series) -> pd.Series:
        def one(p: bytes, q: bytes) -> bool:
            p, q = np.frombuffer(p, np.uint64), np.frombuffer(q, np.uint64)
            both = np.intersect1d(p, q, assume_unique=True).size
            return 100 * both >= percent * (p.size + q.size - both)
        return pd.Series([one(p, q) for p, q in zip(x, y)], dtype=bool)

    @F.pandas_udf("boolean")
    def maybe(x: pd.Series, y: pd.Series, total: pd.Series) -> pd.Series:
        least = [least_difference(np.frombuffer(p, np.uint8), np.frombuffer(q, np.uint8)) for p, q in zip(x, y)]
        return pd.Series(np.array(least, dtype="int64") * (100 + percent) <= total.to_numpy() * (100 - percent))

    def with_both(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
        for end in "ab":
            pairs = pairs.join(sets.select(F.col("node").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in columns]), end)
        return pairs

    near = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    close = with_both(pairs, sets, "n", "sketch").where(near).where(maybe("sketch_a", "sketch_b", F.col("n_a") + F.col("n_b")))
    close = save(close.select("a", "b"), "close-pairs")
    # Few sets are left to compare as a whole; only their texts are fetched.
    left = sets.join(close.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node", "left_semi")
    members = save(_texts_of(left, whole).mapInArrow(packed, "node long, members binary").dropDuplicates(["node"]), "compared-sets")
    return with_both(close, members, "members").where(alike("members_a", "members_b")).select("a", "b")


@tidy
def link(df: DataFrame, text: str = "text", key: str = "doc_id", width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """(key, n_shingles, component_id) for every row.

    A text's set holds its distinct runs of `width` words, or the whole sequence if it has fewer.
    Two rows link when their sets' Jaccard similarity is at least `percent` / 100; component_id is
    the least key reachable by links. Rows are matched by shared signatures and then verified on
    whole sets. In a bucket of one signature, all sets are first compared with the least; only
    sets that are still apart after that are compared with each other, and each set leaves out
    as many of its largest buckets as a link can spare. Buckets that are still large are split by
    what their sets have beside the shingles common to most, so a large group of near copies
    isn't compared pair by pair.

    NULL texts and texts without words have an empty set, link with nothing and are their own
    component. Equal sets are one node, however many rows have them. Rows with a NULL key take
    part; a component of NULL keys alone has a NULL component_id. An empty table gives no rows."""
    @F.pandas_udf("n long, node long, short array<long>, sketch binary")
    def profile(texts: pd.Series) -> pd.DataFrame:
        own = [set_of(t, width) for t in texts]
        return pd.DataFrame({"n": [s.size for s in own], "node": [set_id(s) for s in own],
                             "short": [sketch(s, 64 * SHORT).view(np.int64) for s in own], "sketch": [sketch(s).tobytes() for s in own]})

    # With the hash of its text, rows without a key don't all meet each other.
    whole = text_batches(df).select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("written"))
    rows = save(whole.select("key", "written", profile("text").alias("p")).select("key", "written", "p.*"), "shingle-sets")

    one_signature = Window.partitionBy("signature")
    shared = (_signed(whole.select("text"), width, percent)
              .withColumn("least", F.min("node").over(one_signature)).withColumn("most", F.max("node").over(one_signature))
              .where("least < most").select("signature", "node", "need", "least").distinct())
    shared = save(shared, "shared-signatures")
    first = save(shared.where("least < node").select(F.col("least").alias("a"), F.col("node").alias("b")).distinct(), "pairs")

    sets = rows.groupBy("node").agg(F.min(F.struct("key", "written")).alias("from"), *[F.first(c).alias(c) for c in ("n", "short", "sketch")])
    sets = save(sets.join(shared.select("node").distinct(), "node", "left_semi"), "sketched-sets")
    links = save(_linked(first, sets, whole, width, percent), "links")

    roots = components(links)
    # The least set of a bucket has been compared with all others there.
    rooted = save(shared.where("node <> least").join(roots, "node", "left").select("signature", "node", "need", F.coalesce("root", "node").alias("root")), "rooted")
    kept = rare = save(_rare(rooted), "rare-signatures")
    most = None
    while True:
        full = save(rare.groupBy("signature").agg(F.count("*").alias("size"), F.min("node").alias("least")).where(F.col("size") > CROWD), "full-buckets")
        size = full.agg(F.max("size")).first()[0]
        # Buckets that another split would hardly make smaller are compared as they are.
        if size is None or most is not None and 2 * size > most:
            break
        certain, finer = _refined(rare.join(full, "signature"), sets, whole, width, percent)
        links, most = links.unionByName(certain), size
        rare = save(_rare(finer), "rare-signatures")
        kept = kept.join(full, "signature", "left_anti").unionByName(rare)
    kept = save(kept.join(sets.select("node", "n", "short"), "node").select("signature", "node", "root", "n", "short"), "apart")
    # Most pairs of a bucket differ so much that the short sketches settle it before any pair is shuffled.
    differ = sum(F.bit_count(F.col("x.short")[i].bitwiseXOR(F.col("y.short")[i])) for i in range(SHORT))
    second = (kept.alias("x").join(kept.alias("y"), "signature").where("x.node < y.node and x.root <> y.root")
              .where(differ * (100 + percent) <= (F.col("x.n") + F.col("y.n")) * (100 - percent))
              .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct().join(first, ["a", "b"], "left_anti"))
    links = save(links.unionByName(_linked(second, sets, whole, width, percent)), "links")

    joined = rows.join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = joined.where("n > 0").groupBy("root").agg(F.min("key").alias("component_id"))
    return joined.join(names, "root", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id"))


def keep_one(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row of each group of near duplicates: that of the least key, NULL keys last.

    A row is known by its key and text, so rows without a key are judged like all others, and
    rows that share a key but not a text are judged apart. Exact repeats of key and text count as
    one row. Texts without words are in no group and stay."""
    written = F.xxhash64(text)
    own = F.struct(F.col(key).isNull().alias("missing"), F.col(key).alias("key"), written.alias("written"))
    groups = link(df.select(F.col(text).alias("text"), own.alias("own")), "text", "own")
    stay = groups.where(F.col("own").eqNullSafe(F.col("component_id"))).select("own").distinct()
    return df.join(stay, F.col(key).eqNullSafe(F.col("own.key")) & (written == F.col("own.written")), "left_semi").dropDuplicates([key, text])
