"""Byte-level BPE encoding and decoding with a public rank file."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from wearlake.llm.staging import text_batches

#: How the rank files' authors split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_PAIR = 1 << 62
#: Pieces up to SHORT bytes merge in batches of AT_ONCE bytes.
SHORT = 64
AT_ONCE = 1 << 16
REMEMBERED = 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of base64 tokens and ranks beside the driver."""
    with open(path, "rb") as lines:
        return {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines) if t}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one split piece: the leftmost pair of least rank merges until none is left.

    A segment tree over byte positions holds rank * length + position of the pair that starts
    there, so its root is the leftmost minimum. A merge changes the merged pair, the pair before
    it and the pair after it: three point updates up the tree."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    width = 1 << (n - 1).bit_length()
    end = list(range(1, n + 1))  # where the part that starts here stops
    back = list(range(-1, n - 1))  # where the part before it starts
    tree = [NO_PAIR] * (2 * width)
    rank = ranks.get
    for i in range(n - 1):
        r = rank(piece[i:i + 2])
        if r is not None:
            tree[width + i] = r * n + i
    for i in range(width - 1, 0, -1):
        a, b = tree[2 * i], tree[2 * i + 1]
        tree[i] = a if a < b else b
    while tree[1] < NO_PAIR:
        i = tree[1] % n
        gone = end[i]
        end[i] = after = end[gone]
        if after < n:
            back[after] = i
        live = [(gone, n), (i, after)]
        if i:
            live.append((back[i], i))
        for start, middle in live:
            r = rank(piece[start:end[middle]]) if middle < n else None
            at = width + start
            tree[at] = NO_PAIR if r is None else r * n + start
            while at > 1:
                at >>= 1
                a, b = tree[2 * at], tree[2 * at + 1]
                low = a if a < b else b
                if tree[at] == low:
                    break
                tree[at] = low
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:end[i]]])
        i = end[i]
    return ids


class Merger:
    """Runs the same segment tree over many short pieces at once, one row of numpy arrays each."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.first = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = sorted((ranks[t[:k]] << 32 | ranks[t[k:]], r) for t, r in ranks.items()
                       for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks)
        self.pairs, self.merged = (np.array(x, np.int64) for x in zip(*pairs))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids; NO_PAIR where the two don't merge or one is missing (-1)."""
        key = left << 32 | np.maximum(right, 0)
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.merged[at], NO_PAIR)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of pieces that have 2 to SHORT bytes and are no tokens themselves."""
        width = 1 << (max(map(len, pieces)) - 1).bit_length()
        count = len(pieces)
        length = np.array([len(p) for p in pieces])
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(count, width)
        place = np.arange(width)
        ids = np.full((count, width + 1), -1, np.int64)  # the last column stands for "no part"
        ids[:, :width] = np.where(place < length[:, None], self.first[raw], -1)
        after = np.tile(np.append(place + 1, width), (count, 1))
        before = np.tile(np.append(np.where(place > 0, place - 1, width), width), (count, 1))
        tree = np.full((count, 2 * width), NO_PAIR, np.int64)

        def leaf(rank: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.where(rank < NO_PAIR, rank * width + at, NO_PAIR)

        tree[:, width:] = leaf(self._rank(ids[:, :-1], ids[:, 1:]), place)
        level = width // 2
        while level:
            tree[:, level:2 * level] = tree[:, 2 * level:4 * level].reshape(count, level, 2).min(axis=2)
            level //= 2
        ids, after, before, tree = (x.reshape(-1) for x in (ids, after, before, tree))
        rows = np.flatnonzero(tree[1::2 * width] < NO_PAIR)
        while rows.size:
            row, top = rows * (width + 1), rows * (2 * width)
            rank, i = np.divmod(tree[top + 1], width)
            gone, leads = after[row + i], before[row + i]
            follows = after[row + gone]
            ids[row + i] = rank
            ids[row + gone] = -1
            after[row + i] = follows
            before[row + follows] = i
            some = np.flatnonzero(leads < width)
            left = leads[some]
            first = leaf(self._rank(ids[row[some] + left], rank[some]), left)
            changed = [(top, gone, NO_PAIR), (top, i, leaf(self._rank(rank, ids[row + follows]), i)), (top[some], left, first)]
            for base, at, value in changed:
                at = at + width
                tree[base + at] = value
                for _ in range(width.bit_length() - 1):
                    at = at >> 1
                    pair = base + 2 * at
                    tree[base + at] = np.minimum(tree[pair], tree[pair + 1])
            rows = rows[tree[top + 1] < NO_PAIR]
        ids = ids.reshape(count, width + 1)
        there = ids[:, :width] >= 0
        packed, stop = ids[:, :width][there].astype("<u4").tobytes(), np.cumsum(there.sum(axis=1)) * 4
        return [packed[a:b] for a, b in zip([0, *stop[:-1].tolist()], stop.tolist())]


class Codec:
    """Encodes texts to packed ids and back.

    Text is looked up by the words between single spaces, where no match of PATTERN can span;
    words met before are remembered, up to a bound. Tasks of one worker share that memory."""

    def __init__(self, ranks: dict[bytes, int]):
        self.merger, self.pattern = Merger(ranks), regex.compile(PATTERN)
        self.words: dict[str, bytes] = {}
        tokens = {r: t for t, r in ranks.items()}
        size = np.zeros(max(tokens) + 2, np.int64)
        size[[r + 1 for r in tokens]] = [len(t) for t in tokens.values()]
        self.start, self.bytes = np.cumsum(size), np.frombuffer(b"".join(tokens[r] for r in sorted(tokens)), np.uint8)

    def _ids(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text, every distinct piece merged once."""
        split = [self.pattern.findall(t) for t in texts]
        known, by_width = {}, {}
        for piece in set().union(*split):
            raw = piece.encode("utf-8")
            if raw in self.merger.ranks or len(raw) > SHORT:
                known[piece] = np.array(merge(raw, self.merger.ranks), "<u4").tobytes()
            else:
                by_width.setdefault((len(raw) - 1).bit_length(), []).append((piece, raw))
        for bits, some in by_width.items():
            step = AT_ONCE >> bits
            for at in range(0, len(some), step):
                names, raws = zip(*some[at:at + step])
                known.update(zip(names, self.merger.merge(list(raws))))
        return [b"".join(map(known.__getitem__, pieces)) for pieces in split]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        # Runs of white space that hold a space are one match, so such texts are split whole.
        plain = ["  " not in t and not t.endswith(" ") for t in texts]
        split = [t.split(" ") if p else [] for t, p in zip(texts, plain)]
        new = set().union(*(w[1:] for w in split)) - self.words.keys()
        if len(self.words) + len(new) > REMEMBERED:
            self.words.clear()
            new = set().union(*(w[1:] for w in split))
        new = list(new)
        self.words.update(zip(new, self._ids([" " + w for w in new])))
        heads = self._ids([w[0] if w else t for w, t in zip(split, texts)])
        return [h + b"".join(map(self.words.__getitem__, w[1:])) for h, w in zip(heads, split)]

    def decode(self, ids: bytes) -> bytes:
        ids = np.frombuffer(ids, "<u4")
        start = self.start[ids]
        size = self.start[ids.astype(np.int64) + 1] - start
        stop = np.cumsum(size)
        return self.bytes[np.arange(stop[-1] if ids.size else 0) + np.repeat(start - stop + size, size)].tobytes()


def _mapped(df: DataFrame, source: str, added: list[StructField], ranks: dict[bytes, int], one) -> DataFrame:
    """Adds columns computed from the values of `source`, one Arrow batch after another."""
    names = [f.name for f in added]
    kept = text_batches(df).select(*[c for c in df.columns if c not in names])
    table = kept.sparkSession.sparkContext.broadcast(Codec(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = table.value
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                new = one(codec, batch.column(source).to_pylist())
                yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, *names])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, *added]))


def encode(df: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """Adds `token_ids` (packed little-endian unsigned 32-bit ids) and `n_tokens`.

    The ids are those of byte-level BPE over each match of PATTERN, without special tokens. A
    NULL text counts as empty and has no ids. Each row stands alone, so repeated rows, ties and
    NULLs elsewhere change nothing; an empty table gives no rows."""
    def one(codec: Codec, values: list[str | None]) -> list[pa.Array]:
        ids = codec.encode([v or "" for v in values])
        return [pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64())]
    return _mapped(df, text, [StructField("token_ids", BinaryType()), StructField("n_tokens", LongType())], ranks, one)


def decode(df: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids") -> DataFrame:
    """Adds `decoded`: the bytes that packed ids stand for; NULL ids give no bytes."""
    def one(codec: Codec, values: list[bytes | None]) -> list[pa.Array]:
        return [pa.array([codec.decode(v or b"") for v in values], pa.binary())]
    return _mapped(df, ids, [StructField("decoded", BinaryType())], ranks, one)
