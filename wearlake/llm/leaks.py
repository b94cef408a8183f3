"""Benchmark passages in a corpus, paraphrases included, by latent semantic retrieval."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearlake.llm.staging import save, text_batches
from wearlake.llm.words import mix, word_hashes

#: Benchmark items searched for in one pass; larger benchmarks take several.
ITEMS = 224
#: Words in a passage of the term matrix, and in half of a search window.
PASSAGE, HALF = 32, 16
LATENT, SPARE = 240, 16
#: Passages or windows handled at once, which bounds memory for texts of any length.
STRETCH = 4096
#: Rows of a partial sum that travel together.
ROWS = 16
CANDIDATE, LEAK, LEAK_WITH_ANSWER = 0.2, 0.6, 0.5
#: Words of an item that have one vector; longer items have several, or no window would be near them.
PIECE = 256
#: Least share of an item's weight in the words found: common words alone don't make a leak.
TELLING = 0.4
MOST = 65535


def common_subsequence(item: list[int], words: list[int]) -> int:
    """Length of the longest common subsequence; bit i of the state stands for item word i."""
    places: dict[int, int] = {}
    for i, term in enumerate(item):
        if term:
            places[term] = places.get(term, 0) | 1 << i
    every = state = (1 << len(item)) - 1
    for term in words:
        hit = state & places.get(term, 0)
        if hit:
            state = ((state + hit) | (state - hit)) & every
    return len(item) - state.bit_count()


def run_sums(space: np.ndarray, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of space[rows] over each run of rows; a run ends where the next starts."""
    size = np.diff(np.append(starts, rows.size))
    if size.max(initial=0) > 2 * PASSAGE:  # long runs are summed piece by piece
        pieces = -(-size // PASSAGE)
        first = np.cumsum(pieces) - pieces
        cuts = np.repeat(starts, pieces) + (np.arange(pieces.sum()) - np.repeat(first, pieces)) * PASSAGE
        return run_sums(run_sums(space, rows, cuts), np.arange(cuts.size), first)
    out = np.empty((starts.size, space.shape[1]), np.float32)
    order = np.argsort((-size).astype(np.int16), kind="stable")  # the runs that go on are always the first ones of a part
    total, row = np.empty((2, 256, space.shape[1]), np.float32)
    for at in range(0, starts.size, 256):
        runs = order[at:at + 256]
        start, own = starts[runs], size[runs]
        total[:runs.size] = 0
        going = np.searchsorted(-own, -np.arange(own[0]), "left")
        for k, n in enumerate(going.tolist()):
            np.take(space, rows[start[:n] + k], axis=0, out=row[:n], mode="clip")
            total[:n] += row[:n]
        out[runs] = total[:runs.size]
    return out


@dataclass
class Index:
    """A block of benchmark items and the latent space in which they are searched."""

    terms: np.ndarray  # sorted hashes of the items' words; term t of a text is terms[t - 1], 0 any other word
    names: list
    items: list[list[int]]
    answers: list[set[int] | None]
    weight: np.ndarray | None = None  # by term; 0 for other words
    axes: np.ndarray | None = None  # terms x latent dimensions, weighted
    vectors: np.ndarray | None = None  # pieces of items x latent dimensions, by their whole length
    owner: np.ndarray | None = None  # the item of each piece
    counts: np.ndarray | None = None  # terms x items: how often the item has the term, MOST at most

    @cached_property
    def length(self) -> np.ndarray:
        return np.array([len(i) for i in self.items])

    @cached_property
    def whole(self) -> np.ndarray:
        """The weight of each item's different words."""
        return np.array([self.weight[np.unique(i)].sum() for i in self.items])

    def code(self, words: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.terms, words), self.terms.size - 1)
        return np.where(self.terms[at] == words, at + 1, 0).astype(np.uint32)

    def search(self, names: list, texts: list[np.ndarray]) -> Iterator[tuple]:
        """(document, item, share of the item's words found in order, first word of the window)."""
        size = np.array([t.size for t in texts])
        blocks = -(-size // HALF)
        last = np.cumsum(blocks)
        words = np.concatenate(texts)
        told = np.flatnonzero(words)
        terms = words[told]
        block = (told + np.repeat((last - blocks) * HALF - np.cumsum(size) + size, size)[told]) // HALF
        whole = np.bincount(block, self.weight[terms]**2, last[-1])
        owner = np.repeat(np.arange(len(texts)), blocks)
        follows = np.append(owner[1:] == owner[:-1], False)
        whole += np.where(follows, np.append(whole[1:], 0), 0)
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for lo in range(0, last[-1], STRETCH):
            hi = min(lo + STRETCH, last[-1])
            inside = slice(*np.searchsorted(block, [lo, hi + 1]))  # the last window reaches into block hi
            starts = np.flatnonzero(np.diff(block[inside], prepend=-1))
            latent = np.zeros((hi - lo + 1, self.axes.shape[1]), np.float32)
            latent[block[inside][starts] - lo] = run_sums(self.axes, terms[inside], starts)
            window = latent[:-1] + np.where(follows[lo:hi, None], latent[1:], 0)
            near = window @ self.vectors.T / np.sqrt(np.maximum(whole[lo:hi], 1e-9))[:, None]
            at, piece = np.nonzero(near >= CANDIDATE)
            doc, item = owner[lo + at], self.owner[piece]
            at = (lo + at - (last - blocks)[doc]) * HALF
            # Of the many windows in a copy of a long item, one in each quarter of its length is enough.
            once = np.unique(np.stack([doc, item, at // self._stride(item)]), axis=1, return_index=True)[1]
            doc, item, at = doc[once], item[once], at[once]
            for doc, i, at in self._full_enough(words, np.cumsum(size) - size, size, doc, item, at):
                item = self.items[i]
                region = texts[doc][max(0, at - len(item) // 2):at + HALF + len(item) + int(self._stride(i))]
                answer = self.answers[i]
                least = LEAK_WITH_ANSWER if answer and answer <= set(region.tolist()) else LEAK
                share = self._share(i, region, least)
                if share >= least and share > best.get((doc, i), (0, 0))[0]:
                    best[doc, i] = share, at
        for (doc, i), (share, at) in best.items():
            yield names[doc], self.names[i], share, at

    def _stride(self, item: np.ndarray | int) -> np.ndarray:
        return np.maximum(HALF, self.length[item] // 4)

    def _share(self, i: int, region: np.ndarray, least: float) -> float:
        """Share of the item's words found in order; 0 if it is below `least` or holds only common words.

        The words of a short item must also stand close together."""
        item, there = self.items[i], np.flatnonzero(self.counts[region, i])
        words = region[there]
        share = common_subsequence(item, words.tolist()) / len(item)
        if share < least:
            return 0
        spans = [words]
        if len(item) <= 2 * HALF:
            ends = np.searchsorted(there, there + len(item) + max(3, len(item) // 2))
            spans = [words[k:end] for k, end in enumerate(ends.tolist()) if end - k >= least * len(item) - 1e-9]
        best = 0
        for span in spans:
            if self.weight[np.unique(span)].sum() >= TELLING * self.whole[i]:
                best = max(best, common_subsequence(item, span.tolist()) / len(item))
                if best == share:
                    break
        return best

    def _full_enough(self, words: np.ndarray, first: np.ndarray, size: np.ndarray, doc: np.ndarray, item: np.ndarray,
                     at: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """The (document, item, place) around which enough words of the item stand, in whatever order."""
        length = self.length
        least = length * np.where([bool(a) for a in self.answers], LEAK_WITH_ANSWER, LEAK)
        for k in range(0, doc.size, STRETCH):
            d, i, a = doc[k:k + STRETCH], item[k:k + STRETCH], at[k:k + STRETCH]
            start = np.maximum(0, a - length[i] // 2)
            reach = np.minimum(size[d], a + HALF + length[i] + self._stride(i)) - start
            ends = np.cumsum(reach)
            place = np.arange(ends[-1]) + np.repeat(first[d] + start - ends + reach, reach)
            there, owner = self.counts[words[place], np.repeat(i, reach)], np.repeat(np.arange(d.size), reach)
            hit = np.flatnonzero((there > 0) & np.repeat(np.add.reduceat(there > 0, ends - reach, dtype=np.int64) >= least[i] - 1e-9, reach))
            # A word counts no more often than the item has it.
            pair, at_first, times = np.unique(owner[hit] * len(self.counts) + words[place[hit]], return_index=True, return_counts=True)
            owner, term = np.divmod(pair, len(self.counts))
            found = np.bincount(owner, np.minimum(times, there[hit[at_first]]), d.size)
            full = (found >= np.minimum(least[i], MOST) - 1e-9) & (np.bincount(owner, self.weight[term], d.size) >= 0.999 * TELLING * self.whole[i])
            yield from zip(d[full].tolist(), i[full].tolist(), a[full].tolist())


def passage_starts(size: np.ndarray) -> np.ndarray:
    """Where each passage starts in the joined words of texts of these sizes."""
    place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    return np.flatnonzero(place % PASSAGE == 0)


def _distinct_passages(coded: DataFrame) -> DataFrame:
    """The terms of each passage, once for all places where the same words stand."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [np.frombuffer(t, np.uint32) for t in batch.column("terms").to_pylist()]
            words = np.concatenate([np.zeros(0, np.uint32), *texts])
            starts = passage_starts(np.array([t.size for t in texts], np.int64))
            marks = np.frombuffer(b"".join(batch.column("passages").to_pylist()), np.int64)
            for at in range(0, starts.size, STRETCH):
                ends = np.append(starts, words.size)[at:at + STRETCH + 1]
                offsets = pa.py_buffer(((ends - ends[0]) * 4).astype(np.int32))
                terms = pa.Array.from_buffers(pa.binary(), ends.size - 1, [None, offsets, pa.py_buffer(words[ends[0]:ends[-1]])])
                yield pa.RecordBatch.from_arrays([pa.array(marks[at:at + STRETCH]), terms], ["passage", "terms"])
    return coded.mapInArrow(cut, "passage long, terms binary").distinct()


def _summed(rows: DataFrame) -> dict[int, np.ndarray]:
    """The sum of the vectors of each id, over rows of (id, vector); collects one row per id."""
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held[i] = held.get(i, 0) + np.frombuffer(v, np.float64)
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.int64()), pa.array([v.tobytes() for v in held.values()])], ["id", "v"])
    sums = rows.repartition("id").mapInArrow(total, "id long, v binary").collect()  # terms or dimensions of one block
    return {r.id: np.frombuffer(bytes(r.v), np.float64) for r in sums}


def _gathered(coded: DataFrame, add) -> Iterator[tuple[slice, np.ndarray]]:
    """Sums over all passages, some rows at a time. add(passage, words) returns the array for some passages."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                texts = [np.frombuffer(t, np.uint32) for t in batch.column("terms").slice(at, 1000).to_pylist()]
                size = np.array([t.size for t in texts])
                words = np.concatenate(texts)
                if words.size:
                    starts = passage_starts(size)
                    passage = np.repeat(np.arange(starts.size), np.diff(np.append(starts, words.size)))
                    for cut in range(0, starts.size, STRETCH):
                        own = slice(starts[cut], starts[cut + STRETCH] if cut + STRETCH < starts.size else None)
                        part = add(passage[own] - cut, words[own])
                        held = part if held is None else np.add(held, part, out=held)
        if held is not None:
            ids = [i for i in range(0, len(held), ROWS) if held[i:i + ROWS].any()]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array([held[i:i + ROWS].tobytes() for i in ids], pa.binary())], ["id", "v"])
    for i, v in _summed(coded.select("terms").mapInArrow(run, "id long, v binary")).items():
        yield slice(i, i + ROWS), v


def _fit(index: Index, coded: DataFrame, seed: int) -> Index:
    """Randomised SVD of the passages' TF-IDF matrix: two passes after the document frequencies."""
    count = index.terms.size + 1

    def frequency(passage: np.ndarray, words: np.ndarray) -> np.ndarray:
        there = np.unique(passage * count + words) % count
        seen = np.bincount(there, minlength=count).astype(float)
        return np.append(seen, passage[-1] + 1)[:, None]

    seen = np.zeros(count + 1)
    for rows, v in _gathered(_distinct_passages(coded), frequency):
        seen[rows] = v
    # The items count as passages too, so that every item has a place in the space.
    passages = seen[-1] + len(index.items)
    seen = seen[:-1] + np.bincount(np.concatenate([np.unique(i) for i in index.items]), minlength=count)
    # However common a term is, its weight stays above 0: an item that is copied often makes its own words common.
    weight = np.log((1 + passages) / (1 + seen)) + 1
    # Words outside the benchmark don't lengthen a window, or paraphrases would be lost as the corpus grows.
    weight[0] = 0
    index.weight = weight.astype(np.float32)

    start = np.random.default_rng(seed).standard_normal((count, LATENT + SPARE)).astype(np.float32)
    start *= index.weight[:, None]

    def project(space: np.ndarray, passage: np.ndarray, words: np.ndarray):
        told = np.flatnonzero(words)
        passage, words = passage[told], words[told]
        new = np.diff(passage, prepend=-1) > 0
        return run_sums(space, words, np.flatnonzero(new)), np.cumsum(new) - 1, words

    def spread(passage: np.ndarray, words: np.ndarray) -> np.ndarray:
        out = np.zeros(start.shape)
        sums, row, words = project(start, passage, words)
        order = np.argsort(words.astype(np.min_scalar_type(count)), kind="stable")
        starts = np.flatnonzero(np.diff(words[order].astype(np.int64), prepend=-1))
        out[words[order[starts]]] = run_sums(sums, row[order], starts)
        return out

    pieces = [(i, item[k:k + PIECE]) for i, item in enumerate(index.items) for k in range(0, len(item), PIECE)]
    index.owner = np.array([i for i, _ in pieces])
    own = np.repeat(np.arange(len(pieces)), [len(p) for _, p in pieces]), np.concatenate(index.items)
    heavy = max(1.0, passages / len(pieces))
    reach = heavy * spread(*own)
    for rows, v in _gathered(coded, spread):
        reach[rows] += v.reshape(-1, reach.shape[1])
    basis, _ = np.linalg.qr(reach * index.weight[:, None])
    loaded = (basis * index.weight[:, None]).astype(np.float32)

    def square(passage: np.ndarray, words: np.ndarray) -> np.ndarray:
        sums = project(loaded, passage, words)[0]
        return (sums.T @ sums).astype(float)

    gram = heavy * square(*own)
    for rows, v in _gathered(coded, square):
        gram[rows] += v.reshape(-1, gram.shape[1])
    _, turn = np.linalg.eigh(gram)
    index.axes = np.ascontiguousarray(loaded @ turn[:, -LATENT:]).astype(np.float32)
    rows = [index.axes[p].sum(0) / max(np.linalg.norm(index.weight[p]), 1e-9) for _, p in pieces]
    index.vectors = np.stack(rows).astype(np.float32)
    index.counts = np.stack([np.minimum(np.bincount(i, minlength=count), MOST).astype(np.uint16) for i in index.items], axis=1)
    return index


def find_leaks(df: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id", item: str = "item_id",
               answer: str | None = None, seed: int = 0) -> DataFrame:
    """(key, item, share, word) for every row and benchmark item that it holds.

    Passages are compared with the items in a latent space fitted on all passages and items. In
    windows that are near an item, the item's words must occur in order: `share` of them, 0.6 at
    least, or 0.5 if the words of its answer are there too. Words that are common in the corpus
    are not enough, and those of a short item must stand close together. `word` is where the window starts.

    NULL texts and texts without words hold nothing; an item without words is never found.
    Repeated rows and items are each reported. With an empty corpus or benchmark there are no
    rows. A benchmark of any size is searched block by block."""
    kind = f"{key} {df.schema[key].dataType.simpleString()}, {item} {benchmark.schema[item].dataType.simpleString()}, share double, word long"
    pieces = F.ceil(F.greatest(F.size(F.split(text, r"\s+")), F.lit(1)) / PIECE)
    blocks = -(-int(benchmark.agg(F.sum(pieces)).first()[0] or 0) // ITEMS)
    asked = benchmark.select(F.col(item).alias("item"), F.col(text).alias("text"), (F.col(answer) if answer else F.lit(None)).alias("answer"))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("text", "item"), F.lit(max(blocks, 1))))
    found = []
    for block in range(blocks):
        rows = [(r.item, word_hashes(r.text), r.answer) for r in asked.where(F.col("block") == block).collect()]  # about ITEMS rows
        rows = [r for r in rows if r[1].size]
        if rows:
            index = Index(np.unique(np.concatenate([h for _, h, _ in rows])), [n for n, _, _ in rows], [], [])
            index.items = [(np.searchsorted(index.terms, h) + 1).tolist() for _, h, _ in rows]
            index.answers = [set(index.code(word_hashes(a)).tolist()) if a else None for _, _, a in rows]
            found.append(_search(text_batches(df).select(F.col(key).alias("key"), F.col(text).alias("text")), index, kind, seed))
    return reduce(DataFrame.unionByName, found) if found else df.sparkSession.createDataFrame([], kind)


def _search(df: DataFrame, index: Index, kind: str, seed: int) -> DataFrame:
    first = df.sparkSession.sparkContext.broadcast(index)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, passages = [], []
            for text in batch.column(1):
                words = word_hashes(text.as_py())
                place = (np.arange(words.size) % PASSAGE).astype(np.uint64)
                starts = np.arange(0, words.size, PASSAGE)
                passages.append(mix(np.add.reduceat(words * (2 * place + 1), starts)).tobytes() if words.size else b"")
                terms.append(first.value.code(words).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(terms, pa.binary()), pa.array(passages, pa.binary())],
                                             ["key", "terms", "passages"])

    coded = save(df.mapInArrow(code, f"key {df.schema['key'].dataType.simpleString()}, terms binary, passages binary"), "passage-terms")
    ready = df.sparkSession.sparkContext.broadcast(_fit(index, coded, seed))
    names = [part.split()[0] for part in kind.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = [np.frombuffer(t, np.uint32) for t in part.column(1).to_pylist()]
                hits = list(ready.value.search(part.column(0).to_pylist(), texts)) if sum(map(len, texts)) else []
                if hits:
                    yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*hits)))))

    return coded.select("key", "terms").mapInArrow(run, kind)
