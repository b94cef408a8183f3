"""The language model against plain Python, and its compact sequences against plain arrays."""

import math
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from wearlake.llm import scoring, tries

DOCS = "doc_id long, text string, train boolean, score string"


@pytest.mark.parametrize("size,top", [(0, 1), (1, 1), (1, 2**40), (500, 20), (3000, 2**40), (3000, 3000)])
def test_monotone_sequence(size, top):
    rng = np.random.default_rng(size)
    values = np.sort(rng.integers(0, top, size, np.uint64))
    packed = tries.Monotone(values, top)
    assert (packed[np.arange(size)] == values).all()
    wanted = np.concatenate((values, rng.integers(0, top, 500, np.uint64)))
    assert (packed.successor(wanted) == np.searchsorted(values, wanted)).all()


def test_scores_match_plain_python(spark, monkeypatch):
    monkeypatch.setattr(scoring, "SHARD_TOKENS", 3000)
    monkeypatch.setattr(scoring, "COMMON", 0.05)
    rng = random.Random(5)
    chain = {w: rng.sample(range(200), 3) for w in range(200)}
    texts = []
    for _ in range(250):
        word, text = rng.randrange(200), []
        for _ in range(rng.randrange(60)):
            word = rng.choice(chain[word])
            text += [rng.choice(["the", "The"])] * (rng.random() < 0.3) + [f"W{word}é"]
        texts.append(" \n".join(text))
    docs = [(i, t, i % 10 > 0, "x") for i, t in enumerate(texts)] + [
        (None, None, True, None), (1000, "", None, None), (7, texts[7], True, None), (7, texts[7], True, None), (1001, "new words", False, None)]
    got = scoring.score(spark.createDataFrame(docs, DOCS)).collect()

    tokens = [[*(t or "").lower().split(), ""] for _, t, _, _ in docs]
    seen, pairs, after = Counter(), Counter(), defaultdict(set)
    for words, (_, _, train, _) in zip(tokens, docs):
        if train:
            seen.update(words)
            pairs.update(zip(["", *words], words))
            for a, b in zip(["", *words], words):
                after[a].add(b)
    alone = {w: (seen[w] + 0.1) / (seen.total() + 0.1 * (len(seen) + 1)) for words in tokens for w in words}
    want = defaultdict(list)
    for words, (i, _, _, _) in zip(tokens, docs):
        exact = [(pairs[a, b] + len(after[a]) * alone[b]) / (seen[a] + len(after[a])) if seen[a] else alone[b] for a, b in zip(["", *words], words)]
        want[i].append((len(words), sum(seen[w] > 0 for w in words), sum(math.log10(alone[w]) for w in words), sum(map(math.log10, exact))))
    assert len(got) == len(docs) and {r.train_tokens for r in got} == {seen.total()}
    for r in got:
        n, known, base, full = want[r.doc_id][0]
        assert (r.n_tokens, r.n_known) == (n, known)
        assert r.base_score == pytest.approx(base, abs=1e-9)
        assert r.score == pytest.approx(full, abs=0.05 * n)
    unseen = [r for r in got if not r.train and r.n_tokens > 20]
    assert sum(r.score for r in unseen) > 0.7 * sum(r.base_score for r in unseen)


def test_followers_of_common_words_are_counted_in_all_shards(spark, monkeypatch):
    """However many shards hold the words after a common one, the scores stay the same."""
    texts = [" ".join(f"the w{(i * 7 + j) % (20 + i)}" for j in range(20)) for i in range(100)]
    docs = spark.createDataFrame([(i, t, i % 10 > 0, "") for i, t in enumerate(texts)], DOCS)
    scores = []
    for tokens in (1 << 21, 300):
        monkeypatch.setattr(scoring, "SHARD_TOKENS", tokens)
        scores.append({r.doc_id: r.score for r in scoring.score(docs).collect()})
    assert scores[1] == pytest.approx(scores[0], abs=1e-9)


def test_pairs_of_a_block_need_little_memory():
    codes = np.random.default_rng(3).integers(0, 50_000, 400_000).astype(np.uint32)
    words = np.arange(50_000, dtype=np.uint64)
    tracemalloc.start()
    try:
        pairs = scoring.Pairs(words, codes, 40, words[:5])
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (pairs.second[pairs.of_token] == codes).all() and (pairs.first[pairs.of_token][1:] == codes[:-1]).all()
    assert most < 60 * codes.size


def test_blocks_of_empty_texts_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(scoring, "BLOCK_BYTES", 10 * scoring.LEAST_BYTES)
    texts = spark.range(0, 95, 1, 1).selectExpr("struct(id) AS row", "if(id % 2 = 0, '', NULL) AS text", "true AS train")
    assert sorted(len(b.rows) for b in scoring._blocks(texts).collect()) == [5] + 9 * [10]


def test_small_batches_and_tries_keep_the_scores(spark, monkeypatch):
    """Blocks fill up over many batches, and a shard may need many tries."""
    texts = [" ".join(f"w{(i * j) % (20 + i)}" for j in range(i % 40)) for i in range(200)]
    docs = spark.createDataFrame([(i, t, i % 10 > 0, "") for i, t in enumerate(texts)], DOCS).coalesce(1)
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before, scores = spark.conf.get(setting), []
    for batch, block, pairs in ((4 << 20, 8 << 20, 1 << 18), (100, 3000, 20)):
        monkeypatch.setattr(scoring, "BATCH_BYTES", batch)
        monkeypatch.setattr(scoring, "BLOCK_BYTES", block)
        monkeypatch.setattr(scoring, "PART_PAIRS", pairs)
        scores.append({r.doc_id: r.score for r in scoring.score(docs).collect()})
    assert len(scores[0]) == len(texts) and scores[1] == pytest.approx(scores[0], abs=1e-9)
    assert spark.conf.get(setting) == before


def test_no_texts_and_none_to_learn_from(spark):
    assert scoring.score(spark.createDataFrame([], DOCS)).count() == 0
    row, = scoring.score(spark.createDataFrame([(1, "a b", False, "")], DOCS)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.score) == (3, 0, 0, 0)
