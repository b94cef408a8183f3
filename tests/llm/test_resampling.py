"""Importance resampling of made-up texts against plain Python."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from wearlake.llm import resampling

DOCS = "doc_id long, text string, score string, row string"


def buckets(text, size):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(w.encode()) % size for w in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def test_draw_matches_plain_python(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["Été", "to", "AB-c", "x_y", "9", "go!", "İ", "z  "]) for _ in range(rng.randrange(60))) for _ in range(200)]
    docs = [*enumerate(texts), (7, texts[7]), (None, texts[3]), (None, texts[3]), (900, None), (901, ""), (902, "-- ?"), (903, "long " * 50_000)]
    target = ["to go to go", None, "", "Été 9"]
    got = resampling.resample(spark.createDataFrame([(i, t, "a", "b") for i, t in docs], DOCS),
                              spark.createDataFrame([(t,) for t in target], "text string"), percent=25, buckets=500).collect()
    coded = [(i, *buckets(t, 500)) for i, t in docs]
    s = Counter(b for _, _, found in coded for b in found)
    t = Counter(b for text in target for b in buckets(text, 500)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 500) / ((s[b] + 1) * (t.total() + 500)))) for b in range(500)]
    rows = []
    for i, words, found in coded:
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((words < 20, -(weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))), -1 if i is None else i, len(found), weight))
    rows.sort()
    drawn = sum(not r[0] for r in rows) * 25 // 100
    assert drawn > 10
    want = Counter((i, n, weight, -score, rank if rank <= drawn else None) for rank, (_, score, i, n, weight) in enumerate(rows, 1))
    assert Counter((-1 if r.doc_id is None else r.doc_id, r.n_features, r.weight, r.score, r["rank"]) for r in got) == want
    assert got[0].row == "b"


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert resampling.resample(none, none).count() == 0
    some = spark.createDataFrame([(1, "a b " * 20, "", "")] * 8, DOCS)
    assert sorted(r["rank"] or 9 for r in resampling.resample(some, none).collect()) == [1, 2, 9, 9, 9, 9, 9, 9]
