"""Text operators against brute force, exact round trips and held-out accuracy, on made-up rows."""

import base64
import os
import random
import re
import time

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from wearlake.llm import bpe, graph, hamming, leaks, lines, overlap, quality, secrets, sharding, staging, urls, webtext

DOCS = "doc_id long, text string, source string, row string"


def docs(spark, texts):
    """Rows with a column whose name the operators also use inside."""
    return spark.createDataFrame([(i, t, "ab"[i % 2] if i is not None else None, "x") for i, t in texts], DOCS)


def words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


ODD = [(0, None), (1, ""), (2, "one two"), (2, "one two"), (None, "one two"), (4, "a " * 30000)]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_main_text_keeps_the_article_only():
    page = """<html><head><title>T</title><script>var a = "</p><p>no";</script></head><body class="wide"><nav><p>Menu, menu.</p></nav>
    <div class="cookie-notice"><p>We use cookies, and more.</p></div><article><h1>A &amp; B</h1><p><b>First,  line.<br><p>Short</p>
    <ul><li>x<li>y</ul><aside>Side, bar.</aside><div class="comments"><p>Comment, long, long, long.</p></div></article><footer>F</footer>"""
    assert webtext.main_text(page) == "A & B\nFirst, line.\nShort\nx\ny"
    assert [webtext.main_text(x) for x in (None, "", "<p>", "plain")] == ["", "", "", "plain"]


def test_main_text_without_an_article_element():
    long = "A long, winding sentence. " * 20
    page = f"<body><p>Top</p><div><h1>Title</h1><p>{long}</p><p>Short, too.</p></div></body>"
    assert webtext.main_text(page) == f"Title\n{long.strip()}\nShort, too."
    page = f"<div><section><p>{long}</p></section><section><p>Short, too.</p></section></div>"
    assert webtext.main_text(page) == f"{long.strip()}\nShort, too."


def test_main_text_with_odd_attributes_and_names():
    assert webtext.main_text("<p>It's <img alt=it's> kept</p><p>don't lose</p>") == "It's kept\ndon't lose"
    assert webtext.main_text("<p title='a > b' class=x>One</p><p title=\"it's\">Two</p>") == "One\nTwo"
    long, price = "A long, winding sentence. " * 9, "The share rose, by noon, to three crowns; then it fell, and fell again."
    page = f"<article><p>{long}</p><div class='share-price'><p>{price}</p></div><div class='share'><a>Post</a> <a>Mail</a></div></article>"
    assert webtext.main_text(page) == f"{long.strip()}\n{price}"
    assert webtext.main_text(page, threshold=0.9) == long.strip()


def test_main_text_of_long_broken_pages():
    start = time.monotonic()
    assert webtext.main_text("kept" + "<a " * 300_000) == "kept"
    assert webtext.main_text("<div>x" * 20_000 + "</p>" * 20_000).count("x") == 20_000
    assert time.monotonic() - start < 10


def test_quality_vote_on_held_out_texts(spark):
    rng = random.Random(1)
    good = [" ".join(words(rng, 40)).capitalize() + "." for _ in range(60)]
    bad = [" ".join([words(rng, 1)[0]] * 40) for _ in range(60)]
    rows = spark.createDataFrame([(i, t, int(i < 60)) for i, t in enumerate(good + bad)], "doc_id long, text string, label int")
    vote = quality.fit(rows.where("doc_id % 4 > 0"))
    scored = quality.score(rows.where("doc_id % 4 = 0"), vote).collect()
    assert all((r.score > 0.5) == bool(r.label) for r in scored)
    assert all(0 <= r.score <= 1 for r in quality.score(docs(spark, ODD), vote).collect())
    with pytest.raises(ValueError):
        quality.fit(rows.limit(0))


def test_nearest_codes_match_brute_force(spark):
    rng = random.Random(2)
    base = [rng.getrandbits(63) for _ in range(8)]
    codes = [(i, base[i % 8] ^ sum(1 << rng.randrange(63) for _ in range(i % 5))) for i in range(120)] + [(500 + i, base[0]) for i in range(30)]
    frame = spark.createDataFrame([*codes, (999, None)], "vec_id long, code long")
    got = hamming.nearest(frame.where("vec_id in (0, 3, 500, 999)"), frame, k=4).collect()
    for q, code in [c for c in codes if c[0] in (0, 3, 500)]:
        near = sorted(((code ^ c).bit_count(), i) for i, c in codes if i != q)[:4]
        assert sorted((r.distance, r.neighbour_id) for r in got if r.query_id == q) == near


def test_urls_rules_and_templates(spark):
    rules = {"com/": "allow", "example.com/en/": "block"}
    seen = [("http://A.example.com/en/1?x", "a.example.com", "/en/1", "example.com/en/"), ("http://b.com#f", "b.com", "", None),
            ("http://xexample.com/en/1", "xexample.com", "/en/1", "com/"), ("no url", "", "", None), (None, "", "", None)]
    rows = spark.createDataFrame([(u,) for u, *_ in seen], "url string")
    host, path = urls.host_and_path(F.col("url"))
    got = rows.select("url", host.alias("h"), path.alias("p"), urls.matching_rule(host, path, rules).alias("r")).collect()
    assert [tuple(r) for r in got] == seen
    pages = [(f"http://h.org/{kind}/{i}", None if i % 2 else kind == "spam") for kind in ("spam", "news") for i in range(80)]
    judged = urls.judge_templates(spark.createDataFrame([*pages, (None, None)], "url string, blocked boolean")).collect()
    assert {(r.template, r.rejected) for r in judged} == {("/spam/*", True), ("/news/*", False), ("", False)}


def test_url_sections_of_large_hosts_and_deep_paths(spark):
    pages = [(f"http://h.org/{a}{b}/{i}", True if a + b in ("es", "fr") else None) for a in "abcdefg" for b in "oprstuvwxy" for i in range(20)]
    deep = "http://d.org" + "/a" * 8
    pages += [(f"{deep}/{kind}/{i}", None if i % 2 else kind == "spam") for kind in ("spam", "news") for i in range(80)]
    pages += [("http://d.org" + "/b" * 300, None)]
    judged = urls.judge_templates(spark.createDataFrame(pages, "url string, blocked boolean")).where("rejected").collect()
    assert {r.template for r in judged} == {"/es/*", "/fr/*", "/a" * 8 + "/spam/*"}


def test_bpe_round_trip_equals_reference_encoder(spark, ranks):
    rng = random.Random(3)
    texts = ["".join(rng.choice("ab 'sßé\n\t漢🙂12,.!") for _ in range(rng.randrange(80))) for _ in range(200)] + ["a" * 3000, "a  b ", "\n  x"]
    rows = docs(spark, [*enumerate(texts), (None, None)])
    other = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in bpe.decode(bpe.encode(rows, ranks), ranks).collect():
        assert np.frombuffer(r.token_ids, "<u4").tolist() == other.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode() and r.n_tokens * 4 == len(r.token_ids)


def test_leaks_verbatim_and_paraphrased(spark):
    rng = random.Random(4)
    items = [words(rng, 12 + 9 * i) for i in range(5)]
    changed = [w if i % 5 else "other" for i, w in enumerate(items[2])]
    texts = [words(rng, 50) + items[0] + words(rng, 60), words(rng, 17) + changed + words(rng, 5), words(rng, 200), items[4]]
    rows = docs(spark, [*((10 + i, " ".join(t)) for i, t in enumerate(texts)), *ODD])
    bench = spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(items)), (99, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaks.find_leaks(rows, bench).collect()} == {(10, 0), (11, 2), (13, 4)}
    assert leaks.find_leaks(rows, bench.limit(0)).count() == 0


def test_run_sums_cost_less_than_scattered_additions():
    rng = np.random.default_rng(13)
    space = rng.standard_normal((4000, 256)).astype(np.float32)
    size = rng.integers(1, 30, 4000)
    rows, starts = rng.integers(0, 4000, size.sum()), np.cumsum(size) - size

    def scattered():
        out = np.zeros((size.size, 256), np.float32)
        for at in range(0, size.size, 256):
            part, own, start = out[at:at + 256], size[at:at + 256], starts[at:at + 256]
            for k in range(own.max()):
                longer = np.flatnonzero(own > k)
                part[longer] += space[rows[start[longer] + k]]
        return out

    def cost(run):
        start = time.process_time()
        run()
        return time.process_time() - start
    assert np.array_equal(leaks.run_sums(space, rows, starts), scattered())
    costs = [(cost(lambda: leaks.run_sums(space, rows, starts)), cost(scattered)) for _ in range(15)]
    ours, theirs = map(min, zip(*costs))
    assert ours < 0.75 * theirs


def test_leaks_copied_many_times(spark):
    rng = random.Random(6)
    items = [words(rng, 20) for _ in range(5)]
    texts = [" ".join(words(rng, 20) + items[0] + words(rng, 20))] * 60 + [" ".join(words(rng, 9 + i) + items[1]) for i in range(60)]
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = leaks.find_leaks(docs(spark, enumerate(texts)), bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i // 60) for i in range(120)]


def test_leaks_paraphrased_among_other_words(spark):
    rng = random.Random(7)
    items = [[f"item{i}word{k}" for k in range(5)] for i in range(5)]
    texts = [" ".join([*words(rng, 40), *items[0][:2], "new", *items[0][3:4], "new", *words(rng, 40)])]
    texts += [" ".join([*words(rng, 200), item[k], *words(rng, 200)]) for item in items for k in range(5) for _ in range(8)]
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = leaks.find_leaks(docs(spark, enumerate(texts)), bench).collect()
    assert [(r.doc_id, r.item_id, r.share) for r in found] == [(0, 0, 0.6)]


def test_leaking_documents_without_an_id_go(spark, tmp_path):
    rng = random.Random(8)
    item, other = (" ".join(words(rng, 30)) for _ in range(2))
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.drop_leaks(spark, docs(spark, [(None, item), (None, other), (1, item), (1, other)]), str(tmp_path))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, other), (1, other)]


def test_shards_match_the_mixture(spark):
    rows = docs(spark, [(i, "t") for i in range(301)]).withColumn("source", F.when(F.col("doc_id") % 3 > 0, "hot"))
    got = sharding.interleave(rows, 4).collect()
    by = {s: sorted(r.slot for r in got if r.shard == s) for s in range(4)}
    assert all(v == list(range(len(v))) and len(v) in (75, 76) for v in by.values())
    assert all(abs(sum(r.source == "hot" for r in got if r.shard == s) - 50) <= 1 for s in by)
    assert sharding.interleave(docs(spark, ODD), 3).count() == len(ODD)


def test_linked_documents_match_brute_force(spark):
    rng = random.Random(5)
    texts = []
    for size in (3, 8, 30, 150, 600):
        own = words(rng, size)
        for edits in (0, 0, 1, 2, 4, 8, 30):
            t = list(own)
            for _ in range(edits):
                t[rng.randrange(size)] = "new" + str(rng.randrange(9999))
            texts.append(" ".join(t))
    ids = list(range(len(texts)))
    sets = [frozenset(" ".join(t.split()[k:k + 5]) for k in range(max(1, len(t.split()) - 4))) for t in texts]
    least = list(ids)
    for _ in ids:
        for a in ids:
            for b in ids:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in overlap.link(docs(spark, list(zip(ids, texts)))).collect()}
    assert got == {i: (len(sets[i]), least[i]) for i in ids}


def test_linking_odd_rows(spark):
    got = [tuple(r) for r in overlap.link(docs(spark, ODD)).orderBy("doc_id").collect()]
    assert got == [(None, 1, 2), (0, 0, 0), (1, 0, 1), (2, 1, 2), (2, 1, 2), (4, 1, 4)]


def test_linking_compares_only_close_sets_as_a_whole(spark, monkeypatch):
    counts = []

    def save(df, purpose):
        saved = staging.save(df, purpose)
        if purpose == "compared-sets":
            counts.append(saved.count())
        return saved
    monkeypatch.setattr(overlap, "save", save)
    rng = random.Random(12)
    common, near = words(rng, 40), words(rng, 60)
    texts = [" ".join(common + words(rng, 20)) for _ in range(30)] + [" ".join([*near, end]) for end in ("one", "two")]
    got = {r.doc_id: r.component_id for r in overlap.link(docs(spark, enumerate(texts))).collect()}
    assert got == {i: min(i, 30) for i in range(32)}
    assert sum(counts) == 2


@pytest.mark.parametrize("crowd", [4, 64])
def test_large_groups_of_near_copies_are_not_compared_pair_by_pair(spark, monkeypatch, crowd):
    pairs, largest = [], []

    def save(df, purpose):
        saved = staging.save(df, purpose)
        if purpose == "close-pairs":
            pairs.append(saved.count())
        if purpose == "apart":
            largest.append(saved.groupBy("signature").count().agg({"count": "max"}).first()[0] or 0)
        return saved
    monkeypatch.setattr(overlap, "save", save)
    monkeypatch.setattr(overlap, "CROWD", crowd, raising=False)
    rng = random.Random(3)
    first = words(rng, 150)
    second = first[:110] + words(rng, 40)
    texts = []
    for own, edits, copies in ((first, 1, 12), (first, 2, 130), (first, 4, 12), (second, 1, 4), (second, 2, 30)):
        for _ in range(copies):
            t = list(own)
            for at in rng.sample(range(5, 145, 6), edits):
                t[at] = f"new{rng.randrange(10**9)}"
            texts.append(" ".join(t))
    sets = [frozenset(zip(*(t.split()[k:] for k in range(5)))) for t in texts]
    least = list(range(len(texts)))
    near = [(a, b) for a in least for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while any(least[a] != least[b] for a, b in near):
        for a, b in near:
            least[a] = least[b] = min(least[a], least[b])
    assert len(set(least)) > 2
    got = {r.doc_id: r.component_id for r in overlap.link(docs(spark, enumerate(texts))).collect()}
    assert got == dict(enumerate(least))
    assert largest[0] <= 64 and pairs[-1] <= len(texts)


def test_similar_sets_share_the_signatures_they_need():
    rng = np.random.default_rng(6)
    for size in (1, 2, 9, 50, 64, 65, 90, 300, 1500, 6000):
        own = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
        for gone in {0, size // 9, size // 5}:
            new = size // 9 if gone == size // 9 else 0
            other = np.unique(np.concatenate([own[gone:], rng.integers(0, 1 << 63, new).astype(np.uint64)]))
            assert 100 * (size - gone) >= 80 * (size + new)
            (x, need_x), (y, need_y) = overlap.signatures(own, 80), overlap.signatures(other, 80)
            both, i, j = np.intersect1d(x, y, return_indices=True)
            assert both.size >= np.maximum(need_x[i], need_y[j]).min(), (size, gone)


def test_one_of_each_group_stays_with_or_without_ids(spark):
    rng = random.Random(7)
    own, other = words(rng, 80), words(rng, 80)
    near = [" ".join([*own, f"end{i}"]) for i in range(4)]
    rows = [(None, near[0]), (None, near[1]), (7, near[2]), (9, near[3]), (None, " ".join(other)), (9, " ".join(other[:40])), (None, None), (3, "")]
    got = {(r.doc_id, r.text) for r in overlap.keep_one(docs(spark, rows)).collect()}
    assert got == {rows[2], *rows[4:]}
    assert {r.text for r in overlap.keep_one(docs(spark, rows[:2])).collect()} < set(near[:2])


def test_components_of_chains(spark):
    edges = [(i, i + 1) for i in range(1, 12)] + [(20, 22), (22, 21)]
    got = {r.node: r.root for r in graph.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 13)} | {20: 20, 21: 20, 22: 20}


def test_secrets_match_python_spans(spark):
    # Made-up credentials, none of which was ever in use.
    key, code = "AKIA" + "Q7" * 8, "aB3" * 8
    texts = [f"é🙂 password = '{'x1' * 6}' and {key}", "token: secret: abcdefghij", "ab12" * 10, f"id {key} then {code}", f"only {code}", "\x01token=12345678\x02"]
    got = secrets.find_secrets(docs(spark, [*enumerate(texts), *ODD])).select("text", secrets.listed(F.col("secrets")).alias("s")).collect()
    assign = re.compile(r"""(?:password|secret|token)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for text, spans in got:
        base = [(m.start(), "assign", m.end()) for m in assign.finditer(text or "") if len(m[1]) >= 8]
        base += [(m.start(), "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]{12,}", text or "")]
        base += [(m.start(), "hex", m.end()) for m in re.finditer("[0-9a-f]{32,}", text or "")]
        if text == texts[3]:
            base.append((text.index(code), "code", len(text)))
        assert spans == ",".join(f"{k}:{a}:{b}" for a, k, b in sorted(base))


def test_very_many_secrets_in_one_text(spark):
    # A made-up token, repeated.
    many = 100_000
    start = time.monotonic()
    found = secrets.find_secrets(docs(spark, [(1, "é token=12345678\n" * many)])).select(F.size("secrets"), F.get("secrets", F.lit(many - 1))).first()
    assert found[0] == many and tuple(found[1]) == (17 * many - 15, 0, 17 * many - 1)
    assert time.monotonic() - start < 30


def test_secrets_beside_endpoints(spark):
    # Made-up credentials and addresses, none of which was ever in use.
    code, address = "aB3" * 8, "https://api.example.com/" + "x" * 300
    texts = [f"{address} {code}", f"{code} {address}", f"{address}{' ' * 201}{code}"]
    got = {r.doc_id: r.s for r in secrets.find_secrets(docs(spark, enumerate(texts))).select("doc_id", secrets.listed(F.col("secrets")).alias("s")).collect()}
    end = len(address)
    assert got == {0: f"endpoint:0:{end},code:{end + 1}:{end + 25}", 1: f"code:0:24,endpoint:25:{end + 25}", 2: ""}


def test_later_passages_go_and_the_first_stays(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\nd\ny"), (3, "r\nr\nr\nr\nr"), (4, "\n\n\n\n"), (5, "b\nc"), (6, None)]
    got = {r.doc_id: (r.text, r.lines_removed) for r in lines.drop_repeated_windows(docs(spark, rows)).collect()}
    assert got == {1: ("a\nb\nc\nd", 0), 2: ("x\ny", 4), 3: ("r\nr\nr", 2), 4: ("\n\n\n\n", 0), 5: ("b\nc", 0), 6: (None, 0)}
    assert lines.drop_repeated_windows(docs(spark, ODD)).count() == len(ODD)


def test_every_passage_is_left_once(spark):
    rows = [(1, "a\nb\nc"), (2, "a\nb\nc\nd"), (3, "b\nc\nd")]
    got = {r.doc_id: r.text for r in lines.drop_repeated_windows(docs(spark, rows)).collect()}
    assert got == {1: "a\nb\nc", 2: "b\nc\nd", 3: ""}


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(9)
    texts = [[rng.choice("abc") for _ in range(rng.randrange(12))] for _ in range(25)]
    first, stays, goes = {}, set(), set()
    places = [(tuple(t[i:i + 3]), d, i) for d, t in enumerate(texts) for i in range(len(t) - 2)]
    for run, d, i in places:
        first.setdefault(run, (d, i))
    for run, d, i in places:
        (stays if first[run] == (d, i) else goes).update((d, i + k) for k in range(3))
    want = {d: "\n".join(x for i, x in enumerate(t) if (d, i) not in goes - stays) for d, t in enumerate(texts)}
    got = lines.drop_repeated_windows(docs(spark, [(d, "\n".join(t)) for d, t in enumerate(texts)])).collect()
    # Equal documents under different ids are told apart, so every one is compared.
    assert {r.doc_id: r.text for r in got} == want


def test_leaks_of_short_and_very_long_items(spark):
    rng = random.Random(10)
    items = [words(rng, n) for n in (5, 40, 300, 1000, 2000, 5000)] + ["what is the capital of france".split()]
    texts = [words(rng, 30) + item + words(rng, 45) for item in items]
    texts.append("what stands there is a green house near the old mill and nobody knows the age of it".split())
    texts += [f"what is the {w} of {v}".split() for w, v in zip(words(rng, 300), words(rng, 300))]
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = leaks.find_leaks(docs(spark, [(i, " ".join(t)) for i, t in enumerate(texts)]), bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(len(items))]
