"""Corpus operators against plain Python versions of what they compute, on whole tables and on odd rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eddy.llm import decontamination, exact_dedup, jobs, key_filter, labelled, packing, page_text, quality, secret_scan, sharding, simhash, toxicity, url_filters

UPPER_TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOC = "doc_id long, text string, lang string, source string, n_chars long, score double, row string, place int"


@pytest.fixture(scope="module")
def documents(spark, sf001):
    return {r.doc_id: r for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows with nulls, empty texts, repeats, ties, and columns named like the operators' own."""
    long_text = "Long " * 70_000
    rows = [(1, "A b c d"), (2, "a B c d"), (2, "a B c d"), (3, None), (4, ""), (5, long_text), (6, " \n\t"), (None, "a b c d"),
            (None, None), (7, "token = 'made-up-value'"), (8, "token: made-up-value"), (9, "İß Σας 'tis"), (9, "another text")]
    return spark.createDataFrame([(i, t, None, "s", None, 0.5, "x", 3) for i, t in rows], DOC)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOC)


def low(text: str | None) -> str:
    return (text or "").translate(UPPER_TO_LOWER)


def test_key_bitmap_comes_in_few_blocks(spark):
    keys = spark.range(100_000).select(F.xxhash64("id").alias("key"))
    assert key_filter.bitmap_blocks(keys, "key", 1 << 21).count() == 4
    bits = key_filter.key_filter(keys, "key")
    assert key_filter.passing(bits, np.array([r.key for r in keys.collect()])).all()
    others = np.random.default_rng(2).integers(-1 << 63, 1 << 63, 10_000)
    assert key_filter.passing(bits, others).mean() < 0.1
    assert not key_filter.passing(key_filter.key_filter(keys.limit(0), "key"), others).any()


def test_url_rules(spark, sf001):
    odd_urls = [None, "", "nothing", "http://EXAMPLE.com/en/x?a=/en/", "https://www.example.com/en/", "ftp://a.example.com/en", "x://net/es/",
                "http://b.net", "http://b.net/es/1#/", "http://notexample.com/en/a", "a://b://com/en/", "http://com/", "http://x.com\n/q"]
    pages = spark.read.parquet(f"{sf001}/pages.parquet").select("url")
    urls = pages.union(spark.createDataFrame([(u,) for u in odd_urls], "url string"))
    rules = spark.createDataFrame(jobs.URL_RULES, "rule string, verdict string")
    got = url_filters.judge_urls(urls, rules).collect()
    assert len(got) == pages.count() + len(odd_urls)
    for r in got:
        rest = r.url.partition("://")[2] if r.url and "://" in r.url else ""
        host = low(re.split("[/?#]", rest)[0])
        path = re.split("[?#]", rest[len(host):])[0]
        fits = [(len(k), k, v) for k, v in jobs.URL_RULES for h, _, p in [k.partition("/")]
                if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict)


def test_a_cascade_is_exact_for_its_universe(spark):
    universe = spark.range(20_000).selectExpr("concat('k', id) AS key")
    cascade = url_filters.build_cascade(universe.filter("crc32(key) % 7 = 0"), universe)
    assert len(cascade.levels) > 2
    wrong = universe.withColumn("held", cascade.holds(universe["key"])).filter("held <> (crc32(key) % 7 = 0)")
    assert wrong.count() == 0


def test_no_rules_and_no_urls(spark):
    none = spark.createDataFrame([], "rule string, verdict string")
    urls = spark.createDataFrame([("http://a.com/",)], "url string")
    assert url_filters.judge_urls(urls, none).first().verdict == "allow"
    assert url_filters.judge_urls(urls.limit(0), spark.createDataFrame(jobs.URL_RULES, none.schema)).count() == 0


@pytest.mark.parametrize("job, label, threshold", [("document_quality", "quality", 0.98), ("document_toxicity", "toxic", 0.9)])
def test_models_rank_held_out_documents(spark, job, label, threshold):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = getattr(jobs, job)(spark, folder)
    assert scores.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    rows = scores.filter("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    good, bad = ([r.score for r in rows if r[label] == y] for y in (1, 0))
    wins = sum((a > b) + (a == b) / 2 for a in good for b in bad)
    assert wins / (len(good) * len(bad)) > threshold


def test_models_without_labels_or_with_one(spark, odd, empty):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    one = spark.createDataFrame([(7, 1, 1), (9, 1, 1), (2, 1, 1), (None, 0, 0), (4, None, None)], none.schema)
    for module in (quality, toxicity):
        for labels in (none, one):
            scores = module.fit(odd, labels).scores(odd, threshold=0.5)
            assert scores.count() == 13 and scores.filter("score between 0 and 1").count() == 13
        assert module.fit(empty, none).scores(empty, threshold=0.5).count() == 0
    assert quality.fit(odd, none).scores(odd, 0.3, carry=True).columns == odd.columns


def test_held_out_fold(spark):
    rows = spark.range(50).select("id", labelled.held_out(F.col("id")).alias("out")).collect()
    assert all(r.out == (zlib.crc32(str(r.id).encode()) % 5 == 0) for r in rows)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", low(text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(bits: list[int], radius: int) -> list[int]:
    top = list(range(len(bits)))

    def find(i: int) -> int:
        while top[i] != i:
            i = top[i]
        return i

    for i, a in enumerate(bits):
        for j in range(i):
            if (a ^ bits[j]).bit_count() <= radius:
                x, y = find(i), find(j)
                top[max(x, y)] = min(x, y)
    return [find(i) for i in range(len(bits))]


def test_near_duplicates(spark, sf001, documents):
    got = {r.doc_id: r for r in jobs.near_duplicate_groups(spark, sf001).collect()}
    ids = sorted(documents)
    bits = [plain_fingerprint(documents[i].text) for i in ids]
    groups = [ids[k] for k in plain_groups(bits, 3)]
    assert {i: (f"{b:016x}", g) for i, b, g in zip(ids, bits, groups, strict=True)} == {i: (r.fingerprint, r.component_id) for i, r in got.items()}
    assert len(set(groups)) < len(ids)


def test_near_duplicates_of_odd_rows(odd, empty):
    rows = simhash.near_duplicates(odd, 3, 3).collect()
    assert len(rows) == 13
    assert {r.component_id for r in rows if r.fingerprint == "0" * 16} == {3}
    kept = simhash.keep_first(odd, 3, 3)
    assert kept.columns == odd.columns
    assert Counter(r.doc_id for r in kept.collect())[2] == 0 and kept.count() == len({r.component_id for r in rows}) + 1  # id 9 has two texts
    assert simhash.near_duplicates(empty, 3, 3).count() == simhash.keep_first(empty, 3, 3).count() == 0


def check_copies(rows, given):
    groups = defaultdict(list)
    for doc_id, text in given:
        groups[hashlib.sha256(low(text).encode()).hexdigest()].append(doc_id)
    assert Counter(r.text_sha256 for r in rows) == Counter({k: len(v) for k, v in groups.items()})
    for r in rows:
        own = groups[r.text_sha256]
        best = max((i for i in own if i is not None), default=None)
        assert (r.keep_id, r.group_size) == (best, len(own)) and (not r.kept or r.doc_id == best)
    assert Counter(r.text_sha256 for r in rows if r.kept) == Counter(groups.keys())


@pytest.mark.parametrize("support", [0.001, 0.01, 0.3])
def test_exact_copies(spark, sf001, documents, odd, empty, support):
    given = spark.read.parquet(f"{sf001}/documents.parquet")
    given = given.unionByName(given.filter("doc_id % 3 = 0").selectExpr("doc_id + 5000 AS doc_id", "'HOT text' AS text", "lang", "source", "n_chars"))
    check_copies(exact_dedup.group_copies(given, support).collect(), [(r.doc_id, r.text) for r in given.collect()])
    rows = exact_dedup.group_copies(odd, support).collect()
    check_copies(rows, [(r.doc_id, r.text) for r in odd.collect()])
    kept = exact_dedup.drop_copies(odd, support)
    assert kept.columns == odd.columns
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == sorted(str(r.doc_id) for r in rows if r.kept)
    assert exact_dedup.group_copies(empty, support).count() == exact_dedup.drop_copies(empty, support).count() == 0


def test_only_copied_texts_are_shuffled_whole(spark):
    rows = spark.range(3000).selectExpr("id AS doc_id", "concat('text ', if(id < 2900, id, id div 2)) AS text")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were too many copies to broadcast
    try:
        kept = exact_dedup.drop_copies(rows)
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert {r.doc_id for r in kept.collect()} == {*range(1450), *range(1500, 2900), *range(2901, 3000, 2)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize("block_rows", [7, 50_000])
def test_shards(spark, sf001, documents, odd, empty, block_rows):
    for docs, n in ((spark.read.parquet(f"{sf001}/documents.parquet"), 40), (odd, 3)):
        rows = sharding.assign_shards(docs, n, block_rows).collect()
        texts = Counter((r.doc_id, len((r.text or "").encode()) + 16, zlib.crc32((r.text or "").encode())) for r in docs.collect())
        assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == texts
        sizes, slots = Counter(), defaultdict(list)
        for r in rows:
            sizes[r.shard] += r["size"]
            slots[r.shard].append(r.slot)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(n))
        largest, target = max(r["size"] for r in rows), sum(sizes.values()) / n
        assert all(abs(sizes[k] - target) <= largest for k in range(n))
    assert sharding.assign_shards(empty, 4).count() == 0


def check_packed(rows, texts, capacity):
    tokenizer = Tokenizer.from_file(jobs.default_tokenizer())
    want = Counter()
    for doc_id, text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for k in range(0, len(ids), capacity):
            own = ids[k:k + capacity]
            want[doc_id, k // capacity, k, len(own), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in own))] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == want
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def plain_best_fit(lengths, capacity):
    """How many sequences are used when the pieces, longest first, each go where least room is left."""
    rooms = []
    for n in sorted(lengths, reverse=True):
        k = bisect_left(rooms, n)
        insort(rooms, (rooms.pop(k) if k < len(rooms) else capacity) - n)
    return len(rooms)


def test_packing_is_never_worse_than_best_fit():
    rng = np.random.default_rng(1)
    for _ in range(60):
        capacity = int(rng.integers(8, 200))
        lengths = rng.integers(1, capacity + 1, int(rng.integers(1, 300)))
        counts = np.bincount(lengths, minlength=capacity + 1)
        found = packing.plan(counts, capacity, steps=100)
        assert sum((times * np.bincount(own, minlength=capacity + 1) for own, times in found), 0 * counts).tolist() == counts.tolist()
        assert all(sum(own) <= capacity for own, _ in found)
        assert sum(times for _, times in found) <= plain_best_fit(lengths.tolist(), capacity)


def test_packing_refills_wasteful_sequences():
    lengths = np.minimum(np.random.default_rng(4).gamma(1.2, 500, 6000).astype(int) + 1, 2048)
    counts = np.bincount(lengths, minlength=2049)
    least = packing.least_sequences(counts, 2048)
    assert plain_best_fit(lengths.tolist(), 2048) > least
    found = packing.plan(counts, 2048, steps=0)
    assert sum((times * np.bincount(own, minlength=2049) for own, times in found), 0 * counts).tolist() == counts.tolist()
    assert max(sum(own) for own, _ in found) <= 2048 and sum(times for _, times in found) == least


def test_packing(spark, sf001, documents, odd, empty):
    rows = jobs.packed_sequences(spark, sf001).collect()
    used = check_packed(rows, [(i, r.text) for i, r in documents.items()], 2048)
    counts = Counter(r.length for r in rows)
    least = packing.least_sequences(np.array([counts[k] for k in range(2049)]), 2048)
    assert least <= used <= 1.12 * least
    assert used <= plain_best_fit([r.length for r in rows], 2048)
    check_packed(packing.pack(odd, jobs.default_tokenizer(), 64).collect(), [(r.doc_id, r.text) for r in odd.collect()], 64)
    assert packing.pack(empty, jobs.default_tokenizer()).count() == 0


def test_page_text(spark, sf001):
    page = """<body><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies to make this site better.</div>
      <main><article><h1>A title</h1><p>First &amp; <b>bold</b>&nbsp; text.<p>Second<br>line.<div class="ad">Buy cheap shoes today!</div><p>Short.</p></article>
      <section id="comments"><p>I do not agree with this article at all, writes a reader who has plenty of time for it.</p></section></main>
      <aside class="sidebar"><p>Popular posts this week</p></aside><script>var a = "<p>no</p>";</script><footer>(c) us</footer>"""
    rows = [(1, "u", page, 1), (2, None, None, 1), (3, "", "", 1), (3, "", "", 1), (None, "u", "<p>unclosed", 1), (4, "u", "<div>" * 20_000 + "deep", 1)]
    got = page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()
    assert len(got) == 6 and got[0].text == "A title\nFirst & bold text.\nSecond line.\nShort." and got[0].n_chars == len(got[0].text)
    assert [r.text for r in got[1:4]] == ["", "", ""]
    for r in jobs.page_main_text(spark, sf001).join(spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "html"), "page_id").collect():
        article = r.html.partition("<article>")[2].partition("</article>")[0].partition("<footer>")[0]
        assert r.text.count("\n") + 1 == sum(bool(re.sub("<[^>]*>?", "", b).strip()) for b in re.split("</?(?:p|h1)>", article))


def test_text_around_and_in_unusual_elements():
    model = page_text.fit(page_text.labelled_pages())
    text = lambda html: page_text.main_text(html, model).split("\n")
    first, second = "The first paragraph of this article says what it is about.", "The second one goes on for a while and then ends."
    assert text(f"<article><p>{first}<p>So <math><mi>E</mi><mo>=</mo><mi>m</mi><msup><mi>c</mi><mn>2</mn></msup></math> holds.<p>{second}</article>") == [
        first, "So E=mc2 holds.", second]
    assert text(f"<article><p>{first} <svg><title>no</title><g><text>Height</text><text>Width</text></g></svg><p>{second}</article>") == [first + " Height Width", second]
    assert text(f"<html><head><title>no</title><meta charset=utf-8><article><p>{first}<p>{second}</article>") == [first, second]
    for tag in ("object", "video", "svg", "select", "canvas", "noscript"):
        assert text(f"<article><p>{first}</p><{tag} id=x><p>{second}</p></article>") == [first, second]
        assert text(f"<article><p>{first}</p><div><{tag} id=x></div><p>{second}</p></article>") == [first, second]
    for tag in ("object", "video", "canvas", "noscript"):
        assert text(f"<article><p>{first}</p><{tag}><p>Not shown.</p><div>Nor this.</div></{tag}><p>{second}</p></article>") == [first, second]


def plain_passages(text, benchmark, size):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low(t))
    own, hit, items = words(text), set(), set()
    at = defaultdict(list)
    for i, w in enumerate(own):
        at[w].append(i)
    for item, passage in benchmark:
        w = words(passage)
        for k in range(max(1, len(w) - size + 1) if w else 0):
            window = w[k:k + size]
            for i in at[window[0]]:
                if own[i:i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    items.add(str(item))
    return len(own), len(hit), sorted(items)


def test_benchmark_passages(spark, sf001, documents):
    benchmark = [(r.item_id, r.text) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    got = {r.doc_id: r for r in jobs.benchmark_passages(spark, sf001).collect()}
    for i, r in documents.items():
        n, hit, items = plain_passages(r.text, benchmark, 10)
        assert (got[i].n_words, got[i].n_hit, got[i].n_items, got[i].contaminated) == (n, hit, len(items), hit > 0)
        assert got[i].items_sha256 == hashlib.sha256(",".join(items).encode()).hexdigest()
    assert any(r.contaminated for r in got.values())


def test_passages_in_odd_rows(spark, odd, empty):
    benchmark = spark.createDataFrame([(1, "B, C"), (2, None), (3, "..."), (None, "long"), (1, "b c"), (5, "d b"), (6, "long long long")], "item_id long, text string")
    rows = decontamination.find_passages(odd, benchmark, window=3, slop=2).collect()
    assert len(rows) == 13
    assert {(r.n_hit, tuple(r["items"]), tuple(r.near_items)) for r in rows if r.doc_id in (1, 2)} == {(2, ("1",), ("1",))}
    assert [r.n_hit for r in rows if r.doc_id == 5] == [70_000]
    assert decontamination.drop_contaminated(odd, benchmark, 3).count() == 8
    assert decontamination.find_passages(odd, benchmark.limit(0)).filter("n_hit > 0").count() == 0
    assert decontamination.find_passages(empty, benchmark).count() == 0


def test_near_passage_belongs_to_its_own_document(spark):
    docs = spark.createDataFrame([(1, "x y z"), (2, "a b d c"), (3, "x")], "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([(7, "a b c d"), (8, "q a b")], "item_id long, text string")
    rows = decontamination.find_passages(docs, benchmark, window=4, slop=2).collect()
    assert {r.doc_id: r.near_items for r in rows} == {1: [], 2: ["7"], 3: []}


def test_passages_of_items_without_id(spark, odd):
    benchmark = spark.createDataFrame([(None, "b c d"), (1, "a b c")], "item_id long, text string")
    rows = decontamination.find_passages(odd.filter("doc_id = 1"), benchmark, window=3).collect()
    assert [(r.n_hit, r["items"], r.near_items) for r in rows] == [(4, ["1"], ["1"])]
    unnamed = benchmark.filter("item_id is null")
    rows = decontamination.find_passages(odd.filter("doc_id = 1"), unnamed, window=3).collect()
    assert [(r.n_hit, r["items"], r.near_items) for r in rows] == [(3, [], [])]
    assert decontamination.drop_contaminated(odd.filter("doc_id = 1"), unnamed, window=3).count() == 0


def plain_secrets(text):
    """Base spans found step by step."""
    spans = [(m.start(), 0, m.end()) for m in re.finditer(
        r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", text)
        if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(spans)), Counter(k for _, k, _ in spans)


def test_secrets(spark, sf001, documents, odd, empty):
    got = jobs.document_secrets(spark, sf001).collect()
    assert len(got) == len(documents)
    for r in got:
        base, n = plain_secrets(documents[r.doc_id].text or "")
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == (n[0], n[1], n[2]) and set(base.split(",")) - {""} <= set(r.spans.split(","))
    assert any(r.n_live for r in got)
    one_owner = secret_scan.scan_secrets(odd, "doc_id", "source").filter("doc_id in (7, 8)").collect()
    two_owners = secret_scan.scan_secrets(odd, "source", "doc_id").filter("doc_id in (7, 8)").collect()
    assert [(r.n_live, r.n_copied) for r in one_owner] == [(1, 0)] * 2 and [(r.n_live, r.n_copied) for r in two_owners] == [(0, 1)] * 2
    assert secret_scan.scan_secrets(odd, "lang", "source").count() == 13 and secret_scan.scan_secrets(empty, "lang", "source").count() == 0


def test_widely_shared_secrets(spark):
    # All credentials here are made up for the test.
    rows = [(k, "password = copied-with-its-page", f"s{k}") for k in range(3)]
    rows += [(10 + k, f"note {k}: token = one-owner-uses-it", "s9") for k in range(4)] + [(14, "note 0: token = one-owner-uses-it", "s1")]
    rows += [(20 + k, f"page {k}: secret = out-of-the-manual", f"s{k}") for k in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: (r.n_live, r.n_copied) for r in secret_scan.scan_secrets(docs, "doc_id", "source", max_owners=2, max_repositories=3).collect()}
    assert got == {i: (0, 1) if i >= 20 else (1, 0) for i, _, _ in rows}
    few = {r.doc_id: r.n_live for r in secret_scan.scan_secrets(docs, "doc_id", "source", max_owners=2, max_repositories=4).collect()}
    assert set(few.values()) == {1}
