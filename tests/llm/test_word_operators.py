"""Collocations, near copies and spelling groups against plain Python versions, on whole tables and on odd rows."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from eddy.llm import collocations, jobs, minhash, spelling, word_hashes

UPPER_TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOC = "doc_id long, text string, lang string, key string, n long, word string, node int, top int"


def low(text: str | None) -> str:
    return (text or "").translate(UPPER_TO_LOWER)


@pytest.fixture(scope="module")
def documents(spark, sf001):
    return [(r.doc_id, r.text, r.lang) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang").collect()]


@pytest.fixture(scope="module")
def odd_rows():
    """Made-up rows with nulls, empty texts, repeats, ties, one long text and letters outside ASCII."""
    tale = "The quick brown fox jumps over the lazy dog and runs far away from the old red barn"
    rows = [(1, tale, "en"), (2, tale.upper(), None), (3, tale + " today", "en"), (3, tale + " today", "en"), (None, tale, "en"), (None, None, None),
            (4, None, "en"), (5, "", ""), (6, " \t\n", "en"), (7, "a b", "en"), (8, "A  b", "fr"), (9, "İß Σας 'tis; 'tis İß\x0bÀÿ\x7fÀÿ", "en"),
            (10, "colour colour colour  \t color, color! colours " * 9_000, "en"), (11, "aabbccd aabccdd abbccdd aabbccdd aabbccdd aabbccd" * 3, "de")]
    return rows + [(100 + k, "now and then; now and then. then now", "en") for k in range(12)]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, g, "x", 3, "y", 1, 2) for i, t, g in rows], DOC)


def plain_collocations(rows, most, least, covered, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", low(text)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for n in range(1, most + 1):
                counts[lang].update(tuple(words[k:k + n]) for k in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        hidden = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= covered * f[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in hidden:
                score, _, le, r = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p), le, r))
        scored.sort(key=lambda s: (*s[:2], s[2].encode()))
        out += [(lang, k, s[2], -s[1], s[3], s[4], totals[lang], -s[0]) for k, s in enumerate(scored[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("top", [2000, 7])
def test_collocations(spark, documents, odd_rows, top):
    rows = documents + odd_rows
    got = collocations.collocations(frame(spark, rows), top=top)
    assert sorted(tuple(r) for r in got.collect()) == plain_collocations(rows, 3, 10, 50, top)


def test_longer_phrases(spark, odd_rows):
    got = collocations.collocations(frame(spark, odd_rows), most_words=5, least=3, covered_percent=80)
    assert sorted(tuple(r) for r in got.collect()) == plain_collocations(odd_rows, 5, 3, 80, 2000)


def test_phrases_that_share_a_fingerprint(spark, odd_rows, monkeypatch):
    """With fingerprints of four bits nearly all phrases collide, and their texts must tell them apart."""
    docs = frame(spark, odd_rows).selectExpr("coalesce(lang, 'und') AS lang", "coalesce(text, '') AS text")
    candidates = collocations._candidates

    def colliding(*args):
        for n, at, keys in candidates(*args):
            yield n, at, keys & np.uint64(15)

    everything = [np.full(1 << 10, 2**64 - 1, np.uint64)] * 2
    expected = {tuple(r) for r in collocations.count_by_text(docs, everything).collect()}
    part = pa.RecordBatch.from_pylist(docs.toPandas().to_dict("records"))
    words = word_hashes.find_words(part["text"], collocations.TEXT_BYTES)
    for n, at, keys in colliding(words, np.zeros(len(part), np.uint64), everything, 2):
        firsts = at[np.unique(keys, return_index=True)[1]][np.unique(keys, return_inverse=True)[1]]
        same = words.same_text(at, firsts, n)
        assert 0 < same.sum() < len(at)
        own, other = words.texts(at, n).to_pylist(), words.texts(firsts, n).to_pylist()
        assert same.tolist() == [x == y for x, y in zip(own, other, strict=True)]
    assert sum(r[3] for r in expected if r[1] == 0) == sum(r[3] for r in expected if r[1] == 1)


def shingles(text, n):
    words = re.findall("[^ \t-\r]+", low(text))
    return {" ".join(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


def components(ids, linked):
    top = {x: x for x in ids}

    def find(x):
        while top[x] != x:
            x = top[x]
        return x

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        top[b] = a
    return {x: find(x) for x in ids}


def plain_near_copies(rows, n, percent):
    """Positions with the same text are one; a position's group is named by the smallest id in it."""
    sets = [shingles(t, n) for _, t, _ in rows]
    having = defaultdict(list)
    for k, own in enumerate(sets):
        for s in own:
            having[s].append(k)
    shared = Counter(p for places in having.values() for p in combinations(places, 2))
    group = components(range(len(rows)), [(a, b) for (a, b), x in shared.items() if 100 * x >= percent * (len(sets[a]) + len(sets[b]) - x)])
    names = defaultdict(list)
    for k, top in group.items():
        names[top] += [rows[k][0]] * (rows[k][0] is not None)
    named = [min(names[group[k]], default=None) for k in range(len(rows))]
    return sorted(((i, len(s), c, i == c) for (i, _, _), s, c in zip(rows, sets, named, strict=True)), key=str)


@pytest.mark.parametrize("n, percent", [(5, 85), (1, 50)])
def test_near_copies(spark, documents, odd_rows, n, percent):
    rows = [(i, t, g) for i, t, g in documents[:400 if n == 1 else None]]
    rows += [(None if i is None else i + 1_000_000, t, g) for i, t, g in odd_rows]
    edited = random.Random(4)
    for k in range(60):  # a chain of made-up edits: neighbours are alike, the ends aren't
        words = rows[-1][1].split() if k else [f"w{j}" for j in range(150)]
        words[edited.randrange(150)] = f"new{k}"
        rows.append((2_000_000 + k, " ".join(words), "en"))
    got = minhash.near_copies(frame(spark, rows), n, percent)
    assert sorted((tuple(r) for r in got.collect()), key=str) == plain_near_copies(rows, n, percent)


def test_blocks_of_a_large_family(spark):
    random.seed(3)
    sets = [np.unique(np.array(random.sample(range(60), random.randint(20, 40)), np.uint64)) for _ in range(90)]
    rows = spark.createDataFrame([(k, 0, len(s), bytearray(s.tobytes())) for k, s in enumerate(sets)], "node long, top long, n_shingles long, shingles binary")
    expected = components(range(90), [(a, b) for a, b in combinations(range(90), 2)
                                      if 100 * len(np.intersect1d(sets[a], sets[b])) >= 60 * len(np.union1d(sets[a], sets[b]))])
    for block in (100, 1 << 20):
        links = [(r.a, r.b) for r in minhash.links(rows, 60, block).collect()]
        assert components(range(90), links) == expected


def plain_spellings(rows, shortest, least, times, drop_every):
    counts = Counter()
    for i, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = low(run)
            h = zlib.crc32(f"{'null' if i is None else i}:{run}".encode())
            if drop_every and h % drop_every == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += len(run) >= shortest
    n = {w: c for w, c in counts.items() if c >= least}
    by_rest = defaultdict(set)
    for w in n:
        for k in range(len(w)):
            by_rest[w[:k], w[k + 1:]].add(w)
    near = defaultdict(set)
    for w in n:
        for k in range(len(w)):
            near[w] |= by_rest[w[:k], w[k + 1:]] - {w}
            if w[:k] + w[k + 1:] in n:
                near[w].add(w[:k] + w[k + 1:])
                near[w[:k] + w[k + 1:]].add(w)
    best = {w: min(near[w], key=lambda x: (-n[x], x)) for w in n if near[w]}
    form = {w: x for w, x in best.items() if n[x] >= times * n[w]}
    out = []
    for w in n:
        root = w
        while root in form:
            root = form[root]
        out.append((w, form.get(w), root, n[w], len(near[w]), n[form[w]] if w in form else None))
    return sorted(out)


@pytest.mark.parametrize("shortest, least, times, drop_every, most_words", [(7, 2, 10, 31, 5000), (7, 1, 2, 3, 20), (1, 1, 1.5, 0, 3)])
def test_spelling_groups(spark, documents, odd_rows, shortest, least, times, drop_every, most_words):
    rows = (documents if shortest > 1 else documents[:40]) + odd_rows
    got = spelling.group_spellings(frame(spark, rows), shortest, least, times, drop_every, most_words)
    assert sorted(tuple(r) for r in got.collect()) == plain_spellings(rows, shortest, least, times, drop_every)


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOC)
    for result in (collocations.collocations(none), minhash.near_copies(none), spelling.group_spellings(none)):
        assert result.collect() == []


def test_jobs_return_whole_tables(spark, sf001, documents):
    assert jobs.near_copy_groups(spark, sf001).count() == len(documents)
    assert {r.lang for r in jobs.language_collocations(spark, sf001).select("lang").distinct().collect()} == {g for _, _, g in documents}
    assert jobs.spelling_groups(spark, sf001).filter("form IS NOT NULL").count() > 0
