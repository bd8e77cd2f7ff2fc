"""Ranked search, fingerprints and spelling variants against plain versions on small texts.

All texts and words are made up for the tests."""

import collections
import itertools
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from recordflow.llm.fingerprints import fingerprint, likeness
from recordflow.llm.ranked_search import build_index, search
from recordflow.llm.spelling_variants import letter_words, one_letter_apart, spelling_variants

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "so") for b in ("bel", "dor", "fin", "gam", "hul", "É7")]


def terms(text):
    return [re.sub("[A-Z]", lambda m: m.group().lower(), t)
            for t in re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def plain_search(docs, queries, k):
    held = {i: collections.Counter(terms(t)) for i, t in docs if i is not None}
    counts = [collections.Counter(terms(t)) for _, t in docs]
    n, total = sum(bool(c) for c in counts), sum(sum(c.values()) for c in counts)
    having = collections.Counter(t for c in counts for t in c)
    for item, text in queries:
        scores = collections.Counter()
        for t, (i, c) in itertools.product(terms(text), held.items()):
            if t in c:
                m = 75 + 25 * sum(c.values()) * n // total
                scores[i] += (math.floor(1000 * math.log((2 * n + 2) / (2 * having[t] + 1)))
                              * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        yield from ((item, rank, i, -less) for rank, (less, i) in enumerate(best, 1))


@pytest.mark.parametrize("rows_per_block", ["7", "10000"])
def test_search_equals_scoring_every_document(spark, rows_per_block):
    rng = random.Random(3)
    text = lambda n: " ".join(WORDS[min(int(rng.expovariate(0.15)), 35)] for _ in range(n))
    docs = [(i, text(rng.choice([1, 8, 40, 300]))) for i in range(300)]
    docs += [(i, "kabel KABEL, lodor") for i in range(300, 340)] + [(400, None), (401, "  .. "), (None, text(9))]
    queries = [(i, text(rng.choice([1, 3, 25]))) for i in range(30)] + [(50, None), (51, "unheard"), (52, "kabel kabel lodor")]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_block)
    try:
        frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, block int, term string")
        got = search(build_index(frame), spark.createDataFrame(queries, "item_id long, text string"), k=5).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted(tuple(r) for r in got) == sorted(plain_search(docs, queries, 5))


def test_search_of_no_documents_finds_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert search(build_index(docs), spark.createDataFrame([(1, "kabel")], "item_id long, text string")).count() == 0


def test_likeness_of_fingerprints_is_near_the_shared_shingles(spark):
    rng = random.Random(1)
    pairs = []
    for n in (1, 4, 5, 30, 200, 3000) * 6:
        words = [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n)]
        cut = rng.randrange(n + 1)
        pairs.append((" ".join(words), " ".join(words[:cut] + [w + "x" for w in words[cut:]])))
    pairs += [("", ""), (None, ""), ("", "a b"), (" \n", "a"), ("One two", "one  TWO")]

    def shared(a, b):
        sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in ((t or "").lower().split() for t in (a, b))]
        return len(sets[0] & sets[1]) / len(sets[0] | sets[1]) if sets[0] | sets[1] else 1.0

    rows = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", fingerprint(F.col("a")).alias("x"), fingerprint(F.col("b")).alias("y")).withColumn("like", likeness(F.col("x"), F.col("y"))).collect()
    errors = [r["like"] - shared(r["a"], r["b"]) for r in rows]
    assert max(map(abs, errors)) < 0.16 and abs(sum(errors) / len(errors)) < 0.03
    assert [r["like"] for r in rows[-5:]] == [1, 1, 0, 0, 1]


def plain_variants(counts):
    near = {w: [v for v in counts if v != w and one_letter_apart(v, w)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best is not None and counts[best] >= 5 * counts[word]:
            form[word] = best
    for word in counts:
        root = word
        while root in form:
            root = form[root]
        yield word, form.get(word), root, counts[word], len(near[word]), counts.get(form.get(word))


@pytest.mark.parametrize("node_words", [2, 1 << 16])
def test_variants_equal_comparing_all_words(spark, node_words):
    rng, counts = random.Random(2), {}
    for base in ("lantern", "marbles", "a" * 40, "éclairs", "lanternx"):
        counts[base] = rng.choice([30, 200])
        for _ in range(25):
            at, letter = rng.randrange(len(base)), rng.choice("abelns")
            word = base[:at] + rng.choice(["", letter, letter + base[at]]) + base[at + 1:]
            counts.setdefault(word, rng.choice([5, 6, 40]))
    rows = spark.createDataFrame([(w, n, "x") for w, n in counts.items()] + [("rareword", 4, "x"), ("short", 99, "x"), (None, 9, "x")],
                                 "word string, n int, near string")
    words = rows.select("word", "near", F.explode(F.sequence(F.lit(1), "n")).alias("n"))
    got = spelling_variants(words, node_words=node_words).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, plain_variants(counts)))


def test_no_words_give_no_variants(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
    rows = spark.createDataFrame([("One-tWo ÉÀ3x",), (None,), ("",)], "text string").select(letter_words(F.col("text"))).collect()
    assert [r[0] for r in rows] == [["one", "two", "ÉÀ", "x"], [], []]


def test_one_letter_apart_is_an_edit_distance_of_one():
    words = ["".join(w) for n in range(5) for w in itertools.product("ab", repeat=n)]

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    assert all(one_letter_apart(a, b) == (distance(a, b) == 1) for a, b in itertools.product(words, repeat=2))
