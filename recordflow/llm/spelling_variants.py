"""Spelling variants of words, found through a trie of letter counts.

Letters fall into ``GROUPS`` groups. A word's vector counts its letters in each group, and
a trie arranges the words by one count after the other. Two words that differ by one
inserted, deleted or replaced letter differ in their vectors by at most one letter too many
and one too few. A search therefore descends with a budget of one surplus and one deficit,
and only words at the leaves that it reaches are compared letter by letter.

The top levels of the trie are shuffle keys, so the words below one node are searched by
one task. A node with more than ``NODE_WORDS`` words is divided by its next levels first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm.expressions import let
from recordflow.llm.graph import stored

GROUPS = 12
LEVELS = 4  # levels of the trie that one round of keys covers
NODE_WORDS = 1 << 16
_BITS = 5  # a count takes five bits of a vector; 31 stands for 31 or more
_MOST = (1 << _BITS) - 1
_LEAF = 24
_SEARCHERS = 1 << 14


def letter_words(text: Column) -> Column:
    """All runs of Latin letters in ``text``, A-Z lower-cased; none for a null."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lower = F.translate(F.coalesce(text, F.lit("")), upper, upper.lower())
    return F.array_remove(F.split(lower, "[^a-zÀ-ÿ]+"), "")


def _vectors(words: list[str]) -> np.ndarray:
    """Letter counts of each word by group, a row per word."""
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(row * GROUPS + letters % GROUPS, minlength=len(words) * GROUPS)
    return np.minimum(counts.reshape(-1, GROUPS), _MOST).astype(np.int8)


def _vector(word: Column) -> Column:
    """The letter counts of :func:`_vectors` in one number, that of the first group on top."""
    group = lambda letter: F.ascii(letter) % GROUPS
    counts = let(F.split(word, ""), lambda letters: F.transform(
        F.sequence(F.lit(0), F.lit(GROUPS - 1)),
        lambda g: F.least(F.size(F.filter(letters, lambda x: group(x) == g)), F.lit(_MOST))))
    return F.aggregate(counts, F.lit(0).cast("bigint"), lambda sum_, n: F.shiftleft(sum_, _BITS) + n)


def _steps() -> Column:
    """The ways down ``LEVELS`` levels: no change, one surplus, one deficit, or both."""
    changes = [(up, down) for up in range(-1, LEVELS) for down in range(-1, LEVELS) if up != down or up < 0]
    return F.array(*[F.struct(F.lit(up).alias("up"), F.lit(down).alias("down")) for up, down in changes])


def _descended(searchers: DataFrame, level: int) -> DataFrame:
    """Move every searcher from its node down to all nodes at ``level`` within its budget."""
    own = F.shiftright("vector", _BITS * (GROUPS - level)).bitwiseAND(F.lit((1 << _BITS * LEVELS) - 1))
    at = lambda place: F.expr(f"shiftright(own, {_BITS} * step.{place}) & {_MOST}")
    change = F.expr(" + ".join(
        f"if(step.{place} >= 0, {sign}shiftleft(1L, {_BITS} * greatest(step.{place}, 0)), 0L)"
        for place, sign in (("up", ""), ("down", "-"))))
    return (searchers.withColumn("own", own).withColumn("step", F.explode(_steps()))
            .where((F.col("step.up") < 0) | ((F.col("surplus") > 0) & (at("up") < _MOST)))
            .where((F.col("step.down") < 0) | ((F.col("deficit") > 0) & (at("down") > 0)))
            .select("word", "vector",
                    (F.shiftleft("node", _BITS * LEVELS) + F.col("own") + change).alias("node"),
                    (F.col("surplus") - (F.col("step.up") >= 0).cast("int")).alias("surplus"),
                    (F.col("deficit") - (F.col("step.down") >= 0).cast("int")).alias("deficit")))


def _ends(words: list[str], size: int) -> np.ndarray:
    """Hashes of the first and of the last ``size`` letters of each word."""
    return np.array([(hash(w[:size]), hash(w[len(w) - size:])) for w in words], dtype=np.int64).reshape(-1, 2)


def one_letter_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:]
    return len(a) != len(b)


class _Trie:
    """The words below one node. Sorted by their vectors, the words below each deeper node
    are neighbours, so a node is a range of rows."""

    def __init__(self, words: list[str], counts: list[int], level: int):
        vectors = _vectors(words)
        order = np.lexsort(vectors.T[::-1])
        self.level, self.vectors = level, vectors[order]
        self.words, self.counts = [words[i] for i in order], [counts[i] for i in order]

    def near(self, searchers: list[str], surplus: np.ndarray, deficit: np.ndarray) -> Iterator[tuple[int, int]]:
        """(searcher, word) for every word one letter apart from a searcher. One changed letter
        leaves the first or the last half of the shortest word alone."""
        wanted = _vectors(searchers)
        half = min(map(len, self.words + searchers)) // 2
        ends, wanted_ends = _ends(self.words, half), _ends(searchers, half)

        def descend(level: int, start: int, end: int, who: np.ndarray, surplus: np.ndarray, deficit: np.ndarray):
            if end - start <= _LEAF or level == GROUPS:
                more = self.vectors[start:end, None, level:] - wanted[None, who, level:]
                fits = ((np.maximum(more, 0).sum(axis=2) <= surplus) & (np.maximum(-more, 0).sum(axis=2) <= deficit)
                        & (ends[start:end, None] == wanted_ends[None, who]).any(axis=2))
                for word, one in zip(*(x.tolist() for x in np.nonzero(fits)), strict=True):
                    if one_letter_apart(searchers[who[one]], self.words[start + word]):
                        yield int(who[one]), start + word
                return
            column = self.vectors[start:end, level]
            edges = [0, *(np.flatnonzero(np.diff(column)) + 1).tolist(), end - start]
            for i, j in zip(edges[:-1], edges[1:], strict=True):
                more = column[i] - wanted[who, level]
                left, short = surplus - np.maximum(more, 0), deficit - np.maximum(-more, 0)
                alive = (left >= 0) & (short >= 0)
                if alive.any():
                    yield from descend(level + 1, start + i, start + j, who[alive], left[alive], short[alive])

        yield from descend(self.level, 0, len(self.words), np.arange(len(searchers)), surplus, deficit)


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words from rows sorted by node, the node's own words (with ``n``) first. Only those
    are held; searchers pass by in slices."""
    node, words, counts, trie = None, [], [], None
    for batch in batches:
        nodes = batch.column("node").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(nodes)) + 1).tolist(), len(nodes)]
        found: list[tuple] = []
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            if start == end:
                continue
            rows = batch.slice(start, end - start)
            if (nodes[start], rows.column("level")[0].as_py()) != node:
                node, words, counts, trie = (nodes[start], rows.column("level")[0].as_py()), [], [], None
            own = len(rows) - rows.column("n").null_count
            words += rows.column("word")[:own].to_pylist()
            counts += rows.column("n")[:own].to_pylist()
            if own == len(rows):
                continue
            trie = trie or _Trie(words, counts, node[1])
            for at in range(own, len(rows), _SEARCHERS):
                part = rows.slice(at, min(_SEARCHERS, len(rows) - at))
                names = part.column("word").to_pylist()
                found += [(names[one], trie.words[other], trie.counts[other]) for one, other in trie.near(
                    names, part.column("surplus").to_numpy(), part.column("deficit").to_numpy())]
        yield pa.record_batch([pa.array([f[i] for f in found], kind) for i, kind in enumerate(
            (pa.string(), pa.string(), pa.int64()))], ["word", "near", "near_n"])


def near_words(words: DataFrame, node_words: int = NODE_WORDS) -> DataFrame:
    """(word, near, near_n) for every two of the distinct ``words`` (word, n) that are one
    letter apart, in both directions."""
    known = stored(words.select("word", "n", _vector(F.col("word")).alias("vector")), "word-vectors")
    searchers = known.select("word", "vector", F.lit(0).cast("long").alias("node"),
                             F.lit(1).alias("surplus"), F.lit(1).alias("deficit"))
    rows = None
    for level in range(LEVELS, GROUPS + 1, LEVELS):
        node = F.shiftright("vector", _BITS * (GROUPS - level))
        sizes = known.groupBy(node.alias("node")).agg(F.count("*").alias("members"))
        if level > LEVELS:
            sizes = sizes.join(large.select(F.col("node").alias("above")),
                               F.shiftright("node", _BITS * LEVELS) == F.col("above"), "left_semi")
        sizes = stored(sizes, "trie-nodes")
        final = F.lit(True) if level == GROUPS else F.col("members") <= node_words
        small, large = sizes.where(final), sizes.where(~final)
        searchers = _descended(searchers, level)
        part = (known.withColumn("node", node).join(small, "node", "left_semi")
                .select("node", "word", "n", F.lit(0).alias("surplus"), F.lit(0).alias("deficit"))
                .unionByName(searchers.join(small, "node", "left_semi").drop("vector"), allowMissingColumns=True)
                .withColumn("level", F.lit(level)))
        rows = part if rows is None else rows.unionByName(part)
        if large.isEmpty():
            break
        searchers = stored(searchers.join(large, "node", "left_semi"), "searchers")
    return (rows.repartition("level", "node").sortWithinPartitions("level", "node", F.col("n").isNull())
            .mapInArrow(_searched, "word string, near string, near_n bigint"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for every word of ``forms`` (word, form), each form followed to the last.
    A step doubles the distance covered, and a form is always more frequent than its word,
    so the steps end."""
    ahead = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        beyond = ahead.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        if ahead.join(beyond, "root", "left_semi").isEmpty():
            return ahead
        ahead = stored(ahead.join(beyond, "root", "left").select("word", F.coalesce("beyond", "root").alias("root")),
                       "word-roots")


def spelling_variants(words: DataFrame, word_col: str = "word", min_letters: int = 6, min_count: int = 5,
                      ratio: int = 5, node_words: int = NODE_WORDS) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every distinct word.

    ``words`` has a row per occurrence. Words of fewer than ``min_letters`` letters or
    ``min_count`` occurrences are left out, nulls too. ``n_near`` counts the words one letter
    apart. The most frequent of them (ties: the smallest) is the word's form if it occurs at
    least ``ratio`` times as often; ``root`` is where the forms of forms end, the word itself
    if it has none. Other columns play no part; an empty table gives an empty result.
    """
    counted = stored(words.select(F.col(word_col).alias("word")).where(F.length("word") >= min_letters)
                     .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    nearest = (near_words(counted, node_words).groupBy("word")
               .agg(F.count("*").alias("n_near"), best.alias("best"))
               .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n")))
    is_form = F.col("near_n") >= ratio * F.col("n")
    judged = stored(counted.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")), "word-forms")
    return (judged.join(_roots(judged.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
