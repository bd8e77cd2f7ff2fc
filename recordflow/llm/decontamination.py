"""Benchmark items inside documents, copied or paraphrased, by latent semantic retrieval.

1. Word frequencies over all documents weight the words of the benchmark (TF-IDF).
2. A randomised singular value decomposition of weighted passages gives each word a short
   latent vector. It is fitted on the benchmark and on the passages of all documents.
3. Each passage of each document is compared with each item by the cosine of their latent
   vectors; pairs from ``COSINE`` on are candidates if the passage holds enough of what
   the item holds, so that a passage with one telling word isn't near every item with it.
4. A candidate is confirmed by the longest common subsequence of words. From ``COPY`` of
   the item's words on it is a copy; from ``PARAPHRASE`` on the item's answer must also be
   there, by default its rarest words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.graph import stored
from recordflow.llm.words import hashed_words
from recordflow.sources.tables import read_table

DIMENSIONS = 192
COSINE = 0.65
LENGTH = 0.55  # of an item's vector that the passage must reach along it
COPY = 0.7
PARAPHRASE = 0.5
COMMON = 0.2  # words in a larger share of the documents say nothing about a passage
ANSWER_WORDS = 4
MOST_ITEM_WORDS = 5_000_000
_BLOCK = 8
_WIDTHS = (2, 4, 8)  # passages of 16, 32 and 64 words
_WORDS_AT_ONCE = 30_000  # their vectors fit the processor's cache
_MARKS_AT_ONCE = 1 << 20
_PASSAGES_AT_ONCE = 16
_TERMS_AT_ONCE = 64
_FILTER = np.uint64((1 << 20) - 1)


class _Items(NamedTuple):
    """The benchmark: word hashes per item, answers, and the sorted distinct words."""

    ids: list
    words: list[np.ndarray]
    answers: list[np.ndarray | None]
    terms: np.ndarray
    known: np.ndarray

    def lookup(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(positions, terms) of those words that the benchmark has."""
        at = np.flatnonzero(self.known[words & _FILTER])
        term = np.minimum(np.searchsorted(self.terms, words[at]), len(self.terms) - 1)
        right = self.terms[term] == words[at]
        return at[right], term[right]


def _items(benchmark: DataFrame, id_col: str, text_col: str, answer_col: str | None) -> _Items:
    answer = F.lit(None) if answer_col is None else F.col(answer_col)
    rows = benchmark.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                            answer.cast("string").alias("answer"))
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > 10 * MOST_ITEM_WORDS:
        raise ValueError(f"the benchmark has {size} characters; search it in parts of {10 * MOST_ITEM_WORDS}")
    table = rows.toArrow()
    words, first = hashed_words(table["text"], lower=True)
    answers, answer_first = hashed_words(table["answer"], lower=True)
    known = np.zeros(int(_FILTER) + 1, dtype=bool)
    known[words & _FILTER] = True
    full = np.flatnonzero(np.diff(first)).tolist()
    ids = table["id"].to_pylist()
    return _Items([ids[i] for i in full], [words[first[i]:first[i + 1]] for i in full],
                  [np.unique(answers[answer_first[i]:answer_first[i + 1]]) if answer_first[i] < answer_first[i + 1]
                   else None for i in full], np.unique(words), known)


def _document_counts(items: _Items):
    """(term, n): documents that have each word of the benchmark."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(items.terms), dtype=np.int64)
        for batch in batches:
            words, first = hashed_words(batch.column("text"), lower=True)
            at, term = items.lookup(words)
            cuts = np.searchsorted(at, first)
            step = max(1, _MARKS_AT_ONCE // len(items.terms))
            for start in range(0, batch.num_rows, step):
                edges = cuts[start:start + step + 1]
                held = np.zeros((len(edges) - 1, len(items.terms)), dtype=bool)
                held[np.repeat(np.arange(len(held)), np.diff(edges)), term[edges[0]:edges[-1]]] = True
                counts += np.count_nonzero(held, axis=0)
        yield pa.record_batch({"term": pa.array(np.flatnonzero(counts)), "n": pa.array(counts[counts > 0])})
    return run


def _passage_terms(items: _Items, telling: np.ndarray):
    """A row for each passage of 32 words that has terms, with those that are ``telling``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, first = hashed_words(batch.column("text"), lower=True)
            at, term = items.lookup(words)
            if not len(at):
                continue
            row = np.searchsorted(first, at, side="right") - 1
            passage = row * (1 << 32) + (at - first[row]) // 32
            cuts = np.flatnonzero(np.diff(passage)) + 1
            kept = np.concatenate([[0], np.cumsum(telling[term])])
            ends = pa.array(kept[np.concatenate([[0], cuts, [len(at)]])], pa.int32())
            yield pa.record_batch({"terms": pa.ListArray.from_arrays(ends, pa.array(term[telling[term]], pa.int32()))})
    return run


def _weighted(first: np.ndarray, term: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, term, value), sorted by row, of passages as TF-IDF vectors of length one. ``first`` has
    the place of each passage's first term and the number of all terms."""
    n = len(first) - 1
    key, times = np.unique(np.repeat(np.arange(n), np.diff(first)) * len(weight) + term, return_counts=True)
    row, term = key // len(weight), key % len(weight)
    value = times * weight[term]
    norm = np.sqrt(np.bincount(row, value * value, minlength=n))
    return row, term, value / np.maximum(norm[row], 1e-12)


def _multiply_twice(row: np.ndarray, term: np.ndarray, value: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """AᵀA times ``basis`` for the sparse passages A, a few of them at a time as a small full matrix."""
    out = np.zeros_like(basis)
    number = np.zeros(len(basis), dtype=np.int64)
    ends = np.searchsorted(row, np.arange(0, row[-1] + 1 + _PASSAGES_AT_ONCE, _PASSAGES_AT_ONCE)).tolist()
    for i, j in zip(ends[:-1], ends[1:], strict=True):
        if i == j:
            continue
        terms = np.unique(term[i:j])
        number[terms] = np.arange(len(terms))
        part = np.zeros((_PASSAGES_AT_ONCE, len(terms)), dtype=basis.dtype)
        part[row[i:j] % _PASSAGES_AT_ONCE, number[term[i:j]]] = value[i:j]
        out[terms] += part.T @ (part @ basis[terms])
    return out


def _added(parts: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(part.as_buffer()) for part in parts.column("part"))
    return pa.table({"at": parts.column("at").slice(0, 1), "part": pa.array([total.tobytes()], pa.binary())})


def latent_words(passages: DataFrame, items: _Items, weight: np.ndarray, dimensions: int = DIMENSIONS,
                 rounds: int = 3, seed: int = 0) -> np.ndarray:
    """A latent vector per benchmark word: right singular vectors of the weighted ``passages``
    (column ``terms``) and the benchmark, by randomised subspace iteration.

    Each round multiplies the passages' matrix by the basis where the passages are. There is a
    table of the size of the basis per core, and the cluster adds them up."""
    own = _weighted(np.cumsum([0, *map(len, items.words)]),
                    np.searchsorted(items.terms, np.concatenate(items.words)), weight)
    # Half of the fit is the benchmark's, so that the basis spans what is searched for.
    emphasis = max(1.0, passages.count() / len(items.words))
    width = min(dimensions + 8, len(weight))
    basis, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(weight), width)))
    dealt = passages.coalesce(passages.sparkSession.sparkContext.defaultParallelism)

    for _ in range(rounds):
        def partial(batches: Iterator[pa.RecordBatch], basis=basis.astype(np.float32)) -> Iterator[pa.RecordBatch]:
            total = np.zeros(basis.shape)
            for batch in batches:
                terms = batch.column("terms")
                first = terms.offsets.to_numpy()
                if first[0] < first[-1]:
                    held = terms.values.to_numpy()[first[0]:first[-1]]
                    total += _multiply_twice(*_weighted(first - first[0], held, weight), basis)
            for at in range(0, len(total), _TERMS_AT_ONCE):
                yield pa.record_batch({"at": pa.array([at], pa.int32()),
                                       "part": pa.array([total[at:at + _TERMS_AT_ONCE].tobytes()], pa.binary())})

        product = emphasis * _multiply_twice(*own, basis)
        sums = dealt.mapInArrow(partial, "at int, part binary").groupBy("at").applyInArrow(_added, "at int, part binary")
        for at, part in zip(*(c.to_pylist() for c in sums.toArrow().columns), strict=True):
            product[at:at + _TERMS_AT_ONCE] += np.frombuffer(part).reshape(-1, width)
        small = basis.T @ product
        values, turn = np.linalg.eigh((small + small.T) / 2)
        leading = product @ turn[:, np.argsort(values)[::-1]]
        basis, _ = np.linalg.qr(leading)
    return (basis[:, :dimensions] * weight[:, None]).astype(np.float32)


def common_subsequence(item: dict[int, int], size: int, words: list[int]) -> int:
    """Length of the longest common subsequence; ``item`` maps a word to the bits of its
    positions in an item of ``size`` words."""
    full = (1 << size) - 1
    free = full
    for word in words:
        if match := free & item.get(word, 0):
            free = ((free + match) | (free - match)) & full
    return size - free.bit_count()


def _block_sums(block: np.ndarray, term: np.ndarray, latent: np.ndarray, blocks: int) -> np.ndarray:
    """Sum of the latent vectors of each block's terms; ``block`` is sorted. The first terms
    of all blocks are added at once, then the second ones, and so on."""
    starts = np.flatnonzero(np.diff(block, prepend=-1))
    held = np.diff(starts, append=len(block))
    sums = np.zeros((blocks, latent.shape[1]), dtype=np.float32)
    sums[block[starts]] = latent[term[starts]]
    for place in range(1, _BLOCK):
        starts, held = starts[held > place], held[held > place]
        sums[block[starts]] += latent[term[starts + place]]
    return sums


def _search(items: _Items, latent: np.ndarray, weight_of: np.ndarray, answers: list[np.ndarray]):
    vectors = np.stack([latent[np.searchsorted(items.terms, w)].sum(axis=0) for w in items.words])
    lengths = np.linalg.norm(vectors, axis=1)
    vectors /= np.maximum(lengths[:, None], 1e-12)
    size = np.array([len(w) for w in items.words])
    width_of = np.array(_WIDTHS)[np.searchsorted(np.array(_WIDTHS[:-1]) * _BLOCK * 1.5, size)]
    classes = [(w, np.flatnonzero(width_of == w)) for w in _WIDTHS]
    places = []
    for words in items.words:
        bits: dict[int, int] = {}
        for i, word in enumerate(words.tolist()):
            bits[word] = bits.get(word, 0) | 1 << i
        places.append(bits)
    distinct = [np.unique(w) for w in items.words]
    telling = weight_of > 0
    mass = weight_of ** 2
    lightest = min(mass[np.searchsorted(items.terms, w)].sum() for w in items.words)

    def candidates(words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
        """(text, item, first word, last word, cosine) of passages near an item."""
        at, term = items.lookup(words)
        at, term = at[telling[term]], term[telling[term]]
        if not len(at):
            return
        row = np.searchsorted(first, at, side="right") - 1
        # Each text has blocks of its own, and empty ones behind them that no passage crosses.
        blocks = -(-np.diff(first) // _BLOCK) + _WIDTHS[-1]
        base = np.concatenate([[0], np.cumsum(blocks)])
        block = base[row] + (at - first[row]) // _BLOCK
        # What a passage can reach along any item is at most the weight of its words.
        weight = np.bincount(block, mass[term], minlength=base[-1])
        able = np.convolve(weight, np.ones(2 * _WIDTHS[-1] - 1), "same") >= LENGTH * lightest
        at_able = able[block]
        block, term = block[at_able], term[at_able]
        if not len(block):
            return
        sums = _block_sums(block, term, latent, int(base[-1]))
        width = 1
        for wanted, members in classes:
            while width < wanted:
                sums = sums[:-width] + sums[width:]
                width *= 2
            near = sums @ vectors[members].T
            norm = np.sqrt(np.einsum("ij,ij->i", sums, sums))
            window, item = np.nonzero(near > COSINE * np.maximum(norm, 1e-6)[:, None])
            text = np.searchsorted(base, window, side="right") - 1
            begin = (window - base[text]) * _BLOCK
            yield from zip(text.tolist(), members[item].tolist(), begin.tolist(),
                           (begin + wanted * _BLOCK).tolist(), (near[window, item] / norm[window]).tolist(), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_words, all_first = hashed_words(batch.column("text"), lower=True)
            found: dict[tuple[int, int], tuple[float, float, bool]] = {}
            start = 0
            while start < batch.num_rows:
                end = int(np.searchsorted(all_first, all_first[start] + _WORDS_AT_ONCE, side="right")) - 1
                end = min(max(end, start + 1), batch.num_rows)
                first = all_first[start:end + 1] - all_first[start]
                words = all_words[all_first[start]:all_first[end]]
                for text, item, begin, stop, cosine in candidates(words, first):
                    if found.get((start + text, item), (0.0,))[0] == 1.0:
                        continue
                    n = int(size[item])
                    region = words[first[text] + max(0, begin - n):min(first[text] + stop + n, first[text + 1])]
                    own = distinct[item]
                    shared = region[own[np.minimum(np.searchsorted(own, region), len(own) - 1)] == region]
                    if len(shared) < PARAPHRASE * n:
                        continue
                    share = common_subsequence(places[item], n, shared.tolist()) / n
                    if share < PARAPHRASE:
                        continue
                    answered = bool(np.isin(answers[item], region).all())
                    best = found.get((start + text, item), (0.0, 0.0, False))
                    if (share >= COPY or answered) and (share, cosine) > best[:2]:
                        found[start + text, item] = (share, cosine, answered)
                start = end
            keys = list(found)
            yield pa.record_batch({
                "id": batch.column("id").take(pa.array([t for t, _ in keys], pa.int64())),
                "item": pa.array([i for _, i in keys], pa.int32()),
                "common_share": pa.array([found[k][0] for k in keys], pa.float64()),
                "cosine": pa.array([found[k][1] for k in keys], pa.float64()),
                "answer_found": pa.array([found[k][2] for k in keys], pa.bool_())})
    return run


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_id_col: str = "item_id", item_text_col: str = "text",
                 answer_col: str | None = None) -> DataFrame:
    """(id, item id, common_share, cosine, answer_found): a row for each item found in a document.

    A-Z count as a-z. Null and wordless texts and items are found nowhere; an empty table
    on either side gives no rows. Rows that repeat an id are searched each. Other columns
    play no part.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind, item_kind = (texts.schema["id"].dataType.simpleString(),
                       benchmark.schema[item_id_col].dataType.simpleString())
    items = _items(benchmark, item_id_col, item_text_col, answer_col)
    spark = docs.sparkSession
    if not items.words:
        return spark.createDataFrame([], f"`{id_col}` {kind}, `{item_id_col}` {item_kind}, common_share double, "
                                         "cosine double, answer_found boolean")
    # At most one row per word of the benchmark.
    counted = (texts.select("text").mapInArrow(_document_counts(items), "term bigint, n bigint")
               .groupBy("term").agg(F.sum("n").alias("n")).toArrow())
    total = max(1, texts.count())
    n = np.zeros(len(items.terms))
    n[counted["term"].to_numpy()] = counted["n"].to_numpy()
    weight = np.log((total + 1) / (n + 0.5))
    answers = [items.terms[t[np.argsort(n[t], kind="stable")[:ANSWER_WORDS]]] if answer is None else answer
               for t, answer in ((np.searchsorted(items.terms, np.unique(w)), a)
                                 for w, a in zip(items.words, items.answers, strict=True))]
    # An item of common words alone keeps them all.
    rare = n <= COMMON * total
    for words in items.words:
        term = np.searchsorted(items.terms, words)
        if rare[term].sum() < 4:
            rare[term] = True
    weight = np.where(rare, np.maximum(weight, 1e-3), 0.0)

    passages = stored(texts.select("text").mapInArrow(_passage_terms(items, weight > 0), "terms array<int>"), "passages")
    latent = latent_words(passages, items, weight)
    names = spark.createDataFrame(list(enumerate(items.ids)), f"item int, `{item_id_col}` {item_kind}")
    return (texts.mapInArrow(_search(items, latent, weight, answers),
                             f"id {kind}, item int, common_share double, cosine double, answer_found boolean")
            .join(F.broadcast(names), "item")
            .select(F.col("id").alias(id_col), item_id_col, "common_share", "cosine", "answer_found"))


def benchmark_items_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, copied or paraphrased."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
