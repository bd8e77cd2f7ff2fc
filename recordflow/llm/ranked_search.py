"""Ranked lexical search over blocks of documents, by MaxScore with bounds on pairs of terms.

The index holds, for every block of documents, an inverted list per term, and for every two
of the ``PAIRED`` most widespread terms the highest sum of their impacts in one document.
A search bounds what the terms of a query can add to a score: each by its own highest
impact, and a pair that never peaks together by its joint one. Terms that together stay
below the score needed for the ranks asked for don't bring up candidates; they only add to
those that rarer terms found.

The needed scores come from a first search of a few blocks. The others are then searched
with these, and give back at most ``k`` documents each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.graph import stored
from recordflow.llm.words import NOT_LETTERS, blocks, hash_spans, text_bytes, word_spans
from recordflow.operators.ordering import top_k_per_group
from recordflow.sources.tables import read_table

PAIRED = 64
QUERY_TERMS = 100_000  # terms of the queries that are searched together
FIRST_BLOCKS = 16  # one block in so many is searched first

_NOT_TERMS = NOT_LETTERS.copy()
_NOT_TERMS[48:58] = False


class LexicalIndex(NamedTuple):
    """``lists`` (block, term, docs, uses): places in the block of the documents with a term, and its
    uses there. ``blocks`` (block, ids, lengths, pairs). ``documents`` and ``length`` count documents
    with a term and their terms; ``paired`` are the terms that the rows and columns of ``pairs`` stand for."""

    lists: DataFrame
    blocks: DataFrame
    documents: int
    length: int
    paired: dict[int, int]


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(terms, first): hashes of all letter and digit runs, A-Z lower-cased; text i has those from
    ``first[i]`` up to ``first[i + 1]``."""
    raw, offsets = text_bytes(texts)
    found, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for start, end in blocks(raw, offsets):
        i, j = np.searchsorted(offsets, [start, end])
        starts, ends = word_spans(raw[start:end], offsets[i:j] - start, _NOT_TERMS)
        found.append(hash_spans(raw[start:end], starts, ends, lower=True))
        at.append(starts + start)
    return np.concatenate(found).view(np.int64), np.searchsorted(np.concatenate(at), offsets)


def _inverted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch of documents as a block: one row with its documents, then one per term."""
    for number, batch in enumerate(batches):
        terms, first = _terms(batch.column("text"))
        rows = np.repeat(np.arange(batch.num_rows, dtype=np.int32), np.diff(first))
        order = np.lexsort((rows, terms))
        terms, rows = terms[order], rows[order]
        new = np.ones(len(terms), dtype=bool)
        new[1:] = (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1])
        at = np.flatnonzero(new)
        uses, terms, rows = np.diff(np.append(at, len(new))), terms[at], rows[at]
        starts = np.flatnonzero(np.append(True, terms[1:] != terms[:-1])[:len(terms)])
        ends = pa.array(np.append(starts, len(terms)), pa.int32())
        n, block = len(starts), (TaskContext.get().partitionId() << 33) + number
        head = pa.record_batch({
            "block": pa.array([block]), "term": pa.array([None], pa.int64()),
            "docs": pa.array([None], pa.list_(pa.int32())), "uses": pa.array([None], pa.list_(pa.int32())),
            "ids": pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("id")),
            "lengths": pa.array([np.diff(first)], pa.list_(pa.int64()))})
        yield head
        yield pa.record_batch([
            pa.array(np.full(n, block)), pa.array(terms[starts]), pa.ListArray.from_arrays(ends, pa.array(rows)),
            pa.ListArray.from_arrays(ends, pa.array(uses, pa.int32())), pa.nulls(n, head.schema.field("ids").type),
            pa.nulls(n, pa.list_(pa.int64()))], schema=head.schema)


def _weight(documents: int, having: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * having + 1)))


class _Block:
    """The documents of one block and the impacts of the terms read so far."""

    def __init__(self, ids: pa.ListScalar, lengths: np.ndarray, documents: int, length: int):
        self.ids, self.size = ids, len(lengths)
        self.norm = 12 * (100 - 25 + (25 * lengths.astype(np.int64) * documents) // max(1, length))
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def add(self, term: int, docs: np.ndarray, uses: np.ndarray, weight: int) -> None:
        uses = uses.astype(np.int64)
        self.lists[term] = docs, weight * ((1_000_000_000 * uses) // (1000 * uses + self.norm[docs]))


def _read_blocks(batches: Iterator[pa.RecordBatch], weights: dict[int, int], documents: int,
                 length: int) -> Iterator[tuple[int, _Block, np.ndarray | None]]:
    """(number, block, pairs) for rows sorted by block, that of its documents first."""
    number = block = pairs = None
    for batch in batches:
        columns = {name: batch.column(name) for name in batch.schema.names}
        terms = columns["term"].to_pylist()
        for row, (at, term) in enumerate(zip(columns["block"].to_pylist(), terms, strict=True)):
            if at != number:
                if block is not None:
                    yield number, block, pairs
                number = at
                block = _Block(columns["ids"][row], columns["lengths"][row].values.to_numpy(), documents, length)
                pairs = columns["pairs"][row].values if "pairs" in columns else None
                pairs = None if pairs is None else pairs.to_numpy()
            else:
                block.add(term, columns["docs"][row].values.to_numpy(), columns["uses"][row].values.to_numpy(),
                          weights[term])
    if block is not None:
        yield number, block, pairs


def _joint_impacts(paired: dict[int, int], weights: dict[int, int], documents: int, length: int):
    """For every block, the highest sum of impacts in one document for each pair of terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, block, _ in _read_blocks(batches, weights, documents, length):
            joint = np.zeros((PAIRED, PAIRED), dtype=np.int64)
            dense = np.zeros((len(paired), block.size), dtype=np.int64)
            for term, (docs, impacts) in block.lists.items():
                dense[paired[term], docs] = impacts
            for i in range(len(paired)):
                both = (dense[i] > 0) & (dense[i + 1:] > 0)
                joint[i, i + 1:len(paired)] = np.where(both, dense[i] + dense[i + 1:], 0).max(axis=1, initial=0)
            yield pa.record_batch({"block": pa.array([number]), "pairs": pa.array([(joint + joint.T).ravel()])})
    return run


def _by_block(heads: DataFrame, lists: DataFrame) -> DataFrame:
    rows = heads.unionByName(lists, allowMissingColumns=True)
    return rows.repartition("block").sortWithinPartitions("block", F.col("ids").isNull())


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LexicalIndex:
    """Index every row of ``docs``. A null text has no terms; other columns play no part."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    rows = stored(texts.mapInArrow(_inverted, "block bigint, term bigint, docs array<int>, uses array<int>, "
                                              f"ids array<{kind}>, lengths array<bigint>"), "inverted-lists")
    lists = rows.where("ids is null").select("block", "term", "docs", "uses")
    heads = rows.where("ids is not null").select("block", "ids", "lengths")
    counts = heads.select(F.explode("lengths").alias("n")).agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    documents, length = counts[0], counts[1] or 0
    widespread = (lists.groupBy("term").agg(F.sum(F.size("docs")).alias("having"))
                  .orderBy(F.desc("having"), "term").limit(PAIRED).collect())
    paired = {r["term"]: i for i, r in enumerate(widespread)}
    weights = {r["term"]: _weight(documents, r["having"]) for r in widespread}
    pairs = _by_block(heads, lists.where(F.col("term").isin(list(paired)))).mapInArrow(
        _joint_impacts(paired, weights, documents, length), "block bigint, pairs array<bigint>")
    return LexicalIndex(lists, heads.join(stored(pairs, "pair-impacts"), "block"), documents, length, paired)


def _skippable(terms: list[tuple[int, int, int]], joint: np.ndarray, paired: dict[int, int],
               needed: int) -> tuple[int, int]:
    """How many of ``terms`` (highest impact, uses in the query, term), from the lowest up, stay below
    ``needed`` together, and the most that these add. Each may form one pair with an earlier
    one, which adds no more than the joint impact or the higher of the two alone."""
    bound, free = 0, []
    for n, (most, times, term) in enumerate(terms):
        saved, partner, place = 0, None, paired.get(term)
        if place is not None:
            for other in free:
                both = max(int(joint[place, other[2]]), most, other[0])
                less = min(times, other[1]) * (most + other[0] - both)
                if less > saved:
                    saved, partner = less, other
        if bound + most * times - saved >= needed:
            return n, bound
        bound += most * times - saved
        if partner is not None:
            free.remove(partner)
        elif place is not None:
            free.append((most, times, place))
    return len(terms), bound


def _best(block: _Block, joint: np.ndarray, paired: dict[int, int], query: dict[int, int], needed: int,
          k: int) -> list[tuple[int, int]]:
    """(score, place) of the best ``k`` documents of a block that score at least ``needed``."""
    known = sorted((int(block.lists[t][1].max()), times, t) for t, times in query.items() if t in block.lists)
    skipped, bound = _skippable(known, joint, paired, max(1, needed))
    if skipped == len(known):
        return []
    scores = np.zeros(block.size, dtype=np.int64)
    for _, times, term in known[skipped:]:
        docs, impacts = block.lists[term]
        scores[docs] += times * impacts
    found = np.flatnonzero(scores + bound * (scores > 0) >= max(1, needed))
    for most, times, term in reversed(known[:skipped]):
        docs, impacts = block.lists[term]
        at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
        scores[found] += np.where(docs[at] == found, times * impacts[at], 0)
    found = found[scores[found] >= max(1, needed)]
    if len(found) > k:
        least = np.partition(scores[found], len(found) - k)[len(found) - k]
        found = found[scores[found] >= least]
    return sorted(((int(scores[i]), int(i)) for i in found), reverse=True)


def _searched(index: LexicalIndex, queries: dict, weights: dict[int, int], needed: dict, k: int):
    documents, length, paired = index.documents, index.length, index.paired

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block, pairs in _read_blocks(batches, weights, documents, length):
            joint, found = pairs.reshape(PAIRED, PAIRED), []
            ids = block.ids.as_py()
            for item, query in queries.items():
                best = sorted(((-score, ids[i]) for score, i in _best(
                    block, joint, paired, query, needed.get(item, 1), k) if ids[i] is not None))
                found += [(item, document, -less) for less, document in best[:k]]
            yield pa.record_batch([pa.array([f[i] for f in found], kind) for i, kind in enumerate(
                (pa.int64(), block.ids.type.value_type, pa.int64()))], ["query", "id", "score"])
    return run


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, first = _terms(batch.column("text"))
        row = np.repeat(np.arange(batch.num_rows), np.diff(first))
        yield pa.record_batch({"query": batch.column("query").take(pa.array(row)), "term": pa.array(terms)})


def search(index: LexicalIndex, queries: DataFrame, k: int = 20, id_col: str = "item_id", text_col: str = "text",
           doc_id_col: str = "doc_id") -> DataFrame:
    """(query id, rank, document id, score): the ``k`` best documents for the text of every query.

    A score adds up, over the terms of the query, repeats included, how rare the term is and how
    densely the document uses it, in whole numbers. Documents that share no term are left out, and
    equal scores are ranked by id. Documents without an id are never found; a query without terms
    finds nothing, and rows that repeat a query's id are one query with the terms of all.
    """
    numbered = queries.select(F.col(id_col).alias("name"), F.col(text_col).cast("string").alias("text"),
                              F.xxhash64(F.col(id_col).cast("string")).alias("query"))
    terms = stored(numbered.mapInArrow(_query_terms, "query bigint, term bigint")
                   .groupBy("query", "term").agg(F.count("*").alias("times")), "query-terms")
    having = stored(index.lists.join(terms.select("term").distinct(), "term").groupBy("term")
                    .agg(F.sum(F.size("docs")).alias("having")), "query-term-counts")
    parts = terms.count() // QUERY_TERMS + 1
    results = []
    for part in range(parts):
        rows = (terms.where(F.pmod("query", F.lit(parts)) == part).join(having, "term")).collect()
        weights = {r["term"]: _weight(index.documents, r["having"]) for r in rows}
        wanted: dict[int, dict[int, int]] = {}
        for r in rows:
            wanted.setdefault(r["query"], {})[r["term"]] = r["times"]
        lists = stored(index.lists.join(index.lists.sparkSession.createDataFrame(
            [(t,) for t in weights], "term bigint"), "term"), "searched-lists")
        kind = index.blocks.schema["ids"].dataType.elementType.simpleString()

        def find(chosen, needed: dict) -> DataFrame:
            return stored(_by_block(index.blocks.where(chosen), lists.where(chosen)).mapInArrow(
                _searched(index, wanted, weights, needed, k), f"query bigint, id {kind}, score bigint"), "found")

        first = F.pmod(F.xxhash64("block"), F.lit(FIRST_BLOCKS)) == 0
        early = find(first, {})
        ranked = top_k_per_group(early, ["query"], [F.desc("score"), "id"], k, "rank")
        needed = {r["query"]: r["score"] for r in ranked.where(F.col("rank") == k).collect()}
        results += [early, find(~first, needed)]
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    names = numbered.select("query", F.col("name").alias(id_col)).distinct()
    return (top_k_per_group(found, ["query"], [F.desc("score"), "id"], k, "rank").join(names, "query")
            .select(id_col, "rank", F.col("id").alias(doc_id_col), "score"))


def documents_for_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(build_index(read_table(spark, data_dir, "documents")), read_table(spark, data_dir, "benchmark"))
