"""Near-duplicate documents by bottom-k sketches of their word shingles.

1. One hash function maps each document's distinct shingles to 64-bit values; its sketch
   is the ``SKETCH`` smallest. Documents with equal sets are one class from here on.
2. Inverted lists of retained values bring classes together. Two sets at the threshold
   share far more than half of their sketch values, so it is enough to list each class
   under its rarest ones: any two similar classes still meet in a list, while values
   that much of the corpus retains never make a long list.
3. Classes in a list are compared by the sketch of their union, which estimates their
   similarity; those below ``ESTIMATE`` part. What remains connected is a group of
   candidates.
4. Inside a group the exact intersections of the full sets decide the links.

Large lists and groups are dealt out as pairs of blocks of at most ``BLOCK`` classes, each
of which returns the few links that connect its members, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.graph import connected_components, stored
from recordflow.llm.words import hashed_words, shingles
from recordflow.sources.tables import read_table

SKETCH = 32
ESTIMATE = 0.5
BLOCK = 512
_SLOTS = 1 << 20
_PAD = np.uint64(2**64 - 1)
_PAIRS_AT_ONCE = 1 << 15
_FEW = 48  # the pairs of smaller blocks are compared many blocks at a time


def _sets(batch: pa.RecordBatch, size: int) -> list[np.ndarray]:
    words, first = hashed_words(batch.column("text"), lower=True)
    return [np.unique(shingles(words[i:j], size)) for i, j in zip(first[:-1], first[1:], strict=True)]


def _sketcher(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = _sets(batch, size)
            yield pa.record_batch({
                "id": batch.column("id"),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "mark": pa.array([int(s.sum().view(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
                "sketch": pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64())),
            })
    return run


def _rarest(threshold: float, common: dict[int, int]):
    """Values to list each class under. ``common`` ranks the slots that many sketches
    use; any fixed ranking keeps the result, this one keeps the lists short."""
    rank = np.zeros(_SLOTS, dtype=np.int64)
    rank[list(common)] = list(common.values())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, values = [], []
            for key, total, sketch in zip(batch.column("id").to_pylist(),
                                          batch.column("n_shingles").to_pylist(),
                                          batch.column("sketch"), strict=True):
                kept = sketch.values.to_numpy()
                need = int(np.ceil(threshold * total - 1e-9)) if total <= SKETCH else int(SKETCH * ESTIMATE)
                order = np.lexsort((kept, rank[kept & (_SLOTS - 1)]))[:len(kept) - need + 1]
                ids += [key] * len(order)
                values.append(kept[order])
            yield pa.record_batch({"id": pa.array(ids, batch.schema.field("id").type),
                                   "value": pa.array(np.concatenate(values or [np.zeros(0, np.int64)]))})
    return run


def _blocks(members: DataFrame, key: str, sizes: DataFrame) -> DataFrame:
    """Deal the members of each ``key`` out to pairs of blocks: column ``block`` names a
    pair, and any two members of a key meet in at least one."""
    parts = F.ceil(F.col("members") / BLOCK)
    own = F.pmod(F.xxhash64("id"), parts)
    return (members.join(sizes, key)
            .withColumn("_own", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
            .withColumn("block", F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other")))
            .drop("_own", "_other", "members"))


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole blocks, several at a time, from rows sorted by ``block``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        block = batch.column("block").to_numpy()
        cut = int(np.searchsorted(block, block[-1]))
        if cut or (held and held[-1].column("block")[-1].as_py() != block[0]):
            held.append(batch.slice(0, cut))
            yield pa.Table.from_batches([b for b in held if b.num_rows])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _groups(block: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(block)) + 1
    return list(zip([0, *edges.tolist()], [*edges.tolist(), len(block)], strict=True))


def _union_estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of the union's smallest values that both sketches hold, row by row."""
    both = np.sort(np.concatenate([a, b], axis=1), axis=1)
    real = both != _PAD
    repeat = np.zeros(both.shape, dtype=bool)
    repeat[:, 1:] = (both[:, 1:] == both[:, :-1]) & real[:, 1:]
    rank = np.cumsum(real & ~repeat, axis=1)
    return ((repeat & (rank <= SKETCH)).sum(axis=1)
            / np.maximum(1, np.minimum(rank[:, -1], SKETCH)))


class _Forest:
    """Union-find over the members of one block."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def root(self, x: int) -> int:
        while self.up[x] != x:
            self.up[x] = self.up[self.up[x]]
            x = self.up[x]
        return x

    def join(self, x: int, y: int) -> bool:
        x, y = self.root(x), self.root(y)
        self.up[max(x, y)] = min(x, y)
        return x != y


def _links(schema: pa.DataType, found: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch({"a": pa.array([x for x, _ in found], schema),
                            "b": pa.array([y for _, y in found], schema)})


def _spanning_links(sketches: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect the members of one block as all near pairs would. Each member is
    compared with those not reached yet, so a group of near copies takes few comparisons."""
    rest = np.arange(len(sketches))
    reached: list[int] = []
    while len(rest):
        if not reached:
            reached, rest = [int(rest[0])], rest[1:]
        one = reached.pop()
        near = _union_estimate(np.broadcast_to(sketches[one], (len(rest), SKETCH)), sketches[rest]) >= ESTIMATE
        for other in rest[near].tolist():
            reached.append(other)
            yield one, other
        rest = rest[~near]


def _likely_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the classes of each list whose estimate passes, as a spanning forest."""
    for table in _by_block(batches):
        ids, kind = table.column("id").to_pylist(), table.schema.field("id").type
        sketches = np.full((len(ids), SKETCH), _PAD, dtype=np.uint64)
        lists = table.column("sketch").combine_chunks()
        ends = lists.offsets.to_numpy()
        lengths = np.diff(ends)
        row = np.repeat(np.arange(len(ids)), lengths)
        sketches[row, np.arange(ends[0], ends[-1]) - np.repeat(ends[:-1], lengths)] = (
            lists.values.to_numpy()[ends[0]:ends[-1]].view(np.uint64))
        forest, found, left, right = _Forest(len(ids)), [], [], []

        def settle():
            x, y = np.concatenate(left), np.concatenate(right)
            for at in range(0, len(x), _PAIRS_AT_ONCE):
                i, j = x[at:at + _PAIRS_AT_ONCE], y[at:at + _PAIRS_AT_ONCE]
                near = _union_estimate(sketches[i], sketches[j]) >= ESTIMATE
                found.extend((ids[p], ids[q]) for p, q in zip(i[near].tolist(), j[near].tolist(), strict=True)
                             if forest.join(p, q))
            left.clear()
            right.clear()

        waiting = 0
        for start, end in _groups(table.column("block").to_numpy()):
            if end - start > _FEW:
                found.extend((ids[start + p], ids[start + q]) for p, q in _spanning_links(sketches[start:end]))
                continue
            x, y = np.triu_indices(end - start, 1)
            left.append(x + start)
            right.append(y + start)
            waiting += len(x)
            if waiting >= _PAIRS_AT_ONCE:
                settle()
                waiting = 0
        if left:
            settle()
        yield _links(kind, found)


def _exact_links(size: int, threshold: float):
    """Links between the documents of each group whose full sets reach the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_block(batches):
            kind = table.schema.field("id").type
            found: list[tuple] = []
            for start, end in _groups(table.column("block").to_numpy()):
                rows = table.slice(start, end - start).combine_chunks().to_batches()[0]
                ids, sets = rows.column("id").to_pylist(), _sets(rows, size)
                sizes = np.array([len(s) for s in sets])
                shared = _intersections(sets)
                union = sizes[:, None] + sizes[None, :] - shared
                x, y = np.nonzero(np.triu(shared >= threshold * union - 1e-6, 1))
                forest = _Forest(len(ids))
                found += [(ids[p], ids[q]) for p, q in zip(x.tolist(), y.tolist(), strict=True)
                          if forest.join(p, q)]
            yield _links(kind, found)
    return run


def _intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections of sorted sets. A value held by one set only
    counts for nothing; the others become columns of 0/1 matrices, a slice at a time."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, column = owner[held[column] > 1], column[held[column] > 1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float64)
    if not len(column):
        return total
    number = np.cumsum(np.diff(column, prepend=column[0]) != 0)
    for at in range(0, int(number[-1]) + 1, 4096):
        i, j = np.searchsorted(number, [at, at + 4096])
        dense = np.zeros((len(sets), 4096), dtype=np.float32)
        dense[owner[i:j], number[i:j] - at] = 1
        total += dense @ dense.T
    return total


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    size: int = 5, threshold: float = 0.8) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of ``docs``.

    Two documents are linked when the distinct ``size``-word shingles of their texts (A-Z
    lower-cased, the whole sequence as one shingle when there are fewer words) have a
    Jaccard similarity of at least ``threshold``; ``component_id`` is the smallest id that
    links reach and ``kept`` marks that document. A null or wordless text has no shingles
    and is linked with nothing. Rows that repeat an id are one document. A row without an
    id is kept and linked with nothing. Other columns play no part.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    sketches = stored(texts.mapInArrow(
        _sketcher(size), f"id {kind}, n_shingles bigint, mark bigint, sketch array<bigint>"), "sketches")

    classes = stored(sketches.where("n_shingles > 0 and id is not null").groupBy("mark", "n_shingles")
                     .agg(F.min("id").alias("id"), F.first("sketch").alias("sketch")), "set-classes")
    slots = (classes.select(F.explode("sketch").alias("value"))
             .groupBy(F.expr(f"value & {_SLOTS - 1}").alias("slot")).count())
    # At most _SLOTS rows, whatever the corpus holds.
    load = slots.agg(F.avg("count")).first()[0] or 0
    common = {r["slot"]: r["count"] for r in slots.where(F.col("count") > 4 * load).collect()}
    postings = stored(classes.select("id", "n_shingles", "sketch").mapInArrow(
        _rarest(threshold, common), f"id {kind}, value bigint"), "postings")

    lists = (postings.groupBy("value")
             .agg(F.count("*").alias("members"), F.expr("bit_xor(xxhash64(id))").alias("who"))
             .where("members > 1")
             .groupBy("members", "who").agg(F.min("value").alias("value"))
             .select("value", "members"))
    listed = (_blocks(postings, "value", stored(lists, "lists"))
              .join(classes.select("id", "sketch"), "id").select("block", "id", "sketch"))
    likely = (listed.repartition("block").sortWithinPartitions("block")
              .mapInArrow(_likely_links, f"a {kind}, b {kind}"))
    groups = stored(connected_components(likely).withColumnsRenamed(
        {"node": "id", "component": "group"}), "candidates")

    sizes = stored(groups.groupBy("group").agg(F.count("*").alias("members")), "candidate-sizes")
    full = _blocks(groups, "group", sizes).join(texts, "id").select("block", "id", "text")
    links = (full.repartition("block").sortWithinPartitions("block")
             .mapInArrow(_exact_links(size, threshold), f"a {kind}, b {kind}"))
    linked = connected_components(links).withColumnRenamed("node", "id")

    named = stored(classes.join(linked, "id", "left")
                   .select("mark", "n_shingles", F.coalesce("component", "id").alias("component_id")),
                   "components")
    return (sketches.select("id", "mark", "n_shingles")
            .join(named, ["mark", "n_shingles"], "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, over pairs of neighbouring words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), size=2)
