"""Chat transcripts with legal turns, repaired at minimum cost and rendered for training.

A legal conversation is an optional system turn, then user and assistant turns in
alternation, the last by the assistant. Dynamic programming over these states chooses for
each turn whether to keep it, to merge it into the turn before, to give it another role or
to insert an empty turn ahead of it, so that the whole costs least.

The cost of a stretch of turns is a small table: from each state to each state. Long
conversations are cut into chunks whose tables are chained first, so no task needs more
than a chunk of turns, and the result has a row per turn.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.graph import stored
from recordflow.sources.tables import read_table

ROLES = ("system", "user", "assistant")
START, STATES = 3, 4  # the role of the last turn, or none yet
NEXT = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
MERGE, RELABEL, INSERT = 1.0, 2.0, 1.5
CHUNK = 1000
_NEVER = 1e18


def _step_costs() -> np.ndarray:
    """Cost by (role of the turn, state before, state after). Unknown roles come last: any
    role suits them at the cost of a relabelling."""
    cost = np.full((len(ROLES) + 1, STATES, STATES), _NEVER)
    for role in range(len(ROLES) + 1):
        for before in range(STATES):
            if before == role and before != START:  # nothing to merge into at the start
                cost[role, before, before] = MERGE
            for after in NEXT[before]:
                change = 0.0 if role == after else RELABEL
                cost[role, before, after] = min(cost[role, before, after], change)
                for later in NEXT[after]:  # an empty turn of role `after` goes in between
                    change = INSERT + (0.0 if role == later else RELABEL)
                    cost[role, before, later] = min(cost[role, before, later], change)
    return cost


_COST = _step_costs()


def chunk_costs(roles: list[int]) -> np.ndarray:
    """Least cost of a chunk of turns from each state to each state."""
    total = np.where(np.eye(STATES, dtype=bool), 0.0, _NEVER)
    for role in roles:
        total = np.minimum((total[:, :, None] + _COST[role][None]).min(axis=1), _NEVER)
    return total


def best_states(roles: list[int], first: int, last: int) -> list[int]:
    """The state after each turn on a cheapest way from ``first`` to ``last``; of equal ways
    the one with the lower states at the end."""
    reach = [np.where(np.arange(STATES) == first, 0.0, _NEVER)]
    for role in roles:
        reach.append((reach[-1][:, None] + _COST[role]).min(axis=0))
    states = [last]
    for i in range(len(roles) - 1, 0, -1):
        states.append(int(np.argmin(reach[i] + _COST[roles[i]][:, states[-1]])))
    return states[::-1]


def _chain(tables: list[np.ndarray]) -> list[tuple[int, int]]:
    """States before and after each chunk on a cheapest way that ends by an assistant turn, or
    by a user turn to which an empty answer is added."""
    reach = [np.where(np.arange(STATES) == START, 0.0, _NEVER)]
    for table in tables:
        reach.append((reach[-1][:, None] + table).min(axis=0))
    end = reach[-1] + np.array([2 * INSERT, INSERT, 0.0, _NEVER])
    states = [int(np.argmin(end))]
    for i in range(len(tables) - 1, -1, -1):
        states.append(int(np.argmin(reach[i] + tables[i][:, states[-1]])))
    states.reverse()
    return list(zip(states[:-1], states[1:], strict=True))


def _chunk_tables(pdf):
    pdf = pdf.sort_values("position")
    row = pdf.iloc[:1][["conv", "chunk"]].copy()
    row["costs"] = [chunk_costs(pdf["role"].tolist()).ravel().tolist()]
    return row


def _chunk_ways(pdf):
    pdf = pdf.sort_values("chunk")
    ways = _chain([np.array(c).reshape(STATES, STATES) for c in pdf["costs"]])
    return pdf[["conv", "chunk"]].assign(first=[a for a, _ in ways], last=[b for _, b in ways])


def _repair_chunk(pdf):
    pdf = pdf.sort_values("position")
    first, last = int(pdf["first"].iloc[0]), int(pdf["last"].iloc[0])
    after = best_states(pdf["role"].tolist(), first, last)
    return pdf[["conv", "position"]].assign(before=[first, *after[:-1]], after=after)


def repaired_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                   role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(conv, position, turn, role, action, rendered): a row for every row of ``turns``.

    ``rendered`` is what the turn adds to its conversation, in order of ``position``:
    ``<|role|>`` and the text, ahead of it any empty turn that was inserted, after the last
    one any answer that was missing; a merged turn adds a line. Turns are taken by number,
    then role and text; equal rows are turns of their own. Roles are compared without case
    and outer spaces. A null text is empty, a null number comes first, and rows without a
    conversation are one conversation of their own. Other columns play no part.
    """
    kind = turns.schema[conv_col].dataType.simpleString()
    role = F.lower(F.trim(F.col(role_col).cast("string")))
    number = F.coalesce(*[F.when(role == name, i) for i, name in enumerate(ROLES)], F.lit(len(ROLES)))
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), number.alias("role"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    rows = stored(rows.withColumn("position", F.row_number().over(order) - 1)
                  .withColumn("chunk", F.floor(F.col("position") / CHUNK)), "turns")
    narrow = rows.select("conv", "chunk", "position", "role")
    tables = narrow.groupBy("conv", "chunk").applyInPandas(
        _chunk_tables, f"conv {kind}, chunk bigint, costs array<double>")
    ways = stored(tables.groupBy("conv").applyInPandas(
        _chunk_ways, f"conv {kind}, chunk bigint, first int, last int"), "turn-chunks")
    same = lambda a, b, keys: [a[k].eqNullSafe(b[k]) for k in keys]
    planned = narrow.join(ways, same(narrow, ways, ["conv", "chunk"])).select(narrow["*"], "first", "last")
    states = planned.groupBy("conv", "chunk").applyInPandas(
        _repair_chunk, f"conv {kind}, position int, before int, after int")
    joined = rows.join(states, same(rows, states, ["conv", "position"])).select(rows["*"], "before", "after")
    return _rendered(joined).select(F.col("conv").alias(conv_col), "position", F.col("turn").alias(turn_col),
                                    F.get(F.array(*map(F.lit, ROLES)), F.col("after")).alias("role"),
                                    "action", "rendered")


def _rendered(turns: DataFrame) -> DataFrame:
    before, after = F.col("before"), F.col("after")
    legal = F.lit(False)
    for state, following in NEXT.items():
        legal = legal | ((before == state) & after.isin(*following))
    merged = (before == after)
    name = lambda state: F.get(F.array(*map(F.lit, ROLES)), state)
    head = lambda role: F.concat(F.lit("<|"), role, F.lit("|>\n"))
    # The only turn that can stand between two states which don't follow each other.
    between = F.when(before == 2, 1).when(before == 1, 2).when(before == 0, 1).otherwise(1)
    merged = merged & (F.col("role") == after)
    inserted = ~merged & ~legal
    last = F.lead("position").over(Window.partitionBy("conv").orderBy("position")).isNull()
    tail = F.when(last & (after == 1), head(F.lit("assistant"))).when(
        last & (after == 0), F.concat(head(F.lit("user")), head(F.lit("assistant")))).otherwise("")
    body = F.concat(F.col("text"), F.lit("\n"))
    return (turns.withColumn("action", F.when(merged, "merge").when(inserted, "insert")
                             .when(F.col("role") != after, "relabel").otherwise("keep"))
            .withColumn("rendered", F.concat(
                F.when(merged, "").when(inserted, F.concat(head(name(between)), head(name(after))))
                .otherwise(head(name(after))), body, tail)))


def conversations_for_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every turn of all conversations as it is rendered after the cheapest repair."""
    return repaired_turns(read_table(spark, data_dir, "conversations"))
