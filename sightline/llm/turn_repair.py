"""Repair of conversations whose turns don't alternate.

A conversation should be empty, or an optional system turn followed by pairs of a user
and an assistant turn.  The cheapest edits that get there are a best path through four
states.  Keeping the whole table of costs would take memory for every turn, so the path
is found by halves: costs from the start and costs to the end meet in the middle, the
best state there is fixed, and each half is solved in the same way.

Of equally cheap edits, the ones whose letters come first in the alphabet win.  All
edits up to a turn end with the edit of that turn, so none is the beginning of another,
and it is enough to remember how the four states' edits rank.

The search sees one letter a turn, never the texts.  Long conversations are cut into
blocks; a block's costs between all states are 16 numbers, and these fix the states
between the blocks before each is solved by itself.
"""

from __future__ import annotations

from functools import lru_cache
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.stored import stored

#: Turns that are solved at a time.
BLOCK_TURNS = 4096
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: Cost of a truncated text that stays.
TRUNCATED = 1
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
STATES = range(4)
_AFTER = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
#: The role that an added or changed turn gets in each state, and the state after it.
_NEXT = {0: ("user", 2), 1: ("user", 2), 2: ("assistant", 3), 3: ("user", 2)}
#: Edits after the last turn that complete the conversation.
_ENDINGS = {0: "", 1: "II", 2: "I", 3: ""}
_NO_SPACE = r"[^\x20\x09-\x0D]"


def _steps(turn: str) -> list[dict[int, tuple[int, str]]]:
    """For each state, the states that one turn can lead to, with the least (cost, edits).

    A turn is the initial of its role, as a capital if its text is truncated, or "x"
    if it has to go.
    """
    found = []
    for start in STATES:
        best: dict[int, tuple[int, str]] = {}
        state, added = start, ""
        for _ in range(3):
            options = [(DELETE, state)]
            if turn != "x":
                options += [(REROLE, _NEXT[state][1])] + [(KEEP, after) for at, after in _AFTER.get(turn.lower(), {}).items() if at == state]
            for edit, after in options:
                cost = COSTS[INSERT] * len(added) + COSTS[edit] + (TRUNCATED if turn.isupper() and edit != DELETE else 0)
                best[after] = min(best.get(after, (inf, "")), (cost, added + edit))
            state, added = _NEXT[state][1], added + INSERT
        found.append(best)
    return found


STEPS = {turn: _steps(turn) for turn in "xsuaoSUAO"}


def costs_from(turns: str, starts: list[int]) -> dict[tuple[int, int], tuple[float, int]]:
    """(cost, rank of the edits) of the best way from each start to each state, past all turns."""
    ways = {(s, s): (0, 0) for s in starts}
    for turn in turns:
        steps, best = STEPS[turn], {}
        for (start, state), (cost, rank) in ways.items():
            for after, (more, edits) in steps[state].items():
                way = (cost + more, rank, edits)
                if (start, after) not in best or way < best[start, after]:
                    best[start, after] = way
        ranks = {way: i for i, way in enumerate(sorted({way[1:] for way in best.values()}))}
        ways = {ends: (way[0], ranks[way[1:]]) for ends, way in best.items()}
    return ways


def costs_to(turns: str, goal: tuple[float, ...]) -> tuple[float, ...]:
    """Cost of the best way from each state past all turns, where ending in state s costs goal[s] more."""
    for turn in reversed(turns):
        goal = tuple(min(cost + goal[after] for after, (cost, _) in steps.items()) for steps in STEPS[turn])
    return goal


def only(state: int) -> tuple[float, ...]:
    """The goal to end in ``state``."""
    return tuple(0 if s == state else inf for s in STATES)


FINISH = tuple(COSTS[INSERT] * len(_ENDINGS[s]) for s in STATES)


def _solve(turns: str, start: int, goal: tuple[float, ...]) -> tuple[str, int]:
    if len(turns) == 1:
        options = [(cost + goal[after], edits, after) for after, (cost, edits) in STEPS[turns][start].items()]
        return min(options)[1:]
    middle = len(turns) // 2
    rest = costs_to(turns[middle:], goal)
    crossing = min((cost + rest[state], rank, state) for (_, state), (cost, rank) in costs_from(turns[:middle], [start]).items())[2]
    (left, _), (right, end) = _solve(turns[:middle], start, only(crossing)), _solve(turns[middle:], crossing, goal)
    return left + right, end


@lru_cache(maxsize=1 << 12)
def best_edits(turns: str, start: int = 0, end: int | None = None) -> str:
    """Letters of the cheapest edits of ``turns`` from state ``start`` to ``end``, or to a complete conversation."""
    edits, last = _solve(turns, start, FINISH if end is None else only(end))
    return edits + (_ENDINGS[last] if end is None else "")


def edits_cost(turns: str, edits: str) -> int:
    """Cost of edits, truncated texts that stay included."""
    own = [e for e in edits if e != INSERT]
    return sum(COSTS[e] for e in edits) + TRUNCATED * sum(t.isupper() and e != DELETE for t, e in zip(turns, own))


def crossings(blocks: list[dict[tuple[int, int], tuple[float, int]]]) -> list[int | None]:
    """State after each block on the best way through all blocks; None for the last, which completes the conversation."""
    goals = [FINISH]
    for ways in reversed(blocks[1:]):
        goals.append(tuple(min((cost + goals[-1][after] for (start, after), (cost, _) in ways.items() if start == s), default=inf) for s in STATES))
    state, found = 0, []
    for ways, goal in zip(blocks, reversed(goals)):
        state = min((cost + goal[after], rank, after) for (start, after), (cost, rank) in ways.items() if start == state)[2]
        found.append(state)
    return [*found[:-1], None]


def classified_turns(turns: DataFrame) -> DataFrame:
    """Each turn with its place in the conversation, its first fault and its letter for the search."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    narrow = (turns.filter("conv_id is not null")
              .select("conv_id", "turn", role.alias("role"), content.alias("content"), F.substring(role, 1, 1).alias("initial"),
                      (~text.rlike(_NO_SPACE)).alias("blank"), (~text.rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("open")))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "content")
    before = lambda column: F.lag(column).over(order)
    placed = narrow.select("*", F.row_number().over(order).alias("place"), before("turn").alias("turn_before"), before("initial").alias("initial_before"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "content").orderBy("place")) > 1
    fault = F.when(F.col("blank"), "blank").when(seen, "duplicate").when(F.col("open"), "truncated")
    letter = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    return (placed.withColumn("fault", fault)
            .withColumn("letter", F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter))
            .withColumn("block", F.floor((F.col("place") - 1) / BLOCK_TURNS)))


def _block_states(blocks: DataFrame, kind: str) -> DataFrame:
    """(conv_id, block, start, end): states at the borders of the blocks of long conversations."""
    def measure(batches):
        for batch in batches:
            ways = [[[*ends, int(cost), rank] for ends, (cost, rank) in costs_from(turns, list(STATES)).items()] for turns in batch.column(2).to_pylist()]
            yield pa.record_batch([*batch.columns[:2], pa.array(ways, pa.list_(pa.list_(pa.int64())))], ["conv_id", "block", "ways"])

    def fix(batches):
        for batch in batches:
            for conv, found in zip(batch.column(0), batch.column(1).to_pylist()):
                ends = crossings([{(a, b): (cost, rank) for a, b, cost, rank in block["ways"]} for block in found])
                n = len(ends)
                yield pa.record_batch([pa.array([conv.as_py()] * n, conv.type), pa.array(range(n), pa.int64()),
                                       pa.array([0, *ends[:-1]], pa.int32()), pa.array(ends, pa.int32())], ["conv_id", "block", "start", "end"])

    long = blocks.join(blocks.filter("block = 1").select("conv_id"), "conv_id", "left_semi").select("conv_id", "block", "turns")
    measured = long.mapInArrow(measure, f"conv_id {kind}, block long, ways array<array<long>>")
    return (measured.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "ways"))).alias("blocks"))
            .mapInArrow(fix, f"conv_id {kind}, block long, start int, end int"))


def conversation_edits(classified: DataFrame) -> DataFrame:
    """(conv_id, block, cost, edits, steps) of every block of turns.

    A step is a turn of the repaired conversation: its role (null: as it was) and the
    content of the turn it comes from (null: a new, empty turn).
    """
    kind = classified.schema["conv_id"].dataType.simpleString()
    turn = F.struct("place", "letter", "content")
    blocks = stored(classified.groupBy("conv_id", "block").agg(F.array_sort(F.collect_list(turn)).alias("own"))
                    .select("conv_id", "block", F.array_join("own.letter", "").alias("turns"), F.col("own.content").alias("contents")), "turn-blocks")
    step = pa.struct([("role", pa.string()), ("content", pa.string())])

    def solve(batches):
        for batch in batches:
            costs, audits, steps = [], [], []
            for turns, contents, start, end in zip(*(c.to_pylist() for c in batch.columns[2:])):
                edits = best_edits(turns, start or 0, end)
                state, own, place = start or 0, [], 0
                for edit in edits:
                    if edit != DELETE:
                        role, after = _NEXT[state]
                        own.append({"role": None if edit == KEEP else role, "content": None if edit == INSERT else contents[place]})
                        state = _AFTER[turns[place].lower()][state] if edit == KEEP else after
                    place += edit != INSERT
                costs.append(edits_cost(turns, edits))
                audits.append(edits)
                steps.append(own)
            yield pa.record_batch([*batch.columns[:2], pa.array(costs, pa.int64()), pa.array(audits, pa.string()), pa.array(steps, pa.list_(step))],
                                  ["conv_id", "block", "cost", "edits", "steps"])

    return (blocks.join(_block_states(blocks, kind), ["conv_id", "block"], "left").select("conv_id", "block", "turns", "contents", "start", "end")
            .mapInArrow(solve, f"conv_id {kind}, block long, cost long, edits string, steps array<struct<role:string,content:string>>"))


def _count(condition: Column) -> Column:
    return F.coalesce(F.count_if(condition), F.lit(0)).cast("long")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(report, repaired turns) of conversations given as (conv_id, turn, role, text).

    Turns are taken in order of ``turn``, null first, then by role and content.  A turn
    is blank, repeats an earlier one of its conversation, or is truncated if it doesn't
    end with a full stop, an exclamation mark or a question mark; the first of these counts.
    Blank and repeated turns go (cost 3), as may others; a turn can become one of the
    user or the assistant (2), and empty turns of theirs can be added (2).  A truncated turn that stays costs 1.

    The report has per conversation: gaps (missing turn numbers), blank, duplicate,
    truncated, illegal (neighbours in an order that no sound conversation has), cost and
    audit, the letters of the edits.  Repaired turns are (conv_id, turn, role, text),
    numbered in their order.  A null role or text counts as empty.  Rows without conv_id belong to no
    conversation.  A conversation that loses all turns has a report only.
    """
    classified = stored(classified_turns(turns), "classified-turns")
    edits = stored(conversation_edits(classified), "turn-edits")
    pair = F.concat("initial_before", "initial")
    counts = classified.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if(F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))), F.lit(0)).cast("long").alias("gaps"),
        *[_count(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        _count(F.col("initial_before").isNotNull() & ~pair.isin("su", "ua", "au")).alias("illegal"))
    audits = edits.groupBy("conv_id").agg(F.sum("cost").alias("cost"), F.array_sort(F.collect_list(F.struct("block", "edits"))).alias("own"))
    report = counts.join(audits, "conv_id").select(*counts.columns, "cost", F.array_join("own.edits", "").alias("audit"))

    steps = edits.select("conv_id", "block", F.posexplode("steps").alias("place", "step")).select(
        "conv_id", (F.col("block") * (3 * BLOCK_TURNS) + F.col("place")).alias("turn"), F.col("step.role").alias("new_role"), F.col("step.content").alias("content"))
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    texts = (turns.filter("conv_id is not null")
             .select("conv_id", F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary")).alias("content"), role.alias("role"), text.alias("text"))
             .dropDuplicates(["conv_id", "content"]))
    repaired = (steps.join(texts, ["conv_id", "content"], "left")
                .select("conv_id", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")))
    return report, repaired
