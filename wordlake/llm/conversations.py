"""Repairing the structure of conversations with the fewest edits.

A sound conversation has an optional system turn and then pairs of a user's and an assistant's turn.  The cheapest edits
are a shortest path through the turns and four states: nothing said, the system spoke, a user spoke, an assistant spoke.
Its costs are found backwards, storing the vector of state costs only at every square root of the length; the walk
forwards works out each block's vectors again and takes the first letter, by ASCII, that keeps to the least cost.

A conversation can be longer than a task should hold.  Turns are therefore range-partitioned in order, and where one
conversation spans several partitions, each tells the others only its four by four table of costs and its exit states.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import inf, isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordlake.llm.texts import stored

Vector = tuple[float, float, float, float]
START, SYSTEM, USER, ASSISTANT = range(4)
# The state after a turn whose role starts with the letter, and after the turn that should come next.
SPEAKS = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
NEXT = (USER, USER, ASSISTANT, USER)
LEGAL = {"su", "ua", "au"}
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
MOST_BROADCAST = 500_000  # repeated turns that are sent to all tasks; more are joined by a shuffle

OUTPUT = """conv_id long, part long, audit string, repaired array<struct<role: string, text: string>>, cost long, blank long,
duplicate long, truncated long, illegal long, turns long, first_turn long, last_turn long"""
TABLE = "conv_id long, part long, costs array<array<double>>, letter string, turn long"
EXITS = "conv_id long, part long, states array<long>"


def _with_insertions(costs: list[float]) -> Vector:
    """Costs if turns may also be inserted first; two are the most that can help."""
    for _ in range(2):
        costs = [min(c, INSERT + costs[NEXT[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


END = _with_insertions([0, inf, inf, 0])


@cache
def _moves(turn: tuple[str, bool, bool], state: int) -> list[tuple[str, int, int]]:
    """Edits of a turn (first letter of its role, to be deleted, cut off) by letter: their cost and next state."""
    letter, unwanted, cut_off = turn
    found, more = [("D", DELETE, state)], CUT_OFF if cut_off else 0
    if not unwanted:
        if (letter, state) in SPEAKS:
            found.append(("K", more, SPEAKS[letter, state]))
        found.append(("R", REROLE + more, NEXT[state]))
    return found


@cache
def _before(turn: tuple[str, bool, bool], after: Vector) -> Vector:
    """State costs in front of a turn, given those behind it."""
    return _with_insertions([min(cost + after[to] for _, cost, to in _moves(turn, state)) for state in range(4)])


def _level(costs: Vector) -> tuple[Vector, float]:
    """Costs less the least of them, so that few vectors ever occur, and that least cost."""
    least = min(costs)
    return tuple(c - least for c in costs), least


@cache
def _edits(turn: tuple[str, bool, bool] | None, after: Vector, state: int) -> tuple[str, int]:
    """The cheapest edits in front of and on a turn, and the state they lead to; None stands for the end."""
    costs, letters = after if turn is None else _before(turn, after), ""
    while True:
        if turn is None and costs[state] == 0:
            return letters, state
        options = [] if turn is None else [(edit, to) for edit, cost, to in _moves(turn, state) if cost + after[to] == costs[state]]
        if costs[state] == INSERT + costs[NEXT[state]]:
            options.append(("I", NEXT[state]))
        edit, state = min(options)
        letters += edit
        if edit != "I":
            return letters, state


def _walk(turns: list[tuple[str, bool, bool]], behind: Vector, state: int) -> Iterator[tuple[str, int]]:
    """For each turn, its edits and the state after it, from ``state`` on and with the costs ``behind`` the last turn."""
    size = isqrt(len(turns)) + 1
    starts = range(0, len(turns), size)
    checkpoints = {len(turns): _level(behind)[0]}
    for start in reversed(starts):
        costs = checkpoints[min(start + size, len(turns))]
        for turn in reversed(turns[start : start + size]):
            costs = _level(_before(turn, costs))[0]
        checkpoints[start] = costs
    for start in starts:
        block = turns[start : start + size]
        vectors = [checkpoints[start + len(block)]]
        for turn in reversed(block[1:]):
            vectors.append(_level(_before(turn, vectors[-1]))[0])
        for turn, after in zip(block, reversed(vectors), strict=True):
            letters, state = _edits(turn, after, state)
            yield letters, state


def _table(turns: list[tuple[str, bool, bool]]) -> list[list[float]]:
    """Least cost from each state before the turns to each state after them."""
    columns = []
    for state in range(4):
        costs, total = tuple(0 if s == state else inf for s in range(4)), 0.0
        for turn in reversed(turns):
            costs, least = _level(_before(turn, costs))
            total += least
        columns.append([c + total for c in costs])
    return [list(row) for row in zip(*columns, strict=True)]


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list]]:
    """The consecutive rows of each conversation in a partition, as lists by column."""
    held: dict[str, list] = {}
    for batch in batches:
        columns = batch.to_pydict()
        ids, start = columns["conv_id"], 0
        while start < len(ids):
            end = start + 1
            while end < len(ids) and ids[end] == ids[start]:
                end += 1
            piece = {name: values[start:end] for name, values in columns.items()}
            if held and held["conv_id"][0] == ids[start]:
                for name, values in piece.items():
                    held[name] += values
            else:
                if held:
                    yield held
                held = piece
            start = end
    if held:
        yield held


def _faults(rows: dict[str, list]) -> list[str | None]:
    """The first fault of each row.  Equal rows of one turn stand side by side; all but the first are duplicates."""
    same = [False] + [a == b for a, b in zip(zip(rows["at"], rows["digest"]), zip(rows["at"][1:], rows["digest"][1:]))]
    return ["duplicate" if again and fault != "blank" else fault for fault, again in zip(rows["fault"], same, strict=True)]


def _kinds(rows: dict[str, list]) -> list[tuple[str, bool, bool]]:
    return [(letter, fault in ("blank", "duplicate"), fault == "truncated") for letter, fault in zip(rows["letter"], _faults(rows), strict=True)]


def _arranged(turns: DataFrame) -> DataFrame:
    """Turns in order over range partitions, each with its first fault."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text")).withColumns(
        {"at": F.coalesce("turn", F.lit(-(1 << 63))), "digest": F.xxhash64("role", "text")})
    repeated = stored(rows.groupBy("conv_id", "digest").agg(F.min("at").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    if repeated.count() <= MOST_BROADCAST:
        repeated = F.broadcast(repeated)
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("first") < F.col("at"), "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    judged = rows.join(repeated, ["conv_id", "digest"], "left").select(
        "conv_id", "turn", "at", "role", "text", "digest", F.substring("role", 1, 1).alias("letter"), fault.alias("fault"))
    opening = F.substring("text", 1, 32)
    ordered = judged.repartitionByRange("conv_id", "at", "role", opening).sortWithinPartitions("conv_id", "at", "role", "text")
    return stored(ordered.withColumn("part", F.spark_partition_id().cast("long")))


def _spanning(arranged: DataFrame) -> dict[tuple[int, int], tuple[Vector, int, str, int | None]]:
    """For each partition's piece of a conversation that spans several: the costs behind it, the state before it, and
    the last role and turn before it.  A partition holds two such pieces at most, so the driver can chain them."""
    narrow = arranged.select("conv_id", "part", "at", "digest", "letter", "fault", "turn")

    schema = to_arrow_schema(StructType.fromDDL(TABLE))

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, last = None, None
        for rows in _conversations(batches):
            first, last = first or rows, rows
        for rows in [first] if first is last else [first, last]:
            if rows:
                yield pa.RecordBatch.from_pylist([{"conv_id": rows["conv_id"][0], "part": rows["part"][0], "costs": _table(_kinds(rows)),
                                                   "letter": rows["letter"][-1], "turn": rows["turn"][-1]}], schema=schema)

    pieces: dict[int, list] = {}
    for row in sorted(narrow.mapInArrow(tables, TABLE).collect()):
        pieces.setdefault(row["conv_id"], []).append(row)
    pieces = {conv: rows for conv, rows in pieces.items() if len(rows) > 1}
    behind: dict[tuple[int, int], Vector] = {}
    for conv, rows in pieces.items():
        costs = END
        for row in reversed(rows):
            behind[conv, row["part"]] = costs
            costs = tuple(min(c + after for c, after in zip(line, costs, strict=True)) for line in row["costs"])
    if not pieces:
        return {}

    def exits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _conversations(batches):
            kinds, costs = _kinds(rows), behind[rows["conv_id"][0], rows["part"][0]]
            states = [[state for _, state in _walk(kinds, costs, entry)][-1] for entry in range(4)]
            yield pa.RecordBatch.from_pylist([{"conv_id": rows["conv_id"][0], "part": rows["part"][0], "states": states}])

    found = narrow.filter(F.col("conv_id").isin(list(pieces))).mapInArrow(exits, EXITS)
    leads = {(r["conv_id"], r["part"]): r["states"] for r in found.collect()}
    chained = {}
    for conv, rows in pieces.items():
        state, letter, turn = START, "", None
        for row in rows:
            key = conv, row["part"]
            chained[key] = behind[key], state, letter, turn
            state, letter, turn = leads[key][state], row["letter"], row["turn"]
    return chained


def _repaired(arranged: DataFrame, spanning: dict, last: set[tuple[int, int]]) -> DataFrame:
    """One row for each conversation, or for each partition's piece of one."""
    schema = to_arrow_schema(StructType.fromDDL(OUTPUT))

    def repair(rows: dict[str, list]) -> dict:
        key = rows["conv_id"][0], rows["part"][0]
        behind, state, letter, turn = spanning.get(key, (END, START, "", None))
        faults, kinds, audit, cost, said = _faults(rows), _kinds(rows), [], 0, []
        edits = list(_walk(kinds, behind, state))
        for (letters, after), kind, role, text in zip(edits, kinds, rows["role"], rows["text"], strict=True):
            for edit in letters:
                before, state = state, state if edit == "D" else SPEAKS[kind[0], state] if edit == "K" else NEXT[state]
                spoken = "user" if state == USER else "assistant"
                if edit == "I":
                    said.append({"role": spoken, "text": ""})
                elif edit != "D":
                    said.append({"role": role if edit == "K" else spoken, "text": text})
                cost += INSERT if edit == "I" else next(c for e, c, _ in _moves(kind, before) if e == edit)
            audit.append(letters)
        if key not in spanning or key in last:
            letters, _ = _edits(None, END, state)
            for _ in letters:
                state = NEXT[state]
                said.append({"role": "user" if state == USER else "assistant", "text": ""})
            cost += INSERT * len(letters)
            audit.append(letters)
        spoke = [letter, *rows["letter"]] if key in spanning and letter else rows["letter"]
        known = [t for t in rows["turn"] if t is not None]
        return {"conv_id": key[0], "part": key[1], "audit": "".join(audit), "repaired": said, "cost": cost,
                **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
                "illegal": sum(a + b not in LEGAL for a, b in zip(spoke, spoke[1:])),
                "turns": len(set(known) - {turn}), "first_turn": min(known, default=None), "last_turn": max(known, default=None)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[dict] = []
        for rows in _conversations(batches):
            done.append(repair(rows))
            if len(done) == 500:
                yield pa.RecordBatch.from_pylist(done, schema=schema)
                done = []
        if done:
            yield pa.RecordBatch.from_pylist(done, schema=schema)

    return arranged.mapInArrow(run, OUTPUT)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation (conv_id, turn, role, text).

    Rows follow their turn, nulls first, then role and text.  A row's first fault counts: blank, duplicate (its role and
    text were seen earlier) or truncated (no end of sentence).  Edits, by letter: K keep; R give the role that fits, 1;
    D delete, 2, a must for blank and duplicate rows; I insert an empty turn, 5.  A truncated row that stays costs 5.

    Returns ``audit`` (the letters in order), ``repaired`` (role and text of all turns), ``cost``, the rows by fault,
    ``illegal`` neighbours before the repair, and ``gaps`` in the turn numbers.  Null roles and texts are one space; an
    empty table gives no rows; other columns are ignored.
    """
    arranged = _arranged(turns)
    spanning = _spanning(arranged)
    ends: dict[int, int] = {}
    for conv, part in spanning:
        ends[conv] = max(part, ends.get(conv, part))
    in_pieces: Column = F.col("conv_id").isin(list(ends))
    whole = _repaired(arranged.filter(~in_pieces), {}, set())
    sums = ["cost", "blank", "duplicate", "truncated", "illegal", "turns"]
    if ends:
        pieces = _repaired(arranged.filter(in_pieces), spanning, set(ends.items())).groupBy("conv_id").agg(
            F.sort_array(F.collect_list(F.struct("part", "audit", "repaired"))).alias("pieces"), *[F.sum(c).alias(c) for c in sums],
            F.min("first_turn").alias("first_turn"), F.max("last_turn").alias("last_turn"))
        joined = {"audit": F.array_join("pieces.audit", ""), "repaired": F.flatten("pieces.repaired"), "part": F.lit(0).cast("long")}
        whole = whole.unionByName(pieces.withColumns(joined).drop("pieces"))
    gaps = F.coalesce(F.col("last_turn") - F.col("first_turn") + 1 - F.col("turns"), F.lit(0))
    return whole.select("conv_id", gaps.alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired")
