"""Repair the structure of conversations with the fewest, cheapest edits.

A repaired conversation is empty, or has an optional system turn and then pairs of a
user's and an assistant's turn. Roles count by their first letter. Each row is kept (0),
gets the role that is due (1) or goes (2); an empty turn can be put in anywhere (5).
Blank rows and rows whose role and text came before must go, and a row that ends within
a sentence costs 5 more if it stays.

The repair is a lightest derivation. Its items say "the rows up to here are dealt with
and the last role is this", its deductions are the edits, and an agenda pops items by
cost and then by the letters of their edits (D, I, K, R). Every edit adds to both, so an
item is final when it is popped, and so is the whole repair when a complete conversation
is. Long conversations are cut into parts of ``PART`` rows. A part gives the lightest
derivation from each state to each state, which join like edits do, and then each part is
repaired on its own. So no task holds more than a part's rows, however many a
conversation has.

Rows are taken by turn (null first), then role and text. Equal rows are counted, not
repeated, until the edits are written. A null role or text counts as empty, and rows
without conv_id form one conversation. Without rows there is no conversation.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from cardrisk.llm.storage import written
from cardrisk.llm.words import slices

#: Distinct rows of a conversation that are repaired together.
PART = 256
#: The last role's initial so far; "" before the first turn. A repair may end in "" or "a".
STATES = ["", "s", "u", "a"]
COMPLETE = {"", "a"}
NAMES = {"u": "user", "a": "assistant"}
SPACE = " \t\n\v\f\r"

TURN = pa.struct([("role", pa.string()), ("text", pa.string())])
ROW = pa.struct([("turn", pa.int64()), *TURN, ("copies", pa.int64())])
COUNTED = {"turn": pa.int64(), "role": pa.string(), "text": pa.string(), "copies": pa.int64()}
PARTS = {"part": pa.int64(), "whole": pa.bool_(), "turns": pa.list_(ROW)}
LINKS = {"part": pa.int64(), "from_state": pa.string(), "to_state": pa.string(), "cost": pa.int64(), "audit": pa.string()}
STEPS = {"part": pa.int64(), "from_state": pa.string(), "to_state": pa.string()}
COUNTS = ["blank", "duplicate", "truncated", "illegal", "cost"]
REPAIRED = {
    "part": pa.int64(),
    **dict.fromkeys(["first_turn", "last_turn", "distinct_turns"], pa.int64()),
    **dict.fromkeys(["first_role", "last_role"], pa.string()),
    **dict.fromkeys(COUNTS, pa.int64()),
    "audit": pa.string(),
    "repaired": pa.list_(TURN),
}
SUMMED = {"gaps": pa.int64(), **dict.fromkeys(COUNTS, pa.int64()), "audit": pa.string(), "repaired_sha256": pa.string()}


def per_conversation(df: DataFrame, function: Callable[[Iterator[list[dict]]], Iterator[list[dict]]], fields: dict) -> DataFrame:
    """``function`` over the rows of each task, in batches; it returns conv_id and ``fields``."""
    id_type = df.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(id_type)), *fields.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in function(part.to_pylist() for batch in batches for part in slices([batch], 500)):
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return df.mapInArrow(run, from_arrow_schema(schema))


def due(state: str) -> str:
    """The initial that must follow, other than a system turn at the start."""
    return "a" if state == "u" else "u"


def deductions(state: str, row: dict | None) -> Iterator[tuple[int, str, int, str]]:
    """What can be done in ``state`` before or with the next row: cost, edit, rows used, next state."""
    yield 5, "I", 0, due(state)
    if row is None:
        return
    yield 2, "D", 1, state
    if row["fault"] in ("blank", "duplicate"):
        return
    broken = 5 if row["fault"] == "truncated" else 0
    initial = row["role"][:1]
    if initial == due(state) or (initial == "s" and state == ""):
        yield broken, "K", 1, initial
    if initial != due(state):
        yield broken + 1, "R", 1, due(state)


def lightest(rows: list[dict], start: str, goals: set[str]) -> Iterator[tuple[str, int, str]]:
    """(state, cost, edits) for each of ``goals`` that can follow all rows, cheapest first, from ``start`` on."""
    agenda, final, missing = [(0, "", 0, start)], set(), set(goals)
    while agenda and missing:
        cost, audit, done, state = heapq.heappop(agenda)
        if (done, state) in final:
            continue
        final.add((done, state))
        if done == len(rows) and state in missing:
            missing.remove(state)
            yield state, cost, audit
        row = rows[done] if done < len(rows) else None
        for price, edit, used, after in deductions(state, row):
            if (done + used, after) not in final:
                heapq.heappush(agenda, (cost + price, audit + edit, done + used, after))


def flagged(turns: list[dict], repeated: list[int] | None) -> list[dict]:
    """``turns`` with the first fault of each. ``repeated`` lists those said before; null: find them in ``turns``."""
    if repeated is None:
        said = set()
        repeated = [i for i, t in enumerate(turns) if (t["role"], t["text"]) in said or said.add((t["role"], t["text"]))]
    again = set(repeated)
    for i, turn in enumerate(turns):
        end = turn["text"].strip(SPACE)[-1:]
        turn["fault"] = "blank" if not end else "duplicate" if i in again else None if end in ".!?" else "truncated"
    return turns


def counted(rows: DataFrame) -> DataFrame:
    """The rows with equal ones of a batch counted, so that very many copies don't all go to one task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(table.column_names, use_threads=False).aggregate([([], "count_all")]).to_batches()

    texts = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    own = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), *texts)
    return own.mapInArrow(count, f"{own.schema.toDDL()}, count_all long").withColumnRenamed("count_all", "copies")


def in_parts(rows: DataFrame) -> DataFrame:
    """The rows in order, as parts of conversations. ``part`` orders them; ``whole`` marks conversations of one part.

    Ranges of rows in order go to the tasks, so a conversation with very many rows is
    spread over several. The first and the last one of a task may go on in another.
    """
    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), "role", "text"]
    placed = counted(rows).repartitionByRange(*order).sortWithinPartitions(*order).withColumn("task", F.spark_partition_id())

    def cut(batches: Iterator[list[dict]]) -> Iterator[list[dict]]:
        conv, held, task, made, opened = None, [], 0, 0, True

        def part(whole: bool) -> dict:
            nonlocal made
            made += 1
            return {"conv_id": conv, "part": (task << 40) + made, "whole": whole, "turns": held}

        for batch in batches:
            parts = []
            for row in batch:
                turn = {name: row[name] for name in COUNTED}
                if held and row["conv_id"] != conv:
                    parts.append(part(not opened))
                    held, opened = [], False
                elif held and all(turn[name] == held[-1][name] for name in ("turn", "role", "text")):
                    held[-1]["copies"] += turn["copies"]
                    continue
                elif len(held) == PART:
                    parts.append(part(False))
                    held, opened = [], True
                conv, task = row["conv_id"], row["task"]
                held.append(turn)
            yield parts
        if held:
            yield [part(False)]

    return per_conversation(placed, cut, PARTS)


def with_repeats(parts: DataFrame) -> DataFrame:
    """Parts of conversations cut into several, with ``repeated``: the places of turns said earlier in any part."""
    turns = parts.select("conv_id", "part", F.posexplode("turns").alias("at", "turn")).select(
        "conv_id", "part", "at", F.sha2(F.concat("turn.role", F.lit(":"), F.length("turn.role"), F.lit(":"), "turn.text"), 256).alias("said")
    )
    place = F.struct("part", "at")
    first = turns.groupBy(F.col("conv_id").alias("_id"), F.col("said").alias("_said")).agg(F.min(place).alias("first"))
    same = F.col("conv_id").eqNullSafe(F.col("_id")) & (F.col("said") == F.col("_said"))
    repeated = turns.join(first, same).filter(place > F.col("first")).groupBy("part").agg(F.collect_set("at").alias("repeated"))
    return parts.join(repeated, "part", "left").withColumn("repeated", F.coalesce("repeated", F.array().cast("array<int>")))


def paths(parts: DataFrame) -> DataFrame:
    """For each part of the conversations cut into several, the states in which its repair starts and ends.

    A task goes through a conversation's parts in order and keeps four numbers for each.
    The edits so far are only compared, so what all of them have in common is dropped:
    each state keeps its place in their order, and the edits by which it extends another.
    """

    def links(batches: Iterator[list[dict]]) -> Iterator[list[dict]]:
        for batch in batches:
            found = []
            for row in batch:
                turns = flagged(row["turns"], row["repeated"])
                for start in STATES:
                    here = {"conv_id": row["conv_id"], "part": row["part"], "from_state": start}
                    ends = lightest(turns, start, set(STATES))
                    found += [{**here, "to_state": end, "cost": cost, "audit": audit} for end, cost, audit in ends]
            yield found

    def join(batches: Iterator[list[dict]]) -> Iterator[list[dict]]:
        conv, part, best, reached, steps = None, None, {}, {}, []

        def close_part() -> None:
            """Make the order of the edits so far small again."""
            nonlocal best
            best, place, stem = {}, -1, None
            for order, state, cost in sorted((order, state, cost) for state, (cost, order, _) in reached.items()):
                if stem is None or order[0] != stem[0] or not order[1].startswith(stem[1]):
                    place, stem = place + 1, order
                best[state] = (cost, (place, order[1][len(stem[1]) :]))
            steps.append((part, {state: before for state, (_, _, before) in reached.items()}))

        def close() -> list[dict]:
            close_part()
            state = min(COMPLETE & set(best), key=best.get)
            chosen = []
            for number, before in reversed(steps):
                chosen.append({"conv_id": conv, "part": number, "from_state": before[state], "to_state": state})
                state = before[state]
            return chosen

        for batch in batches:
            for row in batch:
                if part is None or row["conv_id"] != conv:
                    if part is not None:
                        yield close()
                    conv, part, best, reached, steps = row["conv_id"], row["part"], {"": (0, (0, ""))}, {}, []
                elif row["part"] != part:
                    close_part()
                    part, reached = row["part"], {}
                if row["from_state"] in best:
                    cost, (place, tail) = best[row["from_state"]]
                    way = (cost + row["cost"], (place, tail + row["audit"]), row["from_state"])
                    reached[row["to_state"]] = min(way, reached.get(row["to_state"], way))
        if part is not None:
            yield close()

    together = per_conversation(parts, links, LINKS).repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return per_conversation(together, join, STEPS)


def repaired_part(turns: list[dict], start: str, goals: set[str]) -> dict:
    """The turns of one part after repair, the edits and the counts of what was wrong."""
    state, cost, audit = next(lightest(turns, start, goals))
    roles = [t["role"][:1] for t in turns]
    pairs = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])) + sum(t["copies"] - 1 for t in turns)
    faults = {name: sum(t["fault"] == name for t in turns) for name in ("blank", "duplicate", "truncated")}
    for turn in turns:  # further copies of a row are blank as well, or say what was said
        faults["blank" if turn["fault"] == "blank" else "duplicate"] += turn["copies"] - 1
    edits, kept, rows, state = [], [], iter(turns), start
    for edit in audit:
        turn = {"copies": 1, "role": "", "text": ""} if edit == "I" else next(rows)
        edits.append(edit + "D" * (turn["copies"] - 1))
        cost += 2 * (turn["copies"] - 1)
        if edit != "D":
            role = turn["role"] if edit == "K" else NAMES[due(state)]
            kept.append({"role": role, "text": turn["text"]})
            state = role[:1]
    numbers = [t["turn"] for t in turns if t["turn"] is not None]
    return {
        "first_turn": min(numbers, default=None), "last_turn": max(numbers, default=None), "distinct_turns": len(set(numbers)),
        "first_role": roles[0], "last_role": roles[-1], **faults, "illegal": pairs, "cost": cost, "audit": "".join(edits), "repaired": kept,
    }


def repaired_parts(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repaired conversations that are one part each, and the parts of all others."""
    parts = written(in_parts(rows), "conversation-parts")
    several = with_repeats(parts.filter("NOT whole"))
    chosen = paths(several).drop("conv_id")

    def repair(batches: Iterator[list[dict]]) -> Iterator[list[dict]]:
        for batch in batches:
            found = []
            for row in batch:
                goals = {row["to_state"]} if "to_state" in row else COMPLETE
                turns = flagged(row["turns"], row.get("repeated"))
                found.append({"conv_id": row["conv_id"], "part": row["part"], **repaired_part(turns, row.get("from_state", ""), goals)})
            yield found

    return tuple(per_conversation(df, repair, REPAIRED) for df in (parts.filter("whole"), several.join(chosen, "part")))


def repaired(rows: DataFrame) -> DataFrame:
    """Repaired conversations, in parts: ``repaired`` holds a part's turns, ``part`` orders them.

    ``rows`` has conv_id, turn, role and text. Each part also has its edits, their cost,
    its faults and what is needed to add up neighbouring parts, as :func:`summed` does.
    """
    whole, several = repaired_parts(rows)
    return whole.unionByName(several)


def summed(rows: DataFrame) -> DataFrame:
    """Repair ``rows`` and give one row for each conversation: gaps in its turns, faults, illegal neighbours, cost, edits, and the SHA-256 of
    its repaired turns as lines ``role:text``.

    A task reads a conversation's parts in order and holds one at a time; only its edits are one value.
    """

    def add(batches: Iterator[list[dict]]) -> Iterator[list[dict]]:
        total, last, edits, digest, lines = None, None, [], None, 0

        def close() -> dict:
            span = 0 if total["low"] is None else total["high"] - total["low"] + 1 - total["turns"]
            counts = {name: total[name] for name in COUNTS}
            return {"conv_id": total["conv_id"], "gaps": span, **counts, "audit": "".join(edits), "repaired_sha256": digest.hexdigest()}

        for batch in batches:
            done = []
            for row in batch:
                if total is None or row["conv_id"] != total["conv_id"]:
                    if total is not None:
                        done.append(close())
                    total = {"conv_id": row["conv_id"], "low": None, "high": None, "turns": 0, **dict.fromkeys(COUNTS, 0)}
                    last, edits, digest, lines = None, [], hashlib.sha256(), 0
                if last is not None:
                    total["illegal"] += last + row["first_role"] not in ("su", "ua", "au")
                if row["first_turn"] is not None:
                    total["turns"] += row["distinct_turns"] - (row["first_turn"] == total["high"])
                    total["low"] = row["first_turn"] if total["low"] is None else total["low"]
                    total["high"] = row["last_turn"]
                for name in COUNTS:
                    total[name] += row[name]
                last = row["last_role"]
                edits.append(row["audit"])
                for turn in row["repaired"]:
                    digest.update((("\n" if lines else "") + turn["role"] + ":" + turn["text"]).encode())
                    lines += 1
            yield done
        if total is not None:
            yield [close()]

    whole, several = repaired_parts(rows)
    together = several.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return per_conversation(whole, add, SUMMED).unionByName(per_conversation(together, add, SUMMED))
