import hashlib
import random

import pytest

from cardrisk.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_repair(rows):
    """All cheapest ways to repair the rows up to each one, row by row: (cost, edits, lines) for each last role."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    due = lambda state: "a" if state == "u" else "u"
    name = {"u": "user:", "a": "assistant:"}

    def with_inserts(best):
        for _ in range(3):
            for state, (cost, edits, lines) in list(best.items()):
                way = (cost + 5, edits + "I", (*lines, name[due(state)]))
                best[due(state)] = min(way, best.get(due(state), way))
        return best

    best, seen, faults = with_inserts({"": (0, "", ())}), set(), []
    for _, role, text in rows:
        end = text.strip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
        ways = []
        for state, (cost, edits, lines) in best.items():
            ways.append((state, (cost + 2, edits + "D", lines)))
            if faults[-1] in ("", "truncated"):
                cost += 5 * (faults[-1] == "truncated")
                if role[:1] == due(state) or (role[:1] == "s" and not state):
                    ways.append((role[:1], (cost, edits + "K", (*lines, f"{role}:{text}"))))
                ways.append((due(state), (cost + 1, edits + "R", (*lines, name[due(state)] + text))))
        best = {}
        for state, way in ways:
            best[state] = min(way, best.get(state, way))
        best = with_inserts(best)
    cost, edits, lines = min(best[s] for s in ("", "a") if s in best)
    turns = [t for t, _, _ in rows if t is not None]
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("part", [256, 3])
def test_equals_a_plain_search(spark, monkeypatch, part):
    """Invented turns with faults of all kinds; short parts make every conversation span several."""
    monkeypatch.setattr(conversation_repair, "PART", part)
    draw = random.Random(5)
    roles = ["user", "assistant", "system", "user", "assistant", "tool", "", None]
    texts = ["Hello.", "Yes!", "Why?  ", "It stops in the", "", " \n", None, "Ça va…", "Fine. "]
    rows = [(None, 1, "user", "Hi."), (None, 2, "assistant", "Hi."), (-1, None, "user", "A."), (-1, None, "user", "A.")]
    for conv in range(60):
        for turn in range(draw.randrange(1, 14)):
            row = (conv, draw.choice([turn, turn, turn, turn + 3, None]), draw.choice(roles), draw.choice(texts) or f"Turn {turn}.")
            rows += [row] * draw.choice([1, 1, 1, 2, 4])
    expected = {}
    for conv, *row in rows:
        expected.setdefault(conv, []).append(row)
    result = conversation_repair.summed(spark.createDataFrame(rows, SCHEMA).repartition(3))
    got = {r[0]: tuple(r[1:]) for r in result.collect()}
    assert got == {conv: plain_repair(held) for conv, held in expected.items()}


def test_one_very_long_conversation(spark):
    rows = [(7, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(3001)]
    (row,) = conversation_repair.summed(spark.createDataFrame(rows, SCHEMA)).collect()
    assert row.cost == 2 and row.audit == "K" * 3000 + "D"


def test_no_rows_give_no_conversation(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_repair.summed(empty).count() == 0


def test_repaired_turns(spark):
    """Invented turns: an answer is missing, and one line was sent twice."""
    rows = [(1, 0, "user", "Hello."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Yes?"), (2, 0, "user", "Is it so?")]
    parts = conversation_repair.repaired(spark.createDataFrame(rows, SCHEMA)).collect()
    turns = {r.conv_id: [tuple(t) for t in r.repaired] for r in parts}
    assert turns == {1: [("user", "Hello."), ("assistant", "Yes?")], 2: []}
