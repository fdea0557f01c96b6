import hashlib
import random
import re

from salarium.llm import conversation_repair
from salarium.llm.conversation_repair import repair_report

ALLOWED = re.compile("(s?(ua)+)?")


def fault(row, seen):
    text = row[1].strip(" \t\n\x0b\x0c\r")
    return "blank" if not text else "duplicate" if row in seen else "" if text[-1] in ".!?" else "truncated"


def cheapest(rows):
    """All edits of a short conversation, tried one by one: cost, audit and repaired turns."""
    best = (2 * len(rows) + 1, "", [])
    faults = [fault(row, rows[:i]) for i, row in enumerate(rows)]

    def go(i, cost, audit, turns):
        nonlocal best
        if cost > best[0]:
            return
        if i == len(rows) and ALLOWED.fullmatch("".join(role[:1] or "-" for role, _ in turns)):
            best = min(best, (cost, audit, turns))
        if cost + 5 <= best[0]:
            for role in ("user", "assistant"):
                go(i, cost + 5, audit + "I", [*turns, (role, "")])
        if i < len(rows):
            go(i + 1, cost + 2, audit + "D", turns)
            if faults[i] in ("", "truncated"):
                more = 5 if faults[i] else 0
                go(i + 1, cost + more, audit + "K", [*turns, rows[i]])
                for role in ("user", "assistant"):
                    go(i + 1, cost + more + 1, audit + "R", [*turns, (role, rows[i][1])])

    go(0, 0, "", [])
    return best, faults


def expected(rows):
    (cost, audit, turns), faults = cheapest([(role or "", text or "") for _, role, text in rows])
    initials = [(role or "-")[:1] for _, role, _ in rows]
    numbers = [turn for turn, *_ in rows if turn is not None]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{role}:{text}" for role, text in turns).encode()).hexdigest())


def made_up(rng, n):
    """Turns made up for the test: roles and texts at random, many of them damaged."""
    rows = [(turn, rng.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None]),
             rng.choice([f"t{turn}.", f"t{turn}.", f"t{turn}! \n", "again.", f"cut {turn}", " \t", None])) for turn in range(n) if rng.random() > 0.1]
    return [(None, *rows[0][1:]), *rows[1:]] if rows and rng.random() < 0.2 else rows


def check(spark, chats):
    rows = [(conv, *row, "x") for conv, turns in chats.items() for row in turns]
    random.Random(5).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string")
    ids = spark.createDataFrame([(conv,) for conv in chats], "conv_id long")
    found = {row[0]: tuple(row)[1:] for row in repair_report(turns, ids).collect()}
    assert found == {conv: expected(turns) for conv, turns in chats.items()}


def test_repairs_match_all_possible_edits(spark):
    rng = random.Random(1)
    chats = {conv: made_up(rng, rng.randint(0, 6)) for conv in range(250)}
    chats[300] = [(0, "user", "hi."), (1, "assistant", "yes."), (1, "assistant", "yes."), (4, "user", "and " * 50_000 + "?"), (5, "assistant", "no.")]
    chats[None] = [(0, "user", "no id.")]
    check(spark, chats)


def test_blocks_give_the_same_repairs(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "BLOCK_BITS", 1)  # two rows a block at most
    rng = random.Random(2)
    check(spark, {conv: made_up(rng, rng.randint(0, 7)) for conv in range(150)})


def test_long_conversation_in_many_blocks(spark):
    """A conversation that takes several blocks is repaired row by row like the short ones it consists of."""
    unit = [("user", "q{}."), ("assistant", "a{}."), ("user", " ")]
    rows = [(7, turn, unit[turn % 3][0], unit[turn % 3][1].format(turn)) for turn in range(18_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    row = repair_report(turns, turns).first()
    assert row["audit"] == "KKD" * 6_000 and (row["cost"], row["blank"], row["gaps"]) == (12_000, 6_000, 0)


def test_no_rows(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(1,), (1,)], "conv_id long")
    nothing = hashlib.sha256().hexdigest()
    assert [tuple(row) for row in repair_report(turns, ids).collect()] == [(1, 0, 0, 0, 0, 0, 0, "", nothing)]
    assert repair_report(turns, ids.limit(0)).count() == 0
