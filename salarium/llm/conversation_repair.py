"""Repair of damaged conversations: the cheapest edits after which user and assistant take turns.

Four states describe a conversation so far by its last role.  Every row, and
every block of rows, is a step from state to state with a cost, so costs can
be added up from both ends and in many tasks at once.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from salarium.llm.storage import settle

#: For each state (nothing yet, after system, after user, after assistant) the roles that may follow, by initial, and their states.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: Costs of the edits; a row that breaks off costs more unless it is deleted.
REROLE, DELETE, INSERT, BROKEN = 1, 2, 5, 5
#: One character a row: its role's initial (``o`` for others) if it is sound, if it breaks off, and if it has to go.
SOUND, TRUNCATED, LOST = "suao", "SUAO", "wxyz"
#: Rows in a block: what one task looks at together, however long the conversation.
BLOCK_BITS = 12
#: What becomes of a row: u and a are inserted before or after it, K keeps it, U and A change its role, D deletes it.
EDITS, AUDIT = "uaUA", "IIRR"
BLANKS = " \t\n\x0b\x0c\r"

Step = dict[int, dict[int, tuple]]


def _inserted(state: int) -> tuple[str, int]:
    """The role that can be inserted after ``state``, and the state after it."""
    role = "a" if state == 2 else "u"
    return role, FOLLOWS[state][role]


def _audit(edits: str) -> str:
    return edits.translate(str.maketrans(EDITS, AUDIT))


@lru_cache(None)
def row_step(code: str) -> Step:
    """From each state to each other through one row: the least cost, audit and edits, insertions first.

    More than two insertions in a row lead back to a state passed before.
    """
    kind, initial = divmod((SOUND + TRUNCATED + LOST).index(code), 4)
    step: Step = {}
    for state in range(4):
        ways, at, before = [], state, ""
        for _ in range(3):
            cost = INSERT * len(before)
            ways.append((at, cost + DELETE, before + "D"))
            if kind < 2:
                role, to = _inserted(at)
                ways.append((to, cost + REROLE + BROKEN * kind, before + role.upper()))
                if SOUND[initial] in FOLLOWS[at]:
                    ways.append((FOLLOWS[at][SOUND[initial]], cost + BROKEN * kind, before + "K"))
            role, at = _inserted(at)
            before += role
        step[state] = {to: min((cost, _audit(edits), edits) for end, cost, edits in ways if end == to) for to, *_ in ways}
    return step


#: What completes a conversation in each state, as a step to state 0.
LAST: Step = {0: {0: (0, "", "")}, 1: {0: (2 * INSERT, "II", "ua")}, 2: {0: (INSERT, "I", "a")}, 3: {0: (0, "", "")}}


def advance(front: dict[int, tuple[int, int]], step: Step) -> dict[int, tuple[int, int]]:
    """Costs of the states after a step, each with the rank of its audit among them.

    Audits of equally many rows differ before either ends, so ranks and the
    step's own order are enough to compare them; no audit is kept.
    """
    best: dict[int, tuple] = {}
    for state, (cost, rank) in front.items():
        for to, (more, order, *_) in step[state].items():
            way = cost + more, rank, order
            best[to] = min(best.get(to, way), way)
    return {to: (best[to][0], rank) for rank, to in enumerate(sorted(best, key=lambda to: best[to][1:]))}


def crossings(steps: list[Step], start: int, end: int) -> list[int]:
    """The states before each of ``steps`` on the cheapest way from ``start`` to ``end``, of equals the one with the least audit.

    Costs from the front and from the back meet in the middle, where the best
    state is fixed; then both halves are solved alone.
    """
    if len(steps) < 2:
        return [start] * len(steps)
    half = len(steps) // 2
    front, back = {start: (0, 0)}, {end: 0}
    for step in steps[:half]:
        front = advance(front, step)
    for step in reversed(steps[half:]):
        costs = {state: [more[0] + back[to] for to, more in ways.items() if to in back] for state, ways in step.items()}
        back = {state: min(found) for state, found in costs.items() if found}
    middle = min(front.keys() & back.keys(), key=lambda state: (front[state][0] + back[state], front[state][1]))
    return crossings(steps[:half], start, middle) + crossings(steps[half:], middle, end)


@lru_cache(1 << 16)
def block_step(codes: str) -> str:
    """A block of rows as one step (JSON), with its count of roles that don't take turns."""
    ways = {}
    for state in range(4):
        front = {state: (0, 0)}
        for code in codes:
            front = advance(front, row_step(code))
        ways[state] = front
    return json.dumps({"ways": ways, "illegal": _illegal(codes), "edge": codes[0] + codes[-1]})


def _illegal(codes: str) -> int:
    """How many neighbours are not system and user, user and assistant, or assistant and user."""
    roles = [SOUND[(SOUND + TRUNCATED + LOST).index(code) % 4] for code in codes]
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


@lru_cache(1 << 16)
def block_edits(codes: str, start: int, end: int, last: bool) -> str:
    """The edits of each row of a block between two states, parted by spaces; the last block completes the conversation."""
    states = crossings([row_step(code) for code in codes], start, end) + [end]
    edits = " ".join(row_step(code)[a][b][2] for code, a, b in zip(codes, states, states[1:]))
    return edits + LAST[end][0][2] if last else edits


@F.pandas_udf(StringType())
def _block_steps(codes: pd.Series) -> pd.Series:
    return codes.map(block_step)


@F.pandas_udf(StructType().add("cost", LongType()).add("illegal", LongType()).add("states", ArrayType(IntegerType())))
def _meet(blocks: pd.Series) -> pd.DataFrame:
    """For the blocks of each conversation: the states before each of them and after the last, and the whole cost."""
    rows = []
    for steps in blocks:
        read = [json.loads(step) for step in steps]
        ways = [{int(a): {int(b): tuple(way) for b, way in to.items()} for a, to in step["ways"].items()} for step in read] + [LAST]
        states = crossings(ways, 0, 0) + [0]
        cost = sum(way[a][b][0] for way, a, b in zip(ways, states, states[1:]))
        illegal = sum(step["illegal"] for step in read) + sum(_illegal(a["edge"][1] + b["edge"][0]) for a, b in zip(read, read[1:]))
        rows.append((cost, illegal, states[:-1]))
    return pd.DataFrame(rows, columns=["cost", "illegal", "states"])


@F.pandas_udf(StringType())
def _block_edits(codes: pd.Series, start: pd.Series, end: pd.Series, last: pd.Series) -> pd.Series:
    return pd.Series([block_edits(*x) for x in zip(codes, start, end, last)], dtype=object)


def placed_rows(turns: DataFrame) -> DataFrame:
    """Rows in order, written once: ``place`` ascends with conversation, turn, role and text, and numbers the rows of a task without gaps.

    Adds ``fault`` (``blank``, ``duplicate``, ``truncated`` or NULL) and
    ``code``.  Long conversations are dealt over several tasks.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("message", F.sha2(F.concat_ws(":", F.length("role"), "role", "text").cast("binary"), 256))
    order = ["conv_id", "turn", "role", "message"]
    end = F.rtrim("text", F.lit(BLANKS))
    initial = F.substring("role", 1, 1)
    placed = settle(rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        F.monotonically_increasing_id().alias("place"), "*",
        F.when(end == "", "blank").when(~F.substring(end, -1, 1).isin(".", "!", "?"), "truncated").alias("end"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial")), "conversation-rows")
    first = placed.groupBy("conv_id", "message").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when((F.col("end") == "blank") | F.col("first"), F.col("end")).otherwise("duplicate")
    code = (F.when(F.col("fault").isNull(), F.col("initial")).when(F.col("fault") == "truncated", F.upper("initial"))
            .otherwise(F.translate("initial", SOUND, LOST)))
    return (placed.join(first, "place", "left").withColumn("first", F.coalesce("first", F.lit(False)))
            .withColumn("fault", fault).withColumn("code", code).drop("end", "initial", "first", "message"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The turns of repaired conversations, and a report with one row per conversation.

    Afterwards each conversation is empty or has an optional system turn and
    then pairs of user and assistant.  Blank rows and repeated messages are
    deleted; others may be kept, deleted or given another role, and empty
    turns may be inserted.  Of the cheapest ways the one with the first audit
    in ASCII order counts (Delete, Insert, Keep, Rerole).

    Turns: ``chat`` (a number for the conversation), ``place`` and ``part``
    (their order), ``role``, ``text``.  Report: ``conv_id``, ``chat``,
    ``gaps`` (turn numbers that are missing), ``blank``, ``duplicate``,
    ``truncated``, ``illegal``, ``cost`` and ``audit``.

    Rows are ordered by turn, NULL first, then by role and a hash of the text.
    NULL roles and texts are empty, and rows with a NULL ``conv_id`` form one
    conversation.  Other columns are not read.
    """
    rows = placed_rows(turns)
    marks = F.transform(F.array_sort(F.collect_list(F.struct("place", "code"))), lambda row: row["code"])
    blocks = settle(rows.groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("block")).agg(
        F.min("place").alias("first"), F.array_join(marks, "").alias("codes"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")])
        .withColumn("step", _block_steps("codes")), "conversation-blocks")
    ordered = F.array_sort(F.collect_list(F.struct("first", "step")))
    chats = settle(blocks.groupBy("conv_id").agg(F.min("first").alias("chat"), ordered.alias("blocks"),
                                                 *[F.sum(fault).alias(fault) for fault in ("blank", "duplicate", "truncated")])
                   .withColumn("met", _meet("blocks.step"))
                   .select("conv_id", "chat", "blank", "duplicate", "truncated", "met.*", F.col("blocks.first").alias("firsts")), "conversation-states")
    bounds = chats.select("chat", F.size("firsts").alias("n"), "states", F.posexplode("firsts").alias("i", "first")).select(
        "chat", "first", F.get("states", F.col("i")).alias("start"), F.get("states", F.col("i") + 1).alias("end"), (F.col("i") == F.col("n") - 1).alias("last"))
    edits = settle(blocks.select("first", "codes").join(bounds, "first")
                   .select("chat", "first", _block_edits("codes", "start", "end", "last").alias("edits")), "conversation-edits")

    by_row = edits.select("chat", "first", F.posexplode(F.split("edits", " ")).alias("i", "edit")).select(
        "chat", (F.col("first") + F.col("i")).alias("place"), "edit")
    role = lambda edit: (F.when(edit == "K", F.col("role")).when(F.lower(edit) == "u", "user").otherwise("assistant"))
    turn = F.transform(F.filter(F.split("edit", ""), lambda edit: ~edit.isin("D", "")), lambda edit: F.struct(
        role(edit).alias("role"), F.when(edit.isin("u", "a"), "").otherwise(F.col("text")).alias("text")))
    repaired = (rows.select("place", "role", "text").join(by_row, "place")
                .select("chat", "place", F.posexplode(turn).alias("part", "turn")).select("chat", "place", "part", "turn.*"))

    audits = edits.groupBy("chat").agg(F.translate(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("first", "edits"))), lambda block: block["edits"]), ""), EDITS + " ", AUDIT).alias("audit"))
    gaps = rows.groupBy("conv_id").agg(F.min("place").alias("chat"), F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    report = (chats.join(audits, "chat").join(gaps.drop("conv_id"), "chat")
              .select("conv_id", "chat", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))
    return repaired, report


def digest_turns(turns: DataFrame) -> DataFrame:
    """Per ``chat`` the SHA-256 of its turns as ``role:text`` lines, fed to the digest in order, one batch at a time."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chat, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for now, line in zip(batch["chat"].tolist(), batch["line"]):
                if now != chat:
                    if chat is not None:
                        done.append((chat, state.hexdigest()))
                    chat, state = now, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(line.encode())
            yield pd.DataFrame(done, columns=["chat", "repaired_sha256"])
        if chat is not None:
            yield pd.DataFrame([(chat, state.hexdigest())], columns=["chat", "repaired_sha256"])

    lines = turns.select("chat", "place", "part", F.concat("role", F.lit(":"), "text").alias("line"))
    return (lines.repartition("chat").sortWithinPartitions("chat", "place", "part").select("chat", "line")
            .mapInPandas(digest, "chat long, repaired_sha256 string"))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report of ``repair_conversations`` with a digest of the repaired turns, for every ``conv_id`` of ``conversations``.

    A conversation without rows has zeros, an empty audit and the digest of nothing.
    """
    repaired, report = repair_conversations(turns)
    found = report.join(digest_turns(repaired), "chat", "left").drop("chat").withColumnRenamed("conv_id", "found_id")
    ids = conversations.select("conv_id").distinct()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return ids.join(found, F.col("conv_id").eqNullSafe(F.col("found_id")), "left").select(
        "conv_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
