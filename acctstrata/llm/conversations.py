"""Repairing the structure of conversations at the least cost.

A sound conversation may open with a system turn; after that, user and assistant take
turns, beginning with the user and ending with the assistant. Iterative-deepening A*
finds the cheapest edits: a depth-first search tries them in the order of their letters
under a cost bound, which rises until a path is accepted. A table keeps the least cost
that each state is known to need, so a state that failed under some bound is not searched
again under that bound.

Spark sorts each conversation's turns. A task reads them as a stream and holds a few
bytes per turn, never the texts, so a conversation may be as long as it likes.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: What is wrong with a turn, the first that applies.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
#: Cost of changing a role, deleting a turn, inserting one, and leaving a truncated turn in.
REROLE, DELETE, INSERT, LEFT_TRUNCATED = 1, 2, 5, 5
#: Turns that are searched before the search moves on to the ones in front of them.
STRETCH = 16

#: States of a conversation: nothing yet, or the role of its last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWER = (USER, USER, ASSISTANT, USER)
ROLE = {START: None, SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
INITIAL = {ord("s"): SYSTEM, ord("u"): USER, ord("a"): ASSISTANT}
SOUND_PAIRS = {b"su", b"ua", b"au"}
ENDED = ord("$")


def cheapest_edits(initials: bytes, faults: bytes) -> tuple[int, str]:
    """The least cost of a repair and its edits in order; of equally cheap ones, the first by ASCII.

    ``initials`` holds the first letter of each turn's role and ``faults`` what is wrong
    with the turn. Edits are D (delete), I (insert a turn without text), K (keep) and
    R (change the role).
    """
    turns = len(initials)
    need, edit = array("q", bytes(32 * (turns + 1))), bytearray(4 * (turns + 1))

    def edits(node: int) -> Iterator[tuple[int, int, int]]:
        """Letter, cost and next node of every edit, in ASCII order."""
        at, state = divmod(node, 4)
        follower = FOLLOWER[state]
        if at < turns:
            yield ord("D"), DELETE, node + 4
        yield ord("I"), INSERT, 4 * at + follower
        if at < turns and faults[at] in (SOUND, TRUNCATED):
            cost, role = LEFT_TRUNCATED * (faults[at] == TRUNCATED), INITIAL.get(initials[at])
            if role == follower or role == SYSTEM and state == START:
                yield ord("K"), cost, 4 * at + 4 + role
            yield ord("R"), cost + REROLE, 4 * at + 4 + follower

    def accepted(node: int, bound: int) -> bool:
        if need[node] > bound:
            return False
        if edit[node]:
            return True
        if node >= 4 * turns and node % 4 in (START, ASSISTANT):
            edit[node] = ENDED
            return True
        least = None
        for letter, cost, after in edits(node):
            if accepted(after, bound - cost):
                need[node], edit[node] = bound, letter
                return True
            least = cost + need[after] if least is None else min(least, cost + need[after])
        need[node] = least
        return False

    # From the last stretch to the first, so that a search only covers one stretch.
    end = turns
    for begin in [*range(turns, 0, -STRETCH), 0]:
        for at in range(end - 1, begin - 1, -1):
            least = min(need[4 * at + 4:4 * at + 8]) + DELETE * (faults[at] != SOUND)
            need[4 * at:4 * at + 4] = array("q", [least] * 4)
        for node in range(4 * begin, 4 * begin + 4):
            while not accepted(node, need[node]):
                pass
        end = begin
    audit, node = bytearray(), 0
    while edit[node] != ENDED:
        audit.append(edit[node])
        node = next(after for letter, _, after in edits(node) if letter == edit[node])
    return need[0], audit.decode()


def _in_order(turns: DataFrame, *columns: Column) -> DataFrame:
    """Each conversation's turns together and in order; ties go by role, then by content."""
    return turns.repartition("conv").sortWithinPartitions("conv", *columns, F.asc_nulls_first("turn"), "role", "content")


def _turns(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    chosen = turns.select(F.col(conv_id).alias("conv"), F.col(turn).cast("long").alias("turn"),
                          F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    return chosen.withColumn("content", F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))


def plan_repairs(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: what is wrong with it and the cheapest edits that repair it.

    Turns are taken by number, null first; turns that share a number go by role and
    content. ``gaps`` counts missing numbers, and ``blank``, ``duplicate`` (role and text
    occurred before) and ``truncated`` (no final ``.``, ``!`` or ``?``) count turns by
    their first fault. ``illegal`` counts neighbours whose roles may not follow each
    other, ``cost`` is that of the edits in ``audit`` (see ``cheapest_edits``). Blank and
    duplicate turns are always deleted. A null text is blank; a null or other role is kept
    nowhere. A null id is a conversation of its own, other columns are ignored, and an
    empty table gives no row.
    """
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    seen = F.row_number().over(Window.partitionBy("conv", "content").orderBy(F.asc_nulls_first("turn"))) > 1
    facts = _turns(turns, conv_id, turn, role, text).select("conv", "turn", "role", "content", last.alias("last"))
    fault = F.when(F.col("last") == "", BLANK).when(seen, DUPLICATE).when(~F.col("last").isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    facts = facts.select("conv", "turn", F.col("role").substr(1, 1).alias("role"), F.col("role").alias("whole"), "content", fault.alias("fault"))
    facts = facts.repartition("conv").sortWithinPartitions("conv", F.asc_nulls_first("turn"), "whole", "content", F.col("fault") == DUPLICATE)
    schema = StructType([facts.schema["conv"]]).add("gaps", "long").add("blank", "long").add("duplicate", "long").add(
        "truncated", "long").add("illegal", "long").add("cost", "long").add("audit", "string")

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("conv", "turn", "role", "fault"))))
        found = []
        for conv, members in groupby(rows, key=lambda row: row[0]):
            initials, faults, numbers, first, previous = bytearray(), bytearray(), 0, None, None
            for _, number, role, fault in members:
                initials.append(ord(role) if role in ("s", "u", "a") else ord("?"))
                faults.append(fault)
                if number is not None and number != previous:
                    first, previous, numbers = number if first is None else first, number, numbers + 1
            gaps = previous - first + 1 - numbers if numbers else 0
            illegal = sum(bytes(initials[i:i + 2]) not in SOUND_PAIRS for i in range(len(initials) - 1))
            cost, audit = cheapest_edits(bytes(initials), bytes(faults))
            found.append((conv, gaps, faults.count(BLANK), faults.count(DUPLICATE), faults.count(TRUNCATED), illegal, cost, audit))
            if len(found) == 1000:
                yield _batch(found, target)
                found = []
        yield _batch(found, target)

    target = _arrow_schema(schema)
    return facts.mapInArrow(plan, schema).withColumnRenamed("conv", conv_id)


def _arrow_schema(schema: StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Conversation, position, role, text and edit of every turn that is left after the edits.

    In front of a conversation's turns comes a row with its edits.
    """
    rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("conv", "audit", "role", "text"))))
    for conv, members in groupby(rows, key=lambda row: row[0]):
        audit, state, position = next(members)[1], START, 0
        for edit in audit:
            _, _, role, text = (None, None, None, "") if edit == "I" else next(members)
            if edit == "D":
                continue
            state = INITIAL[ord(role[0])] if edit == "K" else FOLLOWER[state]
            yield conv, position, role if edit == "K" else ROLE[state], text, edit
            position += 1


def _with_edits(turns: DataFrame, plans: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    texts = _turns(turns, conv_id, turn, role, text)
    audits = plans.select(F.col(conv_id).alias("conv"), "audit")
    return _in_order(texts.unionByName(audits, allowMissingColumns=True), F.asc_nulls_last("audit"))


def repaired_turns(turns: DataFrame, plans: DataFrame, conv_id: str = "conv_id", turn: str = "turn",
                   role: str = "role", text: str = "text") -> DataFrame:
    """The turns of every conversation after the edits that ``plan_repairs`` chose.

    ``position`` counts from 0, ``edit`` tells how a turn got there. A conversation of
    which nothing is left has no row.
    """
    rows = _with_edits(turns, plans, conv_id, turn, role, text)
    schema = StructType([rows.schema["conv"]]).add("position", "long").add("role", "string").add("text", "string").add("edit", "string")
    target = _arrow_schema(schema)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, size = [], 0
        for row in _repaired(batches):
            kept.append(row)
            size += len(row[3]) + 100
            if size > 1 << 22:
                yield _batch(kept, target)
                kept, size = [], 0
        yield _batch(kept, target)

    return rows.mapInArrow(repair, schema).withColumnRenamed("conv", conv_id)


def repaired_hashes(turns: DataFrame, plans: DataFrame, conv_id: str = "conv_id", turn: str = "turn",
                    role: str = "role", text: str = "text") -> DataFrame:
    """``sha256`` of every conversation after its edits: its turns as ``role:text``, with line feeds between.

    A conversation of which nothing is left has no row.
    """
    rows = _with_edits(turns, plans, conv_id, turn, role, text)
    schema = StructType([rows.schema["conv"]]).add("sha256", "string")
    target = _arrow_schema(schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for conv, members in groupby(_repaired(batches), key=lambda row: row[0]):
            whole = hashlib.sha256()
            for _, position, role, text, _ in members:
                whole.update(f"{chr(10) * (position > 0)}{role}:{text}".encode())
            found.append((conv, whole.hexdigest()))
            if len(found) == 1000:
                yield _batch(found, target)
                found = []
        yield _batch(found, target)

    return rows.mapInArrow(digest, schema).withColumnRenamed("conv", conv_id)
