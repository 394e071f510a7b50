"""Conversation repair against an exhaustive search, and whole conversations by hand. All turns are made up for the test."""

import hashlib
import heapq
import random
import re

import pytest

from acctstrata.llm.conversations import BLANK, DUPLICATE, SOUND, TRUNCATED, cheapest_edits, plan_repairs, repaired_hashes, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest_by_search(initials, faults):
    """Dijkstra's search over (cost, edits), which meets the cheapest and then the least edits first."""
    queue = [(0, "", 0, "")]
    seen = set()
    while queue:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(initials) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        state = (at, roles[-1:], len(roles) > 1)
        if state in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add(state)
        for role in "ua":
            heapq.heappush(queue, (cost + 5, edits + "I", at, roles + role))
        if at < len(initials):
            heapq.heappush(queue, (cost + 2, edits + "D", at + 1, roles))
            if faults[at] in (SOUND, TRUNCATED):
                left = 5 * (faults[at] == TRUNCATED)
                heapq.heappush(queue, (cost + left, edits + "K", at + 1, roles + initials[at]))
                for role in "ua":
                    heapq.heappush(queue, (cost + left + 1, edits + "R", at + 1, roles + role))


def test_edits_equal_an_exhaustive_search():
    chance = random.Random(5)
    for size in [*range(10)] * 60 + [40, 90]:
        initials = "".join(chance.choices("suax", (1, 5, 5, 1), k=size))
        faults = bytes(chance.choices((SOUND, BLANK, DUPLICATE, TRUNCATED), (8, 1, 1, 2), k=size))
        assert cheapest_edits(initials.encode(), faults) == cheapest_by_search(initials, faults), (initials, faults)


def test_a_very_long_conversation_is_repaired_in_proportion():
    cost, audit = cheapest_edits(b"uau" * 20_000, bytes(60_000))
    assert cheapest_by_search("uau" * 20, bytes(60))[0] == 30
    assert cost == 30_000 and len(audit) == 60_000


@pytest.fixture()
def turns(spark):
    return spark.createDataFrame([
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi there."), (1, 2, "assistant", "Hello."),
        (2, 0, "assistant", "Yes."), (2, 4, "user", "What?"), (2, 5, "user", "What?"), (2, 6, "user", " \t\n"),
        (3, None, None, None),
        (4, 0, "user", "Tell me."), (4, 1, "assistant", "It goes on and"), (4, 1, "assistant", "It goes on and"),
        (None, 7, "user", "Alone."),
    ], SCHEMA)


def test_faults_edits_and_texts_of_small_conversations(turns):
    plans = plan_repairs(turns)
    found = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 1, 1, 0, 2, 6, "RRDD"),
        3: (0, 1, 0, 0, 0, 2, "D"),
        4: (0, 0, 1, 1, 1, 6, "DDD"),
        None: (0, 0, 0, 0, 0, 2, "D"),
    }
    left = repaired_turns(turns, plans).orderBy("conv_id", "position").collect()
    assert [tuple(r) for r in left if r.conv_id == 2] == [(2, 0, "user", "Yes.", "R"), (2, 1, "assistant", "What?", "R")]
    hashes = {r.conv_id: r.sha256 for r in repaired_hashes(turns, plans).collect()}
    assert hashes == {
        1: hashlib.sha256(b"system:Be brief.\nuser:Hi there.\nassistant:Hello.").hexdigest(),
        2: hashlib.sha256(b"user:Yes.\nassistant:What?").hexdigest(),
    }


def test_empty_table_and_extra_columns(spark, turns):
    empty = spark.createDataFrame([], SCHEMA)
    assert plan_repairs(empty).count() == 0 and repaired_turns(empty, plan_repairs(empty)).count() == 0
    clash = turns.selectExpr("*", "1 as conv", "2 as content", "3 as fault", "4 as audit", "5 as count")
    assert sorted(map(str, plan_repairs(clash).collect())) == sorted(map(str, plan_repairs(turns).collect()))


def test_a_long_text_is_kept_whole(spark):
    text = "word " * 400_000 + "end."
    one = spark.createDataFrame([(1, 0, "user", text), (1, 1, "assistant", "Fine.")], SCHEMA)
    assert repaired_turns(one, plan_repairs(one)).orderBy("position").first().text == text
