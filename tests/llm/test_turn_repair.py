"""Conversation repair against a search over all edits, and its reports over small tables."""

from __future__ import annotations

import hashlib
import random

from sluice.llm import turn_repair
from sluice.llm.turn_repair import BLANK, COSTS, DUPLICATE, TRUNCATED, Repair


def _cheapest(turns):
    """The least (cost, edits) over all ways to repair ``(role, fault)`` turns, by trying each; states are the roles so far."""
    step = lambda roles, initial: initial if (roles, initial) in {("", "s"), ("", "u"), ("s", "u"), ("a", "u"), ("u", "a")} else None

    def search(i, roles, cost, edits, inserted):
        found = [(cost, edits)] if i == len(turns) and roles in ("", "a") else []
        if inserted < 3:
            found += search(i, "a" if roles == "u" else "u", cost + COSTS["I"], edits + "I", inserted + 1)
        if i < len(turns):
            role, fault = turns[i]
            found += search(i + 1, roles, cost + COSTS["D"], edits + "D", inserted)
            if fault not in (BLANK, DUPLICATE):
                extra = 5 if fault == TRUNCATED else 0
                if step(roles, role[:1]):
                    found += search(i + 1, step(roles, role[:1]), cost + extra, edits + "K", inserted)
                found += search(i + 1, "a" if roles == "u" else "u", cost + extra + 1, edits + "R", inserted)
        return [min(found)] if found else []

    return search(0, "", 0, "", 0)[0]


def _repaired(turns):
    repair, found = Repair(), []
    for role, fault in turns:
        found += repair.add(role, fault, (role,))
    found += repair.finish()
    return repair.cost, "".join(edit for edit, *_ in found)


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    made = random.Random(5)
    for _ in range(150):
        turns = [(made.choice(["user", "assistant", "system", " ", "user", "assistant"]),
                  made.choice([None, None, None, BLANK, DUPLICATE, TRUNCATED])) for _ in range(made.randrange(7))]
        assert _repaired(turns) == _cheapest(turns), turns


def test_open_turns_are_few_where_edits_are_certain():
    repair, written = Repair(), 0
    for i in range(10_000):
        written += sum(1 for _ in repair.add("assistant" if i % 2 else "user", None, ("assistant" if i % 2 else "user",)))
        assert i - written < 20


def test_long_undecided_conversation_is_repaired():
    # One user turn too many: which one goes is open until the end, and it is the first.
    cost, edits = _repaired([("user", None)] * 2001)
    assert edits == "D" + "KR" * 1000 and cost == 1002


def test_reports_and_turns_of_small_conversations(spark):
    # Made-up chats: sound, without an answer, with a repeat and a gap, all NULL, and without a number.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (2, 0, "user", "Anyone"),
            (3, 0, "system", "Be kind."), (3, 1, "user", "Why?"), (3, 1, "user", "Why?"), (3, 5, "assistant", "Because."),
            (None, None, None, None), (4, None, "user", "First!"), (4, 0, "assistant", "Second.")]
    turns = turn_repair.with_faults(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    found = {r["conv"]: tuple(r)[1:] for r in turn_repair.conversation_reports(turns).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK", digest("user:Hi.\nassistant:Hello.")),
        2: (0, 0, 0, 1, 0, 2, "D", digest("")),
        3: (3, 0, 1, 0, 1, 2, "KKDK", digest("system:Be kind.\nuser:Why?\nassistant:Because.")),
        None: (0, 1, 0, 0, 0, 2, "D", digest("")),
        4: (0, 0, 0, 0, 0, 0, "KK", digest("user:First!\nassistant:Second."))}
    edits = turn_repair.repaired_turns(turns).where("conv = 3").orderBy("place").collect()
    assert [tuple(r)[1:] for r in edits] == [
        (1, "K", 0, "system", "Be kind."), (2, "K", 1, "user", "Why?"), (3, "D", 1, None, "Why?"), (4, "K", 5, "assistant", "Because.")]


def test_no_turns_give_no_reports(spark):
    empty = spark.createDataFrame([], "conv_id int, turn int, role string, text string")
    assert turn_repair.conversation_reports(turn_repair.with_faults(empty)).count() == 0
