"""Repair the order of roles in damaged conversations with as few edits as possible.

A sound conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn.  Each turn is kept (``K``, costs 0), given to the user or assistant (``R``, 1) or
deleted (``D``, 2), and empty turns may be inserted anywhere (``I``, 5).  Blank turns and repeats of an
earlier one must go.  A turn that breaks off in mid-sentence costs 5 more unless it is deleted.  The
cheapest edits are taken; of several, those whose letters come first in the alphabet.

Turns stream through a Viterbi search.  It keeps the best edits for each role the conversation may
have reached, as a tree of turns that share their past.  Every turn counts the ones that build on
it.  Once all that are left build on the same turn, the edits up to there are final: they are
written out and forgotten.  So a task holds the turns that are still open, not a conversation.
Edits of equal cost compare by the order of what they build on and their last letters, which is
the order of the whole sequences.

Turns come in the order of their numbers, NULL first, then by role and text.  A NULL role or text
counts as one space.  Turns with a NULL conversation id are one conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import ship_package

KEEP, GIVE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, GIVE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
ROWS_PER_BATCH = 2000

# What a conversation has reached: nothing, a system turn, a user's turn, or an answer.
_START, _SYSTEM, _USER, _ANSWER = range(4)
_NEXT = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_ANSWER, "u"): _USER, (_USER, "a"): _ANSWER}
_DUE = {_START: "user", _SYSTEM: "user", _USER: "assistant", _ANSWER: "user"}  # the role of an inserted or reassigned turn
_SOUND = (_START, _ANSWER)
# The most that any ending costs more after the second state than after the first.
_DETOUR = {(_START, _ANSWER): 2, (_SYSTEM, _ANSWER): 0, (_USER, _ANSWER): 2, (_START, _USER): 7, (_SYSTEM, _USER): 5, (_ANSWER, _USER): 5}


def _after(state: int) -> int:
    return _NEXT[state, _DUE[state][0]]


@cache
def _moves(initial: str, fault: str | None) -> list[list[tuple[int, int, str]]]:
    """For every state the ``(next state, cost, edits)`` that a turn allows, with turns inserted before it."""
    found = []
    for state in range(4):
        moves, inserted = [(state, COSTS[DELETE], DELETE)], ""
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            for _ in range(3):
                cost = len(inserted) * COSTS[INSERT] + extra
                if (state, initial) in _NEXT:
                    moves.append((_NEXT[state, initial], cost + COSTS[KEEP], inserted + KEEP))
                moves.append((_after(state), cost + COSTS[GIVE], inserted + GIVE))
                state, inserted = _after(state), inserted + INSERT
        found.append(moves)
    return found


class _Turn:
    """A turn with the edits that lead to it, in the tree of what is still open."""

    __slots__ = ("before", "edits", "turn", "later")

    def __init__(self, before: _Turn | None, edits: str, turn: tuple | None):
        self.before, self.edits, self.turn = before, edits, turn
        self.later = 0  # turns that build on this one


class Repair:
    """Finds the edits of one conversation; ``add`` and ``finish`` yield ``(edit, role, turn)`` once they are final."""

    def __init__(self) -> None:
        self.cost = 0
        self._last = _Turn(None, "", None)  # of what has been written out
        self._reached = _START
        self._open = [(_START, 0, self._last)]  # the best edits for each state, in alphabetical order

    def add(self, role: str, fault: str | None, turn: tuple) -> Iterator[tuple[str, str | None, tuple | None]]:
        """Take the next turn."""
        best: dict[int, tuple[int, int, str]] = {}
        moves = _moves(role[:1], fault)
        for rank, (state, cost, _) in enumerate(self._open):
            for to, more, edits in moves[state]:
                found = (cost + more, rank, edits)
                if to not in best or found < best[to]:
                    best[to] = found
        for state, found in list(best.items()):
            if any(other in best and found[0] > best[other][0] + _DETOUR.get((state, other), 99) for other in (_USER, _ANSWER)):
                del best[state]
        before = self._open
        self._open = []
        for state, (cost, rank, edits) in sorted(best.items(), key=lambda item: item[1][1:]):
            node = before[rank][2]
            node.later += 1
            self._open.append((state, cost, _Turn(node, edits, turn)))
        for _, _, node in before:
            while not node.later and node is not self._last:  # nothing builds on it
                node = node.before
                node.later -= 1
        if self._last.later == 1:
            yield from self._settled()

    def _settled(self) -> Iterator[tuple[str, str | None, tuple | None]]:
        """Write out what all open edits share."""
        path = [self._open[0][2]]
        while path[-1].before is not self._last:
            path.append(path[-1].before)
        while self._last.later == 1:
            self._last = path.pop()
            self._last.before = None
            yield from self._written(self._last.edits, self._last.turn)

    def _written(self, edits: str, turn: tuple | None) -> Iterator[tuple[str, str | None, tuple | None]]:
        for edit in edits:
            role = None
            if edit == KEEP:
                role = turn[0]
                self._reached = _NEXT[self._reached, role[:1]]
            elif edit != DELETE:
                role = _DUE[self._reached]
                self._reached = _after(self._reached)
            yield edit, role, None if edit == INSERT else turn

    def finish(self) -> Iterator[tuple[str, str | None, tuple | None]]:
        """Take the end of the conversation; ``cost`` is then that of all edits."""
        ends = []
        for rank, (state, cost, node) in enumerate(self._open):
            edits = ""
            while state not in _SOUND:
                state, edits = _after(state), edits + INSERT
            ends.append((cost + len(edits) * COSTS[INSERT], rank, edits, node))
        self.cost, _, edits, node = min(ends, key=lambda end: end[:3])
        path = []
        while node is not self._last:
            path.append(node)
            node = node.before
        for node in reversed(path):
            yield from self._written(node.edits, node.turn)
        yield from self._written(edits, None)


def with_faults(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                text_col: str = "text") -> DataFrame:
    """``conv``, ``turn``, ``role``, ``text`` and the first ``fault`` of every turn, if it has one.

    A turn is ``blank``, a ``duplicate`` of an earlier one in role and text, or ``truncated``: its last
    character other than white space is none of ``.!?``.
    """
    space = F.lit(" ")
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                        F.coalesce(F.col(role_col), space).alias("role"), F.coalesce(F.col(text_col), space).alias("text"))
    same = Window.partitionBy("conv", "role", "text").orderBy(F.asc_nulls_first("turn"))
    return rows.withColumn("copy", F.row_number().over(same)).select("*", F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK).when(
        F.col("copy") > 1, DUPLICATE).when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).alias("fault"))


_ARROW = {"bigint": pa.int64(), "string": pa.string()}


def _streamed(turns: DataFrame, each: Callable[[Iterator[tuple]], Iterator[tuple]], columns: dict[str, str]) -> DataFrame:
    """``conv`` and the rows that ``each`` makes of every conversation's ``(role, text, turn, fault)`` in order."""
    ship_package(turns.sparkSession)

    def packed(rows: list[tuple], conv_type: pa.DataType) -> pa.RecordBatch:
        types = [conv_type, *map(_ARROW.__getitem__, columns.values())]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], ["conv", *columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_type = None

        def rows() -> Iterator[tuple]:
            nonlocal conv_type
            for batch in batches:
                conv_type = batch.schema.types[0]
                for start in range(0, len(batch), ROWS_PER_BATCH):
                    yield from zip(*(c.to_pylist() for c in batch.slice(start, ROWS_PER_BATCH).columns), strict=True)

        out: list[tuple] = []
        for conv, inside in groupby(rows(), key=lambda row: row[0]):
            for found in each(row[1:] for row in inside):
                out.append((conv, *found))
                if len(out) == ROWS_PER_BATCH:
                    yield packed(out, conv_type)
                    out = []
        if out:
            yield packed(out, conv_type)

    order = [F.asc_nulls_first(c) for c in ("conv", "turn", "role", "text", "copy")]
    schema = ", ".join(f"{name} {kind}" for name, kind in {"conv": dict(turns.dtypes)["conv"], **columns}.items())
    return turns.repartition("conv").sortWithinPartitions(*order).select("conv", "role", "text", "turn", "fault").mapInArrow(run, schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every edit of every conversation in order, from the result of ``with_faults``.

    Returns ``conv``, ``place`` (from 1), ``edit``, ``turn`` (NULL if inserted), ``role`` (NULL if deleted) and ``text``.
    """
    def each(rows: Iterator[tuple]) -> Iterator[tuple]:
        place = 0
        for edit, role, row in _edits(Repair(), rows):
            place += 1
            yield place, edit, row[2] if row else None, role, row[1] if row else ""

    return _streamed(turns, each, {"place": "bigint", "edit": "string", "turn": "bigint", "role": "string", "text": "string"})


def _edits(repair: Repair, rows: Iterator[tuple]) -> Iterator[tuple]:
    for row in rows:
        yield from repair.add(row[0], row[3], row)
    yield from repair.finish()


def conversation_reports(turns: DataFrame) -> DataFrame:
    """What was wrong in every conversation and how it was repaired, from the result of ``with_faults``.

    Returns ``conv``; ``gaps``, the numbers missing between its first and last turn; how many turns are
    ``blank``, ``duplicate`` and ``truncated``; ``illegal``, how many neighbours have roles that can't follow
    each other; the ``cost`` of the edits; ``audit``, their letters; and ``repaired_sha256``, the digest of
    the repaired ``role:text``, one turn a line.
    """
    def each(rows: Iterator[tuple]) -> Iterator[tuple]:
        faults, illegal, numbers, role, first, last = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}, 0, 0, None, None, None

        def counted() -> Iterator[tuple]:
            nonlocal illegal, numbers, role, first, last
            for row in rows:
                if row[3]:
                    faults[row[3]] += 1
                illegal += role is not None and role[:1] + row[0][:1] not in ("su", "ua", "au")
                role = row[0]
                if row[2] is not None and row[2] != last:
                    numbers, last = numbers + 1, row[2]
                    first = last if first is None else first
                yield row

        repair, audit, digest = Repair(), [], hashlib.sha256()
        line = b""
        for edit, given, row in _edits(repair, counted()):
            audit.append(edit)
            if edit != DELETE:
                digest.update(line + f"{given}:{row[1] if row else ''}".encode())
                line = b"\n"
        gaps = last - first + 1 - numbers if numbers else 0
        yield gaps, *faults.values(), illegal, repair.cost, "".join(audit), digest.hexdigest()

    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return _streamed(turns, each, {**dict.fromkeys(counts, "bigint"), "audit": "string", "repaired_sha256": "string"})
