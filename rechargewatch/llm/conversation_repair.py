"""Repairs conversations with the cheapest edits that make their turns alternate.

A repaired conversation is empty, or an optional system turn followed by pairs of
a user's and an assistant's turn.  Edits span a lattice: a node is a number of
turns read and what the repaired conversation ends with, an edge is an edit.  The
cheapest way through it is found from both ends at once.

A conversation's rows come to one task twice, sorted: first without their texts,
which is enough to choose the edits, then with them, to be hashed one by one.  So
a task holds some bytes for each turn of one conversation and never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

#: What a row's first fault is.
FINE, TRUNCATED, BLANK, DUPLICATE = range(4)

#: What a repaired conversation ends with: nothing, a system, user or assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
#: The only user or assistant turn that may follow.
FOLLOWS = {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
LEGAL_PAIRS = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}

#: Conversations of up to this many turns have their edits remembered.
SHORT = 64

_WHITE = " \t\n\x0b\f\r"
_FIELDS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def may_keep(ends_with: int, role: int) -> bool:
    return role == FOLLOWS[ends_with] or (role == SYSTEM and ends_with == NOTHING)


def _edits(code: int, ends_with: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a row after ``ends_with``: letter, cost, what the conversation ends with then."""
    role, fault = code >> 2, code & 3
    yield DELETE, DELETE_COST, ends_with
    if fault <= TRUNCATED:
        left = TRUNCATED_COST if fault else 0
        if may_keep(ends_with, role):
            yield KEEP, left, role
        yield REROLE, REROLE_COST + left, FOLLOWS[ends_with]


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest edits, the least in ASCII order among equals.

    A row's code is four times its role plus its fault.  Both searches go on until
    no path of the least cost is left unseen, so each node of such a path is settled
    from one end at least.  Every letter leads from a node to one other only; taking
    the least letter that stays on a cheapest path gives the least audit.
    """
    n = len(codes)

    def leaving(node: int) -> Iterator[tuple[str, int, int]]:
        at, ends_with = divmod(node, 4)
        yield INSERT, INSERT_COST, 4 * at + FOLLOWS[ends_with]
        if at < n:
            for letter, cost, then in _edits(codes[at], ends_with):
                yield letter, cost, 4 * at + 4 + then

    def entering(node: int) -> Iterator[tuple[str, int, int]]:
        at, ends_with = divmod(node, 4)
        for before in range(4):
            if FOLLOWS[before] == ends_with:
                yield INSERT, INSERT_COST, 4 * at + before
            if at:
                for letter, cost, then in _edits(codes[at - 1], before):
                    if then == ends_with:
                        yield letter, cost, 4 * at - 4 + before

    goals = (4 * n + NOTHING, 4 * n + ASSISTANT)
    heaps = [[(0, NOTHING)], [(0, g) for g in goals]]
    reached: list[dict[int, int]] = [{NOTHING: 0}, dict.fromkeys(goals, 0)]
    settled: list[dict[int, int]] = [{}, {}]
    best = DELETE_COST * n  # deleting every row is always possible
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, node = heappop(heaps[side])
        if node in settled[side]:
            continue
        settled[side][node] = cost
        if node in reached[1 - side]:
            best = min(best, cost + reached[1 - side][node])
        for _, more, other in (entering if side else leaving)(node):
            if cost + more < reached[side].get(other, cost + more + 1):
                reached[side][other] = cost + more
                heappush(heaps[side], (cost + more, other))

    # Nodes settled from the start that lie on a cheapest path, found back from the crossings.
    ahead, back = settled
    crossings = [u for u, cost in ahead.items() if any(cost + more + back.get(v, best + 1) == best for _, more, v in leaving(u))]
    crossings += [g for g in goals if ahead.get(g) == best]
    on_path = set(crossings)
    while crossings:
        node = crossings.pop()
        for _, more, before in entering(node):
            if before not in on_path and ahead.get(before, best + 1) + more == ahead[node]:
                on_path.add(before)
                crossings.append(before)

    audit, node, spent = [], NOTHING, 0
    while node not in goals or spent < best or node < 4 * n:
        letter, more, node = min(
            (letter, more, v)
            for letter, more, v in leaving(node)
            if spent + more + back.get(v, best + 1) == best or (v in on_path and ahead[v] == spent + more)
        )
        audit.append(letter)
        spent += more
    return best, "".join(audit)


_remembered = lru_cache(maxsize=1 << 14)(cheapest_edits)


class _Conversation:
    """One conversation, fed with its rows in order: all without text, then all with text."""

    def __init__(self) -> None:
        self.codes = bytearray()
        self.seen: set[bytes] = set()
        self.faults = [0, 0, 0, 0]
        self.illegal = self.n_turns = 0
        self.first = self.last = None
        self.hash, self.ends_with, self.written = hashlib.sha256(), NOTHING, False
        self.edits: Iterator[str] | None = None

    def note(self, turn: int | None, initial: str, fault: int, digest: bytes) -> None:
        role = INITIALS.get(initial, 0)
        if fault != BLANK:
            if digest in self.seen:
                fault = DUPLICATE
            self.seen.add(digest)
        self.faults[fault] += 1
        if self.codes:
            self.illegal += (self.codes[-1] >> 2, role) not in LEGAL_PAIRS
        self.codes.append(4 * role + fault)
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.n_turns += 1

    def decide(self) -> None:
        codes = bytes(self.codes)
        self.seen.clear()
        self.cost, self.audit = (_remembered if len(codes) <= SHORT else cheapest_edits)(codes)
        self.edits = iter(self.audit)

    def _write(self, role: str, text: str) -> None:
        self.hash.update(f"{chr(10) * self.written}{role}:{text}".encode())
        self.written = True

    def _insert(self) -> None:
        self.ends_with = FOLLOWS[self.ends_with]
        self._write(ROLE_NAMES[self.ends_with], "")

    def repair(self, role: str, text: str) -> None:
        """Takes the edits up to and including this row's own."""
        if self.edits is None:
            self.decide()
        while (edit := next(self.edits)) == INSERT:
            self._insert()
        if edit == KEEP:
            self.ends_with = INITIALS[role[0]]
            self._write(role, text)
        elif edit == REROLE:
            self.ends_with = FOLLOWS[self.ends_with]
            self._write(ROLE_NAMES[self.ends_with], text)

    def result(self) -> tuple:
        for _ in self.edits:
            self._insert()
        gaps = self.last - self.first + 1 - self.n_turns if self.n_turns else 0
        counts = (self.faults[f] for f in (BLANK, DUPLICATE, TRUNCATED))
        return gaps, *counts, self.illegal, self.cost, self.audit, self.hash.hexdigest()


def first_fault(text: Column) -> Column:
    """``BLANK``, ``TRUNCATED`` (no end mark after the last word) or ``FINE``."""
    shown = F.rtrim(text, F.lit(_WHITE))
    return F.when(shown == "", BLANK).when(F.right(shown, F.lit(1)).isin(".", "!", "?"), FINE).otherwise(TRUNCATED)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """A row for each ``conv_id`` of ``turns`` (``conv_id, turn, role, text``).

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated``
    the rows with that first fault, ``illegal`` neighbours whose roles may not follow
    each other.  ``audit`` has a letter for each edit (keep, rerole, delete, insert),
    ``cost`` is their cost, ``repaired_sha256`` the hash of the lines ``role:text``.

    Rows go by turn, nulls first, then by role and text hash, so the order of equal
    turns is always the same.  A null role or text reads as one space: such a role
    can't be kept, such a text is blank.  A null ``conv_id`` is a conversation of its
    own.  Repeated rows are duplicates.  Other columns are ignored.
    """
    role, text = (F.coalesce(turns[c], F.lit(" ")) for c in ("role", "text"))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    digest = F.unhex(F.substring(F.sha2(F.concat_ws(":", F.length("role").cast("string"), "role", "text"), 256), 1, 32))
    rows = rows.select("*", first_fault(F.col("text")).alias("fault"), digest.alias("digest"))
    light = F.struct(F.lit(0).alias("pass"), F.lit(None).cast("string").alias("text"))
    full = F.struct(F.lit(1).alias("pass"), F.col("text").alias("text"))
    twice = rows.select("conv_id", "turn", "role", "fault", "digest", F.inline(F.array(light, full)))
    order = ["conv_id", "pass", F.asc_nulls_first("turn"), "role", "digest"]
    dealt = twice.repartition("conv_id").sortWithinPartitions(*order)
    schema = T.StructType([turns.schema["conv_id"], *T.StructType.fromDDL(_FIELDS).fields])
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, key = None, None
        for batch in batches:
            done = []
            columns = (batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "fault", "digest", "pass", "text"))
            for conv_id, turn, role, fault, digest, full, text in zip(*columns):
                if current is None or conv_id != key:
                    if current is not None:
                        done.append((key, *current.result()))
                    current, key = _Conversation(), conv_id
                if full:
                    current.repair(role, text)
                else:
                    current.note(turn, role[:1], fault, digest)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), arrow_schema.types)], schema=arrow_schema)
        if current is not None:
            row = (key, *current.result())
            yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(row, arrow_schema.types)], schema=arrow_schema)

    return dealt.mapInArrow(run, schema)
