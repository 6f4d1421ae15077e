"""Repair of damaged conversations by the cheapest edits.

A repaired conversation has an optional system turn, then user and assistant turns
in alternation, ending with the assistant. Each conversation reaches its task
sorted by turn and is read as a stream, whatever its length: only the costs of the
four roles a repaired turn can have are carried from row to row and from batch to
batch. For each row a two-byte backpointer is kept, and the rows themselves for
writing them out repaired; what doesn't fit in memory goes to a temporary file that
ends with the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from struct import Struct
from tempfile import SpooledTemporaryFile

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3
MEMORY_BYTES = 16 << 20
CHUNK = 1 << 16
OUT_ROWS = 5_000
BLANKS = " \t\n\x0b\x0c\r"

# The last repaired turn: none yet, system, user or assistant. A conversation may end after none or an assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {NONE: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ENDS = (NONE, ASSISTANT)
_INF = 1 << 40
Costs = tuple[int, int, int, int]


def _after_inserts(state: int) -> Iterator[tuple[int, str, int]]:
    """States reachable by inserting turns: (state, edits, cost). More than two only go round."""
    edits, cost = "", 0
    for _ in range(3):
        yield state, edits, cost
        state, edits, cost = _NEXT[state], edits + "I", cost + INSERT


@lru_cache(maxsize=None)
def step(costs: Costs, initial: str, fault: str) -> tuple[int, Costs, tuple[tuple[int, int, str], ...]]:
    """What one more row does to the least costs of the four states.

    Returns the cost all of them share now, what each has beyond it, and the edges
    (from, to, edits) that reach a state at its least cost. ``fault`` is "x" for a row
    that must go, "t" for a truncated one.
    """
    best, edges = [_INF] * 4, []
    extra = TRUNCATED if fault == "t" else 0
    for start in range(4):
        if costs[start] >= _INF:
            continue
        for state, edits, cost in _after_inserts(start):
            ways = [(state, "D", DELETE)]
            if fault != "x":
                ways.append((_NEXT[state], "R", REROLE + extra))
                if initial == {USER: "u", ASSISTANT: "a"}[_NEXT[state]]:
                    ways.append((_NEXT[state], "K", extra))
                if initial == "s" and state == NONE:
                    ways.append((SYSTEM, "K", extra))
            for end, edit, more in ways:
                total = costs[start] + cost + more
                best[end] = min(best[end], total)
                edges.append((total, start, end, edits + edit))
    shared = min(best)
    return (shared, tuple(min(b - shared, _INF) if b < _INF else _INF for b in best),
            tuple((a, b, edits) for total, a, b, edits in edges if total == best[b]))


@lru_cache(maxsize=None)
def _before(edges: tuple, marked: int) -> int:
    """States (as bits) from which an edge leads to a marked state."""
    return sum(1 << a for a in {a for a, b, _ in edges if marked >> b & 1})


@lru_cache(maxsize=None)
def _forward(edges: tuple, states: int, marked: int) -> tuple[str, int]:
    """The least edits that lead from ``states`` to marked ones, and where they lead.

    No choice begins with another one whole, so the least choice at each row gives the least text.
    """
    ways = [(edits, b) for a, b, edits in edges if states >> a & 1 and marked >> b & 1]
    least = min(edits for edits, _ in ways)
    return least, sum(1 << b for b in {b for edits, b in ways if edits == least})


class Repair:
    """One conversation: takes its rows in order, then gives the edits and the repaired rows."""

    _sizes = Struct("<ii")

    def __init__(self):
        self.costs, self.cost = (0, _INF, _INF, _INF), 0
        self.steps, self.numbers = [], {}
        self.pointers = SpooledTemporaryFile(MEMORY_BYTES)
        self.texts = SpooledTemporaryFile(MEMORY_BYTES)
        self.pending: list[int] = []
        self.rows = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.turns, self.first_turn, self.last_turn, self.last_initial = 0, None, None, None

    def add(self, turn: int | None, role: str, text: str, seen: bool) -> None:
        said = text.rstrip(BLANKS)
        if not said:
            self.blank, fault = self.blank + 1, "x"
        elif seen:
            self.duplicate, fault = self.duplicate + 1, "x"
        elif said[-1] not in ".!?":
            self.truncated, fault = self.truncated + 1, "t"
        else:
            fault = ""
        initial = role[:1]
        if self.rows and self.last_initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.last_initial = initial
        self.rows += 1
        if turn is not None and turn != self.last_turn:
            self.turns += 1
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
        # Few cost vectors occur, so a backpointer is the number of a step met before.
        key = (self.costs, initial if initial in ("s", "u", "a") else "", fault)
        if key not in self.numbers:
            self.numbers[key] = len(self.steps)
            self.steps.append(step(*key))
        number = self.numbers[key]
        shared, self.costs, _ = self.steps[number]
        self.cost += shared
        self.pending.append(number)
        if len(self.pending) == CHUNK:
            self._flush()
        a, b = role.encode(), text.encode()
        self.texts.write(self._sizes.pack(len(a), len(b)) + a + b)

    def _flush(self) -> None:
        self.pointers.write(np.array(self.pending, dtype=np.uint16).tobytes())
        self.pending = []

    def gaps(self) -> int:
        return self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0

    def _ending(self) -> tuple[int, dict[int, str]]:
        """The cost of ending here at least, and per state that allows it its last edits."""
        ways = [(cost + self.costs[s], s, edits) for s in range(4) if self.costs[s] < _INF
                for end, edits, cost in _after_inserts(s) if end in _ENDS]
        least = min(ways)[0]
        return least, {s: edits for cost, s, edits in reversed(ways) if cost == least}

    def edits(self) -> Iterator[str]:
        """For each row the edits up to it, then those after the last: of the cheapest ones the least in ASCII order."""
        self._flush()
        _, endings = self._ending()
        marked = sum(1 << s for s in endings)
        edges = [e for _, _, e in self.steps]
        with SpooledTemporaryFile(MEMORY_BYTES) as marks:
            # Backwards: which states lie on a cheapest way to the end.
            for low in range((self.rows - 1) // CHUNK * CHUNK, -1, -CHUNK):
                own = self._pointers(low)
                out = bytearray(len(own))
                for k in range(len(own) - 1, -1, -1):
                    out[k] = marked
                    marked = _before(edges[own[k]], marked)
                marks.seek(low)
                marks.write(out)
            states = 1
            for low in range(0, self.rows, CHUNK):
                marks.seek(low)
                for number, mark in zip(self._pointers(low), marks.read(CHUNK)):
                    edits, states = _forward(edges[number], states, mark)
                    yield edits
        yield min(edits for s, edits in endings.items() if states >> s & 1)

    def _pointers(self, low: int) -> list[int]:
        self.pointers.seek(low * 2)
        return np.frombuffer(self.pointers.read(CHUNK * 2), dtype=np.uint16).tolist()

    def total(self) -> int:
        return self.cost + self._ending()[0]

    def repaired(self) -> Iterator[tuple[str, str | None, str | None]]:
        """(edit, role, text) of every edit in order; role and text are null where a row is deleted."""
        self.texts.seek(0)
        state = NONE
        for edits in self.edits():
            for edit in edits:
                if edit == "I":
                    state = _NEXT[state]
                    yield edit, ("user", "assistant")[state == ASSISTANT], ""
                    continue
                a, b = self._sizes.unpack(self.texts.read(self._sizes.size))
                role, text = self.texts.read(a).decode(), self.texts.read(b).decode()
                if edit == "D":
                    yield edit, None, None
                    continue
                state = SYSTEM if edit == "K" and role[:1] == "s" else _NEXT[state]
                yield edit, role if edit == "K" else ("user", "assistant")[state == ASSISTANT], text

    def close(self) -> None:
        self.pointers.close()
        self.texts.close()


def _conversations(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[object, Repair]]:
    """Every conversation of a sorted stream once its last row is read."""
    current, repair = None, None
    for batch in batches:
        turns = [None if pd.isna(t) else int(t) for t in batch["turn"]]
        for conv, turn, role, text, seen in zip(batch["conv"].tolist(), turns, batch["role"].tolist(), batch["text"].tolist(), batch["seen"].tolist()):
            if repair is None or conv != current:
                if repair is not None:
                    yield current, repair
                    repair.close()
                current, repair = conv, Repair()
            repair.add(turn, role, text, seen)
    if repair is not None:
        yield current, repair
        repair.close()


def _report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    out = []
    for conv, r in _conversations(batches):
        digest, audit, between = sha256(), [], ""
        for edit, role, text in r.repaired():
            audit.append(edit)
            if role is not None:
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
        out.append((conv, r.gaps(), r.blank, r.duplicate, r.truncated, r.illegal, r.total(), "".join(audit), digest.hexdigest()))
        if len(out) >= OUT_ROWS:
            yield pd.DataFrame(out, columns=columns)
            out = []
    yield pd.DataFrame(out, columns=columns)


def _repaired_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    out, size = [], 0
    for conv, r in _conversations(batches):
        place = 0
        for edit, role, text in r.repaired():
            if role is not None:
                out.append((conv, place, role, text, edit))
                place, size = place + 1, size + len(text)
                if len(out) >= OUT_ROWS or size > MEMORY_BYTES:
                    yield pd.DataFrame(out, columns=["conv", "turn", "role", "text", "edit"])
                    out, size = [], 0
    yield pd.DataFrame(out, columns=["conv", "turn", "role", "text", "edit"])


def _in_order(turns: DataFrame, id_col: str) -> DataFrame:
    """All turns, each conversation in one task and sorted, with ``seen`` where an earlier turn says the same."""
    rows = turns.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("conv"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # Turns that say the same meet before the conversations do: a long one needs no memory of all it said.
    same = Window.partitionBy("conv", F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256))
    seen = F.row_number().over(same.orderBy(F.asc_nulls_first("turn"))) > 1
    return (rows.withColumn("seen", seen).repartition("conv")
            .sortWithinPartitions("conv", F.asc_nulls_first("turn"), "role", "text", "seen"))


def repair_conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The repaired turns of all conversations: ``id_col, turn, role, text, edit``.

    Turns are numbered from 0. ``edit`` is K for a turn kept as it was, R for one with
    another role and I for one inserted with an empty text. Blank turns and turns that
    repeat an earlier one of the conversation go. Turns are ordered by ``turn`` (nulls
    first), then role and text. Null roles and texts count as empty; turns without an
    id belong together under an empty one. Conversations of which nothing is left have
    no rows. Other columns are ignored.
    """
    kind = turns.schema[id_col].dataType
    return (_in_order(turns, id_col).mapInPandas(_repaired_rows, "conv string, turn long, role string, text string, edit string")
            .withColumn("conv", F.col("conv").try_cast(kind)).withColumnRenamed("conv", id_col))


def repair_report(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and a hash of the result.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` rows
    are counted by their first fault; ``illegal`` counts neighbouring rows whose roles
    can't follow each other. ``audit`` has one letter per edit in order (Keep, Rerole,
    Delete, Insert), of equally cheap repairs the first in ASCII order, and ``cost`` their
    cost. Odd rows are treated as in ``repair_conversations``.
    """
    kind = turns.schema[id_col].dataType
    return (_in_order(turns, id_col)
            .mapInPandas(_report, "conv string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                                  "audit string, repaired_sha256 string")
            .withColumn("conv", F.col("conv").try_cast(kind)).withColumnRenamed("conv", id_col))
