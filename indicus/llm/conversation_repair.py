"""Repair the structure of conversations at the least cost, with an audit of the edits.

A sound conversation is empty, or has user and assistant turns in pairs, perhaps after a system turn.
Turns are aligned to each feasible length of that pattern, as when two strings are compared by edit
distance (Wagner and Fischer). All lengths end alike, so one table holds the distances to all of them. An
alignment that is found at once gives a cost to beat, and cells that can't beat it are left out (Ukkonen).
The edits are then traced for each length of least cost, and their audits compared.

Long conversations are cut into segments, aligned one by one from the last, for each state of the pattern
that may follow; so the work grows with the number of turns.
"""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
PAIR = ("user", "assistant")
SPACES, SENTENCE_ENDS = " \t\n\v\f\r", (".", "!", "?")
SEGMENT = 64

#: States of the pattern: 0 and 1 say which turn of a pair comes next; nothing so far; only a system turn so far.
NOTHING, SYSTEM = 2, 3
#: More than any state's needs add to the cost of an alignment: three turns inserted.
SLACK = 3 * INSERT


@dataclass
class Turn:
    role: str
    text: str
    blank: bool = False
    duplicate: bool = False
    truncated: bool = False

    @property
    def must_go(self) -> bool:
        return self.blank or self.duplicate


def judge(turns: list[tuple[str, str]]) -> list[Turn]:
    """Each turn with its first fault: blank, a repetition of an earlier turn, or without an end of sentence."""
    seen, out = set(), []
    for role, text in turns:
        said, turn = text.rstrip(SPACES), Turn(role, text)
        if not said:
            turn.blank = True
        elif (role, text) in seen:
            turn.duplicate = True
        elif not said.endswith(SENTENCE_ENDS):
            turn.truncated = True
        seen.add((role, text))
        out.append(turn)
    return out


class Alignment:
    """Costs of turning the turns from ``i`` on into ``left`` alternating turns, after which ``then`` comes next."""

    def __init__(self, turns: list[Turn], then: int):
        self.turns, self.then, n = turns, then, len(turns)
        kept = [t for t in turns if not t.must_go]
        plain = [sum(t.truncated + self._relabel(t, k + phase) for k, t in enumerate(kept)) for phase in (0, 1)]
        to_beat = max(plain) + DELETE * (n - len(kept)) + SLACK
        self.cost: list[dict[int, int]] = [{} for _ in range(n + 1)]
        for i in range(n, -1, -1):
            row = self.cost[i]
            for left in range(max(0, n - i - to_beat // DELETE), n - i + to_beat // INSERT + 1):
                row[left] = min((c + self.at(*cell) for _, c, *cell in self.edits(i, left)), default=0)

    @staticmethod
    def _relabel(turn: Turn, phase: int) -> int:
        return 0 if turn.role[:1] == PAIR[phase % 2][0] else REROLE

    def at(self, i: int, left: int) -> float:
        return self.cost[i].get(left, math.inf)

    def edits(self, i: int, left: int):
        """(edit, its cost, the next cell), in the order of the edits' initials."""
        if i < len(self.turns):
            yield "D", DELETE, i + 1, left
        if left:
            yield "I", INSERT, i, left - 1
            if i < len(self.turns) and not (turn := self.turns[i]).must_go:
                change = self._relabel(turn, self.then + left)
                yield "R" if change else "K", change + turn.truncated, i + 1, left - 1

    def audit(self, i: int, left: int) -> str:
        """The first in order among the cheapest series of edits."""
        out = []
        while i < len(self.turns) or left:
            edit, i, left = next((e, *cell) for e, c, *cell in self.edits(i, left) if c + self.at(*cell) == self.at(i, left))
            out.append(edit)
        return "".join(out)


def _ways(turns: list[Turn], state: int, after: dict[int, Alignment]):
    """(cost, state after the turns, the audit when called) for each way through a segment from ``state``."""
    n = len(turns)
    for then, table in after.items():
        for left in table.cost[0]:
            if (then + left) % 2 == state % 2 if state < NOTHING else (then + left) % 2 == 0 and left:
                yield table.at(0, left), then, lambda t=table, m=left: t.audit(0, m)
    if state >= NOTHING:
        yield DELETE * n, state, lambda: "D" * n
    if state == NOTHING:
        for i, turn in enumerate(turns):
            if turn.role[:1] == "s" and not turn.must_go:
                cost = DELETE * i + turn.truncated
                yield cost + DELETE * (n - i - 1), SYSTEM, lambda i=i: "D" * i + "K" + "D" * (n - i - 1)
                for then, table in after.items():
                    for left in table.cost[i + 1]:
                        if left and (then + left) % 2 == 0:
                            yield cost + table.at(i + 1, left), then, lambda i=i, t=table, m=left: "D" * i + "K" + t.audit(i + 1, m)


def cheapest_edits(turns: list[Turn], segment: int = SEGMENT) -> tuple[int, str]:
    """The least cost, and the edits' initials in order: Delete, Insert, Keep, Rerole. Of equally cheap series
    of edits the first in alphabetical order is taken."""
    rest = {0: (0, ""), NOTHING: (0, "")}  # what each state costs from here to the end
    for start in range((len(turns) - 1) // segment * segment, -1, -segment):
        part = turns[start : start + segment]
        after = {then: Alignment(part, then) for then in (0, 1) if then in rest}
        now = {}
        for state in range(4) if start else (NOTHING,):
            ways = [(cost + rest[then][0], then, audit) for cost, then, audit in _ways(part, state, after) if then in rest]
            least = min((w[0] for w in ways), default=math.inf)
            if least < math.inf:
                now[state] = least, min(audit() + rest[then][1] for cost, then, audit in ways if cost == least)
        rest = now
    return rest[NOTHING]


def apply_edits(turns: list[Turn], audit: str) -> list[tuple[str, str]]:
    """Role and text of the turns after the edits."""
    out, i, phase = [], 0, 0
    for edit in audit:
        turn = turns[i] if edit != "I" else None
        i += edit != "I"
        if edit == "D":
            continue
        out.append((turn.role if edit == "K" else PAIR[phase % 2], turn.text if turn else ""))
        phase += not (edit == "K" and turn.role[:1] == "s")
    return out


REPAIRED = pa.struct([
    *[(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string()),
    ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


def repair(rows: list[dict]) -> dict:
    """The repair of one conversation, given as ordered rows of turn, role and text."""
    turns = judge([(r["role"], r["text"]) for r in rows])
    numbers = {r["turn"] for r in rows} - {None}
    cost, audit = cheapest_edits(turns)
    roles = [t.role[:1] for t in turns]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "blank": sum(t.blank for t in turns), "duplicate": sum(t.duplicate for t in turns), "truncated": sum(t.truncated for t in turns),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), "cost": cost, "audit": audit,
        "turns": [{"role": role, "text": text} for role, text in apply_edits(turns, audit)]}


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per ``conv_id`` from rows of ``conv_id, turn, role, text``, with the repaired ``turns``.

    Also returns the edits' ``audit`` and ``cost``, and what was found: missing turn numbers (``gaps``),
    ``blank``, ``duplicate`` and ``truncated`` turns, and neighbouring turns whose roles can't follow each other
    (``illegal``). Blank and repeated turns are deleted.

    Rows are ordered by turn, null turns first, and ties by role and text. A null role or text counts as a
    space, so its turn has no known role or is blank. Rows with a null ``conv_id`` form one conversation. The ids in
    ``conversations`` that have no turns get an empty conversation. A conversation becomes one row, so its
    text must fit in a task; other columns are dropped.
    """
    turn = F.struct(F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = turns.select("conv_id", turn.alias("row"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    # nulls aren't collected
    in_order = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    counts = ", ".join(f"{f.name} long" for f in REPAIRED if f.type == pa.int64())

    @F.arrow_udf(f"struct<{counts.replace(' long', ':long')},audit:string,turns:array<struct<role:string,text:string>>>")
    def repaired(batch: pa.Array) -> pa.Array:
        return pa.array([repair(r) for r in batch.to_pylist()], REPAIRED)

    return in_order.select("conv_id", repaired("rows").alias("r")).select("conv_id", "r.*")
