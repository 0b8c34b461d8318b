"""Repairing the structure of conversations at the least cost.

A conversation should consist of an optional system turn and then of user and
assistant turns in turn, the last one an assistant's, with no blank, repeated
or broken-off text. Damaged ones are mended by edits:

======  ==========================================================  ====
letter  edit                                                        cost
======  ==========================================================  ====
D       delete the row (required if it is blank or a duplicate)     2
I       insert a user or assistant turn without text                5
K       keep the row                                                0
R       keep it with its role changed to user or assistant          1
======  ==========================================================  ====

Keeping a row whose text breaks off costs 5 more. The letters in order are the
repair's audit. Of several cheapest repairs, the one with the first audit in
ASCII order counts.

The search needs a letter per row, not the texts. They are read once more when
the edits are applied, as a stream in which each conversation's audit comes
before its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.ordered import HEAD_CHARS, digest_runs, turn_order
from basketflow.llm.storing import stored

DELETE, INSERT, REROLE, BROKEN_OFF = 2, 5, 1, 5

#: What the turns kept so far end with. The search starts at NOTHING and may end there or after an assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT_TURN = (USER, USER, ASSISTANT, USER)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}
MUST_GO = "-"
WHITE_SPACE = " \t\n\v\f\r"


def _row_edits(code: str, end: int) -> list[tuple[str, int, int]]:
    """Letter, cost and new end of each edit of a row.

    ``code`` is the role's initial, in upper case if the text breaks off, or
    ``MUST_GO``.
    """
    edits = [("D", DELETE, end)]
    if code != MUST_GO:
        extra = BROKEN_OFF if code.isupper() else 0
        kept = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(code.lower())
        if kept == NEXT_TURN[end] or (kept == SYSTEM and end == NOTHING):
            edits.append(("K", extra, kept))
        edits.append(("R", REROLE + extra, NEXT_TURN[end]))
    return edits


EDITS = {code: [_row_edits(code, end) for end in range(4)] for code in "suaxSUAX" + MUST_GO}


def suffix_bounds(codes: str) -> list[list[float]]:
    """For each row and end: no repair of the rows from there on costs less."""
    bounds = [_with_inserts([0, float("inf"), float("inf"), 0])]
    for code in reversed(codes):
        after = bounds[-1]
        bounds.append(_with_inserts([min(cost + after[new] for _, cost, new in EDITS[code][end]) for end in range(4)]))
    return bounds[::-1]


def _with_inserts(costs: list[float]) -> list[float]:
    """Lower the cost of each end by what inserted turns allow."""
    user, assistant = min(costs[USER], INSERT + costs[ASSISTANT]), min(costs[ASSISTANT], INSERT + costs[USER])
    return [min(costs[NOTHING], INSERT + user), min(costs[SYSTEM], INSERT + user), user, assistant]


@lru_cache(maxsize=1 << 14)
def cheapest_repair(codes: str) -> tuple[int, str]:
    """Cost and audit of the best repair of rows with these codes.

    Depth-first branch and bound. A node is a row and what the turns before it
    end with. Branches with the lowest bound come first, equal ones in ASCII
    order, so of two ways to a node at the same cost the first has the smaller
    audit, and the table of nodes reached only needs their costs. What cannot
    beat the best repair so far is cut off; the search ends when nothing is
    left.
    """
    bounds, n = suffix_bounds(codes), len(codes)
    best_cost, best_audit = float("inf"), ""
    reached: dict[tuple[int, int], int] = {}
    trail: list[str] = []
    stack = [(0, "", 0, NOTHING, 0)]
    while stack:
        depth, letter, row, end, cost = stack.pop()
        if cost + bounds[row][end] >= best_cost or cost >= reached.get((row, end), float("inf")):
            continue
        reached[row, end] = cost
        trail[depth:] = letter
        if row == n and end in (NOTHING, ASSISTANT):
            best_cost, best_audit = cost, "".join(trail)
            continue
        edits = [("I", row, NEXT_TURN[end], cost + INSERT)]
        if row < n:
            edits += [(edit, row + 1, new, cost + price) for edit, price, new in EDITS[codes[row]][end]]
        edits.sort(key=lambda e: (e[3] + bounds[e[1]][e[2]], e[0]), reverse=True)
        stack += [(len(trail), edit, *node) for edit, *node in edits]
    return best_cost, best_audit


class Faults:
    """The faults of one conversation, row by row."""

    def __init__(self, key: object):
        self.key, self.codes, self.initials = key, [], []
        self.texts: set[int] = set()
        self.blank = self.duplicate = self.truncated = self.turns = 0
        self.first = self.last = None

    def add(self, turn: int | None, role: str, text: int, blank: bool, complete: bool) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last = turn if self.first is None else self.first, turn
            self.turns += 1
        initial = role[:1]
        code = initial if initial and initial in "sua" else "x"
        if blank or text in self.texts:
            self.blank, self.duplicate, code = self.blank + blank, self.duplicate + (not blank), MUST_GO
        elif not complete:
            self.truncated, code = self.truncated + 1, code.upper()
        self.texts.add(text)
        self.codes.append(code)
        self.initials.append(initial)

    def summary(self) -> dict[str, object]:
        illegal = sum(a + b not in LEGAL_PAIRS for a, b in zip(self.initials, self.initials[1:]))
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        cost, audit = cheapest_repair("".join(self.codes))
        counts = {"gaps": gaps, "blank": self.blank, "duplicate": self.duplicate, "truncated": self.truncated, "illegal": illegal}
        return {"conv_id": self.key, **counts, "cost": cost, "audit": audit}


def find_repairs(conversations: DataFrame) -> DataFrame:
    """The faults of each conversation and its cheapest repair, one row per ``conv_id``.

    Rows have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. A row's first fault counts: ``blank`` (no word), ``duplicate``
    (role and text as in an earlier row) or ``truncated`` (the text's last
    character ends no sentence). ``gaps`` are turn numbers that are missing
    between the first and the last, ``illegal`` neighbours that may not follow
    each other. A null role or text counts as empty. No rows give none.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    filled = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    stripped = F.rtrim("text", F.lit(WHITE_SPACE))
    rows = filled.select(
        *("conv_id", "turn", "role"),
        F.xxhash64("role", "text").alias("same"),
        (stripped == "").alias("blank"),
        F.substring(stripped, -1, 1).isin(".", "!", "?").alias("complete"),
        F.substring("text", 1, HEAD_CHARS).alias("head"),
        F.xxhash64("text").alias("rest"),
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "head", "rest")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for key, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or key != current.key:
                    if current:
                        done.append(current.summary())
                    current = Faults(key)
                current.add(*row)
            yield pa.RecordBatch.from_pylist(done, schema)
        if current:
            yield pa.RecordBatch.from_pylist([current.summary()], schema)

    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in counts), ("audit", pa.string())])
    fields = ", ".join(f"{name} bigint" for name in ["conv_id", *counts])
    return ordered.select("conv_id", "turn", "role", "same", "blank", "complete").mapInArrow(search, f"{fields}, audit string")


class Editor:
    """Applies an audit to a conversation's rows as they come."""

    def __init__(self, key: object, audit: str):
        self.key, self.audit, self.at, self.end, self.place = key, audit, 0, NOTHING, 0

    def _turn(self, end: int, role: str | None, text: str) -> tuple[object, int, str, str]:
        self.end, self.place = end, self.place + 1
        return self.key, self.place - 1, ROLE_NAMES[end] if role is None else role, text

    def inserted(self) -> Iterator[tuple[object, int, str, str]]:
        """Turns to insert before the next row."""
        while self.audit[self.at : self.at + 1] == "I":
            self.at += 1
            yield self._turn(NEXT_TURN[self.end], None, "")

    def edited(self, role: str, text: str) -> Iterator[tuple[object, int, str, str]]:
        """What the next row becomes."""
        yield from self.inserted()
        letter, self.at = self.audit[self.at], self.at + 1
        if letter == "K":
            yield self._turn(SYSTEM if role[:1] == "s" else NEXT_TURN[self.end], role, text)
        elif letter == "R":
            yield self._turn(NEXT_TURN[self.end], None, text)


def repaired_turns(conversations: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place`` from 0, ``role`` and ``text``.

    Each conversation's turns follow each other in one partition. A
    conversation of which nothing is left has no rows.
    """
    rows = conversations.select(
        F.col("conv_id").cast("long"),
        F.lit(1).alias("kind"),
        F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    audits = repairs.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    ordered = audits.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", "kind", *turn_order())

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        editor = Editor(None, "")
        for batch in batches:
            done = []
            for key, kind, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if kind == 0:
                    done += editor.inserted()
                    editor = Editor(key, text)
                else:
                    done += editor.edited(role, text)
            yield as_batch(done)
        yield as_batch(list(editor.inserted()))

    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def as_batch(turns: list[tuple[object, int, str, str]]) -> pa.RecordBatch:
        columns = zip(*turns) if turns else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return ordered.select("conv_id", "kind", "role", "text").mapInArrow(apply, "conv_id bigint, place bigint, role string, text string")


def repaired_conversations(conversations: DataFrame) -> DataFrame:
    """Faults and repair of each conversation, with ``repaired_sha256``, a digest of its repaired ``role:text`` lines."""
    repairs = stored(find_repairs(conversations), "conversation-repairs")
    line_break = F.when(F.col("place") > 0, "\n").otherwise("")
    lines = repaired_turns(conversations, repairs).select("conv_id", F.concat(line_break, "role", F.lit(":"), "text").alias("repaired_sha256"))
    digests = digest_runs(lines, ["repaired_sha256"], [])
    nothing_left = F.sha2(F.lit(""), 256)
    return repairs.join(digests, "conv_id", "left").withColumn("repaired_sha256", F.coalesce("repaired_sha256", nothing_left))
