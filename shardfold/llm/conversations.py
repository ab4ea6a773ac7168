"""Repair the turn order of conversations with the cheapest edits, and say which edits those were.

A conversation is in order if it has nothing, or a system message at most and then user and
assistant in turn. One pass over its rows keeps the cheapest way to each state of that order. Ways
share their beginnings: an edit is a node linked to the edit before it, with ancestors 1, 2, 4 and
so on edits back and a hash of all letters up to it. So two ways of equal cost are compared by a search
for the first letter in which they differ. What all ways have in common is settled and leaves
memory with its texts, however long the conversation.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructType

#: Costs of edits; a truncated message that stays adds its own.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: States: nothing yet, after the system message, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: (state before, state after, initial) of every message that may come next.
_STEPS = ((START, SYSTEM, "s"), (START, USER, "u"), (SYSTEM, USER, "u"), (ASSISTANT, USER, "u"), (USER, ASSISTANT, "a"))
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_IN_ORDER = {"su", "ua", "au"}
_SPACE = " \t\n\v\f\r"
_BASE, _PRIME = 911382323, (1 << 61) - 1
#: Edits not yet settled at which a first attempt is made to settle them.
_OPEN = 512


class Edit:
    """The last edit of a way through a conversation; all earlier ones follow from its ancestors."""

    __slots__ = ("letter", "depth", "hash", "up")

    def __init__(self, before: Edit | None = None, letter: str = ""):
        self.letter = letter
        self.depth = before.depth + 1 if before else 0
        self.hash = (before.hash * _BASE + ord(letter)) % _PRIME if before else 0
        self.up = []
        while before:
            self.up.append(before)
            before = before.up[len(self.up) - 1] if len(before.up) >= len(self.up) else None

    def at(self, depth: int) -> Edit:
        """The ancestor after ``depth`` edits."""
        edit, steps = self, self.depth - depth
        while steps:
            edit = edit.up[steps.bit_length() - 1]
            steps = edit.depth - depth
        return edit

    def letters(self, since: int = 0) -> str:
        """All letters after the first ``since``."""
        edit, found = self, []
        while edit.depth > since:
            found.append(edit.letter)
            edit = edit.up[0]
        return "".join(reversed(found))


def _same(a: Edit, b: Edit) -> bool:
    """Whether two edits of equal depth end the same letters; equal hashes are checked letter by letter."""
    if a.hash != b.hash:
        return False
    while a is not b and a.depth:
        if a.letter != b.letter:
            return False
        a, b = a.up[0], b.up[0]
    return True


def common_edits(a: Edit, b: Edit) -> int:
    """How many letters two ways have in common from the start."""
    depth = min(a.depth, b.depth)
    a, b = a.at(depth), b.at(depth)
    if _same(a, b):
        return depth
    for k in reversed(range(len(a.up))):
        if k < len(a.up) and not _same(a.up[k], b.up[k]):
            a, b = a.up[k], b.up[k]
    return a.depth - 1


def comes_first(a: Edit, b: Edit) -> bool:
    """Whether the letters of ``a`` sort before those of ``b``."""
    common = common_edits(a, b)
    if common in (a.depth, b.depth):
        return a.depth < b.depth
    return a.at(common + 1).letter < b.at(common + 1).letter


class _Ways:
    """The cheapest way to each state, among equally cheap ones that whose letters sort first."""

    def __init__(self):
        self.found: list[tuple[int, Edit] | None] = [(0, Edit()), None, None, None]
        self.next_try = _OPEN
        self._insert()

    def _offer(self, ways: list, state: int, cost: int, before: Edit, letter: str) -> bool:
        held = ways[state]
        if held and held[0] < cost:
            return False
        edit = Edit(before, letter)
        if held and held[0] == cost and not comes_first(edit, held[1]):
            return False
        ways[state] = (cost, edit)
        return True

    def _insert(self) -> None:
        changed = True
        while changed:
            changed = False
            for before, after, initial in _STEPS:
                way = self.found[before]
                if way and initial != "s":
                    changed |= self._offer(self.found, after, way[0] + INSERT, way[1], "I")

    def take(self, initial: str, broken: bool, truncated: bool) -> None:
        """Go on over one message: delete it, or keep it where its role fits or can be changed."""
        ways: list = [None] * 4
        for state, way in enumerate(self.found):
            if way:
                self._offer(ways, state, way[0] + DELETE, way[1], "D")
        extra = TRUNCATED if truncated else 0
        for before, after, wanted in () if broken else _STEPS:
            way = self.found[before]
            if way and initial == wanted:
                self._offer(ways, after, way[0] + extra, way[1], "K")
            elif way and wanted != "s":
                self._offer(ways, after, way[0] + extra + REROLE, way[1], "R")
        self.found = ways
        self._insert()

    def settled(self) -> str:
        """Letters all ways begin with, which then leave memory; looked for each time the open part has doubled."""
        ends = [way[1] for way in self.found if way]
        if max(end.depth for end in ends) < self.next_try:
            return ""
        common = min(common_edits(ends[0], end) for end in ends)
        letters = ends[0].at(common).letters()
        root, copies = Edit(), {}
        for state, way in enumerate(self.found):
            if way:
                edit = root
                for letter in way[1].letters(common):
                    if (edit, letter) not in copies:
                        copies[edit, letter] = Edit(edit, letter)
                    edit = copies[edit, letter]
                self.found[state] = (way[0], edit)
        self.next_try = max(_OPEN, 2 * max(way[1].depth for way in self.found if way))
        return letters

    def best(self) -> tuple[int, Edit]:
        """The cheapest way that ends in order."""
        ways = [self.found[state] for state in (START, ASSISTANT) if self.found[state]]
        least = min(cost for cost, _ in ways)
        first, *others = (edit for cost, edit in ways if cost == least)
        return least, others[0] if others and comes_first(others[0], first) else first


@dataclass
class Repair:
    """What one conversation's rows showed, and the edits made."""

    conv_id: object
    gaps: int = 0
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0
    cost: int = 0
    edits: list[str] = field(default_factory=list)


Message = tuple[str, str]


def repairs(rows: Iterable[tuple]) -> Iterator[tuple[Repair, Iterator[Message]]]:
    """Per conversation of (conv_id, turn, role, text, repeated) in order: its repair, and the messages that stay.

    Messages come as soon as they are settled. The repair is complete once all of them are read.
    """
    for conv_id, group in groupby(rows, key=lambda row: row[0]):
        repair = Repair(conv_id)
        messages = _messages(repair, group)
        yield repair, messages
        for _ in messages:
            pass


def _messages(repair: Repair, rows: Iterable[tuple]) -> Iterator[Message]:
    ways, waiting, state = _Ways(), deque(), START
    first = last = before = None
    turns = 0

    def edited(letters: str) -> Iterator[Message]:
        nonlocal state
        repair.edits.append(letters)
        for letter in letters:
            role, text = ("", "") if letter == "I" else waiting.popleft()
            if letter == "D":
                continue
            kept = SYSTEM if role[:1] == "s" else None
            state = kept if letter == "K" and kept else ASSISTANT if state == USER else USER
            yield role if letter == "K" else _ROLES[state], text

    for _, turn, role, text, repeated in rows:
        if turn is not None and turn != last:
            first, last, turns = turn if first is None else first, turn, turns + 1
        ending = text.rstrip(_SPACE)[-1:]
        blank, cut = not ending, ending not in ".!?"
        repair.blank += blank
        repair.duplicate += repeated and not blank
        repair.truncated += cut and not blank and not repeated
        repair.illegal += before is not None and before + role[:1] not in _IN_ORDER
        before = role[:1]
        waiting.append((role, text))
        ways.take(before, blank or repeated, cut)
        yield from edited(ways.settled())
    if turns:
        repair.gaps = last - first + 1 - turns
    repair.cost, way = ways.best()
    yield from edited(way.letters())


def _in_order(rows: DataFrame) -> DataFrame:
    """Rows of each conversation side by side by turn, marked if role and text were seen in it before."""
    blank = F.lit(" ")
    rows = rows.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    marked = rows.withColumn("repeated", F.row_number().over(same) > 1)
    return marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "repeated")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _run(rows: DataFrame, made: Callable[[Iterator[tuple]], Iterator[tuple]], columns: StructType) -> DataFrame:
    schema = StructType([rows.schema["conv_id"], *columns])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, found = to_arrow_schema(schema), made(_rows(batches))
        while held := list(islice(found, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*held), arrow)], schema=arrow)

    return _in_order(rows).mapInArrow(work, schema)


def repaired_messages(rows: DataFrame) -> DataFrame:
    """The messages of every conversation in ``rows`` (conv_id, turn, role, text) after its repair.

    Returns ``conv_id``, ``position`` from 1, ``role`` and ``text``. NULL roles and texts are one space,
    NULL turns come first, rows without a conversation are one of their own. Among rows of one turn, role and text
    decide. Blank and repeated messages go; other columns are left out.
    """

    def made(found: Iterator[tuple]) -> Iterator[tuple]:
        for repair, messages in repairs(found):
            for position, (role, text) in enumerate(messages, 1):
                yield repair.conv_id, position, role, text

    columns = StructType().add("position", LongType()).add("role", StringType()).add("text", StringType())
    return _run(rows, made, columns)


def repair_report(rows: DataFrame) -> DataFrame:
    """Per conversation in ``rows``: its faults, the cheapest edits, and a digest of the repaired messages.

    ``audit`` has a letter for each edit: K keeps a message, R changes its role, D deletes it, I
    inserts an empty one. ``repaired_sha256`` is of the lines ``role:text`` that `repaired_messages` returns.
    """

    def made(found: Iterator[tuple]) -> Iterator[tuple]:
        for repair, messages in repairs(found):
            digest = hashlib.sha256()
            for at, (role, text) in enumerate(messages):
                digest.update(("\n" * (at > 0) + f"{role}:{text}").encode())
            r = repair
            yield r.conv_id, r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, "".join(r.edits), digest.hexdigest()

    columns = StructType()
    for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"):
        columns.add(name, LongType())
    return _run(rows, made, columns.add("audit", StringType()).add("repaired_sha256", StringType()))
