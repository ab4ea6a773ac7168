"""Conversation repair against every possible list of edits, on messages made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from shardfold.llm import conversations

COLUMNS = "conv_id bigint, turn bigint, role string, text string"


def best_by_trying_all(rows: list[tuple]) -> tuple:
    """Cost, letters and messages of the cheapest edits of (role, text), of equal cost those that sort first."""
    found, seen = [], set()
    faults = []
    for role, text in rows:
        ending = text.strip()[-1:]
        faults.append("gone" if not ending or (role, text) in seen else "cut" if ending not in ".!?" else "")
        seen.add((role, text))
    kinds = [[("D", None, 2)] if fault == "gone" else [
        ("D", None, 2), ("K", role, 5 * (fault == "cut")), *(("R", r, 1 + 5 * (fault == "cut")) for r in ("user", "assistant"))
    ] for (role, _), fault in zip(rows, faults)]
    for inserted in range(3):
        for places in itertools.combinations_with_replacement(range(len(rows) + 1), inserted):
            for roles in itertools.product(("user", "assistant"), repeat=inserted):
                for choice in itertools.product(*kinds):
                    steps = []
                    for at in range(len(rows) + 1):
                        steps += [("I", role, 5, "") for place, role in zip(places, roles) if place == at]
                        steps += [(*choice[at], rows[at][1])] if at < len(rows) else []
                    stay = [(s[1], s[3]) for s in steps if s[0] != "D"]
                    if re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in stay)):
                        found.append((sum(s[2] for s in steps), "".join(s[0] for s in steps), stay))
    return min(found)


def made_up(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", "One. "]
    return [(rng.choice(["user", "assistant", "system", "tool"]), rng.choice(texts)) for _ in range(rng.randrange(5))]


def test_edits_are_the_cheapest_and_sort_first(spark):
    made = {i: made_up(i) for i in range(150)}
    rows = [(i, turn, role, text) for i, messages in made.items() for turn, (role, text) in enumerate(messages)]
    frame = spark.createDataFrame(rows, COLUMNS).repartition(5)
    found = {r.conv_id: r for r in conversations.repair_report(frame).collect()}
    kept: dict = {i: [] for i in made}
    for r in conversations.repaired_messages(frame).orderBy("conv_id", "position").collect():
        kept[r.conv_id].append((r.role, r.text))
    assert len(found) == sum(bool(m) for m in made.values())
    for i, r in found.items():
        cost, audit, stay = best_by_trying_all(made[i])
        assert (r.cost, r.audit, kept[i]) == (cost, audit, stay)
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in stay).encode()).hexdigest()


def test_faults_are_counted_with_nulls_and_gaps(spark):
    rows = [(None, None, None, None), (7, None, "user", "A."), (7, 3, "user", "A."), (7, 6, "assistant", "b"), (7, 6, "assistant", "b")]
    frame = spark.createDataFrame(rows, COLUMNS).selectExpr("*", "1 as position", "'x' as audit")
    found = {r.conv_id: r for r in conversations.repair_report(frame).collect()}
    assert tuple(found[None])[1:8] == (0, 1, 0, 0, 0, 2, "D")
    assert tuple(found[7])[1:8] == (2, 0, 2, 1, 2, 8, "DDDD")
    assert conversations.repair_report(frame.limit(0)).count() == conversations.repaired_messages(frame.limit(0)).count() == 0


def test_long_conversations_settle_on_the_way(monkeypatch):
    rng = random.Random(3)
    rows = [(1, i, rng.choice(["user", "assistant"]), rng.choice(["Yes.", "No."]) + str(i) + ".", False) for i in range(3000)]

    def repaired() -> tuple:
        for repair, messages in conversations.repairs(iter(rows)):
            stay = list(messages)
        return repair.cost, "".join(repair.edits), stay, len(repair.edits)

    by_parts = repaired()
    monkeypatch.setattr(conversations, "_OPEN", 1 << 30)
    at_once = repaired()
    assert by_parts[:3] == at_once[:3] and by_parts[3] > 3


@pytest.mark.parametrize("seed", range(20))
def test_common_beginnings(seed):
    rng = random.Random(seed)
    texts = ["".join(rng.choices("DK", k=rng.randrange(9))) for _ in range(2)]
    ends = []
    for text in texts:
        edit = conversations.Edit()
        for letter in text:
            edit = conversations.Edit(edit, letter)
        ends.append(edit)
    assert conversations.comes_first(*ends) == (texts[0] < texts[1])
