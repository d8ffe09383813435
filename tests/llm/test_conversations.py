"""Conversation repair against trying all edits; all turns are made up for the test."""

from __future__ import annotations

import random
import re
from functools import lru_cache

from noticeflow.llm.conversations import NEXT, apply_edits, cheapest_edits, repair


def cheapest_by_trial(turns):
    """The least (cost, audit) over all edits, turn by turn."""

    @lru_cache(None)
    def rest(i, state, inserted):
        options = [(0, "")] if i == len(turns) and state in (0, 3) else []

        def add(cost, edit, found):
            if found:
                options.append((cost + found[0], edit + found[1]))

        for role in "ua":
            if inserted < 2 and state in NEXT[role]:
                add(2, "I", rest(i, NEXT[role][state], inserted + 1))
        if i < len(turns):
            role, fault = turns[i]
            add(3, "D", rest(i + 1, state, 0))
            if fault not in ("blank", "duplicate"):
                stays = int(bool(fault))
                if state in NEXT.get(role, {}):
                    add(stays, "K", rest(i + 1, NEXT[role][state], 0))
                for other in "ua":
                    if state in NEXT[other]:
                        add(2 + stays, "R", rest(i + 1, NEXT[other][state], 0))
        return min(options) if options else None

    return rest(0, 0, 0)


def test_edits_are_the_cheapest_and_give_sound_roles():
    rng = random.Random(1)
    names = {"s": "system", "u": "user", "a": "assistant"}
    for _ in range(2000):
        turns = [(rng.choice("suaut"), rng.choice(["", "", "truncated", "blank", "duplicate"])) for _ in range(rng.randint(0, 7))]
        turns = [t for t in turns for _ in range(rng.choice([1, 1, 5]))]
        cost, audit = cheapest_edits(turns)
        assert (cost, audit) == cheapest_by_trial(tuple(turns)), turns
        repaired = apply_edits([(names.get(role, "tool"), "x.") for role, _ in turns], audit)
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in repaired))


def test_odd_turns(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 3, "assistant", "Well"), (2, None, None, None), (2, 1, "tool", "x."),
        (3, 5, "system", "Be kind."), (None, 1, "user", "a?"), (None, 2, "assistant", "b!"), (4, 1, "user", "long. " * 50_000),
    ]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, cost int")
    got = {r.conv_id: r for r in repair(turns).collect()}
    first = got[1]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal, first.cost, first.audit) == (2, 0, 1, 1, 1, 4, "KDK")
    assert [tuple(t) for t in first.repaired] == [("user", "Hi."), ("assistant", "Well")]
    assert (got[2].blank, got[2].illegal, got[2].cost, got[2].audit) == (1, 1, 6, "DD")
    assert (got[3].cost, got[3].audit, got[3].repaired) == (3, "D", [])
    assert (got[None].cost, got[None].audit) == (0, "KK")
    assert (got[4].cost, got[4].audit) == (2, "KI")
    assert repair(turns.limit(0)).count() == 0
