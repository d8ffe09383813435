"""Repair of the turn structure of conversations.

A sound conversation has an optional system turn and then user and assistant in turn, up to an answer of the assistant.
Each turn is kept, given the other role or deleted, and empty turns are inserted where one is missing, at the least cost.

The choice is a run-length dynamic program.  Equal consecutive turns (same role, same fault) form a run.  What a turn
can do is a min-plus transition between four states, each entry being the least cost and the edits that have it.  A run of n
equal turns is the n-th power of its transition, put together from cached binary powers, so a long run takes
logarithmically many steps.  The edits of the cheapest path, unrolled, are the audit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1  # costs; the last for each truncated turn that stays

# What a role's initial leads to: before any turn, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
SOUND = (START, ASSISTANT)  # where a conversation may end
LEGAL = ("su", "ua", "au")

# Edits of a transition: ``{(from, to): (cost, audit)}``.
Transition = dict[tuple[int, int], tuple[int, str]]

_LAST_CHARACTER = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")

REPAIRED = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired array<struct<role:string,text:string>>"
)


def _least(options: Iterator[tuple[tuple[int, int], tuple[int, str]]]) -> Transition:
    """The cheapest edits of each pair of states; of equally cheap ones the least audit."""
    found: Transition = {}
    for pair, edits in options:
        if pair not in found or edits < found[pair]:
            found[pair] = edits
    return found


def then(first: Transition, second: Transition) -> Transition:
    """The min-plus product: the cheapest edits that go through both transitions.

    Edits for the same turns and states that cost the same never begin with one another, since the longer would have
    more insertions.  So the least audit of a whole is made of the least audits of its parts.
    """
    return _least(
        ((a, c), (cost + more, audit + rest))
        for (a, b), (cost, audit) in first.items()
        for (b2, c), (more, rest) in second.items()
        if b == b2
    )


_STAY: Transition = {(s, s): (0, "") for s in range(4)}
_ONE: Transition = {(a, b): (INSERT, "I") for role in "ua" for a, b in NEXT[role].items()}
# Two insertions lead from anywhere to anywhere that insertions can reach.
INSERTIONS = _least(e for t in (_STAY, _ONE, then(_ONE, _ONE)) for e in t.items())


@lru_cache(maxsize=4096)
def power(initial: str, fault: str, k: int) -> Transition:
    """The transition of 2**k equal turns, each with the insertions before it."""
    if k:
        half = power(initial, fault, k - 1)
        return then(half, half)
    options = [((s, s), (DELETE, "D")) for s in range(4)]
    if fault not in ("blank", "duplicate"):
        more = TRUNCATED if fault else 0
        options += [(pair, (more, "K")) for pair in NEXT.get(initial, {}).items()]
        options += [(pair, (REROLE + more, "R")) for role in "ua" for pair in NEXT[role].items()]
    return then(INSERTIONS, _least(iter(options)))


def _run(initial: str, fault: str, n: int) -> Transition:
    return reduce(then, (power(initial, fault, k) for k in range(n.bit_length()) if n >> k & 1))


def _path(runs: list[tuple[str, str, int]]) -> Transition:
    """The transition of all runs, by halves, so that long audits are copied a few times only."""
    if len(runs) == 1:
        return _run(*runs[0])
    half = len(runs) // 2
    return then(_path(runs[:half]), _path(runs[half:]))


@lru_cache(maxsize=4096)
def _cheapest(runs: tuple[tuple[str, str, int], ...]) -> tuple[int, str]:
    whole = then(_path(list(runs)), INSERTIONS)
    return min(edits for (a, b), edits in whole.items() if a == START and b in SOUND)


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The least cost for turns of (initial of the role, fault) and the initials of its edits, the least in ASCII order."""
    symbols = [("", fault) if fault in ("blank", "duplicate") else (initial if initial in NEXT else "", fault) for initial, fault in turns]
    return _cheapest(tuple((*symbol, len(list(run))) for symbol, run in groupby(symbols))) if symbols else (0, "")


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn (role, text): ``blank``, ``duplicate`` of an earlier one, ``truncated``, or none."""
    seen, found = set(), []
    for turn in turns:
        last = _LAST_CHARACTER.search(turn[1])
        found.append("blank" if not last else "duplicate" if turn in seen else "" if last.group() in ".!?" else "truncated")
        seen.add(turn)
    return found


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns (role, text) after the edits of an audit."""
    left, out = iter(turns), []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)
        if edit in "IR":
            role = "assistant" if out and out[-1][0][:1] == "u" else "user"
        if edit != "D":
            out.append((role, text))
    return out


def _repair(turns: list[tuple[int | None, str, str]]) -> tuple:
    said = [(role, text) for _, role, text in turns]
    places = {t for t, _, _ in turns if t is not None}
    found = faults(said)
    initials = [role[:1] for role, _ in said]
    cost, audit = cheapest_edits(list(zip(initials, found, strict=True)))
    return (
        max(places) - min(places) + 1 - len(places) if places else 0,
        *(found.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in LEGAL for a, b in zip(initials, initials[1:], strict=False)),
        cost, audit, [{"role": r, "text": t} for r, t in apply_edits(said, audit)],
    )


def repair(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with its faults and repaired turns.

    ``gaps``: turn numbers missing between the first and the last.  ``blank``, ``duplicate``, ``truncated``: turns by
    their first fault.  ``illegal``: neighbours whose roles may not follow each other.  ``cost`` and ``audit`` (initials of
    keep, rerole, delete, insert): the cheapest edits.  ``repaired``: the turns after them.

    Turns go by number, those without one first, and equal numbers by role and text.  A missing role or text is one
    space, so such turns are deleted or get a role.  Turns without a ``conv_id`` are one conversation; an empty table
    gives no rows.  A result row holds a whole conversation, and so does the task that repairs it.
    """
    said = F.struct(F.col("turn").cast("long").alias("turn"), *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    whole = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(said)).alias("said"))

    def repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in REPAIRED.split(", ")[1:]]
        for batch in batches:
            rows = []
            for numbers, roles, texts in zip(batch["turn"], batch["role"], batch["text"], strict=True):
                numbers = [None if pd.isna(n) else int(n) for n in numbers]
                rows.append(_repair(list(zip(numbers, roles, texts, strict=True))))
            out = pd.DataFrame(rows, columns=names)
            out.insert(0, "conv_id", batch["conv_id"].astype("Int64").to_numpy())
            yield out

    return whole.select("conv_id", "said.turn", "said.role", "said.text").mapInPandas(repaired, REPAIRED)
