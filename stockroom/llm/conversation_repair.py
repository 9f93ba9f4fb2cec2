"""Repairing the structure of conversations at the least cost.

A sound conversation has an optional system turn, then pairs of a user's and an assistant's
turn.  Damaged ones are mended by keeping, deleting, re-labelling and inserting turns.  The
cheapest edits are found by iterative-deepening A*: a depth-first search that tries the edits
in alphabetical order and gives up a path once its cost and what the rest must cost at least
exceed a bound, which then rises to the least cost given up.  The first path to reach a sound
end is both the cheapest and the first in alphabetical order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, RELABEL = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, RELABEL: 2}
#: What a turn that ends in mid-sentence costs unless it is deleted.
TRUNCATED_COST = 1
#: Initials of roles that may follow each other.
LEGAL = ("su", "ua", "au")
ROLES = {"u": "user", "a": "assistant"}
#: A path's state is the last role's place in this text; each state has the initials it accepts next, the last
#: of which is inserted or re-labelled to, and a conversation may end at the start or after an assistant.
STATES = " sua"
ACCEPTS = ("su", "u", "a", "u")
ENDS = (0, 3)

BLANKS = " \t\n\v\f\r"

REPAIRED = "repaired array<struct<role: string, text: string>>"
COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def find_faults(turns: list[tuple[str | None, str | None]]) -> list[str]:
    """The first fault of each turn (role, text): 'blank', 'duplicate' of an earlier turn, 'truncated' or ''."""
    seen, faults = set(), []
    for role, text in turns:
        last = (text or "").rstrip(BLANKS)[-1:]
        if not last:
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append("" if last in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def _least_costs(initials: list[str], faults: list[str]) -> list[int]:
    """For each turn, and the end, a cost that no repair of what follows avoids.

    Every clash between neighbours that stay needs an edit of one of the two or between them.
    No edit serves two clashes without a turn in common, so as many such clashes add up.
    """
    forced, clashes, following = 0, (0, 0), "$"  # "$" is the end
    out = [0]
    for initial, fault in zip(reversed(initials), reversed(faults)):
        if fault in ("blank", "duplicate"):
            forced += COST[DELETE]
        else:
            forced += TRUNCATED_COST if fault else 0
            clash = initial + following not in (*LEGAL, "a$")
            clashes, following = (max(clashes[0], clash + clashes[1]), clashes[0]), initial
        out.append(forced + COST[INSERT] * clashes[0])
    return out[::-1]


def cheapest_edits(initials: list[str], faults: list[str]) -> tuple[int, str]:
    """The least cost of a sound conversation and its edits' initials in order, the first in ASCII order on ties.

    ``initials`` holds the first letter of each turn's role, '' where there is none.
    """
    n, rest = len(initials), _least_costs(initials, faults)
    bound = rest[0]
    while True:
        beyond = None
        #: The most that each place (turn and state) had left to spend when it failed under this bound.
        failed: dict[int, int] = {}
        stack: list[tuple] = [(0, 0, 0, None)]
        while stack:
            turn, state, spent, path = stack.pop()
            total = spent + rest[turn]
            if total > bound:
                beyond = total if beyond is None else min(beyond, total)
                continue
            if failed.get(turn * 4 + state, -1) >= bound - spent:
                continue
            failed[turn * 4 + state] = bound - spent
            if turn == n and state in ENDS:
                edits = []
                while path:
                    path, edit = path
                    edits.append(edit)
                return spent, "".join(reversed(edits))
            wanted = ACCEPTS[state][-1]
            after = STATES.index(wanted)
            # Pushed last to first, so that edits are tried in ASCII order.
            if turn < n:
                late = TRUNCATED_COST if faults[turn] == "truncated" else 0
                if faults[turn] in ("", "truncated"):
                    stack.append((turn + 1, after, spent + COST[RELABEL] + late, (path, RELABEL)))
                    if initials[turn] and initials[turn] in ACCEPTS[state]:
                        stack.append((turn + 1, STATES.index(initials[turn]), spent + late, (path, KEEP)))
            stack.append((turn, after, spent + COST[INSERT], (path, INSERT)))
            if turn < n:
                stack.append((turn + 1, state, spent + COST[DELETE], (path, DELETE)))
        bound = beyond


def apply_edits(turns: list[tuple[str | None, str | None]], edits: str) -> list[tuple[str, str]]:
    """The repaired turns; inserted ones have an empty text."""
    out, state, at = [], 0, 0
    for edit in edits:
        role, text = (None, "") if edit == INSERT else turns[at]
        at += edit != INSERT
        if edit != DELETE:
            role = role if edit == KEEP else ROLES[ACCEPTS[state][-1]]
            state = STATES.index(role[0])
            out.append((role, text))
    return out


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for turns in batch.column("turns").to_pylist():
            numbers = {t["turn"] for t in turns} - {None}
            turns = [(t["role"], t["text"]) for t in turns]
            initials, faults = [(role or "")[:1] for role, _ in turns], find_faults(turns)
            cost, audit = cheapest_edits(initials, faults)
            illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
            gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
            repaired = [{"role": role, "text": text} for role, text in apply_edits(turns, audit)]
            rows.append((gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, repaired))
        columns = list(zip(*rows)) or [()] * 8
        kinds = [pa.int64()] * 6 + [pa.string(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
            ["conv_id", *COLUMNS, "audit", "repaired"])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation in ``turns`` (conv_id, turn, role, text; other columns are ignored).

    Turns are taken by number, nulls first, then by role and text.  ``gaps`` counts the numbers
    missing between the first and the last, ``blank``, ``duplicate`` and ``truncated`` the turns
    with that as their first fault, ``illegal`` the neighbours whose roles may not follow each
    other; ``audit`` holds the initials of the edits (Delete, Insert, Keep, Relabel), ``cost``
    their cost and ``repaired`` the turns that result.  A null text is blank, and a null
    role is never kept.  Rows without a conv_id make up one conversation.  A conversation is read
    and repaired whole, in one task, as a text is.  An empty table gives an empty result.
    """
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    kind = gathered.schema["conv_id"].dataType.simpleString()
    numbers = ", ".join(f"{name} long" for name in COLUMNS)
    return gathered.mapInArrow(_repair, f"conv_id {kind}, {numbers}, audit string, {REPAIRED}")


def with_digest(repaired: DataFrame) -> DataFrame:
    """Replace the repaired turns by the SHA-256 of their lines ``role:text``."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repaired.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("repaired")
