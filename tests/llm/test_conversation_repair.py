"""Conversation repair against a search of all repairs; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

from pyspark.sql import functions as F

from stockroom.llm.conversation_repair import cheapest_edits, repair_conversations, with_digest

SCHEMA = "conv_id long, turn long, role string, text string"
LEGAL = ("su", "ua", "au")


def cheapest_of_all(initials: list[str], faults: list[str]) -> tuple[int, str]:
    """Dijkstra's search over costs and edits, without any estimate of what is left."""
    paths, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, turn, last = heapq.heappop(paths)
        if (turn, last) in done:
            continue
        done.add((turn, last))
        if turn == len(initials) and last in ("", "a"):
            return cost, edits
        follows = lambda x: last + x in LEGAL or (last == "" and x in ("s", "u"))
        for x in filter(follows, "ua"):
            heapq.heappush(paths, (cost + 2, edits + "I", turn, x))
        if turn < len(initials):
            heapq.heappush(paths, (cost + 3, edits + "D", turn + 1, last))
            if faults[turn] in ("", "truncated"):
                late, own = int(faults[turn] == "truncated"), initials[turn]
                for x in filter(follows, "ua"):
                    heapq.heappush(paths, (cost + 2 + late, edits + "R", turn + 1, x))
                if own and follows(own):
                    heapq.heappush(paths, (cost + late, edits + "K", turn + 1, own))


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(3)
    for _ in range(3000):
        n = rng.randint(0, 9)
        initials = [rng.choice(["u", "a", "u", "a", "s", "", "t"]) for _ in range(n)]
        faults = [rng.choice(["", "", "", "blank", "duplicate", "truncated"]) for _ in range(n)]
        assert cheapest_edits(initials, faults) == cheapest_of_all(initials, faults)


def test_a_long_conversation_without_any_sound_pair_is_mended():
    assert cheapest_edits(["u"] * 3000, [""] * 3000) == (3000, "KR" * 1500)


def test_repairs_odd_conversations(spark):
    # Made-up turns with every fault.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
        (2, 0, "user", "One."), (2, 3, "user", "Two."), (2, 4, "assistant", "and so"),
        (3, None, None, "No role."), (3, 7, "assistant", None),
        (4, 1, "user", " \n"), (4, 1, "user", " \n"),
        (None, 1, "assistant", "Ah."), (5, 1, "user", "x." * 100_000), (5, 2, "assistant", "Yes."), (5, 2, "assistant", "Yes."),
    ]
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("cost", F.lit("kept out")).repartition(3)
    found = {r["conv_id"]: r for r in repair_conversations(turns).collect()}
    numbers = {k: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"]) for k, r in found.items()}
    assert numbers == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 0, 1, 1, 3, "KIKK"), 3: (0, 1, 0, 0, 1, 6, "DD"),
        4: (0, 2, 0, 0, 1, 6, "DD"), None: (0, 0, 0, 0, 0, 2, "IK"), 5: (0, 0, 1, 0, 1, 3, "KKD"),
    }
    assert [tuple(t) for t in found[2]["repaired"]] == [("user", "One."), ("assistant", ""), ("user", "Two."), ("assistant", "and so")]


def test_digest_covers_the_repaired_lines(spark):
    # Made-up turns.
    turns = spark.createDataFrame([(1, 0, "user", "Hé?"), (1, 1, "user", "Oh."), (2, 0, "user", "")], SCHEMA)
    digests = {r["conv_id"]: r["repaired_sha256"] for r in with_digest(repair_conversations(turns)).collect()}
    assert digests == {1: hashlib.sha256("user:Hé?\nassistant:Oh.".encode()).hexdigest(), 2: hashlib.sha256(b"").hexdigest()}


def test_an_empty_table_gives_an_empty_result(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
