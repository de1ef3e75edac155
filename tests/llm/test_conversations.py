"""All conversations below are made up for the test."""

import hashlib
import random
from itertools import product

from cinelytics.llm import conversations as c

COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}


def brute_force(initials, faults):
    """The least (cost, audit) over all edits with at most two insertions, by trying everything."""
    found = []

    def walk(at, roles, cost, audit, inserted):
        if at == len(initials):
            pairs = roles[1:] if roles[:1] == "s" else roles
            if pairs == "ua" * (len(pairs) // 2) and (pairs or not roles):
                found.append((cost, audit))
        if inserted < 2:
            for role in "ua":
                walk(at, roles + role, cost + 5, audit + "I", inserted + 1)
        if at < len(initials):
            walk(at + 1, roles, cost + 2, audit + "D", inserted)
            if faults[at] not in (c.BLANK, c.DUPLICATE):
                extra = 5 * (faults[at] == c.TRUNCATED)
                walk(at + 1, roles + initials[at], cost + extra, audit + "K", inserted)
                for role in "ua":
                    walk(at + 1, roles + role, cost + extra + 1, audit + "R", inserted)

    walk(0, "", 0, "", 0)
    return min(found)


def test_cheapest_edits_match_brute_force():
    for size in range(4):
        for initials in product("sua ", repeat=size):
            for faults in product(range(4), repeat=size):
                assert c.cheapest_edits(list(initials), list(faults)) == brute_force(initials, faults)
    draw = random.Random(1)
    for _ in range(60):
        initials, faults = draw.choices("suuaa", k=6), draw.choices((0, 0, 0, 1, 2, 3), k=6)
        assert c.cheapest_edits(initials, faults) == brute_force(initials, faults)


def test_long_conversations_are_searched_in_linear_steps():
    draw = random.Random(2)
    initials, faults = draw.choices("suuaa", k=50_000), draw.choices((0, 0, 0, 1, 2, 3), k=50_000)
    cost, audit = c.cheapest_edits(initials, faults)
    assert len(audit.replace("I", "")) == 50_000 and cost == sum(COSTS[e] for e in audit) + 5 * sum(
        f == c.TRUNCATED and e != "D" for e, f in zip(audit, faults))


def test_faults_edits_and_texts(spark):
    rows = [(1, 0, "system", "Be kind.", 7), (1, 1, "user", "Hello there!", 7), (1, 3, "user", "Are you there?", 7),
            (1, 4, "assistant", "Yes. ", 7), (1, 5, "user", "Then tell me mo", 7), (1, 6, "assistant", None, 7),
            (2, None, "user", "Hi.", 7), (2, None, "user", "Hi.", 7), (2, 4, "assistant", "Hi!", 7),
            (None, 0, None, "x" * 200_000 + ".", 7), (3, 0, "user", "", 7)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit int")
    plans, repaired = c.repair_conversations(turns)
    got = {r["conv_id"]: tuple(r)[1:] for r in plans.collect()}
    assert got == {1: (1, 1, 0, 1, 1, 6, "KDKKDD"), 2: (0, 0, 1, 0, 1, 2, "KDK"), None: (0, 0, 0, 0, 0, 2, "D"),
                   3: (0, 1, 0, 0, 0, 2, "D")}
    text = {}
    for r in repaired.orderBy("conv_id", "position").collect():
        text.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert text == {1: ["system:Be kind.", "user:Are you there?", "assistant:Yes. "], 2: ["user:Hi.", "assistant:Hi!"]}
    digests = {r["conv_id"]: r["sha256"] for r in c.conversation_digests(repaired).collect()}
    assert digests == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in text.items()}


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    plans, repaired = c.repair_conversations(turns)
    assert plans.count() == 0 and repaired.count() == 0 and c.conversation_digests(repaired).count() == 0
