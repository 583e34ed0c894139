"""Repaired conversations against every possible list of edits, and a plain reading turn by turn."""

import hashlib
import itertools
import random
import re

from quarry.llm import conversations as conv

COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}


def written(initials, faults, audit):
    """Role initials and cost that a list of edits gives, or None if it is not allowed."""
    turn, out, cost = 0, "", 0
    for edit in audit:
        cost += COSTS[edit]
        if edit == "I":
            out += "a" if out[-1:] == "u" else "u"
            continue
        if turn == len(initials):
            return None
        if edit != "D":
            if faults[turn] in "bd":
                return None
            cost += faults[turn] == "t"
            out += initials[turn] if edit == "K" else "a" if out[-1:] == "u" else "u"
        turn += 1
    return (out, cost) if turn == len(initials) and re.fullmatch("(s?(ua)+)?", out) else None


def test_audits_are_the_least_of_all_possible_ones():
    audits = ["".join(a) for n in range(7) for a in itertools.product("DIKR", repeat=n)]
    rng = random.Random(3)
    for _ in range(60):
        n = rng.randint(0, 3)
        initials, faults = ("".join(rng.choice(x) for _ in range(n)) for x in ("suau-", "--tbd"))
        found = [(done[1], a) for a in audits if (done := written(initials, faults, a))]
        assert conv.cheapest_audit(initials, faults) == min(found)


def plain_audit(initials, faults):
    """The cheapest audit by trying every edit after every turn, until nothing gets cheaper."""
    best = {"": (0, "")}
    for turn in range(len(initials) + 1):
        for _ in range(3):
            for before, (cost, audit) in list(best.items()):
                new = "a" if before == "u" else "u"
                best[new] = min(best.get(new, (cost + 2, audit + "I")), (cost + 2, audit + "I"))
        if turn == len(initials):
            return min(best[x] for x in ("", "a") if x in best)
        after = {}
        for before, (cost, audit) in best.items():
            options = [(before, cost + 3, "D")]
            if faults[turn] not in "bd":
                late, new = faults[turn] == "t", "a" if before == "u" else "u"
                options.append((new, cost + 2 + late, "R"))
                if initials[turn] == new or (initials[turn] == "s" and not before):
                    options.append((initials[turn], cost + late, "K"))
            for role, price, edit in options:
                after[role] = min(after.get(role, (price, audit + edit)), (price, audit + edit))
        best = after


def plain_report(rows):
    """What the repair of one conversation's turns should report."""
    rows = [(t, r or (" " if r is None else ""), x if x is not None else " ") for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0))
    seen, faults = set(), ""
    for _, role, text in rows:
        stripped = text.strip(" \t\n\x0b\f\r")
        faults += "b" if not stripped else "d" if (role, text) in seen else "t" if stripped[-1] not in ".!?" else "-"
        seen.add((role, text))
    initials = "".join(r[:1] if r[:1] and r[:1] in "sua" else "-" for _, r, _ in rows)
    numbers = {t for t, _, _ in rows if t is not None}
    cost, audit = plain_audit(initials, faults)
    lines, turn, last = [], 0, ""
    for edit in audit:
        if edit == "I":
            last = "assistant" if last[:1] == "u" else "user"
            lines.append(last + ":")
            continue
        if edit != "D":
            last = rows[turn][1] if edit == "K" else "assistant" if last[:1] == "u" else "user"
            lines.append(f"{last}:{rows[turn][2]}")
        turn += 1
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults.count("b"), faults.count("d"), faults.count("t"),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def test_reports_and_repaired_turns_equal_a_plain_reading(spark):
    # Turns made up for the test, with damage of every kind; conversation 0 runs over many stretches.
    rng = random.Random(8)
    rows = []
    for own in [0, None, *range(1, 400)]:
        for turn in range(3000 if own == 0 else rng.randint(1, 9)):
            role = rng.choice(["user", "assistant"]) if rng.random() < 0.3 else ("system" if rng.random() < 0.03 else ["user", "assistant"][turn % 2])
            text = rng.choice([f"Turn {turn}.", f"Turn {turn}.", f"Turn {turn} cut", "Yes!", " \n", None, "", "Why?\n "])
            rows.append((own, None if rng.random() < 0.05 else turn + 3 * (turn > 4), rng.choice([role] * 20 + [None, "tool", ""]), text, "x"))
    turns = spark.createDataFrame(rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING, place STRING").coalesce(1)
    wanted = spark.createDataFrame([(i,) for i in range(-1, 400)] + [(None,), (1,)], "conv_id BIGINT")
    reports, repaired = conv.repair_conversations(turns, wanted)
    digests = {r[0]: r[1] for r in conv.conversation_digests(repaired).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    found = {r["conv_id"]: (*r[1:], digests.get(r["conv_id"], nothing)) for r in reports.collect()}
    expected = {own: plain_report([r[1:4] for r in rows if r[0] == own]) for own in [None, *range(400)]}
    assert reports.columns == ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    assert found == {-1: (0, 0, 0, 0, 0, 0, "", nothing), **expected}


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id BIGINT, turn BIGINT, role STRING, text STRING")
    reports, repaired = conv.repair_conversations(turns)
    assert reports.count() == repaired.count() == conv.conversation_digests(repaired).count() == 0
