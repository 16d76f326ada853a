"""Repaired conversations against a search over all edits. All turns are made up for the tests."""

import hashlib
import itertools
import random

from delaylab.llm.conversation_repair import repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, id string, step int, fault string, edits int"
SPACE = " \t\n\v\f\r"


def _frame(spark, rows):
    return spark.createDataFrame([(*row, "x", 1, None, 3) for row in rows], SCHEMA).repartition(3)


def _is_good(roles: str) -> bool:
    rest = roles[1:] if roles[:1] == "s" else roles
    return not roles or (rest and rest == "ua" * (len(rest) // 2))


def _cheapest(turns):
    """(cost, letters, repaired turns) of the cheapest edits, found by trying all with up to two insertions between turns."""
    found = []
    inserts = [()] + [(r,) for r in ("user", "assistant")] + [("user", "assistant"), ("assistant", "user")]
    for edits in itertools.product(*[_ways(*t) for t in turns]):
        if found and sum(e[0] for e in edits) > min(f[0] for f in found):
            continue
        for between in itertools.product(inserts, repeat=len(turns) + 1):
            cost, letters, out = sum(e[0] for e in edits) + 2 * sum(map(len, between)), "", []
            for i, new in enumerate(between):
                letters += "I" * len(new)
                out += [(role, "") for role in new]
                if i < len(edits):
                    letters += edits[i][1]
                    out += edits[i][2]
            if _is_good("".join(role[:1] or "-" for role, _ in out)):
                found.append((cost, letters, out))
    return min(found, key=lambda f: f[:2])


def _ways(role, text, fault):
    ways = [(3, "D", [])]
    if fault not in ("blank", "duplicate"):
        extra = fault == "truncated"
        ways += [(extra, "K", [(role, text)])] + [(2 + extra, "R", [(r, text)]) for r in ("user", "assistant")]
    return ways


def _expected(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    turns, seen = [], set()
    for _, role, text in rows:
        role, text = role or "", text or ""
        said = text.strip(SPACE)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {r[0] for r in rows if r[0] is not None}
    cost, audit, out = _cheapest(turns)
    initials = [t[0][:1] for t in turns]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{f: sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), "cost": cost, "audit": audit,
        "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest(),
    }


def test_matches_a_search_over_all_edits(spark):
    r = random.Random(11)
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["Yes.", "No", "Why? \n", " \t", "", None, "x" * 50_000 + "!", "é…"]
    rows = []
    for conversation in [None, *range(30)]:
        for turn in range(r.randint(1, 4)):
            rows.append((conversation, r.choice([turn, turn, None, turn + 3]), r.choice(roles), r.choice(texts)))
    found = {row.conv_id: row.asDict() for row in repair_report(_frame(spark, rows)).collect()}
    assert set(found) == {row[0] for row in rows}
    for conversation, report in found.items():
        report.pop("conv_id")
        assert report == _expected([row[1:] for row in rows if row[0] == conversation]), conversation


def test_costs_are_carried_across_arrow_batches(spark):
    """A conversation of 30,000 turns, three Arrow batches, without every hundredth turn."""
    rows = spark.range(30_000).where("id % 100 != 50").selectExpr("7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat(id, '.') AS text")
    report = repair_report(rows).first()
    assert (report.gaps, report.illegal, report.cost) == (300, 300, 600)
    assert report.audit == ("K" * 50 + "I" + "K" * 49) * 300


def test_steps_hold_the_repaired_turns(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Hello."), (1, 2, "user", "Bye.")]
    steps = sorted(repair_conversations(_frame(spark, rows)).collect(), key=lambda s: s.step)
    assert [(s.edit, s.role, s.text) for s in steps] == [
        ("K", "user", "Hi."), ("I", "assistant", ""), ("K", "user", "Hello."), ("R", "assistant", "Bye."),
    ]


def test_empty_table(spark):
    assert repair_report(_frame(spark, [])).count() == 0
