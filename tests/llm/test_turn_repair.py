"""Repair of conversations against all possible edits, and of long ones dealt over many partitions.

All conversations are made up for the tests, faults included.
"""

import hashlib
import itertools
import random
import re

import pytest

from cartwise.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, code string"


def made_up(conversations, rows, seed=3):
    random.seed(seed)
    texts = ["Yes.", "No!", "Why?\n", "cut off", "ended ", "", " \n", None, "Well. Then"]
    roles = ["system", "user", "user", "assistant", "assistant", "tool", None, ""]
    return [(c, None if random.random() < .1 else t, random.choice(roles), random.choice(texts) and random.choice(texts), "other")
            for c in range(conversations) for t in range(random.randint(1, rows)) if random.random() > .1]


def in_order(rows):
    def key(row):
        return row[1] is not None, row[1] or 0, row[2], row[3]
    rows = [(c, t, " " if role is None else role, " " if text is None else text) for c, t, role, text, _ in rows]
    return {c: sorted((r for r in rows if r[0] == c), key=key) for c in {r[0] for r in rows}}


def faults(rows):
    seen, out = set(), []
    for _, _, role, text in rows:
        visible = re.sub(r"[\x20\x09-\x0D]", "", text)
        out.append("blank" if not visible else "duplicate" if (role, text) in seen else
                   "truncated" if visible[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(rows):
    """The least cost and audit, and the repaired rows, out of all edits with up to two inserts at a place."""
    inserts = [((3 * n, "I" * n), roles) for n in range(3) for roles in itertools.product(["user", "assistant"], repeat=n)]
    inserts = [(cost, edits, [(role, "") for role in roles]) for (cost, edits), roles in inserts]
    steps = [inserts]
    for (_, _, role, text), fault in zip(rows, faults(rows)):
        extra = 3 if fault == "truncated" else 0
        steps.append([(4, "D", [])] + ([] if fault in ("blank", "duplicate") else [
            (extra, "K", [(role, text)]), (3 + extra, "R", [("user", text)]), (3 + extra, "R", [("assistant", text)])]))
        steps.append(inserts)
    best = None
    for chosen in itertools.product(*steps):
        kept = [row for step in chosen for row in step[2]]
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in kept)):
            found = sum(s[0] for s in chosen), "".join(s[1] for s in chosen), kept
            best = min(best or found, found, key=lambda f: f[:2])
    return best


def test_repairs_equal_the_cheapest_of_all_edits(spark):
    rows = made_up(60, 3) + [(None, 0, "user", "Hm.", None), (None, 1, "user", "Hm.", None)]
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(c,) for c in range(61)] + [(None,)], "conv_id long")
    got = {r.conv_id: r for r in turn_repair.conversation_reports(turn_repair.repair_conversations(turns), ids).collect()}
    assert len(got) == 62 and got[60].audit == "" and got[60].repaired_sha256 == hashlib.sha256().hexdigest()
    for c, ordered in in_order(rows).items():
        cost, audit, kept = cheapest(ordered)
        text = "\n".join(f"{role}:{text}" for role, text in kept)
        assert (got[c].cost, got[c].audit) == (cost, audit), ordered
        assert got[c].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        found, numbers = faults(ordered), {t for _, t, _, _ in ordered if t is not None}
        assert [got[c].blank, got[c].duplicate, got[c].truncated] == [
            found.count("blank"), found.count("duplicate"), found.count("truncated")]
        assert got[c].gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert got[c].illegal == sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(ordered, ordered[1:]))


def cheapest_of_many(rows):
    """The least cost and audit, worked out from the last row to the first for each role that may come before."""
    after = {"": "u", "s": "u", "a": "u", "u": "a"}
    best = {"": (0, ""), "a": (0, ""), "u": (3, "I"), "s": (6, "II")}
    for (_, _, role, _), fault in [*zip(rows, faults(rows))][::-1]:
        extra, here = 3 if fault == "truncated" else 0, {}
        for last, needed in after.items():
            options = [(4, "D", last)]
            if fault not in ("blank", "duplicate"):
                options.append((3 + extra, "R", needed))
                if role[:1] and (role[:1] == needed or role[:1] == "s" and last == ""):
                    options.append((extra, "K", role[:1]))
            here[last] = min((cost + best[to][0], edit + best[to][1]) for cost, edit, to in options)
        for _ in range(3):
            here = {last: min(found, (3 + here[after[last]][0], "I" + here[after[last]][1])) for last, found in here.items()}
        best = here
    return best[""]


@pytest.mark.parametrize("size", [100, 1000])
def test_long_conversations_are_stitched_together(spark, monkeypatch, size):
    rows = made_up(2, 400, seed=size) + [(5, t, "user" if t % 2 else "assistant", f"{t}.", None) for t in range(300)]
    rows += [(7, None, "user", "Again and again.", None)] * 200
    turns = spark.createDataFrame(rows, SCHEMA)
    monkeypatch.setattr(turn_repair, "PARTITION", size)
    edits = turn_repair.repair_conversations(turns)
    assert edits.select("part").distinct().count() > 4
    got = {r.conv_id: (r.cost, r.audit) for r in turn_repair.conversation_reports(edits, turns).collect()}
    assert got == {c: cheapest_of_many(ordered) for c, ordered in in_order(rows).items()}


def test_no_conversations(spark):
    assert turn_repair.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
