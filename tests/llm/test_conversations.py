"""Repairs against all edit sequences, on turns made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from mlworks.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, copies int"
VALID = re.compile("(s?(ua)+)?")


def plain_faults(turns):
    seen, faults = set(), []
    for role, text in turns:
        end = text.strip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else
                      "" if end in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def plain_repair(turns):
    """Try every edit at every turn, keeping the least (cost, audit) of each repaired role sequence's state."""
    faults = plain_faults(turns)

    def moves(states):
        out = dict(states)
        for _ in range(3):  # inserts before the next turn
            for roles, (cost, audit, lines) in list(out.items()):
                for role in ("user", "assistant"):
                    new = (cost + 2, audit + "I", (*lines, role + ":"))
                    key = roles + role[0]
                    if VALID.fullmatch(key) or VALID.fullmatch(key + "a"):
                        out[key] = min(out.get(key, new), new)
        return out

    states = {"": (0, "", ())}
    for (role, text), fault in zip(turns, faults):
        after = {}
        for roles, (cost, audit, lines) in moves(states).items():
            options = [(roles, (cost + 3, audit + "D", lines))]
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                options.append((roles + (role[:1] or "?"), (cost + more, audit + "K", (*lines, f"{role}:{text}"))))
                options += [(roles + new[0], (cost + 2 + more, audit + "R", (*lines, f"{new}:{text}"))) for new in ("user", "assistant")]
            for key, found in options:
                if any(VALID.fullmatch(key + rest) for rest in ("", "a", "ua")):
                    after[key] = min(after.get(key, found), found)
        states = after
    return min(v for k, v in moves(states).items() if VALID.fullmatch(k))


def invented(seed, n):
    rng = random.Random(seed)
    texts = ["Yes.", "Why?", "cut off", " ", "", "Done! \n", "No way", "É.", "Yes.\xa0"]
    return [(i, rng.choice([None, turn, turn, turn // 2]), rng.choice(["user", "assistant", "system", "tool", "", None, "user"]),
             rng.choice([*texts, f"Number {turn}.", f"Number {turn}.", f"open {turn}", None]), 1)
            for i in range(n) for turn in range(rng.randrange(0, 7))]


def test_reports_equal_all_edits(spark):
    rows = invented(5, 150)
    known = spark.range(160).withColumnRenamed("id", "conv_id")
    got = {r.conv_id: r for r in conversations.repair_reports(spark.createDataFrame(rows, SCHEMA), known).collect()}
    assert set(got) == set(range(160))
    for i, found in got.items():
        own = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for c, t, r, x, _ in rows if c == i))
        turns = [(r, x) for *_, r, x in own]
        numbers = {t for known, t, *_ in own if known}
        cost, audit, lines = plain_repair(turns)
        faults = plain_faults(turns)
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        assert tuple(found)[1:] == (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost,
                                    audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repaired_turns_are_whole(spark):
    frame = spark.createDataFrame(invented(6, 60), SCHEMA)
    digests = {r.conv_id: r.repaired_sha256 for r in conversations.repair_reports(frame).collect()}
    repaired: dict = {i: [] for i in digests}
    for r in sorted(conversations.repaired_turns(frame).collect(), key=lambda r: (r.conv_id, r.place)):
        assert r.place == len(repaired[r.conv_id])
        repaired[r.conv_id].append(r)
    for i, turns in repaired.items():
        assert VALID.fullmatch("".join(t.role[0] for t in turns))
        assert hashlib.sha256("\n".join(f"{t.role}:{t.text}" for t in turns).encode()).hexdigest() == digests[i]


def test_long_conversation_and_empty_table(spark, monkeypatch):
    monkeypatch.setattr(conversations, "HELD_BYTES", 1000)
    rows = [(1, n, "user" if n % 2 == 0 else "assistant", f"{n} " + "long " * 50 + ".", 1) for n in range(5000)]
    rows[2500:2501] = []
    found = conversations.repair_reports(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.gaps, r.cost, len(r.audit), r.audit[:2]) for r in found] == [(1, 2, 5000, "KK")]
    assert conversations.repair_reports(spark.createDataFrame([], SCHEMA)).collect() == []
    alone = conversations.repair_reports(spark.createDataFrame([(None, None, None, None, 1)], SCHEMA)).collect()
    assert [tuple(r)[:8] for r in alone] == [(None, 0, 1, 0, 0, 0, 3, "D")]
