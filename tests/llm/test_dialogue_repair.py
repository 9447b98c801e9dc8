"""Dialogue repair against an exhaustive search over all edits. All dialogues are made up for the tests."""

import hashlib
import random
import re

import pytest

from tenantwatch.llm import dialogue_repair, queries

ROLES = {"u": "user", "a": "assistant"}


def cheapest(rows):
    """(cost, audit, repaired lines) by trying all edits of ``rows``: (role, text, must go, truncated)."""
    best = {(0, ""): (0, "", ())}  # (row, initials so far) -> cheapest
    for i in range(len(rows) + 1):
        states = [k for k in best if k[0] == i]
        for _ in range(2):  # up to two inserts in one place
            for _, sofar in list(states):
                for r in "ua":
                    offer(best, states, (i, shorten(sofar + r)), best[i, sofar], 3, "I", f"{ROLES[r]}:")
        if i == len(rows):
            break
        role, text, gone, cut = rows[i]
        for _, sofar in states:
            offer(best, [], (i + 1, sofar), best[i, sofar], 4, "D", None)
            if not gone:
                offer(best, [], (i + 1, shorten(sofar + (role[:1] or "?"))), best[i, sofar], 3 * cut, "K", f"{role}:{text}")
                for r in "ua":
                    offer(best, [], (i + 1, shorten(sofar + r)), best[i, sofar], 3 + 3 * cut, "R", f"{ROLES[r]}:{text}")
    return min(v for (i, sofar), v in best.items() if i == len(rows) and re.fullmatch("(s?(ua)+)?", sofar))


def shorten(initials):
    """Initials with the same future: a pair after a pair adds nothing."""
    return re.sub("^(s?ua)(ua)+", r"\1", initials)


def offer(best, states, key, sofar, cost, edit, line):
    if not re.fullmatch("s?(ua)*u?", key[1]):
        return
    new = (sofar[0] + cost, sofar[1] + edit, sofar[2] + ((line,) if line is not None else ()))
    if key not in best or new < best[key]:
        if key not in best:
            states.append(key)
        best[key] = new


def expected(turns):
    rows = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in turns))
    seen, marked, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, _, role, text in rows:
        bare = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        marked.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
    known = [t for t, _, _ in turns if t is not None]
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    initials = [r[2][:1] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit, lines = cheapest(marked)
    return (gaps, *counts.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def dialogue(r, length):
    texts = ["Yes.", "No!", "well", "", " \n", "Why?", "é", "so."] + [f"t{i}." for i in range(40)]
    return [(r.choice([None, *range(length)]), r.choice(["user", "assistant", "user", "assistant", "system", "", None]), r.choice([None, *texts])) for _ in range(length)]


@pytest.mark.parametrize("bits", [1, 12])
def test_repairs_match_an_exhaustive_search(spark, monkeypatch, bits):
    monkeypatch.setattr(dialogue_repair, "CHUNK_BITS", bits)  # with 1, chunks of two rows
    r = random.Random(bits)
    dialogues = {i: dialogue(r, r.randint(1, 9)) for i in range(60)} | {100 + i: dialogue(r, 60) for i in range(3)}
    dialogues[200] = [(0, "user", "Hi."), *[(k, "user", "Hi.") for k in range(1, 20)], (30, "assistant", "Yes.")]  # chunks of deleted rows alone
    dialogues[201] = [(0, "user", "Hi.")] * 20
    rows = [(i, *turn, "x") for i, turns in dialogues.items() for turn in turns]
    r.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(3)
    ids = spark.createDataFrame([(i,) for i in [*dialogues, 999]], "conv_id long")
    found = {row[0]: tuple(row)[1:] for row in queries.repaired_dialogues(table, ids).collect()}
    assert found.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    for i, turns in dialogues.items():
        assert found[i] == expected(turns), (i, turns)


def test_no_dialogues(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    repaired = dialogue_repair.repair_dialogues(none)
    assert repaired.audits.count() == repaired.turns.count() == queries.repaired_dialogues(none, none.select("conv_id")).count() == 0
