"""Conversation repair against a search through all edits.

All conversations here are made up, and damaged on purpose.
"""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from crashlake.llm.conversation_repair import repair_conversations, summarize_repairs


def row_faults(rows: list[tuple[str, str]]) -> list[str]:
    out, seen = [], set()
    for role, text in rows:
        body = text.strip(" \t\n\r\v\f")
        out.append("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def search(rows: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cheapest edits first, by a queue of (cost, audit, roles so far, text)."""
    faults = row_faults(rows)
    queue, done = [(0, "", "", 0, ())], set()
    while queue:
        cost, audit, roles, at, text = heapq.heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(text)
        state = (at, "" if not roles else roles[-1])
        if state in done:
            continue
        done.add(state)
        moves = [(5, "I", r, f"{n}:", at) for r, n in (("u", "user"), ("a", "assistant"))]
        if at < len(rows):
            role, body = rows[at]
            moves.append((2, "D", "", None, at + 1))
            if faults[at] in ("", "truncated"):
                more = 5 * (faults[at] == "truncated")
                moves.append((more, "K", role[:1] or "?", f"{role}:{body}", at + 1))
                moves += [(more + 1, "R", r, f"{n}:{body}", at + 1) for r, n in (("u", "user"), ("a", "assistant"))]
        for price, edit, r, line, to in moves:
            if re.fullmatch("(s?(ua)*u?)?", roles + r):
                heapq.heappush(queue, (cost + price, audit + edit, roles + r, to, text + ((line,) if line is not None else ())))


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(3)
    out = {}
    for key in range(400):
        role = lambda i: rng.choice(["user", "assistant"][:: 1 if i % 2 else -1] * 3 + ["system", "tool", None, "assistant", ""]) if rng.random() < 0.3 else ["assistant", "user"][i % 2]
        out[None if key == 7 else key] = [
            (rng.choice([None, i, i, i + 2]), role(i), rng.choice(["Fine.", "Why?", f"Text {i}.", f"Text {i}", f"No {i}!\n", "", " \t", None]))
            for i in range(1, rng.choice([1, 2, 5, 9, 14]) + 1)]
    return out


def test_cheapest_repairs(spark, conversations):
    rows = [(key, *r, "x") for key, own in conversations.items() for r in own]
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, row string").repartition(3)
    asked = spark.createDataFrame([(key,) for key in [*conversations, 9999]], "conv_id long")
    got = {r.conv_id: r for r in summarize_repairs(frame, asked).collect()}
    assert len(got) == len(conversations) + 1
    for key, own in conversations.items():
        own = sorted(((-1 if t is None else t, " " if r is None else r, " " if x is None else x) for t, r, x in own))
        texts = [r[1:] for r in own]
        cost, audit, text = search(texts)
        faults, turns = row_faults(texts), {t for t, *_ in own} - {-1}
        roles = [r[:1] for r, _ in texts]
        want = (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
                sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, audit, hashlib.sha256(text.encode()).hexdigest())
        assert tuple(got[key])[1:] == want, texts
    assert tuple(got[9999])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_repaired_messages(spark):
    rows = [(1, 0, "assistant", "Hello."), (1, 1, "tool", "Hi."), (1, 2, "assistant", "Bye."), (1, 3, "assistant", ""), (2, 0, "user", "")]
    got = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).orderBy("conv_id", "place").collect()
    assert [tuple(r) for r in got] == [(1, 0, "user", "Hi.", "R"), (1, 1, "assistant", "Bye.", "K")]


def test_long_conversation_and_empty_table(spark):
    long = spark.range(60000).selectExpr("5L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(id, '.') as text")
    found = summarize_repairs(long).first()
    assert (found.cost, found.audit) == (0, "K" * 60000)
    assert summarize_repairs(long.limit(0)).count() == 0
