"""Periodic stretches of words against a search by every period."""

from __future__ import annotations

import random
import re

import pytest

from crashlake.llm.periodic_runs import collapse_runs, summarize_runs


def runs_by_period(words: list[str]) -> dict[tuple[int, int], int]:
    found = {}
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - q:
            stop = at
            while stop < len(words) - q and words[stop] == words[stop + q]:
                stop += 1
            if stop > at and stop - at + q >= max(6, 4 * q):
                found.setdefault((at, stop - at + q), q)
            at = max(stop, at + 1)
    return found


@pytest.fixture(scope="module")
def texts():
    """Made up of a few words, repeated in many ways."""
    rng = random.Random(5)
    out = [None, "", " \t\n", "one", "a " * 5, "a " * 6, "a " * 5000, "x " + "a b c " * 900 + "a b", "a\nb\ta  b a b a b a"]
    for _ in range(400):
        words = []
        while len(words) < rng.choice([5, 40, 120]):
            part = rng.choices("abcde"[: rng.choice([1, 2, 5])], k=rng.randint(1, 7))
            words += (part * rng.choice([1, 4, 9]))[: rng.randint(1, 60)]
        out.append(" ".join(words))
    return out + out[-3:]


def test_runs_and_collapsed_texts(spark, texts):
    rows = [(None if i == 20 else i // 2, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(3)
    got = sorted((str(r.doc_id), r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect())
    want, total = [], 0
    for key, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = sorted((start, length, q) for (start, length), q in runs_by_period(words).items())
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        want.append((str(key), len(words), runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
        total += len(runs)
    assert got == sorted(want) and total > 300


def test_summary_names_the_longest_run(spark):
    rows = [(1, "a a a a a a x b c b c b c b c b"), (2, "b b b b b b y a a a a a a"), (3, None)]
    got = {r.doc_id: r for r in summarize_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert tuple(got[1])[1:6] == (2, 7, 9, 2, 4500)
    assert tuple(got[2])[1:6] == (2, 0, 6, 1, 6000)
    assert tuple(got[3])[1:6] == (0, None, None, None, None) and got[3].runs_sha256 == got[3].collapsed_sha256


def test_empty_table(spark):
    assert summarize_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
