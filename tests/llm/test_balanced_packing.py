"""Cost-balanced packing: whole documents come back, without any padding."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from crashlake.llm import balanced_packing
from crashlake.llm.balanced_packing import balance, pack_balanced, rooms, training_cost


@pytest.mark.parametrize("pool_bytes", [1 << 20, 3000])
def test_round_trip_without_padding(spark, monkeypatch, pool_bytes):
    """Texts, keys and the clashing columns are made up."""
    monkeypatch.setattr(balanced_packing, "POOL_BYTES", pool_bytes)
    rng = random.Random(2)
    vocabulary = ["river", "stone", "window", "Garten", "42", "naïve", "a-b"]
    texts = [None, "", " ", "one"] + [" ".join(rng.choices(vocabulary, k=rng.choice([1, 30, 200]))) for _ in range(150)]
    rows = [(None if i % 9 == 0 else i // 2, t, "x", -1) for i, t in enumerate(texts + texts[-5:])]
    path = os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json"
    frame = spark.createDataFrame(rows, "doc_id long, text string, start string, pool int").repartition(3)
    pieces = pack_balanced(frame, path, capacity=64).collect()

    plain = Tokenizer.from_file(path)
    want, got, places = defaultdict(list), defaultdict(list), defaultdict(list)
    for key, text, *_ in rows:
        want[key] += plain.encode(text or "", add_special_tokens=False).ids + [2]
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length and p.start + p.length <= p.doc_tokens
        got[p.doc_id] += ids
        places[p.sequence_id].append((p.offset, p.length))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}
    for key, text in [(r[0], r[1]) for r in rows if sum(x[0] == r[0] for x in rows) == 1]:
        own = sorted((p.start, np.frombuffer(p.ids, "<u4").tolist()) for p in pieces if p.doc_id == key)
        assert sum((ids for _, ids in own), []) == plain.encode(text or "", add_special_tokens=False).ids + [2]
    for at in places.values():
        at.sort()
        total = sum(n for _, n in at)
        assert [o for o, _ in at] == np.cumsum([0, *(n for _, n in at)])[:-1].tolist()
        assert total <= 64 and total & (total - 1) == 0


def test_costs_are_balanced():
    lengths = np.minimum(np.random.default_rng(1).lognormal(5.5, 1.2, 20000).astype(int) + 1, 4096)
    pieces = np.array(balance(lengths, 4096))
    cost = np.bincount(pieces[:, 3], training_cost(pieces[:, 2]))
    full = np.bincount(pieces[:, 3], pieces[:, 2]) == 4096
    in_order = np.add.reduceat(training_cost(lengths), np.flatnonzero(np.diff(np.cumsum(lengths) // 4096, prepend=-1)))
    assert cost[full].std() < 0.5 * in_order.std()
    assert len(pieces) <= 1.05 * len(lengths)  # few documents are cut
    assert rooms(2 * 64 + 37, 64).tolist() == [64, 64, 32, 4, 1] and len(rooms(0, 64)) == 0


def test_empty_table(spark):
    path = os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json"
    assert pack_balanced(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
