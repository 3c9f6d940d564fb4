"""Stretches of a text in which the same words come round again and again.

A run is a stretch of words that repeats with some period and that no word
beside it prolongs.  Two places of a text whose following words agree, and
whose words before and after that agreement differ, are a maximal pair.  If the
places lie close enough together, the agreement overlaps itself and the pair
spans exactly one run.  Maximal pairs come from the tree of LCP intervals,
bottom up: each node lists its places in order with the class of the word to
their left, and the shorter list is sorted into the longer one.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlake.llm.words import SPACED, Words, blocks, mixed

#: A run holds its period at least this often, and has at least so many words.
REPEATS, LEAST_WORDS = 4, 6
#: Two places of a run agree in at least so many words.
SHARED = LEAST_WORDS - 1


def sorted_suffixes(word: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in an order that puts those with longer common beginnings
    together, and how many words each shares with the one before it.

    ``word`` numbers the words so that different texts share no number, and
    ``end`` is where the text of each word ends.  Ranks by 1, 2, 4, ... words
    are refined only where several suffixes still agree.
    """
    n = len(word)
    order = np.argsort(word, kind="stable")
    slots = np.arange(n)  # places in the order that are not settled yet
    head = np.append(True, word[order][1:] != word[order][:-1])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(head, slots, 0))
    ranks, width = [rank.copy()], 1
    while True:
        alone = head & np.append(head[1:], True)
        slots = slots[~alone]
        if not len(slots):
            break
        at = order[slots]
        then = at + width
        key = rank[at] * (n + 1) + np.where(then < end[at], rank[np.minimum(then, n - 1)] + 1, 0)
        by = np.argsort(key, kind="stable")
        order[slots] = at[by]
        head = np.append(True, key[by][1:] != key[by][:-1])
        rank[order[slots]] = np.maximum.accumulate(np.where(head, slots, 0))
        ranks.append(rank.copy())
        width *= 2
    shared = np.zeros(n, np.int64)
    a, b = order[:-1], order[1:]
    open_ = np.flatnonzero(ranks[0][a] == ranks[0][b])
    a, b, common = a[open_], b[open_], np.zeros(len(open_), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        i, j = a + common, b + common
        inside = (i < end[a]) & (j < end[b])
        equal = inside & (ranks[level][np.minimum(i, n - 1)] == ranks[level][np.minimum(j, n - 1)])
        common += equal * (1 << level)
    shared[open_ + 1] = common
    return order, shared


def maximal_pairs(places: list[int], shared: list[int], left: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``(place, distance, words in common)`` of neighbouring places in a node
    that are close enough for a run.

    ``places`` are suffixes in order, ``shared[k]`` the words that ``places[k]``
    has in common with the next, 0 for the last.  The places of a run lie next
    to each other in their node, so only neighbours are paired.
    """
    def join(one: tuple[list, list], two: tuple[list, list], depth: int) -> Iterator[tuple[int, int, int]]:
        (into, classes), (places, lefts) = one, two
        last = None
        for place, own in zip(places, lefts):
            at = bisect_left(into, place)
            if at and into[at - 1] != last:  # the same child's places agree in more words
                before = place - into[at - 1]
                if (REPEATS - 1) * before <= depth and classes[at - 1] != own:
                    yield into[at - 1], before, depth
            if at < len(into):
                after = into[at] - place
                if (REPEATS - 1) * after <= depth and classes[at] != own:
                    yield place, after, depth
            into.insert(at, place)
            classes.insert(at, own)
            last = place

    nodes: list[tuple[int, tuple[list, list]]] = []
    for place, depth in zip(places, shared):
        node = ([place], [left[place]])
        while nodes and nodes[-1][0] >= depth and nodes[-1][0]:
            level, other = nodes.pop()
            if len(other[0]) < len(node[0]):
                node, other = other, node
            yield from join(other, node, level)
            node = other
        nodes.append((depth, node))


def find_runs(words: Words) -> np.ndarray:
    """All runs of a block of texts: rows of text, first word in the text,
    length and period, in order."""
    none = np.empty((0, 4), np.int64)
    # Only texts that hold some words twice can have a run.
    at, h = words.windows(SHARED)
    text = words.row[at]
    keys = mixed(h + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    by = np.argsort(keys)
    again = np.zeros(len(words.first) - 1, bool)
    again[text[by[1:]][keys[by][1:] == keys[by][:-1]]] = True
    chosen = np.flatnonzero(again[words.row])
    if not len(chosen):
        return none
    text = words.row[chosen]
    start = np.searchsorted(text, np.arange(len(again)))
    _, word = np.unique(mixed(words.hashes[chosen] + text.astype(np.uint64)), return_inverse=True)
    order, shared = sorted_suffixes(word, np.searchsorted(text, text, side="right"))

    # Nodes of at least SHARED words, and of those the ones with two places
    # near enough for the longest agreement in them.
    group = np.cumsum(shared < SHARED)
    by = np.lexsort([order, group])
    near = np.full(group[-1] + 1, len(order))
    same = group[by][1:] == group[by][:-1]
    np.minimum.at(near, group[by][1:][same], np.diff(order[by])[same])
    most = np.zeros(group[-1] + 1, np.int64)
    np.maximum.at(most, group, np.where(shared >= SHARED, shared, 0))
    slots = np.flatnonzero(((REPEATS - 1) * near <= most)[group])
    if not len(slots):
        return none
    following = np.where(shared >= SHARED, shared, 0)
    following = np.append(following[1:], 0)[slots]
    left = np.append(-1, word[:-1])
    left[start[again]] = -1
    found = np.array(list(maximal_pairs(order[slots].tolist(), following.tolist(), left.tolist())), np.int64).reshape(-1, 3)
    place, period, depth = found[found[:, 1] + found[:, 2] >= LEAST_WORDS].T
    runs = np.stack([text[place], place - start[text[place]], depth + period, period], axis=1)
    # A multiple of the period spans the same words: the smallest one counts.
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[np.append(True, (runs[1:, :3] != runs[:-1, :3]).any(axis=1))] if len(runs) else runs


def collapse_runs(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, ``n_words``, ``runs`` (start, length and period in
    words, by start and then period) and ``collapsed``: the words joined by one
    space, with each run cut down to its first period.

    Each row is judged alone, so keys may be null or repeat.  A null or empty
    text has no words and no runs.
    """
    run = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])
    schema = T.StructType([*docs.select(*keep).schema, T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(run)),
                           T.StructField("collapsed", T.StringType())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            words = Words(block[text], SPACED)
            runs = find_runs(words)
            runs = runs[np.lexsort([runs[:, 3], runs[:, 1], runs[:, 0]])]
            gone = np.zeros(len(words) + 1, np.int64)
            first = words.first[runs[:, 0]] + runs[:, 1]
            np.add.at(gone, first + runs[:, 3], 1)
            np.add.at(gone, first + runs[:, 2], -1)
            offsets = np.searchsorted(runs[:, 0], np.arange(len(block) + 1)).astype(np.int32)
            rows = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], names=run.names)
            yield pa.RecordBatch.from_arrays(
                [*(block[c] for c in keep), pa.array(np.diff(words.first)), pa.ListArray.from_arrays(pa.array(offsets), rows),
                 pa.array(words.joined(np.cumsum(gone)[:-1] == 0), pa.string())], names=schema.names)

    return docs.select(*dict.fromkeys([*keep, text])).mapInArrow(collapse, schema)


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all
    runs and of the collapsed text."""
    longest = F.array_sort("runs", lambda a, b: F.when(a["length"] != b["length"], b["length"] - a["length"]).when(
        a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"]).cast("int"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(docs).withColumn("longest", F.get(longest, F.lit(0))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.*",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
