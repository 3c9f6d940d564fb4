"""Removal of word passages that another document has already.

Every document is cut into blocks of seven words that don't overlap; any
repeat of thirteen words holds one of them whole.  All rolling windows of the
same length are looked up among the blocks, and only around the hits are runs
of thirteen words compared, which grows them to the longest exact repeats.

Windows travel as packed arrays of hashes, one for each group of texts and
range of hashes.  A window that many texts of a group share travels once, so a
passage in a third of all documents overloads no task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlake.llm.tables import documents, stored, text_bytes
from crashlake.llm.words import SPACED, Words, blocks

#: Words of a repeat, and of a block: a repeat always spans a whole block.
REPEAT, ANCHOR = 13, 7
#: Text whose windows one task compares, and text whose windows go together.
RANGE_BYTES, SENT_BYTES = 10 << 20, 4 << 20

_PACKED = "range int, hashes binary, keys binary, places binary"
_SPANS = "key long, spans binary"


def _planes(values: np.ndarray, size: int) -> bytes:
    """The low ``size`` bytes of numbers, all first bytes first: equal high
    bytes then compress to nothing."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes()


def _numbers(data: bytes, size: int) -> np.ndarray:
    out = np.zeros((len(data) // size, 8), np.uint8)
    out[:, :size] = np.frombuffer(data, np.uint8).reshape(size, -1).T
    return out.view("<u8").ravel()


def _pack(ranges: np.ndarray, hashes: np.ndarray, keys: np.ndarray, places: np.ndarray, size: int) -> pa.RecordBatch:
    order = np.argsort(ranges, kind="stable")
    cuts = np.flatnonzero(np.diff(ranges[order])) + 1
    groups = np.split(order, cuts) if len(order) else []
    return pa.RecordBatch.from_arrays([
        pa.array([ranges[g[0]] for g in groups], pa.int32()),
        pa.array([_planes(hashes[g], size) for g in groups], pa.binary()),
        pa.array([_planes(np.diff(keys[g], prepend=0), 8) for g in groups], pa.binary()),
        pa.array([_planes(np.diff(places[g], prepend=0), 8) for g in groups], pa.binary()),
    ], names=["range", "hashes", "keys", "places"])


def _settle(sent: DataFrame, size: int, decide: Callable[..., np.ndarray], ranges: int) -> DataFrame:
    """Decide over all windows of a hash at once; returns the chosen places of
    each key as sorted (first, last + 1) pairs."""
    settled = (1 << 8 * size) - 1  # the mark of windows decided before they were sent

    def choose(table: pa.Table) -> pa.Table:
        rows = [(_numbers(h, size), np.cumsum(_numbers(k, 8).view(np.int64)), np.cumsum(_numbers(p, 8).view(np.int64)))
                for h, k, p in zip(*(table[c].to_pylist() for c in ("hashes", "keys", "places")))]
        h, keys, places = (np.concatenate([r[i] for r in rows]) for i in range(3))
        source = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
        chosen = h == settled
        open_ = np.flatnonzero(~chosen)
        open_ = open_[np.argsort(h[open_] >> np.uint64(1), kind="stable")]
        if len(open_):
            same = h[open_] >> np.uint64(1)
            first = np.flatnonzero(np.append(True, same[1:] != same[:-1]))
            chosen[open_] = decide(first, np.diff(np.append(first, len(open_))), h[open_], keys[open_], source[open_])
        keys, places = keys[chosen], places[chosen]
        order = np.lexsort([places, keys])  # small steps compress well
        keys, places = keys[order], places[order]
        packed = _pack((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % ranges, np.zeros(len(keys), np.uint64), keys, places, 1)
        return pa.Table.from_batches([packed])

    def join(table: pa.Table) -> pa.Table:
        keys, places = (np.concatenate([np.cumsum(_numbers(x, 8).view(np.int64)) for x in table[c].to_pylist()]) for c in ("keys", "places"))
        order = np.lexsort([places, keys])
        keys, places = keys[order], places[order]
        head = np.append(True, (keys[1:] != keys[:-1]) | (places[1:] > places[:-1] + 1))
        start, stop = places[head], places[np.append(head[1:], True)] + 1
        own = keys[head]
        first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        spans = np.stack([start, stop], axis=1).astype("<i8")
        return pa.table({"key": pa.array(own[first]), "spans": pa.array([s.tobytes() for s in np.split(spans, first[1:])], pa.binary())})

    return sent.groupBy("range").applyInArrow(choose, _PACKED).groupBy("range").applyInArrow(join, _SPANS)


def _groups(h: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal hashes together, where each begins in it,
    and the group of each entry of the order."""
    order = np.argsort(h, kind="stable")
    head = np.append(True, h[order][1:] != h[order][:-1]) if len(h) else np.empty(0, bool)
    return order, np.flatnonzero(head), np.cumsum(head) - 1


def anchored_places(docs: DataFrame, ranges: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Windows of ``ANCHOR`` words that equal a block of another document."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text, SENT_BYTES):
            words = Words(block[text], SPACED)
            at, h = words.windows(ANCHOR)
            row = words.row[at]
            keys, places = block[key].to_numpy(zero_copy_only=False)[row], at - words.first[row]
            aligned = places % ANCHOR == 0
            order, first, group = _groups(h, keys)
            if not len(order):
                continue
            of = row[order]
            shared = (np.minimum.reduceat(of, first) != np.maximum.reduceat(of, first))[group]
            # Windows that texts of this block share are settled; one of them
            # goes on, a block if there is one, to meet those of other texts.
            lead = np.zeros(len(order), bool)
            best = np.maximum.reduceat(np.where(aligned[order], len(order), 0) - np.arange(len(order)), first)
            lead[np.where(best > 0, len(order) - best, -best)] = True
            open_ = np.sort(order[~shared | lead])
            done = np.sort(order[shared])
            value = (h >> np.uint64(32)) & np.uint64(0x7FFFFFFE) | aligned
            yield _pack(np.concatenate([h[open_] % np.uint64(ranges), (keys[done] % ranges).astype(np.uint64)]).astype(np.int64),
                        np.concatenate([value[open_], np.full(len(done), 0xFFFFFFFF, np.uint64)]),
                        np.concatenate([keys[open_], keys[done]]), np.concatenate([places[open_], places[done]]), 4)

    def decide(first, size, h, keys, source):
        block = np.maximum.reduceat(h & np.uint64(1), first) > 0
        several = np.minimum.reduceat(source, first) != np.maximum.reduceat(source, first)
        return np.repeat(block & several, size)

    return _settle(docs.select(key, text).mapInArrow(send, _PACKED), 4, decide, ranges)


def repeated_places(docs: DataFrame, ranges: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Where runs of ``REPEAT`` words begin that a smaller key has too, looking
    only around the anchors in the column ``spans``."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text, SENT_BYTES):
            words = Words(block[text], SPACED)
            near = np.zeros(len(words) + 1, np.int32)
            for i, spans in enumerate(block["spans"].to_pylist()):
                start, stop = np.frombuffer(spans, "<i8").reshape(-1, 2).T
                np.add.at(near, words.first[i] + np.maximum(start - (REPEAT - ANCHOR), 0), 1)
                np.add.at(near, np.minimum(words.first[i] + stop, words.first[i + 1]), -1)
            at, h = words.windows(REPEAT)
            ok = np.cumsum(near)[at] > 0
            at, h = at[ok], h[ok] & ~np.uint64(1)
            row = words.row[at]
            keys, places = block[key].to_numpy(zero_copy_only=False)[row], at - words.first[row]
            order, first, group = _groups(h, keys)
            if not len(order):
                continue
            least = np.minimum.reduceat(keys[order], first)[group]
            later = keys[order] > least
            open_, done = np.sort(order[~later]), np.sort(order[later])
            yield _pack(np.concatenate([(h[open_] >> np.uint64(8)) % np.uint64(ranges), (keys[done] % ranges).astype(np.uint64)]).astype(np.int64),
                        np.concatenate([h[open_], np.full(len(done), 0xFFFFFFFFFFFFFFFF, np.uint64)]),
                        np.concatenate([keys[open_], keys[done]]), np.concatenate([places[open_], places[done]]), 8)

    def decide(first, size, h, keys, source):
        return keys > np.repeat(np.minimum.reduceat(keys, first), size)

    return _settle(docs.select(key, text, "spans").mapInArrow(send, _PACKED), 8, decide, ranges)


def drop_repeated_words(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_words``, ``n_removed`` and ``kept``: the words left, joined
    by one space.

    A word goes if it lies in a run of thirteen words that also stands in a
    document with a smaller key.  Keys are whole numbers; rows with the same
    key are copies of one document.  Rows without a key lose nothing, and a
    null text has no words.
    """
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("content"))
    ranges = max(1, text_bytes(docs, "content") // RANGE_BYTES)
    named = docs.filter("key is not null")
    anchors = stored(anchored_places(named, ranges, "content", "key"), "anchors")
    # Both joins shuffle the same texts by the same key, so Spark does it once.
    # It sees that only if both sides rename the same columns, hence "content":
    # an alias that keeps its name is dropped from one side.
    # The tables of places grow with the corpus and are never broadcast.
    found = repeated_places(named.join(anchors.hint("merge"), "key"), ranges, "content", "key")
    schema = T.StructType([T.StructField("key", T.LongType()), T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "content"):
            words = Words(block["content"], SPACED)
            gone = np.zeros(len(words) + 1, np.int32)
            for i, spans in enumerate(block["spans"].to_pylist()):
                if spans:
                    start, stop = np.frombuffer(spans, "<i8").reshape(-1, 2).T
                    np.add.at(gone, words.first[i] + start, 1)
                    np.add.at(gone, words.first[i] + stop + REPEAT - 1, -1)
            keep = np.cumsum(gone)[:-1] == 0
            left = np.append(0, np.cumsum(keep))[words.first]
            # Copy the kept words with a space after each.
            size = np.where(keep, words.stop - words.start + 1, 0)[keep]
            ends = np.append(0, np.cumsum(size))
            source = np.arange(ends[-1]) + np.repeat(words.start[keep] - ends[:-1], size)
            data = np.append(words.data, np.uint8(32))[source]
            data[ends[1:] - 1] = 32
            text = data.tobytes()
            kept = [text[a : max(a, b - 1)].decode("utf-8", "replace") for a, b in zip(ends[left[:-1]].tolist(), ends[left[1:]].tolist())]
            n = np.diff(words.first)
            yield pa.RecordBatch.from_arrays([block["key"], pa.array(n), pa.array(n - np.diff(left)), pa.array(kept, pa.string())], names=schema.names)

    rows = named.join(found.hint("merge"), "key", "left").select("key", "content", "spans")
    rows = rows.unionByName(docs.filter("key is null").withColumn("spans", F.lit(None).cast("binary")))
    return rows.mapInArrow(cut, schema).withColumnRenamed("key", key)


def document_substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    return drop_repeated_words(documents(spark, sf_dir)).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
