"""Benchmark decontamination with a positional inverted index.

The index is partitioned by document: each stored block of documents has the
posting lists of all its words, so one index answers any number of benchmarks.
A phrase is looked up in every block by intersecting its words' lists, moved by
their place in the phrase, from the rarest word on.  No list leaves its block,
so frequent words and passages that many documents share need no special care.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlake.llm.tables import documents, stored, text_bytes
from crashlake.llm.words import ALNUM, Words, blocks

WINDOW = 13
#: Phrases are sent to every task; a benchmark with more text is looked up in
#: parts of about this size.
PART_BYTES = 2 << 20


class Phrases:
    """All runs of ``n`` words of a part of the benchmark, with their items.

    An item of fewer words is one phrase; one without words has none.  Items
    without an id are left out, as no result could name them.
    """

    def __init__(self, items: DataFrame, item: str = "item_id", text: str = "text", n: int = WINDOW):
        rows = items.select(F.col(item).cast("string"), text).filter(F.col(item).isNotNull()).collect()
        words = Words(pa.array([r[1] for r in rows], pa.string()), ALNUM, lower=True)
        self.terms, codes = np.unique(words.hashes, return_inverse=True)
        at: dict[tuple[int, ...], set[str]] = {}
        for i, (name, _) in enumerate(rows):
            own = codes[words.first[i] : words.first[i + 1]].tolist()
            for k in range(max(1, len(own) - n + 1) if own else 0):
                at.setdefault(tuple(own[k : k + n]), set()).add(name)
        self.phrases, self.items = list(at), [sorted(x) for x in at.values()]
        self.table = np.full((len(at), n), -1, np.int64)
        for i, phrase in enumerate(self.phrases):
            self.table[i, : len(phrase)] = phrase


def build_index(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Store the postings of all words of ``docs``.

    One row per block of documents: a name for the ``block``, the documents'
    ``keys``, the number of words before each (``first``), the sorted hashes of
    its different words (``terms``), and for each of them the places it has in
    the block (``places``, cut at ``lists``).
    """
    schema = T.StructType([
        T.StructField("block", T.StringType()), T.StructField("keys", T.ArrayType(docs.schema[key].dataType)),
        *(T.StructField(c, T.BinaryType()) for c in ("first", "terms", "lists", "places"))])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            words = Words(block[text], ALNUM, lower=True)
            places = np.argsort(words.hashes, kind="stable").astype(np.int32)
            terms, lists = np.unique(words.hashes[places], return_index=True)
            arrays = words.first.astype(np.int64), terms, np.append(lists, len(places)).astype(np.int32), places
            keys = pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), block[key])
            yield pa.RecordBatch.from_arrays(
                [pa.array([uuid.uuid4().hex]), keys, *(pa.array([x.tobytes()], pa.binary()) for x in arrays)], names=schema.names)

    return stored(docs.select(key, text).mapInArrow(index, schema), "postings")


def find_phrase(phrase: np.ndarray, lists: np.ndarray, places: np.ndarray, slop: int = 0) -> np.ndarray:
    """Where a phrase begins: places its words share once moved by their
    offsets, give or take ``slop`` words for each."""
    order = np.argsort(lists[phrase + 1] - lists[phrase], kind="stable")
    rarest = phrase[order[0]]
    begins = places[lists[rarest] : lists[rarest + 1]] - order[0]
    for k in order[1:]:
        if not len(begins):
            break
        own = places[lists[phrase[k]] : lists[phrase[k] + 1]]
        at = np.searchsorted(own, begins + k - slop)
        begins = begins[(at < len(own)) & (own[np.minimum(at, len(own) - 1)] <= begins + k + slop)]
    return begins


def find_phrases(index: DataFrame, phrases: Phrases, slop: int = 0) -> DataFrame:
    """What each indexed document holds of some phrases: its ``block`` and
    place ``at`` there, ``key``, ``n_words``, ``spans`` and ``items``."""
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())])
    schema = T.StructType([
        T.StructField("block", T.StringType()), T.StructField("at", T.IntegerType()), T.StructField("key", index.schema["keys"].dataType.elementType),
        T.StructField("n_words", T.LongType()), T.StructField("spans", T.ArrayType(span)), T.StructField("items", T.ArrayType(T.StringType()))])
    hashes, table, owners = phrases.terms, phrases.table, phrases.items

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                keys = batch["keys"][i].values
                first = np.frombuffer(batch["first"][i].as_py(), np.int64)
                terms = np.frombuffer(batch["terms"][i].as_py(), np.uint64)
                lists, places = (np.frombuffer(batch[c][i].as_py(), np.int32) for c in ("lists", "places"))
                edges = np.zeros(first[-1] + 1, np.int32)
                found: dict[int, set[str]] = {}
                own = np.searchsorted(terms, hashes)  # the phrases' words in this block
                there = np.append(np.append(terms, np.uint64(0))[own] == hashes, True)  # the last is for shorter phrases
                there[:-1] &= own < len(terms)
                left = np.flatnonzero(there[table[:, 0]])
                for p in left[there[table[left]].all(axis=1)]:
                    phrase = own[table[p][table[p] >= 0]]
                    begins = find_phrase(phrase, lists, places, slop)
                    row = np.searchsorted(first, begins, side="right") - 1
                    inside = (begins >= 0) & (begins + len(phrase) <= first[np.minimum(row + 1, len(first) - 1)])
                    np.add.at(edges, begins[inside], 1)
                    np.add.at(edges, begins[inside] + len(phrase), -1)
                    for r in set(row[inside].tolist()):
                        found.setdefault(r, set()).update(owners[p])
                hit = np.cumsum(edges)[:-1] > 0
                spans: list[list[dict[str, int]]] = [[] for _ in range(len(keys))]
                for r in found:
                    ends = np.flatnonzero(np.diff(np.concatenate([[0], hit[first[r] : first[r + 1]], [0]])))
                    spans[r] = [{"start": a, "stop": b} for a, b in ends.reshape(-1, 2).tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch["block"][i].as_py()] * len(keys), pa.string()), pa.array(np.arange(len(keys), dtype=np.int32)), keys,
                     pa.array(np.diff(first)), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                     pa.array([sorted(found.get(r, ())) for r in range(len(keys))], pa.list_(pa.string()))], names=schema.names)

    return index.mapInArrow(search, schema)


def joined_spans(spans: Column) -> Column:
    """Spans in order, those that overlap or touch as one."""
    def add(done: Column, s: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["stop"], s["stop"]).alias("stop"))
        return F.when(last["stop"] >= s["start"], F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(s)))

    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<start:bigint,stop:bigint>>"), add)


def find_benchmark(index: DataFrame, benchmark: DataFrame, item: str = "item_id", text: str = "text", slop: int = 0) -> DataFrame:
    """What each document of an index holds of a benchmark.

    One row per document: its ``key``, ``n_words``, ``spans`` (first word and
    the one after the last of each stretch that phrases cover) and ``items``.
    With ``slop`` words may also stand that far from their place.  A null text
    has no words.  A large benchmark is looked up part by part, so neither the
    driver nor a task ever holds all of it.
    """
    parts = 1 + text_bytes(benchmark, text) // PART_BYTES
    found = find_phrases(index, Phrases(benchmark if parts == 1 else benchmark.filter(part_of(item, text, parts) == 0), item, text), slop)
    if parts > 1:
        found = stored(found, "found")
        for i in range(1, parts):
            more = find_phrases(index, Phrases(benchmark.filter(part_of(item, text, parts) == i), item, text), slop)
            found = found.unionByName(stored(more.filter(F.size("items") > 0), "found"))
        found = found.groupBy("block", "at").agg(
            F.any_value("key").alias("key"), F.any_value("n_words").alias("n_words"), joined_spans(F.flatten(F.collect_list("spans"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return found.select("key", "n_words", "spans", "items")


def part_of(item: str, text: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(item, text), F.lit(parts))


def contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per document the words that the benchmark covers, its items, and
    whether they make up a twentieth of the text or more."""
    found = find_benchmark(build_index(docs, text, key), benchmark).withColumnRenamed("key", key)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark contamination of every document."""
    found = contamination(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
