"""Removal of line passages that other documents have already.

Texts are cut into chunks of several lines where a rolling hash over the
hashes of their lines says so, which depends on nothing but the lines there: a
passage that moved is cut as before.  Neighbouring chunks share a line, so each
two neighbouring lines lie in one chunk.  Chunks that stand at an earlier place
are removed once their bytes have been compared.

What is left is cut as finely as it can be, into chunks of two lines.  Those
extend the repeated chunks to the whole passage and find passages too short
to hold one.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlake.llm.tables import ROW, documents, stored, told_apart
from crashlake.llm.words import LINES, Words, blocks, text_buffers

#: Lines a chunk has on average, and lines that decide on each boundary.
CHUNK_LINES = 8
ROLLING = 2
#: Copies of a chunk that are compared with it in one group.
COMPARED = 1024


class Chunks:
    """The chunks of a block of texts.

    ``first`` and ``last`` index ``lines``, those of the block that aren't
    empty; ``number`` has each one's line number in its text, from 0 and with
    empty lines counted.
    """

    def __init__(self, texts: pa.Array):
        self.lines = lines = Words(texts, LINES)
        breaks = np.append(0, np.cumsum(lines.data == 10))
        # Breaks before each text begins don't count.
        self.number = (breaks[lines.start] - breaks[text_buffers(texts)[1][lines.row]]).astype(np.int32)
        self.data = lines.data.tobytes()
        edge = np.zeros(len(lines), bool)
        at, rolled = lines.windows(ROLLING)
        edge[at[rolled % np.uint64(CHUNK_LINES) == 0] + ROLLING - 1] = True
        some = np.diff(lines.first) > 0
        edge[lines.first[:-1][some]] = edge[lines.first[1:][some] - 1] = True
        ends = np.flatnonzero(edge)
        same = lines.row[ends[1:]] == lines.row[ends[:-1]]
        self.first, self.last = ends[:-1][same], ends[1:][same]

    def bytes(self, first: int, last: int) -> bytes:
        """All bytes from one line to another, empty lines included."""
        return self.data[self.lines.start[first] : self.lines.stop[last]]

    def digests(self, first: np.ndarray, last: np.ndarray) -> list[bytes]:
        return [blake2b(self.bytes(a, b), digest_size=16).digest() for a, b in zip(first.tolist(), last.tolist())]


def chunk_schema(docs: DataFrame, key: str) -> list[T.StructField]:
    return [T.StructField("key", docs.schema[key].dataType), T.StructField("hash", T.BinaryType()),
            T.StructField("first", T.IntegerType()), T.StructField("last", T.IntegerType())]


def line_chunks(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The chunks of each text: ``key``, a 128-bit digest of their bytes, and
    the numbers of their ``first`` and ``last`` lines."""
    schema = T.StructType(chunk_schema(docs, key))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            c = Chunks(block[text])
            yield pa.RecordBatch.from_arrays(
                [block[key].take(pa.array(c.lines.row[c.first])), pa.array(c.digests(c.first, c.last), pa.binary()),
                 pa.array(c.number[c.first]), pa.array(c.number[c.last])], names=schema.names)

    return docs.select(F.col(key), F.col(text)).mapInArrow(cut, schema)


def place() -> Column:
    return F.struct("key", "first")


def with_originals(chunks: DataFrame, name: str) -> DataFrame:
    """The chunks that occur more than once, each with the ``original``, the
    earliest place by key and line, and the number of its occurrences."""
    repeated = stored(
        chunks.groupBy("hash").agg(F.min(place()).alias("original"), F.count("*").alias("n")).filter(F.col("n") > 1), name)
    # Repeated chunks grow with the corpus and are never broadcast.
    return chunks.join(repeated.hint("merge"), "hash")


def open_chunks(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Repeated chunks with their bytes, and all other text in chunks of two
    lines without them.

    ``copy`` tells whether a repeated chunk stands at an earlier place, and
    ``parts`` into how many groups its copies are split; both are null for
    chunks of two lines.
    """
    spots = with_originals(line_chunks(docs, text, key), "repeated-chunks").groupBy(F.col("key").alias(key)).agg(
        F.collect_list(F.struct("first", (place() != F.col("original")).alias("copy"), F.ceil(F.col("n") / COMPARED).cast("int").alias("parts"))).alias("spots"))
    schema = T.StructType([*chunk_schema(docs, key), T.StructField("copy", T.BooleanType()), T.StructField("parts", T.IntegerType()),
                           T.StructField("bytes", T.BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            c = Chunks(block[text])
            row = c.lines.row
            begins = {(r, n): k for k, (r, n) in enumerate(zip(row[c.first].tolist(), c.number[c.first].tolist()))}
            spots = block["spots"]
            owner = np.repeat(np.arange(len(spots)), pc.fill_null(pc.list_value_length(spots), 0).to_numpy(zero_copy_only=False)).tolist()
            found = spots.flatten()
            copy, parts = found.field("copy"), found.field("parts")
            k = np.array([begins[x] for x in zip(owner, found.field("first").to_pylist())], np.int64)
            first, last = c.first[k], c.last[k]
            texts = [c.bytes(a, b) for a, b in zip(first.tolist(), last.tolist())]
            # Pairs of neighbours, but those inside copies.
            inside = np.zeros(len(row) + 1, np.int64)
            gone = copy.to_numpy(zero_copy_only=False).astype(bool)
            np.add.at(inside, first[gone], 1)
            np.add.at(inside, last[gone], -1)
            at = np.flatnonzero((row[1:] == row[:-1]) & (np.cumsum(inside)[: max(0, len(row) - 1)] == 0))
            a, b = np.concatenate([first, at]), np.concatenate([last, at + 1])
            none = len(at)
            yield pa.RecordBatch.from_arrays(
                [block[key].take(pa.array(row[a])), pa.array(c.digests(a, b), pa.binary()), pa.array(c.number[a]), pa.array(c.number[b]),
                 pa.concat_arrays([copy, pa.nulls(none, copy.type)]), pa.concat_arrays([parts, pa.nulls(none, parts.type)]),
                 pa.array(texts + [None] * none, pa.binary())], names=schema.names)

    return docs.select(key, text).join(spots.hint("merge"), key, "left").mapInArrow(cut, schema)


def repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Stretches of lines that stand at an earlier place: ``key``, ``first``
    and ``last``."""
    found = stored(open_chunks(docs, text, key), "chunks")
    part = F.when(F.col("copy"), F.pmod(F.xxhash64("key", "first"), "parts")).cast("int")
    copies = found.filter("copy").withColumn("part", part)
    originals = found.filter("not copy").select("hash", F.col("bytes").alias("original"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    same = copies.join(originals.hint("merge"), ["hash", "part"]).filter(F.col("bytes") == F.col("original"))
    pairs = with_originals(found.filter("copy is null").select("key", "hash", "first", "last"), "pairs").filter(place() != F.col("original"))
    return stored(same.select("key", "first", "last").unionByName(pairs.select("key", "first", "last")), "repeated-lines")


def drop_repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", count: str | None = None) -> DataFrame:
    """The input rows without line passages that stand at an earlier place.

    A passage is two or more successive lines, empty ones aside.  Some copy of
    every line stays.  ``key`` only orders the rows: those without one or with
    the same one are texts of their own.  Null texts stay null, and other
    columns may have any name.  ``count`` names a column for the number of
    lines removed.
    """
    names = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    own = names[text]
    rows = told_apart(docs.toDF(*names.values()), names[key])
    spans = repeated_lines(rows, own, ROW).groupBy(F.col("key").alias(ROW)).agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    rows = rows.join(spans.hint("merge"), ROW, "left").select(*names.values(), "spans")
    schema = T.StructType([*(T.StructField(names[f.name], f.dataType) for f in docs.schema), T.StructField("count", T.LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, own):
            texts = block[own].cast(pa.binary()).to_pylist()
            removed = np.zeros(len(texts), np.int64)
            for i in np.flatnonzero(pc.is_valid(block["spans"]).to_numpy(zero_copy_only=False)).tolist():
                gone = {n for s in block["spans"][i].as_py() for n in range(s["first"], s["last"] + 1)}
                lines = texts[i].split(b"\n")
                left = [x for n, x in enumerate(lines) if n not in gone]
                texts[i], removed[i] = b"\n".join(left), len(lines) - len(left)
            new = {own: pa.array(texts, pa.binary()).cast(block[own].type, safe=False), "count": pa.array(removed)}
            yield pa.RecordBatch.from_arrays([new[c] if c in new else block[c] for c in schema.names], names=schema.names)

    kept = rows.mapInArrow(cut, schema)
    return kept.toDF(*names, count) if count else kept.drop("count").toDF(*names)


def document_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document after removal of repeated line passages: the lines it
    lost and a digest of the text it keeps."""
    kept = drop_repeated_lines(documents(spark, sf_dir).select("doc_id", "text"), count="n_removed_lines")
    return kept.select("doc_id", "n_removed_lines", F.char_length("text").cast("long").alias("n_chars"), F.sha2("text", 256).alias("kept_sha256"))
