"""Packing of documents into sequences that take about equally long to train on.

Attention makes a long document dearer than short ones of as many tokens.  Each
document, dearest first, goes to the cheapest sequence that still has room for
it.  What fits nowhere whole is cut to fill the rooms left, so no sequence has
padding: all hold the full length, but for a few of a power of two.

Documents are dealt at random into pools of a bounded size, which are packed
side by side.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlake.llm.tables import ROW, documents, text_bytes, told_apart
from crashlake.llm.tokens import column_tokenizer
from crashlake.llm.words import blocks

SEQUENCE_LENGTH = 4096
#: The id that ends each document.
END_ID = 2
#: Bytes of text that are packed together: about 500 sequences.
POOL_BYTES = 8 << 20
#: Width of the model's layers, which weighs attention against all other work.
WIDTH = 1024


def training_cost(length: np.ndarray | int, width: int = WIDTH) -> np.ndarray | float:
    """Work of a layer on documents of some tokens, in tokens without attention.

    A token takes about 12 width**2 multiplications, and 2 width more for each
    of the tokens before it.
    """
    return length + length * length / (12 * width)


def rooms(total: int, capacity: int) -> np.ndarray:
    """Lengths of sequences that hold exactly ``total`` tokens: full ones, and
    the rest as different powers of two."""
    rest = total % capacity
    return np.array([capacity] * (total // capacity) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1], np.int64)


def balance(lengths: np.ndarray, capacity: int, width: int = WIDTH) -> list[tuple[int, int, int, int, int]]:
    """``(item, start, length, sequence, offset)`` of all pieces, sorted.

    ``lengths`` are at most ``capacity``.  Equally long ones go in their order.
    """
    room = rooms(int(lengths.sum()), capacity)
    size, cost, out, left = room.copy(), np.zeros(len(room)), [], []

    def put(item: int, start: int, length: int, sequence: int) -> None:
        out.append((item, start, length, sequence, int(size[sequence] - room[sequence])))
        room[sequence] -= length
        cost[sequence] += training_cost(length, width)

    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        sequence = int(np.where(room >= length, cost, np.inf).argmin())
        if room[sequence] >= length:
            put(item, 0, length, sequence)
        else:
            left.append(item)
    for item in left:
        start, length = 0, int(lengths[item])
        while start < length:
            sequence = int(np.where(room > 0, cost, np.inf).argmin())
            piece = min(length - start, int(room[sequence]))
            put(item, start, piece, sequence)
            start += piece
    return sorted(out)


def pack_balanced(docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id", capacity: int = SEQUENCE_LENGTH,
                  width: int = WIDTH) -> DataFrame:
    """Pieces of all documents with their places in sequences.

    One row per piece: ``key``, ``start`` (ids of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset``.  A document's ids end with ``END_ID``, which
    is all that a null or empty text has.  Keys may be null or repeat: each row
    is a document of its own.
    """
    docs = told_apart(docs.select(key, text), key)
    pools = text_bytes(docs, text) // POOL_BYTES + 1
    own = docs.schema[ROW].dataType
    cut = T.StructType([T.StructField("row", own), T.StructField("key", docs.schema[key].dataType), T.StructField("start", T.LongType()),
                        T.StructField("doc_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])
    placed = T.StructType([cut["key"], cut["start"], T.StructField("length", T.LongType()), cut["ids"], cut["doc_tokens"],
                           T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = column_tokenizer(tokenizer).encode
        for block in blocks(batches, text):
            ids, first = ids_of(block[text])
            ids = np.insert(ids, first[1:], END_ID).astype("<u4")
            first = first + np.arange(len(first))
            tokens = np.diff(first)
            pieces = -(-tokens // capacity)
            row = np.repeat(np.arange(len(pieces)), pieces)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
            data = _binary(np.append(first[row] + start, len(ids)), ids)
            yield pa.RecordBatch.from_arrays([*(block[c].take(pa.array(row)) for c in (ROW, key)), pa.array(start), pa.array(tokens[row]), data], names=cut.names)

    def pack(pool: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("row", "ascending"), ("start", "ascending")])  # the same places on every run
        data = table["ids"].combine_chunks()
        lengths = pc.binary_length(data).to_numpy().astype(np.int64) // 4
        item, start, length, sequence, offset = np.array(balance(lengths, capacity, width), np.int64).T
        ids = np.frombuffer(b"".join(data.to_pylist()), "<u4")
        of = table.select(["key", "start", "doc_tokens"]).take(pa.array(item))
        return pa.table([of["key"], pa.array(of["start"].to_numpy() + start), pa.array(length), _binary(np.append(0, np.cumsum(length)), ids),
                         of["doc_tokens"], pa.array((pool[0].as_py() << 32) + sequence), pa.array(offset)], names=placed.names)

    pieces = docs.mapInArrow(encode, cut).withColumn("pool", F.pmod(F.xxhash64("row", "start"), F.lit(pools)))
    return pieces.groupBy("pool").applyInArrow(pack, placed).withColumnRenamed("key", key)


def _binary(first: np.ndarray, ids: np.ndarray) -> pa.Array:
    """Consecutive stretches of ids as one binary value each."""
    return pa.Array.from_buffers(pa.binary(), len(first) - 1, [None, pa.py_buffer((first * 4).astype(np.int32)), pa.py_buffer(ids)])


def balanced_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4,096 ids."""
    pieces = pack_balanced(documents(spark, sf_dir), os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json")
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
