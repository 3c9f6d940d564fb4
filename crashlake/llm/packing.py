"""Packing of tokenized documents into sequences of a fixed length.

Best-fit packing only looks at lengths, so it is planned on the histogram of
lengths: each step places a whole count of equally long pieces.  Pieces then
take the planned places by their rank among pieces of the same length.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from crashlake.llm.tables import documents, stored
from crashlake.llm.tokens import column_tokenizer
from crashlake.llm.words import blocks

SEQUENCE_LENGTH = 4096
#: The id that ends each document.
END_ID = 1
#: Equally long pieces are ranked in this many groups side by side.
RANK_GROUPS = 64


def token_pieces(docs: DataFrame, tokenizer: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",), length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Documents as token ids, cut into pieces of at most ``length``.

    One row per piece: the ``keep`` columns, ``piece`` from 0, ``start`` (ids
    of the document before it), ``length`` and ``ids`` (little-endian unsigned
    32-bit).  A null or empty text is one piece that holds only the end id.
    """
    schema = T.StructType([
        *docs.select(*keep).schema, T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = column_tokenizer(tokenizer).encode
        for block in blocks(batches, text):
            ids, first = encode(block[text])
            ids = np.insert(ids, first[1:], END_ID).astype("<u4")
            first = first + np.arange(len(first))
            pieces = -(-np.diff(first) // length)
            row = np.repeat(np.arange(len(pieces)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * length
            size = np.minimum(length, np.diff(first)[row] - start)
            ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int32) * 4
            data = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
            kept = [block[c].take(pa.array(row)) for c in keep]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(piece.astype(np.int32)), pa.array(start), pa.array(size), data], names=schema.names)

    return docs.select(*dict.fromkeys([*keep, text])).mapInArrow(cut, schema)


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit, longest first, on counts of lengths.

    Each step is ``(length, first_rank, count, first_sequence, offset, each)``:
    ``count`` pieces go, ``each`` to a sequence, to consecutive sequences from
    ``first_sequence``, beginning at ``offset``.
    """
    steps = []
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: runs of sequences
    open_rooms, sequences = 0, 0  # a bit for each room that some sequence has
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            fitting = open_rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                first, n = free[room].pop()
            else:
                room, first = capacity, sequences
                n = -(-left // (capacity // length))
                sequences += n
            each = room // length
            # The last sequence of a run may get fewer pieces: a step of its own.
            full = min(n, left // each)
            used, each = (full, each) if full else (1, left)
            steps.append((length, rank, used * each, first, capacity - room, each))
            rank, left = rank + used * each, left - used * each
            rest = room - each * length
            if rest:
                free[rest].append((first, used))
                open_rooms |= 1 << rest
            if used < n:
                free[room].append((first + used, n - used))
                open_rooms |= 1 << room
            elif not free[room]:
                open_rooms &= ~(1 << room)
    return steps


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    ``pieces`` is read more than once: pass a stored table.  Rows may repeat;
    each takes a place of its own.
    """
    spark = pieces.sparkSession
    group = F.pmod(F.xxhash64(*pieces.columns), F.lit(RANK_GROUPS))
    same = Window.partitionBy("_size", "_group")
    ranked = (
        pieces.select(F.struct("*").alias("_row"), F.col(length).cast("int").alias("_size"), group.alias("_group"))
        .withColumn("_place", F.row_number().over(same.orderBy(F.lit(1))) - 1)
    )
    sizes = pieces.groupBy(F.col(length).cast("int").alias("_size"), group.alias("_group")).count().collect()
    counts: dict[int, int] = defaultdict(int)
    before = []
    for size, part, n in sorted(sizes):
        before.append((size, part, counts[size]))
        counts[size] += n
    # Both tables are bounded by the capacity, not by the data.
    before = spark.createDataFrame(before, "_size int, _group long, _before long")
    plan = spark.createDataFrame(plan_best_fit(counts, capacity), "_size int, _rank long, _count long, _sequence long, _offset long, _each long")
    rank = F.col("_place") + F.col("_before") - F.col("_rank")
    return (
        ranked.join(F.broadcast(before), ["_size", "_group"])
        .join(F.broadcast(plan), "_size").filter((rank >= 0) & (rank < F.col("_count")))
        .select("_row.*", (F.col("_sequence") + F.floor(rank / F.col("_each"))).alias("sequence_id"),
                (F.col("_offset") + rank % F.col("_each") * F.col("_size")).alias("offset"))
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4,096 ids."""
    pieces = token_pieces(documents(spark, sf_dir), os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json")
    return pack_pieces(stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces"))
