"""Documents to training sequences: drop toxic texts, passages and documents
that others have already and benchmark contamination, then pack what is left.

Every stage takes ``(spark, docs, sf_dir)`` and returns a table that is written
before the next one reads it.  All but the last return the columns of
``documents``.  Rows with a null or empty text pass through the filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.llm.decontamination import contamination
from crashlake.llm.line_dedup import drop_repeated_lines
from crashlake.llm.near_dedup import near_duplicates
from crashlake.llm.packing import pack_pieces, token_pieces
from crashlake.llm.tables import ROW, documents, stored, told_apart
from crashlake.llm.toxicity import fit_toxicity, score_toxicity

#: Texts that score this much go.
TOXIC = 0.3
#: A text of which earlier ones have all but this share is a near copy.
NEW = 0.2


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from ``labels``, lets pass."""
    model = fit_toxicity(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, model, score="toxicity").filter(F.col("toxicity") < TOXIC).drop("toxicity")


def drop_known_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without line passages of earlier ones.

    One that held hardly anything else is a near copy and goes whole: what is
    left of it would no longer resemble the text it was copied from.
    """
    before = docs.withColumn("_length", F.char_length("text"))
    kept = drop_repeated_lines(before, count="_removed").withColumn("n_chars", F.char_length("text").cast("long"))
    new = F.char_length(F.trim("text")) > NEW * F.col("_length")
    return kept.filter((F.col("_removed") == 0) | new | F.col("text").isNull()).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group that shares four fifths of its
    five-word shingles."""
    rows = told_apart(docs)
    found = near_duplicates(rows, shingle=5, similarity=0.8, key=ROW)
    others = found.filter(F.col(ROW) != F.col("component")).select(ROW)
    return rows.join(others, ROW, "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark items make up less than a twentieth."""
    rows = told_apart(docs)
    found = contamination(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), key=ROW)
    return rows.join(found.filter("contaminated").select(ROW), ROW, "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents with their places in training sequences."""
    return pack_pieces(stored(token_pieces(docs, os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json"), "pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_known_lines),
    ("near dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the result is the packed pieces."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
