"""Language identification with one Bloom filter that answers for all
languages at once.

Each slot of the filter holds a bitmask of languages.  The masks that an
n-gram's hash functions point to are combined with AND, which leaves the
languages whose profile contains the n-gram.  A text belongs to the language
that contains most of its n-grams, after the share that each language would
reach by false positives alone has been taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crashlake.llm.tables import documents, fold, sample_by_label
from crashlake.llm.words import LOWER, BLOCK_BYTES, blocks, text_buffers

UNKNOWN = "und"
#: Bytes in an n-gram.
GRAM = 4
#: Small Latin letters and all non-ASCII bytes; everything else is one blank.
LETTERS = np.array([b if 97 <= b <= 122 or b >= 128 else 32 for b in LOWER], dtype=np.uint8)
_LATIN = np.array([97 <= b <= 122 for b in LOWER])
SEEDS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a block of texts as numbers, and where each text's begin.

    Runs of blanks hold no n-gram: one is kept only if its second byte is part
    of a word.
    """
    data, at = text_buffers(texts)
    letters = np.concatenate([LETTERS[data], np.full(GRAM, 32, np.uint8)])
    out = np.zeros(len(data), np.uint32)
    for k in range(GRAM):
        out |= letters[k : k + len(data)].astype(np.uint32) << np.uint32(8 * k)
    keep = letters[1 : len(data) + 1] != 32
    for k in range(1, GRAM):  # none reaches into the next text
        inner = at[1:] - k
        keep[inner[inner >= at[:-1]]] = False
    counts = np.concatenate([[0], np.cumsum(keep)])
    return out[keep], counts[at]


@dataclass(frozen=True)
class LanguageFilter:
    """``planes[p][slot]`` holds bits for languages ``64 * p`` and up."""

    languages: tuple[str, ...]
    planes: tuple[np.ndarray, ...]
    false_share: np.ndarray

    @classmethod
    def build(cls, profiles: dict[str, np.ndarray], slots_per_gram: int = 8) -> LanguageFilter:
        names = tuple(sorted(profiles))
        most = max([1, *(len(p) for p in profiles.values())])
        bits = max(10, int(most * slots_per_gram * len(SEEDS)).bit_length())
        planes = []
        for p in range(0, len(names), 64):
            width = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if len(names[p : p + 64]) <= 8 * t().nbytes)
            plane = np.zeros(1 << bits, width)
            for k, name in enumerate(names[p : p + 64]):
                for slots in cls.slots(profiles[name], bits):
                    plane[slots] |= width(1 << k)
            planes.append(plane)
        filled = [(planes[i // 64] >> planes[i // 64].dtype.type(i % 64) & 1).mean() for i in range(len(names))]
        return cls(names, tuple(planes), np.array(filled) ** len(SEEDS))

    @staticmethod
    def slots(found: np.ndarray, bits: int) -> list[np.ndarray]:
        return [(found * np.uint32(s)) >> np.uint32(32 - bits) for s in SEEDS]

    def contained(self, found: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Texts by languages: the n-grams of each text that each language has."""
        out = np.zeros((len(first) - 1, len(self.languages)))
        for p, plane in enumerate(self.planes):
            slots = self.slots(found, len(plane).bit_length() - 1)
            masks = plane[slots[0]]
            for s in slots[1:]:
                masks &= plane[s]
            for k in range(min(64, len(self.languages) - 64 * p)):
                sums = np.concatenate([[0], np.cumsum(masks >> masks.dtype.type(k) & masks.dtype.type(1), dtype=np.int64)])
                out[:, 64 * p + k] = sums[first[1:]] - sums[first[:-1]]
        return out

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """A language and its share of all evidence for each text."""
        letters = has_letters(texts)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        found, first = grams(texts)
        n = np.diff(first)[:, None]
        share = np.maximum((self.contained(found, first) - n * self.false_share) / (1 - self.false_share), 0)
        best, total = share.argmax(axis=1), share.sum(axis=1)
        score = share[np.arange(len(best)), best] / np.maximum(total, 1e-9)
        return [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters)], np.where(letters, score, 0.0)


def has_letters(texts: pa.Array) -> np.ndarray:
    """Whether each text has a letter of any script."""
    data, at = text_buffers(texts)
    out = np.diff(np.append(0, np.cumsum(_LATIN[data]))[at]) > 0
    for i in np.flatnonzero(~out & (np.diff(at) > 0)).tolist():
        out[i] = any(c.isalpha() for c in texts[i].as_py())
    return out


def fit_language_filter(
    docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
    sample_size: int = 3000, profile_size: int = 2000,
) -> LanguageFilter:
    """Learn a filter from about ``sample_size`` labelled texts a language.

    A language's profile is its ``profile_size`` most frequent n-grams.
    """
    sample = sample_by_label(docs.select(key, lang, text), lang, key, sample_size)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            found, first = grams(block[text])
            names, codes = np.unique(np.array(block[lang].to_pylist(), dtype=object).astype(str), return_inverse=True)
            of = np.repeat(codes, np.diff(first)).astype(np.uint64) << np.uint64(32)
            keys, n = np.unique(of | found.astype(np.uint64), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[(keys >> np.uint64(32)).astype(int)].tolist(), pa.string()),
                 pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(n)], names=["lang", "gram", "n"])

    counts = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    top = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = counts.withColumn("rank", F.row_number().over(top)).filter(F.col("rank") <= profile_size).toPandas()
    return LanguageFilter.build({k: g["gram"].to_numpy(np.uint32) for k, g in rows.groupby("lang")})


def identify_languages(docs: DataFrame, model: LanguageFilter, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns with ``lang_pred`` and ``score`` (0 to 1) per row.

    A text that is null or has no letter is ``und`` with score 0, and so are all
    if no language was learned.  Any other gets a learned language, of several
    with the same evidence the first by name.
    """
    kept = [docs.schema[c] for c in keep]
    schema = docs.select(*keep).schema.add("lang_pred", "string").add("score", "double")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            names, score = model.predict(block[text])
            yield pa.RecordBatch.from_arrays(
                [*(block[f.name] for f in kept), pa.array(names, pa.string()), pa.array(score)], names=schema.names)

    return docs.select(*dict.fromkeys([*keep, text])).mapInArrow(predict, schema)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = documents(spark, sf_dir)
    held_out = fold("doc_id", 3) == 1
    model = fit_language_filter(docs.filter(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
