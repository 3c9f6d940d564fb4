"""Toxicity scores for texts whose insults may be disguised.

Disguised words (``1d10t``, ``m o r o n``, ``scuuum``) are read as the output
of a noisy channel: each character spans a lattice of letters it may stand
for, and a Viterbi search picks the path that a character language model finds
likeliest.  Words then count as evidence by how much oftener labelled toxic
texts hold them.  Plain words have a single path through the lattice, so only
words with odd characters, gaps or doubled letters are decoded.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlake.llm.tables import documents, fold
from crashlake.llm.words import LOWER, SPACED, Words, blocks, mixed

#: Letters that a character may stand for, besides itself if it is a letter.
LEET = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "*": "aeiou",
}
#: Characters put between letters to hide a word.
GAPS = ".-_ "

_LETTER = np.array([97 <= b <= 122 or b >= 128 for b in range(256)])
_LEET = np.array([chr(b) in LEET for b in range(256)])
#: Punctuation around words; the second part may also stand for letters.
_AROUND, _OR_LETTERS = "#%&<>()[]{}\"'`,;:.?", "*$|!"
_RUN, _LETTERS = re.compile(r"(.)\1*", re.S), re.compile(r"[^\W\d_]+")
_OTHER, _GAP = re.compile(r"[^\w@$!|+*.\- ]+"), re.compile(r"[.\-_ ]+")
#: Decoded words a task remembers before it starts anew.
CACHE_WORDS = 200_000
#: A letter after some others tells how words are spelled if it makes at least
#: this share of all letters, which bounds the model whatever the corpus.
SPELLED_SHARE = 1e-8
#: Evidence beyond this adds nothing: one clear insult decides.
ENOUGH = 6.0


@dataclass
class CharacterModel:
    """Letter probabilities given up to ``order`` letters before; a context
    that was never seen falls back to a shorter one."""

    counts: dict[str, dict[str, int]]
    order: int = 4
    cache: dict[tuple[str, str], float] = field(default_factory=dict, repr=False)

    def cost(self, before: str, letter: str) -> float:
        known = self.cache.get((before, letter))
        if known is None:
            p, context = 1e-4, ""
            for n in range(len(before) + 1):  # from the shortest context up
                seen = self.counts.get(before[len(before) - n :])
                if not seen:
                    break
                total = seen[""]
                p = (seen.get(letter, 0) + 2 * p) / (total + 2)
            known = -math.log(p)
            if len(self.cache) < 1_000_000:
                self.cache[before, letter] = known
        return known

    @staticmethod
    def contexts(words: list[str], counts: list[int], order: int = 4) -> Iterator[tuple[str, str, int]]:
        """Each letter of the words, or their end, after each run of up to
        ``order`` letters before it, and how often that occurs."""
        spelled = "".join(f"^{w}$" for w in words)
        size = np.array([len(w) + 2 for w in words], np.int64)
        place = np.arange(len(spelled)) - np.repeat(np.cumsum(size) - size, size)
        letter = np.frombuffer(spelled.encode("utf-32-le"), np.uint32).astype(np.uint64)
        weight, key = np.repeat(np.array(counts, np.int64), size), letter.copy()
        for n in range(order + 1):
            if n:  # the letter before those of the key joins it
                key[n:] = mixed(key[n:]) + letter[:-n]
            at = np.flatnonzero(place >= max(n, 1))
            _, one, which = np.unique(key[at], return_index=True, return_inverse=True)
            for i, k in zip(at[one].tolist(), np.bincount(which, weight[at]).astype(np.int64).tolist()):
                yield spelled[i - n : i], spelled[i], k


@lru_cache(maxsize=1 << 16)
def _letters(c: str) -> tuple[str, ...]:
    """The letters a character may stand for; none if it only fills a gap."""
    return tuple(LEET.get(c, "" if c in GAPS or not c.isalpha() else c))


def restore(word: str, model: CharacterModel, breaks: bool = False) -> str:
    """The likeliest plain spelling of a disguised word.

    With ``breaks`` words may end at gaps; a space then parts them.
    """
    paths: dict[str, tuple[float, tuple | None]] = {"^": (0.0, None)}
    for run in _RUN.finditer(word):
        c, n = run[1], len(run[0])
        if c in GAPS and breaks:
            # Go on with the same word, or end it here and begin another.
            cost, text = min(((cost + model.cost(at, "$"), text) for at, (cost, text) in paths.items()), key=lambda p: p[0])
            if "^" not in paths:
                paths["^"] = (cost, (text, " "))
            continue
        once = _letters(c)
        if not once:
            continue
        if n == len(once) == len(paths) == 1:  # nothing to choose, so nothing to weigh
            (context, (cost, text)), = paths.items()
            paths = {(context + once[0])[-model.order :]: (cost, (text, once[0]))}
            continue
        best: dict[str, tuple[float, tuple | None]] = {}
        # A run may stand for one letter or a double one.
        either = once if n == 1 else once + tuple(2 * x for x in once)
        for context, (cost, text) in paths.items():
            for letters in either:
                at, total = context, cost
                for letter in letters:
                    known = model.cache.get((at, letter))
                    total += model.cost(at, letter) if known is None else known
                    at = (at + letter)[-model.order :]
                other = best.get(at)
                if other is None or total < other[0]:
                    best[at] = (total, (text, letters))
        paths = best
    if len(paths) > 1:
        _, text = min(((cost + model.cost(at, "$"), text) for at, (cost, text) in paths.items()), key=lambda p: p[0])
    else:
        (_, text), = paths.values()
    spelled = []
    while text:
        text, letters = text
        spelled.append(letters)
    return "".join(reversed(spelled))


def readings(word: str, model: CharacterModel) -> str:
    """The plain words that a disguised one may stand for, with spaces between.

    Parts between gaps are read alone, as one word, and as the likeliest mix.
    """
    found: dict[str, None] = {}
    plain = set(_LETTERS.findall(word))
    for whole in dict.fromkeys((word.strip(_AROUND + _OR_LETTERS), word.strip(_AROUND))):
        for x in _OTHER.split(whole):
            x = x.strip(GAPS)
            parts = _GAP.split(x)
            for part in dict.fromkeys([*parts, x]):
                if len(part) >= 3 and any(map(str.isalpha, part)):
                    found[restore(part, model)] = None
            if len(parts) > 1 and any(map(str.isalpha, x)):
                found.update(dict.fromkeys(restore(x, model, breaks=True).split()))
    # Words that are there to be read count already.
    return " ".join(w for w in found if w not in plain)


def _blanked(words: Words) -> np.ndarray:
    """Bytes that are letters of words; Unicode punctuation isn't."""
    d, letter = words.data, _LETTER[words.data]
    for first, rest, size in ((0xE2, (0x80, 0x81), 3), (0xC2, range(0xA0, 0xC0), 2)):
        at = np.flatnonzero(d[: 1 - size] == first) if len(d) >= size else np.empty(0, int)
        at = at[np.isin(d[at + 1], list(rest))]
        for k in range(size):
            letter[at + k] = False
    return letter


def readable_words(texts: pa.Array, model: CharacterModel | None, cache: dict[str, str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the letter runs of a block of texts and of its restored
    words, and the text that each belongs to."""
    spaced = Words(texts, SPACED, lower=True)
    letter = _blanked(spaced)
    plain = Words(texts, SPACED, lower=True, inside_bytes=letter)
    if model is None:
        return plain.hashes, plain.row
    # Words that may be disguised: letters with odd characters, with gaps or
    # doubled, or single characters in a row.
    d = spaced.data

    def holds(marks: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(marks)])
        return sums[spaced.stop] > sums[spaced.start]

    odd = np.zeros(len(d), bool)
    odd[1:] = (d[1:] == d[:-1]) & letter[1:] & (d[1:] < 128)
    odd[3:] |= (d[3:] == d[1:-2]) & (d[2:-1] == d[:-3]) & letter[3:] & (d[2:-1] >= 0xC2) & (d[2:-1] < 0xE0)  # letters of two bytes
    odd[2:] |= letter[:-2] & letter[2:] & np.isin(d[1:-1], np.frombuffer(b".-_", np.uint8))
    at = np.flatnonzero(holds(odd | _LEET[d]) & holds(letter))
    # Each different word is read once.
    _, one, same = np.unique(spaced.hashes[at], return_index=True, return_inverse=True)
    single = (spaced.stop - spaced.start == 1) & (letter | _LEET[d])[spaced.start] if len(spaced) else np.empty(0, bool)
    chains: list[tuple[int, bytes]] = []
    runs = np.flatnonzero(np.diff(np.concatenate([[0], single, [0]])))
    for a, b in zip(runs[::2].tolist(), runs[1::2].tolist()):
        if b - a >= 3:
            row = spaced.row[a:b]
            for cut in np.split(np.arange(a, b), np.flatnonzero(np.diff(row)) + 1):
                if len(cut) >= 3:
                    chains.append((int(cut[0]), b" ".join(spaced.strings(cut))))

    def read(word: bytes) -> str:
        w = word.decode("utf-8", "replace")
        known = cache.get(w)
        if known is None:
            known = readings(w, model)
            if len(cache) >= CACHE_WORDS:
                cache.clear()
            cache[w] = known
        return known

    clear_words = np.array([read(w) for w in spaced.strings(at[one])], object)
    told = np.array([bool(w) for w in clear_words], bool)[same]
    restored = clear_words[same[told]].tolist() + [read(w) for _, w in chains]
    if not restored:
        return plain.hashes, plain.row
    places = np.concatenate([at[told], np.array([i for i, _ in chains], np.int64)])
    clear = Words(pa.array(restored, pa.string()), SPACED)
    rows = spaced.row[places][clear.row]
    return np.concatenate([plain.hashes, clear.hashes]), np.concatenate([plain.row, rows])


@dataclass
class ToxicityModel:
    """Sorted word hashes with their evidence, and a calibrated scale."""

    characters: CharacterModel
    words: np.ndarray
    evidence: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def weigh(self, texts: pa.Array, cache: dict[str, str]) -> np.ndarray:
        """Evidence of the different known words of each text."""
        found, row = readable_words(texts, self.characters, cache)
        out = np.zeros(len(texts))
        if len(self.words) and len(found):
            at = np.minimum(np.searchsorted(self.words, found), len(self.words) - 1)
            hit = self.words[at] == found
            pairs = np.unique(row[hit].astype(np.int64) * len(self.words) + at[hit])
            np.add.at(out, pairs // len(self.words), self.evidence[pairs % len(self.words)])
        return out

    def score(self, weight: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.minimum(weight, ENOUGH) + self.offset, -30, 30)))


def _calibrated(weight: np.ndarray, toxic: np.ndarray, shares: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the weight, by Newton steps; each
    row counts by its share, which is larger where it stands for many texts."""
    x = np.stack([np.minimum(weight, ENOUGH), np.ones(len(weight))], axis=1)
    b = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        grad = x.T @ (shares * (toxic - p)) - np.array([1e-3, 0]) * b
        b = b + np.linalg.solve((x * (shares * p * (1 - p) + 1e-9)[:, None]).T @ x + 1e-3 * np.eye(2), grad)
    return float(b[0]), float(b[1])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic",
    least_texts: int = 4, least_share: float = 0.005, least_evidence: float = 3.0,
) -> ToxicityModel:
    """Learn from all labelled texts.

    A word is evidence when toxic texts have it after at least ``least_texts``
    different words, and ``least_share`` of their number, and its log odds
    reach ``least_evidence``.
    """
    labels = labels.filter(F.col(label).isin(0, 1)).select(F.col(key).alias("_key"), F.col(label).alias("_toxic"))
    counts = {r["_toxic"]: r["count"] for r in labels.groupBy("_toxic").count().collect()}
    # Labels grow with the texts, so no task gets them all; texts needn't be sorted.
    learned = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(labels.hint("shuffle_hash"), "_key").checkpoint()

    def spellings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = Counter()
        for block in blocks(batches, "_text"):
            words = Words(block["_text"], SPACED, lower=True)
            _, one, counts = np.unique(words.hashes, return_index=True, return_counts=True)
            for w, k in zip(words.strings(one), counts.tolist()):
                for part in _LETTERS.findall(w.decode("utf-8", "replace").lower()):
                    n[part] += k
        found = list(zip(*CharacterModel.contexts(list(n), list(n.values())))) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(found, (pa.string(), pa.string(), pa.int64()))], names=["before", "letter", "n"])

    pairs = learned.mapInArrow(spellings, "before string, letter string, n long").groupBy("before", "letter").agg(F.sum("n").alias("n")).persist()
    total = pairs.where("before = ''").agg(F.sum("n")).first()[0] or 0
    spelled: dict[str, dict[str, int]] = {}
    for before, letter, n in pairs.where(F.col("n") >= total * SPELLED_SHARE).collect():
        spelled.setdefault(before, {"": 0})[letter] = n
        spelled[before][""] += n
    pairs.unpersist()
    characters = CharacterModel(spelled)

    def evidence(known: np.ndarray | None = None):
        """Each word with the word before it, of ``known`` words if given."""
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cache: dict[str, str] = {}
            for block in blocks(batches, "_text"):
                found, _ = readable_words(block["_text"], characters, cache)
                both = np.stack([found, np.append(np.uint64(0), found)[:-1]]).view(np.int64)
                if known is not None:
                    both = both[:, np.isin(both[0], known)]
                pairs = pa.table(list(both), names=["word", "before"])
                yield from pairs.group_by(["word", "before"], use_threads=False).aggregate([]).to_batches()
        return find

    # Copies of a text would make all its words look telling, so a word counts
    # once for each word that it follows, however many texts repeat the pair.
    # Only words that enough toxic texts have are looked for in clean ones.
    def counted(label: int, known: np.ndarray | None = None) -> DataFrame:
        found = learned.filter(F.col("_toxic") == label).mapInArrow(evidence(known), "word long, before long")
        return found.distinct().groupBy("word").agg(F.count("*").alias("n"))

    size = {r["_toxic"]: r["count"] for r in learned.groupBy("_toxic").count().collect()}
    words = counted(1).filter(F.col("n") >= max(least_texts, least_share * size.get(1, 0))).toPandas()
    clean = counted(0, words["word"].to_numpy(np.int64)).toPandas().set_index("word")["n"]
    words["odds"] = np.log((words["n"] + 0.5) / (size.get(1, 0) + 1)) - np.log((words["word"].map(clean).fillna(0) + 0.5) / (size.get(0, 0) + 1))
    words = words[words["odds"] >= least_evidence]
    hashes = words["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    model = ToxicityModel(characters, hashes[order], words["odds"].to_numpy(float)[order])

    # Two words are already enough, so weights take few different values.
    weights = learned.mapInArrow(_weigher(model, "_text", ("_toxic",)), "_toxic int, weight double").groupBy(
        "_toxic", F.least("weight", F.lit(ENOUGH)).alias("weight")).count().toPandas()
    if weights["_toxic"].nunique() == 2:
        toxic = weights["_toxic"].to_numpy(float)
        share = np.where(toxic == 1, counts[1] / size[1], counts[0] / size[0]) / sum(counts.values())
        model.slope, model.offset = _calibrated(weights["weight"].to_numpy(float), toxic, share * weights["count"].to_numpy(float) * sum(size.values()))
    else:  # nothing to tell apart
        model.slope, model.offset = 0.0, 30.0 if counts.get(1) else -30.0
    return model


def _weigher(model: ToxicityModel, text: str, keep: tuple[str, ...]):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict[str, str] = {}
        for block in blocks(batches, text):
            weight = model.weigh(block[text], cache)
            yield pa.RecordBatch.from_arrays([*(block[c] for c in keep), pa.array(weight)], names=[*keep, "weight"])

    return weigh


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """The input rows with a column ``score`` from 0 to 1.

    Null and empty texts score as texts without any evidence.
    """
    if score in docs.columns:
        raise ValueError(f"column {score} is there already; name another")
    schema = T.StructType([*docs.schema, T.StructField(score, T.DoubleType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict[str, str] = {}
        for block in blocks(batches, text):
            got = model.score(model.weigh(block[text], cache))
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(got)], names=schema.names)

    return docs.mapInArrow(add, schema)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    docs, labels = documents(spark, sf_dir).select("doc_id", "text"), spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = fold("doc_id", 4) == 2
    model = fit_toxicity(docs, labels.filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
