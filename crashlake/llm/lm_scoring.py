"""Log-probabilities of texts under a small causal self-attention model.

The model reads subword ids.  Its output is a distribution over classes of ids
(frequent ids have a class of their own) times the share of the id within its
class.  The probability of a word is a mix of two: what the network gives its
ids after those before it, and the share of the word in the corpus.

Word counts travel as packed arrays, one for each group of texts and range of
hashes; frequent words, whose number is bounded by their share, are counted
once and then known to every task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlake.llm.tables import documents, fold, stored, text_bytes
from crashlake.llm.tokens import column_tokenizer
from crashlake.llm.words import SPACED, Words, blocks

#: Ids seen at once; each window scores its second half.
WINDOW = 16
#: Windows scored at once.
BATCH = 1024
#: Scores are cut here, since larger ones have no finite exponential.
LARGEST = np.float32(60)
#: A word with at least this share of all tokens is frequent, so there are at
#: most as many as its inverse.
FREQUENT = 1e-5
#: Text whose rare words one task counts.
RANGE_BYTES = 8 << 20
#: Rare words travel with the network's log probability in such parts; the sign
#: tells whether their text is learned from.
SPELLED = 4096
#: Bytes of text that pass through the network together.
SCORED_BYTES = 1 << 20
#: Characters of a passage; long texts are learned from in such parts.
PASSAGE = 2000
#: Passages that one task learns from, rounds of learning, steps in each, and
#: weights of tasks that are added up at once.
TASK_PASSAGES, ROUNDS, STEPS, TOGETHER = 3000, 4, 400, 32
#: Stands for the end of a text in hashes of words.
END = np.uint64(1)


@dataclass
class AttentionModel:
    """One head of attention over class embeddings, trained by plain gradients."""

    classes: np.ndarray  # class of each id; the last class ends texts
    within: np.ndarray  # log share of each id in its class
    weights: dict[str, np.ndarray]

    @staticmethod
    def start(groups: int, size: int, counts: np.ndarray, seed: int = 5) -> dict[str, np.ndarray]:
        """Random weights whose biases are the log counts of the classes."""
        rng = np.random.default_rng(seed)
        shape = {"embed": (groups**2, size), "q": (size, size), "k": (size, size), "v": (size, size), "top": (size, groups), "out": (groups, size, groups)}
        scale = {"embed": 0.3, "top": 0.1, "out": 0.1}
        own = counts.reshape(groups, groups) + 1.0
        w = {k: rng.normal(size=s) * scale.get(k, size**-0.5) for k, s in shape.items()}
        w |= {"near": np.zeros(WINDOW), "top bias": np.log(own.sum(axis=1)), "out bias": np.log(own)}
        return {k: x.astype(np.float32) for k, x in w.items()}

    @staticmethod
    def attend(w: dict[str, np.ndarray], seen: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The state after each of the last half of the ids of each window;
        ``text`` tells which document an id is from.  Classes are few, so they
        are projected once and then looked up."""
        half = WINDOW // 2
        last = seen[:, half:]
        q = np.take(w["embed"] @ w["q"] * np.float32(w["q"].shape[0] ** -0.5), last, axis=0)
        k, v = (np.take(w["embed"] @ w[name], seen, axis=0) for name in "kv")
        back = np.arange(half, WINDOW)[:, None] - np.arange(WINDOW)
        a = q @ k.transpose(0, 2, 1)
        a += np.where(back < 0, np.float32(-1e9), w["near"][np.maximum(back, 0)])
        np.exp(np.minimum(a, LARGEST, out=a), out=a)
        a *= text[:, half:, None] == text[:, None, :]
        a /= (a @ np.ones(WINDOW, np.float32))[..., None]
        return np.take(w["embed"], last, axis=0) + a @ v, (q, k, v, back, a)

    @staticmethod
    def choices(w: dict[str, np.ndarray], h: np.ndarray, target: np.ndarray) -> Iterator[tuple]:
        """The two choices that lead to each target: its group, then its class
        among those of the group.  Yields the names and place of the weights, the
        states that choose, the right choices, the weights of all choices, their
        sums and the log probability of the right one."""
        group, member = np.divmod(target, w["top"].shape[1])
        order = np.argsort(group, kind="stable")
        parts = np.split(order, np.flatnonzero(np.diff(group[order])) + 1)
        for names, place, rows, right in [(("top", "top bias"), ..., slice(None), group), *((("out", "out bias"), group[r[0]], r, member[r]) for r in parts)]:
            o = h[rows] @ w[names[0]][place]
            o += w[names[1]][place]
            np.minimum(o, LARGEST, out=o)
            log = o[np.arange(len(o)), right]
            np.exp(o, out=o)
            total = o @ np.ones(o.shape[1], np.float32)
            yield names, place, rows, right, o, total, log - np.log(total)

    @classmethod
    def gradients(cls, w, seen, text, target) -> dict[str, np.ndarray]:
        h, (q, k, v, back, a) = cls.attend(w, seen, text)
        half, size = WINDOW // 2, np.float32(q.shape[-1] ** -0.5)
        x = w["embed"][seen]
        flat = h.reshape(-1, h.shape[-1])
        g = {name: np.zeros_like(w[name]) for name in ("top", "top bias", "out", "out bias", "embed")}
        dh = np.zeros_like(flat)
        for (weight, bias), place, rows, right, d, total, _ in cls.choices(w, flat, target.ravel()):
            d /= total[:, None]
            d[np.arange(len(d)), right] -= 1
            d /= target.size
            g[weight][place], g[bias][place] = flat[rows].T @ d, d.sum(axis=0)
            dh[rows] += d @ w[weight][place].T
        dh = dh.reshape(h.shape)
        da = dh @ v.transpose(0, 2, 1)
        ds = a * (da - (da * a).sum(axis=-1, keepdims=True))
        g["near"] = np.bincount(np.maximum(back, 0).ravel(), ds.sum(axis=0).ravel(), WINDOW).astype(np.float32)
        dq, dk, dv = ds @ k * size, ds.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ dh
        for name, left, right in (("q", x[:, half:], dq), ("k", x, dk), ("v", x, dv)):
            g[name] = left.reshape(-1, left.shape[-1]).T @ right.reshape(-1, right.shape[-1])
        dx = dk @ w["k"].T + dv @ w["v"].T
        dx[:, half:] += dh + dq @ w["q"].T
        np.add.at(g["embed"], seen.ravel(), dx.reshape(-1, dx.shape[-1]))
        return g

    @staticmethod
    def windows(ids: np.ndarray, text: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Overlapping windows in which each id is a target once."""
        half = WINDOW // 2
        n = -(-len(ids) // half) * half
        # What an id follows: the id before it, or the end of another text.
        before = np.full(n + half, end)
        owner = np.full(n + half, -1, np.int32)
        before[half + 1 : half + len(ids)] = np.where(text[1:] == text[:-1], ids[:-1], end)
        owner[half : half + len(ids)] = text
        at = np.arange(0, n, half)[:, None] + np.arange(WINDOW)
        target = np.full(n, end)
        target[: len(ids)] = ids
        return before[at], owner[at], target.reshape(-1, half)

    def score(self, ids: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Natural log probability of each id; -1 ends a text."""
        own = np.where(ids < 0, self.classes[-1], self.classes[ids])
        seen, owner, target = self.windows(own, text, self.classes[-1])
        out = np.zeros(target.size, np.float32)
        for at in range(0, len(seen), BATCH):  # what a batch needs fits in the processor's cache
            h, _ = self.attend(self.weights, seen[at : at + BATCH], owner[at : at + BATCH])
            own = out[at * WINDOW // 2 : (at + BATCH) * WINDOW // 2]
            for _, _, rows, *_, log in self.choices(self.weights, h.reshape(-1, h.shape[-1]), target[at : at + BATCH].ravel()):
                own[rows] += log
        return out[: len(ids)] + np.where(ids < 0, 0, self.within[ids])


def with_ends(ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids with -1 after each text, and the text of each."""
    out = np.insert(ids.astype(np.int64), first[1:], -1)
    return out, np.repeat(np.arange(len(first) - 1), np.diff(first) + 1)


def id_classes(n: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """The class of each id from the ids' counts, and its log share in it.

    Three quarters of the classes hold one frequent id each, the rest share the
    others by like total count; the last class ends texts.
    """
    classes = groups**2
    n = n + 1
    order = np.argsort(-n, kind="stable")
    own = np.empty(len(n) + 1, np.int64)
    single = classes * 3 // 4
    own[order[:single]] = np.arange(single)
    rest = order[single:]
    own[rest] = single + np.minimum(np.cumsum(n[rest]) * (classes - 1 - single) // n[rest].sum(), classes - 2 - single)
    own[-1] = classes - 1
    return own, np.log(n / np.bincount(own[:-1], n, classes)[own[:-1]]).astype(np.float32)


def improve(w: dict[str, np.ndarray], windows: tuple[np.ndarray, ...], steps: int, rate: float, seed: int, batch: int = 192) -> dict[str, np.ndarray]:
    """Weights after some steps of Adam, which take all windows in random order;
    few windows come up again and again."""
    seen, owner, target = windows
    batch = max(batch, -(-len(seen) // steps))
    mean, square = ({k: np.zeros_like(x) for k, x in w.items()} for _ in range(2))
    w, rng = dict(w), np.random.default_rng(seed)
    order = rng.permutation(len(seen))
    for step in range(1, steps + 1):
        pick = order[np.arange((step - 1) * batch, step * batch) % len(order)]
        for k, g in AttentionModel.gradients(w, seen[pick], owner[pick], target[pick]).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            w[k] = (w[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return w


def train_attention(passages: DataFrame, tokenizer: str, groups: int = 32, size: int = 24) -> AttentionModel:
    """Train on a stored table of ``share``, a number for the task that learns
    from the passage, and its ``text``.

    In each of ``ROUNDS`` rounds some of the tasks improve the weights, each on
    all of its own passages; their mean is what the next ones go on with.  Every
    task has its turn, so the network learns from all passages, the work grows
    with them and only one set of weights reaches the driver.
    """
    classes = groups**2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(0, np.int64)
        for block in blocks(batches, limit=SCORED_BYTES):
            ids, _ = column_tokenizer(tokenizer).encode(block["text"])
            more = np.bincount(ids, minlength=len(n))
            more[: len(n)] += n
            n = more
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(n)), pa.array(n[n > 0])], names=["id", "n"])

    found = passages.select("text").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    n = np.zeros(column_tokenizer(tokenizer).tokenizer.get_vocab_size(), np.int64)
    n[found["id"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    own, within = id_classes(n, groups)
    start = np.bincount(own[:-1], n, classes)
    start[-1] = passages.count()
    w = AttentionModel.start(groups, size, start)
    names = sorted(w)
    tasks = (passages.agg(F.max("share")).first()[0] or 0) + 1

    def flat(w: dict[str, np.ndarray]) -> np.ndarray:
        return np.concatenate([w[k].ravel() for k in names]).astype(np.float32)

    def learn(number: int, rate: float):
        def one(key: tuple, table: pa.Table) -> pa.Table:
            parts = [AttentionModel.windows(np.where(ids < 0, classes - 1, own[ids]), text, classes - 1) for ids, text in (
                with_ends(*column_tokenizer(tokenizer).encode(block["text"])) for block in blocks(iter(table.select(["text"]).to_batches()), limit=SCORED_BYTES))]
            windows = tuple(np.concatenate(x, dtype=np.int32) for x in zip(*parts))
            new = improve(w, windows, STEPS, rate, number * tasks + key[0].as_py())
            return pa.table({"part": [key[0].as_py()], "n": [1], "weights": [flat(new).tobytes()]}, schema=sums)
        return one

    sums = pa.schema([("part", pa.int64()), ("n", pa.int64()), ("weights", pa.binary())])

    def add(key: tuple, table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.float32) for x in table["weights"].to_pylist())
        return pa.table({"part": [key[0].as_py()], "n": [sum(table["n"].to_pylist())], "weights": [total.tobytes()]}, schema=sums)

    turns = min(ROUNDS, tasks)
    for number in range(ROUNDS if start.sum() else 0):
        turn = passages.filter(F.col("share") % turns == number % turns)
        learned = turn.groupBy("share").applyInArrow(learn(number, 0.02 * (1 - number / ROUNDS)), "part long, n long, weights binary")
        left = tasks
        while left > 1:  # sums of sums, so that no task holds many weights
            left = -(-left // TOGETHER)
            learned = learned.withColumn("part", F.floor(F.col("part") / TOGETHER)).groupBy("part").applyInArrow(add, "part long, n long, weights binary")
        if (total := learned.first()) is None:  # no passages in this turn
            continue
        _, n, data = total
        mean, at = np.frombuffer(data, np.float32) / np.float32(n), 0
        for k in names:
            w[k] = mean[at : at + w[k].size].reshape(w[k].shape)
            at += w[k].size
    return AttentionModel(own, within, w)


def _tokens(block: pa.RecordBatch, text: str) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of a block, the hashes of all its tokens and the text of each;
    ends of texts come last."""
    words = Words(block[text], SPACED, lower=True)
    return words, np.append(words.hashes, np.full(len(block), END)), np.append(words.row, np.arange(len(block)))


@dataclass
class Counts:
    """Corpus counts: all tokens, different ones, and the frequent ones with
    their counts."""

    total: int
    different: int
    frequent: np.ndarray
    counts: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The count of each frequent token, 0 for others."""
        if not len(self.frequent):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
        return np.where(self.frequent[at] == hashes, self.counts[at], 0)


_PACKED = "range int, hashes binary, counts binary, keys binary"


def _packed(h: np.ndarray, n: np.ndarray, keys: np.ndarray, ranges: int) -> pa.RecordBatch:
    part = (h >> np.uint64(20)) % np.uint64(ranges)
    order = np.argsort(part, kind="stable")
    groups = [g for g in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(g)]
    return pa.RecordBatch.from_arrays(
        [pa.array([int(part[g[0]]) for g in groups], pa.int32()), *(pa.array([x[g].tobytes() for g in groups], pa.binary()) for x in (h, n.astype(np.int32), keys))],
        names=["range", "hashes", "counts", "keys"])


def _unpacked(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[column].to_pylist()), kind)


def count_tokens(docs: DataFrame, ranges: int, text: str = "text") -> Counts:
    """Count every word of every text, and the end of each as one more token."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text, 4 << 20):
            h, n = np.unique(_tokens(block, text)[1], return_counts=True)
            yield _packed(h, n, np.empty((len(h), 0), np.int8), ranges)

    def add(table: pa.Table) -> pa.Table:
        h, which = np.unique(_unpacked(table, "hashes", np.uint64), return_inverse=True)
        n = np.bincount(which, _unpacked(table, "counts", np.int32)).astype(np.int64)
        return pa.table({"total": [int(n.sum())], "different": [len(h)], "hashes": [h.tobytes()], "counts": [n.tobytes()]},
                        schema=pa.schema([("total", pa.int64()), ("different", pa.int64()), ("hashes", pa.binary()), ("counts", pa.binary())]))

    counted = stored(docs.select(text).mapInArrow(send, _PACKED).groupBy("range").applyInArrow(
        add, "total long, different long, hashes binary, counts binary"), "counts")
    total, different = (x or 0 for x in counted.agg(F.sum("total"), F.sum("different")).first())
    least = max(1, total * FREQUENT)

    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            h, n = (np.frombuffer(b"".join(batch[c].to_pylist()), t) for c, t in (("hashes", np.int64), ("counts", np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(h[n >= least]), pa.array(n[n >= least])], names=["hash", "n"])

    top = counted.select("hashes", "counts").mapInArrow(often, "hash long, n long").toPandas()
    h = top["hash"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(h)
    return Counts(total, different, h[order], top["n"].to_numpy(np.int64)[order])


def score_texts(docs: DataFrame, learned: str, tokenizer: str, text: str = "text", key: str = "doc_id",
                network_share: float = 0.8) -> DataFrame:
    """Score all texts, learning from the rows where column ``learned`` is true.

    Per row: ``key`` (a whole number), ``learned``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` (counts of words plus one) and ``score``
    (the model), both as log10 probabilities.  A null text is an empty one,
    which has only its end.  The network and the counts learn from the whole of
    every learned text.  ``network_share`` is the weight of the network in the probability of
    a word, the rest is that of its count.
    """
    ranges = max(1, text_bytes(docs, text) // RANGE_BYTES)
    train = docs.filter(F.col(learned))
    counts = count_tokens(train, ranges, text)
    cuts = F.posexplode_outer(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PASSAGE}}}"), F.lit(0))).alias("at", "text")
    n = train.agg(F.sum(F.ceil(F.char_length(text) / PASSAGE))).first()[0] or 1
    tasks = max(1, round(n / TASK_PASSAGES))
    passages = train.select(F.col(key).alias("key"), cuts).select(
        F.pmod(F.xxhash64(F.lit("task"), "key", "at"), F.lit(tasks)).alias("share"), F.coalesce("text", F.lit("")).alias("text"))
    model = train_attention(stored(passages, "passages"), tokenizer)
    smooth = np.log10(counts.total + counts.different + 1)
    scale = (1 - network_share) / max(1, counts.total)
    rows = "kind int, " + _PACKED

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = column_tokenizer(tokenizer)
        for block in blocks(batches, text, SCORED_BYTES):
            words, h, row = _tokens(block, text)
            n = counts.find(h)
            known = n > 0
            # The network's probability of a word is that of its ids.
            ids, ends, parts = encoder.encode_parts(block[text])
            full, owner = with_ends(ids, ends[parts.first])
            logs = np.append(0, np.cumsum(model.score(full, owner).astype(np.float64)))
            begin = ends[np.searchsorted(parts.start, words.start)] + words.row
            stop = ends[np.searchsorted(parts.start, words.stop)] + words.row
            last = ends[parts.first[1:]] + np.arange(len(block))
            net = np.append(logs[stop] - logs[begin], logs[last + 1] - logs[last])
            own = np.log(n[known] * scale + network_share * np.exp(net[known]) + 1e-300)
            size = len(block)
            base = np.bincount(row[known], np.log10(n[known] + 1), size)
            facts = np.stack([np.bincount(row, minlength=size), np.bincount(row[known], minlength=size), base, np.bincount(row[known], own, size) / np.log(10)], axis=1)
            keys = block[key].to_numpy(zero_copy_only=False).astype(np.int64)
            learns = block[learned].to_numpy(zero_copy_only=False).astype(bool)
            # Sums of each text, then its rare words for their counts.
            of = row[~known]
            packed = _packed(h[~known], np.where(learns[of], 1, -1) * np.maximum(1, -net[~known] * SPELLED), keys[of], ranges)
            yield pa.RecordBatch.from_arrays([pa.array(np.ones(len(packed), np.int32)), *packed.columns], names=["kind", *packed.schema.names])
            yield pa.RecordBatch.from_arrays(
                [pa.array([0], pa.int32()), pa.array([int(keys[0] % ranges)], pa.int32()), pa.array([b""], pa.binary()),
                 pa.array([facts.tobytes()], pa.binary()), pa.array([keys.tobytes()], pa.binary())], names=["kind", *packed.schema.names])

    sums = T.StructType([T.StructField("key", T.LongType()), *(T.StructField(c, T.DoubleType()) for c in ("tokens", "known", "base", "model"))])
    # Sums of many texts travel together, since most texts have words in most ranges.
    parcels = "part int, keys binary, sums binary"

    def settle(table: pa.Table) -> pa.Table:
        facts = table.filter(pa.compute.equal(table["kind"], 0))
        table = table.filter(pa.compute.equal(table["kind"], 1))
        keys, values = _unpacked(facts, "keys", np.int64), _unpacked(facts, "counts", np.float64).reshape(-1, 4)
        own, spelled = _unpacked(table, "keys", np.int64), _unpacked(table, "counts", np.int32)
        if len(own):
            _, which = np.unique(_unpacked(table, "hashes", np.uint64), return_inverse=True)
            n = np.bincount(which, spelled > 0)[which]  # only learned texts count
            p = n * scale + network_share * np.exp(-np.abs(spelled) / SPELLED)
            each, of = np.unique(own, return_inverse=True)
            more = np.zeros((len(each), 4))
            more[:, 1] = np.bincount(of, n > 0)
            more[:, 2] = np.bincount(of, np.log10(n + 1))
            more[:, 3] = np.bincount(of, np.where(n > 0, np.log10(p + 1e-300), np.log10(network_share) - np.abs(spelled) / SPELLED / np.log(10)))
            keys, values = np.append(keys, each), np.concatenate([values, more])
        part = keys % ranges
        order = np.argsort(part, kind="stable")
        groups = [g for g in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(g)]
        return pa.table([pa.array([part[g[0]] for g in groups], pa.int32()), *(pa.array([x[g].tobytes() for g in groups], pa.binary()) for x in (keys, values))],
                        names=["part", "keys", "sums"])

    def total(table: pa.Table) -> pa.Table:
        each, of = np.unique(_unpacked(table, "keys", np.int64), return_inverse=True)
        values = _unpacked(table, "sums", np.float64).reshape(-1, 4)
        return pa.table([pa.array(each), *(pa.array(np.bincount(of, v, len(each))) for v in values.T)], names=sums.names)

    whole = docs.select(key, learned, text).mapInArrow(score, rows).groupBy("range").applyInArrow(settle, parcels)
    totals = whole.groupBy("part").applyInArrow(total, sums)
    return docs.select(key, learned).join(totals, F.col(key) == F.col("key"), "left").select(
        key, learned, F.col("tokens").cast("long").alias("n_tokens"), F.col("known").cast("long").alias("n_known"),
        F.lit(counts.total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("tokens") * F.lit(float(smooth))).alias("base_score"), F.col("model").alias("score"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probabilities of every document, learned from six sevenths of them."""
    docs = documents(spark, sf_dir).select("doc_id", "text", (fold("doc_id", 7) != 2).alias("learned"))
    scored = score_texts(docs, "learned", os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json")
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
