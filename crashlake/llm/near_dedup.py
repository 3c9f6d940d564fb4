"""Near-duplicate documents by a chosen-path similarity join.

A document is the set of its word shingles.  Each of several independent trees
branches the documents by their least shingle hashes in a few chosen bins, one
bin a level, until a node is small enough to compare all its documents.
Similar documents share most of those hashes, so some tree keeps them together.
Sketches only propose groups; links are confirmed on whole shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlake.llm.components import connected_components
from crashlake.llm.tables import documents, stored
from crashlake.llm.words import SPACED, Words, blocks, mixed

#: Bins of a sketch; each keeps 16 bits of its least shingle hash, 0 if empty.
BINS = 64
#: A pair at the threshold stays together in a tree with probability
#: threshold ** (levels - 1), as the first level is the tree.  Documents get so many trees at first, and further ones
#: until all their trees together miss a pair with at most this probability.
TREES = 16
MISSED = 1e-6
#: Levels that every node has, and the deepest.
LEVELS, DEEPEST = 3, 12
#: Documents of a node that are all compared with each other.
NODE = 256
#: Documents whose whole sets meet in one group, and their shingles.
GROUP, GROUP_SHINGLES = 1024, 4 << 20
#: How far below the true similarity a sketch may put a pair: 3.5 deviations.
SLACK = 0.16

_HASH = np.uint64((1 << 48) - 1)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted different shingle hashes of each text, and where each begins.

    A text with fewer than ``size`` words has its whole sequence as one shingle;
    one without words has none.
    """
    words = Words(texts, SPACED, lower=True)
    at, h = words.windows(size)
    row = words.row[at]
    count = np.diff(words.first)
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        whole = [hash_sequence(words.hashes[words.first[i] : words.first[i + 1]]) for i in short]
        row, h = np.concatenate([row, short]), np.concatenate([h, np.array(whole, np.uint64)])
    keys = np.sort(row.astype(np.uint64) << np.uint64(48) | h >> np.uint64(16))
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    first = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(48))
    return keys & _HASH, first


def hash_sequence(h: np.ndarray) -> np.uint64:
    out = np.uint64(len(h))
    for x in h:
        out = mixed(np.array([out ^ x]))[0]
    return out


def sketches(h: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of bins for each set."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    bins = row * BINS + (h >> np.uint64(42)).astype(np.int64)
    least = np.append(True, bins[1:] != bins[:-1]) if len(h) else np.empty(0, bool)
    out = np.zeros((len(first) - 1) * BINS, np.uint16)
    out[bins[least]] = mixed(h[least]) % np.uint64(65535) + np.uint64(1)
    return out.reshape(-1, BINS)


def tree_paths(sketch: np.ndarray, trees: range = range(TREES)) -> np.ndarray:
    """Documents by trees by levels: the hash in each chosen bin.  An empty bin
    takes the hash of the next one that isn't."""
    full = sketch.copy()
    for step in (1 << k for k in range(BINS.bit_length())):
        full = np.where(full == 0, np.roll(full, -step, axis=1), full)
    rng = np.random.default_rng(11)
    chosen = np.stack([rng.permutation(BINS)[:DEEPEST] for _ in range(trees.stop)])[trees.start :]
    return full[:, chosen]


def alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity of sketches, from bins that either fills."""
    return ((a == b) & (a > 0)).sum(axis=-1) / np.maximum(((a > 0) | (b > 0)).sum(axis=-1), 1)


def _proposals(path: np.ndarray, sketch: np.ndarray, least: float, depth: np.ndarray, rank: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of one node list, sorted by path: links that hold together all
    groups of similar sketches, each row linked once, to the lowest rank around.
    ``depth`` takes the levels of each row."""
    joined = Forest(len(path))
    todo = [(np.arange(len(path)), LEVELS)]
    while todo:
        rows, level = todo.pop()
        # Cut the rows where the first levels of their paths differ.
        depth[rows] = level
        keys = path[rows, :level]
        ends = np.flatnonzero(np.append((keys[1:] != keys[:-1]).any(axis=1), True)) + 1
        starts = np.append(0, ends[:-1])
        size = ends - starts
        pairs = starts[size == 2]
        a, b = rows[pairs], rows[pairs + 1]
        ok = alike(sketch[a], sketch[b]) >= least
        yield joined.links(a[ok], b[ok])
        for s, e in zip(starts[size > 2].tolist(), ends[size > 2].tolist()):
            node = rows[s:e]
            if len(node) > NODE and level < DEEPEST:
                # Near copies of one text meet here; only others need more levels.
                one = node[rank[node].argmin()]
                near = alike(sketch[node], sketch[one]) >= least
                yield joined.links(np.full(near.sum(), one), node[near])
                if not near.all():
                    todo.append((node, level + 1))
                continue
            left = node[rank[node].argsort()]  # more than a node's only if all levels agree
            while len(left) > 1:  # walk through the similar ones of each in turn
                one, left = left[0], left[1:]
                queue = [one]
                while queue and len(left):
                    near = alike(sketch[left], sketch[queue.pop()]) >= least
                    yield joined.links(np.full(near.sum(), one), left[near])
                    queue += left[near].tolist()
                    left = left[~near]


class Forest:
    """Which rows are joined already."""

    def __init__(self, size: int):
        self.above = list(range(size))

    def root(self, row: int) -> int:
        while self.above[row] != row:
            self.above[row] = row = self.above[self.above[row]]
        return row

    def links(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Those of the pairs that join something new."""
        new = []
        for i, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
            x, y = self.root(x), self.root(y)
            if x != y:
                self.above[y] = x
                new.append(i)
        return a[new], b[new]


def candidate_links(sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a``, ``b`` of keys that join all documents whose sketches are
    similar and meet in a node of some tree.

    Documents in crowded nodes branch on for more levels, which parts more
    similar pairs, so they get further trees.  A pair is missed no more often
    than the trees of either document say.
    """
    # What a tree of the first levels only adds to the log of missing a pair.
    flat = _parted(similarity)[LEVELS]
    links, sets, missed = [], sets.select("key", "sketch"), None
    trees = range(max(TREES, math.ceil(math.log(MISSED) / flat)))
    while True:
        found = stored(_planted(sets, similarity, trees), "proposals")
        links.append(found.filter("b is not null").select("a", "b"))
        deep = found.filter("b is null").groupBy(F.col("a").alias("key")).agg(F.sum("miss").alias("more"))
        now = deep if missed is None else missed.join(deep, "key", "left").select("key", (F.col("missed") + F.coalesce("more", F.lit(0.0))).alias("more"))
        missed = stored(now.select("key", (F.col("more") + len(trees) * flat).alias("missed")).filter(F.col("missed") > math.log(MISSED)), "missed")
        if missed.isEmpty():
            return _gathered(reduce(DataFrame.unionByName, links))
        sets = stored(sets.join(missed.select("key"), "key"), "crowded")
        trees = range(trees.stop, trees.stop + 2 * TREES)


def _gathered(links: DataFrame) -> DataFrame:
    """The same groups from fewer links.  Trees link a document to different
    others; it keeps the link to the smallest, which is linked to the rest."""
    others = F.array_sort(F.collect_set(F.least("a", "b")))
    near = links.groupBy(F.greatest("a", "b").alias("b")).agg(others.alias("near"))
    linked = F.concat(F.array("b"), F.slice("near", 2, 1 << 30))
    return near.select(F.get("near", F.lit(0)).alias("a"), F.explode(linked).alias("b")).distinct()


def _parted(similarity: float) -> list[float]:
    """The log of the chance that a tree parts a pair, by levels."""
    return [0.0, 0.0, *(math.log(1 - min(similarity, 0.999) ** (level - 1)) for level in range(2, DEEPEST + 1))]


def _planted(sets: DataFrame, similarity: float, trees: range) -> DataFrame:
    """Links ``a``, ``b`` from some trees.  Rows without ``b`` tell by how much
    the log of missing a pair of ``a`` exceeds that of the first levels."""
    key = sets.schema["key"].dataType
    rows = T.StructType([T.StructField("path", T.BinaryType()), T.StructField("key", key), T.StructField("sketch", T.BinaryType())])

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.slice(at, 2000)
                sketch = np.frombuffer(b"".join(part["sketch"].to_pylist()), np.uint16).reshape(-1, BINS)
                for tree, path in zip(trees, tree_paths(sketch, trees).transpose(1, 0, 2)):
                    path = np.concatenate([np.full((len(path), 1), tree, np.uint16), path], axis=1).byteswap()
                    yield pa.RecordBatch.from_arrays([pa.array([p.tobytes() for p in path], pa.binary()), part["key"], part["sketch"]], names=rows.names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        cut = False
        miss = np.array(_parted(similarity))
        batches = iter(batches)
        more = True
        while more:
            batch = next(batches, None)
            more = batch is not None
            table = pa.Table.from_batches([batch]) if more else None
            if held is not None:
                table = pa.concat_tables([held, table]) if more else held
            if table is None or not len(table):
                continue
            path = np.frombuffer(b"".join(table["path"].to_pylist()), np.uint16).reshape(len(table), -1)
            done = len(table)
            if more:  # the last node may go on in the next batch
                same = (path[:, :LEVELS] == path[-1, :LEVELS]).all(axis=1)
                tail = int(np.argmin(same[::-1])) if not same.all() else len(same)
                done -= tail if tail <= 4 * NODE else 0
            held = table.slice(done) if done < len(table) else None
            if done:
                sketch = np.frombuffer(b"".join(table["sketch"].slice(0, done).to_pylist()), np.uint16).reshape(-1, BINS)
                before, cut = cut, more and done == len(table)
                depth = np.full(done, LEVELS)
                keys = table["key"].slice(0, done).combine_chunks()
                rank = np.empty(done, np.int64)
                rank[pc.sort_indices(keys).to_numpy()] = np.arange(done)
                found = list(_proposals(path[:done], sketch, similarity - SLACK, depth, rank))
                # Rows beside a cut haven't met all of their node.
                depth[: NODE * before] = DEEPEST
                depth[done - min(done, NODE * cut) :] = DEEPEST
                deep = np.flatnonzero(depth > LEVELS)
                a, b = (np.concatenate([p[i] for p in found]).astype(np.int64) for i in (0, 1))
                yield pa.RecordBatch.from_arrays([keys.take(pa.array(a)), keys.take(pa.array(b)), pa.nulls(len(a), pa.float64())], names=links.names)
                yield pa.RecordBatch.from_arrays([keys.take(pa.array(deep)), pa.nulls(len(deep), keys.type), pa.array(miss[depth[deep]] - miss[LEVELS])], names=links.names)

    links = T.StructType([T.StructField("a", key), T.StructField("b", key), T.StructField("miss", T.DoubleType())])
    # Sorting by path makes the nodes; ranges may cut a large one deep down.
    nodes = sets.mapInArrow(plant, rows).repartitionByRange("path").sortWithinPartitions("path")
    return nodes.mapInArrow(compare, links)


def _confirmed(h: np.ndarray, first: np.ndarray, similarity: float, root: np.ndarray, side: np.ndarray) -> np.ndarray:
    """A number for each set, the same for all that links of at least that
    similarity join.

    Rows of the same ``root`` are joined already.  If there are two sides, only
    links across count.  An index from shingles to sets gives what a set has in
    common with all others at once.
    """
    n, size, root = len(first) - 1, np.diff(first), root.copy()
    owner = np.repeat(np.arange(n), size)
    by = np.argsort(h, kind="stable")
    _, start, count = np.unique(h[by], return_index=True, return_counts=True)
    which = np.empty(len(h), np.int64)
    which[by] = np.repeat(np.arange(len(start)), count)
    owners = owner[by]
    for i in range(1, n):
        if (root[:i] == root[i]).all():
            continue
        own = which[first[i] : first[i + 1]]
        own = own[count[own] > 1]
        many = count[own]
        ends = np.cumsum(many)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start[own] - ends + many, many)
        both = np.bincount(owners[places], minlength=n)[:i]
        near = np.flatnonzero((both > 0) & (both >= similarity * (size[i] + size[:i] - both) - 1e-9) & (root[:i] != root[i]) & ((side[:i] != side[i]) | (side[i] < 0)))
        for j in near[np.unique(root[near], return_index=True)[1]].tolist():
            root[root == root[j]] = root[i]
    return root


def near_duplicates(docs: DataFrame, shingle: int = 5, similarity: float = 0.8, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_shingles`` and ``component``: the smallest key that a
    document reaches over links of at least that Jaccard similarity.

    Keys are never null and don't repeat.  Documents without words are linked
    with nothing.  Equal sets are one class, so copies cost no comparisons.
    """
    kind = docs.schema[key].dataType
    schema = T.StructType([
        T.StructField("key", kind), T.StructField("n_shingles", T.LongType()), T.StructField("one", T.LongType()),
        T.StructField("two", T.LongType()), T.StructField("sketch", T.BinaryType())])

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            h, first = shingle_sets(block[text], shingle)
            sums = [np.append(np.uint64(0), np.cumsum(mixed(h + np.uint64(salt)))) for salt in (1, 2)]
            sketch = sketches(h, first)
            yield pa.RecordBatch.from_arrays(
                [block[key], pa.array(np.diff(first)), *(pa.array((s[first[1:]] - s[first[:-1]]).view(np.int64)) for s in sums),
                 pa.array([s.tobytes() for s in sketch], pa.binary())], names=schema.names)

    docs = docs.select(key, text)
    sets = stored(docs.mapInArrow(summarize, schema), "sets")
    same = ["n_shingles", "one", "two"]
    classes = stored(sets.filter("n_shingles > 0").groupBy(*same).agg(F.min(F.struct("key", "sketch")).alias("m")).select(*same, "m.*"), "classes")

    groups = connected_components(candidate_links(classes, similarity))
    weights = classes.select(F.col("key").alias("node"), "n_shingles")
    sizes = groups.join(weights, "node").groupBy("component").agg(F.count("*").alias("sets"), F.sum("n_shingles").alias("shingles"))
    # A large group is cut into parts.
    parts = F.ceil(F.greatest(F.col("sets") / GROUP, F.col("shingles") / GROUP_SHINGLES)).cast("int")
    members = groups.join(sizes.filter("sets > 1"), "component").select(
        "node", "component", parts.alias("parts"), F.pmod(F.xxhash64("node"), parts).cast("int").alias("part"))
    # Both steps below read the texts of groups from here; no other text moves again.
    members = stored(members.join(docs, members["node"] == docs[key]).select("node", "component", "parts", "part", text), "groups")
    whole = T.StructType([T.StructField("component", kind), T.StructField("part", T.IntegerType()), T.StructField("other", T.IntegerType()),
                          T.StructField("side", T.IntegerType()), T.StructField("node", kind), T.StructField("root", kind), T.StructField("shingles", T.BinaryType())])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            h, first = shingle_sets(block[text], shingle)
            data = [h[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([*(block[c] for c in whole.names[:-1]), pa.array(data, pa.binary())], names=whole.names)

    def confirm(table: pa.Table) -> pa.Table:
        data = table["shingles"].to_pylist()
        first = np.append(0, np.cumsum([len(d) // 8 for d in data]))
        roots = pc.dictionary_encode(table["root"].combine_chunks())
        own, keys = roots.indices.to_numpy().astype(np.int64), roots.dictionary
        joined = np.empty(len(keys), np.int64)
        joined[own] = _confirmed(np.frombuffer(b"".join(data), np.uint64), first, similarity, own, table["side"].to_numpy())
        # What is joined hangs on its smallest key: labels cross a star at once, a chain only in many rounds.
        order = pc.sort_indices(keys).to_numpy().astype(np.int64)
        _, least, which = np.unique(joined[order], return_index=True, return_inverse=True)
        center = order[least[which]]
        return pa.table({"a": keys.take(pa.array(center[center != order])), "b": keys.take(pa.array(order[center != order]))})

    def confirmed(places: DataFrame) -> DataFrame:
        """Links among the sets that share a component, part and other part."""
        full = places.select(*whole.names[:-1], text).mapInArrow(collect, whole)
        return full.groupBy("component", "part", "other").applyInArrow(confirm, T.StructType([T.StructField("a", kind), T.StructField("b", kind)]))

    # First each part by itself.  The first document of a group is in all its
    # parts, so that its near copies join across them.
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    alone = members.withColumn("part", F.explode(F.when(F.col("node") == F.col("component"), every).otherwise(F.array("part"))))
    links = confirmed(alone.select("component", "part", F.lit(0).alias("other"), F.lit(-1).alias("side"), "node", F.col("node").alias("root"), text))
    large = members.filter("parts > 1")
    if not large.isEmpty():
        # Then documents outside the largest set of joined ones against all.
        roots = connected_components(links).withColumnRenamed("component", "root")
        links = roots.select(F.col("root").alias("a"), F.col("node").alias("b")).filter("a != b")
        large = large.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        most = large.groupBy("component", "root").count().groupBy("component").agg(F.max_by("root", F.struct("count", "root")).alias("most"), F.sum("count").alias("sets"), F.max("count").alias("joined"))
        # As many parts of the others as their share of the whole group.
        others = F.ceil(F.col("parts") * (F.col("sets") - F.col("joined")) / F.col("sets")).cast("int")
        large = stored(large.join(most.select("component", "most", "sets", "joined"), "component").withColumn("others", others).filter("others > 0"), "large")
        one = large.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("others") - 1))).withColumn("side", F.lit(0))
        two = large.filter(F.col("root") != F.col("most")).withColumn("other", F.pmod(F.xxhash64(F.lit("other"), "node"), F.col("others")).cast("int")).withColumn(
            "part", F.explode(every)).withColumn("side", F.lit(1))
        links = links.unionByName(confirmed(one.select(*whole.names[:-1], text).unionByName(two.select(*whole.names[:-1], text))))
    joined = connected_components(links)
    classes = classes.join(joined, classes["key"] == joined["node"], "left").select(*same, F.coalesce("component", "key").alias("component"))
    return sets.join(classes, same, "left").select(F.col("key").alias(key), "n_shingles", F.coalesce("component", "key").alias("component"))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    found = near_duplicates(documents(spark, sf_dir), shingle=3, similarity=0.85)
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"), (F.col("doc_id") == F.col("component")).alias("kept"))
