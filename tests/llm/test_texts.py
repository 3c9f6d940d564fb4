"""Text operators against brute force on small rows, odd ones included.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from crashlake.llm.components import connected_components
from crashlake.llm import (
    chat, components, decontamination, language_id, line_dedup, lm_scoring, near_dedup, packing, quality_rules, substring_dedup, tokens, toxicity,
)
from crashlake.llm.words import SPACED as SPACED_BYTES
from crashlake.llm.words import Words, blocks

SCHEMA = "doc_id long, text string, lang string, source string"
SPACED = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([5, 60, 150]))) for _ in range(60)]
    for i in range(20):  # near copies, and a passage that many share
        words = texts[i].split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
        texts.append(texts[i + 20] + "\n" + texts[40])
    texts += [texts[0], texts[0], None, "", " \n\t", "one", "É ünï x", "a " * 3000]
    return [(i, t, "en" if i % 3 else "fr", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_near_duplicates(docs, rows):
    parent, sets = {}, {}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, text, *_ in rows:
        w = re.findall(SPACED, text or "")
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
        parent[i] = i
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and both >= 0.8 * len(sets[i] | sets[j]) and root(i) != root(j):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    got = {r.doc_id: (r.n_shingles, r.component) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), root(i)) for i in sets}


def test_near_copies_in_a_crowd_are_proposed(spark):
    """Texts of one template crowd the nodes; each has a copy at the threshold."""
    rng = np.random.default_rng(3)
    n, bins = 10000, near_dedup.BINS
    one = np.where(rng.random((n, bins)) < 0.59, rng.integers(1, 65536, bins), rng.integers(1, 65536, (n, bins))).astype(np.uint16)
    changed = rng.random((n, bins)).argsort(axis=1) < 12
    two = np.where(changed, rng.integers(1, 65536, (n, bins)), one).astype(np.uint16)
    rows = [(i, s.tobytes()) for i, s in enumerate(np.concatenate([one, two]))]
    links = near_dedup.candidate_links(spark.createDataFrame(rows, "key long, sketch binary"), 0.8)
    group = {r.node: r.component for r in connected_components(links).collect()}
    assert sum(group.get(i, -1) != group.get(i + n, -2) for i in range(n)) == 0
    assert max(Counter(group.values()).values()) < n / 50  # the crowd itself isn't proposed


def test_a_chain_of_near_copies_is_joined_in_few_rounds(spark, monkeypatch):
    """Each text only resembles its neighbours, yet joining them all takes no
    more steps than a group around one text."""
    words = [f"w{i}" for i in range(900)]
    rows = [(i * 37 % 80, " ".join(words[10 * i : 10 * i + 100])) for i in range(80)]
    stored, written = components.stored, []
    monkeypatch.setattr(components, "stored", lambda df, name: written.append(name) or stored(df, name))
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component for r in got} == {0}
    assert written.count("labels") <= 7


def test_one_link_for_each_of_many_near_copies(spark):
    """A cloud of near copies is held together by few links, and a document
    that only resembles them stays outside."""
    rng = np.random.default_rng(5)
    base = [f"w{i}" for i in range(100)]
    rows = []
    for i in range(3000):
        words = list(base)
        for k in rng.integers(0, 100, rng.choice([1, 1, 1, 2, 6])):
            words[k] = f"x{rng.integers(10**6)}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(96)} for i, t in rows}
    index, parent = {}, list(range(3000))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, own in sets.items():
        both = Counter(j for s in own for j in index.get(s, ()))
        for j, n in both.items():
            if n >= 0.8 * (len(own) + len(sets[j]) - n) and root(i) != root(j):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
        for s in own:
            index.setdefault(s, []).append(i)
    got = {r.doc_id: r.component for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {i: root(i) for i in sets} and 1000 < Counter(got.values())[0] < 3000

    def sketched(batches):
        for batch in batches:
            h, first = near_dedup.shingle_sets(batch["text"], 5)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([s.tobytes() for s in near_dedup.sketches(h, first)])], names=["key", "sketch"])

    links = near_dedup.candidate_links(docs.mapInArrow(sketched, "key long, sketch binary"), 0.8)
    assert links.count() < 1.5 * 3000


def test_repeated_words(docs, rows):
    seen, want = set(), {}
    for i, text, *_ in rows:
        w = re.findall(SPACED, text or "")
        runs = [tuple(w[k : k + 13]) for k in range(len(w) - 12)]
        gone = {k + j for k, run in enumerate(runs) if run in seen for j in range(13)}
        seen.update(runs)
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in substring_dedup.drop_repeated_words(docs).collect()}
    assert got == want


def test_benchmark_phrases(spark, docs, rows):
    whole = rows[3][1].split()
    items = [(1, " ".join(whole[:5]).upper()), (2, rows[45][1]), (3, None), (4, "..."), (5, "not there at all")]
    found = decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    by_id = {r.doc_id: r for r in found.collect()}
    assert len(by_id) == len(rows)
    assert "1" in by_id[3]["items"] and by_id[3].n_hit >= 5
    assert by_id[45]["items"] == ["2"] and by_id[45].n_hit == by_id[45].n_words and by_id[45].contaminated
    assert by_id[102].n_words == 0 and not by_id[102].contaminated


def test_one_index_answers_any_benchmark(spark, monkeypatch):
    """Against a search of every window in every text; the second benchmark is
    looked up in several parts.  Documents share words, items and keys."""
    rng = random.Random(11)
    texts = [" ".join(rng.choices("abcdef", k=rng.choice([0, 3, 20, 300]))) for _ in range(60)] + [None]
    docs = spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)], "doc_id long, text string")
    index = decontamination.build_index(docs.repartition(3))
    for size in (1 << 20, 300):
        monkeypatch.setattr(decontamination, "PART_BYTES", size)
        items = {f"i{k}": " ".join(rng.choices("abcdef", k=rng.choice([0, 4, 5]))) for k in range(40)}
        items |= {f"long{k}": rng.choice([t for t in texts if t])[k : k + 60].strip() for k in range(30)}
        want = Counter()
        for i, t in enumerate(texts):
            words, hit, names = (t or "").split(), set(), set()
            for name, own in items.items():
                own = own.split()
                for k in range(max(1, len(own) - 12) if own else 0):
                    window = own[k : k + 13]
                    for at in range(len(words) - len(window) + 1):
                        if words[at : at + len(window)] == window:
                            hit.update(range(at, at + len(window)))
                            names.add(name)
            want[i // 2, len(words), tuple(sorted(hit)), tuple(sorted(names))] += 1
        found = decontamination.find_benchmark(index, spark.createDataFrame([*items.items(), (None, "a b")], "item_id string, text string")).collect()
        assert Counter((r.key, r.n_words, tuple(w for s in r.spans for w in range(s.start, s.stop)), tuple(r["items"])) for r in found) == want
        assert found and sum(len(r["items"]) for r in found) > 50


def test_phrase_lists_with_slop():
    lists, places = np.array([0, 2, 4]), np.array([1, 9, 2, 12])
    assert decontamination.find_phrase(np.array([0, 1]), lists, places).tolist() == [1]
    assert decontamination.find_phrase(np.array([0, 1]), lists, places, slop=2).tolist() == [1, 9]


def test_repeated_lines_go_and_the_rest_stays(spark):
    passage = "\n".join(f"shared line {i}" for i in range(40))
    rows = [(1, f"own first\n{passage}\nown last"), (2, f"other\n\nlines\n{passage}\nend"), (3, "alone"), (4, None), (5, "")]
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string"), count="gone").collect()}
    assert got[1].text == rows[0][1] and got[3].text == "alone" and got[4].text is None and got[5].text == ""
    assert got[2].gone >= 25 and got[2].text.startswith("other\n\nlines\n") and got[2].text.endswith("end")


def test_short_repeated_passages_go_whole(spark):
    """A line goes if it and a neighbour stand together at an earlier place."""
    rng = random.Random(8)
    source = [f"shared line {i}" for i in range(300)]
    rows = [(0, "\n".join(source))]
    for i in range(1, 60):
        at, n = rng.randrange(290), rng.choice([1, 2, 3, 4, 5, 6])
        own = [f"own line {i} {k}" for k in range(6)]
        rows.append((i, "\n".join(own[:3] + source[at : at + n] + own[3:])))
    rows.append((60, "twice\ntwice\ntwice"))
    seen, want = set(), {}
    for i, text in rows:
        lines, gone = text.split("\n"), set()
        for k, both in enumerate(zip(lines, lines[1:])):
            gone |= {k, k + 1} if both in seen else set()
            seen.add(both)
        want[i] = ("\n".join(x for k, x in enumerate(lines) if k not in gone), len(gone))
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.text, r.gone) for r in line_dedup.drop_repeated_lines(frame, count="gone").collect()}
    assert got == want and sum(n for _, n in want.values()) > 100


def test_copied_text_leaves_no_remnant(spark):
    """Copies, with and without other copied texts around them, go whole."""
    texts = ["\n".join(f"text {t} line {i}" for i in range(12)) for t in range(40)]
    rows = list(enumerate(texts + texts + [a + "\n" + b for a, b in zip(texts, texts[1:])]))
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    left = {r.doc_id: r.text for r in corpus_pipeline.drop_known_lines(spark, docs, "").collect()}
    assert left == dict(enumerate(texts))


def test_near_copy_leaves_no_remnant(spark):
    """One changed line of forty doesn't stay behind as a text of its own."""
    lines = [f"line {i} of a text" for i in range(40)]
    rows = [(1, "\n".join(lines)), (2, "\n".join([*lines[:20], "one changed line", *lines[21:]])), (3, "\n".join(lines[:4] + [f"own {i} of a text" for i in range(4)]))]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    left = {r.doc_id: r.text for r in corpus_pipeline.drop_known_lines(spark, docs, "").collect()}
    assert left == {1: rows[0][1], 3: "\n".join(f"own {i} of a text" for i in range(4))}


def test_rows_without_their_own_key_are_judged_alone(spark, work):
    texts = ["\n".join(f"text {t} line {i}" for i in range(12)) for t in range(4)]
    rows = [(None, texts[0]), (None, texts[1]), (None, "new\n" + texts[0]), (7, texts[2]), (7, texts[2] + "\nend"), (7, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter((r.doc_id, r.text) for r in line_dedup.drop_repeated_lines(docs.coalesce(1)).collect())
    assert got == Counter([(None, texts[0]), (None, texts[1]), (None, "new"), (7, texts[2]), (7, "end"), (7, texts[3])])

    spark.createDataFrame([(1, texts[1])], "item_id long, text string").write.parquet(f"{work}/benchmark.parquet")
    docs = spark.createDataFrame([(None, texts[0]), (None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3])], "doc_id long, text string")
    once = corpus_pipeline.keep_one_of_each_group(spark, docs, work)
    assert sorted(r.text for r in once.collect()) == texts
    assert sorted(r.text for r in corpus_pipeline.drop_contaminated(spark, once, work).collect()) == [texts[0], *texts[2:]]


def test_remembered_word_parts_take_little_memory():
    """Every Python worker of an executor has them, also while it waits."""
    tracemalloc.start()
    try:
        known = tokens._Known()
        assert tracemalloc.get_traced_memory()[0] < 45e6
    finally:
        tracemalloc.stop()
    keys = np.random.default_rng(1).integers(1, 2**63, 1000, dtype=np.uint64)
    assert (known.find(keys) == -1).all()
    entries = known.add(keys, np.full(1000, 2), np.arange(2000, dtype=np.uint32))
    found = known.find(keys)
    assert np.isin(found, [-1, *entries]).all() and (found == entries).mean() > 0.99
    assert known.ids[known.first[entries[7]] : known.first[entries[7] + 1]].tolist() == [14, 15]


def test_packing_round_trip(docs, rows):
    path = os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json"
    plain = Tokenizer.from_file(path)
    pieces = packing.pack_pieces(packing.token_pieces(docs, path, length=64).checkpoint(), capacity=64).collect()
    by_id, by_sequence = {}, {}
    for p in sorted(pieces, key=lambda p: p.piece):
        by_id.setdefault(p.doc_id, []).extend(np.frombuffer(p.ids, "<u4").tolist())
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert by_id == {i: plain.encode(t or "", add_special_tokens=False).ids + [1] for i, t, *_ in rows}
    for places in by_sequence.values():
        places.sort()
        assert [o for o, _ in places] == np.cumsum([0, *(n for _, n in places)])[:-1].tolist()
        assert sum(n for _, n in places) <= 64
    assert len(by_sequence) <= 1.03 * sum(p.length for p in pieces) / 64 + 1


def test_network_learns_from_every_text(spark, monkeypatch):
    class Passages(Exception):
        pass

    def train(passages, tokenizer):
        raise Passages(passages)

    monkeypatch.setattr(lm_scoring, "train_attention", train)
    long = "é\n😀 " * 1500
    docs = spark.range(13000).selectExpr("id AS doc_id", "concat('text ', id) AS text", "id > 0 AS learned").union(
        spark.createDataFrame([(13000, long, True), (13001, None, True)], "doc_id long, text string, learned boolean"))
    with pytest.raises(Passages) as found:
        lm_scoring.score_texts(docs, "learned", "")
    got = Counter(r.text for r in found.value.args[0].collect())
    assert got == Counter([*(f"text {i}" for i in range(1, 13000)), *(long[i : i + 2000] for i in range(0, len(long), 2000)), ""])


def test_each_window_is_learned_from(monkeypatch):
    seen = []
    monkeypatch.setattr(lm_scoring.AttentionModel, "gradients", lambda w, own, text, target: seen.extend(own.tolist()) or {})
    for n in (5, 5000):
        seen.clear()
        lm_scoring.improve({}, (np.arange(n),) * 3, 10, 0.01, 1)
        assert set(seen) == set(range(n))


def test_base_scores(spark, docs, rows):
    path = os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json"
    got = {r.doc_id: r for r in lm_scoring.score_texts(docs.withColumn("learned", F.col("doc_id") % 7 != 2), "learned", path).collect()}
    tokens = {i: re.findall(SPACED, (t or "").lower()) + [None] for i, t, *_ in rows if i != 106}
    counts = Counter(w for i in tokens if i % 7 != 2 for w in tokens[i]) + Counter(re.findall(SPACED, rows[106][1]) + [None])
    total = sum(counts.values())
    for i, own in tokens.items():
        want = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (got[i].n_tokens, got[i].train_tokens) == (len(own), total)
        assert abs(got[i].base_score - want) < 1e-6 and got[i].score < 0


def test_model_beats_word_counts_on_new_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").withColumn("learned", F.col("doc_id") % 7 != 2)
    scored = lm_scoring.score_texts(docs, "learned", os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json")
    r = scored.filter("not learned").agg(F.sum("score").alias("model"), F.sum("base_score").alias("base"), F.sum("n_tokens").alias("n")).first()
    assert r.model / r.n > r.base / r.n + 0.02


def test_network_gradients():
    """Gradients equal the change of the loss along a random direction."""
    rng = np.random.default_rng(1)
    model, half = lm_scoring.AttentionModel, lm_scoring.WINDOW // 2
    w = {k: x.astype(float) for k, x in model.start(4, 8, np.ones(16)).items()}
    seen, target = rng.integers(0, 16, (5, 2 * half)), rng.integers(0, 16, (5, half))
    text = np.sort(rng.integers(0, 2, seen.shape), axis=1)

    def loss(w):
        h, _ = model.attend(w, seen, text)
        return -sum(logs.sum() for *_, logs in model.choices(w, h.reshape(-1, 8), target.ravel())) / target.size

    for name, g in model.gradients(w, seen, text, target).items():
        step = rng.normal(size=g.shape) * 1e-4
        change = loss({**w, name: w[name] + step}) - loss({**w, name: w[name] - step})
        assert abs(change / 2 - (g * step).sum()) < 1e-9, name


def test_disguised_insults(spark):
    rng = random.Random(1)
    plain = ["river", "stone", "window", "garden", "letter", "market", "winter", "yellow"]
    rows, labels = [], []
    for i in range(400):
        words = rng.choices(plain, k=20)
        if i % 4 == 0:
            words[rng.randrange(20)] = "dumbhead"
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    texts = ["a dumbhead here", "a dumbh34d here", "d u m b h e a d", "dummmbhead", "a stone garden", "", None]
    assert (model.score(model.weigh(pa.array(texts), {})) >= 0.3).tolist() == [True] * 4 + [False] * 3


def test_more_disguises(spark):
    """Signs at the end, doubled letters, gaps, long stretches, and a word of
    one letter before a spaced insult.  Texts and the insult are made up."""
    rng = random.Random(2)
    plain = ["a", "river", "stone", "window", "garden", "letter", "market", "winter", "yellow"]
    rows = [(i, " ".join(rng.choices(plain, k=20) + ["mudface"] * (i % 4 == 0) + rng.choices(plain, k=2))) for i in range(400)]
    model = toxicity.fit_toxicity(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id long, toxic int"))
    texts = ["one mudfac3", "muddface", "mud-face", "mudf" + 90 * "a" + "ce", "a m u d f a c e", "5tone gardenn let-ter a w i n t e r!"]
    assert (model.score(model.weigh(pa.array(texts), {})) >= 0.3).tolist() == [True] * 5 + [False]


def test_letters_are_counted_after_those_before_them():
    """Against every letter of every word, looked at one by one."""
    words = {"abab": 3, "b": 2, "straße": 1, "слово": 5, "aaaaaaa": 4}
    expected = Counter()
    for word, n in words.items():
        spelled = f"^{word}$"
        for i in range(1, len(spelled)):
            for k in range(min(i, 4) + 1):
                expected[spelled[i - k : i], spelled[i]] += n
    found = list(toxicity.CharacterModel.contexts(list(words), list(words.values())))
    assert len(found) == len(expected) and {(a, b): n for a, b, n in found} == expected
    assert list(toxicity.CharacterModel.contexts([], [])) == []


def test_words_of_many_texts_take_little_memory():
    batch = pa.record_batch({"text": ["river stone window garden " * 40] * 8000})
    tracemalloc.start()
    for block in blocks(iter([batch])):
        assert len(Words(block["text"], SPACED_BYTES).hashes) == 160 * len(block)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 64 << 20


def test_toxicity_is_learned_from_all_labelled_texts(spark):
    """The insult is made up."""
    docs = spark.range(6600).selectExpr("id as doc_id", "if(id < 6000, 'river', 'mudface') as text")
    model = toxicity.fit_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id >= 6000) as toxic"))
    assert model.characters.counts["^"] == {"": 6600, "r": 6000, "m": 600}


def test_learning_from_empty_texts(spark):
    """Tasks whose labelled texts have no words, and no labelled text at all."""
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(["", None, "  ", "a word", "-"])], "doc_id long, text string").repartition(5)
    for labels in ([(0, 1), (1, 0), (2, 1), (3, 0), (4, 0)], [(0, 1)], []):
        model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert toxicity.score_toxicity(docs, model).filter("score between 0 and 1").count() == 5


def test_texts_without_letters_or_languages(spark):
    docs = spark.createDataFrame([(1, "12 -- 34 !! " * 9, "xx"), (2, "слово", "ru"), (3, None, None), (4, "--\u2014\u2014 5", "xx")], "doc_id long, text string, lang string")
    model = language_id.fit_language_filter(docs)
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify_languages(docs, model).collect()}
    assert got[1] == got[3] == got[4] == ("und", 0.0) and got[2][0] == "ru"
    none = language_id.fit_language_filter(docs.filter("lang is null"))
    assert {r.lang_pred for r in language_id.identify_languages(docs, none).collect()} == {"und"}


def test_languages(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = language_id.fit_language_filter(docs.filter("doc_id % 2 = 0"))
    found = language_id.identify_languages(docs.filter("doc_id % 2 = 1"), model, keep=("doc_id", "lang"))
    assert found.filter("lang = lang_pred").count() > 0.97 * found.count()
    assert model.predict(pa.array([None, "", "12 !?"]))[0] == ["und"] * 3


def test_quality_counts(docs, rows):
    for r in quality_rules.measure_text(docs).collect():
        text = r.row.text or ""
        words = re.findall(SPACED, text)
        runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(runs)
        again = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(3)}
        assert (r.measures.n_words, r.measures.word_chars, r.measures.n_repeat_words) == (len(words), sum(map(len, words)), len(again))


def test_reply_tree(spark):
    marks = r"<turn x> \</turn> <\\/turn>"
    rows = [("t", 1, None, "user", "hi", 1.0), ("t", 2, 1, "assistant", marks, 5.0), ("t", 3, 1, "assistant", "worse", 1.0),
            ("t", 4, 2, "user", None, 1.0), ("t", 5, 4, "assistant", "bye", 1.0), ("s", 1, None, None, "alone", None)]
    frame = spark.createDataFrame(rows, "tree string, node int, parent int, role string, text string, score double")
    got = {r.tree: r for r in chat.format_paths(frame).withColumn("turns", chat.read_turns(F.col("formatted"))).collect()}
    assert [tuple(t) for t in got["t"].turns] == [("user", "hi"), ("assistant", marks), ("user", ""), ("assistant", "bye")]
    assert [chat_text for chat_text in (got["t"].formatted[s.start : s.start + s.length] for s in got["t"].loss)][-1] == "bye"
    assert [tuple(t) for t in got["s"].turns] == [("", "alone")]
    assert chat.reply_paths(frame, branches=9).select("tree", "leaf").distinct().count() == 3


def test_conversation_without_an_id(spark):
    rows = [(None, 0, "user", "hi"), (None, 1, "assistant", "hello"), (3, 0, "user", "bye")]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.formatted_conversations(frame).collect()}
    assert got == {None: (2, 5), 3: (1, 0)}
    assert chat.reply_paths(chat.conversation_replies(frame)).filter("tree is null").count() == 2


def test_chunks_move_with_their_lines():
    """Chunks of a passage stay the same wherever it stands, and each pair of
    neighbouring lines lies in one chunk."""
    passage = "\n".join(f"line {i}\n" * (1 + i % 3) for i in range(300))
    c = line_dedup.Chunks(pa.array([passage, None, "", "alone", f"before\nit\n\n{passage}\nafter", "two\nlines"]))
    own = [{c.bytes(a, b) for a, b in zip(c.first, c.last) if c.lines.row[a] == r} for r in range(6)]
    assert 20 < len(own[0]) < 200 and len(own[0] - own[4]) <= 2 and own[1:4] == [set()] * 3 and own[5] == {b"two\nlines"}
    inside = np.concatenate([np.arange(a, b) for a, b in zip(c.first, c.last)])
    assert inside.tolist() == np.flatnonzero(c.lines.row[1:] == c.lines.row[:-1]).tolist()


def test_copies_of_a_chunk_are_compared_in_groups(spark, monkeypatch):
    """Nine equal texts in groups of two, and an input column named as one of
    the operator's own."""
    monkeypatch.setattr(line_dedup, "COMPARED", 2)
    lines = [f"line {i}" for i in range(60)]
    docs = spark.createDataFrame([(i, "\n".join(lines), i) for i in range(9)] + [(9, "\n".join(f"own {x}" for x in lines), 9)], "doc_id long, text string, _row long")
    chunks = line_dedup.open_chunks(docs).filter("copy is not null").toPandas()
    assert set(chunks.parts) == {5} and (~chunks["copy"].astype(bool)).sum() * 9 == len(chunks)
    got = line_dedup.drop_repeated_lines(docs)
    assert got.columns == docs.columns
    assert {r._row: len(r.text) for r in got.collect()} == {r.doc_id: len(r.text) if r.doc_id in (0, 9) else 0 for r in docs.collect()}


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_dedup.near_duplicates(none).count() == 0
    assert substring_dedup.drop_repeated_words(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert decontamination.contamination(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert quality_rules.apply_quality_rules(none).count() == 0
