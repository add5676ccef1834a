"""Operators that compare documents with each other, against plain Python versions."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

import pyspark.sql.functions as F
from made_up import sentences, words_of

from lakeprep.llm import components, kd_shards, maxent_lm, ngram_join, repeated_substrings, sentence_spans
from lakeprep.llm.texts import Texts


def test_shards_are_even_and_gapless(odd_docs):
    docs = odd_docs.filter("doc_id IS NULL OR doc_id <> 11")
    for shards in (1, 3, 4):
        got = kd_shards.kd_shards(docs, shards).collect()
        assert len(got) == docs.count()
        slots, size = defaultdict(list), Counter()
        for r in got:
            slots[r["shard"]].append(r["slot"])
            size[r["shard"]] += r["size"]
        assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(shards))
        assert max(size.values()) - min(size.values()) <= 2 * max(r["size"] for r in got)
    assert kd_shards.kd_shards(docs.limit(0), 3).count() == 0


def test_shards_split_where_the_bytes_lie_apart(spark):
    docs = spark.range(400).selectExpr("id AS doc_id", "repeat('x', CAST(id AS INT) + 100) AS text", "id + 100 AS n_chars",
                                       "IF(id % 100 = 7, 'rare', 'common') AS lang", "IF(id % 80 = 3, 'b', 'a') AS source")
    sizes = defaultdict(list)
    for r in kd_shards.kd_shards(docs, 2).collect():
        sizes[r["shard"]].append(r["size"])
    left, right = sorted(sizes.values(), key=min)
    assert np.percentile(left, 98) <= np.percentile(right, 2)  # lengths that tie at the cut go to both sides


def _near(docs, threshold=0.8):
    grams = []
    for _, t in docs:
        w = words_of(t)
        grams.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root, links = list(range(len(docs))), Counter()
    for i in range(len(docs)):
        for j in range(i):
            a, b = grams[i], grams[j]
            if (docs[i][1] or "") == (docs[j][1] or "") or a and b and len(a & b) >= threshold * len(a | b):
                links[i] += 1
                links[j] += 1
                root = [root[j] if x == root[i] else x for x in root]
    first = {}
    for i, r in enumerate(root):
        first[r] = min((x for x in (first.get(r), docs[i][0]) if x is not None), default=None)
    return sorted(((d[0], first[root[i]], links[i]) for i, d in enumerate(docs)), key=repr)


@pytest.mark.parametrize("block", [500, 3])
def test_near_duplicates(spark, odd_docs, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    words = sentences(6, 7).split()
    variants = [(100 + i, " ".join([*words[:5 * i], f"new{i}", *words[5 * i + 1:]])) for i in range(12)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(variants, "doc_id long, text string"))
    got = ngram_join.near_duplicates(docs).select("doc_id", "class_id", "n_links").collect()
    assert sorted(map(tuple, got), key=repr) == _near([tuple(r) for r in docs.collect()])


def test_one_document_of_each_group_stays(odd_docs):
    kept = ngram_join.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=repr) == sorted([1, 4, 6, 7, None, 9, 10, 11, 12, 13, 14], key=repr)
    assert ngram_join.drop_near_duplicates(odd_docs.limit(0)).count() == 0


def test_groups_are_told_apart_by_text(spark):
    near = sentences(60, 12)
    rows = [(None, sentences(61, 8)), (None, sentences(62, 8)), (None, near), (None, near + " more"),
            (5, sentences(63, 8)), (5, sentences(64, 8)), (5, sentences(64, 8)), (6, sentences(64, 8))]
    kept = ngram_join.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = sorted(((r["doc_id"], r["text"].removesuffix(" more")) for r in kept), key=repr)
    assert got == sorted([*rows[:3], *rows[4:6]], key=repr)


def test_band_plan_reaches_its_recall():
    for threshold, recall in ((0.8, 0.9995), (0.5, 0.9), (0.9, 0.99)):
        bands, rows = ngram_join.band_plan(threshold, recall)
        assert 1 - (1 - threshold ** rows) ** bands >= recall and bands * rows <= 128


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (95, 100), (7, 7), (60, 60), (90, 100)]
    got = dict(map(tuple, components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(41)}, 90: 90, 95: 90, 100: 90}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_repeated_sentences_stay_once(spark, odd_docs):
    passage = sentences(50, 7)
    docs = spark.createDataFrame([
        (1, sentences(51, 4) + "\n" + passage + "\n" + sentences(52, 3)), (2, passage), (3, sentences(53, 3)),
        (4, "Für " + passage + " " + sentences(54, 3)), (5, None), (6, passage + " " + passage)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in sentence_spans.cut_repeated_sentences(docs).collect()}
    assert got[1]["n_removed"] == got[3]["n_removed"] == 0 and got[5]["text"] is None
    assert got[2]["text"] == got[6]["text"] == "" and got[6]["n_removed"] == 14
    assert got[4]["text"].startswith("Für") and got[4]["text"].endswith(sentences(54, 3)) and got[4]["n_removed"] in (6, 7)
    odd = sentence_spans.cut_repeated_sentences(odd_docs)
    assert odd.count() == odd_docs.count()
    assert sentence_spans.cut_repeated_sentences(odd_docs.limit(0)).count() == 0


def test_short_phrases_that_texts_share_stay(spark):
    close = "First of all, thank you for reading, and good night."
    docs = [(i, f"{sentences(300 + i, 4)} {close}") for i in range(5)]
    got = sentence_spans.cut_repeated_sentences(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["text"]) for r in got) == docs


@pytest.mark.parametrize("stop", [0, 9, 28])
def test_every_passage_of_fifty_words_holds_a_run(stop):
    def prose(seed, n):
        words = sentences(seed, 40).replace(".", "").split()[:n]
        return " ".join(w + "." * (stop > 0 and k % stop == stop - 1) for k, w in enumerate(words))

    for seed in range(70, 110):
        passage = " ".join(prose(seed, 90).split()[seed % 30:][:50])
        texts = [f"{prose(seed + 100, 17)} {passage} {prose(seed + 200, 23)}", f"{prose(seed + 300, 31)} {passage} {prose(seed + 400, 9)}"]
        runs = sentence_spans._Runs(Texts(pa.array(texts)), 3, 12)
        one, other = (set(runs.hashes[runs.text[runs.at] == t].tolist()) for t in (0, 1))
        assert one & other


def test_anchors_do_not_depend_on_windows(monkeypatch):
    table = pa.table({"doc_id": [1, 2, None, 3], "text": [sentences(1, 30), "", sentences(2, 9), sentences(3, 30)]})

    def anchor_of_each_string():
        block = repeated_substrings._Block(table)
        return {k: (a, d) for i, j, a, d in zip(block.first, block.last, block.anchor, block.doc) for k in range(i, j + 1)}

    whole = anchor_of_each_string()
    assert len(whole) == sum(len(sentences(k, 30)) - 49 for k in (1, 3))
    monkeypatch.setattr(repeated_substrings, "WINDOW_BYTES", 64)
    assert anchor_of_each_string() == whole


@pytest.mark.parametrize("block_bytes", [4 << 20, 3000])
def test_repeated_strings(spark, odd_docs, monkeypatch, block_bytes):
    monkeypatch.setattr(repeated_substrings, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(repeated_substrings, "PART_BYTES", 2000)
    docs = odd_docs.filter("doc_id IS NULL OR doc_id <> 11").select("doc_id", "text").union(spark.createDataFrame(
        [(20, "é" * 60), (21, "x" + "é" * 40), (22, sentences(1, 8)[100:149]), (23, sentences(1, 8)[100:150])], "doc_id long, text string"))
    rows = [tuple(r) for r in docs.collect()]
    first = {}
    for i, t in rows:
        b = (t or "").encode()
        for k in range(len(b) - 49 if i is not None else 0):
            first[b[k:k + 50]] = min(i, first.get(b[k:k + 50], i))
    want = []
    for i, t in rows:
        b = (t or "").encode()
        gone = {k + j for k in range(len(b) - 49) if i is not None and first[b[k:k + 50]] < i for j in range(50)}
        spans = sum(k in gone and k - 1 not in gone for k in range(len(b)))
        want.append((i, len(b), len(gone), spans, bytes(c for k, c in enumerate(b) if k not in gone)))
    got = [(*r[:4], bytes(r[4])) for r in repeated_substrings.cut_repeated_strings(docs).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert repeated_substrings.cut_repeated_strings(docs.limit(0)).count() == 0


def test_words_are_counted_in_one_row_each(spark):
    texts = [("a b",), ("\na b",), ("x a b",), ("\tA\nb",), (".\nb\ra",), ("",), ("b a",)] * 4
    counts = maxent_lm._count_tokens(spark.createDataFrame(texts, "text string").repartition(14)).collect()
    assert sorted(r["n"] for r in counts) == [4, 4, 24, 24, 28]


def test_features_reach_three_words_back_and_grow_with_the_text():
    stream = maxent_lm._Stream(Texts(pa.array(["x b c d", "y b c d"])))
    slots = maxent_lm._slots(10 ** 8)
    assert slots > maxent_lm._slots(10 ** 7) > maxent_lm._slots(10)
    features = maxent_lm._features(stream, stream.tail, np.empty(0, int), slots)
    assert (features[:, 3] != features[:, 8]).sum() == 1


def test_history_tells_words_of_one_class_apart():
    rng = np.random.default_rng(0)
    text = " ".join(f"l{k} r{k}" for k in rng.integers(0, 12, 20000))
    stream = maxent_lm._Stream(Texts(pa.array([text])))
    tokens, counts = np.unique(stream.token[:-1], return_counts=True)
    totals = np.ones(maxent_lm.CLASSES)
    totals[0] = (counts + 1).sum()
    head = maxent_lm.Head(tokens, counts, np.zeros(24, int), np.arange(24), totals, np.ones(maxent_lm.CLASSES))
    classes, places = head.choices(stream)
    inner, slots = np.flatnonzero(places >= 0), maxent_lm.LEAST_SLOTS
    features, chosen = maxent_lm._features(stream, classes, inner, slots), np.concatenate((classes, places[inner]))
    weights = head.start(slots)

    def chance_after_partner():
        at = len(classes) + np.arange(1, 2000, 2)
        return maxent_lm._softmax(weights, features[:, at])[np.arange(len(at)), chosen[at]].mean()

    assert chance_after_partner() < 0.05
    maxent_lm._train_on(features, chosen, weights, np.zeros(len(weights), np.float32), 0.3, 1 << 12)
    assert chance_after_partner() > 0.5


def test_language_model(spark, odd_docs):
    prose = [(1000 + i, " ".join(("the cat sat on a mat" if (i + k) % 2 else "le chat dort sur un lit") for k in range(1, 40, 2)))
             for i in range(600)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(prose, "doc_id long, text string")) \
        .withColumn("training", F.col("doc_id") % 4 != 0)
    split = {r["doc_id"]: r["training"] for r in docs.collect()}
    tokens = [(r["doc_id"], re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or "")) + [None])
              for r in docs.collect()]
    count = Counter(t for i, ts in tokens if split[i] for t in ts)
    total = sum(count.values())
    want = sorted((repr(i), len(ts), sum(t in count for t in ts), total,
                   round(sum(math.log10((count[t] + 1) / (total + len(count) + 1)) for t in ts), 6)) for i, ts in tokens)
    got = maxent_lm.score_texts(docs).collect()
    assert sorted((repr(r["doc_id"]), r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) for r in got) == want
    held_out = [r for r in got if (r["doc_id"] or 0) >= 1000 and not r["training"]]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)
    assert all(r["score"] <= 0 for r in got)
    assert maxent_lm.score_texts(docs.withColumn("training", F.lit(False))).agg(F.sum("n_known")).first()[0] == 0
