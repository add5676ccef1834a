"""Importance resampling against a plain Python version."""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter

import numpy as np
from made_up import sentences, words_of

from lakeprep.llm import resampling


def _features(text):
    w = words_of(text)
    return [zlib.crc32(f.encode()) % 10_000 for f in w + [f"{a} {b}" for a, b in zip(w, w[1:])]]


def _expected(docs, target, percent):
    s, t = (Counter(f for _, x in rows for f in _features(x)) for rows in (docs, target))
    ns, nt = sum(s.values()), sum(t.values())
    out = []
    for i, text in docs:
        gains = [math.floor(1000 * math.log((t[f] + 1) * (ns + 10_000) / ((s[f] + 1) * (nt + 10_000)))) for f in _features(text)]
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = math.floor(sum(gains) / len(gains)) if gains else 0
        out.append((i, len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))),
                    len(words_of(text))))
    long = sorted((r for r in out if r[4] >= 20), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    drawn = long[:percent * len(long) // 100]
    return out, drawn


def test_resampling_equals_the_plain_version(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(resampling, "PLANE_DOCS", 3)
    more = [(100 + i, sentences(100 + i, 3 + i % 4) + " x" * (i % 3) + " " + "é" * (40 * (i % 5))) for i in range(60)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    target = [(1, sentences(103, 2)), (2, None), (3, "one A a x X")]
    got = resampling.resample(docs, spark.createDataFrame(target, "item_id long, text string")).collect()
    rows = [tuple(r) for r in docs.collect()]
    want, drawn = _expected(rows, target, 25)
    assert sorted(((r[0], r[1], r[2], r[3]) for r in got), key=repr) == sorted((r[:4] for r in want), key=repr)
    ranked = sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, len(drawn) + 1)) and len(drawn) > 10
    assert [(r["doc_id"], r["score"]) for r in ranked] == [(r[0], r[3]) for r in drawn]


def test_empty_tables(spark, odd_docs):
    none = odd_docs.limit(0)
    assert resampling.resample(none, odd_docs).count() == 0
    assert resampling.resample(odd_docs, none).count() == odd_docs.count()


def test_planes_add_up():
    rng = np.random.default_rng(0)
    for low, high in ((-9000, 7000), (0, 1), (-1, 0), (5, 6), (-8, 9)):
        gains = rng.integers(low, high, 300)
        text, bucket = rng.integers(0, 9, 5000), rng.integers(0, 40, 5000)
        want = np.bincount(text, gains[bucket], 11)
        assert (resampling.GainPlanes(gains).totals(text, bucket, 11) == want).all()


def test_checksums_of_joined_bytes():
    data = np.frombuffer("one twentyé ".encode() + b"long" * 40 + b"tail", np.uint8)
    starts, ends = np.array([0, 4, 3, 14, 20, 9]), np.array([3, 12, 3, 100, len(data), 58])
    before = np.array([0, zlib.crc32(b"a "), 5, zlib.crc32(b"b"), 0, 0], np.uint32)
    want = [zlib.crc32(data[a:b].tobytes(), int(c)) for a, b, c in zip(starts, ends, before)]
    assert resampling.crc_after(before, data, starts, ends).tolist() == want
