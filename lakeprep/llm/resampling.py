"""Draw documents that look like a target collection, by hashed word features.

A document's runs of words fall into buckets by their CRC-32. A bucket's gain says how much
more frequent it is in the target than in the corpus, and a document's weight is the mean gain
of its features. The counts and the gains are kept as planes of bits: one plane per binary
digit, one bit per bucket. A pair of planes adds the number of common bits times a power of two.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from lakeprep.llm.texts import LETTER_WORDS, LOWER, Texts, Words, map_texts, slices, staged
from lakeprep.llm.vectors import table_of
from lakeprep.operators.keys import surrogate_key

#: Longer words have their checksums worked out one by one.
LONG_WORD = 48
#: Documents whose planes are in memory at once.
PLANE_DOCS = 2048
_ALL = np.uint32(0xFFFFFFFF)


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ np.where(table & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return table


_CRC = _crc_table()


def crc_after(before: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each data[start:end] put after bytes whose CRC-32 is ``before`` (0 for none)."""
    length = ends - starts
    order = np.argsort(-np.minimum(length, LONG_WORD + 1).astype(np.int16), kind="stable")
    n_long = int((length > LONG_WORD).sum())
    crc, at = before[order] ^ _ALL, starts[order]
    still = np.searchsorted(-length[order[n_long:]], -np.arange(LONG_WORD)) + n_long  # longer than 0, 1, ... bytes
    for k in range(LONG_WORD):
        part = slice(n_long, int(still[k]))
        if part.start >= part.stop:
            break
        crc[part] = _CRC[(crc[part] ^ data[at[part] + k]) & np.uint32(255)] ^ (crc[part] >> np.uint32(8))
    out = np.empty(len(crc), np.uint32)
    out[order] = crc ^ _ALL
    for i in order[:n_long]:
        out[i] = zlib.crc32(data[starts[i]:ends[i]], int(before[i]))
    return out


def _features(texts: Texts, run: int, buckets: int) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words, and the text and the bucket of every run of 1 to ``run`` words."""
    words, data = Words(texts, LETTER_WORDS, LOWER), LOWER[texts.data]
    first = np.arange(len(words))
    crc = crc_after(np.zeros(len(words), np.uint32), data, words.starts, words.ends)
    text, bucket = [words.text], [crc % np.uint32(buckets)]
    for more in range(1, run):
        first, crc = first[:-1], crc[:-1]
        same = words.text[first] == words.text[np.minimum(first + more, len(words) - 1)]
        same &= first + more < len(words)
        first, crc = first[same], crc[same] ^ _ALL
        crc = _CRC[(crc ^ np.uint32(32)) & np.uint32(255)] ^ (crc >> np.uint32(8)) ^ _ALL  # a space between the words
        crc = crc_after(crc, data, words.starts[first + more], words.ends[first + more])
        text.append(words.text[first])
        bucket.append(crc % np.uint32(buckets))
    return words, np.concatenate(text), np.concatenate(bucket).astype(np.int64)


def _bucket_counts(texts: DataFrame, run: int, buckets: int) -> np.ndarray:
    """How often each bucket's features occur in all of ``text``."""
    def count(batches):
        total = np.zeros(buckets, np.int64)
        for part in (part for batch in batches for part in slices(batch, "text")):
            total += np.bincount(_features(Texts(part.column("text")), run, buckets)[2], minlength=buckets)
        yield table_of(["bucket", "n"], [np.flatnonzero(total), total[total > 0]])

    counts = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(buckets, np.int64)
    out[counts["bucket"].to_numpy(np.int64)] = counts["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of each bucket's share in the target over that in the corpus, with
    one more occurrence in either, rounded down."""
    s, t, n = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n))))
                     for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


class GainPlanes:
    """Signed gains as planes of bits, the last of which counts negatively."""

    def __init__(self, gains: np.ndarray):
        self.words = -(-len(gains) // 64)
        digits = int(max(gains.max(initial=0), -gains.min(initial=0) - 1)).bit_length() + 1
        bits = np.zeros((digits, self.words * 64), np.uint8)
        bits[:, :len(gains)] = (gains >> np.arange(digits)[:, None]) & 1
        self.planes = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)
        self.values = [1 << k for k in range(digits - 1)] + [-(1 << digits - 1)]

    def totals(self, text: np.ndarray, bucket: np.ndarray, n: int) -> np.ndarray:
        """The sum of the gains of each text's features."""
        out = np.zeros(n, np.int64)
        order = np.argsort(text, kind="stable")
        text, bucket = text[order], bucket[order]
        for a in range(0, n, PLANE_DOCS):
            lo, hi = np.searchsorted(text, (a, a + PLANE_DOCS))
            place, count = np.unique(text[lo:hi] * (self.words * 64) + bucket[lo:hi], return_counts=True)
            for digit in range(int(count.max(initial=0)).bit_length()):
                on = place[count >> digit & 1 == 1]
                word = on >> 6
                first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1]))[:len(word)])
                there, line = np.unique(word[first] // self.words, return_inverse=True)
                plane = np.zeros((len(there), self.words), np.uint64)
                plane[line, word[first] % self.words] = np.bitwise_or.reduceat(np.uint64(1) << (on & 63).astype(np.uint64), first)
                for value, gains in zip(self.values, self.planes):
                    common = np.bitwise_count(plane & gains).sum(axis=1, dtype=np.int64)
                    out[there] += common * (value << digit)
        return out


def _weighed(docs: DataFrame, planes: GainPlanes, run: int, buckets: int) -> DataFrame:
    """``docs`` with ``n_words``, ``n_features`` and ``weight``."""
    def weigh(batch):
        texts = Texts(batch.column("text"))
        words, text, bucket = _features(texts, run, buckets)
        n = np.bincount(text, minlength=len(texts))
        return {"n_words": words.per_text(), "n_features": n,
                "weight": planes.totals(text, bucket, len(texts)) // np.maximum(n, 1)}

    return map_texts(docs, weigh, "n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, run: int = 2, buckets: int = 10_000,
             least_words: int = 20, seed: int = 7) -> DataFrame:
    """Every document with its weight, and the rank of those that are drawn.

    Features are all runs of 1 to ``run`` words of ``text`` (lower-cased letters and digits).
    ``weight`` is the mean gain of the document's features, rounded down, and 0 without any.
    ``score`` adds Gumbel noise that depends on ``seed`` and ``doc_id`` alone, so the highest
    scores are a draw without replacement with odds by weight. Of the documents with
    ``least_words`` words or more, ``percent`` in a hundred are drawn: they have ``rank`` 1, 2,
    3 and so on, ties going to the smaller ``doc_id``; others have none. Returns ``doc_id``,
    ``n_features``, ``weight``, ``score`` and ``rank``. A null text is empty, and a null doc_id
    counts as an empty one. Repeated rows are drawn each by itself. An empty target gives
    weights all the same; an empty table gives no rows.
    """
    gains = bucket_gains(_bucket_counts(docs, run, buckets), _bucket_counts(target, run, buckets))
    weighed = _weighed(docs.select("doc_id", "text"), GainPlanes(gains), run, buckets).drop("text")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    scored = staged(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
                    .withColumn("too_short", F.col("n_words") < least_words), "weights")
    drawn = scored.filter(~F.col("too_short")).count() * percent // 100
    ranked = surrogate_key(scored, ["too_short", F.desc("score"), "doc_id"], "rank")
    return ranked.select("doc_id", "n_features", "weight", "score",
                         F.when(~F.col("too_short") & (F.col("rank") <= drawn), F.col("rank")).alias("rank"))
