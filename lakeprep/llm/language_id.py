"""Language identification with n-gram filters that answer for all languages at once.

A Bloom filter per language says which n-grams the language uses. The filters share
their hash functions and are stored bit-sliced: slot s holds one bit per language, so
looking an n-gram up costs a few reads however many languages there are.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from lakeprep.llm.texts import LETTER_WORDS, LOWER, Texts, map_texts, mix, slices

N = 4
HASHES = 3
UNKNOWN = "und"
#: Documents per language from which the n-grams are learnt, about.
SAMPLE_DOCS = 3000
#: An n-gram belongs to a language if this share of its documents holds it and no other
#: language uses it over LEAD times as often. The first also bounds how many there can be.
LEAST_SHARE, LEAD = 0.005, 4
_FOLD = np.where(LETTER_WORDS & ~np.isin(np.arange(256), np.arange(48, 58)), LOWER, 32).astype(np.uint8)


def _ngrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all N-byte windows with letters, case folded, and the text that each lies in."""
    folded = _FOLD[texts.data].astype(np.uint64)
    m = max(0, len(folded) - N + 1)
    code = np.zeros(m, np.uint64)
    for k in range(N):
        code = code << np.uint64(8) | folded[k:k + m]
    text = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    blank = folded == 32
    whole = (text[:m] == text[len(text) - m:]) & ~(blank[1:m + 1] & blank[2:m + 2])
    return code[whole], text[:m][whole]


class LanguageFilters:
    """Bit-sliced Bloom filters. ``uses``: per language, the codes of its n-grams."""

    def __init__(self, uses: dict[str, np.ndarray], prior: dict[str, int]):
        self.languages = sorted(prior)
        self.default = max(self.languages, key=lambda x: (prior[x], x), default=UNKNOWN)
        most = max([1, *(len(c) for c in uses.values())])
        self.slots = 1 << int(8 * most - 1).bit_length()
        self.masks = np.zeros((-(-len(self.languages) // 64), self.slots), np.uint64)
        self.false_positive = np.zeros(len(self.languages))
        for i, language in enumerate(self.languages):
            codes = uses.get(language, np.empty(0, np.uint64))
            for slot in self._hashed(codes):
                self.masks[i // 64][slot] |= np.uint64(1 << i % 64)
            filled = (self.masks[i // 64] >> np.uint64(i % 64) & np.uint64(1)).mean()
            self.false_positive[i] = filled ** HASHES

    def _hashed(self, codes: np.ndarray) -> list[np.ndarray]:
        h = mix(codes * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1))
        step = h >> np.uint64(40) | np.uint64(1)
        return [((h + np.uint64(k) * step) & np.uint64(self.slots - 1)).astype(np.int64) for k in range(HASHES)]

    def shares(self, texts: Texts) -> np.ndarray:
        """Per text and language, the share of n-grams that the language uses, less false positives."""
        codes, text = _ngrams(texts)
        slots = self._hashed(codes)
        first = np.searchsorted(text, np.arange(len(texts) + 1))
        total = np.maximum(np.diff(first), 1)
        out = np.zeros((len(texts), len(self.languages)))
        for plane, masks in enumerate(self.masks):
            both = reduce(np.bitwise_and, [masks[s] for s in slots])
            for i in range(64 * plane, min(64 * plane + 64, len(self.languages))):
                upto = np.concatenate(([0], np.cumsum(both >> np.uint64(i % 64) & np.uint64(1), dtype=np.int64)))
                out[:, i] = (upto[first[1:]] - upto[first[:-1]]) / total
        return np.clip((out - self.false_positive) / np.maximum(1 - self.false_positive, 1e-9), 0, 1)


def learn_languages(labelled: DataFrame) -> LanguageFilters:
    """Filters from ``text`` and ``lang`` of about SAMPLE_DOCS documents per language.

    The sample is chosen by a hash of the text. Rows with a null text or language teach
    nothing; without any row every text is predicted as "und".
    """
    labelled = labelled.select("text", F.col("lang").cast("string").alias("lang")).filter("text IS NOT NULL AND lang IS NOT NULL")
    prior = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not prior:
        return LanguageFilters({}, {})
    share = F.create_map(*[x for k, v in prior.items() for x in (F.lit(k), F.lit(SAMPLE_DOCS / v))])[F.col("lang")]
    sample = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30))

    def distinct(batches):
        for batch in (part for whole in batches for part in slices(whole, "text")):
            codes, text = _ngrams(Texts(batch.column("text")))
            order = np.lexsort((codes, text))
            codes, text = codes[order], text[order]
            new = np.concatenate(([True], (codes[1:] != codes[:-1]) | (text[1:] != text[:-1])))[:len(codes)]
            yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(text[new])),
                                              pa.array(codes[new].astype(np.int64))], names=["lang", "code"])

    size = sample.groupBy("lang").agg(F.count("*").alias("docs"))
    used = sample.mapInArrow(distinct, "lang string, code long").groupBy("lang", "code").count() \
        .join(size, "lang").select("lang", "code", (F.col("count") / F.col("docs")).alias("share")) \
        .filter(F.col("share") >= LEAST_SHARE)
    most = used.groupBy("code").agg(F.max("share").alias("most"))
    rows = used.join(most, "code").filter(F.col("share") * LEAD >= F.col("most")) \
        .groupBy("lang").agg(F.collect_list("code").alias("codes")).collect()
    return LanguageFilters({r["lang"]: np.array(r["codes"], np.int64).astype(np.uint64) for r in rows}, prior)


def predict_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the winner's part of all languages' shares.

    A null text, or one without a letter, is "und" with score 0. A text too short for an
    n-gram gets the most frequent language, also with score 0.
    """
    def predict(batch):
        texts = Texts(batch.column("text"))
        letters = [any(map(str.isalpha, t or "")) for t in batch.column("text").to_pylist()]
        shares = filters.shares(texts) if filters.languages else np.zeros((len(texts), 1))
        best, total = shares.argmax(axis=1), shares.sum(axis=1)
        score = np.where(letters, shares.max(axis=1) / np.maximum(total, 1e-12), 0.0)
        names = [UNKNOWN if not a else filters.languages[b] if t > 0 else filters.default
                 for a, b, t in zip(letters, best.tolist(), total)]
        return {"lang_pred": names, "score": np.clip(score, 0, 1)}

    return map_texts(docs, predict, "lang_pred string, score double")
