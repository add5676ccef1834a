"""Find and cut passages of benchmark items in a corpus.

A task indexes its share of the corpus shard by shard (a few megabytes of text each)
and searches the index for every window of consecutive benchmark words. Words that no
benchmark item holds end a run of indexed words, since no window can cross them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from lakeprep.llm.fm_index import FmIndex
from lakeprep.llm.texts import LETTER_WORDS, LOWER, Texts, Words, map_texts, with_own_columns

#: Benchmark text that is sent to the tasks at once. A larger benchmark is searched
#: for in several passes over the corpus.
BLOCK_BYTES = 16 << 20
_MARKS = "n_words long, n_hit long, hit_items array<string>, hit_spans array<long>"


class Phrases:
    """The distinct windows of some benchmark items, as symbols, and the items of each."""

    def __init__(self, items: list, texts: list, window: int):
        words = Words(Texts(pa.array(texts, pa.string())), LETTER_WORDS, LOWER)
        self.vocabulary = np.unique(words.hashes)
        symbols = np.searchsorted(self.vocabulary, words.hashes) + 1
        found: dict[tuple, set] = {}
        for item, a, b in zip(items, words.first[:-1], words.first[1:]):
            for s in range(a, max(b - window, a) + 1 if b > a else a):
                found.setdefault(tuple(symbols[s:min(s + window, b)].tolist()), set()).add(item)
        self.lengths = np.array([len(p) for p in found], np.int64)
        self.symbols = np.zeros((len(found), window), np.int64)
        for i, p in enumerate(found):
            self.symbols[i, :len(p)] = p
        self.items = [sorted(x) for x in found.values()]

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Each occurrence of a window in ``words``: the window's index and its first word's."""
        none = np.empty(0, np.int64), np.empty(0, np.int64)
        if not len(self.lengths) or not len(words):
            return none
        at = np.minimum(np.searchsorted(self.vocabulary, words.hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == words.hashes
        starts = known & np.concatenate(([True], ~known[:-1] | (words.text[1:] != words.text[:-1])))
        first = np.flatnonzero(starts)
        run = np.cumsum(starts) - 1
        length = np.bincount(run[known], minlength=len(first))
        keep = np.flatnonzero(known)
        keep = keep[length[run[keep]] >= self.lengths.min()]
        if not len(keep):
            return none
        shift = np.cumsum(np.concatenate(([True], run[keep][1:] != run[keep][:-1])))
        symbols = np.zeros(len(keep) + shift[-1] + 1, np.int64)
        symbols[np.arange(len(keep)) + shift] = at[keep] + 1
        word = np.zeros(len(symbols), np.int64)
        word[np.arange(len(keep)) + shift] = keep
        index = FmIndex(symbols)
        low, high = index.search(self.symbols, self.lengths)
        count = high - low
        phrase = np.repeat(np.arange(len(low)), count)
        rows = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        return phrase, word[index.locate(rows)]


def mark_benchmark_words(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Every document with the benchmark passages that it holds.

    Words are lower-cased runs of letters, digits and characters beyond ASCII. A
    passage is a window of ``window`` consecutive words of an item; an item with fewer
    words is one window. Added columns: ``n_words``; ``n_hit``, the words inside a
    passage; ``hit_items``, the ids of the items as sorted strings; ``hit_spans``,
    start and end byte of each hit stretch, flattened. Rows stay as they are, repeated
    ones included. A null or empty text has no words; items without id or words, or an
    empty benchmark, match nothing. Needs ``text`` in ``docs``, ``item_id`` and
    ``text`` in ``benchmark``.
    """
    return _marked(docs, benchmark, window)


def _marked(docs: DataFrame, benchmark: DataFrame, window: int, cut: bool = False) -> DataFrame:
    """``mark_benchmark_words``; with ``cut``, the last pass also cuts the passages out of ``text``."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").filter("item IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    for b in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == b).collect()
        phrases = Phrases([r[0] for r in rows], [r[1] for r in rows], window)

        def mark(batch, phrases=phrases, again=b > 0, cut=cut and b == blocks - 1):
            words = Words(Texts(batch.column("text")), LETTER_WORDS, LOWER)
            phrase, at = phrases.occurrences(words)
            inside = np.zeros(len(words) + 1, np.int64)
            np.add.at(inside, at, 1)
            np.add.at(inside, at + phrases.lengths[phrase], -1)
            hit = np.cumsum(inside)[:-1] > 0
            offsets = Texts(batch.column("text")).offsets
            found = [set() for _ in range(batch.num_rows)]
            for t, p in set(zip(words.text[at].tolist(), phrase.tolist())):
                found[t].update(phrases.items[p])
            if again:
                for t, (old, spans) in enumerate(zip(batch.column("hit_items").to_pylist(),
                                                     batch.column("hit_spans").to_pylist())):
                    found[t].update(old)
                    for a, z in zip(spans[::2], spans[1::2]):
                        lo, hi = np.searchsorted(words.starts, (offsets[t] + a, offsets[t] + z))
                        hit[lo:hi] = True
            first = hit & np.concatenate(([True], ~hit[:-1] | (words.text[1:] != words.text[:-1])))[:len(hit)]
            last = hit & np.concatenate((~hit[1:] | (words.text[1:] != words.text[:-1]), [True]))[:len(hit)]
            spans = [[] for _ in found]
            for t, a, z in zip(words.text[first].tolist(), words.starts[first], words.ends[last]):
                spans[t] += [int(a - offsets[t]), int(z - offsets[t])]
            marks = {"n_words": words.per_text(), "n_hit": np.bincount(words.text[hit], minlength=len(found)),
                     "hit_items": [sorted(x) for x in found], "hit_spans": spans}
            return marks | {"text": _without(batch.column("text"), spans)} if cut else marks

        docs = map_texts(docs, mark, "text string, " + _MARKS if cut and b == blocks - 1 else _MARKS)
    return docs


def _without(texts: pa.Array, spans: list[list[int]]) -> list[str | None]:
    """The texts without their spans of bytes."""
    out = texts.to_pylist()
    for i, own in enumerate(spans):
        if own:
            raw, at, kept = out[i].encode(), 0, []
            for a, z in zip(own[::2], own[1::2]):
                kept.append(raw[at:a])
                at = z
            out[i] = b"".join([*kept, raw[at:]]).decode()
    return out


def cut_benchmark_words(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with its benchmark passages cut out of ``text``.

    Texts without a passage, nulls included, stay as they are. A document with no
    word left is dropped. The columns are those of ``docs``.
    """
    return with_own_columns(
        docs, lambda d: _marked(d, benchmark, window, cut=True).filter("n_hit = 0 OR n_hit < n_words"))
