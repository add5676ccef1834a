"""Cut passages that repeat across a corpus, found by runs of consecutive sentences.

Only hashes of runs and document ids are shuffled to find the repeats; each document
then gets the hashes of its own repeated runs back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from lakeprep.llm.texts import LETTER_WORDS, LOWER, SPACED_WORDS, Texts, Words, map_texts, slices, span_hashes, \
    with_own_columns

_MARKS = tuple(b".?!,;:")


def _low_words(hashes: np.ndarray, sentence: np.ndarray, width: int) -> np.ndarray:
    """Marks the words with the lowest hash of any ``width`` words in a row within a sentence.

    Equal stretches are marked alike, whatever stands around them, and at most ``width``
    words lie from one mark to the next.
    """
    marks, m = np.zeros(len(hashes), bool), len(hashes) - width + 1
    if m > 0:
        low = np.minimum.reduce([hashes[k:k + m] for k in range(width)])
        inside = sentence[:m] == sentence[width - 1:]
        for k in range(width):
            marks[k:k + m] |= inside & (hashes[k:k + m] == low)
    return marks


class _Runs:
    """The sentences of some texts, in parts, and the hash of every run of ``length`` sentences.

    A sentence with as many words as ``length`` runs need is a run by itself. Sentences of
    ``least_words`` words or more are split into parts at words that their content picks.
    From each part on, the fewest parts with twice ``least_words`` words are a run too,
    unless they hold one of the others: any passage of five times ``least_words`` words
    thus holds a whole run.
    A sentence ends at a line break or at a punctuation mark before white space; commas,
    colons and semicolons are such marks, so a passage that begins or ends within a long
    sentence is still covered nearly to its ends. Only sentences with a word count.
    """

    def __init__(self, texts: Texts, length: int, least_words: int):
        words = Words(texts, LETTER_WORDS, LOWER)
        data = texts.data
        space = ~SPACED_WORDS[data]
        ends = data == 10
        ends[:-1] |= np.isin(data[:-1], _MARKS) & space[1:]
        ends[2:] |= (data[:-2] == 0xE3) & (data[1:-1] == 0x80) & (data[2:] == 0x82)  # the ideographic full stop
        number = np.cumsum(np.concatenate(([0], ends)))[words.starts]
        new = np.concatenate(([True], (number[1:] != number[:-1]) | (words.text[1:] != words.text[:-1])))[:len(words)]
        sentence = np.cumsum(new) - 1
        first = np.flatnonzero(new | _low_words(words.hashes, sentence, least_words))
        self.text, self.sentence = words.text[first], sentence[first]
        self.start = words.starts[first]
        following = np.append(self.start[1:], len(data))[:len(first)]
        self.end = np.minimum(following, texts.offsets[self.text + 1])

        # Runs of whole sentences; ``whole`` has each sentence's first part, and the total.
        whole = np.append(np.flatnonzero(new[first]), len(first))
        bounds = np.append(first, len(words))
        size, n = np.diff(bounds[whole]), len(whole) - 1
        m = max(0, n - length + 1)
        text = self.text[whole[:-1]]
        several = np.flatnonzero((text[:m] == text[length - 1:]) & (bounds[whole[length:]] - bounds[whole[:m]] >= 2 * least_words)) if m else np.empty(0, int)
        alone = np.flatnonzero(size >= length * least_words)
        at = whole[np.concatenate((several, alone))]
        upto = whole[np.concatenate((several + length, alone + 1))]

        # Runs of parts that hold none of these.
        nearest = np.full(len(first) + 1, len(first) + 1)
        np.minimum.at(nearest, at, upto)
        nearest = np.minimum.accumulate(nearest[::-1])[::-1]
        end = np.searchsorted(bounds, first + 2 * least_words)
        part = np.flatnonzero(end <= len(first))
        part = part[(self.text[end[part] - 1] == self.text[part]) & (nearest[part] > end[part])]
        self.at, self.upto = np.concatenate((at, part)), np.concatenate((upto, end[part]))
        order = np.argsort(self.at, kind="stable")
        self.of_parts = (np.arange(len(order)) >= len(at))[order]
        self.at, self.upto = self.at[order], self.upto[order]
        self.hashes = span_hashes(words.hashes, bounds[self.at], bounds[self.upto]).astype(np.int64)


def cut_repeated_sentences(docs: DataFrame, length: int = 3, least_words: int = 12) -> DataFrame:
    """``docs`` without the sentences that lie in a repeated run, save for its first occurrence.

    A run is ``length`` consecutive sentences, or parts of sentences, with twice ``least_words``
    words or more, or one sentence with ``length`` times as many. Shorter phrases that texts
    share stay, and by default every shared passage of 50 words is found. Its
    first occurrence is the earliest in the document with the smallest ``doc_id``.
    ``text`` loses the sentences or parts, with the white space after them; ``n_sentences``
    and ``n_removed``, the number of sentences cut wholly or in part, are added. A null text stays null. Rows without doc_id are only
    compared with themselves; rows that share one count as one document. An empty table gives no rows.
    """
    return with_own_columns(docs, lambda d: _cut_runs(d, length, least_words), ("doc_id", "text"),
                            ("n_sentences", "n_removed"))


def _cut_runs(docs: DataFrame, length: int, least_words: int) -> DataFrame:
    def hash_runs(batches):
        for part in (part for batch in batches for part in slices(batch, "text")):
            runs = _Runs(Texts(part.column("text")), length, least_words)
            ids = part.column("doc_id").take(pa.array(runs.text[runs.at]))
            yield pa.RecordBatch.from_arrays([pa.array(runs.hashes), ids], names=["run", "doc_id"])

    key = docs.schema["doc_id"].dataType.simpleString()
    runs = docs.filter("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(hash_runs, f"run long, doc_id {key}")
    repeated = runs.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")) \
        .filter("first < last").select("run", "first")
    later = runs.join(repeated, "run").filter("doc_id > first") \
        .groupBy("doc_id").agg(F.collect_set("run").alias("_later")).withColumnRenamed("doc_id", "_id")

    def cut(batch):
        texts = Texts(batch.column("text"))
        runs = _Runs(texts, length, least_words)
        out, opening = batch.column("text").to_pylist(), np.unique(runs.sentence, return_index=True)[1]
        gone = np.zeros(len(runs.text), bool)
        bounds = np.searchsorted(runs.text[runs.at], np.arange(len(texts) + 1))
        for later, a, b in zip(batch.column("_later").to_pylist(), bounds, bounds[1:]):
            own = runs.hashes[a:b]
            # Repeats within the text; parts that overlap their first occurrence are not.
            earliest, which = np.unique(own, return_index=True, return_inverse=True)[1:]
            earliest = earliest[which]
            again = (earliest < np.arange(b - a)) & (~runs.of_parts[a:b] | (runs.at[a:b] >= runs.upto[a:b][earliest]))
            if later:
                again |= np.isin(own, np.array(later, np.int64))
            for first, last in zip(runs.at[a:b][again], runs.upto[a:b][again]):
                gone[first:last] = True
        for t in np.unique(runs.text[gone]):
            raw, base, at, kept = texts.bytes_of(t), texts.offsets[t], 0, []
            lo, hi = np.searchsorted(runs.text, (t, t + 1))
            for s in np.flatnonzero(gone[lo:hi]) + lo:
                kept.append(raw[at:runs.start[s] - base])
                at = int(runs.end[s] - base)
            out[t] = b"".join([*kept, raw[at:]]).decode()
        hurt = np.unique(runs.sentence[gone])
        return {"text": out, "n_sentences": np.bincount(runs.text[opening], minlength=len(texts)),
                "n_removed": np.bincount(runs.text[opening[hurt]], minlength=len(texts))}

    joined = docs.join(later, docs["doc_id"] == later["_id"], "left").drop("_id")
    return map_texts(joined, cut, "text string, n_sentences long, n_removed long").drop("_later")
