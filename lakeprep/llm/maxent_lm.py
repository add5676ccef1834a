"""A hashed maximum-entropy language model with a class-factored softmax.

log p(word | history) = log p(class | history) + log p(word | class)

The class is predicted by a softmax over hashed features of the history: the last word,
the last two together, and the words two and three back by themselves (skips). A second
softmax over the same features, hashed together with the class, predicts the word among the
most frequent ones of its class. The other words of a class follow their counts in the
training documents plus one, with one more count for all words that are not known. Frequent
words have classes found by clustering the words that stand near them; the others share
classes by their ending.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from lakeprep.llm.texts import LOWER, SPACED_WORDS, Texts, Words, map_texts, mix, slices, staged

#: Frequent words whose counts go to every task; those of the rest are joined.
HEAD_WORDS = 1 << 17
#: The most frequent of them, which have classes by their neighbours.
CLASSED_WORDS = 1 << 14
HEAD_CLASSES, TAIL_CLASSES = 24, 8
CLASSES = HEAD_CLASSES + TAIL_CLASSES + 1
END_CLASS = CLASSES - 1
#: Words of a class that its softmax tells apart; one more outcome stands for all others.
CLASS_WORDS = CLASSES - 1
#: Feature slots of each softmax: so many at least, and so many times the root of the training tokens.
LEAST_SLOTS, SLOTS_BY_ROOT = 1 << 14, 16
#: Frequent words whose neighbourhood tells the classes apart.
CONTEXT_WORDS = 64
#: Choices in a gradient step.
STEP = 1 << 13
#: Counts that a task holds before it joins those of equal words and sends them on.
MERGED_ROWS = 1 << 20
END = np.uint64(0x5EED0FE2D0F7E575)


class _Stream:
    """Tokens of some texts in order, each text closed by END: hash, text and a tail class."""

    def __init__(self, texts: Texts):
        words = Words(texts, SPACED_WORDS, LOWER)
        n, total = len(texts), len(words) + len(texts)
        at = np.arange(len(words)) + words.text
        self.text = np.repeat(np.arange(n), words.per_text() + 1)
        self.token = np.full(total, END)
        self.token[at] = words.hashes
        letters = LOWER[texts.data]
        before = np.where(words.ends - words.starts > 1, letters[words.ends - 2], 0)  # of the word itself
        ending = letters[words.ends - 1].astype(np.uint64) << np.uint64(8) | before
        self.tail = np.full(total, END_CLASS)
        self.tail[at] = HEAD_CLASSES + (mix(ending) % np.uint64(TAIL_CLASSES)).astype(np.int64)
        self.begins = np.cumsum(np.concatenate(([0], words.per_text() + 1)))


@dataclass
class Head:
    """The most frequent words, by hash, with their counts, classes (-1: by ending) and places.

    A place is a word's outcome in the softmax of its class, CLASS_WORDS for all words without
    their own. ``class_totals`` are the counts plus one of the words of each class, and
    ``other_totals`` those of its words without a place.
    """

    tokens: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    places: np.ndarray
    class_totals: np.ndarray
    other_totals: np.ndarray

    def find(self, token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.tokens):
            return np.zeros(len(token), np.int64), np.zeros(len(token), bool)
        at = np.minimum(np.searchsorted(self.tokens, token), len(self.tokens) - 1)
        return at, self.tokens[at] == token

    def choices(self, stream: _Stream) -> tuple[np.ndarray, np.ndarray]:
        """Class and place of each token; the place is -1 in classes by ending."""
        if not len(self.tokens):
            return stream.tail, np.full(len(stream.tail), -1)
        at, there = self.find(stream.token)
        own = there & (self.classes[at] >= 0) & (stream.tail != END_CLASS)
        return np.where(own, self.classes[at], stream.tail), np.where(own, self.places[at], -1)

    def start(self, slots: int) -> np.ndarray:
        """Weights of a model that knows the counts alone.

        Rows are the feature slots of the classes, those of the words in a class, and a bias
        for the classes and for the words of each class.
        """
        weights = np.zeros((2 * slots + 1 + HEAD_CLASSES, CLASSES), np.float32)
        weights[2 * slots] = np.log(self.class_totals / self.class_totals.sum())
        words = np.full((HEAD_CLASSES, CLASSES), 1e-9)
        placed = (self.classes >= 0) & (self.places < CLASS_WORDS)
        words[self.classes[placed], self.places[placed]] = self.counts[placed] + 1
        words[:, CLASS_WORDS] = self.other_totals[:HEAD_CLASSES]
        weights[2 * slots + 1:] = np.log(words / words.sum(axis=1, keepdims=True))
        return weights


def _slots(tokens: int) -> int:
    """Feature slots for so many training tokens."""
    return max(LEAST_SLOTS, int(SLOTS_BY_ROOT * tokens ** 0.5))


def _features(stream: _Stream, classes: np.ndarray, inner: np.ndarray, slots: int) -> np.ndarray:
    """Rows of the weights for each choice, one line per feature, the bias last.

    The choices are the class of every token and then the words at ``inner``.
    """
    before = []
    for back in (1, 2, 3):
        h = np.full(len(stream.token), END)
        h[back:] = stream.token[:-back] if back < len(h) else stream.token[:0]
        near = np.arange(len(h)) - stream.begins[stream.text] < back
        h[near] = END
        before.append(h)
    keys = [mix(h + np.uint64(k)) for k, h in enumerate([*before, mix(before[0]) + before[1]])]
    own, n = classes[inner], len(classes)
    out = np.empty((len(keys) + 1, n + len(inner)), np.int32)
    for line, key in zip(out, keys):
        line[:n] = (key >> np.uint64(20)) % np.uint64(slots)
        line[n:] = (mix(key[inner] + own.astype(np.uint64)) >> np.uint64(20)) % np.uint64(slots) + np.uint64(slots)
    out[-1, :n], out[-1, n:] = 2 * slots, 2 * slots + 1 + own
    return out


def _odds(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """What the outcomes' probabilities are in proportion to, for each column of ``features``."""
    z = weights.take(features[0], axis=0)
    for f in features[1:]:
        z += weights.take(f, axis=0)
    return np.exp(np.minimum(z, 60, out=z), out=z)


def _softmax(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Probabilities of the outcomes for each column of ``features``."""
    z = _odds(weights, features)
    z /= (z @ np.ones(z.shape[1], z.dtype))[:, None]
    return z


def _train_on(features: np.ndarray, chosen: np.ndarray, weights: np.ndarray, seen: np.ndarray, rate: float, step: int) -> None:
    """Gradient steps over mini-batches of choices, in place.

    A feature's step shrinks with the root of how often it has been seen.
    """
    for a in range(0, len(chosen), step):
        part, right = features[:, a:a + step], chosen[a:a + step]
        slope = _softmax(weights, part)
        slope[np.arange(len(right)), right] -= 1
        for f in part:
            order = np.argsort(f)
            rows = f[order]
            first = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
            total, rows, n = slope.take(order[first], axis=0), rows[first], np.diff(np.append(first, len(order)))
            many = n > 6
            if many.any():
                begins = np.cumsum(n[many]) - n[many]
                total[many] = np.add.reduceat(slope.take(order[np.repeat(many, n)], axis=0), begins, axis=0)
            more = np.flatnonzero((n > 1) & (n <= 6))
            for k in range(1, 6):
                total[more] += slope.take(order[first[more] + k], axis=0)
                more = more[n[more] > k + 1]
            seen[rows] += n
            total *= (rate / np.sqrt(seen[rows]))[:, None]
            weights[rows] -= total


def _clusters(rows: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """K-means on rows of square-rooted shares, started from rows spread over the list."""
    if len(rows) <= k:
        return np.arange(len(rows))
    centre = rows[np.linspace(0, min(len(rows), 40 * k) - 1, k).astype(int)]
    for _ in range(rounds):
        near = (rows @ centre.T * 2 - (centre ** 2).sum(axis=1)).argmax(axis=1)
        size = np.bincount(near, minlength=k)
        total = np.zeros_like(centre)
        np.add.at(total, near, rows)
        centre = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], centre)
    return near


def _count_tokens(docs: DataFrame) -> DataFrame:
    """``token``, the class ``tail`` of its ending, and ``n``: how often it occurs in ``text``."""
    def merged(held):
        """One row per token for the counts of several slices."""
        token, tail, n = map(np.concatenate, zip(*held))
        token, first, which = np.unique(token, return_index=True, return_inverse=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(token.view(np.int64)), pa.array(tail[first].astype(np.int32)), pa.array(np.bincount(which, n).astype(np.int64))],
            names=["token", "tail", "n"])

    def count(batches):
        held = []
        for part in (part for batch in batches for part in slices(batch, "text")):
            stream = _Stream(Texts(part.column("text")))
            token, first, n = np.unique(stream.token, return_index=True, return_counts=True)
            held.append((token, stream.tail[first], n))
            if sum(len(h[0]) for h in held) > MERGED_ROWS:
                yield merged(held)
                held = []
        if held:
            yield merged(held)

    return docs.select("text").mapInArrow(count, "token long, tail int, n long").groupBy("token", "tail").agg(F.sum("n").alias("n"))


def _find_head(training: DataFrame, counts: DataFrame) -> Head:
    """The most frequent words with their classes.

    Classes come from how often each of CONTEXT_WORDS very frequent words stands one or
    two places from a word.
    """
    top = counts.orderBy(F.desc("n"), "token").limit(HEAD_WORDS).toPandas()
    n_classed = min(CLASSED_WORDS, len(top))
    token = top["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(token[:n_classed])
    known = token[:n_classed][order]

    def around(batches):
        total = np.zeros(n_classed * CONTEXT_WORDS, np.int64)
        for part in (part for batch in batches for part in slices(batch, "text")):
            stream = _Stream(Texts(part.column("text")))
            at = np.minimum(np.searchsorted(known, stream.token), len(known) - 1)
            word = np.where(known[at] == stream.token, order[at], -1)
            for gap in (1, 2):
                same = stream.text[gap:] == stream.text[:-gap]
                for one, other in ((word[gap:], word[:-gap]), (word[:-gap], word[gap:])):
                    near = same & (one >= 0) & (other >= 0) & (other < CONTEXT_WORDS)
                    total += np.bincount((one * CONTEXT_WORDS + other)[near], minlength=len(total))
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[pair])], names=["pair", "n"])

    table = np.zeros(max(n_classed, 1) * CONTEXT_WORDS)
    if n_classed:
        seen = training.select("text").mapInArrow(around, "pair long, n long") \
            .groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
        table[seen["pair"].to_numpy(np.int64)] = seen["n"]
    table = table.reshape(-1, CONTEXT_WORDS)[:n_classed]
    classes = np.full(len(top), -1)
    classes[:n_classed] = _clusters(np.sqrt(table / np.maximum(table.sum(axis=1, keepdims=True), 1)), HEAD_CLASSES)
    tail, weight = top["tail"].to_numpy(np.int64), top["n"].to_numpy(np.float64) + 1
    classes[tail == END_CLASS] = -1
    totals = np.zeros(CLASSES)
    for r in counts.groupBy("tail").agg((F.sum("n") + F.count("*")).alias("n")).collect():
        totals[r["tail"]] = r["n"]
    moved = classes >= 0
    totals -= np.bincount(tail[moved], weight[moved], CLASSES)
    totals += np.bincount(classes[moved], weight[moved], CLASSES)
    totals[HEAD_CLASSES:END_CLASS] += 1  # words that are not known
    places, others = np.full(len(top), CLASS_WORDS), totals.copy()
    for c in range(HEAD_CLASSES):
        placed = np.flatnonzero(classes == c)[:CLASS_WORDS]  # the most frequent come first
        places[placed] = np.arange(len(placed))
        others[c] -= weight[placed].sum()
    by_hash = np.argsort(token)
    return Head(token[by_hash], weight[by_hash] - 1, classes[by_hash], places[by_hash],
                np.maximum(totals, 1), np.maximum(others, 1))


def _train(training: DataFrame, head: Head, slots: int, rounds: int, rate: float) -> np.ndarray:
    """The weights of both softmaxes, in rows as ``Head.start`` lays them out.

    In each round every task walks through its documents once and adapts its own copy. The
    rows that it moved are then averaged by how often each task saw them, range by range.
    Tasks grow in number with the slots, so what they send grows no faster than the text.
    """
    weights = head.start(slots)
    bounds = np.linspace(0, len(weights), 2 + len(weights) // (1 << 14)).astype(int)
    learn = training.select("text").coalesce(max(8, slots // 12000))
    for turn in range(rounds):
        def adapt(batches, start=weights, rate=rate / (turn + 1)):
            own, seen = start.copy(), np.zeros(len(start), np.float32)
            for part in (part for batch in batches for part in slices(batch, "text")):
                stream = _Stream(Texts(part.column("text")))
                classes, places = head.choices(stream)
                inner = np.flatnonzero(places >= 0)
                _train_on(_features(stream, classes, inner, slots), np.concatenate((classes, places[inner])), own, seen, rate, STEP)
            for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
                rows = np.flatnonzero(seen[a:b])
                if len(rows):
                    moved = (own[a:b][rows] - start[a:b][rows]).astype(np.float16)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([k], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in (rows.astype(np.int32), moved, seen[a:b][rows]))],
                        names=["part", "rows", "moved", "seen"])

        def average(batches):
            total, seen = {}, {}
            for batch in batches:
                for k, rows, moved, n in zip(*(batch.column(c).to_pylist() for c in ("part", "rows", "moved", "seen"))):
                    if k not in total:
                        total[k] = np.zeros((bounds[k + 1] - bounds[k], CLASSES), np.float32)
                        seen[k] = np.zeros(len(total[k]), np.float32)
                    rows, n = np.frombuffer(rows, np.int32), np.frombuffer(n, np.float32)
                    total[k][rows] += n[:, None] * np.frombuffer(moved, np.float16).reshape(-1, CLASSES)
                    seen[k][rows] += n
            for k in total:
                mean = total[k] / np.maximum(seen[k], 1)[:, None]
                yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([mean.tobytes()], pa.binary())], names=["part", "moved"])

        moved = learn.mapInArrow(adapt, "part int, rows binary, moved binary, seen binary") \
            .repartition("part").mapInArrow(average, "part int, moved binary").collect()
        for r in moved:
            weights[bounds[r["part"]]:bounds[r["part"] + 1]] += np.frombuffer(r["moved"], np.float32).reshape(-1, CLASSES)
    return weights


def score_texts(docs: DataFrame, training: str = "training", rounds: int = 1, rate: float = 0.3) -> DataFrame:
    """Every document's log10 probability under a model of the training documents.

    ``training`` names a boolean column of ``docs``; null counts as false. Words are runs
    without ASCII white space, A-Z lower-cased, and each text ends with one more token.
    Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (each token by its training count plus one) and
    ``score`` (the model). A null text is empty. Repeated rows are scored alike and come
    back as often as they came in.
    """
    docs = docs.select("doc_id", F.coalesce(training, F.lit(False)).alias("training"), "text")
    learn = docs.filter("training")
    counts = staged(_count_tokens(learn), "token-counts")
    total, distinct = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    head = _find_head(learn, counts)
    slots = _slots(total)
    weights = _train(learn, head, slots, rounds, rate)

    def score(batch):
        stream = _Stream(Texts(batch.column("text")))
        at, there = head.find(stream.token)
        classes, places = head.choices(stream)
        inner = np.flatnonzero(places >= 0)
        features, chosen = _features(stream, classes, inner, slots), np.concatenate((classes, places[inner]))
        logs = np.where(there, np.log10(head.counts[at] + 1), 0) if len(head.tokens) else np.zeros(len(there))
        chance = np.empty(len(chosen))
        for a in range(0, len(chosen), 1 << 12):
            right = chosen[a:a + (1 << 12)]
            odds = _odds(weights, features[:, a:a + (1 << 12)])
            chance[a:a + (1 << 12)] = odds[np.arange(len(right)), right] / (odds @ np.ones(odds.shape[1], odds.dtype))
        chance = np.log10(np.maximum(chance, 1e-30))
        context = chance[:len(classes)]
        context[inner] += chance[len(classes):]
        # The count, which is added to every token, takes no part where a softmax chose the word.
        context -= np.where((places >= 0) & (places < CLASS_WORDS), logs, np.log10(head.other_totals)[classes])
        n = batch.num_rows
        rare, text = stream.token[~there], stream.text[~there]
        starts = np.searchsorted(text, np.arange(n + 1))
        return {
            "n_tokens": np.bincount(stream.text, minlength=n), "known": np.bincount(stream.text[there], minlength=n),
            "counted": np.bincount(stream.text, logs, n), "context": np.bincount(stream.text, context, n),
            "rare": pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(rare.view(np.int64))),
        }

    scored = map_texts(docs, score, "n_tokens long, known long, counted double, context double, rare array<long>").drop("text")
    scored = staged(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = scored.select("row", F.explode("rare").alias("token")).join(counts, "token") \
        .groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_counted"))
    counted = F.col("counted") + F.coalesce("rare_counted", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "training", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (counted + F.col("context")).alias("score"))
