"""Near-duplicate documents: a similarity self-join on sets of word n-grams.

MinHash bands bring similar texts into common buckets, and the full n-gram sets of the
texts in a bucket are then compared. Copies of one text take part once. Large buckets
are compared block against block in separate tasks, and a task reports how many links a
text has and which texts hang together, never the pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, Window

from lakeprep.llm.components import connected_components
from lakeprep.llm.texts import LETTER_WORDS, LOWER, Texts, Words, map_texts, mix, span_hashes, staged, \
    with_own_columns

#: Texts in a block; two blocks are compared in one task.
BLOCK = 500


def band_plan(threshold: float, recall: float, hashes: int = 128) -> tuple[int, int]:
    """Bands and rows per band: the most rows, hence the fewest false candidates, with which
    ``hashes`` functions bring a pair of similarity ``threshold`` together with probability ``recall``."""
    for rows in range(hashes, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-threshold ** rows)) if threshold < 1 else 1
        if bands * rows <= hashes:
            return bands, rows
    raise ValueError(f"{hashes} hash functions cannot reach a recall of {recall}")


def _shingles(batch: pa.RecordBatch, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of words, and their texts in order. A text of fewer words is one n-gram."""
    words = Words(Texts(batch.column("text")), LETTER_WORDS, LOWER)
    grams, at = words.ngrams(n)
    short = np.flatnonzero((words.per_text() > 0) & (words.per_text() < n))
    text = np.concatenate((words.text[at], short))
    order = np.argsort(text, kind="stable")
    return np.concatenate((grams, span_hashes(words.hashes, words.first[short], words.first[short + 1])))[order], text[order]


def _signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """``docs`` with ``bands``: one hash for each band of the MinHash signature, null without words."""
    seeds = mix(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    add, times = seeds[0::2], seeds[1::2] | np.uint64(1)

    def sign(batch):
        grams, text = _shingles(batch, n)
        there, first = np.unique(text, return_index=True)
        out = np.zeros((len(there), bands), np.uint64)
        if len(there):
            for k in range(bands * rows):
                low = np.minimum.reduceat((grams ^ add[k]) * times[k], first)
                out[:, k // rows] = mix(out[:, k // rows]) + low
        values = [None] * batch.num_rows
        for t, v in zip(there.tolist(), mix(out).astype(np.int64).tolist()):
            values[t] = v
        return {"bands": values}

    return map_texts(docs, sign, "bands array<long>")


def _verifier(threshold: float):
    """Compares the n-gram sets of a group's texts; a pair counts in the first band that it shares."""
    schema = pa.schema([("key", pa.binary()), ("links", pa.int64()), ("root", pa.binary())])

    def verify(group: pa.Table) -> pa.Table:
        keys = group.column("key").to_pylist()
        first = np.unique(np.array(keys, object), return_index=True)[1]
        group, keys = group.take(pa.array(first)), [keys[i] for i in first]
        sets = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
        size, m = np.array([len(s) for s in sets]), len(sets)
        feature, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
        column = np.cumsum(count > 1) - 1
        owner = np.repeat(np.arange(m), size)
        shared = count[feature] > 1
        owner, column = owner[shared], column[feature[shared]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common, step = np.zeros((m, m), np.float32), max(64, (1 << 22) // m)
        for a in range(0, int(column[-1]) + 1 if len(column) else 0, step):
            lo, hi = np.searchsorted(column, (a, a + step))
            part = np.zeros((m, step), np.float32)
            part[owner[lo:hi], column[lo:hi] - a] = 1
            common += part @ part.T
        linked = common >= threshold * (size[:, None] + size[None, :] - common) - 1e-6
        np.fill_diagonal(linked, False)
        block = group.column("block").to_numpy()
        if group.column("low")[0] != group.column("high")[0]:
            linked &= block[:, None] != block[None, :]
        bands = np.array(group.column("bands").to_pylist(), np.int64)
        for b in range(group.column("band")[0].as_py()):
            linked &= bands[:, None, b] != bands[None, :, b]
        one, other = np.nonzero(linked)
        links = np.bincount(one, group.column("copies").to_numpy()[other], m).astype(np.int64)
        root = np.arange(m)
        while len(one):
            low = root.copy()
            np.minimum.at(low, one, root[other])
            low = low[low]
            if (low == root).all():
                break
            root = low
        some = np.flatnonzero(links)
        return pa.table([pa.array([keys[i] for i in some], pa.binary()), pa.array(links[some]),
                         pa.array([keys[root[i]] for i in some], pa.binary())], schema=schema)

    return verify


def near_duplicates(docs: DataFrame, threshold: float = 0.8, n: int = 5, recall: float = 0.9995) -> DataFrame:
    """Every document with its group of near duplicates.

    Two texts are linked if the Jaccard similarity of their sets of ``n`` consecutive
    words (lower-cased letters and digits) is ``threshold`` or more; a text of fewer
    words is a single n-gram. Returns ``doc_id``; ``text_key``, a digest of the text;
    ``class_id``, the smallest doc_id among all documents that hang together by links;
    and ``n_links``, the number of other documents linked to this one, equal texts
    included. A null text counts as empty, and a text without words is linked to equal
    texts only. Repeated rows count as copies. An empty table gives no rows.
    """
    return _grouped(docs, threshold, n, recall).drop("group")


def _grouped(docs: DataFrame, threshold: float, n: int, recall: float = 0.9995) -> DataFrame:
    """``near_duplicates`` with ``group``, a text_key that all texts of a group share and no others."""
    bands, rows = band_plan(threshold, recall)
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("text_key", F.unhex(F.md5("text")))
    signed = staged(_signatures(keyed, n, bands, rows).drop("text"), "signatures")
    classes = signed.groupBy("text_key").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"),
                                             F.first("bands").alias("bands"))

    # Buckets with two texts or more; of those with the same texts, only that of the first band.
    entries = classes.select(F.col("text_key").alias("key"), F.posexplode("bands").alias("band", "value"))
    buckets = entries.groupBy("band", "value").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("key")).alias("x"),
                                                   F.sum(F.xxhash64("key") % (1 << 40)).alias("s")) \
        .filter("n > 1").groupBy("n", "x", "s").agg(F.min(F.struct("band", "value")).alias("at")) \
        .select("at.band", "at.value", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    members = staged(entries.join(buckets, ["band", "value"]), "buckets")

    # The n-gram sets of the texts in them, each made once.
    wanted = members.select(F.col("key").alias("text_key")).distinct() \
        .join(classes.filter("bands IS NOT NULL"), "text_key")
    texts = keyed.join(wanted.withColumnRenamed("first", "doc"), "text_key") \
        .filter(F.col("doc_id").eqNullSafe(F.col("doc"))).select(F.col("text_key").alias("key"), "text", "copies", "bands") \
        .dropDuplicates(["key"])

    def collect_sets(batch):
        grams, text = _shingles(batch, n)
        at = np.searchsorted(text, np.arange(batch.num_rows + 1))
        return {"shingles": pa.array([np.unique(grams[a:b]).tobytes() for a, b in zip(at, at[1:])], pa.binary())}

    sets = map_texts(texts, collect_sets, "shingles binary").drop("text")
    block = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    compared = members.withColumn("block", block) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("key", "band", "value", "block", F.least("block", "other").alias("low"),
                F.greatest("block", "other").alias("high")).join(sets, "key")
    found = staged(compared.groupBy("band", "value", "low", "high").applyInArrow(
        _verifier(threshold), "key binary, links long, root binary"), "links")

    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("key").alias("a"), F.col("root").alias("b")))
    firsts = classes.select(F.col("text_key").alias("node"), "first")
    lowest = groups.join(firsts, "node").groupBy("root").agg(F.min("first").alias("lowest"))
    linked = groups.join(lowest, "root").join(links, F.col("node") == F.col("key")) \
        .select(F.col("node").alias("text_key"), "root", "lowest", "links")
    per_text = classes.drop("bands").join(linked, "text_key", "left")
    return signed.drop("bands").join(per_text, "text_key").select(
        "doc_id", "text_key", F.coalesce("lowest", "first").alias("class_id"),
        F.coalesce("root", "text_key").alias("group"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8, n: int = 5) -> DataFrame:
    """One document of each group of ``near_duplicates``: the one with the smallest doc_id.

    Groups are told apart by their texts, so different texts without a doc_id, or with the
    same one, all stay. Of rows that repeat the chosen document one stays. The columns are
    those of ``docs``.
    """
    return with_own_columns(docs, lambda d: _one_of_each(d, threshold, n), ("doc_id", "text"))


def _one_of_each(docs: DataFrame, threshold: float, n: int) -> DataFrame:
    keep = _grouped(docs, threshold, n).filter(F.col("doc_id").eqNullSafe(F.col("class_id"))) \
        .groupBy("group", F.col("class_id").alias("_id")).agg(F.min("text_key").alias("_key")).drop("group")
    keyed = docs.withColumn("_text_key", F.unhex(F.md5(F.coalesce("text", F.lit("")))))
    same = keyed.join(keep, (F.col("_text_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id")))
    turn = F.row_number().over(Window.partitionBy("_text_key").orderBy("_key"))
    return same.withColumn("_turn", turn).filter("_turn = 1")
