"""Remove every byte that lies in a string of 50 bytes which an earlier document holds.

Any two equal 50-byte strings have the same anchor: of the K-byte strings inside, the one
with the smallest hash. So documents first exchange hashes of anchors only; strings around
anchors that several documents share are then brought together by anchor and compared
exactly, in suffix order, on their Burrows-Wheeler transform.

Documents are dealt into blocks of a few megabytes by a hash of their id and hashes into as
many ranges. One task holds one block or one range.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from lakeprep.llm.texts import Texts, span_hashes

LENGTH, K = 50, 20
BLOCK_BYTES = 2 << 20
PART_BYTES = 1 << 20
WINDOW_BYTES = 1 << 18
_POSITION = np.uint64((1 << 20) - 1)  # holds a place within a window
_NO_DOC = np.iinfo(np.int64).max


class _Block:
    """A block's documents in a fixed order, and stretches of 50-byte strings that share an anchor.

    Stretch i is the strings that start at first[i] to last[i]; anchor[i] is the hash.
    """

    def __init__(self, table: pa.Table, stretches: bool = True):
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
        self.ids = table.column("doc_id")
        self.texts = Texts(table.column("text").combine_chunks() if len(table) else pa.array([], pa.string()))
        if not stretches:
            return
        data = self.texts.data
        doc = np.repeat(np.arange(len(self.texts), dtype=np.int32), np.diff(self.texts.offsets))
        named = ~np.asarray(self.ids.is_null())
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
        for begin in range(0, len(data) - LENGTH + 1, WINDOW_BYTES):
            end = begin + WINDOW_BYTES + LENGTH - 1
            within = doc[begin:end]
            valid = (within[:1 - LENGTH] == within[LENGTH - 1:]) & named[within[:1 - LENGTH]]
            first, last, anchor = _stretches(data[begin:end], valid)
            found.append((first + begin, last + begin, anchor))
        self.first, self.last, self.anchor = map(np.concatenate, zip(*found))
        self.doc = doc[self.first]


def _stretches(data: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last string of each stretch of valid strings in ``data``, and its anchor's hash."""
    at = np.arange(len(data) - K + 1)
    hashes = span_hashes(data, at, at + K)
    low = hashes & ~_POSITION | at.astype(np.uint64)  # ties go to the leftmost
    width = 1
    while 2 * width <= LENGTH - K + 1:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    rest = LENGTH - K + 1 - width
    anchor = (np.minimum(low[:len(valid)], low[rest:rest + len(valid)]) & _POSITION).astype(np.int64)
    changes = anchor[1:] != anchor[:-1]
    first = np.flatnonzero(valid & np.concatenate(([True], ~valid[:-1] | changes)))
    last = np.flatnonzero(valid & np.concatenate((~valid[1:] | changes, [True])))
    return first, last, hashes[anchor[first]]


def _ranges(hashes: np.ndarray, n: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)


def _each(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[i], starts[i] + 1, ... for counts[i] numbers each."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def suffix_rows(text: np.ndarray, depth: int) -> np.ndarray:
    """The row of each suffix when all are sorted by their first ``depth`` bytes at least."""
    n, k = len(text), 4
    padded = np.concatenate((text, np.zeros(k, np.uint8))).astype(np.uint64)
    key = padded[:n] << np.uint64(24) | padded[1:n + 1] << np.uint64(16) | padded[2:n + 2] << np.uint64(8) | padded[3:n + 3]
    bits = np.uint64(max(n, 1).bit_length())
    at = np.arange(n, dtype=np.uint64)
    while True:
        if 3 * int(bits) <= 64:  # value and position sort together as one integer
            both = np.sort(key << bits | at)
            order, key = (both & np.uint64((1 << int(bits)) - 1)).astype(np.int64), both >> bits
        else:
            order = np.argsort(key, kind="stable")
            key = key[order]
        if k >= depth:
            rows = np.empty(n, np.int64)
            rows[order] = np.arange(n)
            return rows
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.concatenate(([1], key[1:] != key[:-1])))[:n]
        after = np.zeros(n, np.uint64)
        after[:max(n - k, 0)] = rank[k:]
        key = rank << bits | after
        k *= 2


def equal_strings(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The row of each suffix, and for each row the number of its class: rows of one class
    begin with the same ``length`` bytes.

    Breadth-first backward extension: the intervals of strings of k + 1 bytes come from
    those of k bytes by putting a byte before them. A border between two rows is thus
    found in the round that equals their common prefix, and the rounds end at ``length``.
    """
    rows, n = suffix_rows(text, length), len(text)
    order = np.empty(n, np.int64)
    order[rows] = np.arange(n)
    symbol = text[order]
    without_first = rows[(order + 1) % max(n, 1)].astype(np.int32)
    border = np.concatenate(([True], symbol[1:] != symbol[:-1]))[:n]
    open_rows = np.flatnonzero(~border)
    a, b = without_first[open_rows - 1], without_first[open_rows]
    for _ in range(length - 1):
        interval = np.cumsum(border, dtype=np.int32)
        same = interval[a] == interval[b]
        border[open_rows[~same]] = True
        open_rows, a, b = open_rows[same], a[same], b[same]
    return rows, np.cumsum(border) - 1


def _earliest(texts: list[bytes], docs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each of the counts[i] first strings of each text, the smallest document that holds it."""
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    rows, classes = equal_strings(data, LENGTH)
    own = _each(np.cumsum(sizes) - sizes, counts)
    doc_of_row = np.full(len(data), _NO_DOC)
    doc_of_row[rows[own]] = np.repeat(docs, counts)
    least = np.minimum.reduceat(doc_of_row, np.flatnonzero(np.concatenate(([True], classes[1:] != classes[:-1]))))
    return least[classes[rows[own]]]


def cut_repeated_strings(docs: DataFrame) -> DataFrame:
    """Each document without the bytes covered by a 50-byte string that also starts in a
    document with a smaller ``doc_id``.

    Strings are judged on the texts as they came, overlaps count, and no string runs from
    one document into another. Returns ``doc_id``; ``n_bytes``; ``n_removed``; ``n_spans``,
    the stretches removed; and ``kept``, the remaining bytes joined (binary: a cut may fall
    within a character). A null text is empty. A document without id is left alone and
    removes nothing; rows that share an id count as one document.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, size // BLOCK_BYTES)
    blocks = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).cast("int"))
    hash_rows = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("hashes", pa.binary())])

    def send_anchors(table: pa.Table) -> pa.Table:
        block, number = _Block(table), table.column("block")[0].as_py()
        hashes = np.sort(block.anchor)
        hashes = hashes[np.diff(hashes, prepend=~hashes[:1]) != 0]
        cuts = np.searchsorted(_ranges(hashes, n), np.arange(n + 1))
        return pa.Table.from_pylist([{"part": r, "block": number, "hashes": hashes[a:b].tobytes()}
                       for r, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a], hash_rows)

    def find_shared(table: pa.Table) -> pa.Table:
        sent = table.column("hashes").to_pylist()
        hashes = np.frombuffer(b"".join(sent), np.uint64)
        _, which, count = np.unique(hashes, return_inverse=True, return_counts=True)
        shared = count[which] > 1
        upto = np.cumsum([len(h) // 8 for h in sent])
        return pa.Table.from_pylist([{"part": 0, "block": k, "hashes": hashes[a:b][shared[a:b]].tobytes()}
                       for k, a, b in zip(table.column("block").to_pylist(), [0, *upto], upto) if shared[a:b].any()], hash_rows)

    # Each distinct stretch of a block is sent once: its text, anchor and number of strings.
    # "which" gives the stretch at each of the places "starts", which lie in "docs".
    string_rows = pa.schema([("part", pa.int32()), ("block", pa.int32())] + [
        (c, pa.binary()) for c in ("texts", "anchors", "counts", "which", "docs", "starts")])

    def send_strings(table: pa.Table, shared: pa.Table) -> pa.Table:
        if not len(table):
            return string_rows.empty_table()
        block, number = _Block(table), table.column("block")[0].as_py()
        known = np.concatenate([np.empty(0, np.uint64), *(np.frombuffer(h, np.uint64) for h in shared.column("hashes").to_pylist())])
        by_anchor = np.lexsort((block.doc, block.anchor))
        a, d = block.anchor[by_anchor], block.doc[by_anchor]
        within = np.unique(a[1:][(a[1:] == a[:-1]) & (d[1:] != d[:-1])])
        pick = np.flatnonzero(np.isin(block.anchor, np.union1d(known, within)))
        pick = pick[np.argsort(_ranges(block.anchor[pick], n), kind="stable")]
        cuts = np.searchsorted(_ranges(block.anchor[pick], n), np.arange(n + 1))
        raw, ids = block.texts.data.tobytes(), np.asarray(block.ids.fill_null(0))
        rows = []
        for r in np.flatnonzero(np.diff(cuts)).tolist():
            p = pick[cuts[r]:cuts[r + 1]]
            seen: dict[bytes, int] = {}
            which = np.array([seen.setdefault(raw[a:b + LENGTH], len(seen)) for a, b in zip(block.first[p], block.last[p])], np.int32)
            one = p[np.unique(which, return_index=True)[1]]
            rows.append({"part": r, "block": number, "texts": zstandard.compress(b"".join(seen), 1),
                         "anchors": block.anchor[one].tobytes(), "counts": (block.last[one] - block.first[one] + 1).astype(np.int32).tobytes(),
                         "which": which.tobytes(), "docs": ids[block.doc[p]].tobytes(), "starts": block.first[p].astype(np.int32).tobytes()})
        return pa.Table.from_pylist(rows, string_rows)

    # Runs of strings to remove: where the first one starts, and how many there are.
    cut_rows = pa.schema([("block", pa.int32()), ("cuts", pa.binary())])

    def compare(table: pa.Table) -> pa.Table:
        # Equal stretches, as inside copied passages, are compared once.
        number: dict[bytes, int] = {}
        anchors, length, which = [], [], []
        for row in table.select(["texts", "anchors", "counts", "which"]).to_batches(max_chunksize=1000):
            for texts, hashes, counts, members in zip(*(c.to_pylist() for c in row.columns)):
                texts, counts = zstandard.decompress(texts), np.frombuffer(counts, np.int32)
                upto, known = np.cumsum(counts + LENGTH - 1).tolist(), len(number)
                own = np.array([number.setdefault(texts[a:b], len(number)) for a, b in zip([0, *upto], upto)], np.int32)
                new = own >= known
                anchors.append(np.frombuffer(hashes, np.uint64)[new])
                length.append(counts[new])
                which.append(own[np.frombuffer(members, np.int32)])
        block = np.repeat(table.column("block").to_numpy(), [len(w) for w in which])
        anchors, length, which = np.concatenate(anchors), np.concatenate(length).astype(np.int64), np.concatenate(which)
        docs_, starts = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in (("docs", np.int64), ("starts", np.int32)))
        distinct = list(number)
        earliest = np.full(len(distinct), _NO_DOC)
        np.minimum.at(earliest, which, docs_)
        place = np.cumsum(length) - length
        least = np.repeat(earliest, length)
        order = np.argsort(anchors, kind="stable")
        group = np.flatnonzero(np.concatenate(([True], np.diff(anchors[order]) != 0)))
        members = np.diff(np.append(group, len(order)))
        order = order[np.repeat(members > 1, members)]  # an anchor with one stretch has nothing to compare
        size = np.array([len(distinct[i]) for i in order], np.int64)
        group = np.flatnonzero(np.concatenate(([True], np.diff(anchors[order]) != 0)))[:len(order)]
        part_of = (np.cumsum(size) - size)[group] // PART_BYTES
        for part in np.split(order, group[1:][part_of[1:] != part_of[:-1]]) if len(order) else []:
            least[_each(place[part], length[part])] = _earliest([distinct[i] for i in part], earliest[part], length[part])
        # A stretch that an earlier document holds goes as a whole; of the others, each string is looked up.
        whole = docs_ > earliest[which]
        rest = np.flatnonzero(~whole)
        counts = length[which[rest]]
        gone = least[_each(place[which[rest]], counts)] < np.repeat(docs_[rest], counts)
        at, own = _each(starts[rest].astype(np.int64), counts)[gone], np.repeat(rest, counts)[gone]
        run = np.flatnonzero(np.concatenate(([True], (np.diff(own) != 0) | (np.diff(at) != 1)))[:len(at)])
        block = np.concatenate((block[whole], block[own[run]]))
        runs = np.stack((np.concatenate((starts[whole], at[run])),
                         np.concatenate((length[which[whole]], np.diff(np.append(run, len(at)))))), 1).astype(np.int32)
        order = np.argsort(block, kind="stable")
        block, runs = block[order], runs[order]
        first = np.flatnonzero(np.concatenate(([True], np.diff(block) != 0))[:len(block)])
        return pa.Table.from_pylist([{"block": int(block[a]), "cuts": runs[a:b].tobytes()}
                                     for a, b in zip(first, np.append(first[1:], len(block)))], cut_rows)

    def cut(table: pa.Table, cuts: pa.Table) -> pa.Table:
        block = _Block(table, stretches=False)
        data, offsets = block.texts.data, block.texts.offsets
        start, count = np.frombuffer(b"".join(cuts.column("cuts").to_pylist()), np.int32).reshape(-1, 2).T
        inside = np.bincount(start, minlength=len(data) + 1)
        inside -= np.bincount(start + count + LENGTH - 1, minlength=len(data) + 1)
        gone = np.cumsum(inside)[:-1] > 0
        first = gone & np.concatenate(([True], ~gone[:-1]))[:len(gone)]
        first[offsets[:-1][offsets[:-1] < len(gone)]] |= gone[offsets[:-1][offsets[:-1] < len(gone)]]
        removed, spans = (np.diff(np.concatenate(([0], np.cumsum(x)))[offsets]) for x in (gone, first))
        kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets, offsets[1:])]
        return pa.table({"doc_id": block.ids, "n_bytes": np.diff(offsets), "n_removed": removed.astype(np.int64),
                         "n_spans": spans.astype(np.int64), "kept": pa.array(kept, pa.binary())})

    hashes = "part int, block int, hashes binary"
    shared = blocks.groupBy("block").applyInArrow(send_anchors, hashes).groupBy("part").applyInArrow(find_shared, hashes)
    strings = blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        send_strings, "part int, block int, texts binary, anchors binary, counts binary, which binary, docs binary, starts binary")
    cuts = strings.groupBy("part").applyInArrow(compare, "block int, cuts binary")
    return blocks.groupBy("block").cogroup(cuts.groupBy("block")).applyInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
