"""Approximate nearest neighbours with a forest of random-projection trees.

Every tree cuts the space into leaves by planes with random directions. A query looks at the
leaves of all trees in the order of one priority queue, nearest side first, and the vectors
in those leaves are compared exactly. How many leaves that takes is measured, not guessed:
exact neighbours of a sample of the queries show where they would have been found.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, Window

from lakeprep.llm.texts import staged
from lakeprep.llm.vectors import as_matrix, equal_vectors, first_of_each, highest, longest, meet, \
    one_row_per_id, pack_vectors, table_of, usable_vectors

#: Vectors that the planes are fitted on, and queries whose exact neighbours tell how far to search.
FIT_SAMPLE, RECALL_SAMPLE = 1 << 15, 256
#: Vectors of a leaf that are compared at once; a fuller leaf is dealt out over several tasks.
CELL_ROWS = 1 << 14
RESULT = "query_id long, rank int, vec_id long, score double"
_FOUND = "query long, near long, score double"


class Forest:
    """Complete binary trees of equal depth. The children of node i are 2i+1 and 2i+2.

    A node sends a vector right if its product with the node's direction exceeds the node's
    offset, the median of the sample vectors that reached the node.
    """

    def __init__(self, sample: np.ndarray, trees: int, depth: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.depth, inner = depth, (1 << depth) - 1
        self.directions = np.zeros((trees, inner, sample.shape[1]), np.float32)
        self.offsets = np.zeros((trees, inner), np.float32)
        for t in range(trees):
            reached = {0: np.arange(len(sample))}
            for node in range(inner):
                own = reached.pop(node, np.empty(0, np.int64))
                direction = rng.standard_normal(sample.shape[1])
                if len(own) > 1:
                    a, b = rng.choice(own, 2, replace=False)
                    apart = sample[a] - sample[b]
                    direction = apart if apart.any() else direction
                direction = (direction / max(np.linalg.norm(direction), 1e-30)).astype(np.float32)
                self.directions[t, node] = direction
                if len(own):
                    at = sample[own] @ direction
                    self.offsets[t, node] = np.median(at)
                    right = at > self.offsets[t, node]
                    reached[2 * node + 1], reached[2 * node + 2] = own[~right], own[right]

    @property
    def leaves(self) -> int:
        """Leaves of all trees; those of one tree have numbers in a row."""
        return len(self.offsets) << self.depth

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, one line per tree."""
        out = np.empty((len(self.offsets), len(vectors)), np.int64)
        for t, (directions, offsets) in enumerate(zip(self.directions, self.offsets)):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                right = np.einsum("ij,ij->i", vectors, directions[node]) > offsets[node]
                node = 2 * node + 1 + right
            out[t] = node - len(offsets) + (t << self.depth)
        return out

    def search(self, vector: np.ndarray) -> Iterator[int]:
        """All leaves, in the order in which the vector's neighbours are to be looked for.

        The queue holds subtrees of all trees by the squared distance to the planes that part
        them from the vector.
        """
        inner = self.offsets.shape[1]
        beyond = (self.directions @ vector - self.offsets).tolist()
        queue = [(0.0, t, 0) for t in range(len(beyond))]
        while queue:
            far, t, node = heapq.heappop(queue)
            while node < inner:
                d = beyond[t][node]
                heapq.heappush(queue, (far + d * d, t, 2 * node + 1 + (d <= 0)))
                node = 2 * node + 1 + (d > 0)
            yield (t << self.depth) + node - inner


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / _lengths(vectors)[:, None]


def _closest(queries: np.ndarray, names: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` vectors with the largest cosine for each query, ties to smaller ids."""
    query_length, length = _lengths(queries), _lengths(vectors)
    one, other = highest(queries @ vectors.T / length / query_length[:, None], k, 1e-9)
    # Products of whole matrices may differ in the last digits between equal pairs; these do not.
    score = np.einsum("ij,ij->i", queries[one], vectors[other]) / (query_length[one] * length[other])
    top = first_of_each(one, score, ids[other], k)
    return table_of(["query", "near", "score"], [names[one[top]], ids[other[top]], score[top]])


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query; a pair found several times counts once."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "near")
    return found.groupBy("query", "near").agg(F.max("score").alias("score")) \
        .withColumn("turn", F.row_number().over(order)).filter(F.col("turn") <= k).drop("turn")


def _leaves_to_search(classes: DataFrame, searched: DataFrame, forest: Forest, width: int, k: int, recall: float) -> int:
    """How many leaves hold the share ``recall`` of the exact neighbours of a sample of the queries."""
    sample = searched.orderBy(F.xxhash64("vector"), "first").limit(RECALL_SAMPLE).toArrow()
    asked, names = as_matrix(sample.column("vector"), width), sample.column("first").to_numpy()

    def exact(batches):
        for batch in batches:
            if batch.num_rows:
                yield _closest(asked, names, as_matrix(batch.column("vector"), width), batch.column("first").to_numpy(), k + 1)

    def places(batches):
        for batch in batches:
            at = np.searchsorted(names[order], batch.column("query").to_numpy())
            places = []
            for q, near in zip(order[at], batch.column("near").to_pylist()):
                open_, leaves = len(near), forest.leaves_of(_unit(as_matrix(pa.array(near, pa.binary()), width)))
                waiting = np.ones(open_, bool)
                for n, leaf in enumerate(forest.search(_unit(asked[q:q + 1])[0])):
                    hit = waiting & (leaves == leaf).any(axis=0)
                    places += [n] * int(hit.sum())
                    waiting &= ~hit
                    if not waiting.any():
                        break
            yield table_of(["place"], [pa.array(places, pa.int64())])

    order = np.argsort(names)
    best = _best(classes.select("first", "vector").mapInArrow(exact, _FOUND), k + 1).filter("near <> query")
    near = best.join(classes.select(F.col("first").alias("near"), "vector"), "near") \
        .groupBy("query").agg(F.collect_list("vector").alias("near"))
    found = np.sort(near.mapInArrow(places, "place long").toPandas()["place"].to_numpy())
    return int(found[min(len(found) - 1, math.ceil(recall * len(found)))]) + 1 if len(found) else 1


def nearest_neighbours(rows: DataFrame, is_query: Column, k: int = 5, recall: float = 0.95, trees: int = 8,
                       leaf_rows: int = 500, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows by cosine for every row for which ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact cosine in double
    precision; ties go to the smaller id. Of the true neighbours about the share ``recall`` is
    found. The planes are fitted on FIT_SAMPLE vectors at most, and all rows are indexed.
    Vectors that are null or zero or hold null or non-finite components take no part; shorter
    ones count as ending in zeros. Equal vectors are searched once. Of rows with the same id only
    the one with the greatest vector takes part. Fewer rows than ``k`` give fewer neighbours, and none give no rows.
    """
    spark = rows.sparkSession
    valid = usable_vectors(rows.select(F.col(id).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"),
                                       F.col(vector).alias("vector")).filter("id IS NOT NULL"), "vector") \
        .filter(F.exists("vector", lambda x: x != 0))
    width = longest(valid, "vector")
    if not width:
        return spark.createDataFrame([], RESULT)
    own = staged(one_row_per_id(pack_vectors(valid, "vector", width)), "rows")
    classes = staged(equal_vectors(own, k + 1), "vectors")
    asking = staged(own.filter("asks").select(F.col("id").alias("query_id"), "vector")
                    .join(classes.select("vector", "first"), "vector").select("query_id", "first"), "queries")
    searched = asking.select("first").distinct().join(classes, "first").select("first", "vector")

    count = classes.count()
    depth = min(max(0, math.ceil(math.log2(count / leaf_rows))), int(math.log2(FIT_SAMPLE)) - 3)
    sample = classes.orderBy(F.xxhash64("vector"), "first").limit(FIT_SAMPLE).select("vector").toArrow()
    forest = Forest(_unit(as_matrix(sample.column("vector"), width)).astype(np.float32), trees, depth)
    reach = _leaves_to_search(classes, searched, forest, width, k, recall)

    def leaf_sizes(batches):
        total = np.zeros(forest.leaves, np.int64)
        for batch in batches:
            leaves = forest.leaves_of(_unit(as_matrix(batch.column("vector"), width)))
            total += np.bincount(leaves.ravel(), minlength=forest.leaves)
        yield table_of(["leaf", "n"], [np.flatnonzero(total), total[total > 0]])

    sizes = classes.select("vector").mapInArrow(leaf_sizes, "leaf long, n long").groupBy("leaf").agg(F.sum("n").alias("n")).toPandas()
    cells = np.ones(forest.leaves, np.int64)  # of each leaf
    cells[sizes["leaf"]] = -(-sizes["n"].to_numpy() // CELL_ROWS)
    first_cell = np.cumsum(cells) - cells

    def spread(batch, cell, row):
        """The vectors at ``row``, each for the cell in which it meets others."""
        return table_of(["cell", "first", "vector"], [cell, *(batch.column(c).take(pa.array(row)) for c in ("first", "vector"))])

    def place(batches):
        for batch in (b.slice(a, 4096) for b in batches for a in range(0, b.num_rows, 4096)):
            leaves = forest.leaves_of(_unit(as_matrix(batch.column("vector"), width)))
            row = np.tile(np.arange(batch.num_rows), len(leaves))
            own = batch.column("first").to_numpy()[row] % cells[leaves.ravel()]
            yield spread(batch, first_cell[leaves.ravel()] + own, row)

    def ask(batches):
        for batch in (b.slice(a, 256) for b in batches for a in range(0, b.num_rows, 256)):
            wanted = [list(itertools.islice(forest.search(v), reach)) for v in _unit(as_matrix(batch.column("vector"), width))]
            leaves = np.array(wanted, np.int64)
            row, leaves = np.repeat(np.arange(batch.num_rows), leaves.shape[1]), leaves.ravel()
            row, n = np.repeat(row, cells[leaves]), cells[leaves]
            nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            yield spread(batch, np.repeat(first_cell[leaves], n) + nth, row)

    def matrix(batch):
        return as_matrix(batch.column("vector"), width), batch.column("first").to_numpy()

    placed = classes.select("first", "vector").mapInArrow(place, "cell long, first long, vector binary")
    asked = searched.mapInArrow(ask, "cell long, first long, vector binary")
    found = meet(placed, asked, matrix, lambda held, batch: _closest(*matrix(batch), *held, k + 1), _FOUND)
    near = _best(found, k + 1).join(classes.select(F.col("first").alias("near"), "ids"), "near")
    pairs = asking.join(near, asking["first"] == near["query"]).select("query_id", F.explode("ids").alias("vec_id"), "score") \
        .filter("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
