"""Approximate nearest neighbours by inner product, with an inverted multi-index.

Vectors are cut into two halves, each with its own codebook; a pair of centroids is a cell. A query
visits cells in the order of their summed distance, taken from a heap, until it has met enough vectors.
How many are enough is measured on some of the queries. The vectors met are ranked by exact inner
products. One more coordinate gives all vectors the same length, so that the nearest by distance are
those of the largest inner product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from math import ceil, isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from elevclim.plans.common import save_in_workspace

NEIGHBOURS = 20
# The part of the true neighbours that is to be found.
RECALL = 0.95

# Centroids of each half, which grow with the table so that a cell holds about as many vectors.
CENTROIDS_LEAST, CENTROIDS_MOST = 64, 512
CELL_VECTORS = 12
# Vectors that the codebooks are fitted on, and queries that are compared with all vectors to measure
# how many a query has to meet; both are picked by hash.
TRAINING_VECTORS = 20_000
MEASURED_QUERIES = 256

# Vectors that meet in one task, the queries that pass by them there, and queries scored at once.
SHARD_VECTORS = 8192
SHARD_QUERIES = 1 << 18
_QUERIES_AT_ONCE = 512

_NEIGHBOUR = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks of the halves of the lengthened vectors, and how many vectors each cell holds."""

    books: tuple[np.ndarray, np.ndarray]
    longest: float

    def _distances(self, vectors: np.ndarray, extra: np.ndarray) -> list[np.ndarray]:
        """Squared distances to each half's centroids, but for a part that is the same for all of them."""
        whole = np.column_stack([vectors, extra])
        half = self.books[0].shape[1]
        return [(book**2).sum(axis=1) - 2 * part @ book.T for part, book in zip((whole[:, :half], whole[:, half:]), self.books)]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        one, two = self._distances(vectors, _missing_length(vectors, self.longest))
        return one.argmin(axis=1) * len(self.books[1]) + two.argmin(axis=1)

    def visits(self, queries: np.ndarray, counts: np.ndarray, enough: int) -> tuple[np.ndarray, np.ndarray]:
        """The cells with vectors that each query visits before it has met ``enough``, as rows of ``queries`` and cells."""
        one, two = self._distances(queries, np.zeros(len(queries)))
        held = counts.tolist()
        visited = [[cell for cell in nearest_cells(a, b, held, enough) if held[cell]] for a, b in zip(one, two)]
        return np.repeat(np.arange(len(queries)), [len(cells) for cells in visited]), np.fromiter(chain.from_iterable(visited), np.int64)

    def met_before(self, query: np.ndarray, cells: np.ndarray, counts: np.ndarray) -> list[int]:
        """How many vectors ``query`` meets before it visits each of ``cells``."""
        one, two = self._distances(query[None], np.zeros(1))
        sums = np.add.outer(one[0], two[0]).ravel()
        return [int(counts[sums <= sums[cell]].sum() - counts[cell]) for cell in cells]


def nearest_cells(one: np.ndarray, two: np.ndarray, held: list[int], enough: int) -> list[int]:
    """Centroid pairs by summed distance, until their cells hold ``enough`` vectors."""
    rows, columns = one.argsort(kind="stable").tolist(), two.argsort(kind="stable").tolist()
    one, two = sorted(one.tolist()), sorted(two.tolist())
    # Within a row of pairs the sums rise; the heap has the next pair of each row begun.
    heap, found, met, width = [(one[0] + two[0], 0, 0)], [], 0, len(two)
    while heap and met < enough:
        _, i, j = heap[0]
        cell = rows[i] * width + columns[j]
        found.append(cell)
        met += held[cell]
        if j + 1 < width:
            heapq.heapreplace(heap, (one[i] + two[j + 1], i, j + 1))
        else:
            heapq.heappop(heap)
        if j == 0 and i + 1 < len(one):
            heapq.heappush(heap, (one[i + 1] + two[0], i + 1, 0))
    return found


def _missing_length(vectors: np.ndarray, longest: float) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, longest**2 - (vectors**2).sum(axis=1)))


def _codebook(points: np.ndarray, size: int, rounds: int = 15) -> np.ndarray:
    """Centroids by k-means."""
    distinct = np.unique(points, axis=0)
    book = distinct[np.random.default_rng(0).permutation(len(distinct))[:size]]
    for _ in range(rounds):
        nearest = ((book**2).sum(axis=1) - 2 * points @ book.T).argmin(axis=1)
        sums = np.zeros_like(book)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=len(book))[:, None]
        book = np.where(sizes > 0, sums / np.maximum(sizes, 1), book)
    return book


def _unpack(vectors: pd.Series | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (array of doubles) of the distinct rows that can be searched.

    Left out are rows with a null id, vectors that are null, zero or hold a null or non-finite
    component, and those not as long as most.
    """
    parts = F.col("vector")
    good = (
        F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(parts, lambda x: x != 0)
    )
    vectors = table.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & F.coalesce(good, F.lit(False))
    )
    usual = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return vectors.where(F.size("vector") == (usual["n"] if usual else 0)).distinct()


def fit_index(vectors: DataFrame, centroids: int, max_vectors: int = TRAINING_VECTORS) -> MultiIndex:
    """Fit the codebooks on at most ``max_vectors`` vectors; there must be one."""
    longest = vectors.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)))).first()[0]
    sample = np.array([row[0] for row in vectors.orderBy(F.xxhash64("vec_id"), "vector").limit(max_vectors).select("vector").collect()])
    whole = np.column_stack([sample, _missing_length(sample, longest)])
    half = sample.shape[1] // 2
    return MultiIndex((_codebook(whole[:, :half], centroids), _codebook(whole[:, half:], centroids)), longest)


def _shards(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deal cells to shards of about ``SHARD_VECTORS``: each cell's first shard and number of shards.

    Neighbouring cells share a shard; a cell too large for one gets several of its own.
    """
    first, parts = np.zeros(len(counts), np.int64), np.maximum(1, -(-counts // SHARD_VECTORS))
    shard = filled = 0
    for cell, count in enumerate(counts.tolist()):
        if filled and filled + count > SHARD_VECTORS:
            shard, filled = shard + 1, 0
        first[cell] = shard
        filled += count
        if parts[cell] > 1:
            shard, filled = shard + int(parts[cell]), 0
    return first, parts


class _Block:
    """Coded vectors that queries are compared with, sorted by cell."""

    def __init__(self, rows: list[pa.RecordBatch], k: int):
        table = pa.Table.from_batches(rows).select(["vec_id", "vector", "cell"]).to_pandas()
        table = table.sort_values(["cell", "vec_id"], kind="stable")
        # Of equal vectors only the smallest ids can be among the nearest; one more, as a query leaves out itself.
        table = table[table.groupby("vector").cumcount() <= k]
        self.k, self.ids, self.cells, self.vectors = k, table["vec_id"].to_numpy(), table["cell"].to_numpy(), _unpack(table["vector"])
        self.names, starts = np.unique(self.cells, return_index=True)
        self.bounds = list(pairwise([*starts.tolist(), len(self.cells)]))

    def nearest(self, own: np.ndarray, asking: np.ndarray, row: np.ndarray, cell: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` nearest to each query out of the cells it visits, as row, place in the block and score.

        Row ``row[i]`` of ``asking`` visits ``cell[i]``; ``own`` are the queries' ids.
        """
        at = np.minimum(np.searchsorted(self.names, cell), len(self.names) - 1)
        known = self.names[at] == cell
        visited = np.zeros((len(self.names), len(own)), bool)
        visited[at[known], row[known]] = True
        scores = np.full((len(own), len(self.ids)), -np.inf)
        for visitors, (start, end) in zip(visited, self.bounds):
            rows = np.flatnonzero(visitors)
            scores[rows, start:end] = asking[rows] @ self.vectors[start:end].T
        scores[own[:, None] == self.ids] = -np.inf
        least = np.partition(scores, -self.k, axis=1)[:, -self.k] if len(self.ids) > self.k else np.full(len(own), -np.inf)
        # Matrix products round differently from place to place: take a margin, then add up in one order.
        row, place = np.nonzero((scores >= (least - 1e-9 * (1 + np.abs(least)))[:, None]) & (scores > -np.inf))
        exact = np.einsum("ij,ij->i", asking[row], self.vectors[place])
        order = np.lexsort((self.ids[place], -exact, row))
        row, place, exact = row[order], place[order], exact[order]
        near = np.arange(len(row)) - np.searchsorted(row, row) < self.k
        return row[near], place[near], exact[near]


def enough_vectors(coded: DataFrame, queries: DataFrame, index: MultiIndex, counts: np.ndarray, k: int, recall: float, max_queries: int) -> int:
    """How many vectors a query has to meet so that the part ``recall`` of the ``k`` nearest is among them.

    Measured on at most ``max_queries`` of ``queries``, which are compared with all of ``coded``.
    """
    asked = queries.orderBy(F.xxhash64("vec_id"), "vector").limit(max_queries).collect()
    own, asking = np.array([q.vec_id for q in asked]), _unpack([q.vector for q in asked])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = pd.DataFrame()
        for batch in batches:
            if len(batch):
                block = _Block([batch], k)
                everywhere = np.repeat(np.arange(len(own)), len(block.names)), np.tile(block.names, len(own))
                row, place, score = block.nearest(own, asking, *everywhere)
                found = pd.DataFrame({"query": row, "vec_id": block.ids[place], "score": score, "cell": block.cells[place]})
                best = pd.concat([best, found]).sort_values(["query", "score", "vec_id"], ascending=[True, False, True])
                best = best.groupby("query").head(k)
        if len(best):
            yield pa.RecordBatch.from_pandas(best, preserve_index=False)

    nearest_first = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    nearest = (
        coded.mapInArrow(compare, "query bigint, vec_id bigint, score double, cell bigint")
        .withColumn("rank", F.row_number().over(nearest_first))
        .where(F.col("rank") <= k)
        .groupBy("query")
        .agg(F.collect_list("cell").alias("cells"))
        .collect()
    )
    before = sorted(n for row in nearest for n in index.met_before(asking[row.query], np.array(row.cells), counts))
    return before[ceil(recall * len(before)) - 1] + 1 if before else 1


def _search(dealt: DataFrame, k: int) -> DataFrame:
    """Compare queries with the vectors of their shard, which come before them in ``dealt``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, block = None, [], None
        for batch in batches:
            if not len(batch):
                continue
            keys = np.column_stack([batch[c].cast(pa.int64()).to_numpy() for c in ("shard", "part", "asks")])
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in pairwise([0, *cuts.tolist(), len(batch)]):
                *at, asks = keys[start].tolist()
                if not asks:
                    shard, held = at, [*held, batch.slice(start, end - start)] if at == shard else [batch.slice(start, end - start)]
                    block = None
                elif at == shard:
                    block = block or _Block(held, k)
                    for begin in range(start, end, _QUERIES_AT_ONCE):
                        part = batch.slice(begin, min(_QUERIES_AT_ONCE, end - begin))
                        own, visited = part["vec_id"].to_numpy(), part["visited"]
                        row = np.repeat(np.arange(len(part)), visited.value_lengths().to_numpy())
                        row, place, score = block.nearest(own, _unpack(part["vector"].to_pylist()), row, visited.flatten().to_numpy())
                        columns = [pa.array(own[row]), pa.array(block.ids[place]), pa.array(score)]
                        yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    return dealt.mapInArrow(run, _NEIGHBOUR)


def nearest_neighbours(
    table: DataFrame,
    is_query: Column,
    k: int = NEIGHBOURS,
    recall: float = RECALL,
    centroids: int | None = None,
    max_vectors: int = TRAINING_VECTORS,
    max_queries: int = MEASURED_QUERIES,
) -> DataFrame:
    """Search ``table`` (``vec_id``, ``embedding``) for the ``k`` rows nearest to each row with ``is_query``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner product of the
    vectors in double precision; ties go to the smaller id. ``is_query`` is a condition on ``vec_id``.
    A query is no neighbour of itself. About the part ``recall`` of the true neighbours is found, as
    measured on ``max_queries`` queries; with 1.0 and no more queries than that, all are. Repeated rows
    count once; see ``usable_vectors`` for rows that take no part. No usable vectors or no queries: no rows.
    """
    vectors = save_in_workspace(usable_vectors(table), "vectors")
    total = vectors.count()
    if not total or vectors.where(is_query).isEmpty():
        return table.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    index = fit_index(vectors, centroids or min(CENTROIDS_MOST, max(CENTROIDS_LEAST, isqrt(total // CELL_VECTORS))), max_vectors)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
                columns = [batch["vec_id"], pa.array([v.tobytes() for v in found], pa.binary()), pa.array(index.cells(found))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "cell"])

    coded = save_in_workspace(vectors.mapInArrow(encode, "vec_id bigint, vector binary, cell bigint"), "cells")
    counts = np.zeros(len(index.books[0]) * len(index.books[1]), np.int64)
    for cell, count in coded.groupBy("cell").count().collect():
        counts[cell] = count
    queries = coded.where(is_query).select("vec_id", "vector")
    # With k or fewer others, a query gets them all.
    enough = total if total <= k + 1 else max(k + 1, enough_vectors(coded, queries, index, counts, k, recall, max_queries))
    first, parts = _shards(counts)
    query_parts = -(-queries.count() // SHARD_QUERIES)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, len(whole), _QUERIES_AT_ONCE):
                batch = whole.slice(begin, _QUERIES_AT_ONCE)
                row, cell = index.visits(_unpack(batch["vector"].to_pylist()), counts, enough)
                again = np.repeat(np.arange(len(row)), parts[cell])
                row, cell = row[again], cell[again]
                shard = first[cell] + np.arange(len(again)) - np.searchsorted(again, again)
                order = np.lexsort((cell, shard, row))
                row, cell, shard = row[order], cell[order], shard[order]
                starts = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (shard[1:] != shard[:-1])))
                visited = pa.ListArray.from_arrays(pa.array(np.append(starts, len(row)), pa.int32()), pa.array(cell))
                of = pa.array(row[starts])
                columns = [batch["vec_id"].take(of), batch["vector"].take(of), visited, pa.array(shard[starts])]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "visited", "shard"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = batch["cell"].to_numpy()
            shard = first[cell] + batch["mark"].to_numpy() % parts[cell]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("vec_id", "vector", "cell")), pa.array(shard)], ["vec_id", "vector", "cell", "shard"])

    asking = queries.mapInArrow(visit, "vec_id bigint, vector binary, visited array<bigint>, shard bigint").withColumns(
        {"part": F.pmod(F.xxhash64("vec_id"), F.lit(query_parts)), "asks": F.lit(1)}
    )
    asked = (
        coded.withColumn("mark", F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)))
        .mapInArrow(deal, "vec_id bigint, vector binary, cell bigint, shard bigint")
        .withColumns({"part": F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(query_parts - 1).cast("bigint"))), "asks": F.lit(0)})
    )
    dealt = asked.unionByName(asking, allowMissingColumns=True).repartition("shard", "part").sortWithinPartitions("shard", "part", "asks")
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = _search(dealt, k).withColumn("rank", F.row_number().over(nearest_first))
    return best.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Neighbours of every twentieth id of the embeddings table among all of its rows."""
    return nearest_neighbours(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
