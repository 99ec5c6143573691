"""Approximate nearest neighbours by cosine, with one pruned directed graph per shard.

Distinct vectors are dealt to shards of bounded size. A shard's graph grows in batches: a
greedy search proposes neighbours for each new vector, and pruning keeps an edge only if no
kept neighbour is nearer to its end by some factor, which leaves few but diverse edges. A
query walks every shard's graph with a beam, and the best of all shards are ranked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .common import stored

NEIGHBOURS = 5
SHARD_ROWS = 8192
QUERY_ROWS = 4096
DEGREE = 24
BEAM = 64
ENTRIES = 32
#: An edge is dropped if a kept neighbour is nearer to its end by this factor.
RELAXATION = 1.2
BATCH = 512


def _distances(points: np.ndarray, to: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``to`` from the points listed in its row of ``at``; infinite where at is -1."""
    gaps = 2 - 2 * np.einsum("bcd,bd->bc", points[at], to)
    return np.where(at < 0, np.inf, gaps).astype(np.float32)


def beam_search(points: np.ndarray, edges: np.ndarray, queries: np.ndarray, known: int,
                beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """For every query the ``beam`` nearest points found among the first ``known``, nearest first, and their distances."""
    starts = np.arange(known) if known <= beam else np.linspace(0, known - 1, min(ENTRIES, beam)).astype(int)
    near = np.full((len(queries), beam), -1, np.int64)
    near[:, :len(starts)] = starts
    far = _distances(points, queries, near)
    order = np.argsort(far, axis=1, kind="stable")
    near, far = np.take_along_axis(near, order, 1), np.take_along_axis(far, order, 1)
    done = near < 0
    rows = np.arange(len(queries)) if known > beam else np.zeros(0, int)
    while len(rows):
        best = np.argmax(~done[rows], axis=1)
        done[rows, best] = True
        found = edges[near[rows, best]]
        found = np.where((found[:, :, None] == near[rows][:, None, :]).any(axis=2), -1, found)
        every = np.concatenate([near[rows], found], axis=1)
        gaps = np.concatenate([far[rows], _distances(points, queries[rows], found)], axis=1)
        seen = np.concatenate([done[rows], found < 0], axis=1)
        order = np.argsort(gaps, axis=1, kind="stable")[:, :beam]
        near[rows], far[rows], done[rows] = (np.take_along_axis(x, order, 1) for x in (every, gaps, seen))
        rows = rows[~done[rows].all(axis=1)]
    return near, far


def prune(points: np.ndarray, own: np.ndarray, options: np.ndarray, width: int, degree: int = DEGREE) -> np.ndarray:
    """Up to ``degree`` of each point's ``options`` (-1: none), nearest first, without those that a kept one covers."""
    options = np.where(options == own[:, None], -1, options)
    far = _distances(points, points[own], options)
    order = np.argsort(far, axis=1, kind="stable")
    options, far = np.take_along_axis(options, order, 1), np.take_along_axis(far, order, 1)
    open_, kept, rows = options >= 0, np.full((len(own), width), -1, np.int64), np.arange(len(own))
    for slot in range(degree):
        rows = rows[open_[rows].any(axis=1)]
        if not len(rows):
            break
        best = options[rows, np.argmax(open_[rows], axis=1)]
        kept[rows, slot] = best
        covered = _distances(points, points[best], options[rows]) * RELAXATION ** 2 <= far[rows]
        open_[rows] &= ~covered & (options[rows] != best[:, None])
    return kept


def build_graph(points: np.ndarray) -> np.ndarray:
    """Out-edges of every point (unit vectors, all distinct), -1 where a point has fewer."""
    width = 2 * DEGREE
    edges = np.full((len(points), width), -1, np.int64)
    begin = 0
    while begin < len(points):
        new = np.arange(begin, min(len(points), begin + min(BATCH, max(1, begin))))
        if begin:
            options, _ = beam_search(points, edges, points[new], begin)
            edges[new] = prune(points, new, options, width)
            to, source = edges[new].ravel(), np.repeat(new, width)
            to, source = to[to >= 0], source[to >= 0]
            order = np.lexsort((((points[to] - points[source]) ** 2).sum(axis=1), to))
            to, source = to[order], source[order]
            ends, first, counts = np.unique(to, return_index=True, return_counts=True)
            place = np.arange(len(to)) - np.repeat(first, counts)
            back = np.full((len(ends), width), -1, np.int64)  # of many new edges to one point, the shortest
            fits = place < width
            back[np.repeat(np.arange(len(ends)), counts)[fits], place[fits]] = source[fits]
            both = np.concatenate([edges[ends], back], axis=1)
            full = (both >= 0).sum(axis=1) > width
            edges[ends[~full]] = -np.sort(-both[~full], axis=1)[:, :width]
            for part in np.array_split(np.flatnonzero(full), full.sum() // BATCH + 1):
                edges[ends[part]] = prune(points, ends[part], both[part], width)
        begin = int(new[-1]) + 1
    return edges


def is_searchable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def direction(vector: Column) -> Column:
    """The vector at length one, to twelve decimals: more than that is left to rounding when cosines are compared."""
    length = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    return F.transform(vector, lambda x: F.round(x.cast("double") / length, 12) + F.lit(0.0))


def _matrix(buffers: pa.Array, kind: type, width: int) -> np.ndarray:
    return np.frombuffer(buffers.as_buffer(), kind).reshape(-1, width)


def build_index(vectors: DataFrame, copies: int = NEIGHBOURS + 1, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The graphs of all shards, one row each: width (of its vectors), shard, vectors, edges and ids.

    ``vectors`` has vec_id and vector. Vectors of one direction are one point, which keeps
    its ``copies`` smallest ids: all tie for any query, so no result shorter than that can
    need another.
    """
    same = Window.partitionBy("direction").orderBy("vec_id")
    points = stored(vectors.withColumn("direction", direction(F.col("vector"))).withColumn(
        "copy", F.row_number().over(same)).where(F.col("copy") <= copies).groupBy("direction").agg(
        F.min_by("vector", "vec_id").alias("vector"), F.array_sort(F.collect_list("vec_id")).alias("ids")).drop(
        "direction"), "distinct-vectors")
    shards = -(-points.count() // shard_rows) or 1

    def build(table: pa.Table) -> pa.Table:
        ids = table["ids"].combine_chunks()
        vectors = np.array(table["vector"].to_pylist(), np.float64)
        order = np.argsort([i[0] for i in ids.to_pylist()])  # rows come in any order; the graph shall not depend on it
        vectors, ids = vectors[order], ids.take(pa.array(order))
        units = (vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))).astype(np.float32)
        return pa.table({
            "width": table["width"][:1], "shard": table["shard"][:1], "vectors": pa.array([vectors.tobytes()]),
            "edges": pa.array([build_graph(units).astype(np.int32).tobytes()]),
            "ids": pa.array([ids.to_pylist()], pa.list_(pa.list_(pa.int64())))})

    return stored(points.withColumn("width", F.size("vector")).withColumn("shard", F.pmod(
        F.xxhash64("vector"), F.lit(shards)).cast("int")).groupBy("width", "shard").applyInArrow(
        build, "width int, shard int, vectors binary, edges binary, ids array<array<long>>"), "vector-index")


def nearest(index: DataFrame, queries: DataFrame, count: int = NEIGHBOURS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """The ``count`` nearest other vectors found for each query (vec_id, vector): query_id, rank, vec_id, score.

    Queries travel in blocks of about ``query_rows``; each block meets each shard in a task
    of its own. Scores are cosines in double precision; ties go to the smaller vec_id.
    """
    blocks = -(-queries.count() // query_rows) or 1
    packed = queries.withColumn("width", F.size("vector")).groupBy("width", F.pmod(F.xxhash64("vec_id"), F.lit(
        blocks)).cast("int").alias("block")).agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
    shards = index.select("width", "shard").distinct()
    met = packed.join(shards, "width").join(
        index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))), ["width", "shard", "block"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                width = batch["width"][row].as_py()
                points = _matrix(batch["vectors"][row], np.float64, width)
                edges = _matrix(batch["edges"][row], np.int32, 2 * DEGREE).astype(np.int64)
                asked, ids = batch["queries"][row].as_py(), batch["ids"][row].as_py()
                lengths = np.sqrt((points * points).sum(axis=1))
                units = (points / lengths[:, None]).astype(np.float32)
                for begin in range(0, len(asked), BATCH):
                    yield _best(asked[begin:begin + BATCH], points, lengths, units, edges, ids)

    def _best(asked: list[dict], points: np.ndarray, lengths: np.ndarray, units: np.ndarray, edges: np.ndarray,
              ids: list[list[int]]) -> pa.RecordBatch:
        vectors = np.array([q["vector"] for q in asked], np.float64)
        own = np.sqrt((vectors * vectors).sum(axis=1))
        near, _ = beam_search(units, edges, (vectors / own[:, None]).astype(np.float32), len(points))
        scores = (points[near] * vectors[:, None, :]).sum(axis=2) / (lengths[near] * own[:, None])
        rows = []
        for query, places, score in zip(asked, near.tolist(), scores.tolist()):
            found = sorted((-s, i) for p, s in zip(places, score) if p >= 0 for i in ids[p] if i != query["vec_id"])
            rows += [(query["vec_id"], i, -s) for s, i in found[:count]]
        columns = zip(*rows) if rows else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
            pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.select("width", "queries", "vectors", "edges", "ids").mapInArrow(
        search, "query_id long, vec_id long, score double").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def run_vector_search(spark: SparkSession, root: str) -> DataFrame:
    """The nearest neighbours of every fiftieth embedding among all of them.

    Vectors that are null, zero or hold null or non-finite components take no part, and
    vectors of different length are never compared. Without a searchable vector the result is
    empty.
    """
    vectors = spark.read.parquet(table_path(root, "embeddings")).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector")).where(
        F.col("vec_id").isNotNull() & is_searchable(F.col("vector")))
    return nearest(build_index(vectors), vectors.where("vec_id % 50 = 0"))
