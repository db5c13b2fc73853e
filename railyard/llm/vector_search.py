"""Exact top-k search by inner product over an impact-ordered index.

Vector components are whole numbers.  A block of the index keeps its components in segments by quantised
size, largest first.  A search adds one segment after another to all scores of the block.  What the
segments to come can still change is bounded by the length of the rest of each vector (Cauchy-Schwarz),
so the search knows when no vector outside a small set can be among the best, stops there, and scores that
set exactly.  Without such proof it goes on to the last segment.

Queries and vectors are dealt into blocks of bounded size, and each pair of blocks is one group of work.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railyard.sources.tables import table_path

#: Vectors and queries in a block, on average.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 1024
#: Segments are bounded by these shares of the block's largest component.
SEGMENTS = (0.5, 0.35, 0.25, 0.15, 0.0)
#: Once so few vectors of a block are possible members per query, they are scored exactly.
FEW = 64


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component; NULL if the vector or a component is missing or not finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    doubles = vector.cast("array<double>")
    return F.when(F.forall(doubles, finite), F.transform(doubles, lambda x: F.floor(x * scale)))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def search_block(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query row, vector row) that hold every query's ``k`` best vectors and all that tie with them.

    ``own`` marks the pairs that take no part.
    """
    sizes, lengths = np.abs(vectors), np.linalg.norm(queries.astype(float), axis=1)[:, None]
    scores, rest = np.zeros((len(queries), len(vectors))), vectors.astype(float)
    k = min(k, len(vectors))
    for share in SEGMENTS:
        segment = np.where(sizes >= share * sizes.max(initial=0), rest, 0.0)
        scores += queries.astype(float) @ segment.T
        rest -= segment
        # Rounding of very long vectors is covered by a margin far above it.
        open_by = lengths * np.linalg.norm(rest, axis=1) + 1e-9 * lengths * np.linalg.norm(vectors.astype(float), axis=1)
        least = np.where(own, -np.inf, scores - open_by)
        surely = np.partition(least, len(vectors) - k, axis=1)[:, len(vectors) - k, None]
        possible = ~own & (scores + open_by >= surely)
        if possible.sum() <= FEW * len(queries):
            break
    return np.nonzero(possible)


def _search(k: int):
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = {name: [] for name in ("query_id", "query_hash", "vec_id", "score")}
        if len(queries) and len(vectors):
            width = max(max(t.column("vector").combine_chunks().value_lengths().to_numpy()) for t in (queries, vectors))
            q, v = _matrix(queries.column("vector"), width), _matrix(vectors.column("vector"), width)
            qid, vid = queries.column("vec_id").to_numpy(), vectors.column("vec_id").to_numpy()
            hashes = queries.column("query_hash").to_numpy()
            for start in range(0, len(q), 256):
                part = slice(start, start + 256)
                at, hit = search_block(q[part], v, qid[part, None] == vid, k)
                at += start
                score = (q[at] * v[hit]).sum(axis=1)
                order = np.lexsort((vid[hit], -score, at))
                at, hit, score = at[order], hit[order], score[order]
                best = np.arange(len(at)) - np.searchsorted(at, at) < k
                for name, values in (("query_id", qid[at]), ("query_hash", hashes[at]), ("vec_id", vid[hit]), ("score", score)):
                    found[name].append(values[best])
        return pa.table({n: pa.array(np.concatenate(x) if x else np.zeros(0, np.int64)) for n, x in found.items()})

    return search


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` best other vectors of each query: ``query_id, rank, vec_id, score``, ties to the smaller id.

    Both tables have ``vec_id`` and ``vector`` (whole numbers).  Rows whose id or vector is NULL take no
    part; a vector shorter than another counts as filled up with zeros; a repeated vector is found twice, a
    repeated query is asked once, and one id with several vectors has results for each; a query never finds
    rows with its own id; with no vectors there are no results.
    """
    usable = lambda rows: rows.filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).select("vec_id", "vector")
    blocks = lambda rows, size: 1 + rows.count() // size
    n_queries, n_vectors = blocks(queries, BLOCK_QUERIES), blocks(vectors, BLOCK_VECTORS)
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))
    asked = usable(queries).distinct().withColumn("query_hash", F.xxhash64("vector")).withColumn("q", own(n_queries)).withColumn("v", every(n_vectors))
    held = usable(vectors).withColumn("v", own(n_vectors)).withColumn("q", every(n_queries))
    found = (asked.groupBy("q", "v").cogroup(held.groupBy("q", "v"))
             .applyInArrow(_search(k), "query_id long, query_hash long, vec_id long, score long"))
    best = Window.partitionBy("query_id", "query_hash").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    vectors = (spark.read.parquet(table_path(tables, "embeddings"))
               .select("vec_id", whole_numbers(F.col("embedding")).alias("vector")))
    return nearest_vectors(vectors.filter(F.col("vec_id") % 50 == 0), vectors, 5)
