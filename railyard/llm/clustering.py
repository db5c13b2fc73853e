"""Centroid clustering (k-means in whole numbers) that compares vectors block by block.

Vectors are laid out along a Hilbert curve, so neighbours on the curve are near each other in space, and written
as blocks, each with the smallest and largest value of every component: the box that holds its vectors.  In each
round the box alone tells how near and how far a centroid can be from any vector of the block.  A centroid that
is farther than another one at its farthest drops out; only the rest are compared with the vectors, and if a
single one is left, the whole block is its own without a look at the vectors.  The result is exact.

Only centroids and their sums (clusters x components numbers) pass through Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.vector_search import whole_numbers
from railyard.sources.tables import table_path
from railyard.storage import checkpointed

#: Vectors in a block, at most.
BLOCK = 1024
#: Bits of each component that go into a place on the curve.
CURVE_BITS = 2
#: Squared distances of larger components would not fit a long.
LARGEST = 1 << 27


def curve_places(vectors: np.ndarray, middle: np.ndarray, spread: np.ndarray) -> list[bytes]:
    """Place of each vector on a Hilbert curve through cells about as wide as each component's ``spread``.

    Follows Skilling's method (2004): cells are turned into the curve's frame bit by bit, then Gray-coded.
    """
    top = 1 << (CURVE_BITS - 1)
    x = np.clip((vectors - middle) / spread + top, 0, 2 * top - 1).astype(np.uint8).T.copy()
    bit = top
    while bit > 1:
        below = np.uint8(bit - 1)
        for axis in x:
            set_here = (axis & bit) != 0
            swap = np.where(set_here, 0, (x[0] ^ axis) & below).astype(np.uint8)
            x[0] ^= np.where(set_here, below, swap).astype(np.uint8)
            axis ^= swap
        bit >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn, bit = np.zeros(x.shape[1], np.uint8), top
    while bit > 1:
        turn ^= np.where(x[-1] & bit, bit - 1, 0).astype(np.uint8)
        bit >>= 1
    x ^= turn
    planes = np.concatenate([(x >> b) & 1 for b in reversed(range(CURVE_BITS))])
    return [place.tobytes() for place in np.packbits(planes, axis=0).T]


def possible_centroids(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to some vector between ``low`` and ``high``, ties included."""
    nearest = centroids - np.clip(centroids, low, high)
    farthest = np.maximum(np.abs(centroids - low), np.abs(centroids - high))
    return np.flatnonzero((nearest ** 2).sum(axis=1) <= (farthest ** 2).sum(axis=1).min())


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (ties: the smaller number) and the squared distance."""
    distances = np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(vectors)), cluster]


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)


def _placed(middle: np.ndarray, spread: np.ndarray) -> Callable:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("place", pa.array(curve_places(_rows(batch), middle, spread), pa.binary()))

    return place


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            vectors = _rows(part)
            yield pa.record_batch({"ids": pa.array([part.column("vec_id").to_pylist()], pa.list_(pa.int64())),
                                   "vectors": pa.array([vectors.astype("<i4").tobytes()], pa.binary()),
                                   "low": pa.array([vectors.min(axis=0)], pa.list_(pa.int64())),
                                   "high": pa.array([vectors.max(axis=0)], pa.list_(pa.int64())),
                                   "total": pa.array([vectors.sum(axis=0)], pa.list_(pa.int64()))})


def _each_block(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple]:
    """Row number, possible centroids and a function that gives the vectors, of each block."""
    low, high = (np.array(batch.column(name).to_pylist(), np.int64) for name in ("low", "high"))
    for i in range(batch.num_rows):
        read = lambda i=i: (np.frombuffer(batch.column("vectors")[i].as_buffer(), "<i4").astype(np.int64)
                            .reshape(-1, centroids.shape[1]))
        yield i, possible_centroids(low[i], high[i], centroids), read


def _sums(centroids: np.ndarray) -> Callable:
    """Number and sum of the vectors nearest to each centroid, over all blocks of a task."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            for i, possible, read in _each_block(batch, centroids):
                if len(possible) == 1:
                    counts[possible[0]] += len(batch.column("ids")[i])
                    sums[possible[0]] += np.array(batch.column("total")[i].as_py())
                    continue
                vectors = read()
                cluster = possible[nearest_centroids(vectors, centroids[possible])[0]]
                for c in possible:
                    mine = cluster == c
                    counts[c] += mine.sum()
                    sums[c] += vectors[mine].sum(axis=0)
        yield pa.record_batch({"cluster": pa.array(np.arange(len(centroids)), pa.int32()), "n": pa.array(counts),
                               "total": pa.array(list(sums), pa.list_(pa.int64()))})

    return add


def _assigned(centroids: np.ndarray) -> Callable:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, possible, read in _each_block(batch, centroids):
                cluster, distance = nearest_centroids(read(), centroids[possible])
                yield pa.record_batch({"vec_id": batch.column("ids")[i].values, "distance": pa.array(distance),
                                       "cluster": pa.array(possible[cluster], pa.int32())})

    return assign


def curve_blocks(vectors: DataFrame) -> DataFrame:
    """Blocks of neighbouring vectors with their boxes and sums, from ``vec_id`` and ``vector`` (all of one length)."""
    value = vectors.select(F.posexplode("vector").alias("component", "value"))
    spans = value.groupBy("component").agg(F.avg("value").alias("middle"), F.stddev_pop("value").alias("spread"))
    spans = sorted(tuple(r) for r in spans.collect())
    middle, spread = (np.array([s[i] for s in spans]) for i in (1, 2))
    placed = vectors.mapInArrow(_placed(middle, np.maximum(spread, 1.0)), "vec_id long, vector array<int>, place binary")
    # Equal vectors share a place; a hash of the id deals them over several ranges.
    laid_out = (placed.repartitionByRange("place", F.xxhash64("vec_id")).sortWithinPartitions("place")
                .mapInArrow(_blocks, "ids array<long>, vectors binary, low array<long>, high array<long>, total array<long>"))
    return checkpointed(laid_out, "vector-blocks")


def moved_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of its vectors, rounded down; one without vectors stays."""
    parts = blocks.select("ids", "vectors", "low", "high", "total").mapInArrow(_sums(centroids), "cluster int, n long, total array<long>")
    sums = (parts.select("cluster", "n", F.posexplode("total").alias("component", "value"))
            .groupBy("cluster", "component").agg(F.sum("n").alias("n"), F.sum("value").alias("value")))
    moved = centroids.copy()
    for r in sums.filter("n > 0").collect():
        moved[r.cluster, r.component] = r.value // r.n
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Group vectors (``vec_id``, ``vector``: whole numbers, all of one length) around ``k`` centroids.

    The first centroids are the vectors whose ids have the smallest hashes with ``seed``, so reruns agree.  Returns
    one row per vector: ``vec_id, cluster, distance`` (squared), ``cluster_inertia, inertia`` (distances summed over
    its cluster and over all) and the final ``centroid``.  Rows with a NULL vector take no part; rows with a NULL id
    are grouped but chosen as first centroids last; repeated rows count each; with fewer than ``k`` vectors there
    are as many clusters; no vectors give no rows; other columns are ignored.
    """
    spark = vectors.sparkSession
    vectors = vectors.filter(F.col("vector").isNotNull()).select(F.col("vec_id").cast("long"), F.col("vector").cast("array<int>").alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    result = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
    if not first:
        return spark.createDataFrame([], result)
    centroids = np.array([r.vector for r in first], np.int64)
    blocks = curve_blocks(vectors)
    for _ in range(rounds):
        moved = moved_centroids(blocks, centroids)
        if (moved == centroids).all():  # nothing would change in further rounds
            break
        centroids = moved
    found = checkpointed(blocks.select("ids", "vectors", "low", "high")
                         .mapInArrow(_assigned(centroids), "vec_id long, distance long, cluster int"), "clusters")
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    facts = [(c, inertia[c], sum(inertia.values()), centroids[c].tolist()) for c in inertia]
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(facts), "cluster").select(*[part.split()[0] for part in result.split(", ")])


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Eight clusters of all embeddings of 64 finite components, in steps of 1/1024."""
    vector = whole_numbers(F.col("embedding"), 1024)
    fits = F.forall(vector, lambda x: F.abs(x) < LARGEST)
    vectors = (spark.read.parquet(table_path(tables, "embeddings")).filter(F.size("embedding") == 64)
               .select("vec_id", F.when(fits, vector).when(~fits, F.raise_error(F.lit("component too large to cluster")))
                       .alias("vector")))
    found = cluster_vectors(vectors)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
