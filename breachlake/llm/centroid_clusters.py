"""Exact centroid clustering of vectors, with heap-ordered bounds that spare most distance computations.

For every vector, the gap is how much farther the second nearest centroid is than its own. A gap shrinks at most by
what the centroids move, so as long as the moves since the last exact scan add up to less, the vector stays where it
is. Each cluster keeps a heap of these gaps. Instead of lowering every gap in every round, the cluster adds up its
drift once, and a gap enters the heap with the drift so far on top. Only vectors whose entry the drift has overtaken
are popped and compared with all centroids again.

Vectors are held in blocks, each with its own heaps. A round writes all blocks anew and drops those of the round before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from decimal import Decimal
from heapq import heapify, heappop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from breachlake.llm.staging import discard, stage
from breachlake.llm.tasks import bound_batches

#: Components up to this size have squared distances that are exact in 64-bit floats, so matrix products can be used.
EXACT = 1 << 22
#: Larger components are cut off here, to fit 64-bit integers.
LARGEST = 1 << 62
#: Distances are reported up to here.
FARTHEST = (1 << 63) - 1
#: Share of a distance that rounding may cost a bound.
ROUNDING = 1e-9

VECTORS = "ids array<bigint>, points binary"
BLOCK = f"{VECTORS}, clusters array<int>, bounds array<array<double>>, members array<array<int>>, counts array<bigint>, sums array<decimal(38,0)>"


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances [point, centroid], as floats if they fit and as Python integers if not."""
    if max(np.abs(points).max(initial=0), np.abs(centroids).max(initial=0)) <= EXACT:
        points, centroids = points.astype(np.float64), centroids.astype(np.float64)
        return (points**2).sum(axis=1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(axis=1)
    points = points.astype(object)
    return np.stack([((points - c) ** 2).sum(axis=1) for c in centroids.astype(object)], axis=1)


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each point, the smaller number in a tie, and the gap to the second nearest."""
    squared = squared_distances(points, centroids)
    own = squared.argmin(axis=1).astype(np.int32)
    if len(centroids) == 1:
        return own, np.full(len(points), np.inf)
    first, second = np.partition(np.sqrt(squared.astype(np.float64)), 1, axis=1)[:, :2].T
    return own, second * (1 - ROUNDING) - first


class Block:
    """Some of the vectors, their clusters, and each cluster's heap of (gap plus drift at entry, vector)."""

    def __init__(self, row: dict, size: int):
        self.ids, n = row["ids"], len(row["ids"])
        self.packed = row["points"]
        self.points = unpack(self.packed, n, size)
        self.clusters = np.array(row.get("clusters") or np.full(n, -1), np.int32)
        self.heaps = [(b, m) for b, m in zip(row.get("bounds") or (), row.get("members") or ())]

    def expired(self, drift: np.ndarray) -> np.ndarray:
        """Pop all vectors whose gap the drift may have used up; all of them before the first scan."""
        if not self.heaps:
            self.heaps = [([], []) for _ in drift]
            return np.arange(len(self.points))
        gone = []
        for cluster, (bounds, members) in enumerate(self.heaps):
            limit = drift[cluster] * (1 + ROUNDING)
            if bounds and bounds[0] <= limit:
                heap = list(zip(bounds, members))
                while heap and heap[0][0] <= limit:
                    gone.append(heappop(heap)[1])
                self.heaps[cluster] = [b for b, _ in heap], [m for _, m in heap]
        return np.array(gone, np.int64)

    def assign(self, centroids: np.ndarray, drift: np.ndarray) -> None:
        """Bring all vectors to their nearest centroid, scanning only those whose gap has expired."""
        again = self.expired(drift)
        if not len(again):
            return
        self.clusters[again], gaps = nearest(self.points[again], centroids)
        for cluster in np.unique(self.clusters[again]).tolist():
            new = self.clusters[again] == cluster
            bounds, members = self.heaps[cluster]
            heap = [*zip(bounds, members), *zip((gaps[new] + drift[cluster]).tolist(), again[new].tolist())]
            heapify(heap)
            self.heaps[cluster] = [b for b, _ in heap], [m for _, m in heap]

    def distances(self, centroids: np.ndarray) -> list[int]:
        """Squared distance of each vector from its own centroid."""
        out = np.zeros(len(self.points), object)
        for cluster in np.unique(self.clusters).tolist():
            own = self.clusters == cluster
            out[own] = [min(int(d), FARTHEST) for d in squared_distances(self.points[own], centroids[cluster : cluster + 1])[:, 0]]
        return out.tolist()

    def row(self, k: int) -> dict:
        wide = self.points.astype(np.int64 if np.abs(self.points).max(initial=0) <= EXACT else object)
        sums = [wide[self.clusters == c].sum(axis=0) if (self.clusters == c).any() else np.zeros(wide.shape[1], np.int64) for c in range(k)]
        return {
            "ids": self.ids, "points": self.packed, "clusters": self.clusters.tolist(), "bounds": [b for b, _ in self.heaps], "members": [m for _, m in self.heaps],
            "counts": np.bincount(self.clusters, minlength=k).tolist(), "sums": [Decimal(int(x)) for own in sums for x in own]}


def usable_vectors(vectors: DataFrame, size: int, id_col: str, vector_col: str) -> DataFrame:
    """Rows (id, vector) of those vectors that have ``size`` components, none of them null or non-finite."""
    rows = vectors.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
    return rows.where((F.size("vector") == size) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def integer_blocks(vectors: DataFrame, scale: int) -> DataFrame:
    """Vectors (id, vector) turned into integers floor(scale * x) and packed into blocks (ids, points)."""
    bound_batches(vectors.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scaled = np.clip(np.floor(batch["vector"].flatten().to_numpy(zero_copy_only=False) * scale), -LARGEST, LARGEST)
                most = np.abs(scaled).max(initial=0)
                points = scaled.astype("<i2" if most < 1 << 15 else "<i4" if most < 1 << 31 else "<i8").tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([batch["id"].to_pylist()], pa.list_(pa.int64())), pa.array([points], pa.binary())], ["ids", "points"])

    return vectors.mapInArrow(pack, VECTORS)


def first_centroids(vectors: DataFrame, k: int, size: int, scale: int, seed: int) -> np.ndarray:
    """The k vectors whose ids have the smallest SHA-256 of ``<seed>:<id>``, in that order."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    blocks = integer_blocks(vectors.orderBy(drawn, "vector").limit(k), scale).collect()
    return np.concatenate([np.zeros((0, size), np.int64), *(unpack(b["points"], len(b["ids"]), size) for b in blocks)])


def unpack(points: bytes, n: int, size: int) -> np.ndarray:
    return np.frombuffer(points, f"<i{len(points) // max(1, n * size)}").reshape(n, size)


def map_blocks(blocks: DataFrame, size: int, work: Callable[[Block], dict], made: str) -> DataFrame:
    """One row of the schema ``made`` for each block."""
    schema = to_arrow_schema(T.StructType.fromDDL(made))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pylist([work(Block(row, size))], schema)

    return blocks.select(*[c for c in blocks.columns if c not in ("counts", "sums")]).mapInArrow(run, made)


def cluster_vectors(
    vectors: DataFrame, k: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024, seed: int = 3, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """One row per vector: vec_id, cluster, distance, cluster_inertia, inertia and centroid_sha256.

    Vectors with another number of components than ``size``, or with null or non-finite ones, are left out; the rest are
    scaled to integers, so that every result is exact. Each round assigns all vectors to their nearest centroid, the
    smaller number in a tie, and moves each centroid to the floored mean of its vectors; one that has none stays. After
    the last round, vectors are assigned once more. Distances are squared; those and their sums stop at the largest 64-bit
    integer. Repeated vectors and ids stay repeated, and
    null ids count as empty where the first centroids are drawn. With fewer than ``k`` vectors there are fewer clusters.
    """
    spark = vectors.sparkSession
    usable = usable_vectors(vectors, size, id_col, vector_col)
    centroids = first_centroids(usable, k, size, scale, seed)
    drift = np.zeros(len(centroids))

    def assigned(block: Block) -> dict:
        block.assign(centroids, drift)
        return block.row(len(centroids))

    blocks, path = stage(integer_blocks(usable, scale))
    for _ in range(rounds if len(centroids) else 0):
        before, (blocks, path) = path, stage(map_blocks(blocks, size, assigned, BLOCK))
        discard(spark, before)
        centroids, old = means(blocks, centroids), centroids
        moves = np.sqrt(((centroids - old).astype(np.float64) ** 2).sum(axis=1)) * (1 + ROUNDING)
        drift = drift + moves + [max(np.delete(moves, c), default=0.0) for c in range(len(moves))]

    def finish(block: Block) -> dict:
        block.assign(centroids, drift)
        distances = block.distances(centroids)
        totals = [sum(d for d, c in zip(distances, block.clusters.tolist()) if c == own) for own in range(len(centroids))]
        return {"ids": block.ids, "clusters": block.clusters.tolist(), "distances": distances, "totals": [Decimal(t) for t in totals]}

    done, _ = stage(map_blocks(blocks, size, finish, "ids array<bigint>, clusters array<int>, distances array<bigint>, totals array<decimal(38,0)>"))
    discard(spark, path)
    sums = {r["pos"]: int(r["total"]) for r in done.select(F.posexplode("totals")).groupBy("pos").agg(F.sum("col").alias("total")).collect()}
    per_cluster = [min(sums.get(c, 0), FARTHEST) for c in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    of_cluster = lambda values, kind: F.element_at(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster") + 1)
    rows = done.select(F.explode(F.arrays_zip("ids", "clusters", "distances")).alias("v")).select(F.col("v.ids").alias("vec_id"), F.col("v.clusters").alias("cluster"), F.col("v.distances").alias("distance"))
    return rows.select("*", of_cluster(per_cluster, "bigint").alias("cluster_inertia"), F.lit(min(sum(sums.values()), FARTHEST)).cast("bigint").alias("inertia"), of_cluster(digests, "string").alias("centroid_sha256"))


def means(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floored mean of every cluster; a cluster without vectors keeps its centroid."""
    counts = {r["pos"]: r["n"] for r in blocks.select(F.posexplode("counts")).groupBy("pos").agg(F.sum("col").alias("n")).collect()}
    sums = {r["pos"]: int(r["total"]) for r in blocks.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("total")).collect()}
    size = centroids.shape[1]
    return np.array([[sums[c * size + i] // counts[c] for i in range(size)] if counts.get(c) else own.tolist() for c, own in enumerate(centroids)], np.int64)


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings in eight clusters."""
    return cluster_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
