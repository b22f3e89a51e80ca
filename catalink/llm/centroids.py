"""Exact k-means over integer vectors, with a vantage-point tree over the centroids.

Every round builds a tree over the current centroids and broadcasts it. A node of
the tree has a vantage centroid; the others lie in its inner or outer half, whose
least and greatest distance to the vantage point are stored. By the triangle
inequality these distances bound how near a vector can be to any centroid of a half.

* A vector looks into the half with the least bound first, and stops when no half
  can hold a centroid as near as the best one found. The comparison includes
  equality, so that of equally near centroids the one with the smallest number wins.
* Bounds are floating-point numbers with a margin for rounding; distances to
  centroids are exact integers and alone decide.
* A batch of vectors searches at once, each along its own path.

Components are scaled by ``SCALE`` and rounded down. Centroids are the rounded-down
means of their vectors. Tasks send one sum per cluster, so what reaches the driver
does not grow with the data.

Results for special rows: vectors that are null, hold null or non-finite
components or have another length take no part, nor do those with a component of
``LARGEST / SCALE`` or more, whose distances a long cannot hold. With fewer vectors
than clusters there are fewer clusters; an empty table gives an empty result.
Repeated rows are vectors of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.llm.tables import stored

SCALE = 256
LARGEST = 1 << 26
LEAF = 4            # centroids of a leaf, at most
MARGIN = 1e-9       # of a distance, for rounding


class Tree:
    """A vantage-point tree over the rows of an integer matrix."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids.astype(np.int64)
        self.nodes: list[tuple[np.ndarray, list[tuple[int, float, float]]]] = []
        self._add(np.arange(len(centroids)))

    def _add(self, members: np.ndarray) -> int:
        """Add the node over these centroids; returns its position.

        A node has the centroids to measure and its halves as (node, least, greatest
        distance to the vantage point).
        """
        at = len(self.nodes)
        self.nodes.append((members, []))
        if len(members) > LEAF:
            vantage, rest = members[:1], members[1:]
            distance = np.sqrt(_squares(self.centroids[vantage], self.centroids[rest])[0])
            order = np.argsort(distance, kind="stable")
            halves = [h for h in np.array_split(order, 2) if len(h)]
            self.nodes[at] = (vantage, [(self._add(np.sort(rest[h])), distance[h].min(), distance[h].max()) for h in halves])
        return at

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest centroid of every row."""
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        number = np.full(len(vectors), len(self.centroids))
        # Least possible distance to the centroids of each node that is still to be looked into.
        least = np.full((len(vectors), len(self.nodes)), np.inf)
        least[:, 0] = 0
        live = np.arange(len(vectors))
        while len(live):
            node = least[live].argmin(axis=1)
            near = least[live, node] <= np.sqrt(best[live]) * (1 + MARGIN)
            live, node = live[near], node[near]
            for at in np.unique(node):
                rows = live[node == at]
                measured, halves = self.nodes[at]
                squares = _squares(vectors[rows], self.centroids[measured])
                first = squares.argmin(axis=1)  # members are in ascending order, so ties go to the smallest
                found, which = squares[np.arange(len(rows)), first], measured[first]
                closer = (found < best[rows]) | (found == best[rows]) & (which < number[rows])
                best[rows[closer]], number[rows[closer]] = found[closer], which[closer]
                for half, low, high in halves:
                    vantage = np.sqrt(squares[:, 0])
                    gap = np.maximum(vantage - high, low - vantage) - MARGIN * (vantage + high)
                    least[rows, half] = np.maximum(least[rows, at], gap)
                least[rows, at] = np.inf
        return number, best


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two integer matrices."""
    return np.stack([((a - row) ** 2).sum(axis=1) for row in b], axis=1)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    values = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
    return values.reshape(batch.num_rows, -1).astype(np.int64)


def _sums(shared):
    """Per task and cluster: the number of vectors and their sum."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = shared.value
        total, count = np.zeros_like(tree.centroids), np.zeros(len(tree.centroids), np.int64)
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch)
                number, _ = tree.nearest(vectors)
                np.add.at(total, number, vectors)
                count += np.bincount(number, minlength=len(count))
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(used, pa.int32()), "n": pa.array(count[used]),
                                          "total": pa.array(total[used].tolist(), pa.list_(pa.int64()))})
    return run


def _assigned(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                number, distance = shared.value.nearest(_matrix(batch))
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(number, pa.int32()), pa.array(distance)],
                                                 ["id", "cluster", "distance"])
    return run


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: rounded-down means; those without vectors stay."""
    shared = vectors.sparkSession.sparkContext.broadcast(Tree(centroids))
    parts = vectors.select("vector").mapInArrow(_sums(shared), "cluster int, n long, total array<long>")
    exact = "decimal(38,0)"  # sums over all tasks may pass the range of a long
    sums = (parts.select("cluster", "n", F.posexplode("total").alias("component", "value"))
            .groupBy("cluster", "component").agg(F.sum(F.col("value").cast(exact)).alias("value"), F.sum(F.col("n").cast(exact)).alias("n")))
    moved = centroids.copy()
    for row in sums.collect():  # clusters x components
        moved[row["cluster"], row["component"]] = int(row["value"]) // int(row["n"])
    shared.unpersist()
    return moved


def clustered(vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2, dimensions: int = 64,
              key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Per vector: key, cluster, distance (squared), cluster_inertia, inertia, centroid_sha256.

    The first centroids are the vectors whose ``seed:key`` has the smallest SHA-256.
    """
    scaled = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * SCALE))
    usable = (F.size(vector) == dimensions) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * SCALE) < F.lit(float(LARGEST))))
    kept = stored(vectors.filter(F.col(vector).isNotNull()).filter(usable)
                  .select(F.col(key).alias("id"), scaled.cast("array<int>").alias("vector")), "cluster-vectors")
    drawn = kept.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), "vector").limit(clusters).collect()
    id_type = kept.schema["id"].dataType.simpleString()
    described = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    if not drawn:
        return vectors.sparkSession.createDataFrame(
            [], f"`{key}` {id_type}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = np.array([r["vector"] for r in drawn], np.int64)
    for _ in range(rounds):
        centroids = _moved(kept, centroids)
    shared = vectors.sparkSession.sparkContext.broadcast(Tree(centroids))
    assigned = stored(kept.mapInArrow(_assigned(shared), f"id {id_type}, cluster int, distance long"), "clusters")
    inertia = {r["cluster"]: r["s"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    summary = vectors.sparkSession.createDataFrame(
        [(c, s, sum(inertia.values()), digests[c]) for c, s in inertia.items()], described)
    return (assigned.join(F.broadcast(summary), "cluster")  # one row per cluster
            .select(F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
