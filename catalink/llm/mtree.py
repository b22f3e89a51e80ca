"""Exact top-k search by inner product with M-trees.

An M-tree needs a metric, so vectors are lifted onto a sphere: a further
component brings every vector to the length of the longest. On the sphere the
largest inner product with a query is the least distance to it.

* Vectors are dealt to blocks, and every block holds an M-tree: pages of vectors
  around a routing vector, and pages of those pages. A node stores its covering
  radius and its distance to the parent's routing vector.
* A search takes the node with the least possible distance first. With the
  distance to the parent known, the triangle inequality bounds a node from below
  before its own distance is computed; nodes that cannot hold one of the k best
  are never looked into.
* Queries search at once, each along its own path; those that look into the same
  page are compared with it by one matrix product.
* Each block answers all queries; the k best of all blocks are merged.

Vectors are integers after scaling by 64, and scores are exact integer inner
products. Distances only decide which pages to skip, with a margin for rounding.

Equal vectors are stored once with their ``k + 1`` smallest ids, which are all
that can be among the k best, so a vector that many rows repeat costs as much as
any other.

Results for special rows: vectors that are null or hold null or non-finite
components take no part, nor do vectors of another length than the query; a
query with fewer than k others gets all of them; an empty table gives an empty
result. Ids must be unique.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalink.llm.tables import stored

SCALE = 64
PAGE = 256              # vectors or nodes of a page
BLOCK_VECTORS = 20_000  # distinct vectors of a block, about
QUERY_CHUNK = 10_000    # queries that a task answers at once
MARGIN = 1e-6           # of the longest vector's length, for rounding


class Tree:
    """An M-tree over integer vectors.

    Nodes are numbered from the leaves up, the root last. Each has a routing vector,
    a covering radius, its members (vectors in a leaf, nodes above) and their
    distances to the routing vector.
    """

    def __init__(self, vectors: np.ndarray, longest: float):
        norms = (vectors.astype(np.float64) ** 2).sum(axis=1)
        self.lifted = np.column_stack([vectors, np.sqrt(np.maximum(longest ** 2 - norms, 0))])
        self.members, self.parent, routing, covering = [], [], [], []
        points, radii = self.lifted, np.zeros(len(vectors))
        while True:
            pages = _pages(points, np.arange(len(points)))
            centres = np.stack([points[m].mean(axis=0) for m in pages])
            away = [np.linalg.norm(points[m] - r, axis=1) for m, r in zip(pages, centres)]
            radii = np.array([(d + radii[m]).max() for m, d in zip(pages, away)])
            before = sum(map(len, routing[:-1]))  # nodes below the level of these members
            self.members += [m + before for m in pages]
            self.parent += away
            routing.append(centres)
            covering.append(radii)
            if len(pages) == 1:
                break
            points = centres
        self.leaves = len(routing[0])
        self.routing, self.covering = np.concatenate(routing), np.concatenate(covering)

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """query, vector, inner product: all that can be among the ``k`` largest products of each query."""
        size, length = queries.shape[1], np.linalg.norm(queries, axis=1)
        reach = float(np.linalg.norm(self.lifted[0]))
        # Sums of products of whole numbers are exact in doubles below 2 ** 53.
        exact = np.float64 if reach * length.max() < 2 ** 53 else np.int64
        vectors, asked = self.lifted[:, :size].astype(exact), queries.astype(exact)
        on_sphere = np.column_stack([queries, np.zeros(len(queries))])
        best = np.full((len(queries), k), -np.inf)  # largest products so far
        worst = np.full(len(queries), np.inf)       # the distance beyond which nothing counts any more
        distance = np.full((len(queries), len(self.members)), np.inf)   # to routing vectors
        least = np.full_like(distance, np.inf)      # possible distance to a node that is still to be looked into
        root = len(self.members) - 1
        distance[:, root] = _distances(on_sphere, self.routing[root:])[:, 0]
        least[:, root] = 0
        found, live = [], np.arange(len(queries))
        while len(live):
            node = least[live].argmin(axis=1)
            near = np.isfinite(least[live, node]) & (least[live, node] <= worst[live])
            live, node = live[near], node[near]
            for at in np.unique(node):
                rows = live[node == at]
                least[rows, at] = np.inf
                # Stored distances to the routing vector rule out members without computing theirs.
                reachable = np.abs(distance[rows, at][:, None] - self.parent[at])
                if at >= self.leaves:
                    reachable -= self.covering[self.members[at]]
                some = (reachable <= worst[rows][:, None]).any(axis=0)
                members = self.members[at][some]
                if not len(members):
                    continue
                if at >= self.leaves:
                    away = _distances(on_sphere[rows], self.routing[members])
                    distance[rows[:, None], members] = away
                    least[rows[:, None], members] = np.maximum(0, away - self.covering[members])
                    continue
                products = asked[rows] @ vectors[members].T
                merged = np.concatenate([best[rows], products], axis=1)
                best[rows] = np.partition(merged, merged.shape[1] - k, axis=1)[:, -k:]
                last = best[rows].min(axis=1)
                row, member = np.nonzero(products >= last[:, None])
                found.append((rows[row], members[member], products[row, member]))
                full = np.isfinite(last)
                worst[rows[full]] = MARGIN * (reach + length[rows[full]]) + np.sqrt(
                    np.maximum(0, reach ** 2 + length[rows[full]] ** 2 - 2 * last[full]))
        query, vector, product = (np.concatenate(x) for x in zip(*found))
        good = product >= best.min(axis=1)[query]
        return query[good], vector[good], product[good].astype(np.int64)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between the rows of two matrices, rounded by far less than ``MARGIN``."""
    return np.sqrt(np.maximum(0, (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * (a @ b.T)))


def _pages(points: np.ndarray, members: np.ndarray) -> list[np.ndarray]:
    """Groups of at most ``PAGE`` members that lie close together, by halving along far-apart pairs."""
    done, todo = [], [members]
    while todo:
        own = todo.pop()
        if len(own) <= PAGE:
            done.append(own)
            continue
        a = points[own[np.argmax(np.linalg.norm(points[own] - points[own[0]], axis=1))]]
        b = points[own[np.argmax(np.linalg.norm(points[own] - a, axis=1))]]
        order = np.argsort(points[own] @ (b - a), kind="stable")
        todo += [own[order[:len(own) // 2]], own[order[len(own) // 2:]]]
    return done


def _answer(k: int):
    def run(key: tuple, queries: pd.DataFrame, stored_: pd.DataFrame) -> pd.DataFrame:
        answers = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)]
        for size, rows in stored_.groupby(stored_["vector"].map(len)):
            asked = queries[queries["vector"].map(len) == size]
            if not len(asked) or not size:
                continue
            tree = Tree(np.stack(rows["vector"].to_list()).astype(np.int64), float(rows["longest"].iloc[0]))
            # One more than asked for, as the query's own row may be among them.
            query, vector, score = tree.search(np.stack(asked["vector"].to_list()).astype(np.int64), k + 1)
            found = pd.DataFrame({"query_id": asked["query_id"].to_numpy()[query], "vec_id": rows["ids"].to_numpy()[vector], "score": score})
            found = found.explode("vec_id").astype(np.int64)
            found = found[found["query_id"] != found["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
            answers.append(found.groupby("query_id").head(k))
        return pd.concat(answers)
    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """query_id, rank, vec_id, score: for each row of ``queries`` the k rows of ``vectors`` with the
    largest inner product, ties to the smaller id. Both tables have ``key`` and ``vector``."""
    def whole(df: DataFrame) -> DataFrame:
        v = F.transform(F.col(vector), lambda x: x.cast("double"))
        usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
        return df.filter(F.col(vector).isNotNull()).filter(usable).select(
            F.col(key).cast("long").alias("id"), F.transform(v, lambda x: F.floor(x * SCALE)).alias("vector"))

    # Ranking within equal vectors keeps k + 1 ids before rows are moved.
    equal = Window.partitionBy("vector").orderBy("id")
    distinct = stored(whole(vectors).withColumn("n", F.row_number().over(equal)).filter(F.col("n") <= k + 1)
                      .groupBy("vector").agg(F.collect_list("id").alias("ids")), "tree-vectors")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    n, longest = distinct.agg(F.count("*"), F.coalesce(F.max(norm), F.lit(0.0))).first()
    blocks = max(1, -(-n // BLOCK_VECTORS))
    asked = whole(queries).select(F.col("id").alias("query_id"), "vector")
    chunks = max(1, -(-asked.count() // QUERY_CHUNK))
    dealt = distinct.select("vector", "ids", F.lit(longest).alias("longest"), F.pmod(F.xxhash64("vector"), F.lit(blocks)).alias("block"),
                            F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"))
    sent = asked.select("query_id", "vector", F.pmod(F.xxhash64("query_id"), F.lit(chunks)).cast("int").alias("chunk"),
                        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    found = sent.groupBy("block", "chunk").cogroup(dealt.groupBy("block", "chunk")).applyInPandas(
        _answer(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
