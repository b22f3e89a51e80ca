"""Approximate nearest neighbours by multiprobe hashing with p-stable projections.

A hash function projects a vector on a random Gaussian direction and cuts the line
into slots of equal width; a bucket is one slot of each of ``functions`` functions.
Gaussian directions keep Euclidean distances, so near vectors mostly fall into the
same or into neighbouring slots. There are ``TABLES`` independent tables.

* A query visits more buckets than its own: those where some functions move to a
  neighbouring slot, in the order in which they are likely to hold a neighbour. A
  move costs the square of the query's distance to that slot, and the least sums
  come first.
* How many buckets are visited is fitted: ``PILOTS`` queries are answered by a scan
  of all vectors, and the number is the least that finds ``RECALL`` of their
  neighbours. Slot width and number of functions come from a sample of
  ``SAMPLE`` vectors and from the number of vectors. All vectors are indexed.
* Candidates of all tables are measured exactly, in double precision.
* Queries that find fewer than k vectors are answered by a scan.

Buckets with many vectors are compared in parts of about ``PART`` vectors, dealt
over all tasks, and every part only returns the k best for each query. Equal
vectors are indexed once, with their ``k + 1`` smallest ids: no others can be among
the k nearest.

Results for special rows: vectors that are null, empty or zero or hold null or
non-finite components take no part; vectors of different lengths are not compared;
a query with fewer than k others gets all of them; an empty table gives an empty
result. Ids must be unique.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalink.llm.tables import stored

TABLES = 2
BUCKET = 2_000      # vectors of a bucket, about
MOST_FUNCTIONS = 9  # of a table; 3 to the power of it buckets can be visited
WIDTH = 1.5         # of a slot, in standard deviations of the projections; wider if needed
SAMPLE = 2_000      # vectors for the standard deviation
PILOTS = 200        # queries for the number of visited buckets
RECALL = 0.95       # of the pilot queries' neighbours
PART = 4_096
QUERIES = 64        # compared with a part at once
SEED = 12


@dataclass
class Tables:
    """The hash functions of all tables, for vectors of any length."""

    functions: int
    width: float

    def slots(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slot of every vector, table and function, and where in the slot it lies, from 0 to 1."""
        rng = np.random.default_rng([SEED, vectors.shape[1]])
        directions = rng.standard_normal((vectors.shape[1], TABLES * self.functions))
        at = vectors @ directions / self.width + rng.random(TABLES * self.functions)
        slots = np.floor(at)
        shape = (len(vectors), TABLES, self.functions)
        # Far-off vectors share the outermost slots.
        return np.clip(slots, -2.0 ** 62, 2.0 ** 62).astype(np.int64).reshape(shape), (at - slots).reshape(shape)

    def buckets(self, slots: np.ndarray, size: int) -> np.ndarray:
        """One number per bucket; ``slots`` has tables and functions as its last two axes."""
        rng = np.random.default_rng([SEED, size, 1])
        factors = rng.integers(1, 2 ** 63, (TABLES, self.functions), np.int64) | 1
        salt = rng.integers(0, 2 ** 63, TABLES, np.int64)
        mixed = (slots * factors).sum(axis=-1) + salt
        return mixed ^ (mixed >> 29)

    def visited(self, vectors: np.ndarray) -> np.ndarray:
        """All buckets that each vector may visit, per table, most promising first."""
        slots, within = self.slots(vectors)
        moves = np.array(list(product((0, -1, 1), repeat=self.functions)), np.int64)
        cost = np.stack([np.zeros_like(within), within ** 2, (1 - within) ** 2], axis=-1)  # to stay, go down, go up
        out = np.empty((len(vectors), TABLES, len(moves)), np.int64)
        for i in range(len(vectors)):
            total = sum((cost[i, :, f][:, moves[:, f]] for f in range(self.functions)), np.zeros((TABLES, len(moves))))
            order = np.argsort(total, axis=1, kind="stable")
            out[i] = self.buckets(slots[i][None] + moves[order].transpose(1, 0, 2), vectors.shape[1]).T
        return out


def _by_length(batches: Iterator[pa.RecordBatch], work) -> Iterator[pa.RecordBatch]:
    """``work(matrix)`` gives one list per row; adds it as column ``buckets``."""
    for batch in batches:
        vectors = batch.column("vector")
        lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
        for length in np.unique(lengths):
            rows = batch.filter(pa.array(lengths == length))
            matrix = rows.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(work(matrix).tolist(), pa.list_(pa.int64()))],
                                             [*rows.schema.names, "buckets"])


def _indexed(rows: DataFrame, tables: Tables) -> DataFrame:
    """One row per vector and table, with its bucket."""
    def run(batches):
        return _by_length(batches, lambda m: tables.buckets(tables.slots(m)[0], m.shape[1]))
    return rows.mapInArrow(run, f"{_ddl(rows)}, buckets array<long>").withColumn("bucket", F.explode("buckets")).drop("buckets")


def _sent(queries: DataFrame, tables: Tables, visits: int) -> DataFrame:
    """One row per query and bucket that it visits."""
    def run(batches):
        return _by_length(batches, lambda m: tables.visited(m)[:, :, :visits].reshape(len(m), -1))
    return queries.mapInArrow(run, f"{_ddl(queries)}, buckets array<long>").withColumn("bucket", F.explode("buckets")).drop("buckets")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)


def _measure(k: int):
    """The k nearest vectors of a part for each of its queries."""
    def some(own: np.ndarray, a: np.ndarray, b: np.ndarray, squares: np.ndarray, ids: np.ndarray, first: np.ndarray):
        # The product form is fast but rounds; it only picks who is measured in full.
        rough = squares - 2 * (a @ b.T)
        if len(b) > k + 1:
            slack = 1e-9 * (squares.max() + (a ** 2).sum(axis=1, keepdims=True))
            row, near = np.nonzero(~(rough > np.partition(rough, k, axis=1)[:, k:k + 1] + slack))  # with overflows, all
        else:
            row, near = (x.ravel() for x in np.indices(rough.shape))
        score = np.sqrt(((b[near] - a[row]) ** 2).sum(axis=1))
        copies = np.diff(first)[near]
        which = np.repeat(first[near] - np.append(0, np.cumsum(copies)[:-1]), copies) + np.arange(copies.sum())
        row, score, other = np.repeat(row, copies), np.repeat(score, copies), ids[which]
        row, score, other = (x[other != own[row]] for x in (row, score, other))
        order = np.lexsort((other, score, row))
        row, score, other = row[order], score[order], other[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        return own[row[best]], other[best], score[best]

    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and rows.num_rows:
            a, b = (t.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(t.num_rows, -1)
                    for t in (queries, rows))
            ids = rows.column("ids").combine_chunks()
            first = np.append(0, np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False)))
            ids, own, squares = ids.flatten().to_numpy(), queries.column("query_id").to_numpy(), (b ** 2).sum(axis=1)
            found = [some(own[i:i + QUERIES], a[i:i + QUERIES], b, squares, ids, first) for i in range(0, len(a), QUERIES)]
        own, other, score = (np.concatenate([f[i] for f in found]) if found else [] for i in range(3))
        return pa.table({"query_id": pa.array(own, pa.int64()), "vec_id": pa.array(other, pa.int64()), "score": pa.array(score, pa.float64())})
    return run


def _compared(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """The k nearest among the rows that share a bucket with each query: query_id, vec_id, score.

    Both have ``bucket`` and ``vector``; only vectors of one length meet.
    """
    group = ["bucket", "size"]
    rows, queries = rows.withColumn("size", F.size("vector")), queries.withColumn("size", F.size("vector"))
    # Large buckets are few, one per PART vectors at most. Queries repeat their vectors for every bucket, so
    # that side must never be the one that is broadcast.
    large = F.broadcast(rows.groupBy(*group).agg(F.ceil(F.count("*") / PART).alias("parts")).filter("parts > 1"))
    parts = F.coalesce("parts", F.lit(1).cast("long"))
    dealt = rows.join(large, group, "left").withColumn("part", F.pmod(F.xxhash64(F.element_at("ids", 1)), parts)).drop("parts")
    asked = queries.join(large, group, "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("parts")
    group = [*group, "part"]
    found = asked.groupBy(*group).cogroup(dealt.groupBy(*group)).applyInArrow(
        _measure(k), "query_id long, vec_id long, score double")
    return found.dropDuplicates(["query_id", "vec_id"])


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _everything(rows: DataFrame) -> DataFrame:
    """One bucket with all rows, for a scan."""
    return rows.withColumn("bucket", F.lit(0).cast("long"))


def _fitted(rows: DataFrame, queries: DataFrame, k: int) -> tuple[Tables, int]:
    """Hash functions for these vectors, and how many buckets a query visits in each table."""
    n = rows.count()
    # Gaussian projections of a vector spread as its length.
    sample = rows.orderBy(F.xxhash64("vector")).limit(SAMPLE)
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    spread = float(np.sqrt(sample.agg(F.percentile_approx(square, 0.5)).first()[0]))
    bits = 2.05 - np.log2(WIDTH)  # entropy of a slot number
    functions = int(np.clip(round(np.log2(max(n / BUCKET, 1)) / bits), 0, MOST_FUNCTIONS))  # without any, one bucket
    pilots = stored(queries.orderBy(F.xxhash64("query_id", F.lit(SEED))).limit(PILOTS), "probe-pilots")
    near = _ranked(_compared(_everything(pilots), _everything(rows), k), k).select("query_id", "vec_id")
    vectors = rows.select(F.explode("ids").alias("vec_id"), F.col("vector").alias("other"))
    pairs = near.join(pilots, "query_id").join(vectors, "vec_id").select("vector", "other").collect()  # PILOTS x k, at most
    width = WIDTH
    while True:
        tables = Tables(functions, width * spread)
        visits = _visits(tables, pairs)
        if visits <= 3 ** functions:
            return tables, visits
        width *= 1.5


def _visits(tables: Tables, pairs: list) -> int:
    """How many buckets must be visited to find ``RECALL`` of these neighbours; more than there are if none suffice."""
    needed = [1]
    for own, other in pairs:
        visited = tables.visited(np.array([own], np.float64))[0]
        place = tables.buckets(tables.slots(np.array([other], np.float64))[0], len(other))[0]
        hit = visited == place[:, None]
        needed.append(int(np.where(hit.any(axis=1), hit.argmax(axis=1), visited.shape[1]).min()) + 1)
    return int(np.quantile(needed, RECALL, method="higher"))


def usable(vector: Column) -> Column:
    """Whether a vector takes part."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """query_id, rank, vec_id, score: for each row of ``queries`` the k rows of ``vectors`` at the least
    distance, as far as they are found. Both tables have ``key`` and ``vector``."""
    def whole(df: DataFrame, name: str) -> DataFrame:
        return df.filter(usable(F.col(vector))).select(F.col(key).cast("long").alias(name), F.col(vector).alias("vector"))

    # Ranking within equal vectors keeps k + 1 ids before rows are moved.
    equal = Window.partitionBy("vector").orderBy("id")
    rows = stored(whole(vectors, "id").withColumn("n", F.row_number().over(equal)).filter(F.col("n") <= k + 1)
                  .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "probe-vectors")
    asked = stored(whole(queries, "query_id"), "probe-queries")
    if asked.isEmpty() or rows.isEmpty():
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tables, visits = _fitted(rows, asked, k)
    found = stored(_ranked(_compared(_sent(asked, tables, visits), _indexed(rows, tables), k), k), "probe-found")
    short = asked.join(found.filter(F.col("rank") == k), "query_id", "left_anti")
    scanned = _ranked(_compared(_everything(short), _everything(rows), k), k)
    return found.join(short, "query_id", "left_anti").unionByName(scanned).select("query_id", "rank", "vec_id", "score")
