"""Clusters and neighbours of vectors against plain loops over all pairs."""

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from catalink.llm import centroids, probing

DDL = "vec_id long, embedding array<double>, distance string"


def _kmeans(rows, clusters, rounds, size):
    """The same clustering, one vector and one centroid after the other."""
    kept = {i: [math.floor(x * 256) for x in v] for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:clusters]
    centres = [kept[i] for i in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))
    for _ in range(rounds):
        own = [[v for v in kept.values() if nearest(v)[1] == n] for n in range(len(centres))]
        centres = [[sum(x) // len(vs) for x in zip(*vs)] if vs else c for vs, c in zip(own, centres)]
    return {i: nearest(v) for i, v in kept.items()}, centres


@pytest.mark.parametrize("spread", [1.0, 0.01])
def test_clusters_equal_a_plain_loop(spark, spread):
    # With little spread many vectors and centroids are equal, so ties decide.
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, spread) for _ in range(8)]) for i in range(300)]
    rows += [(900, None), (901, [1.0] * 7), (902, [None] + [0.0] * 7), (903, [math.nan] * 8), (904, [math.inf] * 8), (905, [])]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], DDL)
    got = centroids.clustered(df, clusters=12, dimensions=8).collect()
    expected, centres = _kmeans(rows, 12, 5, 8)
    assert {r.vec_id: (r.distance, r.cluster) for r in got} == expected
    assert {r.inertia for r in got} == {sum(d for d, _ in expected.values())}
    for r in got:
        assert r.cluster_inertia == sum(d for d, n in expected.values() if n == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()


def test_tree_finds_what_a_scan_finds():
    rng = np.random.default_rng(1)
    centres = rng.integers(-300, 300, (40, 3))
    vectors = rng.integers(-400, 400, (2000, 3))
    squares = ((vectors[:, None] - centres) ** 2).sum(axis=2)
    number, distance = centroids.Tree(centres).nearest(vectors)
    assert (number == squares.argmin(axis=1)).all() and (distance == squares.min(axis=1)).all()


def test_clusters_of_few_or_no_vectors(spark):
    assert centroids.clustered(spark.createDataFrame([], DDL)).collect() == []
    few = spark.createDataFrame([(1, [0.5, 1.0], None), (1, [0.5, 1.0], None), (2, [9.0, 9.0], None)], DDL)
    assert sorted((r.vec_id, r.distance) for r in centroids.clustered(few, dimensions=2).collect()) == [(1, 0), (1, 0), (2, 0)]


def _neighbours(rows, queries, k):
    """The k nearest of each query by a scan: {query: [(id, distance)]}."""
    good = {i: v for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    return {q: [(i, d) for d, i in sorted((math.dist(good[q], v), i) for i, v in good.items()
                                          if i != q and len(v) == len(good[q]))[:k]] for q in queries if q in good}


def test_neighbours_equal_a_scan_on_few_vectors(spark):
    rng = random.Random(5)
    rows = [(i, [float(rng.randrange(3)) for _ in range(4)]) for i in range(120)]  # many equal vectors and ties
    rows += [(200, None), (201, [0.0] * 4), (202, [None] * 4), (203, [math.nan] * 4), (204, []), (205, [1.0, 2.0]), (206, [3.0, 1.0])]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], DDL)
    asked = [0, 20, 40, 200, 201, 204, 205]
    got = {}
    for r in sorted(probing.neighbours(df, df.filter(df.vec_id.isin(asked)), k=10).collect(), key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append((r.vec_id, pytest.approx(r.score)))
        assert r["rank"] == len(got[r.query_id])
    assert got == _neighbours(rows, asked, 10)
    empty = spark.createDataFrame([], DDL)
    assert probing.neighbours(empty, empty).collect() == []


def test_most_neighbours_are_found_among_many_vectors(spark, monkeypatch):
    monkeypatch.setattr(probing, "BUCKET", 30)
    monkeypatch.setattr(probing, "PART", 50)
    rng = np.random.default_rng(6)
    centres = rng.normal(0, 1, (40, 16))
    vectors = centres[rng.integers(0, 40, 4000)] + rng.normal(0, 0.3, (4000, 16))
    rows = list(enumerate(vectors.tolist()))
    df = spark.createDataFrame([(i, v, None) for i, v in rows], DDL)
    found = probing.neighbours(df, df.filter("vec_id % 50 = 0")).collect()
    queries = range(0, 4000, 50)
    right = {(q, i) for q in queries for i in np.argsort(((vectors - vectors[q]) ** 2).sum(axis=1))[1:11].tolist()}
    assert len(found) == len(right) == 800
    assert len(right & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(right)


def test_searched_vectors_are_never_broadcast(spark, tmp_path, capsys):
    vector = F.array(*[(F.col("id") % p).cast("double") for p in (7, 11, 13)])
    rows = spark.range(200).select(F.array("id").alias("ids"), F.col("id").alias("query_id"), vector.alias("vector"), F.lit(1).cast("long").alias("bucket"))
    rows.write.parquet(f"{tmp_path}/rows")
    queries, rows = (spark.read.parquet(f"{tmp_path}/rows").drop(other) for other in ("ids", "query_id"))
    probing._compared(queries, rows, 3).explain("formatted")
    sent = re.findall(r"\) BroadcastExchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert sent and not any("vector" in columns for columns in sent)
