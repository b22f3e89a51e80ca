"""Scoring of candidate hotel pairs: each distinct text pair is scored once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.config import DEFAULT, MatchConfig
from catalink.functions.fuzzy import composite, pair_scores
from catalink.functions.fuzzy_batch import match_scores
from catalink.operators.rounds import _save
from catalink.sources.tables import new_run_dir

PAIRS_AT_ONCE = 500_000     # bounds the memory of a task that compares lists


def dealt(pairs: DataFrame, *keys: str) -> DataFrame:
    """``pairs`` dealt over all shuffle partitions; Spark would merge them by their few bytes."""
    return pairs.repartition(int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def score_pairs(pairs: DataFrame, name_a: str, street_a: str, name_b: str, street_b: str,
                cfg: MatchConfig = DEFAULT) -> DataFrame:
    """Add ``name_score``, ``street_score`` and ``score`` to candidate pairs.

    The four texts are de-duplicated before the Arrow helper runs, so a hot
    place whose rows repeat a few names costs a few scores, not one per row.
    The pairs are written once, as they are read both for that and for the result.
    """
    pairs = _save(pairs, f"{new_run_dir(pairs.sparkSession, 'scored-pairs')}/pairs")
    texts = [name_a, street_a, name_b, street_b]
    alias = ["_na", "_sa", "_nb", "_sb"]
    distinct = (pairs.select(*[F.col(c).alias(a) for c, a in zip(texts, alias)])
                     .dropDuplicates())
    s = pair_scores(F.col("_na"), F.col("_sa"), F.col("_nb"), F.col("_sb"))
    scored = (dealt(distinct, *alias).select(*alias, s.alias("_s"))
                      .select(*alias, F.col("_s.name_score").alias("name_score"),
                              F.col("_s.street_score").alias("street_score")))
    cond = [pairs[c].eqNullSafe(scored[a]) for c, a in zip(texts, alias)]
    out = pairs.join(scored, cond, "left").drop(*alias)
    return out.withColumn("score", composite(F.col("name_score"), F.col("street_score"), cfg))


def matching_pairs(asking: DataFrame, asked: DataFrame, on: list[str], cfg: MatchConfig = DEFAULT) -> DataFrame:
    """``asking``, ``group`` and ``score`` of texts that meet on ``on`` and reach the threshold.

    Both inputs carry ``on``, ``group`` (a number), ``cn`` and ``cs``; ``asked`` tells by ``asks`` which of its groups
    are on the asking side too. Those must meet in both directions: they are scored once, and both are returned.
    Texts travel as lists, one for each value of ``on``, never as pairs, so the caller keeps the lists short.
    """
    def lists(df, name, *more):
        return dealt(df, *on).groupBy(*on).agg(F.collect_list(F.struct("group", "cn", "cs", *more)).alias(name))
    met = lists(asking, "l").join(lists(asked, "r", "asks"), on).select("l", "r")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [pc.list_value_length(batch.column(c)).to_numpy(zero_copy_only=False).astype(np.int64) for c in (0, 1)]
            work = np.cumsum(sizes[0] * sizes[1]) // PAIRS_AT_ONCE
            for rows in np.split(np.arange(len(work)), np.flatnonzero(np.diff(work)) + 1):
                if len(rows):
                    part = batch.slice(int(rows[0]), len(rows))
                    yield _matches(part.column(0), part.column(1), sizes[0][rows], sizes[1][rows], cfg)
    return met.mapInArrow(compare, "asking bigint, group bigint, score double")


def _matches(left: pa.ListArray, right: pa.ListArray, n_left: np.ndarray, n_right: np.ndarray, cfg: MatchConfig) -> pa.RecordBatch:
    """All matches between the lists of each row."""
    a, cn_a, cs_a = left.flatten().flatten()
    b, cn_b, cs_b, asks = right.flatten().flatten()
    a, b, asks = (x.to_numpy(zero_copy_only=False) for x in (a, b, asks))
    pairs = n_left * n_right
    row = np.repeat(np.arange(len(pairs)), pairs)
    at = np.arange(len(row)) - (np.cumsum(pairs) - pairs)[row]
    i = (np.cumsum(n_left) - n_left)[row] + at // n_right[row]
    j = (np.cumsum(n_right) - n_right)[row] + at % n_right[row]
    once = (b[j] <= a[i]) | ~asks[j]
    i, j = i[once], j[once]
    scores = match_scores(cn_a.to_pylist() + cn_b.to_pylist(), cs_a.to_pylist() + cs_b.to_pylist(), i, j + len(a),
                          cfg.name_weight, cfg.street_weight, cfg.hotel_score_threshold)
    hit = scores >= cfg.hotel_score_threshold
    x, y, scores = a[i[hit]], b[j[hit]], scores[hit]
    back = asks[j[hit]] & (x != y)
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in ((x, y[back]), (y, x[back]), (scores, scores[back]))],
                                      ["asking", "group", "score"])
