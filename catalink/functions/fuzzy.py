"""Fuzzy string scores of hotel matching: token-set ratio, partial ratio and
their weighted composite.

Definitions (integer scores 0..100, rounded half to even):

* ``indel(a, b) = |a| + |b| - 2 LCS(a, b)``; ``ratio = 100 (1 - indel / (|a| + |b|))``.
* token set: delete code points 128..255, other non-alphanumerics to blanks,
  lower, trim, split into sets; compare the sorted intersection and
  differences.
* partial: the shorter string against every window of the longer one,
  including windows cut off at either end.

The scores are computed by an Arrow-batched helper over candidate pairs only;
callers de-duplicate pairs first.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from catalink.functions.fuzzy_batch import partial_ratios, token_set_ratios
from catalink.functions.ratios import lcs_length, partial_ratio, token_set_ratio


def name_and_street_scores(name_a, street_a, name_b, street_b) -> tuple[int, int]:
    """(name score, street score) of two hotels; the street part falls back
    to the name part when either street is missing or empty."""
    ns = token_set_ratio((name_a or "").lower(), (name_b or "").lower())
    if street_a and street_b:
        ss = partial_ratio(street_a.lower(), street_b.lower())
    else:
        ss = ns
    return ns, ss


_SCORES = StructType([StructField("name_score", IntegerType()),
                      StructField("street_score", IntegerType())])


def _score_table(na, sa, nb, sb, least: float | None = None) -> pd.DataFrame:
    """:func:`name_and_street_scores` of each pair; below the name score ``least`` the street score is 0."""
    def lowered(values):
        return [v.lower() if isinstance(v, str) else "" for v in values]
    sa, sb = lowered(sa), lowered(sb)
    names = token_set_ratios(lowered(na), lowered(nb))
    streets = names.copy()
    asked = [k for k, (x, y) in enumerate(zip(sa, sb)) if x and y and (least is None or names[k] >= least)]
    streets[asked] = partial_ratios([sa[k] for k in asked], [sb[k] for k in asked])
    if least is not None:
        streets[names < least] = 0
    return pd.DataFrame({"name_score": names, "street_score": streets}, dtype="int32")


@F.pandas_udf(_SCORES)
def _scores_udf(na: pd.Series, sa: pd.Series, nb: pd.Series, sb: pd.Series) -> pd.DataFrame:
    return _score_table(na, sa, nb, sb)


@F.pandas_udf(IntegerType())
def _token_set_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(token_set_ratios(a, b), dtype="int32")


@F.pandas_udf(IntegerType())
def _partial_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(partial_ratios(a, b), dtype="int32")


def token_set_score(a: Column, b: Column) -> Column:
    return _token_set_udf(a, b)


def partial_score(a: Column, b: Column) -> Column:
    return _partial_udf(a, b)


def pair_scores(name_a: Column, street_a: Column, name_b: Column, street_b: Column) -> Column:
    """struct(name_score, street_score) of a candidate pair."""
    return _scores_udf(name_a, street_a, name_b, street_b)


def scores_to_match(name_a: Column, street_a: Column, name_b: Column, street_b: Column, cfg) -> Column:
    """Like :func:`pair_scores`, but the street score is 0 where no street score could
    lift the composite to the threshold."""
    least = (cfg.hotel_score_threshold - 100 * cfg.street_weight) / cfg.name_weight

    @F.pandas_udf(_SCORES)
    def scores(na: pd.Series, sa: pd.Series, nb: pd.Series, sb: pd.Series) -> pd.DataFrame:
        return _score_table(na, sa, nb, sb, least - 1e-9)
    return scores(name_a, street_a, name_b, street_b)


def composite(name_score: Column, street_score: Column, cfg) -> Column:
    return (F.lit(cfg.name_weight) * name_score.cast("double")
            + F.lit(cfg.street_weight) * street_score.cast("double"))
