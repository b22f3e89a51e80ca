"""City resolving jobs: resolve, strict resolve, mapping, masters, upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.config import DEFAULT, STRICT, MatchConfig
from catalink.operators import resolve_cities as rc
from catalink.plans.inputs import valid_cities
from catalink.sources.tables import new_run_dir


def city_rows(spark: SparkSession, root: str, cfg: MatchConfig = DEFAULT) -> DataFrame:
    """Valid city rows keyed for resolving (``ord`` = msg_seq)."""
    return valid_cities(spark, root, cfg).withColumn("ord", F.col("msg_seq"))


def resolve_city_feed(spark: SparkSession, root: str, cfg: MatchConfig = DEFAULT,
                      job: str = "resolve-cities") -> DataFrame:
    out = rc.resolve(city_rows(spark, root, cfg), None, new_run_dir(spark, job), cfg)
    return out.select(F.col("ord").alias("msg_seq"), F.col("founder_ord").alias("founder_seq"),
                      "is_new", "confidence_score")


def resolve_cities(spark: SparkSession, root: str) -> DataFrame:
    """Each valid city row linked, in arrival order, to an earlier master or
    founding a new one."""
    return resolve_city_feed(spark, root)


def resolve_cities_strict(spark: SparkSession, root: str) -> DataFrame:
    """City resolving under the strict rules (state scopes the similarity
    pass; empty keys never match)."""
    return resolve_city_feed(spark, root, STRICT, "resolve-cities-strict")
