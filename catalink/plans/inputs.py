"""Shared inputs of the matching jobs: valid feed rows with their keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.config import DEFAULT, MatchConfig
from catalink.functions.text import normalize_name
from catalink.operators import clean, validate
from catalink.sources.tables import city_messages, hotel_messages


def validated_cities(city_msgs: DataFrame, cfg: MatchConfig = DEFAULT) -> DataFrame:
    """All clean city rows with their validation result and file id."""
    return validate.validate_cities(clean.clean_cities(city_msgs, cfg, ("file_id",)))


def validated_hotels(hotel_msgs: DataFrame, cfg: MatchConfig = DEFAULT) -> DataFrame:
    """All clean hotel rows with validation result, file id, coordinates,
    street and postal code."""
    return validate.validate_hotels(clean.clean_hotels(hotel_msgs, cfg, ("file_id",)))


def valid_cities(spark: SparkSession, root: str, cfg: MatchConfig = DEFAULT) -> DataFrame:
    """Valid city rows with their match key."""
    v = validated_cities(city_messages(spark, root), cfg).filter("valid")
    return v.withColumn("key", normalize_name(F.col("city_name")))


def valid_hotels(spark: SparkSession, root: str, cfg: MatchConfig = DEFAULT) -> DataFrame:
    """Valid hotel rows with coordinates, street and their match key."""
    v = validated_hotels(hotel_messages(spark, root), cfg).filter("valid")
    return v.withColumn("key", normalize_name(F.col("name")))
