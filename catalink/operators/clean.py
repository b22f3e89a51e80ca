"""Cleaning of raw supplier feeds (one row per message, all values text)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalink.config import DEFAULT, MatchConfig
from catalink.functions import jsonx
from catalink.functions.numbers import decimal_double
from catalink.functions.text import clean_value, utrim
from catalink.sources.tables import CITY_COLUMNS, HOTEL_COLUMNS


def trim_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Trim Unicode white space from the given columns; nulls stay null."""
    return df.select("msg_seq", *[utrim(c).alias(c) for c in columns])


def null_columns(df: DataFrame, columns: list[str], cfg: MatchConfig = DEFAULT) -> DataFrame:
    """Trim, then turn null markers into nulls (exempt columns only trimmed)."""
    return df.select("msg_seq", *[clean_value(c, c, cfg).alias(c) for c in columns])


def _cleaned(df: DataFrame, columns: list[str], cfg: MatchConfig) -> list[Column]:
    return [clean_value(c, c, cfg).alias(c) for c in columns]


def city_clean_stage(messages: DataFrame, cfg: MatchConfig = DEFAULT) -> DataFrame:
    """Every city message with cleaned values and a ``keep`` flag."""
    base = messages.select("msg_seq", "file_id", "supplier_name", *_cleaned(messages, CITY_COLUMNS, cfg))
    return base.withColumn("keep", F.col("city_name").isNotNull() & F.col("country_code").isNotNull())


def clean_cities(messages: DataFrame, cfg: MatchConfig = DEFAULT, carry: tuple[str, ...] = ()) -> DataFrame:
    """Clean city feed: trimmed, null markers, mandatory columns, parsed meta,
    upper-cased country and state codes. ``carry`` names message columns to keep."""
    staged = jsonx.with_object(city_clean_stage(messages, cfg).filter("keep"), "meta", "meta")
    return staged.select(
        "msg_seq", *carry, "supplier_name", "id", "supplier_id", "city_code", "city_name", "name",
        F.upper("state_code").alias("state_code"),
        F.upper("country_code").alias("country_code"),
        "meta",
        F.to_json("meta_obj").alias("meta_parsed"),
    )


def hotel_clean_stage(messages: DataFrame, cfg: MatchConfig = DEFAULT) -> DataFrame:
    base = messages.select("msg_seq", "file_id", "supplier_name", *_cleaned(messages, HOTEL_COLUMNS, cfg))
    return base.withColumn("keep", F.col("name").isNotNull() & F.col("country_code").isNotNull())


def with_address(df: DataFrame) -> DataFrame:
    """Add the tolerant address parse (``addr_state``, ``addr_obj``) and the
    validated coordinates (``latitude``/``longitude`` with ``*_state``)."""
    df = jsonx.with_object(df, "address", "addr")
    df = jsonx.with_coordinate(df, "addr_obj", "latitude", 90.0, "latitude")
    return jsonx.with_coordinate(df, "addr_obj", "longitude", 180.0, "longitude")


def _text_field(obj: Column, key: str, cfg: MatchConfig) -> Column:
    return clean_value(jsonx.field_text(obj, key), key, cfg)


def clean_hotels(messages: DataFrame, cfg: MatchConfig = DEFAULT, carry: tuple[str, ...] = ()) -> DataFrame:
    """Clean hotel feed: trimmed, null markers, mandatory columns, tolerant
    address parse with validated coordinates and fields, codes and stars.
    ``carry`` names message columns to keep."""
    with_addr = with_address(hotel_clean_stage(messages, cfg).filter("keep"))
    obj = F.col("addr_obj")
    lat = F.col("latitude")
    lon = F.col("longitude")
    return with_addr.select(
        "msg_seq", *carry, "supplier_name", "id", "supplier_id", "supplier_hotel_id", "name", "address",
        "zone_code",
        F.upper("city_code").alias("city_code"),
        "state_code",
        F.upper("country_code").alias("country_code"),
        decimal_double(F.col("stars")).alias("stars"),
        "type",
        lat.alias("latitude"),
        lon.alias("longitude"),
        _text_field(obj, "street", cfg).alias("street"),
        _text_field(obj, "postal_code", cfg).alias("postal_code"),
        _text_field(obj, "phone_number", cfg).alias("phone_number"),
        (lat.isNull() | lon.isNull()).alias("missing_coords"),
    )


def clean_counters(city_messages: DataFrame, hotel_messages: DataFrame,
                   cfg: MatchConfig = DEFAULT) -> DataFrame:
    """loaded / dropped / clean per feed, plus hotels without coordinates.

    One aggregation pass per feed; the coordinate check only parses the
    address of kept rows.
    """
    city = (city_clean_stage(city_messages, cfg)
            .agg(F.count("*").alias("loaded"), F.count_if("keep").alias("clean"))
            .select(F.lit("city").alias("entity"), "loaded",
                    (F.col("loaded") - F.col("clean")).alias("dropped"), "clean",
                    F.lit(None).cast("bigint").alias("missing_coords")))
    hstage = with_address(hotel_clean_stage(hotel_messages, cfg))
    missing = F.col("keep") & (F.col("latitude").isNull() | F.col("longitude").isNull())
    hotel = (hstage.agg(F.count("*").alias("loaded"), F.count_if("keep").alias("clean"),
                        F.count_if(missing).alias("missing_coords"))
             .select(F.lit("hotel").alias("entity"), "loaded",
                     (F.col("loaded") - F.col("clean")).alias("dropped"), "clean", "missing_coords"))
    return city.unionByName(hotel)
