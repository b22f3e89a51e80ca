"""Repair of hotel positions by where the other hotels of the same city lie."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalink.config import DEFAULT, MatchConfig
from catalink.operators.nearby import count_within
from catalink.operators.rounds import _save

CITY_RADIUS_M = 20_000.0


def _in_range(lat: Column, lon: Column) -> Column:
    return lat.between(-90, 90) & lon.between(-180, 180)


def repaired(rows: DataFrame, work: str, cfg: MatchConfig = DEFAULT) -> DataFrame:
    """What becomes of the position of every row (``msg_seq``, codes, ``latitude`` and ``longitude`` as sent).

    A position lies in its city when at least half of the city's positions are within 20 km of it. Then it is
    ``kept``; one that lies there only with latitude and longitude ``exchanged`` is turned back; others are
    ``removed``. Rows without a city code keep a position in range. ``missing``: a number is absent.
    """
    rows = _save(rows, f"{work}/sent")
    lat, lon = F.col("latitude"), F.col("longitude")
    city = ["country_code", "city_code"]
    place = [*city, "latitude", "longitude"]
    both = rows.filter(F.col("city_code").isNotNull() & lat.isNotNull() & lon.isNotNull())
    points = _save(both.filter(_in_range(lat, lon)).groupBy(*place).agg(F.count("*").alias("n")), f"{work}/points")
    half = points.groupBy(*city).agg(F.ceil(F.sum("n") / 2).alias("need"))
    turned = both.select(*city, lon.alias("latitude"), lat.alias("longitude")).filter(_in_range(lat, lon)).distinct()
    asked = points.select(*place).unionByName(turned).join(half, city)
    inside = _save(count_within(asked, points, city, CITY_RADIUS_M, cfg.search_earth_radius_m, f"{work}/city")
                   .filter(F.col("near") >= F.col("need")).select(*place), f"{work}/inside")
    there = inside.withColumn("_there", F.lit(True))
    back = inside.select(*city, F.col("longitude").alias("latitude"), F.col("latitude").alias("longitude"), F.lit(True).alias("_back"))
    action = (F.when(lat.isNull() | lon.isNull(), "missing")
              .when(F.col("city_code").isNull(), F.when(_in_range(lat, lon), "kept").otherwise("removed"))
              .when(F.col("_there"), "kept").when(F.col("_back"), "exchanged").otherwise("removed"))
    kept, exchanged = F.col("action") == "kept", F.col("action") == "exchanged"
    return rows.join(there, place, "left").join(back, place, "left").withColumn("action", action).select(
        "msg_seq", "action", F.when(kept, lat).when(exchanged, lon).alias("latitude"),
        F.when(kept, lon).when(exchanged, lat).alias("longitude"))
