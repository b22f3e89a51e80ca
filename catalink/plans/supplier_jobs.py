"""What suppliers say about the same places: key translation, changes and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalink.config import DEFAULT
from catalink.functions.geo import earth_distance_m
from catalink.operators.blocking import in_blocks
from catalink.operators.rounds import _save
from catalink.operators.scoring import score_pairs
from catalink.plans.inputs import valid_hotels
from catalink.sources.tables import new_run_dir, read_table

# Supplier keys of one master that are paired in one piece of work.
BLOCK_KEYS = 2_000


def _has_key(column: str):
    return F.coalesce(F.length(column), F.lit(0)) > 0


def supplier_crosswalk(spark: SparkSession, root: str, block_keys: int = BLOCK_KEYS) -> DataFrame:
    """Every ordered pair of different supplier keys that point at the same master."""
    def keys(entity):
        return read_table(spark, root, f"catalog_{entity}_links").filter(_has_key(f"supplier_{entity}_id")).select(
            F.lit(entity).alias("entity"), F.col(f"master_{entity}_id").alias("master_id"), "supplier_name",
            F.col(f"supplier_{entity}_id").alias("supplier_key"))
    place = ["entity", "master_id"]
    known = keys("city").unionByName(keys("hotel")).distinct()
    dealt = _save(in_blocks(known, place, ["supplier_name", "supplier_key"], block_keys),
                  f"{new_run_dir(spark, 'supplier-crosswalk')}/keys")
    right = dealt.select(*place, F.col("own").alias("other"), F.col("other").alias("own"),
                         F.col("supplier_name").alias("other_supplier"), F.col("supplier_key").alias("other_key"))
    same = (F.col("supplier_name") == F.col("other_supplier")) & (F.col("supplier_key") == F.col("other_key"))
    return dealt.join(right, [*place, "own", "other"]).filter(~same).select(
        *place, "supplier_name", "supplier_key", "other_supplier", "other_key")


def supplier_hotel_changes(spark: SparkSession, root: str) -> DataFrame:
    """Stored supplier hotels against their latest message: what changed, and whether it still fits the master."""
    key = ["supplier_name", "supplier_hotel_id"]
    compared = ["city_code", "country_code", "hotel_type", "name", "stars", "state_code", "zone_code"]
    rows = valid_hotels(spark, root).filter(_has_key("supplier_hotel_id"))
    latest = rows.groupBy(*key).agg(F.max_by(F.struct("msg_seq", *compared, "street", "latitude", "longitude"), "msg_seq").alias("new"))
    stored = read_table(spark, root, "catalog_hotel_links").select(
        F.col("id").alias("link_id"), F.col("master_hotel_id").alias("master_id"), *key, F.struct(*compared).alias("old"))
    changed = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in compared]))
    pairs = stored.join(latest, key).withColumn("changed", changed).select(
        "link_id", "master_id", "changed", "new.msg_seq", "new.name", "new.street", "new.latitude", "new.longitude")
    masters = read_table(spark, root, "catalog_hotels").select(
        F.col("id").alias("master_id"), F.col("name").alias("m_name"), F.col("street").alias("m_street"),
        F.col("latitude").alias("m_lat"), F.col("longitude").alias("m_lon"), F.lit(True).alias("known"))
    pairs = _save(pairs.join(masters, "master_id", "left"), f"{new_run_dir(spark, 'supplier-hotel-changes')}/pairs")
    scored = score_pairs(pairs.filter("known"), "name", "street", "m_name", "m_street").select("link_id", "score")
    distance = earth_distance_m(F.col("latitude"), F.col("longitude"), F.col("m_lat"), F.col("m_lon"), DEFAULT.search_earth_radius_m)
    near = F.coalesce(F.col("distance_m") <= DEFAULT.geo_radius_m, F.lit(True))
    return pairs.join(scored, "link_id", "left").withColumn("distance_m", distance).select(
        "link_id", "master_id", "msg_seq", "changed", "score", "distance_m",
        F.when(F.col("known"), (F.col("score") >= DEFAULT.hotel_score_threshold) & near).alias("fits"))


def supplier_hotel_history(spark: SparkSession, root: str) -> DataFrame:
    """Which values of every supplier hotel held from when to when, by the extract times of the supplier's files."""
    hotel = ["supplier_name", "supplier_hotel_id"]
    values = ["name", "city_code", "country_code", "stars", "hotel_type", "latitude", "longitude", "street"]
    files = read_table(spark, root, "feed_files").select("file_id", F.col("extracted_at").alias("valid_from"))
    rows = valid_hotels(spark, root).filter(_has_key("supplier_hotel_id")).join(files, "file_id")
    # One message per hotel and file time remains before a hotel's rows come together.
    times = rows.groupBy(*hotel, "valid_from").agg(F.max_by(F.struct("msg_seq", F.struct(*values).alias("v")), "msg_seq").alias("m"))
    order = Window.partitionBy(*hotel).orderBy("valid_from")
    first = F.row_number().over(order) == 1
    versions = (times.select(*hotel, "valid_from", "m.msg_seq", "m.v").withColumn("starts", first | ~F.col("v").eqNullSafe(F.lag("v").over(order)))
                .filter("starts").withColumn("valid_to", F.lead("valid_from").over(order)))
    return _save(versions.select(*hotel, "valid_from", "valid_to", "msg_seq", *[F.col(f"v.{c}").alias(c) for c in values]),
                 f"{new_run_dir(spark, 'supplier-hotel-history')}/history")
