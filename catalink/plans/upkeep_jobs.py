"""Upkeep of a stored catalog: repairs that replace tables of a published version.

Each job takes the folder of a lasting catalog (see :mod:`catalink.plans.catalog_jobs`),
a fresh copy of the stored tables by default, publishes the repaired tables as one
version, and returns what it did to every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.config import DEFAULT
from catalink.functions import jsonx
from catalink.functions.text import clean_value, normalize_name, utrim
from catalink.operators import resolve_hotels as rh
from catalink.operators.nearby import count_within
from catalink.operators.reports import counts_by_master
from catalink.operators.rounds import _save
from catalink.plans.catalog_jobs import open_catalog
from catalink.sources.snapshots import CatalogStore
from catalink.sources.tables import new_run_dir


def _opened(spark: SparkSession, root: str, catalog: str | None, job: str) -> tuple[CatalogStore, str]:
    work = new_run_dir(spark, job)
    return open_catalog(spark, root, catalog or f"{work}/catalog"), work


def merge_duplicate_hotels(spark: SparkSession, root: str, catalog: str | None = None) -> DataFrame:
    """Merge master hotels that earlier loads founded more than once, and move their supplier rows.

    Masters are resolved against each other like new rows, in the order of their ids.
    """
    store, work = _opened(spark, root, catalog, "merge-duplicate-hotels")
    hotels, links = store.read("catalog_hotels"), store.read("catalog_hotel_links")
    rows = hotels.select(F.col("id").alias("ord"), F.col("normalized_name").alias("key"), *[c for c in rh.NODE_COLUMNS if c not in ("ord", "key")])
    found = _save(rh.resolve(rows, None, f"{work}/hotels").select(
        F.col("ord").alias("id"), F.col("founder_ord").alias("survivor_id"), (~F.col("is_new")).alias("merged"), "confidence_score"), f"{work}/survivors")
    gone = found.filter("merged").select(F.col("id").alias("master_hotel_id"), "survivor_id")
    moved = _save(links.join(gone, "master_hotel_id", "left").withColumn(
        "master_hotel_id", F.coalesce("survivor_id", "master_hotel_id")).select(*links.columns), f"{work}/links")
    store.publish({}, {"catalog_hotels": hotels.join(gone.withColumnRenamed("master_hotel_id", "id"), "id", "left_anti").select(*hotels.columns),
                       "catalog_hotel_links": moved})
    return found.join(counts_by_master(moved, "master_hotel_id"), "id", "left").select(
        "id", "survivor_id", "merged", "confidence_score", F.coalesce("supplier_count", F.lit(0)).cast("bigint").alias("supplier_count"))


def relink_hotel_cities(spark: SparkSession, root: str, catalog: str | None = None) -> DataFrame:
    """Link every master hotel to the city that most supplier rows mean by its city code."""
    store, work = _opened(spark, root, catalog, "relink-hotel-cities")
    hotels, cities, links = (store.read(f"catalog_{t}") for t in ("hotels", "cities", "city_links"))

    def code(column: str) -> Column:
        upper = F.upper(utrim(F.col(column)))
        return F.when(upper != "", upper)
    votes = (links.join(cities.select(F.col("id").alias("master_city_id")), "master_city_id", "left_semi")
             .withColumn("code", code("city_code")).filter(F.col("code").isNotNull())
             .groupBy("country_code", "code", "master_city_id").agg(F.count("*").alias("backing")))
    meant = votes.groupBy("country_code", "code").agg(
        F.min(F.struct((-F.col("backing")).alias("less"), F.col("master_city_id").alias("city"))).alias("best"))
    placed = _save(hotels.withColumn("code", code("city_code")).join(meant, ["country_code", "code"], "left")
                   .withColumn("new_city_id", F.coalesce("best.city", "master_city_id")), f"{work}/placed")
    store.publish({}, {"catalog_hotels": placed.withColumn("master_city_id", F.col("new_city_id")).select(*hotels.columns)})
    return placed.select("id", F.col("master_city_id").alias("old_city_id"), "new_city_id",
                         F.coalesce(-F.col("best.less"), F.lit(0)).cast("bigint").alias("backing_rows"),
                         (~F.col("master_city_id").eqNullSafe(F.col("new_city_id"))).alias("changed"))


def supplier_values(links: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Supplier hotel rows with what they say about their master: name, position, street, postal code, stars
    and type; trimmed, null markers as null, the address read as a strict JSON object. ``carry`` names columns to keep."""
    links.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = links.withColumn("_address", jsonx.parse_whole(F.col("address")))
    inside = F.when(jsonx.is_object(F.col("_address")), F.col("_address"))
    both = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return parsed.select(
        "id", "master_hotel_id", *carry, clean_value("name", "name", DEFAULT).alias("name"),
        F.when(both, F.struct("latitude", "longitude")).alias("position"),
        *[clean_value(jsonx.field_text(inside, c), c, DEFAULT).alias(c) for c in ("street", "postal_code")],
        "stars", clean_value("hotel_type", "hotel_type", DEFAULT).alias("hotel_type"))


def enrich_master_hotels(spark: SparkSession, root: str, catalog: str | None = None) -> DataFrame:
    """Fill gaps of master hotels from their supplier rows, the lowest id that has a value first."""
    store, work = _opened(spark, root, catalog, "enrich-master-hotels")
    hotels = store.read("catalog_hotels")
    gaps = ["hotel_type", "position", "postal_code", "stars", "street"]
    # One small aggregate per column; a master with many rows is never gathered.
    firsts = supplier_values(store.read("catalog_hotel_links")).groupBy(F.col("master_hotel_id").alias("id")).agg(
        *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("id"))).alias(f"new_{c}") for c in gaps])
    own = hotels.withColumn("position", F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), F.struct("latitude", "longitude")))
    full = own.join(firsts, "id", "left").withColumn("filled", F.array_compact(F.array(
        *[F.when(F.col(c).isNull() & F.col(f"new_{c}").isNotNull(), F.lit(c)) for c in gaps])))
    placed = F.array_contains("filled", "position")
    full = _save(full.withColumns({c: F.coalesce(c, f"new_{c}") for c in gaps if c != "position"} | {
        c: F.when(placed, F.col(f"new_position.{c}")).otherwise(F.col(c)) for c in ("latitude", "longitude")}), f"{work}/filled")
    store.publish({}, {"catalog_hotels": full.select(*hotels.columns)})
    return full.select("id", "latitude", "longitude", "street", "postal_code", "stars", "hotel_type", "filled")


def consensus_master_hotels(spark: SparkSession, root: str, catalog: str | None = None) -> DataFrame:
    """Replace values of master hotels that are outvoted by their supplier rows.

    A supplier value needs two votes and more than the stored value has. Texts are equal when they differ only
    in case and outer blanks; a position is backed by every row within the search radius.
    """
    store, work = _opened(spark, root, catalog, "consensus-master-hotels")
    hotels = store.read("catalog_hotels")
    said = _save(supplier_values(store.read("catalog_hotel_links")).withColumnsRenamed({"id": "link", "master_hotel_id": "id"}), f"{work}/said")
    fields = ["hotel_type", "name", "stars", "street"]

    def values(df, *carry):
        one = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("text")) for c in fields]))
        return df.select("id", *carry, one.alias("v")).filter(F.col("v.text").isNotNull()).select(
            "id", *carry, "v.field", "v.text", F.lower(utrim(F.col("v.text"))).alias("value"))
    votes = values(said, "link").groupBy("id", "field", "value").agg(
        F.count("*").alias("votes"), F.min(F.struct("link", "text")).alias("first"))
    stored = values(hotels).select("id", "field", "value", F.lit(True).alias("stored"))
    texts = votes.join(stored, ["id", "field", "value"], "left").select("id", "field", "votes", "stored", "first.link", "first.text", F.lit(None).cast(
        "struct<latitude:double,longitude:double>").alias("place"))

    place = ["id", "latitude", "longitude"]
    points = said.filter(F.col("position").isNotNull()).groupBy("id", "position.latitude", "position.longitude").agg(
        F.count("*").alias("n"), F.min("link").alias("link"))
    own = hotels.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(*place, F.lit(True).alias("stored"))
    asked = points.select(*place).unionByName(own.select(*place))
    backing = count_within(asked, points, ["id"], DEFAULT.geo_radius_m, DEFAULT.search_earth_radius_m, f"{work}/positions")
    positions = backing.join(points.drop("n"), place, "left").join(own, place, "left").select(
        "id", F.lit("position").alias("field"), F.col("near").alias("votes"), "stored", "link", F.lit(None).cast("string").alias("text"),
        F.struct("latitude", "longitude").alias("place"))

    by_votes = F.struct((-F.col("votes")).alias("less"), "link", "text", "place")
    won = (texts.unionByName(positions).groupBy("id", "field").agg(
        F.min(F.when(F.col("link").isNotNull(), by_votes)).alias("best"),
        F.coalesce(F.max(F.when(F.col("stored"), F.col("votes"))), F.lit(0)).alias("kept"))
        .filter((-F.col("best.less") >= 2) & (-F.col("best.less") > F.col("kept"))))
    new = won.groupBy("id").agg(F.array_sort(F.collect_list("field")).alias("changed"), *[
        F.max(F.when(F.col("field") == c, F.col("best.text"))).alias(f"new_{c}") for c in fields],
        F.max(F.when(F.col("field") == "position", F.col("best.place"))).alias("new_position"))
    types = {f.name: f.dataType for f in hotels.schema}
    moved = F.col("new_position").isNotNull()
    right = _save(hotels.join(new, "id", "left").withColumns(
        {c: F.coalesce(F.col(f"new_{c}").cast(types[c]), F.col(c)) for c in fields} | {
            c: F.when(moved, F.col(f"new_position.{c}")).otherwise(F.col(c)) for c in ("latitude", "longitude")} | {
            "changed": F.coalesce("changed", F.array().cast("array<string>"))})
        .withColumn("normalized_name", normalize_name(F.col("name"))), f"{work}/corrected")
    store.publish({}, {"catalog_hotels": right.select(*hotels.columns)})
    return right.select("id", "name", "latitude", "longitude", "street", "stars", "hotel_type", "changed")


def withdraw_supplier(spark: SparkSession, root: str, supplier: str | None = None, catalog: str | None = None) -> DataFrame:
    """Take one supplier, by default the largest, out of the catalog, with the masters that only it backed."""
    store, work = _opened(spark, root, catalog, "withdraw-supplier")
    t = {name: store.read(f"catalog_{name}") for name in ("cities", "city_links", "hotels", "hotel_links")}
    if supplier is None:
        both = t["city_links"].select("supplier_name").unionByName(t["hotel_links"].select("supplier_name"))
        largest = both.groupBy("supplier_name").count().orderBy(F.desc("count"), "supplier_name").first()
        supplier = None if largest is None else largest["supplier_name"]
    stays = ~F.col("supplier_name").eqNullSafe(F.lit(supplier))

    def backed(masters, links, column):
        n = links.groupBy(F.col(column).alias("id")).agg(F.count("*").alias("rows_before"), F.count_if(stays).alias("rows_after"))
        return masters.join(n, "id", "left").fillna(0, ["rows_before", "rows_after"]).withColumn(
            "removed", (F.col("rows_before") > 0) & (F.col("rows_after") == 0))
    hotels = _save(backed(t["hotels"], t["hotel_links"], "master_hotel_id"), f"{work}/hotels")
    lived_in = hotels.filter(~F.col("removed") & F.col("master_city_id").isNotNull()).select(
        F.col("master_city_id").alias("id")).distinct().withColumn("lived_in", F.lit(True))
    cities = _save(backed(t["cities"], t["city_links"], "master_city_id").join(lived_in, "id", "left")
                   .withColumn("removed", F.col("removed") & F.col("lived_in").isNull()), f"{work}/cities")
    store.publish({}, {
        "catalog_cities": cities.filter(~F.col("removed")).select(*t["cities"].columns),
        "catalog_hotels": hotels.filter(~F.col("removed")).select(*t["hotels"].columns),
        "catalog_city_links": t["city_links"].filter(stays), "catalog_hotel_links": t["hotel_links"].filter(stays)})
    columns = ["id", "rows_before", "rows_after", "removed"]
    return cities.select(F.lit("city").alias("entity"), *columns).unionByName(hotels.select(F.lit("hotel").alias("entity"), *columns))
