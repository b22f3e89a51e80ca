"""Catalog reports: supplier counts, paged listings, drill-downs and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.operators import reports
from catalink.sources.tables import read_table

CITY_COLS = ["id", "name", "state_code", "country_code"]
HOTEL_COLS = ["id", "name", "latitude", "longitude", "country_code", "stars", "hotel_type"]


def _t(spark, root, name):
    return read_table(spark, root, name)


def city_counts(spark: SparkSession, root: str) -> DataFrame:
    masters = _t(spark, root, "catalog_cities")
    links = _t(spark, root, "catalog_city_links")
    return reports.with_supplier_counts(masters, links, "master_city_id")


def hotel_counts(spark: SparkSession, root: str) -> DataFrame:
    masters = _t(spark, root, "catalog_hotels")
    links = _t(spark, root, "catalog_hotel_links")
    return reports.with_supplier_counts(masters, links, "master_hotel_id")


def supplier_counts_city(spark: SparkSession, root: str) -> DataFrame:
    """Supplier rows behind every master city, zero when none."""
    return city_counts(spark, root).select(*CITY_COLS, "supplier_count")


def supplier_counts_hotel(spark: SparkSession, root: str) -> DataFrame:
    """Supplier rows behind every master hotel, zero when none."""
    return hotel_counts(spark, root).select(*HOTEL_COLS, "supplier_count")


def list_cities_country(spark: SparkSession, root: str, country: str = "us") -> DataFrame:
    """All master cities of one country with supplier counts."""
    return supplier_counts_city(spark, root).filter(F.col("country_code") == country.upper())


def list_cities_page(spark: SparkSession, root: str, country: str | None = None,
                     duplicates_only: bool = False, skip: int = 0, limit: int = 50) -> DataFrame:
    """One page of the master city listing with the total before paging."""
    df = supplier_counts_city(spark, root)
    if country:
        df = df.filter(F.col("country_code") == country.upper())
    if duplicates_only:
        df = df.filter(F.col("supplier_count") > 1)
    return reports.page(df, skip, limit)


def _default_city_for_hotels(hotels: DataFrame):
    row = hotels.agg(F.min("master_city_id").alias("m")).collect()[0]
    return row["m"]


def list_hotels_city(spark: SparkSession, root: str, city_id: int | None = None) -> DataFrame:
    """Master hotels linked to one master city, with supplier counts."""
    df = hotel_counts(spark, root)
    if city_id is None:
        city_id = _default_city_for_hotels(_t(spark, root, "catalog_hotels"))
    if city_id:
        df = df.filter(F.col("master_city_id") == F.lit(city_id))
    return df.select(*HOTEL_COLS, "supplier_count")


def list_hotels_page(spark: SparkSession, root: str, country: str | None = None, city_id: int = 0,
                     duplicates_only: bool = False, skip: int = 0, limit: int = 50) -> DataFrame:
    """One page of the master hotel listing with the total before paging."""
    df = hotel_counts(spark, root)
    if country:
        df = df.filter(F.col("country_code") == country.upper())
    if city_id:
        df = df.filter(F.col("master_city_id") == F.lit(city_id))
    if duplicates_only:
        df = df.filter(F.col("supplier_count") > 1)
    df = df.select("id", "name", "latitude", "longitude", "country_code", "stars",
                   F.col("hotel_type").alias("type"), "supplier_count")
    return reports.page(df, skip, limit)


def duplicate_cities(spark: SparkSession, root: str) -> DataFrame:
    """Master cities that more than one supplier row maps to."""
    return supplier_counts_city(spark, root).filter(F.col("supplier_count") > 1)


def duplicate_hotels(spark: SparkSession, root: str) -> DataFrame:
    """Master hotels that more than one supplier row maps to."""
    return supplier_counts_hotel(spark, root).filter(F.col("supplier_count") > 1)


def _busiest(counts: DataFrame) -> int | None:
    row = counts.orderBy(F.desc("supplier_count"), "id").select("id").first()
    return None if row is None else row["id"]


def city_suppliers(spark: SparkSession, root: str, master_city_id: int | None = None) -> DataFrame:
    """Supplier rows merged into one master city; unknown master -> LookupFailed."""
    masters = _t(spark, root, "catalog_cities")
    if master_city_id is None:
        master_city_id = _busiest(city_counts(spark, root))
    m = reports.require_master(masters, master_city_id).select(
        F.col("id").alias("master_city_id"), F.col("name").alias("master_name"),
        F.col("country_code").alias("master_country"))
    links = _t(spark, root, "catalog_city_links").filter(F.col("master_city_id") == F.lit(master_city_id))
    return links.join(F.broadcast(m), "master_city_id").select(
        "id", "master_name", "master_country", "supplier_name", "supplier_city_id",
        "city_name", "state_code", "meta")


def hotel_suppliers(spark: SparkSession, root: str, master_hotel_id: int | None = None) -> DataFrame:
    """Supplier rows merged into one master hotel; unknown master -> LookupFailed."""
    masters = _t(spark, root, "catalog_hotels")
    if master_hotel_id is None:
        master_hotel_id = _busiest(hotel_counts(spark, root))
    m = reports.require_master(masters, master_hotel_id).select(
        F.col("id").alias("master_hotel_id"), F.col("name").alias("master_name"),
        F.col("country_code").alias("master_country"))
    links = _t(spark, root, "catalog_hotel_links").filter(
        F.col("master_hotel_id") == F.lit(master_hotel_id))
    return links.join(F.broadcast(m), "master_hotel_id").select(
        "id", "master_name", "master_country", "supplier_name", "supplier_hotel_id", "name",
        "city_code", "address", "latitude", "longitude")


def city_hotels(spark: SparkSession, root: str, master_city_id: int | None = None) -> DataFrame:
    """Master hotels of one master city with supplier counts; unknown city ->
    LookupFailed."""
    cities = _t(spark, root, "catalog_cities")
    hotels = hotel_counts(spark, root)
    if master_city_id is None:
        row = (_t(spark, root, "catalog_hotels").filter(F.col("master_city_id").isNotNull())
               .join(cities.select(F.col("id").alias("master_city_id")), "master_city_id", "left_semi")
               .groupBy("master_city_id").count()
               .orderBy(F.desc("count"), "master_city_id").first())
        master_city_id = None if row is None else row["master_city_id"]
    c = reports.require_master(cities, master_city_id).select(
        F.col("id").alias("master_city_id"), F.col("name").alias("master_name"),
        F.col("country_code").alias("master_country"))
    return (hotels.filter(F.col("master_city_id") == F.lit(master_city_id))
                  .join(F.broadcast(c), "master_city_id")
                  .select("id", "name", "stars", "supplier_count", "master_name", "master_country"))


def catalog_stats(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the four catalog tables."""
    n = [_t(spark, root, t).count() for t in
         ("catalog_cities", "catalog_hotels", "catalog_city_links", "catalog_hotel_links")]
    return spark.createDataFrame(
        [tuple(n)], "master_cities bigint, master_hotels bigint, supplier_cities bigint, "
                    "supplier_hotels bigint")


def compression_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Supplier rows per master, per entity."""
    rows = [reports.compression_row("city", _t(spark, root, "catalog_city_links").count(),
                                    _t(spark, root, "catalog_cities").count()),
            reports.compression_row("hotel", _t(spark, root, "catalog_hotel_links").count(),
                                    _t(spark, root, "catalog_hotels").count())]
    return spark.createDataFrame(rows, "entity string, supplier_rows bigint, masters bigint, "
                                       "ratio double")
