"""Catalog loads: clean, validate, resolve in arrival order, store first-wins,
publish a catalog version; plus the per-step views of a full load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.config import DEFAULT, MatchConfig
from catalink.functions import jsonx
from catalink.functions.text import blank_to_null, normalize_name, utrim
from catalink.operators import clean, validate
from catalink.operators import resolve_cities as rc
from catalink.operators import resolve_hotels as rh
from catalink.operators.rounds import _save, side_by_side
from catalink.operators.upsert import first_wins
from catalink.plans.feed_jobs import dropped, rejected
from catalink.plans.inputs import validated_cities, validated_hotels
from catalink.sources import files
from catalink.sources.snapshots import CatalogStore
from catalink.sources.tables import (city_messages, exists, hotel_messages, messages, new_run_dir,
                                     read_table)

# Hotel proxy cities follow every city row of a batch load.
PROXY_OFFSET = 1 << 61


def empty_like(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)


CITY_FEED_DDL = ("msg_seq bigint, file_id bigint, received_at timestamp, supplier_name string, "
                 "id string, supplier_id string, city_code string, city_name string, name string, "
                 "state_code string, country_code string, meta string")
HOTEL_FEED_DDL = ("msg_seq bigint, file_id bigint, received_at timestamp, supplier_name string, "
                  "id string, supplier_id string, supplier_hotel_id string, name string, "
                  "address string, zone_code string, city_code string, state_code string, "
                  "country_code string, stars string, type string")


def feed_or_empty(spark: SparkSession, root: str, table: str, ddl: str) -> DataFrame:
    """Messages of a feed; an absent feed is an empty feed."""
    path = f"{root.rstrip('/')}/{table}.parquet"
    if not exists(spark, path):
        return empty_like(spark, ddl)
    return messages(read_table(spark, root, table))


# -- city side ------------------------------------------------------------------------

def city_inputs(city_msgs: DataFrame, work: str, cfg: MatchConfig = DEFAULT) -> DataFrame:
    """Validated city rows with key and ``ord``, written once for reuse."""
    v = validated_cities(city_msgs, cfg)
    v = v.withColumn("key", normalize_name(F.col("city_name"))).withColumn("ord", F.col("msg_seq"))
    return _save(v, f"{work}/city_validated")


def proxy_rows(valid_hotels: DataFrame, interleaved: bool = False) -> DataFrame:
    """City rows formed from hotel rows' city codes.

    In a batch load they follow all city rows; in the one-sequence stream a
    proxy sits at its hotel's own position.
    """
    p = valid_hotels.filter(F.col("city_code").isNotNull())
    ord_ = F.col("msg_seq") if interleaved else F.col("msg_seq") + F.lit(PROXY_OFFSET)
    return p.select(
        ord_.alias("ord"), F.col("msg_seq").alias("hotel_seq"),
        F.col("city_code").alias("city_name"),
        normalize_name(F.col("city_code")).alias("key"),
        blank_to_null(F.upper(utrim(F.col("state_code")))).alias("state_code"),
        "country_code")


def resolve_city_sequence(cities: DataFrame, proxies: DataFrame | None, stored: DataFrame | None,
                          work: str, cfg: MatchConfig = DEFAULT) -> DataFrame:
    """Resolve valid city rows (and proxies) in one order; materialised."""
    seq = cities.select("ord", "key", "state_code", "country_code")
    if proxies is not None:
        seq = seq.unionByName(proxies.select("ord", "key", "state_code", "country_code"))
    out = rc.resolve(seq, stored, f"{work}/cities", cfg)
    return _save(out, f"{work}/city_resolved")


def seq_of(ord_col, interleaved: bool = False):
    """msg_seq behind an ord (proxies carry their hotel's msg_seq)."""
    if interleaved:
        return ord_col
    return F.when(ord_col >= F.lit(PROXY_OFFSET), ord_col - F.lit(PROXY_OFFSET)).otherwise(ord_col)


def city_catalog_tables(cities: DataFrame, proxies: DataFrame | None, resolved: DataFrame,
                        stored_keys: DataFrame | None = None, interleaved: bool = False):
    """(result rows, master cities, supplier cities) of a city load."""
    res = cities.join(resolved, "ord")
    stored = first_wins(res, "supplier_city_id", stored_keys)
    result = stored.select("msg_seq", seq_of(F.col("founder_ord"), interleaved).alias("founder_seq"),
                           "is_new", "confidence_score", "stored", "founder_ord", "file_id")
    founding = resolved.filter("is_new").select("ord")
    c_masters = cities.join(founding, "ord").select(
        "ord", F.col("msg_seq").alias("founder_seq"), utrim(F.col("city_name")).alias("name"),
        F.col("key").alias("normalized_name"), "state_code", "country_code",
        F.lit(False).alias("from_hotel"))
    masters = c_masters
    if proxies is not None:
        p_masters = proxies.join(founding, "ord").select(
            "ord", F.col("hotel_seq").alias("founder_seq"), utrim(F.col("city_name")).alias("name"),
            F.col("key").alias("normalized_name"), "state_code", "country_code",
            F.lit(True).alias("from_hotel"))
        masters = masters.unionByName(p_masters)
    suppliers = stored.filter("stored").select(
        "msg_seq", "supplier_name", "supplier_id", "supplier_city_id", "city_name", "state_code",
        "country_code", "city_code", jsonx.strict_json_text(F.col("meta")).alias("meta"),
        seq_of(F.col("founder_ord"), interleaved).alias("master_founder_seq"))
    return result, masters, suppliers


def _run_city_load(spark, root, job, cfg=DEFAULT):
    work = new_run_dir(spark, job)
    msgs = feed_or_empty(spark, root, "city_feed_raw", CITY_FEED_DDL)
    cities = city_inputs(msgs, work, cfg)
    valid = cities.filter("valid")
    resolved = resolve_city_sequence(valid, None, None, work, cfg)
    result, masters, suppliers = city_catalog_tables(valid, None, resolved)
    result = _save(result, f"{work}/city_result")
    CatalogStore(spark, f"{work}/catalog").publish({
        "master_cities": masters,
        "supplier_cities": suppliers,
        "quarantine": dropped(msgs, "city", cfg).unionByName(rejected(cities, "city")),
        "load_counts": load_counts(cities, result, cities.limit(0), result.limit(0)),
        "load_result": result,
    })
    return work, result


def load_city_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Batch-load the city feed into an empty catalog; one row per accepted
    message."""
    work, result = _run_city_load(spark, root, "load-city-catalog")
    store = CatalogStore(spark, f"{work}/catalog")
    return store.read("load_result").select("msg_seq", "founder_seq", "is_new",
                                            "confidence_score", "stored")


def upsert_supplier_cities(spark: SparkSession, root: str) -> DataFrame:
    """Stored supplier city rows of a full load (first message per key)."""
    work, _ = _run_city_load(spark, root, "upsert-supplier-cities")
    return CatalogStore(spark, f"{work}/catalog").read("supplier_cities")


def city_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted city message: its master's fields, is_new, confidence."""
    work = new_run_dir(spark, "city-mapping")
    cities = city_inputs(city_messages(spark, root), work).filter("valid")
    resolved = resolve_city_sequence(cities, None, None, work)
    _, masters, _ = city_catalog_tables(cities, None, resolved)
    m = masters.select(F.col("ord").alias("founder_ord"), "name", "normalized_name",
                       F.col("state_code").alias("m_state"), F.col("country_code").alias("m_country"))
    return (cities.select("ord", "msg_seq").join(resolved, "ord").join(m, "founder_ord")
            .select("msg_seq", F.col("founder_ord").alias("founder_seq"), "name", "normalized_name",
                    F.col("m_state").alias("state_code"), F.col("m_country").alias("country_code"),
                    "is_new", "confidence_score"))


def intra_supplier_merges(spark: SparkSession, root: str) -> DataFrame:
    """City rows resolved to a master founded by the same supplier."""
    work = new_run_dir(spark, "intra-supplier-merges")
    cities = city_inputs(city_messages(spark, root), work).filter("valid")
    resolved = resolve_city_sequence(cities, None, None, work)
    who = cities.select(F.col("ord").alias("founder_ord"), F.col("supplier_name").alias("f_supplier"))
    return (cities.select("ord", "msg_seq", "supplier_name").join(resolved, "ord")
            .filter(~F.col("is_new")).join(who, "founder_ord")
            .filter(F.col("supplier_name") == F.col("f_supplier"))
            .select("msg_seq", "supplier_name", F.col("founder_ord").alias("founder_seq"),
                    "confidence_score"))


# -- hotel side -------------------------------------------------------------------------

def hotel_inputs(hotel_msgs: DataFrame, work: str, cfg: MatchConfig = DEFAULT) -> DataFrame:
    v = validated_hotels(hotel_msgs, cfg)
    v = v.withColumn("key", normalize_name(F.col("name"))).withColumn("ord", F.col("msg_seq"))
    return _save(v, f"{work}/hotel_validated")


def hotel_address_text(df: DataFrame) -> DataFrame:
    """Stored address: the strict object text, else an object rebuilt from
    the clean coordinates, street and postal code, else null."""
    strict = jsonx.strict_object_text(F.col("address"))
    rebuilt = F.to_json(F.struct("latitude", "longitude", "street", "postal_code"))
    return df.withColumn("address_out", F.coalesce(
        strict, F.when(F.col("latitude").isNotNull(), rebuilt)))


def full_hotel_load(spark: SparkSession, root: str, job: str, cfg: MatchConfig = DEFAULT,
                    publish: bool = True):
    """Cities, then hotels with proxy cities, from the feeds into an empty catalog."""
    work = new_run_dir(spark, job)
    cmsgs = feed_or_empty(spark, root, "city_feed_raw", CITY_FEED_DDL)
    hmsgs = feed_or_empty(spark, root, "hotel_feed_raw", HOTEL_FEED_DDL)
    cities, hotels = side_by_side(spark, lambda: city_inputs(cmsgs, work, cfg), lambda: hotel_inputs(hmsgs, work, cfg))
    quarantine = (dropped(cmsgs, "city", cfg).unionByName(rejected(cities, "city"))
                  .unionByName(dropped(hmsgs, "hotel", cfg)).unionByName(rejected(hotels, "hotel")))
    return load_validated(cities, hotels, quarantine, work, cfg, publish)


def load_counts(cities: DataFrame, city_result: DataFrame, hotels: DataFrame, hotel_result: DataFrame) -> DataFrame:
    """New, matched and rejected rows per entity, and in total."""
    def part(entity, validated, result):
        return result.select(F.lit(entity).alias("entity"), F.when(F.col("is_new"), "new").otherwise("matched").alias("end")).unionByName(
            validated.filter(~F.col("valid")).select(F.lit(entity).alias("entity"), F.lit("errors").alias("end")))
    ends = part("city", cities, city_result).unionByName(part("hotel", hotels, hotel_result))
    return ends.rollup("entity").agg(*[F.count_if(F.col("end") == e).alias(e) for e in ("new", "matched", "errors")]).fillna("total", "entity")


def load_validated(cities: DataFrame, hotels: DataFrame, quarantine: DataFrame, work: str, cfg: MatchConfig = DEFAULT,
                   publish: bool = True):
    """Load validated rows of both feeds (see :func:`city_inputs`) into an empty catalog."""
    vc, vh = cities.filter("valid"), hotels.filter("valid")
    proxies = _save(proxy_rows(vh), f"{work}/proxies")
    city_res, h_res = side_by_side(
        cities.sparkSession, lambda: resolve_city_sequence(vc, proxies, None, work, cfg),
        lambda: _save(rh.resolve(vh.select(*rh.NODE_COLUMNS), None, f"{work}/hotels", cfg), f"{work}/hotel_resolved"))
    c_result, c_masters, c_suppliers = city_catalog_tables(vc, proxies, city_res)
    links = (proxies.join(city_res, "ord")
             .select(F.col("hotel_seq").alias("msg_seq"),
                     seq_of(F.col("founder_ord")).alias("city_founder_seq"),
                     F.col("is_new").alias("city_is_new"),
                     F.col("confidence_score").alias("city_confidence")))
    links = _save(links, f"{work}/hotel_city_links")
    # Decisions are joined without the long texts of the rows, which follow once.
    keys = vh.select("msg_seq", "ord", "file_id", "supplier_name", "supplier_hotel_id")
    result = (first_wins(keys.join(h_res, "ord"), "supplier_hotel_id").join(links.select("msg_seq", "city_founder_seq"), "msg_seq", "left")
              .select("msg_seq", F.col("founder_ord").alias("founder_seq"), "is_new",
                      "confidence_score", "stored", "city_founder_seq", "file_id"))
    result = _save(result, f"{work}/hotel_result")
    h_masters = (vh.join(result.filter("is_new").select("msg_seq", "city_founder_seq"), "msg_seq")
                 .select(F.col("msg_seq").alias("founder_seq"), utrim(F.col("name")).alias("name"),
                         F.col("key").alias("normalized_name"), "latitude", "longitude", "street",
                         F.lit(None).cast("string").alias("postal_code"), "city_code",
                         "country_code", F.col("stars").cast("smallint").alias("stars"),
                         "hotel_type", "city_founder_seq"))
    h_suppliers = (hotel_address_text(vh.join(result.filter("stored").select("msg_seq", "founder_seq"), "msg_seq"))
                   .select("msg_seq", "supplier_name", "supplier_id", "supplier_hotel_id", "name",
                           "city_code", "state_code", "zone_code", "country_code",
                           F.col("stars").cast("smallint").alias("stars"), "hotel_type",
                           F.col("address_out").alias("address"), "latitude", "longitude",
                           F.col("founder_seq").alias("master_founder_seq")))
    parts = dict(work=work, cities=cities, hotels=hotels, city_result=c_result,
                 master_cities=c_masters, supplier_cities=c_suppliers, links=links,
                 hotel_result=result, master_hotels=h_masters, supplier_hotels=h_suppliers,
                 hotel_resolved=h_res)
    if publish:
        CatalogStore(cities.sparkSession, f"{work}/catalog").publish({
            "master_cities": c_masters, "supplier_cities": c_suppliers,
            "master_hotels": h_masters, "supplier_hotels": h_suppliers,
            "quarantine": quarantine, "load_counts": load_counts(cities, c_result, hotels, result),
            "city_result": c_result, "hotel_result": result,
        })
    return parts


def load_hotel_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Batch-load city then hotel feeds into an empty catalog; one row per
    accepted hotel message."""
    parts = full_hotel_load(spark, root, "load-hotel-catalog")
    store = CatalogStore(spark, f"{parts['work']}/catalog")
    return store.read("hotel_result").select("msg_seq", "founder_seq", "is_new", "confidence_score",
                                             "stored", "city_founder_seq")


def write_clean_files(spark: SparkSession, root: str, folder: str) -> None:
    """Clean both feeds into text files below ``folder``: ``cities`` and ``hotels``."""
    files.write_clean_csv(clean.clean_cities(city_messages(spark, root)), f"{folder}/cities")
    files.write_clean_csv(clean.clean_hotels(hotel_messages(spark, root)), f"{folder}/hotels")


def load_clean_files(spark: SparkSession, folder: str, work: str, cfg: MatchConfig = DEFAULT) -> DataFrame:
    """Load an empty catalog from the files of :func:`write_clean_files`; one row per accepted message
    of either feed. An absent set of files counts as empty."""
    def validated(name, ddl, rules, title):
        path = f"{folder}/{name}"
        rows = files.read_clean_csv(spark, path, ddl) if exists(spark, path) else empty_like(spark, ddl)
        v = rules(messages(rows).withColumn("file_id", F.lit(None).cast("bigint")))
        return _save(v.withColumns({"key": normalize_name(F.col(title)), "ord": F.col("msg_seq")}), f"{work}/{name}_validated")
    cities = validated("cities", files.CLEAN_CITY_DDL, validate.validate_cities, "city_name")
    hotels = validated("hotels", files.CLEAN_HOTEL_DDL, validate.validate_hotels, "name")
    load_validated(cities, hotels, rejected(cities, "city").unionByName(rejected(hotels, "hotel")), work, cfg)
    store = CatalogStore(spark, f"{work}/catalog")
    return store.read("city_result").withColumn("entity", F.lit("city")).unionByName(
        store.read("hotel_result").withColumn("entity", F.lit("hotel")), allowMissingColumns=True).select(
        "entity", "msg_seq", "founder_seq", "is_new", "confidence_score", "stored")


def load_from_clean_files(spark: SparkSession, root: str) -> DataFrame:
    """Clean both feeds into files, then load an empty catalog from these files alone."""
    work = new_run_dir(spark, "load-from-clean-files")
    write_clean_files(spark, root, f"{work}/clean")
    return load_clean_files(spark, f"{work}/clean", work)


def _hotel_parts(spark, root, job):
    return full_hotel_load(spark, root, job, publish=False)


def _published(spark: SparkSession, root: str, job: str, table: str) -> DataFrame:
    """A table of the catalog that a full load has published."""
    work = full_hotel_load(spark, root, job)["work"]
    return CatalogStore(spark, f"{work}/catalog").read(table)


def hotel_city_links(spark: SparkSession, root: str) -> DataFrame:
    """Proxy city of each valid hotel row with a city code."""
    return _hotel_parts(spark, root, "hotel-city-links")["links"]


def master_cities(spark: SparkSession, root: str) -> DataFrame:
    """Master city table of a full load (city rows, then hotel proxies)."""
    return _published(spark, root, "master-cities", "master_cities").drop("ord")


def master_hotels(spark: SparkSession, root: str) -> DataFrame:
    """Master hotel table of a full load."""
    return _published(spark, root, "master-hotels", "master_hotels")


def upsert_supplier_hotels(spark: SparkSession, root: str) -> DataFrame:
    """Stored supplier hotel rows of a full load."""
    return _published(spark, root, "upsert-supplier-hotels", "supplier_hotels")


def hotel_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted hotel message: its master's fields, is_new, confidence."""
    p = _hotel_parts(spark, root, "hotel-mapping")
    m = p["master_hotels"].select(
        "founder_seq", F.col("name").alias("m_name"), "normalized_name",
        F.col("latitude").alias("m_lat"), F.col("longitude").alias("m_lon"),
        F.col("country_code").alias("m_country"), F.col("stars").alias("m_stars"))
    r = p["hotel_resolved"].select(F.col("ord").alias("msg_seq"),
                                   F.col("founder_ord").alias("founder_seq"),
                                   "is_new", "confidence_score")
    return r.join(m, "founder_seq").select(
        "msg_seq", "founder_seq", F.col("m_name").alias("name"), "normalized_name",
        F.col("m_lat").alias("latitude"), F.col("m_lon").alias("longitude"),
        F.col("m_country").alias("country_code"), F.col("m_stars").alias("stars"),
        "is_new", "confidence_score")


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per entity: messages, dropped in cleaning, rejected, new and matched."""
    p = _hotel_parts(spark, root, "ingest-summary")
    cmsgs = city_messages(spark, root)
    hmsgs = hotel_messages(spark, root)

    def row(entity, msgs, validated, result):
        messages = msgs.count()
        v = validated.agg(F.count("*").alias("clean"), F.count_if(~F.col("valid")).alias("errors")).first()
        r = result.agg(F.count_if("is_new").alias("new"),
                       F.count_if(~F.col("is_new")).alias("matched")).first()
        return (entity, messages, messages - v["clean"], v["errors"], r["new"] or 0, r["matched"] or 0)
    rows = [row("city", cmsgs, p["cities"], p["city_result"]),
            row("hotel", hmsgs, p["hotels"], p["hotel_result"])]
    return spark.createDataFrame(rows, "entity string, messages bigint, dropped bigint, errors bigint, "
                                       "new bigint, matched bigint")
