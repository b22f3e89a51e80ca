"""Feed jobs: cleaning, parsing, validation, quarantine and feed audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from catalink.config import DEFAULT, MatchConfig
from catalink.functions import jsonx
from catalink.functions.numbers import decimal_double, toward_zero, truncated_long
from catalink.functions.text import clean_value, normalize_name, trigram_array, utrim
from catalink.operators import clean, positions, validate
from catalink.operators.rounds import _save
from catalink.plans.inputs import validated_cities, validated_hotels
from catalink.sources.tables import (CITY_COLUMNS, HOTEL_COLUMNS, city_messages, hotel_messages,
                                     new_run_dir, read_table)


# -- cleaning -----------------------------------------------------------------

def clean_trim(spark: SparkSession, root: str) -> DataFrame:
    """Every supplier column of the hotel feed trimmed of Unicode white space."""
    return clean.trim_columns(hotel_messages(spark, root), HOTEL_COLUMNS)


def clean_nulls(spark: SparkSession, root: str, tokens=None, exempt=()) -> DataFrame:
    """Null markers of the city feed turned into nulls, with optional exemptions."""
    cfg = MatchConfig(null_tokens=tuple(tokens) if tokens is not None else DEFAULT.null_tokens,
                      exempt_columns=tuple(exempt))
    return clean.null_columns(city_messages(spark, root), CITY_COLUMNS, cfg)


def clean_mandatory(spark: SparkSession, root: str) -> DataFrame:
    """City messages whose name and country survive trimming and null markers."""
    df = clean.null_columns(city_messages(spark, root), CITY_COLUMNS)
    return (df.filter(F.col("city_name").isNotNull() & F.col("country_code").isNotNull())
              .select("msg_seq", "city_name", "country_code"))


def clean_city_feed(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean city table."""
    return _save(clean.clean_cities(city_messages(spark, root)), f"{new_run_dir(spark, 'clean-city-feed')}/cities")


def clean_hotel_feed(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean hotel table."""
    return _save(clean.clean_hotels(hotel_messages(spark, root)), f"{new_run_dir(spark, 'clean-hotel-feed')}/hotels")


def repair_hotel_positions(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean hotel table with exchanged coordinates turned back and misplaced ones cleared; what was
    done to every valid row."""
    work = new_run_dir(spark, "repair-hotel-positions")
    hotels = _save(clean.clean_hotels(hotel_messages(spark, root)), f"{work}/clean")
    sent = jsonx.with_object(validate.validate_hotels(hotels).filter("valid"), "address", "addr")
    for name in ("latitude", "longitude"):  # numbers as sent, in range or not
        sent = jsonx.with_coordinate(sent, "addr_obj", name, float("inf"), name)
    done = _save(positions.repaired(sent.select("msg_seq", "country_code", "city_code", "latitude", "longitude"), work), f"{work}/repaired")
    new = done.select("msg_seq", F.struct("latitude", "longitude").alias("new"))
    place = {c: F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)) for c in ("latitude", "longitude")}
    hotels.join(new, "msg_seq", "left").withColumns(place).withColumn(
        "missing_coords", F.col("latitude").isNull() | F.col("longitude").isNull()).select(*hotels.columns).write.parquet(f"{work}/hotels")
    return done


def clean_counters(spark: SparkSession, root: str) -> DataFrame:
    """Cleaning counters per feed."""
    return clean.clean_counters(city_messages(spark, root), hotel_messages(spark, root))


def clean_codes(spark: SparkSession, root: str) -> DataFrame:
    """Country, state and city codes of both feeds, normalised."""
    cfg = DEFAULT
    city = city_messages(spark, root).select(
        F.lit("city").alias("entity"), "msg_seq",
        F.upper(clean_value("country_code", "country_code", cfg)).alias("country_code"),
        F.upper(clean_value("state_code", "state_code", cfg)).alias("state_code"),
        clean_value("city_code", "city_code", cfg).alias("city_code"))
    hotel = hotel_messages(spark, root).select(
        F.lit("hotel").alias("entity"), "msg_seq",
        F.upper(clean_value("country_code", "country_code", cfg)).alias("country_code"),
        clean_value("state_code", "state_code", cfg).alias("state_code"),
        F.upper(clean_value("city_code", "city_code", cfg)).alias("city_code"))
    return city.unionByName(hotel)


def coord_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Clean hotel rows without a usable coordinate, per supplier."""
    df = clean.clean_hotels(hotel_messages(spark, root))
    return (df.groupBy("supplier_name")
              .agg(F.count("*").alias("rows"), F.count_if("missing_coords").alias("missing_coords"))
              .withColumn("share", F.col("missing_coords") / F.col("rows")))


def feed_limit(spark: SparkSession, root: str, n: int = 300) -> DataFrame:
    """A trial load: the first n clean city messages in arrival order."""
    df = clean.clean_cities(city_messages(spark, root))
    return (df.orderBy("msg_seq").limit(n)
              .select("msg_seq", "supplier_name", "city_name", "state_code", "country_code"))


# -- parsing --------------------------------------------------------------------

def _hotel_address(spark, root):
    return hotel_messages(spark, root).select(
        "msg_seq", clean_value("address", "address", DEFAULT).alias("address"))


def parse_address(spark: SparkSession, root: str) -> DataFrame:
    """How each hotel address parses as a JSON object, and its keys."""
    return (jsonx.with_object(_hotel_address(spark, root), "address", "p")
            .select("msg_seq", F.col("p_state").alias("state"),
                    F.coalesce(jsonx.object_keys(F.col("p_obj")),
                               F.array().cast("array<string>")).alias("keys")))


def parse_strict(spark: SparkSession, root: str) -> DataFrame:
    """JSON kind of each hotel address under a strict parse."""
    return _hotel_address(spark, root).select(
        "msg_seq", jsonx.json_kind(jsonx.parse_whole(F.col("address"))).alias("json_type"))


def extract_address(spark: SparkSession, root: str) -> DataFrame:
    """Street, postal code, phone and email of each clean hotel row."""
    cfg = DEFAULT
    staged = jsonx.with_object(
        clean.hotel_clean_stage(hotel_messages(spark, root), cfg).filter("keep"), "address", "addr")
    obj = F.col("addr_obj")
    return staged.select(
        "msg_seq",
        *[clean_value(jsonx.field_text(obj, k), k, cfg).alias(k)
          for k in ("street", "postal_code", "phone_number", "email")])


def valid_coords(spark: SparkSession, root: str) -> DataFrame:
    """Latitude and longitude of each clean hotel row, with a validity state."""
    staged = clean.with_address(
        clean.hotel_clean_stage(hotel_messages(spark, root), DEFAULT).filter("keep"))
    return staged.select("msg_seq", "latitude", "longitude",
                         F.col("latitude_state").alias("lat_state"),
                         F.col("longitude_state").alias("lon_state"))


def stars_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Star rating text as a number."""
    df = hotel_messages(spark, root).select(
        "msg_seq", clean_value("stars", "stars", DEFAULT).alias("stars_text"))
    return df.withColumn("stars", decimal_double(F.col("stars_text")))


def safe_int(spark: SparkSession, root: str) -> DataFrame:
    """Supplier ids of both feeds read as integers, truncated toward zero."""
    def part(df, entity):
        return df.select(F.lit(entity).alias("entity"), "msg_seq",
                         F.col("supplier_id").alias("supplier_id_text"),
                         truncated_long(F.col("supplier_id")).alias("supplier_id"))
    return part(city_messages(spark, root), "city").unionByName(
        part(hotel_messages(spark, root), "hotel"))


def sanitize_floats(spark: SparkSession, root: str) -> DataFrame:
    """Hotel addresses holding NaN or infinite numbers, with those nulled."""
    s = jsonx.sanitize_non_finite(F.col("address"))
    return (_hotel_address(spark, root)
            .select("msg_seq", s.alias("s"))
            .filter(F.col("s.replaced").isNotNull())
            .select("msg_seq", F.col("s.replaced").alias("replaced"),
                    F.col("s.address").alias("address")))


def column_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Supplier key of each hotel message: supplier hotel id, else row id."""
    cfg = DEFAULT
    df = hotel_messages(spark, root).select(
        "msg_seq",
        clean_value("supplier_hotel_id", "supplier_hotel_id", cfg).alias("shid"),
        clean_value("id", "id", cfg).alias("rid"))
    return df.select(
        "msg_seq",
        F.coalesce("shid", "rid").alias("supplier_hotel_id"),
        F.when(F.col("shid").isNotNull(), F.lit("supplier_hotel_id"))
         .when(F.col("rid").isNotNull(), F.lit("id"))
         .otherwise(F.lit("none")).alias("source"))


def rebuild_address(spark: SparkSession, root: str) -> DataFrame:
    """Address rebuilt from clean columns where the text gives no object."""
    df = clean.clean_hotels(hotel_messages(spark, root)).filter(F.col("latitude").isNotNull())
    df = df.withColumn("_strict", jsonx.parse_whole(F.col("address")))
    df = df.withColumn("_keys", F.when(jsonx.is_object(F.col("_strict")),
                                       F.size(jsonx.object_keys(F.col("_strict")))))
    return (df.filter(F.coalesce(F.col("_keys"), F.lit(0)) == 0)
              .select("msg_seq", "latitude", "longitude", "street", "postal_code"))


# -- validation -----------------------------------------------------------------

def validate_cities(spark: SparkSession, root: str) -> DataFrame:
    """Clean city rows checked against the city record rules."""
    return validate.validate_cities(clean.clean_cities(city_messages(spark, root))) \
        .select(*validate.CITY_VALID_COLUMNS)


def validate_hotels(spark: SparkSession, root: str) -> DataFrame:
    """Clean hotel rows checked against the hotel record rules."""
    return validate.validate_hotels(clean.clean_hotels(hotel_messages(spark, root))) \
        .select(*validate.HOTEL_VALID_COLUMNS)


def validate_stars(spark: SparkSession, root: str) -> DataFrame:
    """Star ratings checked against the 0..7 bound."""
    df = clean.clean_hotels(hotel_messages(spark, root)).filter(F.col("stars").isNotNull())
    t = toward_zero(F.col("stars"))
    return df.select("msg_seq", t.try_cast("int").alias("stars"),
                     ((t >= 0) & (t <= 7)).alias("ok"))


def validate_widths(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows whose values exceed the stored column widths."""
    return validate.width_violations(clean.clean_cities(city_messages(spark, root)),
                                     clean.clean_hotels(hotel_messages(spark, root)))


def dropped(messages: DataFrame, entity: str, cfg: MatchConfig = DEFAULT) -> DataFrame:
    """Messages of one feed that lack a name or country after cleaning."""
    stage, name = ((clean.city_clean_stage, "city_name") if entity == "city" else (clean.hotel_clean_stage, "name"))
    missing = F.array_sort(F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in (name, "country_code")]),
                                    lambda x: x.isNotNull()))
    return stage(messages, cfg).filter(~F.col("keep")).select(
        F.lit(entity).alias("entity"), "msg_seq", "file_id", "supplier_name", F.lit("clean").alias("stage"),
        missing.alias("reasons"))


def rejected(validated: DataFrame, entity: str) -> DataFrame:
    """Validated rows of one feed that break a record rule."""
    return validated.filter(~F.col("valid")).select(
        F.lit(entity).alias("entity"), "msg_seq", "file_id", "supplier_name", F.lit("validate").alias("stage"), "reasons")


def feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write every dropped or rejected message of both feeds, with stage and reasons."""
    cities, hotels = city_messages(spark, root), hotel_messages(spark, root)
    return _save(dropped(cities, "city").unionByName(dropped(hotels, "hotel"))
                 .unionByName(rejected(validated_cities(cities), "city"))
                 .unionByName(rejected(validated_hotels(hotels), "hotel")),
                 f"{new_run_dir(spark, 'feed-quarantine')}/quarantine")


# -- feed audits ----------------------------------------------------------------

def redelivered_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages delivered more than once."""
    def part(name, entity):
        return (read_table(spark, root, name)
                .groupBy("msg_seq")
                .agg(F.count("*").alias("copies"), F.min("file_id").alias("file_id"))
                .filter(F.col("copies") > 1)
                .select(F.lit(entity).alias("entity"), "msg_seq", "copies", "file_id"))
    return part("city_feed_raw", "city").unionByName(part("hotel_feed_raw", "hotel"))


def feed_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each delivered file: messages against the declared count, repeats,
    delay, and late delivery behind a newer extract."""
    files = read_table(spark, root, "feed_files")

    def per_file(name, entity):
        return (read_table(spark, root, name)
                .groupBy("file_id")
                .agg(F.count("*").alias("rows"), F.countDistinct("msg_seq").alias("messages"))
                .withColumn("entity", F.lit(entity)))
    counts = per_file("city_feed_raw", "city").unionByName(per_file("hotel_feed_raw", "hotel"))
    # A file is late when a file of the same supplier and entity delivered
    # strictly earlier has a later extract: the maximum extract time over all
    # earlier delivery instants, one window over per-instant maxima.
    instants = (files.groupBy("supplier_name", "entity", "delivered_at")
                     .agg(F.max("extracted_at").alias("max_same")))
    w = (Window.partitionBy("supplier_name", "entity").orderBy("delivered_at")
         .rowsBetween(Window.unboundedPreceding, -1))
    before = instants.withColumn("max_before", F.max("max_same").over(w)).drop("max_same")
    late = (files.join(before, ["supplier_name", "entity", "delivered_at"])
                 .select("file_id", F.coalesce(F.col("max_before") > F.col("extracted_at"),
                                               F.lit(False)).alias("late")))
    out = (files.join(counts, ["file_id", "entity"], "left")
                .join(late, "file_id", "left"))
    messages = F.coalesce(F.col("messages"), F.lit(0)).cast("bigint")
    return out.select(
        "file_id", "supplier_name", "entity", "declared_rows",
        messages.alias("messages"),
        (F.coalesce(F.col("rows"), F.lit(0)) - messages).cast("bigint").alias("repeats"),
        F.when(F.col("declared_rows").isNotNull(), F.col("declared_rows") != messages)
         .alias("count_mismatch"),
        ((F.unix_micros("delivered_at") - F.unix_micros("extracted_at")) / F.lit(3600e6))
        .alias("delay_hours"),
        F.coalesce("late", F.lit(False)).alias("late"))


def supplier_key_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Supplier keys sent more than once, flagged when the name changed."""
    c = validate.validate_cities(clean.clean_cities(city_messages(spark, root))).filter("valid")
    h = validate.validate_hotels(clean.clean_hotels(hotel_messages(spark, root))).filter("valid")
    keyed = (c.select(F.lit("city").alias("entity"), "supplier_name",
                      F.col("supplier_city_id").alias("supplier_key"), "msg_seq",
                      F.col("city_name").alias("name"))
             .unionByName(h.select(F.lit("hotel").alias("entity"), "supplier_name",
                                   F.col("supplier_hotel_id").alias("supplier_key"), "msg_seq",
                                   "name")))
    keyed = keyed.filter(F.col("supplier_key").isNotNull() & (F.col("supplier_key") != ""))
    return (keyed.groupBy("entity", "supplier_name", "supplier_key")
                 .agg(F.min("msg_seq").alias("first_seq"),
                      F.countDistinct("msg_seq").alias("messages"),
                      F.countDistinct("name").alias("names"))
                 .filter(F.col("messages") > 1)
                 .withColumn("changed", F.col("names") > 1))


# -- keys -------------------------------------------------------------------------

def normalize_names(spark: SparkSession, root: str) -> DataFrame:
    """Match key of every city name in the feed."""
    return city_messages(spark, root).select(
        "msg_seq", "city_name", normalize_name(F.col("city_name")).alias("key"))


def name_trigrams(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trigram set of every city feed key."""
    return (normalize_names(spark, root)
            .select("msg_seq", "key", trigram_array(F.col("key")).alias("trigrams")))


def distinct_keys_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Per country: valid city rows and an estimate of their distinct keys.

    HyperLogLog++ with 2% relative standard deviation: one pass, bounded
    memory per country, no shuffle of the keys themselves.
    """
    v = validate.validate_cities(clean.clean_cities(city_messages(spark, root))).filter("valid")
    return (v.select("country_code", normalize_name(F.col("city_name")).alias("key"))
             .groupBy("country_code")
             .agg(F.count("*").alias("rows"),
                  F.approx_count_distinct("key", 0.01).cast("double").alias("keys_estimate")))
