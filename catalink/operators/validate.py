"""Record rules of city and hotel rows. A failing row is set apart with
its reasons; it never stops the job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalink.functions.numbers import long_out_of_range, toward_zero, truncated_long
from catalink.functions.text import blank_to_null, utrim


def _reasons(*rules: tuple[str, Column]) -> Column:
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return F.array_sort(F.filter(flags, lambda x: x.isNotNull()))


def _judged(df: DataFrame, reasons: Column) -> DataFrame:
    """Add ``reasons`` in a step of its own, so that a filter on it does not apply all rules a second time."""
    return df.select("*", F.explode(F.array(reasons)).alias("reasons"))


def _len_outside(col: Column, lo: int, hi: int) -> Column:
    n = F.coalesce(F.length(col), F.lit(0))
    return (n < lo) | (n > hi)


def _len_over(col: Column, hi: int) -> Column:
    return F.coalesce(F.length(col) > hi, F.lit(False))


def validate_cities(clean: DataFrame) -> DataFrame:
    """City record rules over clean city rows; keeps ``file_id`` when present."""
    city_name = utrim(F.coalesce(F.col("city_name"), F.col("name")))
    country = F.upper(utrim(F.col("country_code")))
    state = blank_to_null(F.upper(utrim(F.col("state_code"))))
    extra = ["file_id"] if "file_id" in clean.columns else []
    df = clean.select(
        "msg_seq", *extra, "supplier_name",
        truncated_long(F.col("supplier_id")).alias("supplier_id"),
        long_out_of_range(F.col("supplier_id")).alias("_sid_range"),
        F.col("id").alias("supplier_city_id"),
        city_name.alias("city_name"),
        state.alias("state_code"),
        country.alias("country_code"),
        "city_code",
        *[c for c in ("meta",) if c in clean.columns],
    )
    reasons = _reasons(
        ("city_name_len", _len_outside(F.col("city_name"), 1, 255)),
        ("country_len", _len_outside(F.col("country_code"), 2, 10)),
        ("state_len", _len_over(F.col("state_code"), 50)),
        ("supplier_len", _len_outside(F.col("supplier_name"), 1, 100)),
        ("supplier_city_id_len", _len_over(F.col("supplier_city_id"), 100)),
        ("city_code_len", _len_over(F.col("city_code"), 50)),
        ("supplier_id_range", F.col("_sid_range")),
    )
    return (_judged(df, reasons)
              .withColumn("valid", F.size("reasons") == 0)
              .drop("_sid_range"))


CITY_VALID_COLUMNS = ["msg_seq", "supplier_name", "supplier_id", "supplier_city_id", "city_name",
                      "state_code", "country_code", "city_code", "valid", "reasons"]


def validate_hotels(clean: DataFrame) -> DataFrame:
    """Hotel record rules, star bound and storage widths over clean hotel rows.

    Carries the clean coordinates, street and postal code along for the
    resolving jobs.
    """
    stars_num = F.col("stars")
    stars_trunc = toward_zero(stars_num)
    sid = F.coalesce(F.col("supplier_hotel_id"), F.col("id"))
    extra = [c for c in ("file_id", "latitude", "longitude", "street", "postal_code", "address")
             if c in clean.columns]
    df = clean.select(
        "msg_seq", "supplier_name",
        truncated_long(F.col("supplier_id")).alias("supplier_id"),
        long_out_of_range(F.col("supplier_id")).alias("_sid_range"),
        sid.alias("supplier_hotel_id"),
        utrim(F.col("name")).alias("name"),
        F.upper(utrim(F.col("country_code"))).alias("country_code"),
        "city_code", "state_code", "zone_code",
        stars_trunc.try_cast("int").alias("stars"),
        (stars_trunc.isNotNull() & ((stars_trunc < 0) | (stars_trunc > 7))).alias("_stars_bad"),
        F.col("type").alias("hotel_type"),
        *extra,
    )
    reasons = _reasons(
        ("name_len", _len_outside(F.col("name"), 1, 500)),
        ("country_len", _len_outside(F.col("country_code"), 2, 10)),
        ("supplier_len", _len_outside(F.col("supplier_name"), 1, 100)),
        ("stars_range", F.col("_stars_bad")),
        ("supplier_hotel_id_len", _len_over(F.col("supplier_hotel_id"), 100)),
        ("city_code_len", _len_over(F.col("city_code"), 20)),
        ("state_len", _len_over(F.col("state_code"), 50)),
        ("zone_len", _len_over(F.col("zone_code"), 50)),
        ("hotel_type_len", _len_over(F.col("hotel_type"), 100)),
        ("supplier_id_range", F.col("_sid_range")),
    )
    return (_judged(df, reasons)
              .withColumn("valid", F.size("reasons") == 0)
              .drop("_sid_range", "_stars_bad"))


HOTEL_VALID_COLUMNS = ["msg_seq", "supplier_name", "supplier_id", "supplier_hotel_id", "name",
                       "country_code", "city_code", "state_code", "zone_code", "stars",
                       "hotel_type", "valid", "reasons"]


def width_violations(city_clean: DataFrame, hotel_clean: DataFrame) -> DataFrame:
    """Rows whose values exceed the stored column widths, per entity."""
    def cols(df, limits):
        flags = F.array(*[F.when(_len_over(expr, n), F.lit(name)) for name, expr, n in limits])
        return F.array_sort(F.filter(flags, lambda x: x.isNotNull()))
    city = city_clean.select(
        F.lit("city").alias("entity"), "msg_seq",
        cols(city_clean, [("city_code", F.col("city_code"), 50), ("id", F.col("id"), 100),
                          ("state_code", F.col("state_code"), 50)]).alias("columns"))
    hotel = hotel_clean.select(
        F.lit("hotel").alias("entity"), "msg_seq",
        cols(hotel_clean, [("city_code", F.col("city_code"), 20),
                           ("state_code", F.col("state_code"), 50),
                           ("supplier_hotel_id", F.coalesce("supplier_hotel_id", "id"), 100),
                           ("type", F.col("type"), 100),
                           ("zone_code", F.col("zone_code"), 50)]).alias("columns"))
    return city.unionByName(hotel).filter(F.size("columns") > 0)
