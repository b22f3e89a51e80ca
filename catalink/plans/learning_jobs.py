"""Hotel matching learned from the supplier links of a stored catalog."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.config import DEFAULT
from catalink.functions.geo import earth_distance_m
from catalink.functions.text import blank_to_null, utrim
from catalink.operators.rounds import _save
from catalink.operators.scoring import score_pairs
from catalink.plans.upkeep_jobs import supplier_values
from catalink.sources.tables import new_run_dir, read_table

# Upper bounds in metres of the distance classes; the search radius is one of them.
DISTANCES = (30, 100, 300, 1_000, 5_000, 20_000)


def _agreement(a: Column, b: Column) -> Column:
    """0: a value is missing, 1: they differ, 2: they agree."""
    return F.when(a.isNull() | b.isNull(), 0).when(a == b, 2).otherwise(1)


# Evidence of a pair: a small whole number per name; how many values each has.
SIZES = {"name": 21, "street": 12, "score": 6, "distance": len(DISTANCES) + 2, "stars": 3, "type": 3}


def _evidence() -> dict[str, Column]:
    above = F.greatest(F.col("score") - F.lit(DEFAULT.hotel_score_threshold), F.lit(-7.0))
    return {
        "name": F.floor(F.col("name_score") / 5),
        "street": F.when(F.col("no_street"), 11).otherwise(F.floor(F.col("street_score") / 10)),
        "score": F.floor(above / 7) + 1,
        "distance": F.when(F.col("metres").isNull(), len(DISTANCES) + 1).otherwise(
            sum((F.when(F.col("metres") > d, 1).otherwise(0) for d in DISTANCES), F.lit(0))),
        "stars": _agreement(F.col("stars"), F.col("m_stars")),
        "type": _agreement(F.lower("hotel_type"), F.lower(utrim(F.col("m_type")))),
    }


def link_pairs(links: DataFrame, hotels: DataFrame) -> DataFrame:
    """Supplier hotels with all master hotels of their country and city code, their scores and evidence."""
    def code(column: str) -> Column:
        return blank_to_null(F.upper(utrim(F.col(column))))
    said = supplier_values(links.withColumns({"code": code("city_code"), "as_named": F.col("name")}), ("country_code", "code", "as_named"))
    masters = hotels.select(
        "country_code", code("city_code").alias("code"), F.col("id").alias("master_id"), F.col("name").alias("m_name"),
        F.col("street").alias("m_street"), F.col("stars").alias("m_stars"), F.col("hotel_type").alias("m_type"),
        F.col("latitude").alias("m_lat"), F.col("longitude").alias("m_lon"))
    pairs = said.withColumnRenamed("id", "link_id").join(masters, ["country_code", "code"]).withColumns({
        "is_match": F.coalesce(F.col("master_hotel_id") == F.col("master_id"), F.lit(False)),
        "no_street": (F.coalesce(F.length("street"), F.lit(0)) == 0) | (F.coalesce(F.length("m_street"), F.lit(0)) == 0),
        "metres": earth_distance_m(F.col("position.latitude"), F.col("position.longitude"), F.col("m_lat"), F.col("m_lon"))})
    return score_pairs(pairs, "as_named", "street", "m_name", "m_street").select(
        "link_id", "master_id", "is_match", "score", *[value.cast("int").alias(f"{name}_class") for name, value in _evidence().items()])


def _with_features(df: DataFrame) -> DataFrame:
    flags = [(F.col(f"{name}_class") == i).cast("double") for name, size in SIZES.items() for i in range(size)]
    return df.withColumn("features", array_to_vector(F.array(*flags)))


def learn(pairs: DataFrame, folder: str) -> LogisticRegressionModel | None:
    """Fit and save the model; None when the pairs lack matches or non-matches.

    Pairs with equal evidence are one weighted row, so fitting costs the distinct combinations, not the pairs.
    """
    counts = _save(pairs.groupBy(F.col("is_match").cast("double").alias("label"), *[f"{name}_class" for name in SIZES]).agg(
        F.count("*").cast("double").alias("pairs")), f"{folder}/counts")
    if counts.select("label").distinct().count() < 2:
        return None
    LogisticRegression(weightCol="pairs", regParam=1e-5, maxIter=200, standardization=False).fit(_with_features(counts)).save(f"{folder}/model")
    return LogisticRegressionModel.load(f"{folder}/model")


def learned_hotel_match(spark: SparkSession, root: str) -> DataFrame:
    """Learn from four of five supplier hotels which master they belong to; the probability for every pair of the fifth."""
    work = new_run_dir(spark, "learned-hotel-match")
    pairs = _save(link_pairs(read_table(spark, root, "catalog_hotel_links"), read_table(spark, root, "catalog_hotels")), f"{work}/pairs")
    held_out = F.pmod("link_id", F.lit(5)) == 0
    model = learn(pairs.filter(~held_out), work)
    asked = pairs.filter(held_out)
    if model is None:
        scored = asked.withColumn("p", F.lit(None).cast("double"))
    else:
        scored = model.transform(_with_features(asked)).withColumn("p", vector_to_array("probability")[1])
    return scored.select("link_id", "master_id", "is_match", "score", F.col("p").alias("probability"))
