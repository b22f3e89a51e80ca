"""Matching jobs against the stored catalog: lookups, candidate generation,
scores and distances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalink.config import DEFAULT
from catalink.functions.fuzzy import partial_score as partial_udf
from catalink.functions.fuzzy import token_set_score as token_set_udf
from catalink.functions.geo import earth_distance_m, earth_xyz, haversine_m
from catalink.functions.text import normalize_name, passes, similarity, trigram_array, utrim
from catalink.operators import blocking
from catalink.operators.clean import clean_hotels
from catalink.operators.scoring import matching_pairs, score_pairs
from catalink.plans.inputs import valid_cities, valid_hotels
from catalink.operators.rounds import _save, leaders
from catalink.sources.tables import city_messages, hotel_messages, new_run_dir, read_table


# Name and street classes of one grid cell that are compared in one piece of work.
BLOCK_CLASSES = 500


def _catalog_cities(spark, root):
    return read_table(spark, root, "catalog_cities")


def _catalog_hotels(spark, root):
    return read_table(spark, root, "catalog_hotels")


# -- city lookups ------------------------------------------------------------------

def city_exact_match(spark: SparkSession, root: str) -> DataFrame:
    """Valid city rows with a stored master of the same key and country."""
    rows = valid_cities(spark, root).select("msg_seq", "key", "country_code")
    m = _catalog_cities(spark, root).select(F.col("id"), F.col("normalized_name").alias("key"),
                                            "country_code")
    return (rows.join(m, ["key", "country_code"])
                .groupBy("msg_seq").agg(F.min("id").alias("catalog_id"),
                                        F.count("*").alias("candidates")))


def city_exact_state(spark: SparkSession, root: str) -> DataFrame:
    """Exact lookup that also requires the stored state when the row has one."""
    rows = valid_cities(spark, root).select("msg_seq", "key", "country_code", "state_code")
    m = _catalog_cities(spark, root).select(F.col("id"), F.col("normalized_name").alias("key"),
                                            "country_code", F.col("state_code").alias("m_state"))
    j = rows.join(m, ["key", "country_code"]).filter(
        F.col("state_code").isNull() | (F.col("state_code") == F.col("m_state")))
    return j.groupBy("msg_seq").agg(F.min("id").alias("catalog_id"),
                                    F.count("*").alias("candidates"))


def _row_key_candidates(rows: DataFrame, masters: DataFrame, block: list[str], pct: int) -> DataFrame:
    """(row columns, master columns, similarity) for master keys similar to
    the row key, through a similarity join on distinct keys."""
    work = new_run_dir(rows.sparkSession, "key-candidates")
    rows = _save(rows, f"{work}/rows")
    pairs = blocking.similar_keys(rows, masters, block, pct, work)
    return (rows.join(pairs.withColumnRenamed("key_l", "key"), [*block, "key"])
                .join(masters.withColumnRenamed("key", "key_r"), [*block, "key_r"]))


def city_fuzzy_match(spark: SparkSession, root: str) -> DataFrame:
    """Most trigram-similar stored master city of each valid row's country."""
    rows = valid_cities(spark, root).select("msg_seq", "key", "country_code")
    m = _catalog_cities(spark, root).select(F.col("id"), F.col("normalized_name").alias("key"),
                                            "country_code")
    c = _row_key_candidates(rows, m, ["country_code"], DEFAULT.similarity_pct)
    best = (c.groupBy("msg_seq")
             .agg(F.min_by(F.struct("id", "similarity"),
                           F.struct(-F.col("similarity"), F.col("id"))).alias("b")))
    return best.select("msg_seq", F.col("b.id").alias("catalog_id"),
                       F.col("b.similarity").alias("similarity"),
                       F.round(F.col("b.similarity") * 100, 2).alias("confidence_score"))


# -- hotel candidates -------------------------------------------------------------

def _hotel_rows(spark, root):
    rows = valid_hotels(spark, root).select(
        "msg_seq", "key", "name", "street", "country_code", "city_code", "latitude", "longitude")
    return _save(rows, f"{new_run_dir(spark, 'hotel-rows')}/rows")


def _hotel_masters(spark, root):
    return _catalog_hotels(spark, root).select(
        F.col("id"), F.col("normalized_name").alias("key"), "name", "street", "country_code",
        "city_code", "latitude", "longitude")


def _near(rows: DataFrame, masters: DataFrame) -> DataFrame:
    """Rows with masters of their country within the search radius."""
    columns = ["country_code", "latitude", "longitude"]
    p = blocking.radius_pairs(rows.select("msg_seq", *columns), masters.select("id", *columns), ["country_code"],
                              DEFAULT.geo_radius_m, DEFAULT.search_earth_radius_m)
    return p.select("msg_seq", F.col("r_id").alias("catalog_id"), "distance_m")


def geo_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Hotel rows paired with stored master hotels of their country within
    the search radius."""
    return _near(_hotel_rows(spark, root), _hotel_masters(spark, root))


def bbox_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Hotel rows paired with stored masters inside the degree box."""
    rows = _hotel_rows(spark, root).select("msg_seq", "country_code", "latitude", "longitude")
    m = _hotel_masters(spark, root).select("id", "country_code", "latitude", "longitude")
    half = blocking.box_half_degrees(DEFAULT.geo_radius_m, DEFAULT.box_m_per_degree)
    p = blocking.box_pairs(rows, m, ["country_code"], half)
    return p.select("msg_seq", F.col("r_id").alias("catalog_id"))


def _named(rows: DataFrame, masters: DataFrame, by_city: bool) -> DataFrame:
    """Rows without coordinates with the most name-similar masters of their country or city code."""
    rows = rows.filter(F.col("latitude").isNull() | F.col("longitude").isNull())
    block = ["country_code"]
    if by_city:
        rows = rows.filter(F.col("city_code").isNotNull() & (F.col("city_code") != "")).withColumn("scope", F.upper("city_code"))
        masters = masters.filter(F.col("city_code").isNotNull()).withColumn("scope", F.col("city_code"))
        block = ["country_code", "scope"]
    c = _row_key_candidates(rows.select("msg_seq", "key", *block),
                            masters.select("id", "key", *block), block, DEFAULT.similarity_pct)
    w = Window.partitionBy("msg_seq").orderBy(F.desc("similarity"), "id")
    return (c.withColumn("rank", F.row_number().over(w))
             .filter(F.col("rank") <= DEFAULT.name_top_k)
             .select("msg_seq", F.col("id").alias("catalog_id"), "similarity", "rank"))


def name_candidates_country(spark: SparkSession, root: str) -> DataFrame:
    """Up to ten name-similar stored masters of the country, for rows
    without coordinates."""
    return _named(_hotel_rows(spark, root), _hotel_masters(spark, root), by_city=False)


def name_candidates_city(spark: SparkSession, root: str) -> DataFrame:
    """Name candidates scoped to the stored city code."""
    return _named(_hotel_rows(spark, root), _hotel_masters(spark, root), by_city=True)


def _routed(rows: DataFrame, masters: DataFrame) -> DataFrame:
    """Candidates of each row on the one path that suits it."""
    coded = F.col("city_code").isNotNull() & (F.col("city_code") != "")
    name = _named(rows, masters, by_city=True).unionByName(_named(rows.filter(~coded), masters, by_city=False))
    return _near(rows, masters).select("msg_seq", "catalog_id", F.lit("geo").alias("path")).unionByName(
        name.select("msg_seq", "catalog_id", F.lit("name").alias("path")))


def candidate_routing(spark: SparkSession, root: str) -> DataFrame:
    """Each valid hotel row's candidates on exactly one path."""
    return _routed(_hotel_rows(spark, root), _hotel_masters(spark, root))


def best_of_candidates(rows: DataFrame, masters: DataFrame) -> DataFrame:
    """Best-scoring routed candidate of each row."""
    m = masters.select(F.col("id").alias("catalog_id"), F.col("name").alias("m_name"), F.col("street").alias("m_street"))
    pairs = _routed(rows, masters).join(rows.select("msg_seq", "name", "street"), "msg_seq").join(m, "catalog_id")
    scored = score_pairs(pairs, "name", "street", "m_name", "m_street")
    best = (scored.groupBy("msg_seq")
                  .agg(F.min_by(F.struct("catalog_id", "score"),
                                F.struct(-F.col("score"), F.col("catalog_id"))).alias("b")))
    thr = DEFAULT.hotel_score_threshold
    return best.select(
        "msg_seq", F.col("b.catalog_id").alias("catalog_id"), F.col("b.score").alias("score"),
        (F.col("b.score") >= thr).alias("accepted"),
        F.when(F.col("b.score") >= thr, F.round("b.score", 2)).otherwise(F.lit(0.0))
         .alias("confidence_score"))


def best_candidate(spark: SparkSession, root: str) -> DataFrame:
    """Best-scoring routed candidate of each hotel row."""
    return best_of_candidates(_hotel_rows(spark, root), _hotel_masters(spark, root))


def match_threshold_report(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of hotel matching at every threshold from 50 to 100, stored supplier links being right."""
    rows = _save(valid_hotels(spark, root), f"{new_run_dir(spark, 'match-threshold-report')}/rows")
    truth = (read_table(spark, root, "catalog_hotel_links").filter(F.coalesce(F.length("supplier_hotel_id"), F.lit(0)) > 0)
             .groupBy("supplier_name", "supplier_hotel_id").agg(F.min_by("master_hotel_id", "id").alias("truth")))
    labelled = rows.join(truth, ["supplier_name", "supplier_hotel_id"])
    best = best_of_candidates(labelled, _hotel_masters(spark, root))
    # One histogram of whole scores; each threshold then adds up what lies above it.
    bars = (labelled.select("msg_seq", "truth").join(best, "msg_seq", "left")
            .groupBy(F.coalesce(F.floor("score"), F.lit(-1)).alias("score"))
            .agg(F.count("*").alias("rows"), F.count_if(F.col("catalog_id") == F.col("truth")).alias("right")))
    no_rows = spark.range(1).select(F.lit(-1).cast("bigint").alias("score"), F.lit(0).cast("bigint").alias("rows"), F.lit(0).cast("bigint").alias("right"))
    above = F.col("score") >= F.col("threshold")
    return (bars.unionByName(no_rows).withColumn("threshold", F.explode(F.sequence(F.lit(50), F.lit(100))))
            .groupBy("threshold").agg(F.sum("rows").alias("labelled"), F.sum(F.when(above, F.col("rows")).otherwise(0)).alias("accepted"),
                                      F.sum(F.when(above, F.col("right")).otherwise(0)).alias("correct"))
            .withColumns({"precision": F.when(F.col("accepted") > 0, F.col("correct") / F.col("accepted")),
                          "recall": F.when(F.col("labelled") > 0, F.col("correct") / F.col("labelled"))}))


def hotel_resolve_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per grid cell of the hotel feed: rows, name and street classes, and the rounds of dependent decisions.

    Within a cell a class founds unless it matches an earlier founding class. A founding class is decided one
    round after the last earlier class that it matches, a joining one with the first founding class it matches.
    """
    work = new_run_dir(spark, "hotel-resolve-audit")
    cell = ["country_code", "cell_lat", "cell_lon"]
    rows = valid_hotels(spark, root).filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "msg_seq", "country_code", F.floor(F.col("latitude") * 1000).alias("cell_lat"), F.floor(F.col("longitude") * 1000).alias("cell_lon"),
        F.lower("name").alias("name"), F.lower("street").alias("street"))
    # A class is named by its first message.
    classes = _save(rows.groupBy(*cell, "name", "street").agg(F.min("msg_seq").alias("node"), F.count("*").alias("rows")), f"{work}/classes")
    # Only pairs that match leave a task.
    dealt = _save(blocking.in_blocks(classes, cell, ["node"], BLOCK_CLASSES), f"{work}/dealt")
    texts = [F.col("node").alias("group"), F.col("name").alias("cn"), F.col("street").alias("cs")]
    later = dealt.select(*cell, "own", "other", *texts)
    earlier = dealt.select(*cell, F.col("own").alias("other"), F.col("other").alias("own"), *texts, F.lit(True).alias("asks"))
    meets = _save(matching_pairs(later, earlier, [*cell, "own", "other"]).filter(F.col("group") < F.col("asking"))
                  .select(F.col("group").alias("src"), F.col("asking").alias("dst")), f"{work}/meets")
    decided = leaders(classes.select("node", F.lit(False).alias("fixed")), meets, f"{work}/rounds")
    levels = _save(decided.filter("founder").select("node", F.lit(1).alias("level")), f"{work}/level0")
    founding = levels.select("node")
    joins = _save(meets.join(founding.withColumnRenamed("node", "src"), "src", "left_semi"), f"{work}/joins")
    waits = _save(meets.join(founding.withColumnRenamed("node", "dst"), "dst", "left_semi"), f"{work}/waits")
    step = 0
    while True:
        # Levels settle from the earliest classes on; a pass that changes none is the last.
        joined = joins.join(levels.withColumnRenamed("node", "src"), "src").groupBy("dst").agg(F.min("level").alias("level"))
        later = (waits.join(joined.withColumnRenamed("dst", "src"), "src").groupBy(F.col("dst").alias("node"))
                 .agg((F.max("level") + 1).alias("next")))
        step += 1
        moved = _save(levels.join(later, "node", "left").select("node", F.coalesce("next", F.lit(1)).alias("level"), F.col("level").alias("before")),
                      f"{work}/level{step}")
        levels = moved.select("node", "level")
        if moved.filter("level <> before").isEmpty():
            break
    return classes.join(levels, "node", "left").groupBy(*cell).agg(
        F.sum("rows").alias("rows"), F.count("*").alias("classes"), F.max("level").cast("bigint").alias("rounds"))


def geo_hot_cells(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The most crowded coordinate cells of the hotel feed (a skew check)."""
    df = clean_hotels(hotel_messages(spark, root)).filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    cells = (df.select("country_code", "msg_seq", "supplier_name",
                       F.floor(F.col("latitude") * 1000).alias("cell_lat"),
                       F.floor(F.col("longitude") * 1000).alias("cell_lon"))
               .groupBy("country_code", "cell_lat", "cell_lon")
               .agg(F.countDistinct("msg_seq").alias("messages"),
                    F.countDistinct("supplier_name").alias("suppliers")))
    return cells.orderBy(F.desc("messages"), "country_code", "cell_lat", "cell_lon").limit(top)


# -- catalog audits ---------------------------------------------------------------

def catalog_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of stored master cities in one country with equal or
    trigram-similar keys."""
    m = _catalog_cities(spark, root).select("id", F.col("normalized_name").alias("key"),
                                            "country_code")
    pairs = blocking.similar_keys(m, None, ["country_code"], DEFAULT.similarity_pct)
    a = m.select(F.col("id").alias("id_a"), F.col("key").alias("key_l"), "country_code")
    b = m.select(F.col("id").alias("id_b"), F.col("key").alias("key_r"), "country_code")
    different = (pairs.join(a, ["country_code", "key_l"]).join(b, ["country_code", "key_r"])
                      .filter(F.col("id_a") < F.col("id_b"))
                      .select("id_a", "id_b", "country_code", "similarity"))
    same = (a.join(b.withColumnRenamed("key_r", "key_l"), ["country_code", "key_l"])
              .filter((F.col("id_a") < F.col("id_b")) & (F.col("key_l") != ""))
              .select("id_a", "id_b", "country_code", F.lit(1.0).alias("similarity")))
    return different.unionByName(same)


def catalog_hotel_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Stored master hotels of one country within the radius whose weighted
    name and street score reaches the threshold."""
    m = _hotel_masters(spark, root).select("id", "name", "street", "country_code",
                                          "latitude", "longitude")
    p = blocking.radius_pairs(m, m, ["country_code"], DEFAULT.geo_radius_m,
                              DEFAULT.search_earth_radius_m).filter(F.col("id") < F.col("r_id"))
    scored = score_pairs(p, "r_name", "r_street", "name", "street")
    return (scored.filter(F.col("score") >= DEFAULT.hotel_score_threshold)
                  .select(F.col("id").alias("id_a"), F.col("r_id").alias("id_b"),
                          "distance_m", "score"))


# -- scores and distances against stored links --------------------------------------

def trigram_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Similarity of a re-sent city name to the stored master of its key."""
    feed = city_messages(spark, root).select(
        "msg_seq", "supplier_name", utrim(F.col("id")).alias("sid"),
        normalize_name(F.col("city_name")).alias("key"))
    links = read_table(spark, root, "catalog_city_links").select(
        F.col("id").alias("link_id"), "supplier_name", F.col("supplier_city_id").alias("sid"),
        F.col("master_city_id").alias("master_id"))
    m = _catalog_cities(spark, root).select(F.col("id").alias("master_id"),
                                            F.col("normalized_name").alias("m_key"))
    j = feed.join(links, ["supplier_name", "sid"]).join(m, "master_id")
    a, b = trigram_array(F.col("key")), trigram_array(F.col("m_key"))
    return j.select("msg_seq", "link_id", "master_id", similarity(a, b).alias("similarity"),
                    passes(a, b, DEFAULT.similarity_pct).alias("passes"))


def _linked_pairs(spark, root):
    rows = valid_hotels(spark, root).select("msg_seq", "supplier_name", "supplier_hotel_id", "name",
                                            "street", "latitude", "longitude")
    links = read_table(spark, root, "catalog_hotel_links").select(
        F.col("id").alias("link_id"), "supplier_name", "supplier_hotel_id",
        F.col("name").alias("l_name"), F.col("master_hotel_id").alias("master_id"))
    return rows.join(links, ["supplier_name", "supplier_hotel_id"])


def _master_pairs(spark, root):
    m = _catalog_hotels(spark, root).select(
        F.col("id").alias("master_id"), F.col("name").alias("m_name"),
        F.col("street").alias("m_street"), F.col("latitude").alias("m_lat"),
        F.col("longitude").alias("m_lon"))
    return _linked_pairs(spark, root).join(m, "master_id")


def token_set_score(spark: SparkSession, root: str) -> DataFrame:
    """Token-set ratio of hotel names against stored names of the same key."""
    p = _linked_pairs(spark, root)
    distinct = p.select(F.lower("name").alias("a"), F.lower("l_name").alias("b")).dropDuplicates()
    scored = distinct.withColumn("score", token_set_udf(F.col("a"), F.col("b")))
    return (p.withColumn("a", F.lower("name")).withColumn("b", F.lower("l_name"))
             .join(scored, ["a", "b"]).select("msg_seq", "link_id", "score"))


def partial_score(spark: SparkSession, root: str) -> DataFrame:
    """Partial ratio of hotel streets against the stored master's street."""
    p = _master_pairs(spark, root).filter(
        (F.coalesce(F.length("street"), F.lit(0)) > 0) & (F.coalesce(F.length("m_street"), F.lit(0)) > 0))
    distinct = p.select(F.lower("street").alias("a"), F.lower("m_street").alias("b")).dropDuplicates()
    scored = distinct.withColumn("score", partial_udf(F.col("a"), F.col("b")))
    return (p.withColumn("a", F.lower("street")).withColumn("b", F.lower("m_street"))
             .join(scored, ["a", "b"]).select("msg_seq", "master_id", "score"))


def composite_score(spark: SparkSession, root: str) -> DataFrame:
    """Weighted name and street score against the stored master."""
    p = _master_pairs(spark, root)
    s = score_pairs(p, "name", "street", "m_name", "m_street")
    return s.select("msg_seq", "master_id", "name_score", "street_score", "score",
                    (F.col("score") >= DEFAULT.hotel_score_threshold).alias("matches"))


def _geo_master_pairs(spark, root):
    return _master_pairs(spark, root).filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & F.col("m_lat").isNotNull() & F.col("m_lon").isNotNull())


def haversine_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Haversine distance of a hotel's position from its stored master."""
    p = _geo_master_pairs(spark, root)
    d = haversine_m(F.col("latitude"), F.col("longitude"), F.col("m_lat"), F.col("m_lon"),
                    DEFAULT.haversine_earth_radius_m)
    return p.select("msg_seq", "master_id", d.alias("distance_m"))


def earth_distance(spark: SparkSession, root: str) -> DataFrame:
    """Chord-based great-circle distance from the stored master."""
    p = _geo_master_pairs(spark, root)
    d = earth_distance_m(F.col("latitude"), F.col("longitude"), F.col("m_lat"), F.col("m_lon"),
                         DEFAULT.search_earth_radius_m)
    return p.select("msg_seq", "master_id", d.alias("distance_m"),
                    (d <= DEFAULT.geo_radius_m).alias("within_radius"))


def earth_xyz_positions(spark: SparkSession, root: str) -> DataFrame:
    """Earth-centred x, y, z of every clean hotel position."""
    df = clean_hotels(hotel_messages(spark, root)).filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    x, y, z = earth_xyz(F.col("latitude"), F.col("longitude"), DEFAULT.search_earth_radius_m)
    return df.select("msg_seq", x.alias("x"), y.alias("y"), z.alias("z"))
