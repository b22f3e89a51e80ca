"""Order-exact city resolving.

Row *r* (in ``ord`` order) matches, among masters founded by earlier rows of
its country: (1) a master with its key and, when r has a state, its state
(confidence 100); else (2) the most trigram-similar master at >= 85 %
(confidence 100 x similarity); else r founds a master. Masters keep the
attributes of their founding row, so whether a row founds depends on rows
only, and the job splits into:

1. **key collapse** - only the first row of a (country, key) can found: a
   later one is blocked by that row or by whatever blocked it. Rows become
   key nodes (with state in strict mode).
2. **edges** between similar key nodes, from an exact prefix-filtered
   similarity join over distinct keys.
3. **leader rounds** over the nodes (:mod:`catalink.operators.rounds`).
4. **assignment**: each row joins the founders of similar keys that precede
   it and keeps the best one.

Stored masters of an existing catalog enter as founders ordered before every
feed row, so an incremental load is the same job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.config import DEFAULT, MatchConfig
from catalink.operators import rounds
from catalink.operators.blocking import similar_keys

# Stored masters are ordered before every feed row by their id.
STORED_OFFSET = -(1 << 62)


def stored_ord(id_col):
    return id_col + F.lit(STORED_OFFSET)


def _state_ok(target_state, founder_state):
    """A founder is in scope when the target has no state or the same state."""
    return target_state.isNull() | (target_state == founder_state)


def resolve(rows: DataFrame, stored: DataFrame | None, work: str,
            cfg: MatchConfig = DEFAULT) -> DataFrame:
    """Resolve city rows.

    ``rows``: ``ord`` (unique long, arrival order), ``key``, ``state_code``
    (upper-cased, null when empty), ``country_code``. ``stored``: stored
    masters with ``ord`` (before all rows), ``key``, ``state_code``,
    ``country_code``; or None. Returns ``ord``, ``founder_ord``, ``is_new``,
    ``confidence_score`` per row.
    """
    spark = rows.sparkSession
    strict = cfg.strict
    never_match_empty = cfg.empty_key == "never_match"
    rows = rounds._save(rows.select("ord", "key", "state_code", "country_code"), f"{work}/rows")
    has_stored = stored is not None
    if not has_stored:
        stored = spark.createDataFrame([], rows.schema)
    stored = stored.select("ord", "key", "state_code", "country_code")

    nonempty = rows.filter(F.col("key") != "")
    empty = rows.filter(F.col("key") == "")

    # -- nodes ------------------------------------------------------------------
    group = ["country_code", "key", "state_code"] if strict else ["country_code", "key"]
    first = F.min_by(F.struct("ord", "state_code"), F.col("ord"))
    ne_nodes = (nonempty.groupBy(*group).agg(first.alias("f"))
                .select(F.col("f.ord").alias("node"), "country_code", "key",
                        F.col("f.state_code").alias("state_code"), F.lit(False).alias("fixed")))
    st_nodes = stored.select(F.col("ord").alias("node"), "country_code", "key", "state_code",
                             F.lit(True).alias("fixed"))
    all_ne = ne_nodes.unionByName(st_nodes.filter(F.col("key") != ""))

    # -- edges into feed nodes; pairs are (feed key, any key) ----------------------
    pairs = similar_keys(ne_nodes, all_ne if has_stored else None, ["country_code"], cfg.similarity_pct, work)
    pairs = pairs.filter(F.col("key_l") != F.col("key_r"))
    ident = (ne_nodes.select("country_code", "key").distinct()
             .select("country_code", F.col("key").alias("key_l"), F.col("key").alias("key_r"),
                     F.lit(1.0).alias("similarity")))
    pairs = pairs.select("country_code", "key_l", "key_r", "similarity").unionByName(ident)
    pairs = rounds._save(pairs, f"{work}/key_pairs")
    a = all_ne.select(F.col("node").alias("src"), "country_code", F.col("key").alias("key_r"),
                      F.col("state_code").alias("s_state"))
    b = all_ne.filter(~F.col("fixed")).select(
        F.col("node").alias("dst"), "country_code", F.col("key").alias("key_l"),
        F.col("state_code").alias("d_state"))
    edges = (b.join(pairs, ["country_code", "key_l"]).join(a, ["country_code", "key_r"])
              .filter(F.col("src") < F.col("dst")))
    if strict:
        edges = edges.filter(_state_ok(F.col("d_state"), F.col("s_state")))
    edges = edges.select("src", "dst")

    # -- empty keys: exact matches only, scoped by state -------------------------
    if never_match_empty:
        em_nodes = None
    else:
        em_feed = (empty.groupBy("country_code", "state_code").agg(F.min("ord").alias("node"))
                   .withColumn("fixed", F.lit(False)))
        em_stored = (stored.filter(F.col("key") == "")
                     .select(F.col("ord").alias("node"), "country_code", "state_code",
                             F.lit(True).alias("fixed")))
        em_nodes = em_feed.unionByName(em_stored)
        ea = em_nodes.select(F.col("node").alias("src"), "country_code",
                             F.col("state_code").alias("s_state"))
        eb = em_nodes.filter(~F.col("fixed")).select(F.col("node").alias("dst"), "country_code",
                                                     F.col("state_code").alias("d_state"))
        em_edges = (ea.join(eb, "country_code")
                      .filter((F.col("src") < F.col("dst")) & _state_ok(F.col("d_state"), F.col("s_state")))
                      .select("src", "dst"))
        edges = edges.unionByName(em_edges)

    nodes = all_ne.select("node", "fixed")
    if em_nodes is not None:
        nodes = nodes.unionByName(em_nodes.select("node", "fixed"))
    decided = rounds.leaders(nodes, edges, f"{work}/rounds")
    founders = rounds._save(decided.filter("founder").select(F.col("node").alias("f_ord")),
                            f"{work}/founders")

    # -- assignment ------------------------------------------------------------------
    master = all_ne.select(F.col("node").alias("f_ord"), "country_code",
                           F.col("key").alias("key_r"), F.col("state_code").alias("f_state"))
    ne_founders = master.join(founders, "f_ord", "left_semi")
    r = nonempty.select("ord", "country_code", F.col("key").alias("key_l"), "state_code")
    cand = (r.join(pairs, ["country_code", "key_l"])
             .join(ne_founders, ["country_code", "key_r"])
             .filter(F.col("f_ord") < F.col("ord")))
    if strict:
        cand = cand.filter(_state_ok(F.col("state_code"), F.col("f_state")))
    exact = (F.col("key_l") == F.col("key_r")) & _state_ok(F.col("state_code"), F.col("f_state"))
    cand = cand.withColumn("exact", exact)
    rank = F.struct(F.when(F.col("exact"), 0).otherwise(1), -F.col("similarity"), F.col("f_ord"))
    best = (cand.groupBy("ord")
                .agg(F.min_by(F.struct("f_ord", "exact", "similarity"), rank).alias("b"))
                .select("ord", F.col("b.f_ord").alias("m_ord"),
                        F.when(F.col("b.exact"), F.lit(100.0))
                         .otherwise(F.bround(F.col("b.similarity") * 100, 2)).alias("m_conf")))
    ne_out = (nonempty.select("ord").join(best, "ord", "left")
              .join(founders.withColumnRenamed("f_ord", "ord").withColumn("is_f", F.lit(True)),
                    "ord", "left"))
    ne_out = _finish(ne_out)

    if never_match_empty:
        em_out = empty.select("ord", F.col("ord").alias("founder_ord"), F.lit(True).alias("is_new"),
                              F.lit(0.0).alias("confidence_score"))
    else:
        em_master = (em_nodes.join(founders.withColumnRenamed("f_ord", "node"), "node", "left_semi")
                     .select(F.col("node").alias("f_ord"), "country_code",
                             F.col("state_code").alias("f_state")))
        ecand = (empty.select("ord", "country_code", "state_code").join(em_master, "country_code")
                 .filter((F.col("f_ord") < F.col("ord")) & _state_ok(F.col("state_code"), F.col("f_state"))))
        ebest = (ecand.groupBy("ord").agg(F.min("f_ord").alias("m_ord"))
                 .withColumn("m_conf", F.lit(100.0)))
        em_out = (empty.select("ord").join(ebest, "ord", "left")
                  .join(founders.withColumnRenamed("f_ord", "ord").withColumn("is_f", F.lit(True)),
                        "ord", "left"))
        em_out = _finish(em_out)
    return ne_out.unionByName(em_out)


def _finish(df: DataFrame) -> DataFrame:
    founder = F.coalesce(F.col("is_f"), F.lit(False)) & F.col("m_ord").isNull()
    return df.select(
        "ord",
        F.when(founder, F.col("ord")).otherwise(F.col("m_ord")).alias("founder_ord"),
        founder.alias("is_new"),
        F.when(founder, F.lit(0.0)).otherwise(F.col("m_conf")).alias("confidence_score"))
