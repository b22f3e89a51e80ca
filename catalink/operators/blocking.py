"""Candidate generation by equi-joins on derived keys.

* :func:`similar_keys` - exact trigram-Jaccard similarity join. Sets that reach
  the threshold differ in few trigrams, at most ``d`` by their size. Dealt into
  ``d + 2`` parts by hash, they agree in two whole parts at least, so an
  equi-join on (block, two parts) finds every qualifying pair; a length filter
  and an integer verification follow. Nothing is approximate, and keys that only
  share common trigrams do not meet.
* :func:`radius_pairs` - exact distance join on an earth-centred cube grid
  whose cells are as wide as the radius; a chord is never longer than its
  arc, so a pair within the radius lies in neighbouring cells. Poles and the
  antimeridian need no special case.
* :func:`box_pairs` - the degree-box fallback on a latitude/longitude grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalink.functions.geo import earth_distance_m, earth_xyz
from catalink.functions.text import trigram_array


def _signed(keys: DataFrame, block: list[str], pct: int) -> DataFrame:
    """(block, key, n, sign) for every two parts of each key's trigrams."""
    def parts(n):
        return F.floor(n * (2 * (100 - pct)) / F.lit(100 + pct)).cast("int") + 2
    n = F.size("grams")
    # The larger set of a pair decides the number of parts, so a key is also dealt for all larger ones.
    dealt = keys.select(*block, "key", n.alias("n"), F.transform("grams", lambda g: F.xxhash64(g)).alias("hashes"),
                        F.explode(F.sequence(parts(n), parts(F.floor(n * 100 / F.lit(pct))))).alias("parts"))
    part = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.struct(
        i.alias("i"), F.xxhash64(F.filter("hashes", lambda h: F.pmod(h, F.col("parts")) == i)).alias("h")))
    dealt = dealt.select(*block, "key", "n", "parts", part.alias("part"))
    two = F.flatten(F.transform("part", lambda a: F.transform(
        F.filter("part", lambda b: b["i"] > a["i"]), lambda b: F.xxhash64(F.col("parts"), a["i"], b["i"], a["h"], b["h"]))))
    return dealt.select(*block, "key", "n", F.explode(two).alias("sign"))


def with_grams(df: DataFrame, key: str = "key") -> DataFrame:
    return df.withColumn("grams", trigram_array(F.col(key)))


def similar_keys(left: DataFrame, right: DataFrame | None, block: list[str], pct: int,
                 work: str | None = None) -> DataFrame:
    """Pairs of keys in the same block whose trigram similarity is >= pct %.

    ``left``/``right`` hold ``block`` columns and ``key``; duplicates are
    fine. With ``right=None`` the left keys are paired with each other
    (unordered pairs reported both ways, no self pairs). Returns block
    columns, ``key_l``, ``key_r``, ``shared``, ``union``, ``similarity``.
    Empty keys have no trigrams and pair with nothing. With ``work`` the
    distinct keys are written there once, since every step reads them.
    """
    def keys(df, name):
        k = with_grams(df.select(*block, "key").filter(F.col("key") != "").distinct())
        if work is None:
            return k
        path = f"{work}/{name}"
        k.write.mode("overwrite").parquet(path)
        return k.sparkSession.read.parquet(path)
    lk = keys(left, "keys_l")
    rk = lk if right is None else keys(right, "keys_r")
    lp = _signed(lk, block, pct)
    rp = lp if right is None else _signed(rk, block, pct)
    cand = (lp.alias("l").join(rp.alias("r"), [*block, "sign"])
              .select(*[F.col(f"l.{b}").alias(b) for b in block],
                      F.col("l.key").alias("key_l"), F.col("r.key").alias("key_r"),
                      F.col("l.n").alias("n_l"), F.col("r.n").alias("n_r")))
    if right is None:
        cand = cand.filter(F.col("key_l") != F.col("key_r"))
    cand = cand.dropDuplicates([*block, "key_l", "key_r"])
    # Jaccard <= min/max: drop pairs whose sizes alone rule them out.
    cand = cand.filter(F.least("n_l", "n_r") * F.lit(100) >= F.greatest("n_l", "n_r") * F.lit(pct))
    lg = lk.select(*block, F.col("key").alias("key_l"), F.col("grams").alias("g_l"))
    rg = rk.select(*block, F.col("key").alias("key_r"), F.col("grams").alias("g_r"))
    ver = (cand.join(lg, [*block, "key_l"]).join(rg, [*block, "key_r"])
               .withColumn("shared", F.size(F.array_intersect("g_l", "g_r")))
               .withColumn("union", F.col("n_l") + F.col("n_r") - F.col("shared"))
               .filter(F.col("shared") * F.lit(100) >= F.col("union") * F.lit(pct)))
    return ver.select(*block, "key_l", "key_r", "shared", "union",
                      (F.col("shared") / F.col("union")).alias("similarity"))


def in_blocks(df: DataFrame, group: list[str], key: list[str], size: int) -> DataFrame:
    """Rows of each group cut into blocks of about ``size``: ``own`` is a row's block, and the row is repeated
    for every block of its group as ``other``.

    Joining on group, ``own`` and ``other`` with the two exchanged meets all pairs of a group, each once per
    order, while no task holds more than two blocks.
    """
    blocks = df.groupBy(*group).agg(F.ceil(F.count("*") / size).alias("blocks"))
    return (df.join(blocks, group).withColumn("own", F.pmod(F.xxhash64(*key), F.col("blocks")))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks"))


def with_cells(df: DataFrame, lat: str, lon: str, size_m: float, radius: float) -> DataFrame:
    x, y, z = earth_xyz(F.col(lat), F.col(lon), radius)
    return (df.withColumn("_cx", F.floor(x / size_m))
              .withColumn("_cy", F.floor(y / size_m))
              .withColumn("_cz", F.floor(z / size_m)))


def neighbours():
    """The 27 cell offsets of a cube grid cell and its neighbours."""
    return F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz"))
                     for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)])


def radius_pairs(left: DataFrame, right: DataFrame, block: list[str], radius_m: float,
                 earth_radius: float, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """All (left, right) pairs of a block within ``radius_m`` (inclusive).

    Both inputs carry ``block`` columns and coordinates; right columns are
    returned with an ``r_`` prefix, and ``distance_m`` is added. The right
    side is replicated to its 27 neighbouring cells, the left side is not,
    so each pair is met exactly once.
    """
    lc = with_cells(left.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull()),
                    lat, lon, radius_m, earth_radius)
    rsel = right.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    rc = with_cells(rsel, lat, lon, radius_m, earth_radius)
    rc = (rc.select("*", F.explode(neighbours()).alias("_d"))
            .select(*[F.col(c).alias(f"r_{c}") for c in rsel.columns],
                    (F.col("_cx") + F.col("_d.dx")).alias("_cx"),
                    (F.col("_cy") + F.col("_d.dy")).alias("_cy"),
                    (F.col("_cz") + F.col("_d.dz")).alias("_cz")))
    keys = [F.col(f"l.{b}") == F.col(f"r.r_{b}") for b in block] + \
           [F.col(f"l.{c}") == F.col(f"r.{c}") for c in ("_cx", "_cy", "_cz")]
    joined = lc.alias("l").join(rc.alias("r"), keys)
    dist = earth_distance_m(F.col(f"l.{lat}"), F.col(f"l.{lon}"),
                            F.col(f"r.r_{lat}"), F.col(f"r.r_{lon}"), earth_radius)
    out = joined.select(*[F.col(f"l.{c}") for c in left.columns],
                        *[F.col(f"r.r_{c}") for c in rsel.columns],
                        dist.alias("distance_m"))
    return out.filter(F.col("distance_m") <= radius_m)


def box_pairs(left: DataFrame, right: DataFrame, block: list[str], half_deg: float,
              lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Pairs whose right point lies in the degree box of the left point,
    inclusive, with no cos(latitude) factor and no antimeridian wrap."""
    def cells(df):
        return (df.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull())
                  .withColumn("_bx", F.floor(F.col(lat) / half_deg))
                  .withColumn("_by", F.floor(F.col(lon) / half_deg)))
    lc = cells(left)
    rsel = right.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    d = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    rc = (cells(rsel).select("*", F.explode(d).alias("_d"))
          .select(*[F.col(c).alias(f"r_{c}") for c in rsel.columns],
                  (F.col("_bx") + F.col("_d.a")).alias("_bx"),
                  (F.col("_by") + F.col("_d.b")).alias("_by")))
    keys = [F.col(f"l.{b}") == F.col(f"r.r_{b}") for b in block] + \
           [F.col("l._bx") == F.col("r._bx"), F.col("l._by") == F.col("r._by")]
    j = lc.alias("l").join(rc.alias("r"), keys)
    inside = (F.col(f"r.r_{lat}").between(F.col(f"l.{lat}") - half_deg, F.col(f"l.{lat}") + half_deg)
              & F.col(f"r.r_{lon}").between(F.col(f"l.{lon}") - half_deg, F.col(f"l.{lon}") + half_deg))
    return j.filter(inside).select(*[F.col(f"l.{c}") for c in left.columns],
                                   *[F.col(f"r.r_{c}") for c in rsel.columns])


def box_half_degrees(radius_m: float, m_per_degree: float) -> float:
    return radius_m / m_per_degree

