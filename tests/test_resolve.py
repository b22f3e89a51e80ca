"""Parallel resolving equals the one-row-at-a-time loop."""

import random

import pytest
from pyspark.sql import functions as F

from catalink.config import DEFAULT, STRICT
from catalink.operators import resolve_cities as rc

import sequential as S


def _scratch(spark, name):
    from catalink.sources.tables import new_run_dir
    return new_run_dir(spark, name)


def _city_df(spark, rows):
    return spark.createDataFrame(rows, "ord bigint, key string, state_code string, country_code string")


def _random_city_feed(seed, n=120):
    rnd = random.Random(seed)
    base = ["sanfranciscodelosromos", "springfieldcentral", "alexandria", "newportbeachharbour",
            "saintpetersburgport", "springfield"]
    rows = []
    for i in range(n):
        k = rnd.choice(base)
        if rnd.random() < 0.4 and len(k) > 3:
            j = rnd.randrange(len(k))
            k = k[:j] + k[j + 1:]
        if rnd.random() < 0.1:
            k = ""
        rows.append((i * 10 + rnd.randint(0, 5), k, rnd.choice([None, "CA", "NY"]), rnd.choice(["US", "DE"])))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_cities_equal_sequential(spark, seed):
    rows = _random_city_feed(seed)
    got = rc.resolve(_city_df(spark, rows), None, _scratch(spark, "t-city"), DEFAULT).collect()
    exp = S.resolve_cities(rows)
    assert len(got) == len(rows)
    for r in got:
        e = exp[r.ord]
        assert (r.founder_ord, r.is_new) == (e[0], e[1])
        assert abs(r.confidence_score - e[2]) < 1e-9


def test_cities_strict_and_stored(spark):
    rows = _random_city_feed(11)
    stored = [(-1000 + i, k, s, c) for i, (k, s, c) in
              enumerate([("springfield", "CA", "US"), ("", None, "DE"), ("alexandria", None, "US")])]
    got = rc.resolve(_city_df(spark, rows), _city_df(spark, stored), _scratch(spark, "t-city2"),
                     STRICT).collect()
    exp = S.resolve_cities(rows, stored, strict=True, never_match_empty=True)
    for r in got:
        e = exp[r.ord]
        assert (r.founder_ord, r.is_new) == (e[0], e[1])
        assert abs(r.confidence_score - e[2]) < 1e-9


def test_state_rules(spark):
    # Same key, different states: one master by default, two in strict mode.
    rows = [(1, "springfield", "IL", "US"), (2, "springfield", "MA", "US")]
    d = {r.ord: r for r in rc.resolve(_city_df(spark, rows), None, _scratch(spark, "t3"), DEFAULT).collect()}
    assert d[2].founder_ord == 1 and d[2].confidence_score == 100.0
    s = {r.ord: r for r in rc.resolve(_city_df(spark, rows), None, _scratch(spark, "t4"), STRICT).collect()}
    assert s[2].is_new


HOTEL_DDL = ("ord bigint, country_code string, key string, name string, street string, "
             "latitude double, longitude double, city_code string")


def _hotel_feed(seed, n=150):
    """Made-up hotels: a crowded place, a name-only path with many similar
    names (top-10 cut) and scattered rows."""
    rnd = random.Random(seed)
    names = ["Grand Solmere Resort", "GRAND SOLMERE RESORT AND CASINO", "Grand Solmère Resort",
             "Harbour View Inn", "Harbor View Inn", "The Ritz-Carlton", "Ritz Carlton", "Marriott",
             "Holiday Inn", "   ", "東京ホテル"]
    streets = ["120 Main Way", "120 main way, lake", None, "", "5 Harbour Rd"]
    out = []
    for i in range(n):
        name = rnd.choice(names)
        key = S_key(name)
        geo = rnd.random() < 0.6
        lat = 10.0 + rnd.uniform(-0.002, 0.002) if geo else None
        lon = 20.0 + rnd.uniform(-0.002, 0.002) if geo else None
        if geo and rnd.random() < 0.2:
            lat, lon = 89.9999, rnd.choice([179.9999, -179.9999])
        out.append(dict(ord=i * 3 + 1, key=key, name=name, street=rnd.choice(streets), lat=lat, lon=lon,
                        city_code=rnd.choice([None, "PAR", "LON"]), country=rnd.choice(["FR", "FR", "GB"])))
    return out


def S_key(name):
    from catalink.functions.text import match_key
    return match_key(name)


def _hotel_df(spark, rows):
    return spark.createDataFrame(
        [(r["ord"], r["country"], r["key"], r["name"], r["street"], r["lat"], r["lon"], r["city_code"])
         for r in rows], HOTEL_DDL)


def test_city_feed_equals_sequential(spark, sf001):
    from catalink.plans.city_jobs import city_rows
    rows = city_rows(spark, sf001).select("ord", "key", "state_code", "country_code")
    got = rc.resolve(rows, None, _scratch(spark, "t-feed"), DEFAULT).collect()
    exp = S.resolve_cities([tuple(r) for r in rows.collect()])
    assert len(got) == len(exp) > 1000
    assert all((r.founder_ord, r.is_new) == exp[r.ord][:2] for r in got)
    assert sum(r.is_new for r in got) < len(got)
    assert F is not None
