"""Position repair, majority values and learned matching against plain Python."""

import math
from collections import Counter, defaultdict

import pytest
from catalink.config import DEFAULT
from catalink.operators.nearby import count_within
from catalink.operators.positions import repaired
from catalink.plans import feed_jobs, learning_jobs
from catalink.sources.tables import new_run_dir, read_table

R = DEFAULT.search_earth_radius_m


def metres(a, b):
    def xyz(p):
        la, lo = map(math.radians, p)
        return R * math.cos(la) * math.cos(lo), R * math.cos(la) * math.sin(lo), R * math.sin(la)
    return 2 * R * math.asin(min(1.0, math.dist(xyz(a), xyz(b)) / (2 * R)))


def test_rows_are_counted_within_a_distance(spark):
    # A crowded place, its rim, both sides of the date line and a pole.
    places = [("a", 10 + i * 0.0007, 20 + j * 0.0009, 1 + (i * j) % 3) for i in range(-7, 8) for j in range(-7, 8)]
    places += [("b", 0.0, 179.9995, 2), ("b", 0.0, -179.9995, 5), ("c", 90.0, 0.0, 1), ("c", 89.999, 180.0, 4), ("a", 10.0, 20.0, 7)]
    points = spark.createDataFrame(places, "g string, latitude double, longitude double, n long")
    got = count_within(points.drop("n"), points, ["g"], 300.0, R, new_run_dir(spark, "t-near")).collect()
    assert len(got) == len({p[:3] for p in places})
    for r in got:
        assert r.near == sum(n for g, lat, lon, n in places if g == r.g and metres((lat, lon), (r.latitude, r.longitude)) <= 300)
    need = 60
    rough = count_within(points.selectExpr("g", "latitude", "longitude", f"{need}L as need"), points, ["g"], 300.0, R, new_run_dir(spark, "t-near"))
    exact = {r[:3]: r.near for r in got}
    assert all((r.near >= need) == (exact[r[:3]] >= need) for r in rough.collect())


def expected_repairs(rows):
    def fits(p):
        return p is not None and abs(p[0]) <= 90 and abs(p[1]) <= 180
    cities = defaultdict(Counter)
    for _, country, code, lat, lon in rows:
        if code is not None and lat is not None and lon is not None and fits((lat, lon)):
            cities[country, code][lat, lon] += 1

    def lies(city, p):
        held = cities.get(city)
        return fits(p) and bool(held) and 2 * sum(n for q, n in held.items() if metres(p, q) <= 20_000) >= sum(held.values())
    out = {}
    for seq, country, code, lat, lon in rows:
        if lat is None or lon is None:
            out[seq] = ("missing", None, None)
        elif (fits((lat, lon)) if code is None else lies((country, code), (lat, lon))):
            out[seq] = ("kept", lat, lon)
        elif code is not None and lies((country, code), (lon, lat)):
            out[seq] = ("exchanged", lon, lat)
        else:
            out[seq] = ("removed", None, None)
    return out


def test_positions_are_repaired_by_their_city(spark):
    rows = [(i, "IT", "ROM", 41.9 + i * 0.01, 12.5) for i in range(12)]
    rows += [(20, "IT", "ROM", 12.5, 41.93), (21, "IT", "ROM", 0.0, 0.0), (22, "IT", "ROM", None, 12.5), (23, "IT", "ROM", 95.0, 12.5),
             (24, "IT", None, 12.5, 41.9), (25, "IT", None, 12.5, 200.0), (26, "US", "ROM", 34.2, -85.1), (27, "US", "ROM", 12.5, 41.9),
             (28, "US", "LAX", -118.2, 34.0), (29, "US", "LAX", 34.0, -118.2), (30, "XX", "BAD", 100.0, 10.0), (31, "IT", "ROM", float("inf"), 1.0)]
    df = spark.createDataFrame(rows, "msg_seq long, country_code string, city_code string, latitude double, longitude double")
    got = {r.msg_seq: (r.action, r.latitude, r.longitude) for r in repaired(df, new_run_dir(spark, "t-repair")).collect()}
    assert got == expected_repairs(rows)
    assert {a for a, *_ in got.values()} == {"kept", "exchanged", "removed", "missing"}
    assert repaired(df.limit(0), new_run_dir(spark, "t-repair")).count() == 0


def test_the_feed_is_repaired_whole(spark, odd):
    got = {r.msg_seq: r for r in feed_jobs.repair_hotel_positions(spark, odd).collect()}
    valid = {r.msg_seq for r in feed_jobs.validate_hotels(spark, odd).filter("valid").select("msg_seq").collect()}
    assert set(got) == valid
    clean = {r.msg_seq: (r.country_code, r.city_code, r.latitude, r.longitude) for r in feed_jobs.clean_hotel_feed(spark, odd).collect()}
    ranged = [(s, *clean[s]) for s in valid]
    kept = {s: e for s, e in expected_repairs(ranged).items() if e[0] == "kept"}
    assert kept == {s: (r.action, r.latitude, r.longitude) for s, r in got.items() if r.action == "kept"}


@pytest.fixture(scope="module")
def learned(spark):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return root, learning_jobs.learned_hotel_match(spark, root).collect()


def test_learned_matching_beats_the_fixed_threshold(spark, learned):
    _, rows = learned
    assert min(Counter(r.is_match for r in rows).values()) >= 100
    wrong = sum((r.probability >= 0.5) != r.is_match for r in rows)
    assert wrong <= sum((r.score >= DEFAULT.hotel_score_threshold) != r.is_match for r in rows)
    assert abs(sum(r.probability - r.is_match for r in rows)) <= 0.05 * len(rows)


def test_nothing_is_learned_from_matches_alone(spark, odd):
    hotels, links = (read_table(spark, odd, f"catalog_hotel{t}") for t in ("s", "_links"))
    pairs = learning_jobs.link_pairs(links, hotels)
    assert learning_jobs.learn(pairs.filter("is_match"), new_run_dir(spark, "t-learn")) is None

    def code(text):
        return (text or "").strip().upper() or None
    here = Counter((h.country_code, code(h.city_code)) for h in hotels.collect() if code(h.city_code))
    assert pairs.count() == sum(here[r.country_code, code(r.city_code)] for r in links.collect())
