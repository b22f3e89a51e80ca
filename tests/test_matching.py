"""Lookups and candidates in the stored catalog against plain loops."""

from collections import defaultdict

import pytest
import sequential as S
from catalink.functions.fuzzy import name_and_street_scores
from catalink.plans import match_jobs
from catalink.plans.inputs import valid_cities, valid_hotels
from catalink.sources.tables import read_table


@pytest.fixture(scope="module")
def data(spark, odd):
    hotels = valid_hotels(spark, odd).select("msg_seq", "key", "name", "street", "country_code", "city_code", "latitude", "longitude").collect()
    cities = valid_cities(spark, odd).select("msg_seq", "key", "country_code", "state_code").collect()
    by_country = {}
    for table in ("catalog_hotels", "catalog_cities"):
        by_country[table] = defaultdict(list)
        for m in read_table(spark, odd, table).collect():
            by_country[table][m.country_code].append(m)
    return hotels, cities, by_country["catalog_hotels"], by_country["catalog_cities"]


def test_city_lookups(spark, odd, data):
    _, cities, _, masters = data
    exact, by_state, fuzzy, known = {}, {}, {}, {}
    for r in cities:
        same = [m for m in masters[r.country_code] if m.normalized_name == r.key]
        if same:
            exact[r.msg_seq] = (min(m.id for m in same), len(same))
        same = [m for m in same if r.state_code is None or m.state_code == r.state_code]
        if same:
            by_state[r.msg_seq] = (min(m.id for m in same), len(same))
        if (r.country_code, r.key) not in known:
            near = [(-shared / union, m.id) for m in masters[r.country_code] for shared, union in [S.sim_parts(m.normalized_name, r.key)]
                    if union and 100 * shared >= 85 * union]
            known[r.country_code, r.key] = min(near, default=None)
        if known[r.country_code, r.key]:
            fuzzy[r.msg_seq] = known[r.country_code, r.key]
    assert {r[0]: tuple(r[1:]) for r in match_jobs.city_exact_match(spark, odd).collect()} == exact
    assert {r[0]: tuple(r[1:]) for r in match_jobs.city_exact_state(spark, odd).collect()} == by_state
    assert {r.msg_seq: (-r.similarity, r.catalog_id) for r in match_jobs.city_fuzzy_match(spark, odd).collect()} == fuzzy
    assert len(exact) > len(by_state) > 0 and len(fuzzy) > 0


def _ranked(r, pool):
    near = [(-shared / union, m.id) for m in pool for shared, union in [S.sim_parts(m.normalized_name, r.key)] if union and 100 * shared >= 85 * union]
    return {(r.msg_seq, i): (-less, rank) for rank, (less, i) in enumerate(sorted(near)[:10], 1)}


def test_hotel_candidates(spark, odd, data):
    hotels, _, masters, _ = data
    near, boxed, in_country, in_city, routed = {}, set(), {}, {}, {}
    d = 300 / 111000
    for r in hotels:
        pool = masters[r.country_code]
        if r.latitude is not None and r.longitude is not None:
            for m in pool:
                if m.latitude is None or m.longitude is None:
                    continue
                if abs(m.latitude - r.latitude) < 0.01 or abs(r.latitude) > 80:
                    metres = S.earth_distance(r.latitude, r.longitude, m.latitude, m.longitude)
                    if metres <= 300:
                        near[r.msg_seq, m.id] = metres
                        routed[r.msg_seq, m.id] = "geo"
                if r.latitude - d <= m.latitude <= r.latitude + d and r.longitude - d <= m.longitude <= r.longitude + d:
                    boxed.add((r.msg_seq, m.id))
            continue
        named = _ranked(r, pool)
        in_country |= named
        if r.city_code:
            named = _ranked(r, [m for m in pool if m.city_code == r.city_code.upper()])
            in_city |= named
        routed |= dict.fromkeys(named, "name")

    def pairs(df):
        return {(r.msg_seq, r.catalog_id): r for r in df.collect()}
    got = pairs(match_jobs.geo_candidates(spark, odd))
    assert set(got) == set(near) and all(abs(r.distance_m - near[k]) < 1e-3 for k, r in got.items())
    assert set(pairs(match_jobs.bbox_candidates(spark, odd))) == boxed
    for job, expected in ((match_jobs.name_candidates_country, in_country), (match_jobs.name_candidates_city, in_city)):
        assert {k: (r.similarity, r.rank) for k, r in pairs(job(spark, odd)).items()} == expected
    assert {k: r.path for k, r in pairs(match_jobs.candidate_routing(spark, odd)).items()} == routed
    assert near and in_country

    rows, stored = {r.msg_seq: r for r in hotels}, {m.id: m for pool in masters.values() for m in pool}
    best, known = {}, {}
    for seq, i in routed:
        texts = (rows[seq].name, rows[seq].street, stored[i].name, stored[i].street)
        if texts not in known:
            name, street = name_and_street_scores(*texts)
            known[texts] = 0.7 * name + 0.3 * street
        best[seq] = min(best.get(seq, (1, 0)), (-known[texts], i))
    got = {r.msg_seq: r for r in match_jobs.best_candidate(spark, odd).collect()}
    assert {s: (-r.score, r.catalog_id) for s, r in got.items()} == best
    assert all(r.accepted == (r.score >= 72) and (r.confidence_score > 0) == r.accepted for r in got.values())
