"""Cleaning, parsing and validation jobs against plain Python, on feeds with odd rows."""

from collections import Counter

import plain as P
import pytest
from catalink.plans import feed_jobs
from catalink.sources.tables import read_table


@pytest.fixture(scope="module")
def feeds(spark, odd):
    return {e: {r.msg_seq: r.asDict() for r in read_table(spark, odd, f"{e}_feed_raw").collect()} for e in ("city", "hotel")}


def keyed(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def clean_hotels(feeds):
    return {s: r for s, r in feeds["hotel"].items() if P.hotel(r) is not None}


def test_markers_and_mandatory_columns(spark, odd, feeds):
    columns = [c for c in feed_jobs.CITY_COLUMNS]
    assert keyed(feed_jobs.clean_nulls(spark, odd)) == {s: tuple(P.value(r[c]) for c in columns) for s, r in feeds["city"].items()}
    assert keyed(feed_jobs.clean_mandatory(spark, odd)) == {
        s: (P.value(r["city_name"]), P.value(r["country_code"])) for s, r in feeds["city"].items() if P.city(r) is not None}
    first = sorted(s for s, r in feeds["city"].items() if P.city(r) is not None)[:50]
    assert sorted(keyed(feed_jobs.feed_limit(spark, odd, 50))) == first


def test_addresses(spark, odd, feeds):
    parsed = {s: P.address(P.value(r["address"])) for s, r in feeds["hotel"].items()}
    assert keyed(feed_jobs.parse_address(spark, odd)) == {s: (state, sorted(found)) for s, (state, found) in parsed.items()}
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}

    def kind(text):
        read, found = (False, None) if text is None else P.whole(text)
        return kinds.get(type(found), "number") if read else None
    assert keyed(feed_jobs.parse_strict(spark, odd)) == {s: (kind(P.value(r["address"])),) for s, r in feeds["hotel"].items()}
    kept = clean_hotels(feeds)
    got = keyed(feed_jobs.extract_address(spark, odd))
    assert set(got) == set(kept)
    for s, values in got.items():
        for name, found in zip(("street", "postal_code", "phone_number", "email"), values):
            stored = parsed[s][1].get(name)
            if stored is None or isinstance(stored, str):
                assert found == P.value(stored)


def test_coordinates(spark, odd, feeds):
    expected, gaps = {}, {}
    for s, r in clean_hotels(feeds).items():
        found = P.address(P.value(r["address"]))[1]
        (lat, lat_state), (lon, lon_state) = P.coordinate(found, "latitude", 90), P.coordinate(found, "longitude", 180)
        expected[s] = (lat, lon, lat_state, lon_state)
        gaps.setdefault(r["supplier_name"], Counter())[lat is None or lon is None] += 1
    assert keyed(feed_jobs.valid_coords(spark, odd)) == expected
    assert keyed(feed_jobs.coord_gaps(spark, odd)) == {n: (c.total(), c[True], c[True] / c.total()) for n, c in gaps.items()}


def test_supplier_keys_fall_back_to_the_row_id(spark, odd, feeds):
    def key(row):
        own, other = P.value(row["supplier_hotel_id"]), P.value(row["id"])
        return (own, "supplier_hotel_id") if own is not None else (other, "none" if other is None else "id")
    assert keyed(feed_jobs.column_fallback(spark, odd)) == {s: key(r) for s, r in feeds["hotel"].items()}


def test_numbers_of_suppliers(spark, odd, feeds):
    got = {(r.entity, r.msg_seq): r.supplier_id for r in feed_jobs.safe_int(spark, odd).collect()}
    assert got == {(e, s): P.whole_number(r["supplier_id"])[0] for e in feeds for s, r in feeds[e].items()}

    def stars(text):
        return float(text) if text and P.NUMBER.fullmatch(text) else None
    assert {s: v[-1] for s, v in keyed(feed_jobs.stars_numeric(spark, odd)).items()} == {
        s: stars(P.value(r["stars"])) for s, r in feeds["hotel"].items()}


def test_record_rules(spark, odd, feeds):
    cities = {s: (*row[:-1], not row[-1], row[-1]) for s, r in feeds["city"].items() if (row := P.city(r))}
    assert keyed(feed_jobs.validate_cities(spark, odd)) == cities
    hotels = {s: (*row[:-1], not row[-1], row[-1]) for s, r in feeds["hotel"].items() if (row := P.hotel(r))}
    assert keyed(feed_jobs.validate_hotels(spark, odd)) == hotels
    assert any(not row[-2] for row in hotels.values()) and any(not row[-2] for row in cities.values())
    assert keyed(feed_jobs.validate_stars(spark, odd)) == {s: (row[8], 0 <= row[8] <= 7) for s, row in hotels.items() if row[8] is not None}
    wide = {"supplier_city_id_len": "id", "city_code_len": "city_code", "state_len": "state_code", "zone_len": "zone_code",
            "hotel_type_len": "type", "supplier_hotel_id_len": "supplier_hotel_id"}
    expected = {(e, s): sorted(wide[x] for x in row[-1] if x in wide) for e, rows in (("city", cities), ("hotel", hotels)) for s, row in rows.items()}
    assert {(r.entity, r.msg_seq): r.columns for r in feed_jobs.validate_widths(spark, odd).collect()} == {k: v for k, v in expected.items() if v}
