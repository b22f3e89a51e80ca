"""What suppliers say about places, and audits of hotel matching, against plain Python on tables with odd rows."""

from collections import defaultdict

import pytest

import sequential as S
from catalink.functions.fuzzy import name_and_street_scores
from catalink.plans import match_jobs, supplier_jobs
from catalink.plans.inputs import valid_hotels
from catalink.sources.tables import read_table


@pytest.fixture(scope="module")
def hotels(spark, odd):
    """Valid hotel messages in order."""
    return sorted(valid_hotels(spark, odd).collect(), key=lambda r: r.msg_seq)


@pytest.fixture(scope="module")
def links(spark, odd):
    return sorted(read_table(spark, odd, "catalog_hotel_links").collect(), key=lambda r: r.id)


@pytest.mark.parametrize("block_keys", [2, 1000])
def test_crosswalk_pairs_all_keys_of_a_place(spark, odd, links, block_keys):
    got = [tuple(r) for r in supplier_jobs.supplier_crosswalk(spark, odd, block_keys).collect()]
    keys = defaultdict(set)
    for entity, rows in (("city", read_table(spark, odd, "catalog_city_links").collect()), ("hotel", links)):
        for r in rows:
            if r[f"supplier_{entity}_id"]:
                keys[entity, r[f"master_{entity}_id"]].add((r.supplier_name, r[f"supplier_{entity}_id"]))
    assert len(got) == len(set(got))
    assert set(got) == {(*place, *a, *b) for place, own in keys.items() for a in own for b in own if a != b}


def _score(a, b):
    name, street = name_and_street_scores(a.name, a.street, b.name, b.street)
    return 0.7 * name + 0.3 * street


def test_changes_of_stored_supplier_hotels(spark, odd, hotels, links):
    got = {r.link_id: r for r in supplier_jobs.supplier_hotel_changes(spark, odd).collect()}
    latest = {(r.supplier_name, r.supplier_hotel_id): r for r in hotels if r.supplier_hotel_id}
    masters = {m.id: m for m in read_table(spark, odd, "catalog_hotels").collect()}
    expected = {r.id: (r, latest[r.supplier_name, r.supplier_hotel_id]) for r in links if (r.supplier_name, r.supplier_hotel_id) in latest}
    assert got.keys() == expected.keys() and got
    for i, (old, new) in expected.items():
        compared = ("city_code", "country_code", "hotel_type", "name", "stars", "state_code", "zone_code")
        assert (got[i].msg_seq, got[i].changed) == (new.msg_seq, [c for c in compared if old[c] != new[c]])
        m = masters.get(old.master_hotel_id)
        if m is None:
            assert got[i].score is got[i].distance_m is got[i].fits is None
            continue
        places = (new.latitude, new.longitude, m.latitude, m.longitude)
        far = None if None in places else S.earth_distance(*places)
        assert got[i].score == pytest.approx(_score(new, m))
        assert got[i].distance_m == (None if far is None else pytest.approx(far, abs=0.01))
        assert got[i].fits == (_score(new, m) >= 72 and (far is None or far <= 300))


def test_history_of_supplier_hotels(spark, odd, hotels):
    got = defaultdict(list)
    for r in supplier_jobs.supplier_hotel_history(spark, odd).collect():
        got[r.supplier_name, r.supplier_hotel_id].append(tuple(r)[2:])
    times = {f.file_id: f.extracted_at for f in read_table(spark, odd, "feed_files").collect()}
    by_hotel = defaultdict(dict)
    for r in hotels:
        if r.supplier_hotel_id and r.file_id in times:
            by_hotel[r.supplier_name, r.supplier_hotel_id][times[r.file_id]] = (r.msg_seq, r.name, r.city_code, r.country_code, r.stars,
                                                                               r.hotel_type, r.latitude, r.longitude, r.street)
    assert got.keys() == by_hotel.keys()
    for key, messages in by_hotel.items():
        versions = []
        for at, row in sorted(messages.items()):
            if not versions or versions[-1][1][1:] != row[1:]:
                versions.append((at, row))
        ends = [at for at, _ in versions[1:]] + [None]
        assert sorted(got[key]) == [(at, end, *row) for (at, row), end in zip(versions, ends)]


def test_threshold_report_counts_right_matches(spark, odd, hotels, links):
    truth = {}
    for r in links:
        if r.supplier_hotel_id:
            truth.setdefault((r.supplier_name, r.supplier_hotel_id), r.master_hotel_id)
    labelled = {r.msg_seq: truth[r.supplier_name, r.supplier_hotel_id] for r in hotels if (r.supplier_name, r.supplier_hotel_id) in truth}
    best = {r.msg_seq: r for r in match_jobs.best_candidate(spark, odd).collect() if r.msg_seq in labelled}
    rows = match_jobs.match_threshold_report(spark, odd).collect()
    assert sorted(r.threshold for r in rows) == list(range(50, 101))
    for r in rows:
        accepted = [b for b in best.values() if b.score >= r.threshold]
        correct = sum(b.catalog_id == labelled[b.msg_seq] for b in accepted)
        assert (r.labelled, r.accepted, r.correct) == (len(labelled), len(accepted), correct)
        assert r.precision == (correct / len(accepted) if accepted else None) and r.recall == correct / len(labelled)


def test_audit_follows_decisions_in_each_cell(spark, small, monkeypatch):
    monkeypatch.setattr(match_jobs, "BLOCK_CLASSES", 3)
    cells = defaultdict(dict)
    rows = defaultdict(int)
    for r in sorted(valid_hotels(spark, small).collect(), key=lambda r: r.msg_seq):
        if r.latitude is not None and r.longitude is not None:
            cell = (r.country_code, int(r.latitude * 1000 // 1), int(r.longitude * 1000 // 1))
            cells[cell].setdefault((r.name.lower(), r.street and r.street.lower()), r)
            rows[cell] += 1
    expected = {}
    for cell, classes in cells.items():
        levels = []  # (row, founds, level), in order
        for r in classes.values():
            met = [x for x in levels if _score(r, x[0]) >= 72]
            founders = [level for _, founds, level in met if founds]
            levels.append((r, not founders, min(founders) if founders else 1 + max((level for *_, level in met), default=0)))
        expected[cell] = (rows[cell], len(classes), max(level for *_, level in levels))
    got = {(r.country_code, r.cell_lat, r.cell_lon): (r.rows, r.classes, r.rounds) for r in match_jobs.hotel_resolve_audit(spark, small).collect()}
    assert got == expected
