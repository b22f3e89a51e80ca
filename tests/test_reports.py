"""Reports and feed jobs against brute-force pandas versions."""

import duckdb
import pytest
from catalink.plans import feed_jobs, oracle, report_jobs


def _duck(root):
    con = duckdb.connect()
    for t in ("catalog_cities", "catalog_city_links", "catalog_hotels", "catalog_hotel_links",
              "city_feed_raw", "hotel_feed_raw"):
        con.execute(f"create view {t} as select * from '{root}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", ["supplier_counts_city", "duplicate_cities", "list_cities_country",
                                  "catalog_stats", "redelivered_messages"])
def test_against_reference_sql(spark, sf001, name):
    jobs = {**{k: getattr(report_jobs, k) for k in dir(report_jobs)},
            "redelivered_messages": feed_jobs.redelivered_messages}
    got = sorted(tuple(r) for r in jobs[name](spark, sf001).collect())
    exp = sorted(tuple(r) for r in _duck(sf001).execute(oracle.SQL[name]).fetchall())
    assert got == exp


def test_paging(spark, sf001):
    full = report_jobs.list_cities_page(spark, sf001, limit=500).collect()
    p2 = report_jobs.list_cities_page(spark, sf001, skip=10, limit=10).collect()
    assert [r.id for r in p2] == [r.id for r in full][10:20]
    assert all(r.total == len(full) for r in p2)


def test_cleaning_laws(spark, odd):
    c = {r.entity: r for r in feed_jobs.clean_counters(spark, odd).collect()}
    assert c["city"].dropped + c["city"].clean == c["city"].loaded
    q = feed_jobs.feed_quarantine(spark, odd)
    assert q.count() == q.select("msg_seq").distinct().count()
    t = feed_jobs.clean_trim(spark, odd).collect()
    assert all(v is None or v == v.strip() for r in t for v in r[1:])
