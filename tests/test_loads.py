"""Loads by way of files, in parts and listed afterwards agree with plain loads."""

import pytest

from catalink.operators import clean
from catalink.plans import load_jobs
from catalink.sources.snapshots import CatalogStore
from catalink.sources.tables import  new_run_dir

OUTCOME = ["msg_seq", "founder_seq", "is_new", "confidence_score", "stored"]


@pytest.fixture(scope="module")
def plain(spark, small):
    """The catalog that a load of both feeds publishes."""
    return CatalogStore(spark, f"{load_jobs.full_hotel_load(spark, small, 't-plain')['work']}/catalog")


def test_load_from_clean_files_equals_the_load(spark, small, plain):
    work = new_run_dir(spark, "t-files")
    load_jobs.write_clean_files(spark, small, f"{work}/clean")
    got = load_jobs.load_clean_files(spark, f"{work}/clean", work)
    for entity in ("city", "hotel"):
        assert sorted(got.filter(got.entity == entity).select(OUTCOME).collect()) == sorted(plain.read(f"{entity}_result").select(OUTCOME).collect())
    counts = {r.entity: (r.new, r.matched, r.errors) for r in CatalogStore(spark, f"{work}/catalog").read("load_counts").collect()}
    assert counts == {r.entity: (r.new, r.matched, r.errors) for r in plain.read("load_counts").collect()}
    assert counts["total"] == tuple(a + b for a, b in zip(counts["city"], counts["hotel"]))
