"""Loads append to a lasting catalog."""

import threading

import pytest
from pyspark.sql import functions as F

from catalink.operators.rounds import side_by_side
from catalink.sources.snapshots import CatalogStore
from catalink.sources.tables import  new_run_dir


def _cities(store):
    """Masters and supplier rows without their ids."""
    masters, links = store.read("catalog_cities"), store.read("catalog_city_links")
    m = masters.selectExpr("id as master_city_id", "normalized_name", "country_code as m_country", "created_at as founded")
    return (sorted(map(str, masters.drop("id").collect())),
            sorted(map(str, links.drop("id").join(m, "master_city_id").drop("master_city_id").collect())))


def test_independent_steps_run_at_the_same_time(spark):
    met = threading.Barrier(2, timeout=60)

    def rows(n):
        met.wait()
        return spark.range(n).count()
    assert side_by_side(spark, lambda: rows(2), lambda: rows(3)) == [2, 3]


def test_a_version_needs_all_its_tables(spark):
    store = CatalogStore(spark, new_run_dir(spark, "t-catalog"))
    with pytest.raises(Exception, match="unreadable"):
        store.publish({"good": spark.range(3), "bad": spark.range(3).select(F.raise_error(F.lit("unreadable")).cast("int").alias("x"))})
    assert store.current() is None
    store.publish({"good": spark.range(3), "more": spark.range(4)})
    assert (store.read("good").count(), store.read("more").count()) == (3, 4)
