"""Column functions on small rows built by the test, odd values included."""

from pyspark.sql import functions as F

from catalink.functions import jsonx
from catalink.functions.geo import earth_distance_m, haversine_m
from catalink.functions.numbers import decimal_double, truncated_long
from catalink.functions.text import match_key, normalize_name, null_marker, passes, similarity, trigram_array, utrim


def test_trim_and_markers(spark):
    df = spark.createDataFrame([("　 a b \t",), ("\x1c x \x1f",), ("  ",), ("N/A",), ("na",),
                                (None,), ("Nan ",)], "s string")
    got = df.select(utrim("s").alias("t"), null_marker("s", ("n/a", "null", "none", "na", "", "nan"))
                    .alias("n")).collect()
    assert [r.t for r in got] == ["a b", "x", "", "N/A", "na", None, "Nan"]
    assert [r.n for r in got] == ["a b", "x", None, None, None, None, None]


def test_keys_and_trigrams(spark):
    df = spark.createDataFrame([("São Paulo",), (None,), ("東京",), ("ﬁrenze",), ("abc",)], "s string")
    rows = df.select(normalize_name(F.col("s")).alias("k")).select(
        "k", trigram_array(F.col("k")).alias("g")).collect()
    assert [r.k for r in rows] == ["saopaulo", "", "", "firenze", "abc"]
    assert rows[1].g == []
    assert rows[4].g == sorted(["  a", " ab", "abc", "bc "])


def test_keys_of_other_scripts_need_no_python_step(spark, capsys):
    # Names made up for the test: letters that stand for one or several ASCII ones, and some that stand for none.
    names = ["Hôtel Zürich", "ﬁne ½ Ǆ", "Ｈｏｔｅｌ ㎏ 🆐 𝐀", "Москва 7", "İK", "", None]
    keys = spark.createDataFrame([(n,) for n in names], "s string").select("s", normalize_name("s").alias("k"))
    assert [(r.s, r.k) for r in keys.collect()] == [(n, match_key(n)) for n in names]
    keys.explain()
    assert "EvalPython" not in capsys.readouterr().out


def test_similarity_integer_threshold(spark):
    df = spark.createDataFrame([("sanfranciscodelosromos", "sanfranciscodelosromo"),
                                ("alexandria", "alexandra"), ("springfield", "springfield"),
                                ("", "x"), ("", "")], "a string, b string")
    rows = df.select(similarity(trigram_array(F.col("a")), trigram_array(F.col("b"))).alias("s"),
                     passes(trigram_array(F.col("a")), trigram_array(F.col("b")), 85).alias("p")).collect()
    assert abs(rows[0].s - 0.875) < 1e-12 and rows[0].p
    assert abs(rows[1].s - 8 / 13) < 1e-12 and not rows[1].p
    assert rows[2].s == 1.0 and rows[2].p
    assert rows[3].s == 0.0 and not rows[3].p
    assert rows[4].s == 0.0 and not rows[4].p


def test_lenient_json(spark):
    # Made-up address texts, including broken ones.
    texts = ['{"street": "Piccadilly", "latitude": 51.5, "longitude": -0.1}',
             '"{""street"": ""x"", ""latitude"": ""12.5""}"', '[]', 'free text', None,
             '{"a":1} trailing', '{"latitude": 900.5, "longitude": -200}',
             '{"latitude": "1,5", "longitude": " 2.5 "}']
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    df = jsonx.with_object(df, "s", "p")
    df = jsonx.with_coordinate(df, "p_obj", "latitude", 90.0, "lat")
    df = jsonx.with_coordinate(df, "p_obj", "longitude", 180.0, "lon")
    rows = df.select("p_state", "lat", "lat_state", "lon", "lon_state",
                     jsonx.field_text(F.col("p_obj"), "street").alias("street")).collect()
    assert [r.p_state for r in rows] == ["parsed", "repaired", "not_object", "failed", "empty",
                                         "failed", "parsed", "parsed"]
    assert (rows[0].lat, rows[0].lon, rows[0].street) == (51.5, -0.1, "Piccadilly")
    assert (rows[1].lat, rows[1].street) == (12.5, "x")
    assert (rows[6].lat, rows[6].lat_state, rows[6].lon_state) == (None, "out_of_range", "out_of_range")
    assert (rows[7].lat_state, rows[7].lon, rows[7].lon_state) == ("not_number", 2.5, "ok")
    assert rows[2].lat_state == "missing"


def test_a_filter_on_coordinates_does_not_parse_again(spark):
    df = spark.createDataFrame([(1, '{"latitude": 1.5}')], "msg_seq long, s string")
    df = jsonx.with_coordinate(jsonx.with_object(df, "s", "p"), "p_obj", "latitude", 90.0, "lat")

    def parses(rows):
        return rows._jdf.queryExecution().optimizedPlan().toString().count("catalink-json-end")
    kept = df.select("msg_seq", "lat").filter(F.col("lat").isNotNull())
    assert kept.collect() == [(1, 1.5)] and 0 < parses(kept) <= parses(df.select("msg_seq", "lat"))


def test_numbers(spark):
    df = spark.createDataFrame([("403.0",), ("abc",), (" -2.7 ",), ("1e3",), ("99999999999999999999",),
                                ("",), (None,), ("NaN",), ("4 stars",)], "s string")
    rows = df.select(truncated_long(F.col("s")).alias("i"), decimal_double(utrim("s")).alias("d")).collect()
    assert [r.i for r in rows] == [403, None, -2, 1000, None, None, None, None, None]
    assert rows[0].d == 403.0 and rows[7].d is None and rows[8].d is None


def test_distances(spark):
    df = spark.createDataFrame([(40.7128, -74.0060, 51.5074, -0.1278), (1.0, 2.0, 1.0, 2.0),
                                (35.6762, 139.6503, -34.6037, -58.3816)], "a double, b double, c double, d double")
    rows = df.select(haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("h"),
                     earth_distance_m(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("e")).collect()
    assert 5.50e6 < rows[0].h < 5.65e6
    assert rows[1].h == 0.0
    assert 1.80e7 < rows[2].h < 1.85e7
    assert abs(rows[0].e / rows[0].h - 6378168 / 6371000) < 1e-9
