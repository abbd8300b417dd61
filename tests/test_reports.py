import datetime as dt
import json
import urllib.parse

from pyspark.sql import functions as F
from tierkit.functions.dates import date_window_end, date_window_starts
from tierkit.functions.urls import url_json_param


def test_date_windows_tile_the_range(spark):
    df = spark.createDataFrame(
        [(dt.date(2022, 1, 1), dt.date(2022, 3, 1)), (dt.date(2022, 1, 1), dt.date(2022, 1, 1)),
         (dt.date(2022, 1, 5), dt.date(2022, 1, 2))], "s date, e date")
    out = df.select("s", "e", F.explode_outer(date_window_starts(F.col("s"), F.col("e"), 15)).alias("ws"))
    out = out.withColumn("we", date_window_end(F.col("ws"), F.col("e"), 15, 1))
    rows = [(r.ws, r.we) for r in out.filter("ws IS NOT NULL").orderBy("ws").collect()]
    d = dt.date
    assert rows == [(d(2022, 1, 1), d(2022, 1, 15)), (d(2022, 1, 16), d(2022, 1, 30)),
                    (d(2022, 1, 31), d(2022, 2, 14)), (d(2022, 2, 15), d(2022, 2, 28))]


def test_url_json_param(spark):
    # made-up URLs for the test
    df = spark.createDataFrame([
        ("http://h/x?json={\"foo\": \"bar\", \"baz\": 42}",),
        ("http://h/x?json=",),
        ("http://h/x?json=" + urllib.parse.quote('{"a": {"b": [1, 2]}, "c": "x+y"}'),),
        ("http://h/x?json=" + urllib.parse.quote('{"p": "1+1"}', safe="+"),),
    ], "url string")
    got = [json.loads(r[0]) for r in df.select(url_json_param(F.col("url"))).collect()]
    assert got == [{"foo": "bar", "baz": 42}, {}, {"a": {"b": [1, 2]}, "c": "x+y"}, {"p": "1+1"}]
    missing = spark.createDataFrame([("http://h/x",), ("http://h/x?foo=",)], "url string")
    assert missing.select(url_json_param(F.col("url"), missing="null")).collect() == [(None,), (None,)]
    try:
        missing.select(url_json_param(F.col("url"))).collect()
        raise AssertionError("a url without json must fail")
    except Exception as err:
        assert "json parameter" in str(err)
