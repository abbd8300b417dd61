import datetime as dt

from pyspark.sql import functions as F

from oracle import assert_matches_sql, normalized
from tierkit.plans import weather
from tierkit.session import new_work_dir

HOUR = "id long, date timestamp_ntz, dt_extract timestamp_ntz, temperature long, precipitation double, wind_velocity double"


def test_weather_jobs_match_sql(spark, data_dir):
    assert_matches_sql(weather.city_daily_weather(spark, data_dir), weather.CITY_DAILY_WEATHER_SQL, data_dir)
    assert_matches_sql(weather.forecast_drift_by_lead(spark, data_dir), weather.FORECAST_DRIFT_BY_LEAD_SQL, data_dir)


def hours(made):
    """Made-up current hours: six-hourly over five days around the end of a month, and one without a date."""
    start = dt.datetime(2024, 1, 29)
    rows = [(i % 3, start + dt.timedelta(hours=6 * (i // 3)), made, i % 7, 0.5 * (i % 2), None) for i in range(60)]
    return rows + [(1, None, made, 3, None, 2.0)]


def test_a_batch_sums_up_its_own_days_only(spark):
    old = hours(dt.datetime(2024, 1, 28))
    late = dt.datetime(2024, 1, 27)
    # The batch brings another temperature for two hours, one of them without a newer extraction time.
    new = [(*r[:2], late if i == 40 else r[2], 30, *r[4:]) if i in (4, 40, 60) else r for i, r in enumerate(old)]
    path = new_work_dir(spark, "days")
    weather.refresh_daily_weather(spark.createDataFrame(old, HOUR), path)
    current = spark.createDataFrame(new, HOUR)
    changed = current.filter("temperature = 30")
    for _ in range(2):
        step = weather.refresh_daily_weather(current, path, changed)
    full = weather.refresh_daily_weather(current, new_work_dir(spark, "days"))
    assert normalized(step.collect()) == normalized(full.collect())
    assert full.agg(F.sum("n_hours")).first()[0] == len(old)


def test_drift_of_made_up_forecasts(spark):
    at = lambda hour, minute=0: dt.datetime(2024, 1, 1, hour, minute)
    rows = [
        (1, at(12), at(0, 30), at(1), "a", 20, 1.0), (1, at(12), at(6), at(7), "b", 25, None), (1, at(12), at(11), at(11), "c", 22, 0.5),
        (1, at(13), at(11), at(11), "c", 9, 9.0), (2, at(5), at(6), at(6), "d", 1, 1.0), (2, at(5), at(5, 30), at(9), "e", None, 3.0),
    ]
    frame = spark.createDataFrame(rows, "id long, date timestamp_ntz, dt_extract timestamp_ntz, landed_at timestamp_ntz, file_path string, temperature long, precipitation double")
    assert sorted(map(tuple, weather.drift_by_lead(frame).collect())) == [
        (-1, 1, None, None, 2.0), (6, 1, 3.0, 3.0, None), (11, 1, -2.0, 2.0, 0.5),
    ]
