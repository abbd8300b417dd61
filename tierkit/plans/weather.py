"""Tables made of stored forecasts: daily weather per city, and how far forecasts are off by lead time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierkit.operators.flatten import flatten_forecast, spread_hours
from tierkit.operators.merge import upsert_newest
from tierkit.plans.cities import CITY_LIST_REFRESH_SQL, city_list_refresh
from tierkit.plans.forecasts import CURRENT_SQL, FLATTEN_SQL, forecast_current_by_hour, forecast_objects
from tierkit.session import new_work_dir

DAY_COLUMNS = [
    "id", "day", "n_hours", "temperature_min", "temperature_max", "temperature_mean", "precipitation_total",
    "wind_velocity_max",
]


def summarize_days(hours: DataFrame) -> DataFrame:
    """Current forecast rows summed up per city and calendar day. Measures ignore NULLs; no day is left out."""
    return hours.groupBy("id", F.to_date("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.min("temperature").alias("temperature_min"),
        F.max("temperature").alias("temperature_max"),
        F.avg("temperature").alias("temperature_mean"),
        F.sum("precipitation").alias("precipitation_total"),
        F.max("wind_velocity").alias("wind_velocity_max"),
    )


def refresh_daily_weather(hours: DataFrame, table_path: str, changed: DataFrame | None = None) -> DataFrame:
    """Brings the stored daily summary up to date and returns it.

    ``hours`` is the whole current forecast; ``changed`` holds the rows (``id``, ``date``) that a batch brought
    or replaced, and only their days are summed up again. Without it every day is. The table is partitioned by
    month, so a batch rewrites the months it touches. Days are always summed up from the whole forecast, and
    the summary made last stays, so batches may be repeated.
    """
    if changed is not None:
        days = changed.select(F.col("id").alias("__id"), F.to_date("date").alias("__day")).distinct()
        same = (F.col("id") == F.col("__id")) & F.to_date("date").eqNullSafe(F.col("__day"))
        hours = hours.join(days, same, "left_semi")
    rows = summarize_days(hours).withColumns({"month": F.trunc("day", "month"), "made_at": F.current_timestamp()})
    table = upsert_newest(rows, table_path, ["id", "day", "month"], ["made_at"], partition_by=["month"])
    return table.select(*DAY_COLUMNS)


def with_cities(days: DataFrame, cities: DataFrame) -> DataFrame:
    """Daily rows with their city's name, state and country, NULL for a city that is not listed."""
    named = days.join(cities.select(F.col("id").try_cast("long").alias("id"), "name", "state", "country"), "id", "left")
    return named.select("id", "day", "name", "state", "country", *DAY_COLUMNS[2:])


def city_daily_weather(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Daily weather per city: the current hourly forecast by day, joined with the city list."""
    hours = forecast_current_by_hour(spark, data_dir)
    days = refresh_daily_weather(hours, table_path or new_work_dir(spark, "daily-weather"))
    return with_cities(days, city_list_refresh(spark, data_dir))


CITY_DAILY_WEATHER_SQL = f"""
WITH h AS ({CURRENT_SQL}), c AS ({CITY_LIST_REFRESH_SQL}),
d AS (SELECT id, CAST(date AS DATE) AS day, count(*) AS n_hours, min(temperature) AS temperature_min,
             max(temperature) AS temperature_max, avg(temperature) AS temperature_mean,
             sum(precipitation) AS precipitation_total, max(wind_velocity) AS wind_velocity_max
      FROM h GROUP BY 1, 2)
SELECT d.id, day, name, state, country, d.* EXCLUDE (id, day) FROM d LEFT JOIN c ON c.id::BIGINT = d.id
"""


def drift_by_lead(entries: DataFrame) -> DataFrame:
    """How far forecasts made so many hours ahead were from the last one made for the same city and hour.

    ``entries`` holds ``id, date, dt_extract, landed_at, file_path, temperature, precipitation``. The last
    forecast of a city and hour is the one from the latest extraction (then landing, then file); it is compared
    with all others in one pass over them, never pair by pair. Output per ``lead_hours`` (whole hours from
    extraction to the hour forecast): ``n_compared``, the mean error of the temperature, and the mean absolute
    errors of temperature and precipitation, over pairs with both values.
    """
    newest = Window.partitionBy("id", "date").orderBy(
        F.desc("dt_extract"), F.desc("landed_at"), F.desc("file_path"), F.desc("temperature"), F.desc("precipitation")
    )
    known = entries.filter("dt_extract is not null and date is not null").select(
        "id", "date", "dt_extract", "landed_at", "file_path", "temperature", "precipitation"
    )
    compared = known.select(
        "*",
        F.row_number().over(newest).alias("place"),
        F.first("temperature").over(newest).alias("last_temperature"),
        F.first("precipitation").over(newest).alias("last_precipitation"),
    ).filter("place > 1")
    lead = F.floor(F.timestamp_diff("SECOND", F.date_trunc("second", "dt_extract").cast("timestamp_ntz"), F.col("date")) / 3600)
    temperature = F.col("temperature") - F.col("last_temperature")
    return compared.groupBy(lead.cast("long").alias("lead_hours")).agg(
        F.count(F.lit(1)).alias("n_compared"),
        F.avg(temperature).alias("temperature_bias"),
        F.avg(F.abs(temperature)).alias("temperature_mae"),
        F.avg(F.abs(F.col("precipitation") - F.col("last_precipitation"))).alias("precipitation_mae"),
    )


def forecast_drift_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast errors by lead time, over all stored forecasts."""
    objects = forecast_objects(spark, data_dir)
    return drift_by_lead(spread_hours(flatten_forecast(objects, extra=["landed_at"]), objects.count()))


FORECAST_DRIFT_BY_LEAD_SQL = f"""
WITH f AS ({FLATTEN_SQL.replace('SELECT id, name', 'SELECT landed_at, id, name', 1)}),
k AS (SELECT *, row_number() OVER (PARTITION BY id, date ORDER BY dt_extract DESC, landed_at DESC, file_path DESC) AS place
      FROM f WHERE dt_extract IS NOT NULL AND date IS NOT NULL)
SELECT CAST(floor(epoch(a.date - a.dt_extract) / 3600) AS BIGINT) AS lead_hours, count(*) AS n_compared,
       avg(a.temperature - b.temperature) AS temperature_bias, avg(abs(a.temperature - b.temperature)) AS temperature_mae,
       avg(abs(a.precipitation - b.precipitation)) AS precipitation_mae
FROM k a JOIN k b ON a.id = b.id AND a.date = b.date AND b.place = 1 WHERE a.place > 1 GROUP BY 1
"""
