"""Requesting the 72-hour forecast of every city, and reporting what each city got."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierkit.functions.times import local_timestamp_literal
from tierkit.operators.merge import latest_stored_rows
from tierkit.plans.api import FETCH_POLICY
from tierkit.plans.forecasts import OBJECT_COLUMNS, SNAPSHOT_RUN_TIME
from tierkit.sources.http import Transport, adding_params, fetch, keyed_requests
from tierkit.sources.tables import read_table
from tierkit.streaming.forecasts import FORECAST_SCHEMA, JSON_TIME_FORMAT

FORECAST_URL = "https://weather.invalid/api/v1/forecast/locale/%s/hours/72"
LOCALE_OF_URL = r"/locale/([0-9]+)/hours/72"


def request_forecasts(cities: DataFrame, transport: Transport, url_template: str = FORECAST_URL) -> DataFrame:
    """Asks for the forecast of every distinct city ``id`` once, retrying throttled and failed requests.

    Output: ``id``, ``url``, the final ``status`` and ``body``. A city without an answer keeps its row. Give the
    transport the API's token: as a parameter it is added when a request is sent and stored nowhere.
    """
    requests = keyed_requests(cities, "id", url_template)
    answers = fetch(requests, transport, FETCH_POLICY)
    return requests.join(answers.drop("url"), "request_id").select("id", "url", "status", "body")


def forecast_coverage(answers: DataFrame) -> DataFrame:
    """How many hourly entries each answer holds, and the first and last hour among them (NULL without any)."""
    city = F.from_json("body", FORECAST_SCHEMA, {"timestampNTZFormat": JSON_TIME_FORMAT})
    hours = answers.withColumn("hours", F.when(F.col("status") == 200, city["data"]["date"]))
    return hours.select(
        "id", "url", "status",
        F.coalesce(F.size("hours"), F.lit(0)).cast("long").alias("n_entries"),
        F.array_min("hours").alias("first_date"),
        F.array_max("hours").alias("last_date"),
    )


def recorded_forecast_server(records: DataFrame, now: dt.datetime, token: str) -> Transport:
    """A stand-in for the forecast API: a city's newest object landed by ``now``, 404 without one, 401 without the token.

    ``records`` is read from Parquet files.
    """
    known = latest_stored_rows(
        records.filter(F.col("landed_at") <= local_timestamp_literal(now)), ["id"], ["landed_at", "file_path"]
    )
    body = F.to_json(F.struct(*OBJECT_COLUMNS), {"timestampNTZFormat": JSON_TIME_FORMAT})
    answers = known.select(F.col("id").alias("__id"), body.alias("__body"))

    def send(pending: DataFrame) -> DataFrame:
        asked = F.regexp_extract("url", LOCALE_OF_URL, 1).try_cast("long")
        found = pending.join(answers, asked == F.col("__id"), "left")
        allowed = F.endswith("url", F.lit(f"?token={token}"))
        status = F.when(~allowed, 401).when(F.col("__id").isNull(), 404).otherwise(200)
        return found.select(
            "request_id", "url", "attempt", status.alias("status"),
            F.when(status == 200, F.col("__body")).alias("body"), local_timestamp_literal(now).alias("fetched_at"),
        )

    send.repeatable = True
    return send


def city_forecast_run(spark: SparkSession, data_dir: str, transport: Transport | None = None) -> DataFrame:
    """Requests the forecast of every city in the city list; recorded forecasts answer unless a transport is given."""
    if transport is None:
        token = uuid.uuid4().hex
        server = recorded_forecast_server(read_table(spark, data_dir, "forecast_records"), SNAPSHOT_RUN_TIME, token)
        transport = adding_params(server, {"token": token})
    return forecast_coverage(request_forecasts(read_table(spark, data_dir, "city_list"), transport))


CITY_FORECAST_RUN_SQL = """
WITH a AS (SELECT id, data FROM forecast_records WHERE landed_at <= TIMESTAMP '2025-01-01 06:00:00'
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, file_path DESC) = 1),
c AS (SELECT DISTINCT id FROM city_list)
SELECT c.id, 'https://weather.invalid/api/v1/forecast/locale/' || c.id || '/hours/72' AS url,
       CASE WHEN a.id IS NULL THEN 404 ELSE 200 END AS status, coalesce(len(a.data), 0)::BIGINT AS n_entries,
       list_min([e.date FOR e IN a.data]) AS first_date, list_max([e.date FOR e IN a.data]) AS last_date
FROM c LEFT JOIN a ON a.id = c.id
"""
