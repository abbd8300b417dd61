import datetime as dt

from oracle import assert_matches_sql
from tierkit.plans import forecast_requests

NOW = dt.datetime(2025, 1, 1, 6)


def test_every_city_gets_a_row(spark, data_dir):
    assert_matches_sql(
        forecast_requests.city_forecast_run(spark, data_dir), forecast_requests.CITY_FORECAST_RUN_SQL, data_dir
    )
