"""Jobs on the city list: the city dimension, name normalization, fetch changes and profiles.

The city-list API is fetched in full now and then; each fetch's rows carry the
time of the fetch. A fetch is identified by its calendar date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierkit.functions.text import normalize_text
from tierkit.functions.times import local_timestamp_literal
from tierkit.operators.changes import change_feed_by_version
from tierkit.operators.merge import upsert_newest
from tierkit.operators.profile import profile_columns
from tierkit.operators.raw_tier import nullify_sentinels, to_raw_strings
from tierkit.operators.sets import table_diff
from tierkit.session import new_work_dir
from tierkit.sources.tables import read_table

CITY_COLUMNS = ["id", "name", "state", "country"]


def refresh_city_dimension(city_rows: DataFrame, table_path: str) -> DataFrame:
    """Loads fetched city rows as text into the city dimension, upserting on id.

    Every column becomes text and the missing-value spellings NULL. Fetches
    apply in time order, so each id ends with the row of its latest fetch, also
    when an earlier one is loaded again; ids absent from later fetches keep
    their last row. The text ``fetched_at``
    orders correctly because Spark prints timestamps with fixed-width fields.
    """
    raw = nullify_sentinels(to_raw_strings(city_rows))
    table = upsert_newest(raw, table_path, ["id"], ["fetched_at"])
    return table.select(*CITY_COLUMNS)


def city_list_refresh(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Refreshes the city dimension at ``table_path`` (a new folder by default) from the city list."""
    path = table_path or new_work_dir(spark, "city_dimension")
    return refresh_city_dimension(read_table(spark, data_dir, "city_list"), path)


CITY_LIST_REFRESH_SQL = """
SELECT CAST(id AS VARCHAR) AS id,
       CASE WHEN name IN ('None', 'nan', '<NA>') THEN NULL ELSE name END AS name,
       CASE WHEN state IN ('None', 'nan', '<NA>') THEN NULL ELSE state END AS state,
       CASE WHEN country IN ('None', 'nan', '<NA>') THEN NULL ELSE country END AS country
FROM city_list QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
"""


def city_name_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain-ASCII city names: accents dropped, punctuation runs as one space, trimmed, case kept."""
    cities = read_table(spark, data_dir, "city_list").dropDuplicates(["id", "fetched_at"])
    return cities.select("id", "fetched_at", "name", normalize_text(F.col("name")).alias("name_norm"))


CITY_NAME_NORMALIZE_SQL = r"""
SELECT DISTINCT id, fetched_at, name,
  trim(regexp_replace(strip_accents(replace(replace(replace(replace(replace(replace(name,
    'ß', 'ss'), 'æ', 'ae'), 'Æ', 'AE'), 'ø', 'o'), 'Ø', 'O'), 'œ', 'oe')),
    '[^A-Za-z0-9_]+', ' ', 'g')) AS name_norm
FROM city_list
"""


def _fetch_numbers(cities: DataFrame) -> DataFrame:
    """City rows with ``version``: 1 for the earliest fetch date, 2 for the next, and so on.

    The dates are numbered on the small frame of distinct dates and joined back.
    """
    day = F.to_date("fetched_at")
    dates = cities.select(day.alias("fetch_date")).distinct()
    numbered = dates.withColumn("version", F.row_number().over(Window.orderBy("fetch_date")))
    return cities.withColumn("fetch_date", day).join(numbered, "fetch_date")


def city_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserts, deletes and update images of the city list from each fetch to the next."""
    cities = read_table(spark, data_dir, "city_list")
    versions = _fetch_numbers(cities).select("id", "name", "state", "country", "version").distinct()
    changes = change_feed_by_version(versions, ["id"], "version")
    return changes.select(*CITY_COLUMNS, "_change_type", "_commit_version")


CITY_CHANGE_FEED_SQL = """
WITH d AS (SELECT DISTINCT CAST(fetched_at AS DATE) AS fd FROM city_list),
n AS (SELECT fd, row_number() OVER (ORDER BY fd) AS v FROM d),
ver AS (SELECT DISTINCT c.id, c.name, c.state, c.country, n.v
        FROM city_list c JOIN n ON CAST(c.fetched_at AS DATE) = n.fd),
pairs AS (
  SELECT COALESCE(o.id, w.id) AS id, COALESCE(o.v + 1, w.v) AS k,
         o.name AS oname, o.state AS ostate, o.country AS ocountry, o.id IS NOT NULL AS in_old,
         w.name AS nname, w.state AS nstate, w.country AS ncountry, w.id IS NOT NULL AS in_new
  FROM (SELECT * FROM ver WHERE v < (SELECT max(v) FROM ver)) o
  FULL OUTER JOIN (SELECT * FROM ver WHERE v > 1) w ON o.id = w.id AND o.v + 1 = w.v)
SELECT id, nname AS name, nstate AS state, ncountry AS country, 'insert' AS _change_type, k::BIGINT AS _commit_version
FROM pairs WHERE in_new AND NOT in_old
UNION ALL
SELECT id, oname, ostate, ocountry, 'delete', k::BIGINT FROM pairs WHERE in_old AND NOT in_new
UNION ALL
SELECT id, oname, ostate, ocountry, 'update_preimage', k::BIGINT FROM pairs
WHERE in_old AND in_new AND (oname IS DISTINCT FROM nname OR ostate IS DISTINCT FROM nstate OR ocountry IS DISTINCT FROM ncountry)
UNION ALL
SELECT id, nname, nstate, ncountry, 'update_postimage', k::BIGINT FROM pairs
WHERE in_old AND in_new AND (oname IS DISTINCT FROM nname OR ostate IS DISTINCT FROM nstate OR ocountry IS DISTINCT FROM ncountry)
"""


def _day_range(day) -> tuple:
    import datetime as dt

    start = dt.datetime.combine(day, dt.time())
    return start, start + dt.timedelta(days=1)


def city_fetch_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose count differs between the first and the last fetch of the city list.

    The two dates are found with one aggregate; each side is then a time-range
    filter that reaches the Parquet scan.
    """
    cities = read_table(spark, data_dir, "city_list")
    bounds = cities.agg(
        F.min(F.to_date("fetched_at")).alias("first"), F.max(F.to_date("fetched_at")).alias("last")
    ).first()
    if bounds["first"] is None:
        return table_diff(cities.select(*CITY_COLUMNS), cities.select(*CITY_COLUMNS), ("only_first", "only_last"))
    sides = []
    for day in (bounds["first"], bounds["last"]):
        start, end = _day_range(day)
        sides.append(
            cities.filter((F.col("fetched_at") >= local_timestamp_literal(start))
                          & (F.col("fetched_at") < local_timestamp_literal(end)))
            .select(*CITY_COLUMNS)
        )
    return table_diff(sides[0], sides[1], ("only_first", "only_last"))


CITY_FETCH_DIFF_SQL = """
WITH b AS (SELECT min(CAST(fetched_at AS DATE)) AS f, max(CAST(fetched_at AS DATE)) AS l FROM city_list),
c AS (SELECT id, name, state, country,
             SUM(CASE WHEN CAST(fetched_at AS DATE) = (SELECT f FROM b) THEN 1 ELSE 0 END) AS nf,
             SUM(CASE WHEN CAST(fetched_at AS DATE) = (SELECT l FROM b) THEN 1 ELSE 0 END) AS nl
      FROM city_list GROUP BY ALL)
SELECT CASE WHEN nf > nl THEN 'only_first' ELSE 'only_last' END AS side, id, name, state, country,
       abs(nf - nl)::BIGINT AS n
FROM c WHERE nf <> nl
"""


def city_list_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, distinct values and NULLs of every city-list column."""
    return profile_columns(read_table(spark, data_dir, "city_list"))


CITY_LIST_PROFILE_SQL = """
SELECT 'id' AS "column", count(*) AS n_rows, count(DISTINCT id) AS n_distinct, count(*) - count(id) AS n_null FROM city_list
UNION ALL SELECT 'name', count(*), count(DISTINCT name), count(*) - count(name) FROM city_list
UNION ALL SELECT 'state', count(*), count(DISTINCT state), count(*) - count(state) FROM city_list
UNION ALL SELECT 'country', count(*), count(DISTINCT country), count(*) - count(country) FROM city_list
UNION ALL SELECT 'fetched_at', count(*), count(DISTINCT fetched_at), count(*) - count(fetched_at) FROM city_list
"""
