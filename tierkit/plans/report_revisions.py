"""How reported numbers change when the same dates are fetched again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierkit.functions.numbers import PLAIN_DECIMAL
from tierkit.plans.reports import CHAIN_ROWS_CTE, PARAMS_CTE, matrix_to_table, request_order, url_day, with_params
from tierkit.sources.tables import read_table

MEASURES = ["impressions", "clicks", "cost", "conversions"]
# Decimals add up exactly in any order, so equal numbers leave no difference.
EXACT = "decimal(30,6)"


def fetched_dates(pages: DataFrame) -> DataFrame:
    """Every date that each successful request covers, with the request that covered it before.

    ``previous_request_id`` is the latest earlier request of the same query covering the date, whatever its
    window; NULL for the first one. A request's time is that of its first successful page.
    """
    ok = with_params(pages.drop("data").filter(F.col("status") == 200))
    asked = ok.groupBy("request_id").agg(F.min_by("params", F.struct("page_no", "attempt")).alias("params"))
    ranges = asked.join(request_order(pages), "request_id").select(
        "request_id", "first_ok_at", "params.query_id",
        url_day(F.col("params.start_date")).alias("start"), url_day(F.col("params.end_date")).alias("end"),
    )
    dates = ranges.filter("start <= end").withColumn("day", F.explode(F.sequence("start", "end")))
    earlier = Window.partitionBy("query_id", "day").orderBy("first_ok_at", "request_id")
    return dates.select(
        "query_id", F.date_format("day", "yyyy-MM-dd").alias("date"), "request_id",
        F.lag("request_id").over(earlier).alias("previous_request_id"),
    )


def report_changes(pages: DataFrame) -> DataFrame:
    """The campaigns whose numbers differ between a request and the one before it, per date.

    A campaign in only one of the two was ``added`` or ``removed``; one in both with another number was
    ``revised``. Differences are new minus previous. What is no plain number counts as 0, and rows that repeat
    a key within a request add up.

    Each row enters once for its own request and once, negated, for the one that follows it, so one aggregate
    compares all requests.
    """
    measures = [
        F.coalesce(F.when(F.col(m).rlike(PLAIN_DECIMAL), F.trim(m).try_cast(EXACT)), F.lit(0).cast(EXACT)).alias(m)
        for m in MEASURES
    ]
    rows = matrix_to_table(pages).select("request_id", "date", "campaign_id", *measures)
    # Summed up per request first, which leaves one row a campaign and date.
    rows = rows.groupBy("request_id", "date", "campaign_id").agg(*[F.sum(m).alias(m) for m in MEASURES])
    compared = fetched_dates(pages).filter("previous_request_id is not null")
    sides = compared.select(
        "query_id", "date", F.col("request_id").alias("newer"), F.col("previous_request_id").alias("older"),
        F.explode(F.array(
            F.struct(F.col("request_id").alias("request_id"), F.lit(1).alias("sign")),
            F.struct(F.col("previous_request_id").alias("request_id"), F.lit(-1).alias("sign")),
        )).alias("side"),
    ).select("query_id", "date", "newer", "older", "side.*")
    both = sides.join(rows, ["request_id", "date"]).groupBy("query_id", "date", "campaign_id", "newer", "older").agg(
        F.sum("sign").alias("balance"), *[F.sum(F.col("sign") * F.col(m)).alias(m) for m in MEASURES]
    )
    differs = F.greatest(*[F.abs(F.col(m)) for m in MEASURES]) > 0
    return both.filter((F.col("balance") != 0) | differs).select(
        "query_id", "date", "campaign_id",
        F.col("newer").alias("request_id"), F.col("older").alias("previous_request_id"),
        F.when(F.col("balance") > 0, "added").when(F.col("balance") < 0, "removed").otherwise("revised").alias("change"),
        F.col("impressions").cast("long").alias("d_impressions"),
        F.col("clicks").cast("long").alias("d_clicks"),
        F.col("cost").cast("double").alias("d_cost"),
        F.col("conversions").cast("double").alias("d_conversions"),
    )


def report_revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows that changed between fetches of the same dates, and by how much."""
    return report_changes(read_table(spark, data_dir, "report_pages"))


_NUMBER = "coalesce(CASE WHEN regexp_full_match({0}, '\\s*[+-]?[0-9]+(\\.[0-9]+)?\\s*') THEN TRY_CAST(trim({0}) AS DECIMAL(30, 6)) END, 0)"
_SUMS = ", ".join(f"sum({_NUMBER.format(m)}) AS {m}" for m in MEASURES)

REPORT_REVISION_CHANGES_SQL = f"""
WITH RECURSIVE {CHAIN_ROWS_CTE}, {PARAMS_CTE},
q AS (SELECT DISTINCT request_id, j->>'query_id' AS query_id, strptime(j->>'start_date', '%d/%m/%Y') AS s,
             strptime(j->>'end_date', '%d/%m/%Y') AS e FROM p),
d AS (SELECT q.query_id, request_id, f.first_ok, strftime(unnest(generate_series(s, e, INTERVAL 1 DAY)), '%Y-%m-%d') AS date
      FROM q JOIN firsts f USING (request_id)),
v AS (SELECT *, (SELECT max_by(o.request_id, (o.first_ok, o.request_id)) FROM d o
                 WHERE o.query_id = d.query_id AND o.date = d.date
                   AND (o.first_ok, o.request_id) < (d.first_ok, d.request_id)) AS previous FROM d),
m AS (SELECT request_id, date, campaign_id, {_SUMS} FROM report GROUP BY 1, 2, 3),
n AS (SELECT v.query_id, v.request_id AS newer, v.previous AS older, m.* EXCLUDE request_id
      FROM v JOIN m ON m.request_id = v.request_id AND m.date = v.date WHERE previous IS NOT NULL),
o AS (SELECT v.query_id, v.request_id AS newer, v.previous AS older, m.* EXCLUDE request_id
      FROM v JOIN m ON m.request_id = v.previous AND m.date = v.date)
SELECT coalesce(n.query_id, o.query_id) AS query_id, coalesce(n.date, o.date) AS date,
       coalesce(n.campaign_id, o.campaign_id) AS campaign_id, coalesce(n.newer, o.newer) AS request_id,
       coalesce(n.older, o.older) AS previous_request_id,
       CASE WHEN o.newer IS NULL THEN 'added' WHEN n.newer IS NULL THEN 'removed' ELSE 'revised' END AS change,
       {", ".join(f"(coalesce(n.{m}, 0) - coalesce(o.{m}, 0))::{t} AS d_{m}" for m, t in zip(MEASURES, ["BIGINT", "BIGINT", "DOUBLE", "DOUBLE"]))}
FROM n FULL JOIN o ON n.newer = o.newer AND n.date = o.date AND n.campaign_id IS NOT DISTINCT FROM o.campaign_id
WHERE n.newer IS NULL OR o.newer IS NULL OR {" OR ".join(f"n.{m} <> o.{m}" for m in MEASURES)}
"""
