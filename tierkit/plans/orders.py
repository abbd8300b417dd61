"""Jobs on the order tables: raw-tier upserts, revenue reports, line-number arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierkit.functions.arrays import sum_and_exact_product
from tierkit.operators.grouping import auto_group, auto_group_view
from tierkit.operators.merge import update_where, upsert, upsert_evolve
from tierkit.operators.raw_tier import raw_round_trip
from tierkit.sources.tables import read_table

ORDER_COLUMNS = [
    "o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority",
]


def upsert_orders(batch: DataFrame, table_path: str) -> DataFrame:
    """Upserts a batch of orders on ``o_orderkey`` into the table at ``table_path``."""
    return upsert(batch, table_path, ["o_orderkey"]).select(*ORDER_COLUMNS)


def upsert_orders_by_status(batch: DataFrame, table_path: str) -> DataFrame:
    """Upserts orders into a table partitioned by status, touching only the batch's statuses."""
    table = upsert(batch, table_path, ["o_orderkey"], partition_by=["o_orderstatus"])
    return table.select(*ORDER_COLUMNS)


def upsert_orders_evolving(batch: DataFrame, table_path: str) -> DataFrame:
    """Upserts a batch of orders that may add columns; the table widens to hold them."""
    table = upsert_evolve(batch, table_path, ["o_orderkey"])
    extra = [c for c in table.columns if c not in ORDER_COLUMNS]
    return table.select(*ORDER_COLUMNS, *extra)


def revenue_by_status_priority(batch: DataFrame, table_path: str) -> DataFrame:
    """Passes a batch of orders through the raw tier, upserts it, and sums revenue in cents.

    The revenue report auto-groups status, priority and the price in cents
    (rounded half away from zero): the price is the only measure.
    """
    typed = raw_round_trip(batch)
    table = upsert(typed, table_path, ["o_orderkey"])
    priced = table.select(
        "o_orderstatus",
        "o_orderpriority",
        F.round(F.col("o_totalprice") * 100, 0).cast("long").alias("price_cents"),
    )
    return auto_group(priced)


def reprice_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets the price of every order with key above 2 to 3.14, leaving other rows as they are."""
    orders = read_table(spark, data_dir, "orders")
    return update_where(orders, F.col("o_orderkey") > 2, {"o_totalprice": 3.14})


REPRICE_ORDERS_SQL = """
SELECT o_orderkey, o_custkey, o_orderstatus,
       CASE WHEN o_orderkey > 2 THEN 3.14 ELSE o_totalprice END AS o_totalprice,
       o_orderdate, o_orderpriority
FROM orders
"""


def lineitem_totals_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the auto-grouped line-item totals as the view ``lineitem_totals`` and reads it.

    The source keeps the return flag, line status and the four numeric line
    measures; the view's SQL text is kept on the result's ``sql`` attribute.
    """
    lineitem = read_table(spark, data_dir, "lineitem").select(
        "l_returnflag", "l_linestatus", "l_quantity", "l_extendedprice", "l_discount", "l_tax"
    )
    sql = auto_group_view(spark, lineitem, "lineitem_source", "lineitem_totals")
    result = spark.table("lineitem_totals")
    result.sql = sql
    return result


LINEITEM_TOTALS_SQL = """
SELECT l_returnflag, l_linestatus, SUM(l_quantity) AS l_quantity,
       SUM(l_extendedprice) AS l_extendedprice, SUM(l_discount) AS l_discount, SUM(l_tax) AS l_tax
FROM lineitem GROUP BY ALL
"""


def line_number_sum_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every order, the sum and the product of its line numbers.

    An order without lines gives NULL for both, as does a NULL line number; the
    product is NULL when it overflows 64 bits.
    """
    orders = read_table(spark, data_dir, "orders").select("o_orderkey")
    lines = read_table(spark, data_dir, "lineitem").select(
        F.col("l_orderkey").alias("o_orderkey"), F.col("l_linenumber").cast("long").alias("x")
    )
    per_order = sum_and_exact_product(lines, "o_orderkey", "x")
    return orders.join(per_order, "o_orderkey", "left").select(
        "o_orderkey", F.col("s"), F.col("p")
    )


LINE_NUMBER_SUM_PRODUCT_SQL = """
WITH per_order AS (
  SELECT l_orderkey, SUM(l_linenumber)::BIGINT AS s,
         COUNT(*) FILTER (WHERE l_linenumber IS NULL) AS n_null,
         list_reduce(list(l_linenumber::HUGEINT), lambda a, b: a * b) AS prod
  FROM lineitem GROUP BY l_orderkey)
SELECT o_orderkey,
       CASE WHEN n_null = 0 THEN s END AS s,
       CASE WHEN n_null = 0 AND prod BETWEEN -9223372036854775808 AND 9223372036854775807
            THEN prod::BIGINT END AS p
FROM orders LEFT JOIN per_order ON o_orderkey = l_orderkey
"""
