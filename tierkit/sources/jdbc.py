"""Relational databases over JDBC: appending rows, and reading a query's result in parallel ranges."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def append_rows_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
                     batch_size: int = 10_000) -> None:
    """Inserts every row into ``table``, in batches of ``batch_size`` statements per round trip.

    Each task opens its own connection, so the partition count bounds the load
    on the database; coalesce the frame first to bound it further.
    """
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    df.write.mode("append").jdbc(url, table, properties=props)


def read_query_in_ranges(spark: SparkSession, url: str, query: str, column: str, partitions: int,
                         properties: Mapping[str, str] | None = None) -> DataFrame:
    """A query's result read by ``partitions`` tasks, each over one range of a numeric column.

    The range bounds come from one small aggregate query the database runs; the
    ranges only split the work, so rows outside them are still read (by the
    first and last task).
    """
    props = dict(properties or {})
    bounds_query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM ({query}) q) b"
    bounds = spark.read.jdbc(url, bounds_query, properties=props).first()
    subquery = f"({query}) q"
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, subquery, properties=props)
    lo, hi = int(bounds[0]), int(bounds[1])
    return spark.read.jdbc(
        url, subquery, column=column, lowerBound=lo, upperBound=hi + 1,
        numPartitions=max(1, partitions), properties=props,
    )
