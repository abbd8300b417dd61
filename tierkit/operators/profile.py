"""Column profiles and count checks of a table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType, BinaryType, DataType, DoubleType, FloatType, IntegralType, StringType,
)

# log2 of the HLL sketch's register count: 2**14 registers give a relative
# standard error near 0.8%, so a 5% bound lies about six standard errors away.
SKETCH_LG_K = 14
# Below this estimate a column's distinct count is recounted exactly.
EXACT_BELOW = 1000


def _unpivot(stats: DataFrame, columns: list[str], metrics: list[str]) -> DataFrame:
    rows = F.array(*[
        F.struct(F.lit(c).alias("column"), *[F.col(f"`{m}__{c}`").cast("long").alias(m) for m in metrics])
        for c in columns
    ])
    return stats.select(F.col("n_rows").cast("long").alias("n_rows"), F.inline(rows))


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: all rows, distinct non-NULL values (exact) and NULLs."""
    columns = df.columns
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in columns:
        aggs.append(F.count_distinct(F.col(f"`{c}`")).alias(f"n_distinct__{c}"))
        aggs.append(F.count_if(F.col(f"`{c}`").isNull()).alias(f"n_null__{c}"))
    out = _unpivot(df.agg(*aggs), columns, ["n_distinct", "n_null"])
    return out.select("column", "n_rows", "n_distinct", "n_null")


def _sketchable(column: Column, data_type: DataType) -> Column:
    """The value in a type the HLL sketch takes (integers, text, bytes), keeping values apart."""
    if isinstance(data_type, (IntegralType, StringType, BinaryType)):
        return column
    if isinstance(data_type, (FloatType, DoubleType)):
        # -0.0 and 0.0 are one value, as in an exact distinct count.
        return F.when(column == 0, F.lit(0.0)).otherwise(column).cast("string")
    if isinstance(data_type, AtomicType):
        return column.cast("string")
    return F.to_json(column)


def profile_columns_approx(df: DataFrame, lg_k: int = SKETCH_LG_K, exact_below: int = EXACT_BELOW) -> DataFrame:
    """Per column: rows and NULLs exactly, distinct values by an HLL sketch.

    One pass computes the counts and one compact sketch per column; sketches
    merge across tasks, so the pass is a single partial aggregation. Columns
    whose estimate is under ``exact_below`` are recounted exactly in a second
    pass; with so few values the partial aggregation keeps that pass small.
    """
    columns = df.columns
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for field in df.schema.fields:
        c = field.name
        value = _sketchable(F.col(f"`{c}`"), field.dataType)
        aggs.append(F.count_if(F.col(f"`{c}`").isNull()).alias(f"n_null__{c}"))
        aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).alias(f"n_distinct_approx__{c}"))
    df = df.persist()
    first = df.agg(*aggs).first()
    small = [c for c in columns if first[f"n_distinct_approx__{c}"] < exact_below]
    exact: Mapping[str, int] = {}
    if small:
        exact_row = df.agg(*[F.count_distinct(F.col(f"`{c}`")).alias(c) for c in small]).first()
        exact = {c: exact_row[c] for c in small}
    df.unpersist()
    spark = df.sparkSession
    rows = [
        (c, first["n_rows"], first[f"n_null__{c}"], exact.get(c, first[f"n_distinct_approx__{c}"]))
        for c in columns
    ]
    return spark.createDataFrame(rows, "column string, n_rows bigint, n_null bigint, n_distinct_approx bigint")


def check_counts(actual: DataFrame, expected: DataFrame, on: list[str]) -> DataFrame:
    """Compares counts with expectations: ``(check keys..., expected, actual, ok)``.

    Both frames carry the check keys and a ``n`` column; a check missing on one
    side has NULL there and is not ok.
    """
    a = actual.withColumnRenamed("n", "actual")
    e = expected.withColumnRenamed("n", "expected")
    joined = e.join(a, on, "full_outer")
    return joined.withColumn("ok", F.coalesce(F.col("expected") == F.col("actual"), F.lit(False)))
