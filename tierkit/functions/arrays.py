"""Sum and product of a set of integers, as an array expression and as a grouped aggregate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the largest magnitudes: a double product below 2**52 is exact,
# and a product of magnitude 2**64 or more cannot fit in 64 bits.
EXACT_DOUBLE_BITS = 52.0
LONG_BITS = 64.0
LOG_SLACK = 1e-6


def array_sum_product(values: Column) -> tuple[Column, Column]:
    """(sum, product) of an integer array; NULL for an empty array or a NULL element.

    The product is NULL when it overflows 64 bits.
    """
    as_long = F.transform(values, lambda v: v.cast("long"))
    usable = (F.size(values) > 0) & ~F.exists(values, lambda v: v.isNull())
    total = F.aggregate(as_long, F.lit(0).cast("long"), lambda acc, v: acc + v)
    product = F.aggregate(as_long, F.lit(1).cast("long"), lambda acc, v: F.try_multiply(acc, v))
    return F.when(usable, total), F.when(usable, product)


def sum_and_exact_product(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per key: ``s``, the sum of ``value``, and ``p``, its exact 64-bit product.

    NULL for both when any value is NULL; ``p`` is NULL on overflow. Nothing is
    collected per key in the common case: counts, the sum, the double product
    and the sum of log2 magnitudes are partial aggregates. Only keys whose
    product lies between 2**52 and 2**64 in magnitude, where a double is not
    exact, are computed again from their factors of magnitude two or more; there
    are at most 64 such factors, so that list is bounded.
    """
    x = F.col(value)
    stats = df.groupBy(key).agg(
        F.count_if(x.isNull()).alias("n_null"),
        F.sum(x).alias("s_all"),
        F.count_if(x == 0).alias("n_zero"),
        F.sum(F.when(x != 0, F.log2(F.abs(x.cast("double"))))).alias("bits"),
        F.product(x).alias("p_double"),
    )
    bits = F.coalesce(F.col("bits"), F.lit(0.0))
    exact_in_double = bits <= EXACT_DOUBLE_BITS - LOG_SLACK
    surely_overflows = bits >= LONG_BITS + LOG_SLACK
    clean = F.col("n_null") == 0
    needs_exact = clean & (F.col("n_zero") == 0) & ~exact_in_double & ~surely_overflows

    hard_keys = stats.filter(needs_exact).select(key)
    # The product of magnitudes is built as a negative number, where -2**63 fits:
    # each step negates the running value back to positive (NULL when that
    # overflows, which only happens when the product overflows anyway) and
    # multiplies by the next factor's negated magnitude.
    negated_magnitude = F.when(x > 0, -x).otherwise(x)
    factors = df.join(hard_keys, key, "left_semi").groupBy(key).agg(
        F.collect_list(F.when((x >= 2) | (x <= -2), negated_magnitude)).alias("big"),
        F.count_if(x < 0).alias("n_negative"),
    )
    zero = F.lit(0).cast("long")
    negative_product = F.aggregate(
        "big", F.lit(-1).cast("long"), lambda acc, v: F.try_multiply(F.try_subtract(zero, acc), v)
    )
    exact = factors.select(
        key,
        F.when(F.col("n_negative") % 2 == 1, negative_product)
        .otherwise(F.try_subtract(zero, negative_product))
        .alias("p_exact"),
    )
    joined = stats.join(exact, key, "left")
    product = (
        F.when(~clean, F.lit(None))
        .when(F.col("n_zero") > 0, F.lit(0))
        .when(exact_in_double, F.col("p_double").cast("long"))
        .when(surely_overflows, F.lit(None))
        .otherwise(F.col("p_exact"))
    )
    return joined.select(
        key,
        F.when(clean, F.col("s_all")).cast("long").alias("s"),
        product.cast("long").alias("p"),
    )
