"""Set operations over whole rows: multiset differences and unions by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_diff(left: DataFrame, right: DataFrame, names: Sequence[str] = ("left", "right")) -> DataFrame:
    """Rows whose count differs between two tables, as multisets.

    Output: ``side`` (the side holding the surplus), the row's columns, and
    ``n``, the surplus. NULLs compare equal. One aggregation counts both sides,
    partially on every mapper, so repeated rows never pile up in one task.
    """
    columns = left.columns
    tagged = left.select(*columns, F.lit(1).alias("__l"), F.lit(0).alias("__r")).unionByName(
        right.select(*columns, F.lit(0).alias("__l"), F.lit(1).alias("__r"))
    )
    counts = tagged.groupBy(*columns).agg(F.sum("__l").alias("__nl"), F.sum("__r").alias("__nr"))
    surplus = counts.filter(F.col("__nl") != F.col("__nr"))
    return surplus.select(
        F.when(F.col("__nl") > F.col("__nr"), F.lit(names[0])).otherwise(F.lit(names[1])).alias("side"),
        *columns,
        F.abs(F.col("__nl") - F.col("__nr")).cast("long").alias("n"),
    )


def union_batches(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenates frames by column name, keeping duplicates; missing columns are NULL."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out
