"""Auto-grouping: sum every numeric column, grouped by all the other columns.

The measures and dimensions are found from the schema alone. The aggregation is
an ordinary ``groupBy``: Spark sums partially on every mapper, so only one row
per group and mapper crosses the shuffle, however skewed the groups are.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, FractionalType, IntegralType


def is_measure(data_type: DataType, decimals: bool = False) -> bool:
    """Integer and floating columns are measures; decimals only when asked for."""
    if isinstance(data_type, DecimalType):
        return decimals
    return isinstance(data_type, (IntegralType, FractionalType))


def split_columns(
    df: DataFrame,
    measures: Iterable[str] | None = None,
    dimensions: Iterable[str] | None = None,
    decimals: bool = False,
) -> tuple[list[str], list[str]]:
    """(dimensions, measures) of a frame, by type unless named explicitly."""
    forced_measures = set(measures or ())
    forced_dimensions = set(dimensions or ())
    dims, meas = [], []
    for field in df.schema.fields:
        name = field.name
        if name in forced_dimensions:
            dims.append(name)
        elif name in forced_measures or is_measure(field.dataType, decimals):
            meas.append(name)
        else:
            dims.append(name)
    return dims, meas


def auto_group(
    df: DataFrame,
    measures: Iterable[str] | None = None,
    dimensions: Iterable[str] | None = None,
    decimals: bool = False,
) -> DataFrame:
    """Sums the measures under their own names, grouped by the dimensions.

    Dimensions come first in the output. NULL forms a group of its own. With no
    dimensions the result is one row of totals; with no measures it is the
    distinct rows.
    """
    dims, meas = split_columns(df, measures, dimensions, decimals)
    if not meas:
        return df.select(*dims).distinct()
    sums = [F.sum(F.col(f"`{m}`")).alias(m) for m in meas]
    if not dims:
        return df.agg(*sums)
    return df.groupBy(*[F.col(f"`{d}`") for d in dims]).agg(*sums)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def auto_group_sql(df: DataFrame, source: str, **kwargs) -> str:
    """The SQL text of ``auto_group`` over the table or view named ``source``."""
    dims, meas = split_columns(df, **kwargs)
    if not meas:
        return f"SELECT DISTINCT {', '.join(map(_quote, dims))} FROM {source}"
    select = [_quote(d) for d in dims] + [f"SUM({_quote(m)}) AS {_quote(m)}" for m in meas]
    sql = f"SELECT {', '.join(select)} FROM {source}"
    if dims:
        sql += " GROUP BY ALL"
    return sql


def auto_group_view(
    spark: SparkSession,
    df: DataFrame,
    source_view: str,
    view_name: str,
    **kwargs,
) -> str:
    """Publishes ``auto_group`` of ``df`` as a replaceable view and returns its SQL.

    ``df`` is registered as the temporary view ``source_view`` first; the
    published view selects from it, so no rows are aggregated until the view is
    read.
    """
    df.createOrReplaceTempView(source_view)
    body = auto_group_sql(df, _quote(source_view), **kwargs)
    sql = f"CREATE OR REPLACE TEMPORARY VIEW {_quote(view_name)} AS {body}"
    spark.sql(sql)
    return sql
