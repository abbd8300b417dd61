"""File sinks: CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame

# RFC 4180 quoting: fields with a comma, quote or line break are quoted and
# quotes doubled; NULL is an empty unquoted field. Blanks around values are kept.
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes CSV files with a header line and no index column."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv_text(spark, path: str, columns: list[str]) -> DataFrame:
    """Reads CSV files with a header, every column as text, empty fields as NULL."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (
        spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
        .schema(schema)
        .csv(path)
    )
