"""Jobs on landed CSV drops: loading them into the raw tier, and editing their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierkit.operators.merge import append_rows, upsert_evolve
from tierkit.session import new_work_dir
from tierkit.sources.csv_files import glob_to_regex, parse_csv_lines, replace_first_match
from tierkit.sources.tables import read_table

RAW_COLUMNS = ["idx", "value", "description"]


def latest_values_per_key(parsed: DataFrame, key: str) -> DataFrame:
    """Per key, every column's value from the latest line of a file that has that column.

    Files apply in landing order, then path order; within a file the last line
    of a key wins. A file without some column leaves that column's stored value
    alone, which is what upserting file after file, widening the table as new
    columns appear, would leave. Only the column names of the table are collected.
    """
    found = parsed.select(F.explode("names").alias("n")).distinct().collect()
    names = sorted({row["n"] for row in found if row["n"] is not None})
    key_at = F.array_position("names", key).cast("int")
    entries = parsed.select(
        F.when(key_at > 0, F.try_element_at("values", key_at)).alias("__key"),
        F.struct("landed_at", "path", "line_no").alias("__order"),
        F.inline(F.arrays_zip(F.col("names").alias("name"), F.col("values").alias("value"))),
    )
    wide = entries.groupBy("__key").pivot("name", names).agg(F.max_by("value", "__order"))
    others = [n for n in names if n != key]
    return wide.select(F.col("__key").alias(key), *[F.col(f"`{n}`") for n in others])


def load_csv_drops(lines: DataFrame, table_path: str, quarantine_path: str, key: str = "idx") -> DataFrame:
    """Loads landed CSV lines into the raw tier, every column as text, upserting on ``key``.

    Lines with more fields than their header go to the quarantine table. The
    table is created on the first load and widened when files bring new
    columns.
    """
    parsed, quarantined = parse_csv_lines(lines)
    append_rows(quarantined, quarantine_path)
    return upsert_evolve(latest_values_per_key(parsed, key), table_path, [key])


def csv_raw_upsert(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Loads every landed CSV drop into the raw table keyed by idx."""
    root = work_dir or new_work_dir(spark, "csv_raw")
    table = load_csv_drops(read_table(spark, data_dir, "csv_lines"), f"{root}/raw", f"{root}/quarantine")
    for name in RAW_COLUMNS:
        if name not in table.columns:
            table = table.withColumn(name, F.lit(None).cast("string"))
    return table.select(*RAW_COLUMNS)


# Files of the first half of 2024, and the junk spellings to blank out in them.
EDIT_GLOB = "landing/raw_csv/2024-0[1-6]-*/*.csv"
EDIT_PATTERN = "NaN|n/a"
EDIT_REPLACEMENT = ""


def replace_in_lines(lines: DataFrame, glob: str, pattern: str, replacement: str, out_path: str) -> DataFrame:
    """Replaces the first match on every line of the files matching ``glob``; writes edited copies.

    The copies go below ``out_path``, one folder per source path, with lines in
    their original order; the inputs are not touched. A long file is edited by
    several tasks, and its folder holds their parts in order. Returns the edited lines.
    """
    matching = lines.filter(F.col("path").rlike(glob_to_regex(glob)))
    edited = matching.select("path", "line_no", replace_first_match(F.col("line"), pattern, replacement).alias("line"))
    (
        edited.repartitionByRange("path", "line_no").sortWithinPartitions("path", "line_no")
        .select("path", "line").write.partitionBy("path").text(out_path)
    )
    return edited


def csv_replace_in_lines(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Blanks the first NaN or n/a on each line of the first half-year's CSV drops."""
    out = out_path or new_work_dir(spark, "csv_edited")
    lines = read_table(spark, data_dir, "csv_lines")
    return replace_in_lines(lines, EDIT_GLOB, EDIT_PATTERN, EDIT_REPLACEMENT, out)


CSV_REPLACE_IN_LINES_SQL = r"""
SELECT path, line_no, regexp_replace(line, 'NaN|n/a', '') AS line FROM csv_lines
WHERE regexp_matches(path, '^landing/raw_csv/2024-0[1-6]-[^/]*/[^/]*\.csv$')
"""
