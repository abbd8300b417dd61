"""CSV files that arrive as lines: header-named text columns, quoting, quarantine, globs.

Landed CSV drops are kept as one row per line (path, line number, text). The
fields of every line are split by one regular expression on the executors, so
files of any size parse in parallel with no per-file task.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One CSV field: a quoted field (quotes doubled inside) or unquoted text up to
# the next comma, starting at the line start or after a comma. The possessive
# parts match without a stack frame per character, so a field may be long.
CSV_FIELD = r'(?<=^|,)("[^"]*+(?:""[^"]*+)*+"|[^,]*)(?=,|$)'
BYTE_ORDER_MARK = "﻿"


def split_csv_fields(line: Column) -> Column:
    """The raw fields of a CSV line, quotes still on."""
    return F.regexp_extract_all(line, F.lit(CSV_FIELD), 1)


def unquote_field(field: Column) -> Column:
    """A field's value: quotes removed and doubled quotes undone; an unquoted empty field is NULL."""
    quoted = field.rlike('^".*"$') & (F.length(field) >= 2)
    inner = F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).when(field == "", F.lit(None)).otherwise(field)


def header_name(field: Column) -> Column:
    """A column name from a header field: byte-order mark dropped, unquoted, trimmed, lower case."""
    return F.lower(F.trim(unquote_field(F.regexp_replace(field, "^" + BYTE_ORDER_MARK, ""))))


def glob_to_regex(glob: str) -> str:
    """A Java regular expression for a path glob; ``*`` and ``?`` never cross ``/``."""
    out, i = [], 0
    while i < len(glob):
        ch = glob[i]
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch == "[":
            end = glob.index("]", i + 1)
            body = glob[i + 1:end]
            if body.startswith("!"):
                body = "^" + body[1:]
            out.append("[" + body + "]")
            i = end
        else:
            out.append(re.escape(ch))
        i += 1
    return "^" + "".join(out) + "$"


def parse_csv_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits landed CSV lines into named fields; returns (parsed lines, quarantined lines).

    ``lines`` holds ``path, line_no, line, landed_at``. A trailing carriage
    return is dropped and blank lines are skipped; line 1 of each file is its
    header. Parsed lines carry ``names`` (the header's column names) and
    ``values`` (the line's values, NULL for missing fields). Lines with more
    fields than their header are quarantined.
    """
    clean = lines.withColumn("line", F.regexp_replace("line", "\r$", ""))
    headers = clean.filter(F.col("line_no") == 1).select(
        "path", F.transform(split_csv_fields(F.col("line")), header_name).alias("names")
    )
    body = clean.filter((F.col("line_no") > 1) & (F.col("line") != "")).withColumn(
        "fields", split_csv_fields(F.col("line"))
    )
    joined = body.join(headers, "path")
    too_long = F.size("fields") > F.size("names")
    parsed = joined.filter(~too_long).withColumn(
        "values",
        F.transform(F.sequence(F.lit(1), F.size("names")), lambda i: unquote_field(F.try_element_at("fields", i))),
    )
    quarantined = joined.filter(too_long).select("path", "line_no", "line", "landed_at")
    return parsed.select("path", "line_no", "landed_at", "names", "values"), quarantined


def replace_first_match(line: Column, pattern: str, replacement: str) -> Column:
    """Replaces the first match of a Java regular expression in the text; later matches stay.

    The pattern is anchored behind a lazy prefix, so group references in the
    replacement are shifted by one to keep their meaning.
    """
    shifted = re.sub(r"\$(\d+)", lambda m: "$" + str(int(m.group(1)) + 1), replacement)
    return F.regexp_replace(line, f"(?s)^(.*?)(?:{pattern})", "$1" + shifted)


def read_csv_raw(spark, path: str, **options) -> DataFrame:
    """Reads CSV files with a header into the raw tier: every column as text, nothing inferred.

    Quoting follows RFC 4180 (doubled quotes), blanks around values are kept,
    and an empty unquoted field is NULL.
    """
    reader = spark.read.options(
        header="true", inferSchema="false", quote='"', escape='"', multiLine="true",
        ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
    )
    return reader.options(**options).csv(path)
