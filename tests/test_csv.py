import re

from oracle import assert_matches_sql, diff_rows
from tierkit.plans import csv_drops
from tierkit.session import new_work_dir
from pyspark.sql import functions as F

from tierkit.sources.csv_files import glob_to_regex, split_csv_fields, unquote_field


def tokenize(line):
    """CSV fields of one line, None for an unquoted empty field; a plain state machine."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, value = i + 1, []
            while j < n:
                if line[j] == '"' and j + 1 < n and line[j + 1] == '"':
                    value.append('"')
                    j += 2
                elif line[j] == '"':
                    break
                else:
                    value.append(line[j])
                    j += 1
            if j < n and (j + 1 == n or line[j + 1] == ","):
                fields.append("".join(value))
                i = j + 1
            else:  # not a well-formed quoted field: take it as written
                k = line.find(",", i)
                k = n if k < 0 else k
                fields.append(line[i:k])
                i = k
        else:
            k = line.find(",", i)
            k = n if k < 0 else k
            fields.append(line[i:k] or None)
            i = k
        if i >= n:
            break
        i += 1
        if i == n:
            fields.append(None)
            break
    return fields


def brute_csv_load(rows):
    files = {}
    for r in rows:
        files.setdefault(r.path, []).append(r)
    table = {}
    for path in sorted(files, key=lambda p: (files[p][0].landed_at, p)):
        lines = sorted(files[path], key=lambda r: r.line_no)
        text = {r.line_no: re.sub("\r$", "", r.line) for r in lines}
        names = [(f or "").lstrip("﻿").strip().lower() for f in tokenize(text[1])]
        batch = {}
        for no in sorted(text):
            if no == 1 or text[no] == "":
                continue
            fields = tokenize(text[no])
            if len(fields) > len(names):
                continue
            values = dict(zip(names, fields + [None] * (len(names) - len(fields))))
            batch[values.get("idx")] = values
        for key, values in batch.items():
            row = table.setdefault(key, {})
            row.update(values)
    return [(k, v.get("value"), v.get("description")) for k, v in table.items()]


def test_tokenizer_on_odd_lines():
    # made-up CSV lines for the test
    assert tokenize('a,,"b, c","say ""hi""",') == ["a", None, "b, c", 'say "hi"', None]
    assert tokenize('""') == [""] and tokenize("") == [None] and tokenize(",") == [None, None]


def test_csv_raw_upsert_matches_sequential_loading(spark, data_dir):
    got = csv_drops.csv_raw_upsert(spark, data_dir).collect()
    rows = spark.read.parquet(f"{data_dir}/csv_lines.parquet").collect()
    assert not diff_rows(got, brute_csv_load(rows))


def test_csv_raw_upsert_on_odd_files(spark):
    # made-up landed files for the test: BOM and spaced header, quotes, extra fields, blanks, restated keys
    import datetime as dt

    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    lines = [
        ("a.csv", 1, "﻿IDX, Value ,description\r", t1), ("a.csv", 2, '1,10,"x, y"', t1),
        ("a.csv", 3, "2,20,", t1), ("a.csv", 4, "", t1), ("a.csv", 5, "3,30,z,extra", t1),
        ("a.csv", 6, '1,11,"say ""a"""', t1),
        ("b.csv", 1, "idx,value", t2), ("b.csv", 2, "1,", t2), ("b.csv", 3, "4,40", t2),
    ]
    df = spark.createDataFrame(lines, "path string, line_no long, line string, landed_at timestamp_ntz")
    root = new_work_dir(spark, "odd_csv")
    table = csv_drops.load_csv_drops(df, f"{root}/t", f"{root}/q")
    got = sorted(table.select("idx", "value", "description").collect(), key=str)
    assert got == sorted([("1", None, 'say "a"'), ("2", "20", None), ("4", "40", None)], key=str)
    assert spark.read.parquet(f"{root}/q").count() == 1
    assert sorted(brute_csv_load(df.collect()), key=str) == [tuple(r) for r in got]


def test_replace_in_lines_matches_sql_and_writes_copies(spark, data_dir):
    out = new_work_dir(spark, "edited")
    assert_matches_sql(csv_drops.csv_replace_in_lines(spark, data_dir, out_path=out),
                       csv_drops.CSV_REPLACE_IN_LINES_SQL, data_dir)
    assert spark.read.text(out).count() > 0


def test_glob_to_regex():
    rx = re.compile(glob_to_regex("landing/raw_csv/2024-0[1-6]-*/*.csv"))
    assert rx.match("landing/raw_csv/2024-03-02/b.csv")
    assert not rx.match("landing/raw_csv/2024-07-02/b.csv")
    assert not rx.match("landing/raw_csv/2024-03-02/x/b.csv")
    assert not rx.match("landing/raw_csv/2024-03-02/b.csvx")


def test_a_long_quoted_field_is_one_field(spark):
    # A field made up for the test: a megabyte of commas and doubled quotes.
    value = 'ab,""c' * 170_000
    line = spark.createDataFrame([(f'1,"{value}",x',)], "line string")
    fields = line.select(F.transform(split_csv_fields(F.col("line")), unquote_field).alias("f")).first().f
    assert fields == ["1", value.replace('""', '"'), "x"]
