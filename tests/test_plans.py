"""Physical plans: filters and partition pruning reach the Parquet scans, no row-at-a-time Python."""

import contextlib
import io

from pyspark.sql import functions as F

from tierkit.operators.merge import create_table, filter_partitions, read_table_at
from tierkit.plans import cities, orders, raw_changes
from tierkit.session import new_work_dir


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_partition_scope_prunes_the_target_scan(spark, data_dir):
    o = spark.read.parquet(f"{data_dir}/orders.parquet")
    path = new_work_dir(spark, "plan")
    create_table(o, path, ["o_orderstatus"])
    batch = o.filter("o_orderkey % 97 = 0 AND o_orderstatus = 'F'")
    scoped = filter_partitions(read_table_at(o, path, ["o_orderstatus"]), batch, ["o_orderstatus"])
    plan = plan_of(scoped)
    scan = plan.split("PartitionFilters: ", 1)[1].split("\n", 1)[0]
    assert scan.startswith("[isnotnull(o_orderstatus") and "= F)" in scan


def test_partition_values_are_pushed_to_the_scan(spark, data_dir):
    o = spark.read.parquet(f"{data_dir}/orders.parquet")
    batch = o.filter("o_orderkey % 1000 = 0")
    plan = plan_of(filter_partitions(o, batch, ["o_orderstatus", "o_orderdate"]))
    # Spark pushes the text column's IN into Parquet; the timestamp_ntz IN runs right after the scan.
    assert "PushedFilters: [In(o_orderstatus" in plan and "o_orderdate#" in plan.split("Filter", 1)[1]


def test_fetch_diff_reads_two_days_and_four_columns(spark, data_dir):
    plan = plan_of(cities.city_fetch_diff(spark, data_dir))
    assert "GreaterThanOrEqual(fetched_at" in plan and "LessThan(fetched_at" in plan
    assert "ReadSchema: struct<id:bigint,name:string,state:string,country:string,fetched_at:timestamp_ntz>" in plan


def test_projections_are_pruned(spark, data_dir):
    plan = plan_of(raw_changes.newest_commits(spark, data_dir))
    assert "ReadSchema: struct<_commit_version:bigint,_commit_timestamp:timestamp_ntz,source_table:string>" in plan
    lines = orders.line_number_sum_product(spark, data_dir)
    assert "ReadSchema: struct<l_orderkey:bigint,l_linenumber:int>" in plan_of(lines)


def test_latest_row_per_key_aggregates_partially(spark):
    from tierkit.operators.merge import latest_per_key

    df = spark.range(100).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"), F.lit("x").alias("s"))
    plan = plan_of(latest_per_key(df, ["k"], ["v"]))
    assert "partial_max_by" in plan


def test_wide_stored_rows_stay_where_they_are(spark):
    from tierkit.operators.merge import latest_stored_rows

    path = new_work_dir(spark, "wide")
    rows = [(1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (2, 1, "c"), (None, 1, "d"), (None, 3, "e")]
    spark.createDataFrame(rows, "k int, v int, wide string").repartition(3).write.parquet(path)
    latest = latest_stored_rows(spark.read.parquet(path), ["k"], ["v"])
    assert "hashpartitioning" not in plan_of(latest)
    assert sorted(map(tuple, latest.collect()), key=str) == [(1, 2, "b"), (2, 1, "c"), (None, 3, "e")]


def test_rows_of_one_partition_are_written_in_place(spark):
    from tierkit.operators.merge import append_rows

    path = new_work_dir(spark, "month")
    append_rows(spark.range(0, 40, 1, 4).withColumn("month", F.lit("2025-01-01")), path, ["month"], one_partition=True)
    stored = spark.read.parquet(path)
    assert stored.count() == 40 and len(stored.inputFiles()) == 4
