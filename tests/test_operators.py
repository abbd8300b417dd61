import pytest
from pyspark.sql import functions as F

from tierkit.operators.profile import check_counts, profile_columns, profile_columns_approx
from tierkit.operators.sets import table_diff, union_batches


def test_table_diff_counts_surplus_rows(spark):
    left = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "id int, v string")
    right = spark.createDataFrame([(1, "a"), (2, None), (2, None), (4, "d")], "id int, v string")
    got = sorted(map(tuple, table_diff(left, right).collect()), key=str)
    assert got == sorted([("left", 1, "a", 1), ("right", 2, None, 1), ("left", 3, "c", 1), ("right", 4, "d", 1)], key=str)


def test_union_batches_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "idx long, value string")
    b = spark.createDataFrame([("y", 2, "d")], "value string, idx long, description string")
    out = union_batches([a, b, a])
    assert out.columns == ["idx", "value", "description"]
    assert sorted(out.collect(), key=str) == sorted([(1, "x", None), (2, "y", "d"), (1, "x", None)], key=str)


def test_profiles_exact_and_sketched(spark):
    df = spark.range(5000).select(
        (F.col("id") % 7).alias("small"), F.col("id").cast("string").alias("big"),
        F.when(F.col("id") % 2 == 0, F.col("id") * 0.5).alias("half"),
    )
    exact = {r.column: r for r in profile_columns(df).collect()}
    approx = {r.column: r for r in profile_columns_approx(df).collect()}
    assert (exact["small"].n_distinct, exact["half"].n_null, exact["big"].n_rows) == (7, 2500, 5000)
    assert approx["small"].n_distinct_approx == 7
    assert abs(approx["big"].n_distinct_approx - 5000) <= 250
    assert approx["half"].n_null == 2500


def test_check_counts_flags_mismatches(spark):
    actual = spark.createDataFrame([("doc1", 148), ("doc2", 10)], "check string, n long")
    expected = spark.createDataFrame([("doc1", 148), ("doc3", 5)], "check string, n long")
    got = {r.check: (r.expected, r.actual, r.ok) for r in check_counts(actual, expected, ["check"]).collect()}
    assert got == {"doc1": (148, 148, True), "doc2": (None, 10, False), "doc3": (5, None, False)}


def test_a_key_holding_a_third_of_the_rows(spark):
    from tierkit.functions.arrays import sum_and_exact_product
    from tierkit.operators.grouping import auto_group
    from tierkit.operators.merge import latest_per_key

    # key 0 holds a third of 30,000 rows; the others are spread out
    df = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).alias("k"),
        F.col("id").alias("v"),
        (F.col("id") % 2 + 1).alias("x"),
    )
    latest = {r.k: r.v for r in latest_per_key(df, ["k"], ["v"]).collect()}
    assert latest[0] == 29997 and len(latest) == 20001
    totals = {r.k: r.v for r in auto_group(df.select("k", "v"), dimensions=["k"]).collect()}
    assert totals[0] == sum(range(0, 30000, 3))
    hot = {r.k: (r.s, r.p) for r in sum_and_exact_product(df.select("k", "x"), "k", "x").collect()}
    ones_and_twos = [i % 2 + 1 for i in range(0, 30000, 3)]
    assert hot[0][0] == sum(ones_and_twos) and hot[0][1] is None  # 2**5000 overflows
    diff = table_diff(df.select("k"), df.filter("k <> 0 OR v < 15000").select("k"))
    assert [(r.side, r.k, r.n) for r in diff.collect()] == [("left", 0, 5000)]
