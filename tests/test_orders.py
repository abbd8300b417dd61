import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches_sql
from tierkit.functions.arrays import array_sum_product, sum_and_exact_product
from tierkit.operators.grouping import auto_group, auto_group_sql
from tierkit.operators import merge
from tierkit.operators.merge import (
    create_table, filter_by_batch_values, update_where, upsert, upsert_evolve, upsert_newest,
)
from tierkit.plans import orders
from tierkit.session import new_work_dir

BASE = [(1, "bob"), (2, "alice"), (3, "charlie"), (4, "richard"), (5, "qwer")]
UPDATES = [(1, "BOB"), (3, "CHARLIE JR."), (5, "QWER")]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_creates_then_replaces_and_inserts(spark):
    path = new_work_dir(spark, "t")
    base = spark.createDataFrame(BASE, "id long, name string")
    assert _rows(upsert(base, path, ["id"])) == sorted(BASE)
    batch = spark.createDataFrame(UPDATES + [(6, "new")], "id long, name string")
    result = _rows(upsert(batch, path, ["id"]))
    assert result == [(1, "BOB"), (2, "alice"), (3, "CHARLIE JR."), (4, "richard"), (5, "QWER"), (6, "new")]
    assert _rows(upsert(batch, path, ["id"])) == result  # applying twice changes nothing


def test_upsert_rejects_duplicate_batch_keys_and_keeps_null_keys_apart(spark):
    path = new_work_dir(spark, "t")
    with pytest.raises(ValueError):
        upsert(spark.createDataFrame([(1, "a"), (1, "b")], "id long, name string"), path, ["id"])
    upsert(spark.createDataFrame([(None, "a"), (1, "b")], "id long, name string"), path, ["id"])
    out = upsert(spark.createDataFrame([(None, "c")], "id long, name string"), path, ["id"])
    assert sorted(out.collect(), key=str) == sorted([(None, "a"), (1, "b"), (None, "c")], key=str)


def test_upsert_with_ordering_keeps_latest(spark):
    path = new_work_dir(spark, "t")
    batch = spark.createDataFrame([(1, "old", 1), (1, "new", 2), (2, "x", 1)], "id long, name string, v int")
    assert _rows(upsert(batch, path, ["id"], order_by=["v"])) == [(1, "new", 2), (2, "x", 1)]


def _files(path):
    found = {}
    for root, _dirs, names in os.walk(path):
        for name in names:
            if name.endswith(".parquet"):
                full = os.path.join(root, name)
                found[full] = os.stat(full).st_mtime_ns
    return found


def test_partitioned_upsert_rewrites_only_touched_partitions(spark):
    path = new_work_dir(spark, "t")
    base = spark.createDataFrame(BASE, "id long, name string")
    create_table(base, path, ["id"])
    before = _files(path)
    batch = spark.createDataFrame(UPDATES, "id long, name string")
    out = upsert(batch, path, ["id"], partition_by=["id"])
    after = _files(path)
    untouched = [f for f in before if "id=2" in f or "id=4" in f]
    assert untouched and all(after.get(f) == before[f] for f in untouched)
    assert not any(f in after for f in before if "id=1" in f or "id=3" in f or "id=5" in f)
    assert _rows(out.select("id", "name")) == sorted([(1, "BOB"), (2, "alice"), (3, "CHARLIE JR."), (4, "richard"), (5, "QWER")])


def test_partition_scoped_match_keeps_moved_key(spark):
    path = new_work_dir(spark, "t")
    create_table(spark.createDataFrame([(1, "a", 10.0), (2, None, 20.0)], "k long, p string, v double"), path, ["p"])
    batch = spark.createDataFrame([(1, "b", 11.0), (2, None, 21.0)], "k long, p string, v double")
    out = upsert(batch, path, ["k"], partition_by=["p"]).select("k", "p", "v").collect()
    # key 1 moved partition: its old row stays; NULL partitions never match
    expected = [(1, "a", 10.0), (1, "b", 11.0), (2, None, 20.0), (2, None, 21.0)]
    assert sorted(map(tuple, out), key=str) == sorted(expected, key=str)


def test_upsert_evolve_widens_and_overwrites_with_null(spark):
    path = new_work_dir(spark, "t")
    upsert_evolve(spark.createDataFrame(BASE, "id long, name string"), path, ["id"])
    wider = spark.createDataFrame([(1, "Billy", "q1"), (6, "Gandalf", None), (2, None, "q2")],
                                  "id long, name string, quote string")
    out = upsert_evolve(wider, path, ["id"]).select("id", "name", "quote")
    assert sorted(out.collect(), key=lambda r: r.id) == [
        (1, "Billy", "q1"), (2, None, "q2"), (3, "charlie", None), (4, "richard", None),
        (5, "qwer", None), (6, "Gandalf", None),
    ]


def test_batch_value_filter_cross_product_nulls_and_empty(spark):
    target = spark.createDataFrame(
        [(1, "a", 1), (2, "a", 2), (3, "b", 1), (4, None, 1), (5, "c", 1)], "k long, s string, d int"
    )
    batch = spark.createDataFrame([("a", 1), ("b", 2), (None, 1)], "s string, d int")
    got = sorted(r.k for r in filter_by_batch_values(target, batch, ["s", "d"]).collect())
    assert got == [1, 2, 3, 4]
    empty = batch.limit(0)
    assert filter_by_batch_values(target, empty, ["s"]).count() == 5
    with pytest.raises(Exception):
        filter_by_batch_values(target, empty, ["nope"])


def test_update_where_keeps_rows_where_predicate_is_null(spark):
    df = spark.createDataFrame([(1, 1.0), (3, 2.0), (None, 5.0)], "idx long, value double")
    out = update_where(df, F.col("idx") > 2, {"value": 3.14})
    assert sorted(out.collect(), key=str) == sorted([(1, 1.0), (3, 3.14), (None, 5.0)], key=str)


def test_auto_group_classifies_by_type(spark):
    df = spark.createDataFrame([("a", 1, 2.0, None), ("a", 2, 1.0, None), (None, 5, None, None)],
                               "g string, n int, x double, d decimal(10,2)")
    assert sorted(auto_group(df).collect(), key=str) == sorted([("a", None, 3, 3.0), (None, None, 5, None)], key=str)
    assert "GROUP BY ALL" in auto_group_sql(df, "t")
    assert auto_group(df.select("n")).collect()[0][0] == 8


def test_sum_and_exact_product_against_brute_force(spark):
    rows = [(1, 3), (1, 4), (2, None), (2, 1), (3, 0), (3, 5)]
    rows += [(4, 2)] * 62 + [(4, -1)]  # -2**62
    rows += [(5, 2)] * 63 + [(5, -1)]  # -2**63 fits
    rows += [(6, 2)] * 63  # 2**63 overflows
    rows += [(7, 3037000499), (7, 3037000499)]  # just below 2**63
    rows += [(8, -1)] * 5 + [(8, 7)]
    df = spark.createDataFrame(rows, "k long, x long")
    got = {r.k: (r.s, r.p) for r in sum_and_exact_product(df, "k", "x").collect()}
    for k in {r[0] for r in rows}:
        xs = [x for kk, x in rows if kk == k]
        if any(x is None for x in xs):
            assert got[k] == (None, None)
            continue
        p = 1
        for x in xs:
            p *= x
        assert got[k] == (sum(xs), p if -2**63 <= p < 2**63 else None), k


def test_array_sum_product(spark):
    df = spark.createDataFrame([([1, 2, 3, 4],), ([],), ([1, None],)], "a array<int>")
    s, p = array_sum_product(F.col("a"))
    assert [tuple(r) for r in df.select(s, p).collect()] == [(10, 24), (None, None), (None, None)]


def test_order_jobs_match_sql(spark, data_dir):
    assert_matches_sql(orders.reprice_orders(spark, data_dir), orders.REPRICE_ORDERS_SQL, data_dir)
    view = orders.lineitem_totals_view(spark, data_dir)
    assert "CREATE OR REPLACE" in view.sql
    assert_matches_sql(view, orders.LINEITEM_TOTALS_SQL, data_dir)
    assert_matches_sql(orders.line_number_sum_product(spark, data_dir), orders.LINE_NUMBER_SUM_PRODUCT_SQL, data_dir)


def test_revenue_job_after_raw_tier_upsert(spark, tiny_dir):
    o = spark.read.parquet(f"{tiny_dir}/orders.parquet")
    path = new_work_dir(spark, "t")
    create_table(o.filter("o_orderkey % 2 = 0"), path)
    report = orders.revenue_by_status_priority(o.filter("o_orderkey % 4 = 1"), path)
    expected = o.filter("o_orderkey % 2 = 0 OR o_orderkey % 4 = 1").select(
        F.round(F.col("o_totalprice") * 100).cast("long").alias("c")
    ).agg(F.sum("c")).first()[0]
    assert report.agg(F.sum("price_cents")).first()[0] == expected


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
def test_upsert_keeps_other_rows_of_a_timestamp_partition(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        path = new_work_dir(spark, "t")
        rows = lambda *values: spark.createDataFrame(values, "k int, d string, v string").withColumn("d", F.col("d").cast("timestamp_ntz"))
        upsert(rows((1, "2024-03-10 02:30:00", "a"), (2, "2024-03-10 02:30:00", "b")), path, ["k"], partition_by=["d"])
        out = upsert(rows((1, "2024-03-10 02:30:00", "new")), path, ["k"], partition_by=["d"])
        assert sorted((r.k, r.v) for r in out.collect()) == [(1, "new"), (2, "b")]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_upsert_rejects_a_batch_without_all_columns(spark):
    path = new_work_dir(spark, "t")
    upsert(spark.createDataFrame([(1, "a", 2)], "k int, v string, w int"), path, ["k"])
    with pytest.raises(ValueError, match="lacks"):
        upsert(spark.createDataFrame([(1, "b")], "k int, v string"), path, ["k"])


def test_an_interrupted_replacement_is_finished(spark, monkeypatch):
    path = new_work_dir(spark, "t")
    table = lambda *rows: spark.createDataFrame(rows, "k int, v string")
    upsert(table((1, "a"), (2, "b")), path, ["k"])
    write = merge._write

    def stop_midway(df, target, partition_by, mode):
        write(df.limit(0), target, partition_by, mode)
        raise OSError("stopped")

    monkeypatch.setattr(merge, "_write", stop_midway)
    with pytest.raises(OSError):
        upsert(table((3, "c")), path, ["k"])
    monkeypatch.setattr(merge, "_write", write)
    assert _rows(upsert(table((4, "d")), path, ["k"])) == [(1, "a"), (2, "b"), (3, "c"), (4, "d")]


def test_newest_wins_whatever_the_order_of_batches(spark):
    batches = [[(1, 1, "old")], [(1, 3, "new"), (2, 1, "x")], [(1, 2, "late")], [(1, 1, "old")]]
    for order in ((0, 1, 2, 3), (1, 3, 0, 2)):
        path = new_work_dir(spark, "t")
        for at in order:
            out = upsert_newest(spark.createDataFrame(batches[at], "k int, n int, v string"), path, ["k"], ["n"], partition_by=["k"])
        assert sorted((r.k, r.v) for r in out.collect()) == [(1, "new"), (2, "x")]


def test_empty_and_missing_partition_values_stay_apart(spark):
    from tierkit.operators.merge import append_rows, read_table_at, upsert, upsert_newest

    schema = "id long, region string, version long, value string"
    stored = [(1, None, 1, "a"), (2, None, 1, "b"), (3, None, 1, "c"), (4, "", 1, "d"), (5, "x", 1, "e")]
    rows = lambda table: sorted(map(tuple, table.select("id", "region", "version", "value").collect()), key=repr)
    for batch, expected in (
        ([(9, "", 2, "new")], stored + [(9, "", 2, "new")]),
        ([(4, "", 2, "changed")], [row for row in stored if row[0] != 4] + [(4, "", 2, "changed")]),
        ([(1, None, 2, "more")], None),
    ):
        path = new_work_dir(spark, "regions")
        upsert(spark.createDataFrame(stored, schema), path, ["id"], ["region"])
        table = upsert(spark.createDataFrame(batch, schema), path, ["id"], ["region"])
        # A NULL in the match columns never matches, so that row is added.
        assert rows(table) == sorted(expected or stored + batch, key=repr)
        newest = new_work_dir(spark, "regions")
        upsert_newest(spark.createDataFrame(stored, schema), newest, ["id", "region"], ["version"], partition_by=["region"])
        table = upsert_newest(spark.createDataFrame(batch, schema), newest, ["id", "region"], ["version"], partition_by=["region"])
        assert rows(table) == sorted(expected or [row for row in stored if row[0] != 1] + batch, key=repr)
    frame = spark.createDataFrame(stored, schema)
    append_rows(frame, path, ["region"])
    assert read_table_at(frame, path, ["region"]).filter("region = ''").count() == 2
