from pyspark.sql import functions as F

from oracle import assert_matches_sql
from tierkit.operators.changes import change_feed
from tierkit.plans import cities


def _apply(spark, column, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(column(F.col("s"))).collect()]


def test_change_feed_applied_to_before_gives_after(spark):
    before = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "d")], "id long, v string")
    after = spark.createDataFrame([(1, "a"), (2, "B"), (3, None), (5, "e")], "id long, v string")
    changes = change_feed(before, after, ["id"]).collect()
    assert sorted((r.id, r._change_type) for r in changes) == [
        (2, "update_postimage"), (2, "update_preimage"), (4, "delete"), (5, "insert")]
    state = {r.id: r.v for r in before.collect()}
    for r in changes:
        if r._change_type in ("insert", "update_postimage"):
            state[r.id] = r.v
        elif r._change_type == "delete":
            state.pop(r.id)
    assert state == {r.id: r.v for r in after.collect()}


def test_city_jobs_match_sql(spark, data_dir):
    assert_matches_sql(cities.city_list_refresh(spark, data_dir), cities.CITY_LIST_REFRESH_SQL, data_dir)
    assert_matches_sql(cities.city_name_normalize(spark, data_dir), cities.CITY_NAME_NORMALIZE_SQL, data_dir)
    assert_matches_sql(cities.city_change_feed(spark, data_dir), cities.CITY_CHANGE_FEED_SQL, data_dir)
    assert_matches_sql(cities.city_fetch_diff(spark, data_dir), cities.CITY_FETCH_DIFF_SQL, data_dir)
    assert_matches_sql(cities.city_list_profile(spark, data_dir), cities.CITY_LIST_PROFILE_SQL, data_dir)


def test_city_change_feed_law(spark, data_dir):
    city = spark.read.parquet(f"{data_dir}/city_list.parquet")
    changes = cities.city_change_feed(spark, data_dir)
    dates = sorted(r[0] for r in city.select(F.to_date("fetched_at")).distinct().collect())
    versions = [
        {(r.id, r.name, r.state, r.country) for r in city.filter(F.to_date("fetched_at") == d)
         .select("id", "name", "state", "country").distinct().collect()}
        for d in dates
    ]
    rows = changes.collect()
    for k in range(2, len(versions) + 1):
        state = {row[0]: row for row in versions[k - 2]}
        for r in rows:
            if r._commit_version != k:
                continue
            if r._change_type in ("insert", "update_postimage"):
                state[r.id] = (r.id, r.name, r.state, r.country)
            elif r._change_type == "delete":
                state.pop(r.id)
        assert set(state.values()) == versions[k - 1]


def test_the_fetch_diff_of_no_rows_is_empty(spark, tiny_dir, tmp_path):
    spark.read.parquet(f"{tiny_dir}/city_list.parquet").limit(0).write.parquet(str(tmp_path / "city_list.parquet"))
    assert cities.city_fetch_diff(spark, str(tmp_path)).collect() == []
