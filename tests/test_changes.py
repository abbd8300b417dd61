import datetime as dt

from pyspark.sql import functions as F

from oracle import assert_matches_sql, duckdb_over, diff_rows, normalized
from tierkit.plans import raw_changes
from tierkit.session import new_work_dir
from tierkit.sources.tables import stream_table
from tierkit.streaming.changes import CHANGE_SCHEMA, fan_in, load_bronze


def test_history_and_latest_commit_match_sql(spark, data_dir):
    assert_matches_sql(raw_changes.commit_history(spark, data_dir), raw_changes.COMMIT_HISTORY_SQL, data_dir)
    assert_matches_sql(raw_changes.newest_commits(spark, data_dir), raw_changes.NEWEST_COMMITS_SQL, data_dir)


def test_streamed_jobs_match_sql(spark, data_dir):
    assert_matches_sql(raw_changes.raw_changes_since_version(spark, data_dir),
                       raw_changes.CHANGES_SINCE_VERSION_SQL, data_dir)
    assert_matches_sql(raw_changes.raw_changes_to_bronze(spark, data_dir), raw_changes.BRONZE_SQL, data_dir)
    assert_matches_sql(raw_changes.tier_fan_in(spark, data_dir), raw_changes.FAN_IN_SQL, data_dir)


def _split_log(spark, data_dir, parts):
    """The change log rewritten as many files in shuffled commit order, to stream in small batches."""
    folder = new_work_dir(spark, "split_log")
    log = spark.read.parquet(f"{data_dir}/raw_changes.parquet")
    bucket = F.pmod(F.xxhash64("_commit_version"), F.lit(parts))
    log.repartition(parts, bucket).write.parquet(folder)
    return folder


def test_bronze_does_not_depend_on_batch_boundaries_or_restarts(spark, data_dir):
    folder = _split_log(spark, data_dir, 6)
    root = new_work_dir(spark, "bronze")
    stream = spark.readStream.schema(CHANGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
    kwargs = dict(bronze_path=f"{root}/bronze", log_path=f"{root}/log", checkpoint_root=f"{root}/ckpt")
    first = load_bronze(stream, "raw", **kwargs).collect()
    again = load_bronze(stream, "raw", **kwargs).collect()  # a rerun finds nothing new
    assert sorted(first) == sorted(again)
    assert spark.read.parquet(f"{root}/log").count() == spark.read.parquet(folder).count()
    con = duckdb_over(data_dir)
    assert not diff_rows(first, con.sql(raw_changes.BRONZE_SQL).fetchall())


def test_fan_in_does_not_depend_on_batch_boundaries(spark, data_dir):
    folder = _split_log(spark, data_dir, 5)
    root = new_work_dir(spark, "fan")
    stream = spark.readStream.schema(CHANGE_SCHEMA).option("maxFilesPerTrigger", 2).parquet(folder)
    got = fan_in(stream, ("raw", "raw2"), f"{root}/bronze", f"{root}/ckpt").collect()
    assert not diff_rows(got, duckdb_over(data_dir).sql(raw_changes.FAN_IN_SQL).fetchall())


def test_odd_values_parse_to_null(spark):
    # made-up change rows for the test
    rows = [(1, " 2,5 ", None, "insert", 1), (2, "nan", None, "insert", 1), (3, " 7.50 ", None, "insert", 1),
            (3, "8", None, "update_preimage", 2), (4, "1e3", None, "insert", 1), (5, "-2", None, "delete", 3)]
    df = spark.createDataFrame(
        [(i, v, d, t, ver, None, "raw") for i, v, d, t, ver in rows],
        "idx long, value string, description string, _change_type string, _commit_version long, "
        "_commit_timestamp timestamp_ntz, source_table string",
    )
    folder = new_work_dir(spark, "odd")
    df.write.parquet(folder)
    root = new_work_dir(spark, "odd_bronze")
    out = load_bronze(stream_table(spark, folder, CHANGE_SCHEMA), "raw", f"{root}/b", f"{root}/l", f"{root}/c")
    assert sorted(map(tuple, out.collect())) == [(1, None, 1), (2, None, 1), (3, 7.5, 1), (4, None, 1)]


def test_bucketed_newest_upsert_rewrites_only_touched_buckets(spark):
    import os

    from tierkit.operators.merge import upsert_newest

    def files(path):
        return {os.path.join(r, n): os.stat(os.path.join(r, n)).st_mtime_ns
                for r, _d, names in os.walk(path) for n in names if n.endswith(".parquet")}

    path = new_work_dir(spark, "buckets")
    base = spark.range(200).select(F.col("id").alias("k"), F.lit(1).alias("v"), F.lit("a").alias("s"))
    upsert_newest(base, path, ["k"], ["v"], buckets=16)
    before = files(path)
    batch = spark.createDataFrame([(7, 2, "b"), (7, 0, "old")], "k long, v int, s string")
    out = {r.k: (r.v, r.s) for r in upsert_newest(batch, path, ["k"], ["v"], buckets=16).collect()}
    after = files(path)
    assert out[7] == (2, "b") and len(out) == 200 and out[8] == (1, "a")
    changed = {os.path.dirname(f) for f in before if after.get(f) != before[f]}
    assert len(changed) == 1  # one bucket folder rewritten, fifteen untouched


def test_fan_in_widens_when_the_wide_source_arrives(spark):
    # made-up change rows for the test: the narrow table first, the wide one in a later file
    schema = ("idx long, value string, description string, _change_type string, _commit_version long, "
              "_commit_timestamp timestamp_ntz, source_table string")
    import datetime as dt

    t = [dt.datetime(2024, 1, 1, h) for h in range(4)]
    narrow = spark.createDataFrame([(1, "1.5", None, "insert", 1, t[0], "raw"), (2, "2", None, "insert", 1, t[0], "raw")], schema)
    wide = spark.createDataFrame([(2, "7", "seven", "insert", 1, t[1], "raw2"), (1, "9", "nine", "insert", 2, t[2], "raw2"),
                                  (1, "3", None, "update_postimage", 3, t[3], "raw")], schema)
    folder = new_work_dir(spark, "fan_src")
    narrow.write.parquet(f"{folder}/a")
    root = new_work_dir(spark, "fan")
    stream = spark.readStream.schema(CHANGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder + "/*")
    first = fan_in(stream, ("raw", "raw2"), f"{root}/bronze", f"{root}/ckpt")
    assert "description_state" not in spark.read.parquet(f"{root}/bronze").columns
    assert sorted(map(tuple, first.collect())) == [(1, 1.5, None, "raw"), (2, 2.0, None, "raw")]
    wide.write.parquet(f"{folder}/b")
    second = fan_in(stream, ("raw", "raw2"), f"{root}/bronze", f"{root}/ckpt")
    assert "description_state" in spark.read.parquet(f"{root}/bronze").columns
    assert sorted(map(tuple, second.collect())) == [(1, 3.0, "nine", "raw"), (2, 7.0, "seven", "raw2")]


def test_restored_tables_match_sql(spark, data_dir):
    from tierkit.plans import raw_changes

    assert_matches_sql(raw_changes.raw_tables_as_of(spark, data_dir), raw_changes.RAW_TABLES_AS_OF_SQL, data_dir)


def test_later_changes_lead_from_a_restored_table_to_the_present(spark, data_dir):
    from tierkit.functions.times import local_timestamp_literal
    from tierkit.operators.changes import apply_changes, table_as_of

    changes = spark.read.parquet(f"{data_dir}/raw_changes.parquet")
    keys, middle = ["source_table", "idx"], local_timestamp_literal(dt.datetime(2024, 7, 1))
    then = table_as_of(changes, keys, middle)
    now = apply_changes(then, changes.filter(changes._commit_timestamp > middle), keys)
    present = table_as_of(changes, keys)
    assert 0 < then.count() != present.count()
    assert normalized(now.collect()) == normalized(present.collect())


def test_a_key_deleted_and_inserted_again_is_present(spark):
    from tierkit.operators.changes import table_as_of

    # made-up changes: key 3 is replaced within one version
    log = [(1, "a", "insert", 1), (1, "a", "delete", 2), (1, "b", "insert", 5), (2, "x", "insert", 1), (2, "x", "delete", 3),
           (3, "old", "delete", 4), (3, "new", "insert", 4), (4, None, "update_postimage", 2), (4, "q", "update_preimage", 2)]
    rows = [(*row, dt.datetime(2024, 1, row[3])) for row in log]
    changes = spark.createDataFrame(rows * 2, "idx long, value string, _change_type string, _commit_version long, _commit_timestamp timestamp_ntz")
    assert sorted(map(tuple, table_as_of(changes, ["idx"]).collect())) == [(1, "b", 5), (3, "new", 4), (4, None, 2)]
