"""Jobs on the change log of the raw tables: history, starting points, bronze loads, fan-in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tierkit.functions.times import local_timestamp_literal
from tierkit.operators.changes import latest_commit, load_history, table_as_of
from tierkit.operators.merge import append_rows
from tierkit.session import new_work_dir
from tierkit.sources.tables import read_path_table, read_table, stream_table
from tierkit.streaming.changes import CHANGE_SCHEMA, changes_since_version, fan_in, load_bronze
from tierkit.streaming.runner import drain_to_table

# Columns that identify a change row: rows equal in them are copies.
CHANGE_ROW_KEY = ["source_table", "_commit_version", "_change_type", "idx"]


def change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw tables' change log, read as a stream of its files."""
    return stream_table(spark, f"{data_dir.rstrip('/')}/raw_changes.parquet", CHANGE_SCHEMA)


def commit_history(spark: SparkSession, data_dir: str, audit_path: str | None = None) -> DataFrame:
    """Write metrics per commit of each raw table, appended to an audit table and read back."""
    history = load_history(read_table(spark, data_dir, "raw_changes"), row_key=CHANGE_ROW_KEY)
    path = audit_path or new_work_dir(spark, "load_history")
    append_rows(history, path)
    return read_path_table(spark, path).select(
        "source_table", "_commit_version", "_commit_timestamp", "num_inserted", "num_updated", "num_deleted"
    )


COMMIT_HISTORY_SQL = """
SELECT source_table, _commit_version, max(_commit_timestamp) AS _commit_timestamp,
       count(*) FILTER (WHERE _change_type = 'insert') AS num_inserted,
       count(*) FILTER (WHERE _change_type = 'update_postimage') AS num_updated,
       count(*) FILTER (WHERE _change_type = 'delete') AS num_deleted
FROM (SELECT DISTINCT * FROM raw_changes) GROUP BY ALL
"""


def newest_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw table's newest commit: where a change stream usually starts."""
    return latest_commit(read_table(spark, data_dir, "raw_changes"))


NEWEST_COMMITS_SQL = """
SELECT source_table, max(_commit_version) AS _commit_version,
       arg_max(_commit_timestamp, _commit_version) AS _commit_timestamp
FROM raw_changes GROUP BY ALL
"""


def raw_changes_since_version(
    spark: SparkSession, data_dir: str, table: str = "raw", version: int = 4000,
    out_path: str | None = None, checkpoint: str | None = None,
) -> DataFrame:
    """Streams one raw table's change rows from a commit version on into a table, as delivered."""
    out = out_path or new_work_dir(spark, "changes_since")
    ckpt = checkpoint or new_work_dir(spark, "checkpoint")
    drain_to_table(changes_since_version(change_stream(spark, data_dir), table, version), out, ckpt)
    return spark.read.schema(CHANGE_SCHEMA).parquet(out)


CHANGES_SINCE_VERSION_SQL = """
SELECT * FROM raw_changes WHERE source_table = 'raw' AND _commit_version >= 4000
"""


def raw_changes_to_bronze(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Carries the raw table's changes into bronze and archives every change row."""
    root = work_dir or new_work_dir(spark, "bronze_load")
    return load_bronze(
        change_stream(spark, data_dir), "raw",
        bronze_path=f"{root}/bronze", log_path=f"{root}/change_log", checkpoint_root=f"{root}/_checkpoints",
    )


BRONZE_SQL = r"""
WITH k AS (
  SELECT idx, _commit_version, _change_type,
         CASE WHEN value IN ('nan', 'None', '<NA>') THEN NULL ELSE value END AS v
  FROM raw_changes WHERE source_table = 'raw' AND _change_type IN ('insert', 'update_postimage'))
SELECT idx,
       CASE WHEN regexp_matches(v, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$') THEN CAST(trim(v) AS DOUBLE) END AS value,
       _commit_version
FROM k QUALIFY row_number() OVER (
  PARTITION BY idx ORDER BY _commit_version DESC, (_change_type = 'update_postimage') DESC) = 1
"""


def tier_fan_in(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Feeds one bronze table from the change streams of ``raw`` and the wider ``raw2``."""
    root = work_dir or new_work_dir(spark, "fan_in")
    return fan_in(change_stream(spark, data_dir), ("raw", "raw2"), f"{root}/bronze", f"{root}/_checkpoint")


FAN_IN_SQL = r"""
WITH k AS (
  SELECT *, CASE WHEN regexp_matches(v0, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$') THEN CAST(trim(v0) AS DOUBLE) END AS v
  FROM (SELECT *, CASE WHEN value IN ('nan', 'None', '<NA>') THEN NULL ELSE value END AS v0 FROM raw_changes)
  WHERE _change_type IN ('insert', 'update_postimage')),
val AS (SELECT idx, v, source_table FROM k QUALIFY row_number() OVER (PARTITION BY idx
        ORDER BY _commit_timestamp DESC, (source_table = 'raw2') DESC, (_change_type = 'update_postimage') DESC) = 1),
des AS (SELECT idx, description FROM k WHERE source_table = 'raw2' QUALIFY row_number() OVER (PARTITION BY idx
        ORDER BY _commit_timestamp DESC, (_change_type = 'update_postimage') DESC) = 1)
SELECT val.idx, val.v AS value, des.description, val.source_table FROM val LEFT JOIN des USING (idx)
"""


# Both raw tables are restored as they stood at this time.
RESTORE_TIME = dt.datetime(2024, 7, 1)


def raw_tables_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = RESTORE_TIME) -> DataFrame:
    """The rows of both raw tables at a given time, restored from their change log, deletes included."""
    changes = read_table(spark, data_dir, "raw_changes")
    restored = table_as_of(changes, ["source_table", "idx"], local_timestamp_literal(as_of))
    return restored.select("source_table", "idx", "value", "description", "_commit_version")


RAW_TABLES_AS_OF_SQL = """
WITH c AS (SELECT *, CASE _change_type WHEN 'update_postimage' THEN 2 WHEN 'insert' THEN 1 ELSE 0 END AS strength
           FROM raw_changes
           WHERE _commit_timestamp <= TIMESTAMP '2024-07-01 00:00:00' AND _change_type <> 'update_preimage'),
n AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY source_table, idx
                                                 ORDER BY _commit_version DESC, strength DESC) = 1)
SELECT source_table, idx, value, description, _commit_version FROM n WHERE strength > 0
"""
