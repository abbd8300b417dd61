"""Carrying change rows from raw tables into the typed bronze tier as streams.

The change log of the raw tables (one row per inserted, deleted or updated row,
tagged with the commit) is read as a file stream. Every run drains what is new,
archives it, and upserts the latest change per key into bronze, so the bronze
table does not depend on batch boundaries, arrival order or replays.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from tierkit.functions.numbers import parse_measure
from tierkit.functions.times import local_timestamp_literal
from tierkit.operators.changes import filter_changes
from tierkit.operators.merge import append_rows, upsert_newest, upsert_newest_per_group
from tierkit.sources.tables import read_path_table, table_exists
from tierkit.streaming.runner import drain_to_table, drain_with

CHANGE_SCHEMA = StructType([
    StructField("idx", LongType()),
    StructField("value", StringType()),
    StructField("description", StringType()),
    StructField("_change_type", StringType()),
    StructField("_commit_version", LongType()),
    StructField("_commit_timestamp", TimestampNTZType()),
    StructField("source_table", StringType()),
])

# Where a stream starts when its target has no write history.
EPOCH_START = dt.datetime(1990, 1, 1)

HISTORY_SCHEMA = "write_id bigint, last_commit_timestamp timestamp_ntz, rows_applied bigint"
# Hash buckets of the bronze key: a micro-batch rewrites only the buckets it touches.
BRONZE_BUCKETS = 64


def changes_since_version(changes: DataFrame, table: str, version: int) -> DataFrame:
    """Change rows of one raw table from a commit version on, as delivered."""
    return changes.filter((F.col("source_table") == table) & (F.col("_commit_version") >= version))


def bronze_rows(changes: DataFrame) -> DataFrame:
    """Inserts and post-images typed for bronze: the value as a number, ranked for ties.

    Within one commit a post-image outranks an insert of the same key.
    """
    kept = filter_changes(changes)
    return kept.select(
        "idx",
        parse_measure(F.col("value")).alias("value"),
        "_commit_version",
        F.when(F.col("_change_type") == "update_postimage", 1).otherwise(0).alias("_change_rank"),
        "_commit_timestamp",
    )


def apply_to_bronze(batch: DataFrame, bronze_path: str, history_path: str | None, write_id: int) -> None:
    """Upserts one batch of change rows into bronze; the newest commit of a key wins."""
    rows = bronze_rows(batch).persist()
    upsert_newest(
        rows.drop("_commit_timestamp"), bronze_path, ["idx"], ["_commit_version", "_change_rank"],
        buckets=BRONZE_BUCKETS,
    )
    if history_path is not None:
        entry = rows.agg(
            F.lit(write_id).cast("long").alias("write_id"),
            F.max("_commit_timestamp").alias("last_commit_timestamp"),
            F.count(F.lit(1)).alias("rows_applied"),
        ).filter("rows_applied > 0")
        if table_exists(batch.sparkSession, history_path):  # a replayed batch is listed already
            listed = batch.sparkSession.read.schema(entry.schema).parquet(history_path)
            entry = entry.join(listed.select("write_id"), "write_id", "left_anti").select(*entry.columns)
        append_rows(entry, history_path)
    rows.unpersist()


def load_bronze(
    changes: DataFrame,
    table: str,
    bronze_path: str,
    log_path: str,
    checkpoint_root: str,
    history_path: str | None = None,
) -> DataFrame:
    """Drains a change stream: archives every change row, upserts one table's changes into bronze.

    Both outputs keep their own checkpoint, so a restart applies nothing twice.
    Returns the bronze table (``idx``, ``value``, ``_commit_version``).
    """
    drain_to_table(changes, log_path, f"{checkpoint_root}/log")
    ours = changes.filter(F.col("source_table") == table)
    drain_with(
        ours,
        lambda batch, batch_id: apply_to_bronze(batch, bronze_path, history_path, batch_id),
        f"{checkpoint_root}/bronze",
    )
    return bronze_table(bronze_path)


def bronze_table(bronze_path: str) -> DataFrame:
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    schema = "idx bigint, value double, _commit_version bigint, _change_rank int, _bucket int"
    return spark.read.schema(schema).parquet(bronze_path).select("idx", "value", "_commit_version")


def last_write_time(spark, history_path: str) -> dt.datetime:
    """The newest commit time a bronze load applied, or 1990-01-01 without history."""
    if not table_exists(spark, history_path):
        return EPOCH_START
    latest = spark.read.schema(HISTORY_SCHEMA).parquet(history_path).agg(
        F.max("last_commit_timestamp")
    ).first()[0]
    return latest or EPOCH_START


def resume_bronze(
    changes: DataFrame,
    table: str,
    bronze_path: str,
    history_path: str,
    log_path: str,
    checkpoint_root: str,
) -> DataFrame:
    """Continues a bronze load from the bronze table's last write time.

    The change stream is started at that time, inclusive; changes already
    applied are applied again without effect.
    """
    start = last_write_time(changes.sparkSession, history_path)
    later = changes.filter(F.col("_commit_timestamp") >= local_timestamp_literal(start))
    return load_bronze(later, table, bronze_path, log_path, checkpoint_root, history_path)


def fan_in_rows(batch: DataFrame, wide_source: str) -> DataFrame:
    """Typed change rows of all sources with the ordering that picks each column group's winner.

    Rows order by commit time, then the wide source, then post-image over insert.
    """
    kept = filter_changes(batch)
    order = F.struct(
        F.col("_commit_timestamp"),
        (F.col("source_table") == wide_source).cast("int"),
        (F.col("_change_type") == "update_postimage").cast("int"),
    )
    return kept.select(
        "idx",
        order.alias("order"),
        parse_measure(F.col("value")).alias("value"),
        "source_table",
        "description",
        (F.col("source_table") == wide_source).alias("has_description"),
    )


def fan_in(changes: DataFrame, sources: tuple[str, str], bronze_path: str, checkpoint: str) -> DataFrame:
    """Feeds one bronze table from the change streams of a narrow and a wide raw table.

    Each idx takes its value (and the name of the source that gave it) from its
    newest applied row over both sources, and its description from its newest
    applied row of the wide source only: applying a narrow row keeps the stored
    description. One stream over the union of both sources keeps one checkpoint
    with the progress of each.
    """
    narrow, wide = sources
    streams = changes.filter(F.col("source_table") == narrow).drop("description").unionByName(
        changes.filter(F.col("source_table") == wide), allowMissingColumns=True
    )
    groups = {
        "value_state": (["value", "source_table"], None),
        "description_state": (["description"], "has_description"),
    }

    def apply(batch: DataFrame, _batch_id: int) -> None:
        upsert_newest_per_group(fan_in_rows(batch, wide), bronze_path, ["idx"], "order", groups)

    drain_with(streams, apply, checkpoint)
    table = read_path_table(changes.sparkSession, bronze_path)
    if "description_state" not in table.columns:
        table = table.withColumn("description_state", F.lit(None).cast("struct<description: string>"))
    return table.select(
        "idx",
        F.col("value_state.value").alias("value"),
        F.col("description_state.description").alias("description"),
        F.col("value_state.source_table").alias("source_table"),
    )
