"""Upserts into Parquet path tables: match on a key, replace, insert, never delete.

A merge is expressed as joins the optimizer plans: an anti join keeps the target
rows the batch does not touch, a union adds the batch. Only the partitions that
occur in the batch are read and rewritten when the table is partitioned, so the
cost of a small batch does not grow with the table. The merged rows are staged
first and then written over the target, because Spark cannot overwrite a path it
is reading. Where the staged rows lie is recorded beside the table until they
are written, and the next upsert finishes a replacement that was interrupted.
This assumes one writer at a time and is not atomic across partitions.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampNTZType

from tierkit.functions.times import local_timestamp_literal
from tierkit.session import materialize, new_work_dir, release
from tierkit.sources.tables import read_path_table, table_exists
from tierkit.storage import any_path_matches, read_text, remove_own_folder, write_text


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur more than once, with their counts. NULL is a key value."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).filter("n_rows > 1")


def assert_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raises when a key occurs twice in the frame."""
    sample = duplicate_keys(df, keys).limit(5).collect()
    if sample:
        raise ValueError(f"batch holds duplicate keys {list(keys)}: {[r.asDict() for r in sample]}")


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keeps, for every key, the row with the greatest ``order_by`` values.

    ``max_by`` aggregates partially before the shuffle, so a hot key is reduced
    on every mapper instead of landing whole in one task.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.dropDuplicates(list(keys))
    row = F.struct(*[F.col(f"`{c}`") for c in others])
    order = F.struct(*[F.col(f"`{c}`") for c in order_by])
    picked = df.groupBy(*keys).agg(F.max_by(row, order).alias("__row"))
    return picked.select(*[F.col(f"`{k}`") for k in keys], "__row.*").select(*df.columns)


def latest_stored_rows(table: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """``latest_per_key`` for a frame read from Parquet files whose rows are wide, such as nested payloads.

    Only keys and ordering values are sorted. The rows that lose are then left out by their place in the files,
    so where few rows share a key, the wide rows are neither sorted nor sent anywhere.
    """
    place = {"__file": F.xxhash64("_metadata.file_path"), "__row": F.col("_metadata.row_index")}
    placed = table.withColumns(place)
    newest = Window.partitionBy(*keys).orderBy(*[F.desc(name) for name in (*order_by, *place)])
    ranked = placed.select(*dict.fromkeys([*keys, *order_by]), *place).withColumn("__rank", F.row_number().over(newest))
    beaten = materialize(ranked.filter("__rank > 1").select(*place), "beaten-rows")
    return placed.join(beaten, list(place), "left_anti").select(*table.columns)


def filter_by_batch_values(target: DataFrame, batch: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Target rows whose value in every column is one of the batch's values there.

    A NULL in the batch admits NULL. Columns are independent, so every
    combination of the values passes. An empty batch sets no condition.
    """
    if not batch.select(*columns).take(1):
        return target
    out = target
    for name in columns:
        values = batch.select(F.col(f"`{name}`").alias("__value")).distinct()
        out = out.join(values, out[f"`{name}`"].eqNullSafe(values["__value"]), "left_semi")
    return out


def filter_partitions(target: DataFrame, batch: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Target rows in the partitions of the batch, as literal filters that prune the scan.

    The values collected are partition names, of which a table has no more than the Spark driver lists anyway.
    """
    out = target
    for name in partition_by:
        column = batch.schema[name]
        values = [row[0] for row in batch.select(F.col(f"`{name}`")).distinct().collect()]
        if isinstance(column.dataType, TimestampNTZType):
            values = [None if value is None else local_timestamp_literal(value) for value in values]
        if values:
            out = out.filter(membership(F.col(f"`{name}`"), values))
    return out


def membership(column: Column, values: list) -> Column:
    """``column IN values``, also true for NULL when the values hold a NULL."""
    present = [v for v in values if v is not None]
    condition = column.isin(present) if present else F.lit(False)
    if len(present) != len(values):
        condition = condition | column.isNull()
    return condition


# Spark puts empty text and NULL in the same partition folder and reads NULL back. Empty text is therefore stored as this.
EMPTY_TEXT = "__EMPTY_TEXT__"


def _text_partitions(df: DataFrame, partition_by: Sequence[str]) -> list[str]:
    return [name for name in partition_by if isinstance(df.schema[name].dataType, StringType)]


def _naming_empty_text(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows as they are written: empty partition texts get a folder of their own."""
    named = {n: F.when(F.col(f"`{n}`") == "", EMPTY_TEXT).otherwise(F.col(f"`{n}`")) for n in _text_partitions(df, partition_by)}
    return df.withColumns(named) if named else df


def _restoring_empty_text(df: DataFrame, path: str, partition_by: Sequence[str]) -> DataFrame:
    """Rows as they were given, for a table that has folders of empty texts."""
    for name in _text_partitions(df, partition_by):
        above = "*/" * list(partition_by).index(name)
        if any_path_matches(f"{path.rstrip('/')}/{above}{name}={EMPTY_TEXT}"):
            df = df.withColumn(name, F.when(F.col(f"`{name}`") == EMPTY_TEXT, "").otherwise(F.col(f"`{name}`")))
    return df


def _clustered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows of one table partition gathered into few tasks before a partitioned write.

    Without it every task writes a file into every partition it holds rows of.
    The rebalance hint lets adaptive execution split a partition that is too
    large for one task, so a hot partition value does not serialize the write.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def _write(df: DataFrame, path: str, partition_by: Sequence[str], mode: str) -> None:
    writer = _clustered(_naming_empty_text(df, partition_by), partition_by).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def _partition_types(df: DataFrame, partition_by: Sequence[str]) -> StructType | None:
    if not partition_by:
        return None
    return StructType([df.schema[name] for name in partition_by])


def create_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Writes a new table; fails if one exists at the path."""
    _write(df, path, partition_by, "errorifexists")


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = (), one_partition: bool = False) -> None:
    """Appends rows to a table, creating it when missing.

    Rows that all belong to ``one_partition`` are written where they are, as there is nothing to gather.
    """
    named = _naming_empty_text(df, partition_by)
    writer = (named if one_partition else _clustered(named, partition_by)).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table_at(df_like: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Reads a path table that has ``df_like``'s schema, partition columns included.

    The known schema spares listing every file's footer, which a table with
    many partitions would make slow.
    """
    table = df_like.sparkSession.read.schema(df_like.schema).parquet(path)
    return _restoring_empty_text(table, path, partition_by)


def _replacement_note(path: str) -> str:
    return f"{path.rstrip('/')}._replacing"


def _replace_from_staging(merged: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Stages the merged rows, notes where, writes them over the table and clears the note."""
    spark = merged.sparkSession
    staging = new_work_dir(spark, "staging")
    merged.write.parquet(staging)
    write_text(_replacement_note(path), "\n".join([staging, merged.schema.json(), *partition_by]))
    _write(spark.read.schema(merged.schema).parquet(staging), path, partition_by, "overwrite")
    write_text(_replacement_note(path), "")
    remove_own_folder(staging)


def finish_replacement(spark: SparkSession, path: str) -> None:
    """Writes staged rows over the table again if an earlier replacement was interrupted."""
    noted = read_text(_replacement_note(path))
    if noted:
        staging, schema, *partition_by = noted.split("\n")
        staged = spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(staging)
        _write(staged, path, partition_by, "overwrite")
        write_text(_replacement_note(path), "")


def _check_columns(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Raises when the table has columns that the batch lacks, since replaced rows would lose them."""
    missing = [name for name in spark.read.parquet(path).columns if name not in batch.columns]
    if missing:
        raise ValueError(f"the batch lacks the table's columns {missing}; upsert_evolve keeps their values")


BUCKET = "_bucket"


def key_bucket(keys: Sequence[str], buckets: int) -> Column:
    """A stable bucket number of the key, for partitioning a keyed table into ``buckets`` parts."""
    return F.pmod(F.xxhash64(*[F.col(f"`{k}`") for k in keys]), F.lit(buckets)).cast("int")


def upsert(
    batch: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_by: Sequence[str] = (),
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Upserts ``batch`` into the Parquet table at ``path`` and returns the table.

    Target rows whose key is in the batch are replaced, new keys are inserted and
    all other rows are kept. Keys compare with ``=``, so a NULL key never
    matches. Without ``order_by`` a batch holding a key twice is rejected; with
    it, the row with the greatest ordering values wins. The table is created on
    the first call. A batch that lacks columns of the table is rejected. The
    batch is computed once.

    With ``partition_by``, matching is scoped to the partitions present in the
    batch: the partition columns join the key, only those partitions are read,
    and only they are rewritten. A key whose partition value changed keeps its
    old row and gains the new one.
    """
    spark = batch.sparkSession
    match_on = [*keys, *[p for p in partition_by if p not in keys]]
    finish_replacement(spark, path)
    exists = table_exists(spark, path)
    if exists:
        _check_columns(spark, batch, path)
    if order_by:
        batch = latest_per_key(batch, match_on, order_by)
    batch = materialize(batch, "upsert-batch")
    if not order_by:
        assert_unique_keys(batch, match_on)
    if not exists:
        create_table(batch, path, partition_by)
    else:
        target = filter_partitions(read_table_at(batch, path, partition_by), batch, partition_by)
        kept = target.join(batch.select(*match_on), match_on, "left_anti")
        _replace_from_staging(kept.unionByName(batch.select(*target.columns)), path, partition_by)
    table = read_table_at(batch, path, partition_by)
    release(batch)
    return table


def upsert_evolve(batch: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Upserts a batch that may bring new columns and lack others.

    The table gains the batch's new columns, NULL on rows the batch does not
    touch. Matched rows take every column the batch has, NULLs included, and
    keep the columns it lacks. Unmatched batch rows are inserted with NULL in
    the columns they lack.
    """
    spark = batch.sparkSession
    keys = list(keys)
    finish_replacement(spark, path)
    batch = materialize(batch, "upsert-batch")
    assert_unique_keys(batch, keys)
    if not table_exists(spark, path):
        create_table(batch, path)
    else:
        _replace_from_staging(evolve_merge(read_path_table(spark, path), batch, keys), path, ())
    release(batch)
    return read_path_table(spark, path)


def evolve_merge(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of ``target`` after an evolving upsert of ``batch`` (see ``upsert_evolve``)."""
    keys = list(keys)
    batch_cols = [c for c in batch.columns if c not in keys]
    renamed = batch.select(
        *[F.col(f"`{k}`") for k in keys],
        *[F.col(f"`{c}`").alias(f"__b_{c}") for c in batch_cols],
        F.lit(True).alias("__in_batch"),
    )
    joined = target.join(renamed, keys, "full_outer")
    in_batch = F.col("__in_batch").isNotNull()
    out = [F.col(f"`{k}`") for k in keys]
    for name in target.columns:
        if name in keys:
            continue
        if name in batch_cols:
            out.append(F.when(in_batch, F.col(f"`__b_{name}`")).otherwise(F.col(f"`{name}`")).alias(name))
        else:
            out.append(F.col(f"`{name}`"))
    for name in batch_cols:
        if name not in target.columns:
            out.append(F.col(f"`__b_{name}`").alias(name))
    return joined.select(*out)


def update_where(df: DataFrame, predicate: Column | str, values: Mapping[str, object]) -> DataFrame:
    """Sets columns to new values on the rows where ``predicate`` is true.

    Rows where it is false or NULL keep all values; column types are kept.
    """
    condition = F.expr(predicate) if isinstance(predicate, str) else predicate
    types = {f.name: f.dataType for f in df.schema.fields}
    updates = {}
    for name, value in values.items():
        new = value if isinstance(value, Column) else F.lit(value)
        updates[name] = F.when(condition, new.cast(types[name])).otherwise(F.col(f"`{name}`"))
    return df.withColumns(updates)


def upsert_newest(
    batch: DataFrame,
    path: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    buckets: int | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Upserts so that, per key, the row with the greatest ``order_by`` wins, stored or new.

    Batches may then arrive in any order and be replayed: the table ends the
    same. The ordering columns are stored with the rows. The table can be
    partitioned by columns of the key, or with ``buckets`` by a hash bucket of
    it; a batch then reads and rewrites only the partitions its keys fall in.
    Without either every batch rewrites the whole table.
    """
    spark = batch.sparkSession
    partition_by = list(partition_by)
    if not set(partition_by) <= set(keys):
        raise ValueError("partition columns must belong to the key")
    if buckets:
        batch = batch.withColumn(BUCKET, key_bucket(keys, buckets))
        partition_by.append(BUCKET)
    finish_replacement(spark, path)
    latest = materialize(latest_per_key(batch, keys, order_by), "upsert-batch")
    if not table_exists(spark, path):
        create_table(latest, path, partition_by)
    else:
        stored = filter_partitions(read_table_at(latest, path, partition_by), latest, partition_by)
        _replace_from_staging(latest_per_key(stored.unionByName(latest), keys, order_by), path, partition_by)
    table = read_table_at(latest, path, partition_by).drop(BUCKET)
    release(latest)
    return table


def upsert_newest_per_group(
    batch: DataFrame,
    path: str,
    keys: Sequence[str],
    order: str,
    groups: Mapping[str, tuple[Sequence[str], str | None]],
) -> DataFrame:
    """Upserts column groups independently: each group keeps the values of its newest row.

    ``groups`` maps a group name to (its columns, a boolean column telling
    whether the row carries that group, or None when every row does). A row
    from a source that lacks a group leaves the stored values of that group
    alone. The table stores, per group, a struct of the winning order value and
    the group's columns. A group enters the table with the first batch that
    carries it, widening the table; rows stored before have NULL there. One
    aggregation merges stored and new rows, partially on every mapper.
    """
    spark = batch.sparkSession
    optional = [name for name, (_cols, present) in groups.items() if present is not None]
    carried = set()
    if optional:
        flags = batch.agg(*[F.max(F.col(groups[name][1]).cast("int")).alias(name) for name in optional]).first()
        carried = {name for name in optional if flags[name] == 1}
    states = []
    for name, (columns, present) in groups.items():
        if present is not None and name not in carried:
            continue
        state = F.struct(F.col(order).alias("order"), *[F.col(f"`{c}`") for c in columns])
        if present is not None:
            state = F.when(F.col(present), state)
        states.append(state.alias(name))
    fresh = batch.select(*keys, *states)
    finish_replacement(spark, path)
    exists = table_exists(spark, path)
    if exists:
        fresh = read_path_table(spark, path).unionByName(fresh, allowMissingColumns=True)
    merged = fresh.groupBy(*keys).agg(*[F.max(c).alias(c) for c in fresh.columns if c not in keys])
    if exists:
        _replace_from_staging(merged, path, ())
    else:
        create_table(merged, path)
    return read_path_table(spark, path)
