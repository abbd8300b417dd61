"""Row changes between table versions, and summaries of a change log.

A change row carries ``_change_type`` (``insert``, ``update_preimage``,
``update_postimage`` or ``delete``) and ``_commit_version``. Changes are derived
with one full outer join per pair of versions, so the work is a single shuffle
on the key however many versions are compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

CHANGE_TYPES = ("insert", "update_preimage", "update_postimage", "delete")


def _differs(values: Sequence[str]) -> Column:
    same = F.lit(True)
    for v in values:
        same = same & F.col(f"`__old_{v}`").eqNullSafe(F.col(f"`__new_{v}`"))
    return ~same


def _image(values: Sequence[str], side: str, change_type: str) -> Column:
    return F.struct(
        *[F.col(f"`__{side}_{v}`").alias(v) for v in values],
        F.lit(change_type).alias("_change_type"),
    )


def _changes_of_join(joined: DataFrame, keys: Sequence[str], values: Sequence[str], extra: Sequence[str]) -> DataFrame:
    in_old = F.col("__in_old").isNotNull()
    in_new = F.col("__in_new").isNotNull()
    image_type = ArrayType(StructType(
        [StructField(v, joined.schema["__old_" + v].dataType) for v in values]
        + [StructField("_change_type", StringType())]
    ))
    empty = F.array().cast(image_type)
    images = (
        F.when(in_new & ~in_old, F.array(_image(values, "new", "insert")))
        .when(in_old & ~in_new, F.array(_image(values, "old", "delete")))
        .when(_differs(values), F.array(
            _image(values, "old", "update_preimage"), _image(values, "new", "update_postimage")
        ))
        .otherwise(empty)
    )
    return joined.select(*[F.col(f"`{k}`") for k in keys], *extra, F.inline(images))


def change_feed(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Changes that turn ``before`` into ``after``, matched on ``keys``.

    Keys only in ``after`` are inserts, keys only in ``before`` deletes, and keys
    in both whose other columns differ (NULL equal to NULL) give a pre-image and
    a post-image. Unchanged keys give nothing.
    """
    values = [c for c in after.columns if c not in keys]
    old = before.select(*keys, *[F.col(f"`{v}`").alias(f"__old_{v}") for v in values], F.lit(True).alias("__in_old"))
    new = after.select(*keys, *[F.col(f"`{v}`").alias(f"__new_{v}") for v in values], F.lit(True).alias("__in_new"))
    joined = old.join(new, list(keys), "full_outer")
    return _changes_of_join(joined, keys, values, []).select(*after.columns, "_change_type")


def change_feed_by_version(versions: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Changes from each version to the next, for a frame holding numbered versions.

    ``versions`` holds every version's rows, numbered consecutively in
    ``version``. Version k is compared with k-1 for every k after the first; the
    change rows carry ``_commit_version`` = k. Only the two version bounds are
    collected.
    """
    bounds = versions.agg(F.min(version).alias("lo"), F.max(version).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        values = [c for c in versions.columns if c not in keys and c != version]
        return versions.select(*keys, *values).limit(0).withColumns(
            {"_change_type": F.lit(None).cast("string"), "_commit_version": F.lit(None).cast("long")}
        )
    lo, hi = bounds["lo"], bounds["hi"]
    values = [c for c in versions.columns if c not in keys and c != version]
    old = versions.filter(F.col(version) < hi).select(
        *keys, (F.col(version) + 1).alias(version),
        *[F.col(f"`{v}`").alias(f"__old_{v}") for v in values], F.lit(True).alias("__in_old"),
    )
    new = versions.filter(F.col(version) > lo).select(
        *keys, F.col(version),
        *[F.col(f"`{v}`").alias(f"__new_{v}") for v in values], F.lit(True).alias("__in_new"),
    )
    joined = old.join(new, [*keys, version], "full_outer")
    changes = _changes_of_join(joined, keys, values, [F.col(version).cast("long").alias("_commit_version")])
    return changes.select(*keys, *values, "_change_type", "_commit_version")


def filter_changes(changes: DataFrame, types: Sequence[str] = ("insert", "update_postimage")) -> DataFrame:
    """Keeps the change rows of the given types: by default inserts and post-images."""
    return changes.filter(F.col("_change_type").isin(*types))


def table_as_of(changes: DataFrame, keys: Sequence[str], as_of: Column | None = None) -> DataFrame:
    """The rows of a table as its changes left it, at the time ``as_of`` or by now.

    Of every key the highest commit version decides: its post-image or, without one, its insert; a
    version that only deletes the key leaves no row. Changes may be repeated and come in any order.
    The deciding ``_commit_version`` stays with the row; the other columns of the change log do not.

    One partial aggregate, so a key with many changes is reduced before the shuffle.
    """
    kind = F.col("_change_type")
    images = filter_changes(changes, ("insert", "update_postimage", "delete"))
    if as_of is not None:
        images = images.filter(F.col("_commit_timestamp") <= as_of)
    values = [c for c in changes.columns if c not in (*keys, "_change_type", "_commit_version", "_commit_timestamp")]
    strength = F.when(kind == "update_postimage", 2).when(kind == "insert", 1).otherwise(0)
    newest = images.groupBy(*keys).agg(
        F.max_by(F.struct(strength.alias("strength"), *values), F.struct("_commit_version", strength)).alias("row"),
        F.max("_commit_version").alias("_commit_version"),
    )
    present = newest.filter("row.strength > 0")
    return present.select(*keys, *[F.col(f"row.`{v}`").alias(v) for v in values], "_commit_version")


def apply_changes(table: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``table``, as ``table_as_of`` gives it, after the changes made since; repeated ones count once."""
    held = table.withColumns({"_change_type": F.lit("insert"), "_commit_timestamp": F.lit(None).cast("timestamp_ntz")})
    return table_as_of(changes.select(*held.columns).unionByName(held), keys).select(*table.columns)


def load_history(
    changes: DataFrame,
    table_col: str = "source_table",
    row_key: Sequence[str] | None = None,
) -> DataFrame:
    """One row of write metrics per commit: its time and the rows it inserted, updated, deleted.

    Rows repeated identically count once. ``row_key`` names columns that already
    identify a change row, so that duplicates are found without comparing whole
    rows.
    """
    kind = F.col("_change_type")
    return (
        changes.dropDuplicates(list(row_key) if row_key else None)
        .groupBy(table_col, "_commit_version")
        .agg(
            F.max("_commit_timestamp").alias("_commit_timestamp"),
            F.count_if(kind == "insert").alias("num_inserted"),
            F.count_if(kind == "update_postimage").alias("num_updated"),
            F.count_if(kind == "delete").alias("num_deleted"),
        )
    )


def latest_commit(changes: DataFrame, table_col: str = "source_table") -> DataFrame:
    """Each table's newest commit version and that commit's time."""
    return changes.groupBy(table_col).agg(
        F.max("_commit_version").alias("_commit_version"),
        F.max_by("_commit_timestamp", "_commit_version").alias("_commit_timestamp"),
    )
