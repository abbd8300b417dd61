"""Where jobs keep the tables, staging data and stream checkpoints they write.

Every job writes below one shared folder: the folder the cluster names in
``spark.checkpoint.dir``. Executors on other machines must see the same files,
so a machine-local temporary folder is only acceptable in local mode, where the
session runs in a single process (tests, notebooks).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from tierkit.storage import qualified_path, remove_own_folder

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir``.

    When the setting is unset and the session runs in local mode, a fresh folder
    is made and recorded in the session so later calls agree. On a cluster an
    unset setting is an error: there is no safe default there.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        # Tasks that write files themselves need the scheme of Spark's default file system, unless that is the local one.
        named = qualified_path(configured, spark)
        return (configured if named.startswith("file:") else named).rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="tierkit-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder + "/rdd")
    return folder


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this call, under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str):
    """Computes ``df`` exactly once into a Parquet table in the shared folder and reads it back.

    This cuts lineage like a checkpoint, but a checkpoint of an uncached frame
    computes it twice (once to count, once to write), which would repeat side
    effects such as HTTP requests or file writes. The written table also
    survives the loss of any executor.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    stored.stored_at = path
    return stored


def release(stored) -> None:
    """Deletes the folder of a frame made by ``materialize`` once nothing reads it any more."""
    path = getattr(stored, "stored_at", None)
    if path is not None:
        remove_own_folder(path)
