"""Reading stored tables: named Parquet tables in a data folder and path tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads the table ``name`` stored as ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a table folder is stored at ``path``; a file-system check, no schema inference."""
    from tierkit.storage import path_exists

    return path_exists(path)


def read_path_table(
    spark: SparkSession,
    path: str,
    partition_types: StructType | None = None,
) -> DataFrame:
    """Reads a Parquet path table, merging the schemas of its files.

    Partition columns are typed from ``partition_types`` when given: inferring
    them from folder names would turn the text ``007`` into the number 7.
    """
    reader = spark.read.option("mergeSchema", "true")
    if partition_types is None:
        return reader.parquet(path)
    inferred = reader.parquet(path).schema
    fixed = {f.name: f for f in partition_types.fields}
    schema = StructType([fixed.get(f.name, f) for f in inferred.fields])
    return reader.schema(schema).parquet(path)


def stream_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads a Parquet table, a folder or a single file, as a stream of its files.

    A single file is named through a one-character glob, which the file stream
    source accepts where a plain file path is rejected.
    """
    path = path.rstrip("/")
    glob = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).parquet(glob)
