"""Streaming landed people-API answers into a person table keyed by the person's id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierkit.operators.merge import upsert_newest
from tierkit.sources.landing import relative_path
from tierkit.sources.tables import read_path_table
from tierkit.streaming.runner import drain_with

# Every primitive of a people-API answer, read as text.
PEOPLE_FILE_SCHEMA = (
    "results array<struct<gender: string, name: struct<title: string, first: string, last: string>,"
    " location: struct<city: string, state: string, country: string, postcode: string>, email: string,"
    " login: struct<uuid: string, username: string>, dob: struct<date: string, age: string>,"
    " phone: string, nat: string>>"
)
PERSON_COLUMNS = ["uuid", "gender", "first", "last", "email", "city", "postcode", "age", "nat"]
# Landed answers are named endpoint/yyyy-MM-dd_HH-mm-ss.ffffff/request-<id>.txt.
STAMP_PATTERN = r"/(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2}\.\d{6})/"
REQUEST_PATTERN = r"request-(\d+)\.[A-Za-z]+$"


def people_stream(spark: SparkSession, landing_root: str, endpoint: str = "person_list") -> DataFrame:
    """Person rows of the answers landed below ``landing_root/endpoint``, read as a file stream.

    The fetch time and the request id come from each file's path.
    """
    files = (
        spark.readStream.schema(PEOPLE_FILE_SCHEMA)
        .option("multiLine", "true")
        .option("primitivesAsString", "true")
        .option("recursiveFileLookup", "true")
        .json(f"{landing_root.rstrip('/')}/{endpoint}")
    )
    path = relative_path(F.col("_metadata.file_path"), landing_root)
    stamped = files.select(
        F.try_to_timestamp(F.regexp_extract(path, STAMP_PATTERN, 1), F.lit("yyyy-MM-dd_HH-mm-ss.SSSSSS"))
        .cast("timestamp_ntz").alias("fetched_at"),
        F.regexp_extract(path, REQUEST_PATTERN, 1).cast("long").alias("request_id"),
        F.explode("results").alias("p"),
    )
    return stamped.select(
        F.col("p.login.uuid").alias("uuid"), F.col("p.gender").alias("gender"),
        F.col("p.name.first").alias("first"), F.col("p.name.last").alias("last"),
        F.col("p.email").alias("email"), F.col("p.location.city").alias("city"),
        F.col("p.location.postcode").alias("postcode"), F.col("p.dob.age").alias("age"),
        F.col("p.nat").alias("nat"), "fetched_at", "request_id",
    )


# Hash buckets of the person key: a micro-batch rewrites only the buckets it touches.
PEOPLE_BUCKETS = 16


def upsert_people(stream: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Upserts each micro-batch on uuid; the person row of the latest answer wins.

    Answers order by fetch time, then request id, so the table does not depend
    on batch boundaries and a replayed batch changes nothing.
    """
    drain_with(
        stream,
        lambda batch, _id: upsert_newest(
            batch, table_path, ["uuid"], ["fetched_at", "request_id"], buckets=PEOPLE_BUCKETS
        ),
        checkpoint,
    )
    return read_path_table(stream.sparkSession, table_path).select(*PERSON_COLUMNS)
