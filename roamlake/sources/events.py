"""Scans of the raw event log, the staged layer and the city dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roamlake import schemas


def read_raw_events(spark: SparkSession, path: str) -> DataFrame:
    """Raw events with the declared schema (``event`` struct, type, position, day)."""
    return spark.read.schema(schemas.RAW_EVENTS).parquet(path)


def read_cities(spark: SparkSession, path: str) -> DataFrame:
    """The city dimension with its declared schema, as stored (not validated)."""
    return spark.read.schema(schemas.CITIES).parquet(path)


def read_staged_events(spark: SparkSession, root: str) -> DataFrame:
    """The staged layer ``root/date=D/event_type=T``.

    ``date`` and ``event_type`` come back from the directory names; the
    result has the raw schema, so every raw-event operator applies to it.
    Filters on ``date`` and ``event_type`` prune directories.  Rows whose type
    is null or empty share a directory; their files say which it is.
    """
    schema = T.StructType(schemas.STAGED_FILE.fields + [
        T.StructField("date", T.DateType()),
        T.StructField("event_type", T.StringType()),
    ])
    df = (spark.read.schema(schema).option("basePath", root)
          .parquet(root))
    unnamed = df.where(F.col("event_type").isNull()).withColumn("event_type", F.col("given_type"))
    return (df.where(F.col("event_type").isNotNull()).unionByName(unnamed)
            .select(*[f.name for f in schemas.RAW_EVENTS.fields]))


def flat_columns() -> list:
    """Each payload field as its own column, then event_type, lat, lon, date."""
    return ([F.col("event")[name].alias(name) for name in schemas.PAYLOAD_FIELDS]
            + [F.col("event_type"), F.col("lat"), F.col("lon"), F.col("date")])


def flatten_payload(events: DataFrame, *extra: str) -> DataFrame:
    """The raw rows with the payload flattened, plus any ``extra`` columns."""
    return events.select(*flat_columns(), *extra)
