"""Validated inputs: clean and quarantined events, and the cities to locate with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlake.operators.cities import CITY_COLUMNS, validate_cities
from roamlake.operators.quality import split_valid


def store_validated_events(spark: SparkSession, raw: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write the raw log as ``clean`` and ``quarantine``, and rows per broken rule as ``reason_counts``.

    Returns the quarantined rows with their ``reasons``, and the counts.  A row
    that breaks several rules counts for each.
    """
    bad, clean = split_valid(raw)
    bad.write.mode("overwrite").partitionBy("date").parquet(f"{root}/quarantine")
    clean.write.mode("overwrite").partitionBy("date").parquet(f"{root}/clean")
    quarantined = spark.read.schema(bad.schema).parquet(f"{root}/quarantine")
    counts = (quarantined.select(F.explode("reasons").alias("reason"))
              .groupBy("reason").agg(F.count(F.lit(1)).alias("rows")))
    counts.write.mode("overwrite").parquet(f"{root}/reason_counts")
    return quarantined, spark.read.schema(counts.schema).parquet(f"{root}/reason_counts")


def publish_cities(spark: SparkSession, cities: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write every distinct city with its verdict as ``checked`` and the usable ones as ``published``.

    A city is usable with coordinates and a real time zone; rows that only
    share their ID with another row are.  Returns both tables.
    """
    verdicts = validate_cities(cities)
    verdicts.write.mode("overwrite").parquet(f"{root}/checked")
    checked = spark.read.schema(verdicts.schema).parquet(f"{root}/checked")
    usable = checked.where("reason is null or reason = 'conflicting_id'").select(*CITY_COLUMNS)
    usable.write.mode("overwrite").parquet(f"{root}/published")
    return checked, spark.read.schema(usable.schema).parquet(f"{root}/published")
