"""How users of large groups are dealt to tasks."""

from pyspark.sql import functions as F

from roamlake.operators.social import in_blocks


def test_copies_grow_like_the_rows(spark):
    day = F.lit("2022-03-01").cast("date").alias("date")
    left = spark.range(40_000).select(day, F.lit(7).alias("channel_id"), F.col("id").alias("user_left"))
    right = spark.range(3).select(day, F.lit(7).alias("channel_id"), F.col("id").alias("user_right"))
    met = in_blocks(left, right)
    assert met.count() == 120_000
    assert met.select("block").distinct().count() <= 16
