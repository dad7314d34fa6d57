"""Stream sources and sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roamlake import schemas


def staged_stream(spark: SparkSession, staging_root: str, files_per_batch: int = 64,
                  event_type: str | None = None) -> DataFrame:
    """Raw events as they land in the staged layer, oldest files first.

    ``event_type`` limits the stream to one type's directories.
    """
    schema = T.StructType(schemas.STAGED_FILE.fields + [
        T.StructField("date", T.DateType()), T.StructField("event_type", T.StringType())])
    path = staging_root if event_type is None else f"{staging_root}/date=*/event_type={event_type}"
    df = (spark.readStream.schema(schema).option("basePath", staging_root)
          .option("maxFilesPerTrigger", files_per_batch).parquet(path))
    return (df.withColumn("event_type", F.coalesce("event_type", "given_type"))
            .select(*[f.name for f in schemas.RAW_EVENTS.fields]))


def run_to_end(query_builder, checkpoint: str):
    """Start a query that processes everything available, then stops."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def changelog_writer(root: str):
    """A ``foreachBatch`` function storing each micro-batch of updated rows
    under ``batch_id=N``; a replayed batch overwrites its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")
    return write


def latest_rows(spark: SparkSession, root: str, schema: T.StructType,
                keys: list[str]) -> DataFrame:
    """The table a changelog describes: each key's row from its last batch."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    log = spark.read.schema(full).parquet(root)
    values = [c for c in schema.fieldNames() if c not in keys]
    pick = F.max_by(F.struct(*values), "batch_id").alias("v")
    return log.groupBy(*keys).agg(pick).select(*keys, *[F.col(f"v.{c}") for c in values])
