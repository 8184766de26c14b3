"""Parse uploaded CSV lines continuously as uploads arrive.

Parsing is stateless, so each micro-batch is parsed with the batch parser and
its good rows and quarantined lines are written under the batch id (a dynamic
overwrite of the batch's own partition).  A re-executed batch replaces its
own output, and the stream checkpoint records committed batches, so no line
is parsed into the tables twice or skipped across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playfacts.sources.uploads import PARSED_COLUMNS, PARSED_SCHEMA, parse_upload_lines, split_parsed

BATCH_COLUMN = "_batch"
LINE_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def upload_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LINE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _write_batch(df: DataFrame, batch_id: int, location: str) -> None:
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(location)
    )


def run_upload_stream(spark: SparkSession, lines: DataFrame, events_at: str, quarantine_at: str,
                      checkpoint: str, available_now: bool = True):
    def each(batch: DataFrame, batch_id: int) -> None:
        good, bad = split_parsed(parse_upload_lines(batch))
        _write_batch(good, batch_id, events_at)
        _write_batch(bad, batch_id, quarantine_at)

    writer = lines.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_parsed(spark: SparkSession, events_at: str) -> DataFrame:
    schema = T.StructType(PARSED_SCHEMA.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    return spark.read.schema(schema).parquet(events_at).select(*PARSED_COLUMNS)
