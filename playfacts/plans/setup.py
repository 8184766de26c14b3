"""Set up the event table from a delivered log and uploaded exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playfacts.sources.events import EVENT_COLUMNS, GAME_COLUMNS


def latest_uploads(lines: DataFrame) -> DataFrame:
    """Lines of the last upload of each file; uploading a file again replaces it."""
    last = lines.groupBy("file_name").agg(F.max("upload_id").alias("upload_id"))
    return lines.join(last, ["file_name", "upload_id"], "left_semi").select(*lines.columns)


def uploaded_events(good: DataFrame, after_id: int) -> DataFrame:
    """Parsed upload lines as rows of the event table.

    They get event ids above ``after_id`` in the order of their files and lines, so that they
    follow logged events of the same time.  An export doesn't say when its events arrived;
    they count as arrived when they happened.
    """
    ordered = good.repartitionByRange("file_name", "line_no").sortWithinPartitions("file_name", "line_no")
    numbered = ordered.select((F.monotonically_increasing_id() + F.lit(after_id + 1)).alias("event_id"), *GAME_COLUMNS)
    return numbered.withColumn("ingested_at", F.col("timestamp_utc")).select(*EVENT_COLUMNS)
