"""Table writers: whole overwrite, clustered day partitions, partition
overwrite and a keyed upsert.

Tables are Parquet directories.  Reading back always applies the table's
explicit schema, so partition columns keep their types (a NULL day reads back
as NULL) and columns come back in schema order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playfacts.functions.joins import join_on
from playfacts.plans import versions
from playfacts.plans.storage import fresh_location, partition_values, remove_own, table_exists


class DuplicateKeys(ValueError):
    """An upsert's update set holds a key more than once."""


def read_table(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Read a stored table with its explicit schema, columns in schema order."""
    folders = versions.current(spark, location).paths() or [location]
    return spark.read.schema(schema).parquet(*folders).select(*schema.fieldNames())


def write_table(df: DataFrame, location: str, order_by=()) -> None:
    """Build a whole table, replacing whatever ``location`` held.

    With ``order_by`` the rows are range-partitioned and sorted on those
    columns, so files hold disjoint, ordered key ranges.
    """
    out = df
    if order_by:
        out = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    out.write.mode("overwrite").parquet(location)


def _clustered(df: DataFrame, partition_by, cluster_by, distinct_tasks: int | None = None) -> DataFrame:
    cols = [*partition_by, *cluster_by]
    # range partitioning on (day, cluster keys) spreads one large day over many
    # tasks, each writing a contiguous, sorted slice of it
    if distinct_tasks:  # equal rows lie in one range, so dropping copies needs no shuffle of its own
        return df.repartitionByRange(distinct_tasks, *cols).distinct().sortWithinPartitions(*cols)
    return df.repartitionByRange(*cols).sortWithinPartitions(*cols)


def write_clustered(df: DataFrame, location: str, partition_by, cluster_by=(), distinct_tasks: int | None = None) -> None:
    """Build a whole table partitioned by ``partition_by``, rows sorted by
    ``cluster_by`` within each partition (NULL values get their own partition).

    With ``distinct_tasks``, rows that are equal in every column are written once, by so many tasks."""
    (
        _clustered(df, list(partition_by), list(cluster_by), distinct_tasks)
        .write.mode("overwrite")
        .partitionBy(*partition_by)
        .parquet(location)
    )


def write_as_read(df: DataFrame, location: str, partition_by, cluster_by=()) -> None:
    """As :func:`write_clustered`, but each task writes the rows that it has read.

    For a whole log: it isn't shuffled, and a task adds one file to each day of which it has rows.
    """
    ordered = df.sortWithinPartitions(*partition_by, *cluster_by)
    ordered.write.mode("overwrite").partitionBy(*partition_by).parquet(location)


def overwrite_partitions(df: DataFrame, location: str, partition_by, cluster_by=()) -> None:
    """Replace only the partitions present in ``df``; all others stay as stored.

    Partitions are replaced once all new files are complete.
    """
    (
        _clustered(df, list(partition_by), list(cluster_by))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(location)
    )


def assert_unique(df: DataFrame, key) -> None:
    """Raise :class:`DuplicateKeys` if some ``key`` value occurs twice (NULL a value)."""
    dup = df.groupBy(*key).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeys(f"update set repeats key {dup[0].asDict()}")


#: Keyed tables are stored in this many buckets by a hash of the key.
KEY_BUCKETS = 64
BUCKET_COLUMN = "_bucket"


def _bucketed(df: DataFrame, key) -> DataFrame:
    return df.withColumn(BUCKET_COLUMN, F.pmod(F.xxhash64(*key), F.lit(KEY_BUCKETS)).cast("int"))


def _write_buckets(df: DataFrame, location: str, key) -> dict[int, str]:
    """Write the buckets of ``df`` to a new folder; the folder of each."""
    out = versions.new_folder(location)
    write_clustered(df, out, [BUCKET_COLUMN], key)
    return {bucket: f"{out}/{BUCKET_COLUMN}={bucket}" for bucket in partition_values(df.sparkSession, out, BUCKET_COLUMN)}


def write_keyed(df: DataFrame, location: str, key, holds: str | int | None = None) -> None:
    """Build a whole table that :func:`merge_upsert` can maintain on ``key``, replacing any earlier version.

    ``holds`` is stored with the version: how much of its input the table has taken in.
    """
    spark = df.sparkSession
    after = versions.current(spark, location).number
    folders = _write_buckets(_bucketed(df, key), location, key)
    versions.publish(spark, location, after, folders or _empty_bucket(df, location), holds)


def _empty_bucket(df: DataFrame, location: str) -> dict[int, str]:
    """A folder without rows, so that an empty table can be read."""
    folder = f"{versions.new_folder(location)}/{BUCKET_COLUMN}=0"
    df.limit(0).write.parquet(folder)
    return {0: folder}


def merge_upsert(spark: SparkSession, updates: DataFrame, location: str, key,
                 schema: T.StructType, null_safe: bool = True,
                 check_unique: bool = True, holds: str | int | None = None) -> None:
    """Upsert ``updates`` into the table at ``location`` on ``key``.

    Matched rows take every non-key column from the update, unmatched updates
    are inserted and other stored rows stay.  With ``null_safe`` a NULL key
    matches a stored NULL key; otherwise a NULL key never matches and is always
    inserted.

    The update rows are computed once, into a staging table, and checked for a
    repeated key.  Then the buckets that hold one of their keys are written anew
    beside the stored ones, and one rename makes them the table's.  A merge that
    stops at any step leaves the table as it was and can be repeated; two merges at
    once can't both succeed.  ``holds`` is stored with the new version, as in :func:`write_keyed`.
    """
    key, cols = list(key), schema.fieldNames()
    with_bucket = T.StructType([*schema.fields, T.StructField(BUCKET_COLUMN, T.IntegerType())])
    version = versions.current(spark, location)
    after, folders = version.number, version.folders
    if not after and table_exists(spark, location):
        raise ValueError(f"{location} was not written by write_keyed")
    staging = fresh_location(spark, "staging")
    try:
        _bucketed(updates.select(*cols), key).write.parquet(staging)
        staged = spark.read.schema(with_bucket).parquet(staging)
        if check_unique:
            assert_unique(staged, key)
        # at most KEY_BUCKETS numbers
        touched = [folders[r[0]] for r in staged.select(BUCKET_COLUMN).distinct().collect() if r[0] in folders]
        merged = staged
        if touched:
            stored = spark.read.schema(schema).parquet(*touched)
            kept = join_on(stored, staged.select(*key), key, "left_anti", null_safe=null_safe)
            merged = _bucketed(kept.select(*cols), key).unionByName(staged)
        written = _write_buckets(merged, location, key)
        if not after:
            written = written or _empty_bucket(staged.select(*cols), location)
        if written or holds is not None:
            versions.publish(spark, location, after, folders | written, holds)
    finally:
        remove_own(spark, staging)
