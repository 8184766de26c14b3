"""Where jobs put the tables they stage or hand back.

Scratch tables live under the shared folder that the cluster names in
``spark.checkpoint.dir``; nothing is written to a machine-local temporary
folder.  Each call returns a new, unique location, so concurrent jobs never
share one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder shared by all executors"
        )
    return root.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, empty location for a table named ``name`` under the shared root."""
    return f"{shared_root(spark)}/playfacts/{name}-{uuid.uuid4().hex}"


def _hadoop_path(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, path


def table_exists(spark: SparkSession, location: str) -> bool:
    """Whether a table has been committed at ``location``, whole or in versions."""
    fs, _ = _hadoop_path(spark, location)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return bool(fs.exists(path(location, "_SUCCESS"))) or bool(fs.exists(path(location, "_versions/1.json")))


def is_folder(spark: SparkSession, location: str) -> bool:
    """Whether ``location`` is a folder, as opposed to one file or nothing."""
    fs, path = _hadoop_path(spark, location)
    return bool(fs.exists(path)) and bool(fs.getFileStatus(path).isDirectory())


def partition_values(spark: SparkSession, location: str, column: str) -> list[int]:
    """Values of a whole-number partition column, from the names of the folders."""
    fs, path = _hadoop_path(spark, location)
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    return [int(name.split("=")[1]) for name in names if name.startswith(f"{column}=")]


def remove_own(spark: SparkSession, location: str) -> None:
    """Delete a location this process created itself (staging tables only)."""
    fs, path = _hadoop_path(spark, location)
    if fs.exists(path):
        fs.delete(path, True)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small marker file (progress of a resumable job)."""
    fs, path = _hadoop_path(spark, location)
    out = fs.create(path, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, location: str) -> str | None:
    fs, path = _hadoop_path(spark, location)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def materialize(df):
    """Cut ``df``'s lineage with a reliable checkpoint in the shared folder.

    Used where one expensive result feeds several writes; the checkpoint files
    live under ``spark.checkpoint.dir`` and survive the loss of an executor.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_root(spark)}/rdd-checkpoints")
    return df.checkpoint(eager=True)
