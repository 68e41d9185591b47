"""Shared pieces of the streaming jobs: table streams, batch logs, running to completion.

Sinks are written per micro-batch under ``<path>/batch_id=<n>`` with overwrite, so a
batch replayed after a restart replaces its own output instead of adding to it; with
the query checkpoint this gives exactly-once results.  Readers take the union of all
batch folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pictor.tables import table_path


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams the Parquet files of one table: ``<folder>/<name>.parquet`` or the files of
    the folder ``<folder>/<name>/`` as they arrive."""
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the file system the session uses for it
    (local disk, HDFS or an object store alike)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hadoop_path).isDirectory())


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Writes one micro-batch's rows; replaying the batch overwrites them."""
    df.write.mode("overwrite").parquet(batch_folder(path, batch_id))


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batches written under ``path`` with their ``batch_id``; empty if none yet."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], full)
        raise


def log_before(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """Rows written by batches before ``batch_id`` (the state a batch starts from)."""
    from pyspark.sql import functions as F
    return read_log(spark, path, schema).where(F.col("batch_id") < batch_id)


def snapshot_folder(table: str, through: int) -> str:
    """Where the merged content of a batch log's batches 0 to ``through`` is kept."""
    return f"{table}_snapshots/through={through}"


def latest_snapshot(spark: SparkSession, table: str, through: int | None = None) -> int | None:
    """The last batch covered by a complete snapshot of the log at ``table`` (at most
    ``through``); snapshots sit beside the log, one folder per covered batch."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(f"{table}_snapshots")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.startswith("through="):
            continue
        batch = int(name.split("=", 1)[1])
        complete = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
        if complete and (through is None or batch <= through):
            found.append(batch)
    return max(found) if found else None


def run_to_end(query: StreamingQuery) -> None:
    """Waits for an available-now query and surfaces its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  available_now: bool = True, output_mode: str = "append") -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
              .outputMode(output_mode))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
