"""Stream sources, replay-safe sinks and draining."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from promptframe.session import path_exists
from promptframe.sources.tables import table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stream_table(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of the folder ``source`` as a parquet file stream.

    A table stored as a folder of files is streamed as it is; a table stored
    as one file is picked out of ``source`` with a file-name filter.  New files
    landing there are read by later micro-batches.
    """
    path = table_path(source, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path) or ".")


def drain(writer: DataStreamWriter) -> StreamingQuery:
    """Start with ``availableNow`` (all data present now, then stop) and wait for it."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {exc}")
    return query


def batch_folder(sink: str, batch_id: int) -> str:
    return posixpath.join(sink, f"batch_id={int(batch_id)}")


def read_batches(spark: SparkSession, sink: str, schema) -> DataFrame:
    """Everything written to a ``foreachBatch`` sink so far (empty if nothing yet)."""
    if not path_exists(spark, sink):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(sink).select(*schema.fieldNames())
