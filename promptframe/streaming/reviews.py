"""Replies to reviews as they arrive, one per review across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from promptframe.operators.backends import REPLY_SETTINGS, backend_from_conf
from promptframe.plans.reviews import REPLY_COLUMNS, REVIEW_COLUMNS, add_names, reply_to_named
from promptframe.session import table_location
from promptframe.streaming.common import batch_folder, drain, read_batches, stream_table

REPLY_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()), T.StructField("label", T.StringType()),
    T.StructField("text", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("response", T.StringType()), T.StructField("error", T.StringType()),
])


def reply_stream(reviews: DataFrame, backend, sink: str, checkpoint: str, seed: int = 0,
                 on_error: str = "record") -> DataFrame:
    """Reply to each arriving review once; return the sink's rows.

    A review delivered again is dropped by streaming deduplication on
    ``review_id``, whose state is committed in the checkpoint together with
    each micro-batch, so a review answered in a committed batch never reaches
    the model again.  Each batch then calls the model and overwrites its own
    ``batch_id`` folder: a batch replayed after a failure may call again for
    its rows, but its output replaces the earlier attempt, so the sink holds
    one row per review.  On large streams use the RocksDB state store
    (``spark.sql.streaming.stateStore.providerClass``) so the key set lives
    on disk.
    """
    spark = reviews.sparkSession
    named = add_names(reviews.select(*REVIEW_COLUMNS), seed).dropDuplicates(["review_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        replied = reply_to_named(batch, backend, REPLY_SETTINGS, capped=False, on_error=on_error)
        replied.select(*REPLY_COLUMNS).write.mode("overwrite").parquet(batch_folder(sink, batch_id))

    drain(named.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
          .queryName("review_replies"))
    return read_batches(spark, sink, REPLY_SCHEMA)


def review_reply_stream(spark: SparkSession, source: str, seed: int = 0, backend=None) -> DataFrame:
    backend = backend or backend_from_conf(spark)
    base = table_location(spark, "reviews_reply_stream", scope=source)
    return reply_stream(stream_table(spark, source, "reviews"), backend, base + "/sink", base + "/checkpoint",
                        seed)
