"""Rule verdicts for passenger rows as they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promptframe.operators.quality import check_rules
from promptframe.session import table_location
from promptframe.streaming.common import drain, stream_table


def quality_stream(passengers: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Append every row with its violations and verdict to a parquet sink, exactly once.

    The check is a stateless projection; Spark's file sink records each
    committed micro-batch in its log, so a restart from the checkpoint neither
    loses nor repeats rows.
    """
    checked = check_rules(passengers)
    drain(checked.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
          .outputMode("append").queryName("passenger_quality"))
    return passengers.sparkSession.read.parquet(sink)


def passenger_quality_stream(spark: SparkSession, source: str) -> DataFrame:
    base = table_location(spark, "passengers_quality_stream", scope=source)
    return quality_stream(stream_table(spark, source, "passengers"), base + "/sink", base + "/checkpoint")
