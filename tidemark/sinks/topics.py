"""Message-topic sink."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def write_messages(df: DataFrame, servers: str, topic: str) -> None:
    """Publish ``(key, value)`` rows to a Kafka topic.

    Delivery is at least once; the stable ``key`` lets consumers drop
    redelivered copies. Needs the Spark Kafka connector on the classpath.
    """
    (
        df.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def stream_messages(df: DataFrame, servers: str, topic: str, checkpoint: str) -> StreamingQuery:
    return (
        df.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )
