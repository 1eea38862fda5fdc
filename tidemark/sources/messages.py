"""Message-queue records: reading topics and decoding JSON payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.json import parse_objects, whole_object

PROFILE_SCHEMA = "userName STRING, cityName STRING, cityId BIGINT, ts BIGINT"
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def read_topic(spark: SparkSession, servers: str, topics: str, starting: str = "earliest", stream: bool = True) -> DataFrame:
    """Records of Kafka ``topics`` as ``(seq, topic, msg_partition, msg_offset,
    value, broker_ts)`` with the value decoded as UTF-8 text.

    Needs the Spark Kafka connector on the classpath.
    """
    reader = spark.readStream if stream else spark.read
    raw = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting)
        .load()
    )
    return number_records(raw, topics)


def number_records(raw: DataFrame, topics: str) -> DataFrame:
    """Kafka records in the form that the parsers take. ``seq`` is made of offset,
    partition and topic: no two records share one, and it rises within a partition."""
    names = [t.strip() for t in topics.split(",")]
    topic = F.array_position(F.array(*map(F.lit, names)), F.col("topic")) - 1
    seq = (F.col("offset") * (1 << 16) + F.col("partition")) * len(names) + topic
    return raw.select(
        seq.cast("long").alias("seq"),
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("broker_ts"),
    )


def parse_profile_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """User (``user_info``) and city (``city_info``) records from JSON values.

    Accepted: a JSON object whose ``cityId`` (32-bit) and ``ts`` are JSON
    integers. Returns ``(accepted, rejected)``; rejects keep topic, partition,
    offset and the raw value.
    """
    parsed = messages.withColumn("__r", F.explode(F.array(parse_objects(F.col("value"), PROFILE_SCHEMA))))
    parsed = parsed.withColumn("__r", whole_object(F.col("__r")))
    ok = (
        F.col("__r.cityId").isNotNull()
        & F.col("__r.ts").isNotNull()
        & F.col("__r.cityId").between(INT_MIN, INT_MAX)
    )
    flagged = parsed.withColumn("__ok", F.coalesce(ok, F.lit(False)))
    is_user = F.col("topic") == "user_info"
    is_city = F.col("topic") == "city_info"
    accepted = flagged.where("__ok").select(
        "seq",
        "topic",
        F.when(is_user, F.col("__r.userName")).alias("user_name"),
        F.col("__r.cityId").cast("int").alias("city_id"),
        F.when(is_city, F.col("__r.cityName")).alias("city_name"),
        F.col("__r.ts").alias("ts"),
    )
    rejected = flagged.where(~F.col("__ok")).select("seq", "topic", "msg_partition", "msg_offset", "value")
    return accepted, rejected
