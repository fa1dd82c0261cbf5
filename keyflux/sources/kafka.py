"""Consuming a Kafka topic as a stream of message records.

Spark's Kafka connector must be on the classpath.  Records keep their
topic coordinates so that later jobs can order and de-duplicate by them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "msg_key", "value", "broker_ts"]


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
               max_offsets_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """Stream the records of ``topic``, from the earliest offset on the first run; resumes from the checkpoint."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return kafka_records(reader.options(**(options or {})).load())


def kafka_records(raw: DataFrame) -> DataFrame:
    """Decode the connector's rows into text records with their coordinates."""
    return raw.select(
        F.col("topic"), F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("broker_ts"))


def with_message_id(records: DataFrame, partition_bits: int = 12) -> DataFrame:
    """Add ``msg_id``, made of a record's offset and partition, so that jobs on typed readings run on topic records.

    It differs for every record of a topic and rises within a partition, where all records of a key lie.
    """
    return records.withColumn("msg_id", F.shiftleft(F.col("kafka_offset").cast("bigint"), partition_bits)
                              + F.col("kafka_partition"))
