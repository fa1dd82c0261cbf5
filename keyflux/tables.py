"""Access to the input tables, one Parquet file or folder per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "page_views": "view_id bigint, user_name string, url string, event_ms bigint",
    "reading_messages": ("msg_id bigint, topic string, kafka_partition int, kafka_offset bigint, "
                         "msg_key string, value string, broker_ts timestamp"),
    "text_lines": "line_id bigint, file_name string, line_no int, value string",
    "user_actions": "action_id bigint, user_id string, action string, action_ts timestamp",
    "action_rules": "rule_id bigint, valid_from timestamp, action1 string, action2 string",
    "left_events": "row_id bigint, join_key string, source string, event_ms bigint",
    "right_events": "row_id bigint, join_key string, source string, event_ms bigint",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files holding rows of table ``name`` as a stream with its fixed schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
