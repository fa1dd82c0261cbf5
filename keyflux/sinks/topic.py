"""Publishing text messages to a topic.

With ``servers`` the messages go to Kafka (the Spark Kafka connector must
be on the classpath); each row's ``value`` is sent unkeyed, at least once.
Without it the topic is a folder of Parquet files holding the published
rows, which local runs and tests read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish(df: DataFrame, topic: str, servers: str | None = None, folder: str | None = None,
            options: dict | None = None, batch_id: int | None = None) -> None:
    """Publish the ``value`` column of ``df`` (and ``key`` when present) to ``topic``.

    With ``batch_id``, a topic folder holds each micro-batch once: publishing it again replaces its messages.
    Kafka gets them again.
    """
    if servers:
        cols = [c for c in ("key", "value") if c in df.columns]
        (df.selectExpr(*[f"CAST({c} AS STRING) AS {c}" for c in cols]).write.format("kafka")
         .option("kafka.bootstrap.servers", servers).option("topic", topic).options(**(options or {})).save())
    elif folder:
        path = f"{folder.rstrip('/')}/{topic}"
        if batch_id is None:
            df.write.mode("append").parquet(path)
        else:
            df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    else:
        raise ValueError("publish needs Kafka servers or a topic folder")
