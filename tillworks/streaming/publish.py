"""Publish table rows to their topic as JSON events, for a backfill or a replay."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillworks.sources import files
from tillworks.streaming.codec import encode, read_encoded
from tillworks.streaming.topics import Topic


def to_kafka_records(df: DataFrame, topic: Topic) -> DataFrame:
    """Serialize each row to a Kafka record without validating it. Keying by row id keeps its events in order."""
    if topic.holds_secret:
        raise ValueError(
            f"the rows of topic {topic.name} lack the secret that its messages need"
        )
    return df.select(df[topic.key].alias("key"), encode(topic).alias("value"))


def publish_to_kafka(
    df: DataFrame, topic: Topic, servers: str, options: Mapping[str, str] | None = None
) -> None:
    """Write the rows to Kafka. Requires Spark's Kafka connector on the classpath."""
    kafka_options = {
        "kafka.bootstrap.servers": servers,
        "topic": topic.name,
        **(options or {}),
    }
    to_kafka_records(df, topic).write.format("kafka").options(**kafka_options).save()


def publish_to_folder(df: DataFrame, topic: Topic, root: str) -> None:
    """Append the rows as JSON lines to ``<root>/<topic>``, a file-based substitute for the topic."""
    to_kafka_records(df, topic).select("value").write.mode("append").text(
        files.join(root, topic.name)
    )


def read_published(spark: SparkSession, topic: Topic, root: str) -> DataFrame:
    """Read the events in a topic's folder, returning the parsed fields and the raw ``payload``."""
    return read_encoded(
        spark.read.text(files.join(root, topic.name)).toDF("payload"), topic
    )
