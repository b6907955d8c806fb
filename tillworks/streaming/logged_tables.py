"""Read tables together with their pending rows from the message log, without running a consumer."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillworks.sources import files
from tillworks.sources.message_log import get_log_path, read_log
from tillworks.sources.tables import TableFolder, TableSource, conform_to_schema
from tillworks.streaming.codec import get_earliest_messages
from tillworks.streaming.topics import TICKET_MESSAGES, TOPICS, WISHLISTS, Topic


class FolderWithLog(TableFolder):
    """A table folder that extends the given topics' tables with the earliest well-formed message for each new id.

    Defaults to wishlists and ticket messages, which are not included in exports.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        topics: Iterable[Topic] = (WISHLISTS, TICKET_MESSAGES),
    ):
        super().__init__(spark, root)
        has_log = files.exists(spark, get_log_path(root))
        self._topics = {topic.table.name: topic for topic in topics if has_log}

    def names(self) -> list[str]:
        return sorted({*super().names(), *self._topics})

    def table(self, name: str) -> DataFrame:
        if name not in self._topics:
            return super().table(name)
        topic = self._topics[name]
        log_df = conform_to_schema(
            get_earliest_messages(read_log(self.spark, get_log_path(self.root)), topic),
            topic.table,
        )
        if not self.has(name):
            return log_df
        stored_df = super().table(name)
        return stored_df.unionByName(log_df.join(stored_df, topic.key, "left_anti"))


def with_full_log(source: TableSource) -> TableSource:
    """Extend a :class:`FolderWithLog` to all topics. Other sources have no log and are returned unchanged."""
    return (
        FolderWithLog(source.spark, source.root, TOPICS.values())
        if isinstance(source, FolderWithLog)
        else source
    )
