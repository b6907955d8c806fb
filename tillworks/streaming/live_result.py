"""Result tables that a consumer updates incrementally with each batch.

A result is refreshed only for the keys affected by a batch and is committed together with that batch, so it
never double-counts a message or drifts from the source tables. There is no watermark: late messages are
always counted.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from tillworks.schema import Table
from tillworks.sources.store import Batch, Store, Version, table_part
from tillworks.streaming.topics import Topic

# Returns a result's existing rows for the keys in a DataFrame.
PreviousRowsLookup = Callable[[DataFrame], DataFrame]


class BatchDelta(NamedTuple):
    """Table changes from one batch, or from all batches if ``before`` is the store's initial version."""

    before: Version
    after: Version

    def added(self, table: Table) -> DataFrame:
        return self.after.changes(table.name, self.before.number)

    def messages(self, table: Table) -> DataFrame:
        """Return added changes with ``sign`` 1 and changes retracted by a late message with ``sign`` -1."""
        retracted_df = self.after.withdrawn(table.name, self.before.number)
        return _union_with_sign(
            self.added(table),
            retracted_df if self.before.number else retracted_df.limit(0),
        )

    def rows(self, table: Table) -> DataFrame:
        """Return each changed row's new state with ``sign`` 1 and its old state with ``sign`` -1."""
        if not table.mutable:
            return self.messages(table)
        changed_keys_df = self.messages(table).select(table.key).distinct()
        snapshots = (version.table(table.name) for version in (self.after, self.before))
        return _union_with_sign(
            *(df.join(changed_keys_df, table.key, "left_semi") for df in snapshots)
        )


class LiveResult(ABC):
    """A materialized view over the tables of ``topics``, with one row per ``key`` and the schema in ``columns``."""

    name: str
    key: str
    columns: str
    topics: tuple[Topic, ...]
    also_reads: tuple[Table, ...] = ()

    @abstractmethod
    def refresh(
        self, lookup_previous: PreviousRowsLookup, delta: BatchDelta
    ) -> DataFrame:
        """Return the updated row for every key affected by the delta."""

    @abstractmethod
    def present(self, df: DataFrame) -> DataFrame:
        """Format the result for readers, dropping keys with no remaining data."""

    def opening(self, version: Version) -> DataFrame | None:
        """Return the initial rows derived from the stored tables before any message is consumed, or ``None``."""
        return None

    @property
    def part(self) -> str:
        return f"results/{self.name}"

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def read(self, version: Version) -> DataFrame:
        return self.present(self.latest_rows(version))

    def latest_rows(
        self, version: Version, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key. If ``keys_df`` is given, filter to those keys before merging batches."""
        df = version.read(self.part, self.schema)
        if keys_df is not None:
            df = df.join(keys_df, self.key, "left_semi")
        if len(version.folders(self.part)) <= 1:
            return df.drop("batch_no")
        values = struct(
            *(name for name in df.columns if name not in (self.key, "batch_no"))
        )
        return (
            df.groupBy(self.key)
            .agg(max_by(values, "batch_no").alias("row"))
            .select(self.key, "row.*")
        )

    def catch_up(self, store: Store) -> None:
        """Backfill the result if it is new or has fallen behind its source tables."""
        batch = Batch(store)
        if not self._is_current(batch.base) and (
            self._last_change(batch.base) or self.opening(batch.base) is not None
        ):
            self.update(batch)
            batch.commit()

    def update(self, batch: Batch) -> None:
        """Write the changed result rows to the batch. A stale result is fully recomputed."""
        if self._is_current(batch.base):
            result_df = self.refresh(
                partial(self.latest_rows, batch.base),
                BatchDelta(batch.base, batch.preview()),
            )
        else:
            delta = BatchDelta(Version(batch.store), batch.preview())
            if (initial_df := self.opening(delta.before)) is None:
                initial_df = self.latest_rows(delta.before)
            updated_df = self.refresh(
                lambda keys_df: initial_df.join(keys_df, self.key, "left_semi"), delta
            )
            result_df = initial_df.join(updated_df, self.key, "left_anti").unionByName(
                updated_df
            )
            batch.replace(self.part)
        batch.write(self.part, result_df.to(self.schema))

    def _last_change(self, version: Version) -> int:
        return max(
            version.last_batch(table_part(topic.table.name)) for topic in self.topics
        )

    def _is_current(self, version: Version) -> bool:
        return version.last_batch(self.part) >= max(self._last_change(version), 1)


def _union_with_sign(added_df: DataFrame, removed_df: DataFrame) -> DataFrame:
    return added_df.withColumn("sign", lit(1)).unionByName(
        removed_df.withColumn("sign", lit(-1))
    )
