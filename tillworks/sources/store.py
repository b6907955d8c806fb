"""The sink for consumers and loads: versioned Parquet tables updated in atomic batches.

Plain Parquet supports neither row updates nor atomic multi-table writes, and rewriting a table for every
batch does not scale. Each batch therefore only appends folders, then writes a commit file listing the live ones::

    definitions/<table>.json            the table's schema and the location of its seed rows
    tables/<table>/batch-<n>-<id>/      messages applied by batch n, as table rows with their payloads
    quarantine/<topic>/batch-<n>-<id>/  messages rejected by batch n
    withdrawn/<part>/batch-<n>-<id>/    tombstones for earlier table or quarantine rows whose outcome changed
    keys/<table>/, bases/<table>/       bucketed snapshots of all keys and, for mutable tables, all rows
    commits/<n>.json                    written last: publishes batch n atomically

A *part* is one such series of folders. Each attempt writes to its own folders, so partial writes are never
visible. Any number of jobs may read a store. If two write the same table concurrently, the second commit fails.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, make_dt_interval, max_by, struct
from pyspark.sql.types import (
    BooleanType,
    DayTimeIntervalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from tillworks.operators.frames import union_all
from tillworks.operators.joins import hint_hash_join
from tillworks.schema import (
    MESSAGE_SCHEMA,
    SHOP_USERS,
    TABLES,
    USER_DEMOGRAPHICS,
    FieldKind,
    Outcome,
    Table,
)
from tillworks.sources import files, keys
from tillworks.sources.buckets import read_all_bucketed, read_bucketed, write_bucketed
from tillworks.sources.tables import (
    TableFolder,
    conform_to_schema,
    empty_frame,
    extract_demographics,
)

BATCH_NO = StructField("batch_no", IntegerType())

QUARANTINE_SCHEMA = StructType(
    [
        *MESSAGE_SCHEMA,
        StructField("outcome", StringType()),
        StructField("field_name", StringType()),
        StructField("reason", StringType()),
    ]
)

# A change marked ``is_final`` was applied regardless of arrival order, so a late message cannot retract it.
_CHANGE_FIELDS = [
    *(
        QUARANTINE_SCHEMA[name]
        for name in ("arrival_no", "arrived_at", "payload", "outcome")
    ),
    StructField("is_final", BooleanType()),
]
_IS_INSERT = f"outcome = '{Outcome.INSERTED}'"
_APPLY_ORDER = f"named_struct('turn', if(is_final AND NOT {_IS_INSERT}, batch_no, 0), 'arrival_no', arrival_no)"


class StaleBatchError(RuntimeError):
    """Raised on a write conflict: another job has modified a table since this batch began."""


def table_part(table: str) -> str:
    return f"tables/{table}"


def quarantine_part(topic: str) -> str:
    return f"quarantine/{topic}"


def withdrawn_part(part: str) -> str:
    return f"withdrawn/{part}"


def keys_part(table: str) -> str:
    return f"keys/{table}"


def base_part(table: str) -> str:
    return f"bases/{table}"


class Store:
    """Versioned tables under ``root``, optionally seeded from the tables in the folder ``stored``.

    Seed rows are read in place and never copied or modified, so that folder must not move. Its path is
    recorded when the first table is created.
    """

    def __init__(self, spark: SparkSession, root: str, stored: str | None = None):
        self.spark = spark
        self.root = str(root)
        self._files_read: dict[str, dict] = {}
        self._latest = Version(self)
        self.stored = self._settle_stored(
            stored and files.qualify_path(spark, str(stored))
        )

    def create_table(self, table: Table) -> None:
        """Create a table from its declaration if it does not exist."""
        path = self._definition_file(table.name)
        if files.exists(self.spark, path):
            return
        definition = {
            "schema": table.spark_schema.jsonValue(),
            "stored": self.stored,
            "origin": self._origin(table),
        }
        # Another consumer may be creating the same table concurrently.
        with suppress(FileExistsError):
            files.create_json(self.spark, path, definition)

    def table_names(self) -> list[str]:
        """List the tables created in this store, plus any other shop tables in the seed folder."""
        seed_names = TableFolder(self.spark, self.stored).names() if self.stored else []
        return sorted({*self._created(), *TABLES.keys() & seed_names})

    def starting_rows(self, table: Table) -> DataFrame:
        """Return a table's seed rows: its contents before the first batch."""
        definition_path = self._definition_file(table.name)
        if files.exists(self.spark, definition_path):
            source_table = self._read(definition_path)["origin"]
        elif (source_table := self._origin(table)) is None:
            raise LookupError(f"the store {self.root} has no table {table.name}")
        if source_table is None:
            return empty_frame(self.spark, table.spark_schema)
        df = TableFolder(self.spark, self.stored).table(source_table)
        return df if source_table == table.name else extract_demographics(df)

    def current(self) -> Version:
        """Return the latest version. Commit numbers are contiguous, so an exponential search avoids listing them."""
        number, stride = self._latest.number, 1
        while stride:
            if files.exists(self.spark, self.commit_file(number + stride)):
                number, stride = number + stride, 2 * stride
            else:
                stride //= 2
        if number > self._latest.number:
            self._latest = Version(
                self, number, **files.read_json(self.spark, self.commit_file(number))
            )
        return self._latest

    def commit_file(self, number: int) -> str:
        return files.join(self.root, "commits", f"{number:010d}.json")

    def report_folder(self, name: str) -> str:
        """Return the folder for an unversioned report, which is overwritten in place."""
        return files.join(self.root, "reports", name)

    def _definition_file(self, table: str) -> str:
        return files.join(self.root, "definitions", f"{table}.json")

    def _origin(self, table: Table) -> str | None:
        """Return the name of the table that seeds ``table``, if any. Demographics fall back to the users table."""
        names = (
            [table.name, SHOP_USERS.name]
            if table is USER_DEMOGRAPHICS
            else [table.name]
        )
        return next(
            (
                name
                for name in names
                if self.stored and TableFolder(self.spark, self.stored).has(name)
            ),
            None,
        )

    def _created(self) -> list[str]:
        names = files.list_names(self.spark, files.join(self.root, "definitions"))
        return [name.removesuffix(".json") for name in names]

    def _settle_stored(self, requested: str | None) -> str | None:
        """Return the recorded seed folder, or ``requested`` for a new store. Changes are only valid against it."""
        created_tables = self._created()
        seed_folder = (
            self._read(self._definition_file(created_tables[0]))["stored"]
            if created_tables
            else requested
        )
        if requested not in (None, seed_folder):
            raise ValueError(
                f"the store {self.root} starts from {seed_folder or 'empty tables'}, not from {requested}"
            )
        if seed_folder and not files.exists(self.spark, seed_folder):
            raise FileNotFoundError(seed_folder)
        return seed_folder

    def _read(self, path: str) -> dict:
        """Read a table definition and cache it, since definitions are immutable."""
        if path not in self._files_read:
            self._files_read[path] = files.read_json(self.spark, path)
        return self._files_read[path]


@dataclass(frozen=True)
class Version:
    """A point-in-time snapshot of a store. DataFrames read from it are not affected by later batches."""

    store: Store = field(compare=False)
    number: int = 0
    parts: Mapping[str, Sequence[str]] = field(default_factory=dict)
    last_arrivals: Mapping[str, int] = field(default_factory=dict)

    def names(self) -> list[str]:
        return self.store.table_names()

    def table(self, name: str) -> DataFrame:
        """Return a table with the latest update applied to each row."""
        table = TABLES[name]
        if not self.folders(table_part(name)):
            return self.store.starting_rows(table)
        if table.mutable:
            return self.updated_rows(table).drop("applied_as")
        return self.store.starting_rows(table).unionByName(
            self.changes(name).filter(_IS_INSERT).select(*table.columns)
        )

    def updated_rows(self, table: Table) -> DataFrame:
        """Merge a mutable table's base snapshot with later changes; ``applied_as`` orders each row's changes."""
        after_batch = self.last_batch(base_part(table.name))
        changes = self.changes(table.name, after_batch).withColumn(
            "applied_as", expr(_APPLY_ORDER)
        )
        inserts = changes.filter(_IS_INSERT).select(*table.columns, "applied_as")
        updates = changes.filter(f"NOT {_IS_INSERT}").select(*inserts.columns)
        if not after_batch:
            target_dfs = [
                inserts.unionByName(
                    self.store.starting_rows(table), allowMissingColumns=True
                )
            ]
        else:
            base = read_bucketed(self.store.spark, *self.folders(base_part(table.name)))
            retracted_ids = (
                self.withdrawn(table.name, after_batch)
                .filter(_IS_INSERT)
                .select(table.key)
            )
            # A row whose insert was superseded by an earlier message still has the newer state for its ID.
            updates = updates.unionByName(
                base.join(retracted_ids, table.key, "left_semi")
            )
            target_dfs = [base.join(retracted_ids, table.key, "left_anti"), inserts]

        update_columns = [*table.mutable, "applied_as"]
        latest = updates.groupBy(table.key).agg(
            max_by(struct(*update_columns), "applied_as").alias("latest")
        )
        is_newer = "coalesce(latest.applied_as > applied_as, latest IS NOT NULL)"
        merge_exprs = [
            f"if({is_newer}, latest.{c}, {c}) AS {c}" if c in update_columns else c
            for c in inserts.columns
        ]
        return union_all(
            df.join(latest, table.key, "left").selectExpr(*merge_exprs)
            for df in target_dfs
        )

    def keys(
        self, table: Table, lookup_keys: DataFrame | None = None, ids_only: bool = False
    ) -> DataFrame:
        """Return each ``key`` of a table, optionally filtered to ``lookup_keys``.

        ``held`` is the arrival number of the message that claimed the key, or null for seed and final rows.
        Bucketed keys are looked up without being shuffled.
        """
        return self.keys_of([table], lookup_keys, [table] if ids_only else [])

    def keys_of(
        self,
        tables: Iterable[Table],
        lookup_keys: DataFrame | None,
        ids_only: Collection[Table],
    ) -> DataFrame:
        """Return the :meth:`keys` of several tables, sharing one join across their bucketed keys."""
        unbucketed_keys = []
        bucketed_folders = []
        retracted_keys = []
        for table in tables:
            key_exprs = (
                [keys.primary_key_sql(table)]
                if table in ids_only
                else keys.unique_keys_sql(table)
            )
            after_batch = self.last_batch(keys_part(table.name))
            if self.folders(table_part(table.name), after_batch):
                inserts = self.changes(table.name, after_batch).filter(_IS_INSERT)
                unbucketed_keys.append(
                    keys.explode_keys(
                        inserts, key_exprs, "if(is_final, NULL, arrival_no) AS held"
                    )
                )
            if not after_batch:
                unbucketed_keys.append(
                    keys.explode_keys(
                        self.store.starting_rows(table),
                        key_exprs,
                        "bigint(NULL) AS held",
                    )
                )
                continue
            bucketed_folders.append(
                files.join(keys_part(table.name), *self.parts[keys_part(table.name)])
            )
            if self.folders(withdrawn_part(table_part(table.name)), after_batch):
                retracted_keys.append(
                    keys.explode_keys(
                        self.withdrawn(table.name, after_batch),
                        keys.unique_keys_sql(table),
                        "arrival_no",
                    )
                )

        unbucketed_dfs = [union_all(unbucketed_keys)] if unbucketed_keys else []
        bucketed_dfs = read_all_bucketed(
            self.store.spark, self.store.root, bucketed_folders
        )
        if lookup_keys is not None:
            # Use a hash join: keys are prefixed with their table name, which makes them slow to sort.
            lookup_df = hint_hash_join(lookup_keys.select("key").distinct())
            unbucketed_dfs, bucketed_dfs = (
                [df.join(lookup_df, "key") for df in dfs]
                for dfs in (unbucketed_dfs, bucketed_dfs)
            )
        if retracted_keys:
            bucketed_dfs = [
                keys.exclude_keys_claimed_by(
                    union_all(bucketed_dfs), union_all(retracted_keys), "key"
                )
            ]
        return union_all([*unbucketed_dfs, *bucketed_dfs])

    def changes(self, name: str, after_batch: int = 0) -> DataFrame:
        """Return a table's inserts and updates after a batch, with message columns, ``outcome`` and ``batch_no``."""
        return self._read_changes(table_part(name), TABLES[name], after_batch)

    def withdrawn(self, name: str, after_batch: int = 0) -> DataFrame:
        """Return the :meth:`changes` retracted after a batch because a late message precedes them."""
        return self._read_changes(
            withdrawn_part(table_part(name)), TABLES[name], after_batch
        )

    def quarantine(self, topic: str, table: Table | None = None) -> DataFrame:
        """Return a topic's rejected messages with outcome, invalid field, reason and ``table``'s columns, if given."""
        schema = StructType(
            [*QUARANTINE_SCHEMA, *(table.spark_schema if table else ())]
        )
        return self.read(quarantine_part(topic), schema)

    def read(self, part: str, schema: StructType, after_batch: int = 0) -> DataFrame:
        """Read the rows appended to a part after a batch, with their ``batch_no``, excluding retracted rows."""
        schema = StructType([*schema, BATCH_NO])
        folders = self.folders(part, after_batch)
        if not folders:
            return empty_frame(self.store.spark, schema)
        df = self.store.spark.read.schema(schema).parquet(*folders)
        if not self.folders(withdrawn_part(part), after_batch):
            return df
        tombstones = self.read(
            withdrawn_part(part), StructType([schema["arrival_no"]]), after_batch
        ).toDF("gone", "gone_in")
        return df.join(
            tombstones, expr("arrival_no = gone AND batch_no < gone_in"), "left_anti"
        )

    def folders(self, part: str, after_batch: int = 0) -> list[str]:
        names = (
            name
            for name in self.parts.get(part, ())
            if _parse_batch_no(name) > after_batch
        )
        return [files.join(self.store.root, part, name) for name in names]

    def last_batch(self, part: str) -> int:
        """Return the number of the last batch that wrote to a part, or 0 if none has."""
        return max(map(_parse_batch_no, self.parts.get(part, ())), default=0)

    def last_arrival(self, parts: Iterable[str]) -> int | None:
        """Return an upper bound on the arrival numbers in these parts, or ``None`` if they have no messages."""
        return max(
            (self.last_arrivals[part] for part in parts if part in self.last_arrivals),
            default=None,
        )

    def _read_changes(self, part: str, table: Table, after_batch: int) -> DataFrame:
        duration_columns = _duration_columns(table)
        storage_fields = [
            (
                StructField(column.name, DayTimeIntervalType())
                if column.name in duration_columns
                else column
            )
            for column in table.spark_schema
        ]
        df = self.read(
            part, StructType([*storage_fields, *_CHANGE_FIELDS]), after_batch
        )
        return df.withColumns(
            {column: col(column).cast("int") for column in duration_columns}
        )


class Batch:
    """A transaction on the store's current version. Its writes are invisible to other jobs until committed."""

    def __init__(self, store: Store):
        self.store = store
        self.base = store.current()
        self.number = self.base.number + 1
        self._folder_name = f"batch-{self.number:010d}-{uuid.uuid4().hex}"
        self._written: set[str] = set()
        self._replaced: set[str] = set()

    def replace(self, *parts: str) -> None:
        """Mark parts to be overwritten by this batch rather than appended to."""
        self._replaced.update(parts, map(withdrawn_part, parts))

    def write(self, part: str, df: DataFrame) -> None:
        if BATCH_NO.name not in df.columns:
            df = df.withColumn(BATCH_NO.name, lit(self.number))
        df.write.parquet(self._folder(part))
        self._written.add(part)

    def write_changes(self, table: Table, changes: DataFrame) -> None:
        """Write inserts and updates. Durations are stored as intervals so that the files record their unit."""
        self.write(table_part(table.name), _to_change_records(table, changes))

    def withdraw_changes(self, table: Table, changes: DataFrame) -> None:
        self.write(
            withdrawn_part(table_part(table.name)), _to_change_records(table, changes)
        )

    def write_quarantine(
        self, topic: str, messages: DataFrame, table: Table | None = None
    ) -> None:
        """Write rejected messages, including any of the table's columns that are present."""
        table_columns = [
            name
            for name in (table.columns if table else ())
            if name in messages.columns
        ]
        self.write(
            quarantine_part(topic),
            messages.select(*QUARANTINE_SCHEMA.names, *table_columns),
        )

    def release(self, topic: str, messages: DataFrame) -> None:
        """Release messages from quarantine by writing tombstones for their earlier rows."""
        self.write(
            withdrawn_part(quarantine_part(topic)), messages.select("arrival_no")
        )

    def write_buckets(self, table: Table) -> None:
        """Write bucketed snapshots of a table's keys and, if it is mutable, its rows, as of the base version."""
        snapshots = {keys_part(table.name): (self.base.keys(table), "key")}
        if table.mutable:
            snapshots[base_part(table.name)] = self.base.updated_rows(table), table.key
        for part, (df, bucket_column) in snapshots.items():
            write_bucketed(df, self._folder(part), bucket_column)
            self.replace(part)
            self._written.add(part)

    def preview(self) -> Version:
        """Return the base version with this batch's uncommitted writes applied."""
        return self._on_top_of(self.base, None)

    def commit(self, last_arrival: int | None = None) -> None:
        """Commit on top of the latest version, failing if a target table or result changed since the base version."""
        write_set = set(map(_part_basename, self._written | self._replaced))
        while True:
            latest = self.store.current()
            modified = {
                _part_basename(part)
                for part, names in latest.parts.items()
                if names != self.base.parts.get(part)
            }
            if write_set & modified:
                raise StaleBatchError(
                    f"another job has written {', '.join(sorted(write_set & modified))} meanwhile"
                )
            version = self._on_top_of(latest, last_arrival)
            manifest = {"parts": version.parts, "last_arrivals": version.last_arrivals}
            with suppress(FileExistsError):
                return files.create_json(
                    self.store.spark, self.store.commit_file(version.number), manifest
                )

    def _on_top_of(self, version: Version, last_arrival: int | None) -> Version:
        parts = {
            part: names
            for part, names in version.parts.items()
            if part not in self._replaced
        }
        high_water_marks = dict(version.last_arrivals)
        for part in sorted(self._written):
            parts[part] = [*parts.get(part, ()), self._folder_name]
            if last_arrival is not None:
                high_water_marks[part] = max(
                    last_arrival, high_water_marks.get(part, last_arrival)
                )
        return Version(self.store, version.number + 1, parts, high_water_marks)

    def _folder(self, part: str) -> str:
        return files.join(self.store.root, part, self._folder_name)


def _parse_batch_no(folder_name: str) -> int:
    return int(folder_name.split("-")[1])


def _part_basename(part: str) -> str:
    return part.rpartition("/")[2]


def _to_change_records(table: Table, df: DataFrame) -> DataFrame:
    metadata_columns = [
        column.name
        for column in (*_CHANGE_FIELDS, BATCH_NO)
        if column.name in df.columns
    ]
    intervals = {
        column: make_dt_interval(secs=column) for column in _duration_columns(table)
    }
    return conform_to_schema(df, table, *metadata_columns).withColumns(intervals)


def _duration_columns(table: Table) -> list[str]:
    return [column.name for column in table.fields if column.kind is FieldKind.SECONDS]
