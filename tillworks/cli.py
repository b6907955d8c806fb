"""The command line, for a scheduler or ``spark-submit``: ``python -m tillworks <job> --help``.

A source or target is a folder of Parquet tables or a ``jdbc:`` URL. A source may also be ``store:<folder>``
for the current tables of a store. The database's account is taken from the environment variables
TILLWORKS_DB_USER and TILLWORKS_DB_PASSWORD. The exit status is 1 if a job reports a failure.
"""

from __future__ import annotations

import argparse
import os
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans import (
    database_reload,
    end_to_end,
    kpi_jobs,
    loads,
    migration,
    quality_job,
    sales_export,
)
from tillworks.plans.compaction import compact
from tillworks.session import build_session
from tillworks.sources import catalog, message_log
from tillworks.sources.database import Database
from tillworks.sources.store import Store
from tillworks.sources.tables import TableFolder, TableSink, TableSource
from tillworks.streaming import landing, publish
from tillworks.streaming.consumer import SKIP, STOP, Consumer
from tillworks.streaming.dashboards import LIVE_RESULTS
from tillworks.streaming.database_sink import consume_into_database
from tillworks.streaming.ledger import get_failures
from tillworks.streaming.logged_tables import FolderWithLog
from tillworks.streaming.monitoring import consumer_status
from tillworks.streaming.replay import replay_quarantine
from tillworks.streaming.topics import EVENT_TOPICS, LOAD_TOPICS, TOPICS, Topic

Arguments = argparse.Namespace
Job = Callable[[SparkSession, Arguments], int | None]
FolderFactory = Callable[[SparkSession, str], TableFolder]

_CREDENTIAL_ENV_VARS = {
    "user": "TILLWORKS_DB_USER",
    "password": "TILLWORKS_DB_PASSWORD",
}
_MAX_DISPLAY_ROWS = 200

_LOCATION_ARG_HELP = {
    "source": "the tables to read",
    "target": "where the tables are copied to",
    "output": "the folder to write below",
    "log": "the message log",
    "store": "the store's folder",
    "stored": "the folder of the tables that the store starts with",
    "progress": "the folder in which the stream keeps its place",
    "servers": "Kafka's bootstrap servers",
    "url": "the database's JDBC URL",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    return (
        arguments.job(
            spark or build_session(f"tillworks {arguments.command}"), arguments
        )
        or 0
    )


def _kpis(spark: SparkSession, arguments: Arguments) -> int:
    """Write the daily, weekly or monthly indicators."""
    periods = kpi_jobs.run_periods(
        spark, arguments.run_types, _open_source(spark, arguments), arguments.output
    )
    folders = [
        written for indicators in periods.values() for written in indicators.values()
    ]
    for written in folders:
        print(
            written.path,
            (
                "written"
                if written.error is None
                else f"FAILED: {written.error}".splitlines()[0]
            ),
        )
    return int(any(written.error for written in folders))


def _export(spark: SparkSession, arguments: Arguments) -> None:
    """Export the order lines by year and month, and register them in the catalog."""
    exported = sales_export.export_monthly_sales(
        spark, _open_source(spark, arguments), arguments.output, arguments.database
    )
    _show_report(sales_export.compute_monthly_totals(exported).orderBy("year", "month"))


def _migrate(spark: SparkSession, arguments: Arguments) -> None:
    """Copy tables whole, replacing the target's, and verify the copy."""
    _show_report(
        migration.migrate(
            spark, *_open_source_and_target(spark, arguments), arguments.tables
        )
    )


def _reconcile(spark: SparkSession, arguments: Arguments) -> int:
    """Compare a copy with its source."""
    tables = migration.reconcile(
        spark, *_open_source_and_target(spark, arguments), arguments.tables
    ).collect()
    for table in tables:
        print(*(f"{name}={value}" for name, value in table.asDict().items()))
    return int(any(table.verdict != "match" or table.missing_rows for table in tables))


def _register(spark: SparkSession, arguments: Arguments) -> None:
    """Register a folder's tables in a catalog database."""
    print(
        *catalog.register_folder(
            spark, arguments.source, arguments.database, arguments.tables
        ),
        sep="\n",
    )


def _check(spark: SparkSession, arguments: Arguments) -> None:
    """Write the findings of the quality checks."""
    _show_report(
        quality_job.run_checks(
            spark,
            _open_source(spark, arguments, FolderWithLog),
            arguments.output,
            arguments.checks,
        )
    )


def _land(spark: SparkSession, arguments: Arguments) -> None:
    """Append Kafka's topics to the message log."""
    records = landing.stream_kafka(spark, arguments.servers, arguments.topics)
    stream = landing.land_records(
        records, arguments.topics, arguments.log, arguments.progress, arguments.interval
    )
    stream.awaitTermination()


def _feed(spark: SparkSession, arguments: Arguments) -> None:
    """Apply the event topics to the tables of a database."""
    database = _open_database(spark, arguments.url, arguments)
    consume_into_database(
        arguments.log,
        database,
        arguments.progress,
        _topics(arguments),
        arguments.files_per_batch,
    )


def _reload(spark: SparkSession, arguments: Arguments) -> None:
    """Replace the content of a database that enforces foreign keys, and set aside the rows that it cannot hold."""
    database = _open_database(spark, arguments.url, arguments)
    refused = TableFolder(spark, arguments.output, declared=False)
    _show_report(
        database_reload.reload_database(
            _open_source(spark, arguments), database, refused
        )
    )


def _consume(spark: SparkSession, arguments: Arguments) -> int:
    """Apply the event topics to a store."""
    store = Store(spark, arguments.store, arguments.stored)
    topics = _topics(arguments)
    consumer = Consumer(
        store,
        topics,
        constrained=topics if arguments.constraints else (),
        on_error=arguments.on_error,
        results=[LIVE_RESULTS[name] for name in arguments.results],
    )
    messages = message_log.stream_log(spark, arguments.log, arguments.files_per_batch)
    consumer.start(messages, arguments.progress, arguments.interval).awaitTermination()
    halted = get_failures(store.current(), topics) if arguments.on_error == STOP else []
    for failure in halted:
        print(
            f"{failure.topic} stopped at {failure.arrival_no}: {failure.field_name or 'payload'} {failure.reason}"
        )
    return int(bool(halted))


def _status(spark: SparkSession, arguments: Arguments) -> None:
    """Show how far the consumers of a store have come."""
    version = Store(spark, arguments.store).current()
    _show_report(
        consumer_status(
            version, _topics(arguments), message_log.read_log(spark, arguments.log)
        )
    )


def _replay(spark: SparkSession, arguments: Arguments) -> None:
    """Admit the quarantined events whose parents have arrived since."""
    retries = replay_quarantine(Store(spark, arguments.store), _topics(arguments))
    _show_report(
        retries.groupBy("topic", "outcome").count().orderBy("topic", "outcome")
    )


def _compact(spark: SparkSession, arguments: Arguments) -> None:
    """Merge the batch folders of a store."""
    compact(
        Store(spark, arguments.store),
        _topics(arguments),
        [LIVE_RESULTS[name] for name in arguments.results],
    )


def _load(spark: SparkSession, arguments: Arguments) -> None:
    """Load new master data into a store, and show the report on each table."""
    store = Store(spark, arguments.store, arguments.stored)
    topics = _topics(arguments)
    loads.load_records(
        store, message_log.stream_log(spark, arguments.log), topics, arguments.progress
    )
    for topic in topics:
        _show_report(spark.read.parquet(store.report_folder(topic.name)))


def _backfill(spark: SparkSession, arguments: Arguments) -> None:
    """Give each account without a demographics record an empty one."""
    load_time = arguments.load_time or datetime.now(UTC).replace(tzinfo=None)
    loads.backfill_demographics(
        Store(spark, arguments.store, arguments.stored), load_time
    )


def _publish(spark: SparkSession, arguments: Arguments) -> None:
    """Publish the rows of tables as the events of their topics."""
    for topic in _topics(arguments):
        rows = _open_source(spark, arguments).table(topic.table.name)
        if arguments.servers:
            publish.publish_to_kafka(rows, topic, arguments.servers)
        else:
            publish.publish_to_folder(rows, topic, arguments.output)


def _refresh(spark: SparkSession, arguments: Arguments) -> None:
    """Consume carts and orders, take a snapshot and write the shop-wide indicators."""
    _show_report(
        end_to_end.refresh_shop_kpis(
            spark, arguments.stored, arguments.log, arguments.output
        )
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tillworks", description=__doc__.split("\n\n")[1])
    commands = parser.add_subparsers(dest="command", required=True, metavar="job")

    def add(
        job: Job, *places: str, topics: Sequence[Topic] = ()
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            job.__name__.lstrip("_"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for place in places:
            command.add_argument(
                f"--{place}", required=True, help=_LOCATION_ARG_HELP[place]
            )
        if topics:
            names = [topic.name for topic in topics]
            command.add_argument("--topics", nargs="+", choices=names, default=names)
        return command

    kpis, export, check = (
        add(job, "source", "output") for job in (_kpis, _export, _check)
    )
    migrate, reconcile = (
        add(job, "source", "target") for job in (_migrate, _reconcile)
    )
    register = add(_register, "source")
    land = add(_land, "servers", "log", "progress", topics=list(TOPICS.values()))
    consume = add(_consume, "log", "store", "progress", topics=EVENT_TOPICS)
    land.set_defaults(
        topics=[name for name, topic in TOPICS.items() if not topic.holds_secret]
    )
    feed = add(_feed, "log", "url", "progress", topics=EVENT_TOPICS)
    reload = add(_reload, "source", "url", "output")
    add(_status, "log", "store", topics=EVENT_TOPICS)
    add(_replay, "store", topics=EVENT_TOPICS)
    compaction = add(_compact, "store", topics=list(TOPICS.values()))
    load = add(_load, "log", "store", "progress", topics=LOAD_TOPICS)
    backfill = add(_backfill, "store")
    publishing = add(_publish, "source", topics=EVENT_TOPICS)
    add(_refresh, "stored", "log", "output")

    for command in (kpis, export, check, migrate, reconcile, publishing, feed, reload):
        command.add_argument(
            "--connections",
            type=int,
            default=8,
            help="parallel connections to a database",
        )
        command.add_argument(
            "--rename",
            nargs="+",
            default=[],
            metavar="TABLE=NAME",
            help="names in a database",
        )
    for command in (migrate, reconcile, register):
        command.add_argument(
            "--tables",
            default="%",
            help="a pattern such as 'shop_%%|carts'; all by default",
        )
    for command in (consume, load, backfill):
        command.add_argument("--stored", help=_LOCATION_ARG_HELP["stored"])
    for command in (land, consume):
        command.add_argument(
            "--interval",
            help="keep running, with a batch every so often, such as '1 minute'",
        )
    for command in (consume, feed):
        command.add_argument(
            "--files-per-batch",
            type=int,
            help="by default, a batch is 16 GB of the log at most",
        )
    for command in (consume, compaction):
        command.add_argument(
            "--results",
            nargs="+",
            choices=list(LIVE_RESULTS),
            default=[],
            help="live results",
        )

    kpis.add_argument("run_types", nargs="+", choices=list(kpi_jobs.KPIS_BY_RUN_TYPE))
    export.add_argument("--database", default=sales_export.DATABASE)
    register.add_argument("--database", required=True)
    check.add_argument(
        "--checks",
        nargs="+",
        choices=list(quality_job.CHECKS),
        default=list(quality_job.CHECKS),
    )
    consume.add_argument(
        "--constraints",
        action="store_true",
        help="enforce second keys and foreign keys too",
    )
    consume.add_argument("--on-error", choices=(SKIP, STOP), default=SKIP)
    backfill.add_argument(
        "--load-time", type=datetime.fromisoformat, help="in UTC; now by default"
    )
    destination = publishing.add_mutually_exclusive_group(required=True)
    for place in ("servers", "output"):
        destination.add_argument(f"--{place}", help=_LOCATION_ARG_HELP[place])
    return parser


def _open_source(
    spark: SparkSession, arguments: Arguments, as_folder: FolderFactory = TableFolder
) -> TableSource:
    if arguments.source.startswith("store:"):
        return Store(spark, arguments.source.removeprefix("store:")).current()
    return _open_tables(spark, arguments.source, arguments, as_folder)


def _open_source_and_target(
    spark: SparkSession, arguments: Arguments
) -> tuple[TableSource, TableSink]:
    """The two sides of a copy. Folders are taken as their files describe them, so no column is lost."""
    as_it_is = partial(TableFolder, declared=False)
    return _open_source(spark, arguments, as_it_is), _open_tables(
        spark, arguments.target, arguments, as_it_is
    )


def _open_tables(
    spark: SparkSession, place: str, arguments: Arguments, as_folder: FolderFactory
) -> TableSink:
    return (
        _open_database(spark, place, arguments)
        if place.startswith("jdbc:")
        else as_folder(spark, place)
    )


def _open_database(spark: SparkSession, url: str, arguments: Arguments) -> Database:
    account = {
        name: os.environ[variable]
        for name, variable in _CREDENTIAL_ENV_VARS.items()
        if variable in os.environ
    }
    renamed = dict(pair.split("=", 1) for pair in arguments.rename)
    return Database(spark, url, account, renamed, arguments.connections)


def _topics(arguments: Arguments) -> list[Topic]:
    return [TOPICS[name] for name in dict.fromkeys(arguments.topics)]


def _show_report(report: DataFrame) -> None:
    report.show(_MAX_DISPLAY_ROWS, truncate=False)
