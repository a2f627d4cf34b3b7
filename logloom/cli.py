"""Command-line interface. ``--data`` is the input table directory; ``--store`` holds job output and checkpoints."""

from __future__ import annotations

import argparse
import inspect
import os
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from fractions import Fraction
from functools import partial
from time import sleep
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from logloom.jobs.backfill import MirrorRepair
from logloom.jobs.health import round_trip
from logloom.jobs.poller import TablePoller
from logloom.jobs.positions import DELIVERY_SCHEMA, GroupPositions
from logloom.jobs.producer import Producer
from logloom.jobs.rollups import LatencyRollup
from logloom.jobs.source_catalog import SourceCatalog
from logloom.model import CONTENT_COLUMNS, GROUP_PARTITION_COLUMNS, LOG_ORDER
from logloom.operators import audits, events, reading, source_rows
from logloom.operators.dependencies import TableColumn
from logloom.operators.heavy_hitters import HOT_KEY_SHARE, find_heavy_hitters
from logloom.operators.lag import compute_partition_lag, find_unknown_topics
from logloom.operators.mirroring import BACKUP, MIRRORED_TOPICS
from logloom.operators.offsets import (
    EARLIEST,
    LATEST,
    Reset,
    get_current_positions,
    filter_positions,
)
from logloom.operators.retention import check_sizes
from logloom.operators.throttling import Throttle
from logloom.plans.catalog import QUERIES
from logloom.plans.indexing import flow_status_dashboard
from logloom.plans.mirroring import failover_end_to_end
from logloom.session import build_session
from logloom.sources.broker import Broker
from logloom.sources.database import Database
from logloom.sources.documents import DocumentStore
from logloom.sources.folders import BatchSize
from logloom.sources.log import StoredLog
from logloom.sources.search import SearchService
from logloom.sources.stored import StoredTable
from logloom.sources.tables import SOURCE_TABLES, Tables
from logloom.streaming import consumers
from logloom.streaming.deadlines import (
    ALLOWED_LATENESS_S,
    DEADLINE_S,
    SendDeadlineMonitor,
)
from logloom.streaming.flows import IndexPipeline, SentencePipeline
from logloom.streaming.limits import Limits
from logloom.streaming.live import LiveIndexer, publish_database
from logloom.streaming.replay import ThrottledReplay
from logloom.streaming.reporting import Callbacks, ReportingRelay
from logloom.streaming.runner import RunOptions, run_batches
from logloom.streaming.sinks import IndexSink, OrderStateSink

Arguments = argparse.Namespace
CommandHandler = Callable[[SparkSession, Arguments], int | None]
Option = tuple[str, dict[str, Any]]

_COMMANDS: dict[CommandHandler, Sequence[Option]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = argparse.ArgumentParser(prog="logloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="how many rows to print"
        )
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
        subparser.set_defaults(run=handler)
    args = parser.parse_args(argv)
    return args.run(build_session(), args) or 0


def _option(flag: str, **kwargs: Any) -> Option:
    return flag, kwargs


def _command(*options: Option) -> Callable[[CommandHandler], CommandHandler]:
    def register(handler: CommandHandler) -> CommandHandler:
        _COMMANDS[handler] = options
        return handler

    return register


_DATA = _option("--data", required=True, help="the folder of input tables")
_STORE = _option(
    "--store", required=True, help="the folder in which output and progress are kept"
)
_BROKERS = _option("--brokers", required=True, help="host:port, separated by commas")
_WATCH = _option(
    "--watch", dest="once", action="store_false", help="report again and again"
)
_ONCE = _option("--once", action="store_true", help="poll one time and exit")
_FOLLOW = _option(
    "--follow",
    type=float,
    metavar="SECONDS",
    help="keep looking for new input this often",
)
_MAX_RECORDS = _option(
    "--max-records", type=int, help="stop once this many records are handled"
)
_BATCHES = (
    _option(
        "--bytes-per-batch",
        type=int,
        default=BatchSize().max_bytes,
        help="of input files",
    ),
    _option("--files-per-batch", type=int, help="instead of --bytes-per-batch"),
)
_WRITE_RECORDS = _option(
    "--records-per-write", type=int, help="cut each batch into writes of this size"
)
_START = _option(
    "--start",
    choices=[EARLIEST, LATEST],
    default=EARLIEST,
    help="where the very first run begins",
)


def _interval_option(default_s: float) -> Option:
    return _option(
        "--interval",
        type=float,
        default=default_s,
        metavar="SECONDS",
        help="the pause between passes",
    )


def _polling_loop(args: Arguments) -> Iterator[None]:
    """Yield once if ``args.once`` is set; otherwise yield indefinitely, sleeping between iterations."""
    yield
    while not args.once:
        sleep(args.interval)
        yield


def _show(df: DataFrame, args: Arguments) -> None:
    df.show(args.show, truncate=80)


def _edge_or_offset(text: str) -> str | int:
    return text if text in (EARLIEST, LATEST) else int(text)


def _batched_tables(spark: SparkSession, args: Arguments) -> Tables:
    return Tables(
        spark, args.data, BatchSize(args.bytes_per_batch, args.files_per_batch)
    )


def _build_limits(args: Arguments, fail_after: int | None = None) -> Limits:
    return Limits(
        args.max_records,
        fail_after,
        Throttle(args.records_per_write) if args.records_per_write else None,
    )


def _stream_from_start_offsets(
    spark: SparkSession, args: Arguments, folder: str
) -> DataFrame:
    tables = _batched_tables(spark, args)
    return consumers.StartOffsets(folder, tables.records(), args.start).skip_history(
        tables.record_stream()
    )


def _load_group_positions(tables: Tables, args: Arguments) -> GroupPositions:
    positions = GroupPositions(tables.spark, f"{args.store}/positions")
    positions.start_from(tables.read("offset_commits"))
    return positions


@_command(
    _option("name", choices=sorted(QUERIES), metavar="NAME"),
    _DATA,
    _option("--output", help="a new folder for the result"),
    _option(
        "--store",
        help="for queries that store something: keep it here, and continue from it next time",
    ),
    _FOLLOW,
)
def query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query and print the result or write it as Parquet."""
    query_fn = QUERIES[args.name]
    query_kwargs = {}
    if args.store:
        query_kwargs["folder"] = f"{args.store}/{args.name}"
    if args.follow is not None:
        query_kwargs["options"] = RunOptions(args.follow)
    if not query_kwargs.keys() <= inspect.signature(query_fn).parameters.keys():
        raise SystemExit(
            "--store needs a query that stores something, and --follow one that streams"
        )
    result = query_fn(spark, args.data, **query_kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result, args)


@_command(_DATA)
def explore(spark: SparkSession, args: Arguments) -> None:
    """List the source tables with their schemas, column profiles and five sample rows."""
    tables = Tables(spark, args.data)
    for name in SOURCE_TABLES.values():
        df = tables.read_as_stored(name)
        print(name)
        df.printSchema()
        _show(source_rows.profile(name, df).orderBy("column_position"), args)
        _show(source_rows.sample_rows(df), args)


@_command(
    _DATA,
    _option("--tables", nargs="+", default=list(SOURCE_TABLES.values())),
    _option(
        "--violations",
        nargs=2,
        metavar="TABLE.COLUMN",
        help="show the rows of the first that the second lacks",
    ),
)
def find_keys(spark: SparkSession, args: Arguments) -> None:
    """List each table's candidate keys and check for foreign key references to them."""
    tables = Tables(spark, args.data)
    catalog = SourceCatalog({name: tables.read_as_stored(name) for name in args.tables})
    if args.violations:
        _show(
            catalog.violations(
                *(TableColumn(*name.split(".", 1)) for name in args.violations)
            ),
            args,
        )
    else:
        _show(catalog.columns(), args)
        _show(catalog.references(), args)


@_command(
    _DATA,
    _STORE,
    _ONCE,
    _interval_option(5),
    _option("--by", choices=["id", "updated_at"], default="id"),
)
def publish_tables(spark: SparkSession, args: Arguments) -> None:
    """Poll the source tables and append new or changed rows to the stored log."""
    tables = Tables(spark, args.data)
    poller = TablePoller(StoredLog(spark, f"{args.store}/log"))
    poll = poller.poll_new_rows if args.by == "id" else poller.poll_changed_rows
    for _ in _polling_loop(args):
        print(f"published {poll(tables.source_tables())} rows")


@_command(_DATA, _STORE, _option("--topic", default="order-events"))
def publish_orders(spark: SparkSession, args: Arguments) -> int:
    """Publish order updates as events. Exit with status 1 if any send fails."""
    producer = Producer(StoredLog(spark, f"{args.store}/log"), args.topic)
    report = producer.send_order_events(Tables(spark, args.data).read("order_updates"))
    print(report)
    return 1 if report.failed else 0


@_command(
    _STORE,
    _option("--count", type=int, required=True),
    _option("--kind", choices=["sensor", "order"], default="sensor"),
    _option("--compression", default="gzip"),
)
def load_test(spark: SparkSession, args: Arguments) -> None:
    """Publish synthetic sensor readings or order events to a topic and report the throughput."""
    producer = Producer(
        StoredLog(spark, f"{args.store}/log"),
        f"{args.kind}-load",
        compression=args.compression,
    )
    if args.kind == "sensor":
        print(producer.send_sensor_load(args.count))
    else:
        print(
            producer.send_order_events(events.generate_order_updates(spark, args.count))
        )


@_command(
    _STORE,
    _option("--topic", default="probes"),
    _option("--count", type=int, default=3),
)
def probe(spark: SparkSession, args: Arguments) -> int:
    """Write probe records to the stored log and read them back. Exit with status 1 if any are missing."""
    result = round_trip(StoredLog(spark, f"{args.store}/log"), args.topic, args.count)
    print(
        f"found {result.found} of {result.expected} probes in {result.elapsed_s:.1f} s"
    )
    return 0 if result.passed else 1


@_command(
    _DATA,
    _option("--topic", required=True),
    _option("--partitions", type=int, nargs="+"),
    _option(
        "--start",
        type=_edge_or_offset,
        default=EARLIEST,
        help="earliest, latest or an offset",
    ),
    _MAX_RECORDS,
)
def read(spark: SparkSession, args: Arguments) -> None:
    """Read partitions of a topic without a consumer group."""
    log = Tables(spark, args.data).records()
    records = reading.read_partitions(
        log, args.topic, args.partitions, args.start, args.max_records
    )
    _show(records.select(*LOG_ORDER, *CONTENT_COLUMNS).orderBy(*LOG_ORDER), args)


@_command(
    _DATA,
    _STORE,
    _option("--topics", nargs="+"),
    _option("--pattern"),
    _START,
    _FOLLOW,
    *_BATCHES,
)
def subscribe(spark: SparkSession, args: Arguments) -> None:
    """Stream a list of topics, or all topics matching a pattern, into a stored table."""
    folder = f"{args.store}/subscription"
    records = _stream_from_start_offsets(spark, args, folder)
    _show(
        consumers.subscribe(
            records, folder, args.topics, args.pattern, RunOptions(args.follow)
        ),
        args,
    )


@_command(
    _DATA,
    _STORE,
    _option("--group", required=True),
    _option("--topics", nargs="+", help="by default all but the system topics"),
    _START,
    _FOLLOW,
    *_BATCHES,
)
def tail(spark: SparkSession, args: Arguments) -> None:
    """Consume topics as a consumer group and show the records delivered in this run."""
    tables = _batched_tables(spark, args)
    consumer = consumers.GroupConsumer(
        f"{args.store}/tail", tables.records(), args.group, args.topics, args.start
    )
    consumer.run(tables.record_stream(), RunOptions(args.follow))
    _show(consumer.delivered.read().filter(f"run_no = {consumer.run_no}"), args)


@_command(
    _DATA,
    _STORE,
    _option("--topics", nargs="+", help="by default all"),
    _option("--records-per-write", type=int, default=Throttle().max_records),
    _option("--bytes-per-write", type=int, help="of record values"),
    _FOLLOW,
    *_BATCHES,
)
def replay(spark: SparkSession, args: Arguments) -> None:
    """Replay topics into a stored log, limiting each write by record count and bytes."""
    job = ThrottledReplay(spark, f"{args.store}/replay")
    batch_limits = Throttle(args.records_per_write, args.bytes_per_write)
    job.run(
        _batched_tables(spark, args).record_stream(),
        args.topics,
        batch_limits,
        RunOptions(args.follow),
    )
    print(f"the destination holds {job.destination.last_commit()} batches")


@_command(
    _DATA,
    _STORE,
    *(_option(flag, required=True) for flag in ("--group", "--topic", "--standby")),
)
def failover_drill(spark: SparkSession, args: Arguments) -> None:
    """Consume a topic on the primary, fail over to a standby, and count events per phase, including lost events."""
    folder = f"{args.store}/failover/{args.group}/{args.topic}/{args.standby}"
    events_df = failover_end_to_end(
        spark, args.data, args.group, args.topic, args.standby, folder
    )
    _show(events_df.groupBy("phase").count(), args)


@_command(
    _DATA,
    _STORE,
    _option("--topics", nargs="+", default=MIRRORED_TOPICS),
    _option("--standby", default=BACKUP),
)
def backfill(spark: SparkSession, args: Arguments) -> None:
    """Publish records missing from a standby's mirror to backfill topics and show the ranges that differ."""
    tables = Tables(spark, args.data)
    repair = MirrorRepair(spark, f"{args.store}/backfill", args.standby)
    print(repair.run(tables.records(), tables.read("remote_records"), args.topics))
    _show(repair.stretches().orderBy("stretch_start"), args)


@_command(_DATA, _STORE, _FOLLOW, *_BATCHES)
def relay(spark: SparkSession, args: Arguments) -> None:
    """Stream records into a stored log, enforcing topic size limits and reporting each batch and commit."""
    tables = _batched_tables(spark, args)
    callbacks = Callbacks(
        on_delivery=lambda report: print(
            f"batch {report.batch_no}: delivered {report.delivered}"
        ),
        on_failure=lambda report, _: print(
            f"batch {report.batch_no}: failed {report.failed}"
        ),
        on_commit=lambda report: print(
            f"batch {report.batch_no}: committed {len(report.partitions)} partitions"
        ),
    )
    size_check = partial(check_sizes, configs=tables.read("topic_configs"))
    ReportingRelay(spark, f"{args.store}/relay", size_check, callbacks).run(
        tables.record_stream(), RunOptions(args.follow)
    )


@_command(
    _DATA,
    _STORE,
    _option("--uncommitted", choices=[EARLIEST, LATEST], default=EARLIEST),
)
def resume(spark: SparkSession, args: Arguments) -> None:
    """Deliver each consumer group's backlog to a stored table and advance its offsets."""
    tables = Tables(spark, args.data)
    delivery_table = StoredTable(spark, f"{args.store}/delivered", DELIVERY_SCHEMA)
    _load_group_positions(tables, args).consume(
        tables.records(), delivery_table.append, args.uncommitted
    )
    print(f"delivered {delivery_table.read_last().count()} records")


@_command(_DATA, _STORE, _FOLLOW, _MAX_RECORDS, _WRITE_RECORDS, *_BATCHES)
def index(spark: SparkSession, args: Arguments) -> None:
    """Stream the source table topics into the stored search indexes."""
    tables = _batched_tables(spark, args)
    sink = IndexSink(spark, f"{args.store}/index-sink")
    sink.start_from(tables.read("index_documents"))
    records = tables.record_stream(*SOURCE_TABLES)
    print(
        f"consumed {sink.run(records, RunOptions(args.follow), _build_limits(args))} records"
    )


@_command(
    _DATA,
    _STORE,
    _option("--topic", default="order-events"),
    _option("--group", default="order-sink"),
    _option(
        "--fail-after",
        type=int,
        help="a drill: crash after this many records, before the commit",
    ),
    _FOLLOW,
    _MAX_RECORDS,
    _WRITE_RECORDS,
    *_BATCHES,
)
def store_orders(spark: SparkSession, args: Arguments) -> None:
    """Stream order events into a consumer group's keyed store, committing only after each write."""
    records = _batched_tables(spark, args).record_stream(args.topic)
    sink = OrderStateSink(spark, f"{args.store}/order-state/{args.topic}", args.group)
    print(
        f"consumed {sink.run(records, RunOptions(args.follow), _build_limits(args, args.fail_after))} records"
    )


@_command(
    _DATA,
    _STORE,
    _option("--index", required=True),
    _option("ids", nargs="+", metavar="ID"),
)
def lookup(spark: SparkSession, args: Arguments) -> int:
    """Fetch documents by ID, initializing the indexes on first use. Exit with status 1 if any are not found."""
    tables = Tables(spark, args.data)
    store = DocumentStore(spark, f"{args.store}/documents")
    if not store.exists():
        store.replace(tables.read("index_documents"))
    results_df = store.fetch(args.index, args.ids)
    _show(results_df, args)
    return 0 if results_df.filter("NOT found").isEmpty() else 1


@_command(_DATA, _STORE)
def index_flow(spark: SparkSession, args: Arguments) -> None:
    """Run the publisher and the index sink, and count the documents per index."""
    documents = IndexPipeline(spark, f"{args.store}/index-flow").run(
        Tables(spark, args.data).source_tables()
    )
    _show(documents.groupBy("index_name").count(), args)


@_command(_DATA, _STORE)
def sentence_flow(spark: SparkSession, args: Arguments) -> None:
    """Run the sentence producer, both text workers and the monitor."""
    pipeline = SentencePipeline(spark, f"{args.store}/sentence-flow")
    _show(pipeline.run(Tables(spark, args.data).lines("sentences")), args)
    _show(pipeline.counter.last_snapshot(), args)


@_command(_DATA, _STORE, _START, _FOLLOW, *_BATCHES)
def monitor(spark: SparkSession, args: Arguments) -> None:
    """Show the text workers' output records that have not been shown before."""
    folder = f"{args.store}/monitor"
    records = _stream_from_start_offsets(spark, args, folder)
    consumers.monitor_outputs(
        records, folder, RunOptions(args.follow), lambda batch_df: _show(batch_df, args)
    )


@_command(_DATA, _WATCH, _interval_option(3))
def dashboard(spark: SparkSession, args: Arguments) -> None:
    """Show row, log record and document counts for each source table."""
    for _ in _polling_loop(args):
        _show(flow_status_dashboard(spark, args.data), args)


@_command(_DATA, _option("--group"), _option("--topic"), _WATCH, _interval_option(3))
def lag(spark: SparkSession, args: Arguments) -> None:
    """Show consumer lag per partition and list subscribed topics that do not exist."""
    tables = Tables(spark, args.data)
    for _ in _polling_loop(args):
        positions = filter_positions(
            get_current_positions(tables.read("offset_commits")), args.group, args.topic
        )
        configs = tables.read("topic_configs")
        _show(
            compute_partition_lag(tables.records(), positions, configs).orderBy(
                *GROUP_PARTITION_COLUMNS
            ),
            args,
        )
        for row in find_unknown_topics(positions, configs).take(args.show):
            print(f"topic {row.topic!r} of group {row.group_id!r} does not exist")


@_command(
    _DATA,
    _STORE,
    _option("--group", required=True),
    _option("--topic", required=True),
    _option("--to", choices=[EARLIEST, LATEST], required=True),
    _option(
        "--execute",
        action="store_true",
        help="store the new offsets; without this it is a dry run",
    ),
)
def reset_offsets(spark: SparkSession, args: Arguments) -> None:
    """Reset a consumer group's stored offsets for a topic to earliest or latest."""
    tables = Tables(spark, args.data)
    resets = [Reset(args.group, args.topic, args.to)]
    offsets_df = _load_group_positions(tables, args).reset(
        tables.records(), tables.read("topic_configs"), resets, args.execute
    )
    _show(offsets_df.filter("was_reset").orderBy(*GROUP_PARTITION_COLUMNS), args)


@_command(
    _DATA,
    _option("--topics", nargs="+", default=()),
    _option("--share", type=Fraction, default=HOT_KEY_SHARE),
)
def hot_keys(spark: SparkSession, args: Arguments) -> None:
    """Show keys that exceed a given share of their topic's rows or bytes."""
    hot_keys_df = find_heavy_hitters(
        Tables(spark, args.data).records(*args.topics), args.share
    )
    _show(hot_keys_df.orderBy("row_share", ascending=False), args)


@_command(
    _DATA,
    _STORE,
    _option("--topic", required=True),
    *(
        _option(flag, type=datetime.fromisoformat, required=True, metavar="HOUR")
        for flag in ("--start", "--end")
    ),
    _option("--percentiles", type=float, nargs="+", default=[50, 99]),
)
def latency(spark: SparkSession, args: Arguments) -> None:
    """Add new sends to the hourly rollups and show a topic's latency percentiles over a range of hours."""
    sends = Tables(spark, args.data).stream("producer_sends")
    rollup = LatencyRollup(spark, f"{args.store}/latency/summaries")
    run_batches(sends, rollup.add, f"{args.store}/latency")
    percentiles = {
        f"p{pct:g}_ms".replace(".", "_"): pct / 100 for pct in args.percentiles
    }
    _show(rollup.between(args.topic, args.start, args.end, percentiles), args)


@_command(
    _DATA,
    _STORE,
    _option("--deadline", type=int, default=DEADLINE_S, metavar="SECONDS"),
    _option("--lateness", type=int, default=ALLOWED_LATENESS_S, metavar="SECONDS"),
    _option(
        "--complete-up-to",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="no older row is still to come",
    ),
    _FOLLOW,
    *_BATCHES,
)
def deadlines(spark: SparkSession, args: Arguments) -> None:
    """Match streamed sends to their first consumption, and show the outcomes and each batch's state and late rows."""
    tables = _batched_tables(spark, args)
    deadline_monitor = SendDeadlineMonitor(
        spark, f"{args.store}/deadlines", args.deadline, args.lateness
    )
    if args.complete_up_to:
        deadline_monitor.declare_complete(args.complete_up_to)
    deadline_monitor.run(
        tables.stream("producer_sends"),
        tables.stream("consumer_attempts"),
        RunOptions(args.follow),
    )
    _show(deadline_monitor.outcomes.read().groupBy("topic", "outcome").count(), args)
    _show(deadline_monitor.reports.read().orderBy("batch_no", ascending=False), args)
    if deadline_monitor.late.last_commit():
        print("Late attempts would have given these outcomes:")
        _show(deadline_monitor.disputed().orderBy("send_id"), args)


@_command(_DATA)
def producer_runs(spark: SparkSession, args: Arguments) -> None:
    """Show a summary of each producer run."""
    runs = audits.producer_runs(Tables(spark, args.data).read("producer_sends"))
    _show(audits.round_for_display(runs).orderBy("run_id", "profile"), args)


@_command(
    _STORE,
    _BROKERS,
    _option("--jdbc-url", required=True),
    _option("--tables", nargs="+", required=True),
    _ONCE,
    _interval_option(5),
)
def live_publish(spark: SparkSession, args: Arguments) -> None:
    """Poll a live database and publish to a live broker. Requires LOGLOOM_DB_USER and LOGLOOM_DB_PASSWORD."""
    credentials = {
        "user": os.environ["LOGLOOM_DB_USER"],
        "password": os.environ["LOGLOOM_DB_PASSWORD"],
    }
    database = Database(args.jdbc_url, credentials)
    broker = Broker(args.brokers)
    for _ in _polling_loop(args):
        print(
            f"sent {publish_database(spark, database, args.tables, broker, f'{args.store}/live-publish')} records"
        )


@_command(
    _STORE,
    _BROKERS,
    _option("--search-url", required=True),
    _option("--topics", nargs="+", required=True),
    _FOLLOW,
    _MAX_RECORDS,
)
def live_index(spark: SparkSession, args: Arguments) -> None:
    """Stream source table topics from a live broker into a live search service."""
    records = Broker(args.brokers).read_stream(
        spark, args.topics, max_records_per_batch=args.max_records
    )
    indexer = LiveIndexer(
        spark, f"{args.store}/live-index", SearchService(args.search_url)
    )
    print(
        f"consumed {indexer.run(records, RunOptions(args.follow), Limits(args.max_records))} records"
    )
