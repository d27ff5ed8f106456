"""Command-line entry point for schedulers and service managers. Uses the standard Spark config."""

import argparse
import datetime as dt
import inspect
import json
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import fields
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from fleetloom.catalog import all_queries
from fleetloom.monitoring.topics import IDLE_GAP_SECONDS
from fleetloom.plans import bursts, daily, exports, history, loads, publishing
from fleetloom.plans.numbered import NumberedWarehouse
from fleetloom.session import session_builder
from fleetloom.settings import BREADCRUMB_TOPIC, DEFAULTS, STOP_TOPIC, Settings
from fleetloom.sources.brokers import Broker, FolderBroker, KafkaBroker
from fleetloom.sources.database import Database
from fleetloom.sources.feeds import save_bodies
from fleetloom.sources.inputs import read_for_parsing, read_table, stream_table
from fleetloom.sources.pages import extract_stops, read_page_files, save_stop_records
from fleetloom.sources.warehouse import Warehouse
from fleetloom.streaming import consumers, fleet, messages, trips
from fleetloom.streaming.running import ProgressLogger, StreamJob

Arguments = argparse.Namespace

# Streaming jobs by name, each with the static input tables it requires.
_MESSAGE_JOBS = {
    "dump": (messages.dump_text, []),
    "counts": (messages.count_messages, []),
    "idle-batches": (messages.cut_idle_batches, []),
    "distinct-payloads": (messages.pass_distinct_payloads, []),
    "fixed-trip": (trips.match_trips, []),
    "stop-reports": (trips.apply_stop_reports, ["stored_stops"]),
}
_READING_JOBS = {
    "positions": (fleet.track_last_positions, []),
    "route-speeds": (fleet.track_route_speeds, ["stop_records"]),
    "odometers": (fleet.alert_on_odometers, []),
}


def set_up(spark: SparkSession, args: Arguments) -> None:
    """Drop and recreate the warehouse's Stop table, deleting all its rows."""
    loads.reset_stop_table(_build_warehouse(spark, args))


def run_daily(spark: SparkSession, args: Arguments) -> None:
    """Archive and load the fetched feeds."""
    responses = _filter_by_day(
        read_for_parsing(spark, args.data, "feed_responses"), args
    )
    pages = _filter_by_day(read_for_parsing(spark, args.data, "stop_pages"), args)
    with _batch_warehouse(spark, args) as warehouse:
        counts = daily.run_daily(responses, pages, warehouse, _build_settings(args))
        counts.orderBy(desc("batch_id")).show()


def load(spark: SparkSession, args: Arguments) -> None:
    """Load the decoded records of both feeds."""
    breadcrumbs = _filter_by_day(
        read_for_parsing(spark, args.data, "breadcrumb_records"), args
    )
    stops = _filter_by_day(read_table(spark, args.data, "stop_records"), args)
    with _batch_warehouse(spark, args) as warehouse:
        daily.load_both_feeds(breadcrumbs, stops, warehouse, _build_settings(args))


def load_bursts(spark: SparkSession, args: Arguments) -> None:
    """Load the stored messages of both topics in batches separated by idle gaps."""
    topic_messages = read_table(spark, args.data, "topic_messages")
    bursts.load_idle_batches(
        topic_messages,
        _build_warehouse(spark, args),
        _build_settings(args),
        args.silence,
    )


def extract_files(spark: SparkSession, args: Arguments) -> None:
    """Extract a folder of saved stop pages into JSON files that can be replayed."""
    pages = read_page_files(spark, args.folder, dt.date.today())
    save_stop_records(extract_stops(pages), args.output)


def save_files(spark: SparkSession, args: Arguments) -> None:
    """Save the usable GPS responses as JSON files in a new folder."""
    save_bodies(
        _filter_by_day(read_for_parsing(spark, args.data, "feed_responses"), args),
        args.folder,
    )


def load_files(spark: SparkSession, args: Arguments) -> None:
    """Load a folder of saved GPS feed files."""
    loads.load_feed_files(
        args.folder, _build_warehouse(spark, args), _build_settings(args)
    )


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Reload the readings for a date range."""
    raw_records = read_for_parsing(spark, args.data, "breadcrumb_records")
    loads.backfill(
        raw_records,
        _build_warehouse(spark, args),
        args.first,
        args.last,
        _build_settings(args),
    )


def append(spark: SparkSession, args: Arguments) -> None:
    """Append new batches to the numbered history in a folder."""
    _open_history(history.NumberedHistory, spark, args).append(_new_rows(spark, args))


def uniquify(spark: SparkSession, args: Arguments) -> None:
    """Deduplicate the numbered history in a folder."""
    _open_history(history.NumberedHistory, spark, args).uniquify()


def upsert(spark: SparkSession, args: Arguments) -> None:
    """Upsert new batches into the merged history in a folder."""
    _open_history(history.MergedHistory, spark, args).merge(_new_rows(spark, args))


def publish(spark: SparkSession, args: Arguments) -> None:
    """Archive one fetched feed and publish it to its topic."""
    table, job = {
        BREADCRUMB_TOPIC: ("feed_responses", publishing.publish_feed),
        STOP_TOPIC: ("stop_pages", publishing.publish_stop_pages),
    }[args.topic]
    responses = _filter_by_day(read_for_parsing(spark, args.data, table), args)
    job(responses, _build_warehouse(spark, args), _build_broker(spark, args))


def republish(spark: SparkSession, args: Arguments) -> None:
    """Republish one feed's archive for a given day (default: today)."""
    job = {
        BREADCRUMB_TOPIC: publishing.replay_feed_archive,
        STOP_TOPIC: publishing.replay_stop_archive,
    }[args.topic]
    job(
        _build_warehouse(spark, args),
        _build_broker(spark, args),
        args.day or dt.date.today(),
    )


def replay(spark: SparkSession, args: Arguments) -> None:
    """Publish a folder of saved JSON-array files as a given day's batch (default: today)."""
    publishing.replay_files(
        spark, args.folder, _build_broker(spark, args), args.day, args.topic
    )


def consume(spark: SparkSession, args: Arguments) -> None:
    """Stream a topic into the warehouse and, optionally, a relational database."""
    job = (
        consumers.consume_stops
        if args.topic == STOP_TOPIC
        else consumers.consume_breadcrumbs
    )
    stream = _build_broker(spark, args).subscribe(args.topic)
    database = Database(spark, args.url, args.properties) if args.url else None
    _run_stream(
        spark,
        job(stream, _build_warehouse(spark, args), _build_settings(args), database),
        args,
    )


def watch(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on both topics, keeping its output and checkpoint in a folder."""
    stream = _build_broker(spark, args).subscribe(BREADCRUMB_TOPIC, STOP_TOPIC)
    _run_stream(spark, _build_stream_job(_MESSAGE_JOBS, stream, args), args)


def track(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on decoded readings, keeping its output and checkpoint in a folder."""
    stream = stream_table(spark, args.data, "breadcrumb_records")
    _run_stream(spark, _build_stream_job(_READING_JOBS, stream, args), args)


def export(spark: SparkSession, args: Arguments) -> None:
    """Export loaded days to a relational database, overwriting earlier exports of those days."""
    database = Database(spark, args.url, args.properties)
    days = args.day and [str(args.day)]
    exports.mirror_loads(_build_warehouse(spark, args), database, loads=days)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query and show its first rows or save the full result."""
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _filter_by_day(df: DataFrame, args: Arguments) -> DataFrame:
    return df.filter(col("batch_id") == args.day) if args.day else df


def _build_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database)


@contextmanager
def _batch_warehouse(spark: SparkSession, args: Arguments) -> Iterator[Warehouse]:
    """Yield the warehouse for a batch load. A numbered warehouse is deduplicated afterwards."""
    if args.numbered:
        yield (warehouse := NumberedWarehouse(spark, args.warehouse, args.database))
        warehouse.uniquify()
    else:
        yield _build_warehouse(spark, args)


def _build_settings(args: Arguments) -> Settings:
    return Settings(
        **{field.name: getattr(args, field.name) for field in fields(Settings)}
    )


def _open_history(history_cls: type, spark: SparkSession, args: Arguments):
    """Open the history in the folder, seeding it from the stored table on first use."""
    layout = history.LAYOUTS[args.table]
    table_history = history_cls(spark, args.folder, layout)
    if table_history.table.is_new():
        table_history.adopt(read_table(spark, args.data, layout.stored_table))
    return table_history


def _new_rows(spark: SparkSession, args: Arguments) -> DataFrame:
    layout = history.LAYOUTS[args.table]
    raw_records = _filter_by_day(
        read_for_parsing(spark, args.data, layout.raw_table), args
    )
    return layout.new_rows(raw_records, _build_settings(args))


def _build_broker(spark: SparkSession, args: Arguments) -> Broker:
    if args.kafka:
        return KafkaBroker(spark, args.kafka, args.partitions, args.kafka_options)
    return FolderBroker(spark, args.topic_folder)


def _build_stream_job(jobs: dict, stream: DataFrame, args: Arguments) -> StreamJob:
    job, required_tables = jobs[args.name]
    if required_tables and not args.data:
        raise SystemExit(
            f"{args.name} needs --data, a folder with {', '.join(required_tables)}"
        )
    inputs = (
        read_table(stream.sparkSession, args.data, table) for table in required_tables
    )
    return job(stream, *inputs, args.folder)


def _run_stream(spark: SparkSession, job: StreamJob, args: Arguments) -> None:
    if args.every:
        spark.streams.addListener(ProgressLogger())
        job.follow(args.every).awaitTermination()
    else:
        job.catch_up()


def _json_file(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text("utf-8"))


def _data_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--data", required=True, help="folder with the input tables")


def _day_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--day", type=dt.date.fromisoformat, help="a day, like 2023-11-07"
    )


def _range_options(parser: argparse.ArgumentParser) -> None:
    for flag in ("--first", "--last"):
        parser.add_argument(
            flag, type=dt.date.fromisoformat, required=True, metavar="DAY"
        )


def _folder_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("folder")


def _history_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("table", choices=history.LAYOUTS)
    parser.add_argument("folder", help="where the table's history is kept")


def _warehouse_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--warehouse", required=True, help="root folder of the tables")
    parser.add_argument("--database", help="the warehouse's name in Spark's catalog")


def _rule_options(parser: argparse.ArgumentParser) -> None:
    for field in fields(Settings):
        flag = f"--{field.name.replace('_', '-')}"
        default = getattr(DEFAULTS, field.name)
        display_value = getattr(default, "value", default)
        parser.add_argument(
            flag, type=field.type, default=default, help=f"default: {display_value}"
        )


def _watch_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("name", choices=_MESSAGE_JOBS)
    parser.add_argument(
        "--data", help="folder with the input tables, if the job needs any"
    )


def _track_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("name", choices=_READING_JOBS)


def _topic_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--topic", choices=[BREADCRUMB_TOPIC, STOP_TOPIC], required=True
    )
    _broker_options(parser)


def _broker_options(parser: argparse.ArgumentParser) -> None:
    broker_group = parser.add_mutually_exclusive_group(required=True)
    broker_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    broker_group.add_argument(
        "--topic-folder", help="folder that stands in for a broker"
    )
    parser.add_argument(
        "--kafka-options", type=_json_file, default={}, metavar="JSON_FILE"
    )
    parser.add_argument(
        "--partitions", type=int, default=64, help="partitions of the Kafka topic"
    )


def _stream_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--every", help="keep running at this interval, like '1 minute'"
    )


def _database_options(parser: argparse.ArgumentParser, required: bool = True) -> None:
    parser.add_argument("--url", required=required, help="JDBC URL")
    parser.add_argument(
        "--properties", type=_json_file, default={}, metavar="JSON_FILE"
    )


def _mirror_options(parser: argparse.ArgumentParser) -> None:
    _database_options(parser, required=False)


def _numbered_option(parser: argparse.ArgumentParser) -> None:
    help_text = "append under rising ids and remove repeats across batches; always or never use it"
    parser.add_argument("--numbered", action="store_true", help=help_text)


def _silence_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--silence", type=int, default=IDLE_GAP_SECONDS, metavar="SECONDS"
    )


def _output_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="new folder for the files")


def _query_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="%(choices)s"
    )
    parser.add_argument(
        "--output", help="new folder to write the result to, as Parquet"
    )


_COMMANDS: dict[Callable, list[Callable]] = {
    set_up: [_warehouse_options],
    run_daily: [
        _data_option,
        _day_option,
        _warehouse_options,
        _numbered_option,
        _rule_options,
    ],
    load: [
        _data_option,
        _day_option,
        _warehouse_options,
        _numbered_option,
        _rule_options,
    ],
    load_bursts: [_data_option, _silence_option, _warehouse_options, _rule_options],
    extract_files: [_folder_option, _output_option],
    save_files: [_folder_option, _data_option, _day_option],
    load_files: [_folder_option, _warehouse_options, _rule_options],
    backfill: [_data_option, _range_options, _warehouse_options, _rule_options],
    append: [_history_options, _data_option, _day_option, _rule_options],
    uniquify: [_history_options, _data_option],
    upsert: [_history_options, _data_option, _day_option, _rule_options],
    publish: [_data_option, _day_option, _warehouse_options, _topic_options],
    republish: [_day_option, _warehouse_options, _topic_options],
    replay: [_folder_option, _day_option, _topic_options],
    consume: [
        _topic_options,
        _stream_option,
        _warehouse_options,
        _mirror_options,
        _rule_options,
    ],
    watch: [_watch_options, _folder_option, _broker_options, _stream_option],
    track: [_track_option, _folder_option, _data_option, _stream_option],
    export: [_day_option, _warehouse_options, _database_options],
    query: [_query_options, _data_option],
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the chosen job."""
    parser = argparse.ArgumentParser(prog="fleetloom")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for job, option_groups in _COMMANDS.items():
        command = commands.add_parser(
            job.__name__.replace("_", "-"), help=inspect.getdoc(job)
        )
        command.set_defaults(job=job)
        for add_options in option_groups:
            add_options(command)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fleetloom").setLevel(logging.INFO)
    args.job(session_builder().getOrCreate(), args)
