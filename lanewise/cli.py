"""Command-line interface with one subcommand per manual or scheduled warehouse job.

The exit status is 0 on success, 1 if a check or comparison fails, and 2 if the request is rejected.
"""

from __future__ import annotations

import json
import logging
import sys
import time
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

from pyspark.sql import DataFrame

from lanewise.functions.clock import DAY, HOUR, as_utc, date_of
from lanewise.lanes import BASIC_FACTS, Lane, find_lane, lanes_from_registry
from lanewise.operators import panels, parsing, surprisal
from lanewise.plans import all_plans
from lanewise.session import build_session
from lanewise.sources import jsonl, kafka
from lanewise.sources.datasets import stream_folder
from lanewise.sources.tables import RewriteConflict, PartitionFilter
from lanewise.specs import FactSpec, bundled_yaml
from lanewise.specs.model import validate_known_names
from lanewise.streaming import deploy_watch, documents, lanes, runner, scoring
from lanewise.warehouse import (
    dashboard,
    declared,
    enrichment,
    facts,
    gates,
    ingest,
    layers,
    maintenance,
    snapshots,
)
from lanewise.warehouse.store import Warehouse

Handler = Callable[[Warehouse, Namespace], bool | None]
Argument = tuple[str, dict]

_COMMANDS: dict[str, tuple[Handler, Sequence[Argument]]] = {}
_USER_ERRORS = (
    ValueError,
    FileNotFoundError,
    FileExistsError,
    maintenance.BackfillRejectedError,
    RewriteConflict,
)
_EVENT_STREAMS = {
    "log": lanes.start_event_log,
    "score": scoring.start_scoring,
    "watch-deploys": deploy_watch.start_deploy_watch,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if not args.root and args.command != "plan":
        parser.error("--root is required")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        passed = args.handler(
            Warehouse(spark, args.root) if args.root else Warehouse.scratch(spark), args
        )
    except _USER_ERRORS as exc:
        print(f"lanewise: {exc}", file=sys.stderr)
        return 2
    return 1 if passed is False else 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="lanewise", description=__doc__)
    parser.add_argument(
        "--root", help="the installation's folder, on storage that all executors share"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--now",
        type=_parse_utc_timestamp,
        default=datetime.now(timezone.utc),
        help="the clock, in ISO 8601",
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of a result to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for flag, options in arguments:
            subparser.add_argument(flag, **options)
    return parser


def _command(name: str, *arguments: Argument) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


def _argument(flag: str, **options) -> Argument:
    return flag, options


def _parse_utc_timestamp(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_parameter(text: str) -> tuple[str, object]:
    name, value = _parse_key_value(text)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _read_spec_yaml(name_or_path: str) -> str:
    return (
        Path(name_or_path).read_text("utf-8")
        if Path(name_or_path).suffix
        else bundled_yaml(name_or_path)
    )


def _load_spec(name_or_path: str) -> FactSpec:
    return FactSpec.from_yaml(_read_spec_yaml(name_or_path))


def _show(df: DataFrame, args: Namespace, title: str = "") -> None:
    if title:
        print(title)
    df.show(args.rows, truncate=False)


def _read_source_stream(
    warehouse: Warehouse, args: Namespace, topics: Sequence[str], schema_name: str
) -> DataFrame:
    if bool(args.brokers) == bool(args.inbox):
        raise ValueError("give either --brokers or --inbox")
    if args.brokers:
        return kafka.read_topics(
            warehouse.spark, args.brokers, topics, dict(args.kafka)
        )
    return stream_folder(warehouse.spark, args.inbox, schema_name)


_LANE_ARG = _argument("--lane", help="one lane instead of all")
_SPEC_ARG = _argument("spec", help="a YAML file, or the name of a bundled spec")
_INTERVAL_ARG = _argument(
    "--every",
    type=_parse_seconds,
    metavar="SECONDS",
    help="keep running; by default, catch up and stop",
)
_SOURCE_ARGS = (
    _argument("--brokers", help="Kafka bootstrap servers"),
    _argument(
        "--kafka",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="OPTION=VALUE",
        help="a reader option",
    ),
    _argument("--inbox", help="a folder of Parquet files"),
)
_CDC_ARGS = (
    _argument("collections", nargs="+", metavar="DATABASE.COLLECTION"),
    _argument("--topics", nargs="+", default=[], help="the connector's topics"),
)
_DATE_RANGE_ARGS = (
    _argument("--start", type=date.fromisoformat, help="the first date"),
    _argument("--end", type=date.fromisoformat, help="the last date"),
)
_SELECTION_ARGS = (
    _LANE_ARG,
    _argument("--table", help="a table or view instead of the parsed events"),
    _argument(
        "--columns",
        nargs="+",
        default=snapshots.DEFAULT_FACT_COLUMNS,
        help="the columns of --table",
    ),
    _argument("--sql", help="a SELECT instead of the parsed events"),
)


@_command(
    "setup", _argument("--registry", help="a Parquet table of lane, topic and facts")
)
def _cmd_setup(warehouse: Warehouse, args: Namespace) -> None:
    """Set up the shared tables and register the lanes from an optional registry."""
    warehouse.set_up(
        lanes_from_registry(warehouse.spark.read.parquet(args.registry))
        if args.registry
        else []
    )


@_command(
    "add-lane",
    *(
        _argument(f"--{part}", required=True)
        for part in ("org", "domain", "source", "stream")
    ),
    _argument("--version", type=int, required=True),
    _argument(
        "--facts",
        nargs="*",
        default=BASIC_FACTS,
        help="built-in or declared fact modules",
    ),
    _argument(
        "--keep-payload",
        action="store_true",
        help="fill status, message and payload_json",
    ),
    _argument(
        "--keep-raw", action="store_true", help="also store the messages untouched"
    ),
    _argument(
        "--keep-millis",
        action="store_true",
        help="do not cut event times to whole seconds",
    ),
    _argument(
        "--map",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="COLUMN=SQL",
    ),
)
def _cmd_add_lane(warehouse: Warehouse, args: Namespace) -> None:
    """Register or redefine a lane."""
    modules = [
        *layers.FACT_MODULES,
        *(spec.name for spec in warehouse.declared_modules()),
    ]
    validate_known_names("fact modules", args.facts, modules)
    lane = Lane.define(
        args.org,
        args.domain,
        args.source,
        args.stream,
        args.version,
        facts=tuple(args.facts),
    )
    lane = replace(
        lane,
        keep_payload=args.keep_payload,
        keep_raw=args.keep_raw,
        keep_millis=args.keep_millis,
    )
    warehouse.add_lanes([replace(lane, mapping=dict(args.map))])


@_command("add-module", _SPEC_ARG)
def _cmd_add_module(warehouse: Warehouse, args: Namespace) -> None:
    """Register a declared fact as a module that lanes can enable."""
    declared.add_module(warehouse, _read_spec_yaml(args.spec))


@_command(
    "replay",
    _argument("lane"),
    _argument("--keep-payload", action=BooleanOptionalAction),
)
def _cmd_replay(warehouse: Warehouse, args: Namespace) -> None:
    """Increment a lane's version, removing its rows so the next stream replays its topic from the beginning."""
    lane = find_lane(warehouse.lanes(), args.lane)
    keep_payload = lane.keep_payload if args.keep_payload is None else args.keep_payload
    warehouse.add_lanes(
        [replace(lane, version=lane.version + 1, keep_payload=keep_payload)]
    )


@_command("list")
def _list(warehouse: Warehouse, args: Namespace) -> None:
    """List the lanes and the tables and views available to SQL queries."""
    for lane in warehouse.lanes():
        print(
            f"lane {lane.name} v{lane.version} on {lane.topic}: {', '.join(lane.facts) or 'no facts'}"
        )
    print(*warehouse.catalog(), sep="\n")


@_command("feed", _argument("lane"), _argument("folder"))
def _cmd_feed(warehouse: Warehouse, args: Namespace) -> None:
    """Ingest a directory of JSON Lines files into a lane and show its latest rows."""
    ingest.feed_files(warehouse, args.folder, args.lane, args.now)
    _show(
        panels.peek_recent(
            warehouse.events(args.lane, args.now - panels.PEEK_RANGE), args.now
        ),
        args,
    )


@_command("stream", _LANE_ARG, *_SOURCE_ARGS, _INTERVAL_ARG)
def _cmd_stream(warehouse: Warehouse, args: Namespace) -> None:
    """Stream broker records into the parsed tables and the shared rollups."""

    def read_source(topics: Sequence[str]) -> DataFrame:
        return _read_source_stream(warehouse, args, topics, "lane_messages")

    if args.lane:
        runner.await_termination(
            [lanes.start_lane(warehouse, args.lane, read_source, args.every)]
        )
    else:
        runner.await_termination(lanes.start_lanes(warehouse, read_source, args.every))


@_command("stream-changes", _argument("lane"), *_CDC_ARGS, *_SOURCE_ARGS, _INTERVAL_ARG)
def _cmd_stream_changes(warehouse: Warehouse, args: Namespace) -> None:
    """Stream CDC records into a lane's parsed table and facts."""
    cdc_df = _read_source_stream(warehouse, args, args.topics, "cdc_records")
    lane = find_lane(warehouse.lanes(), args.lane)
    runner.await_termination(
        [lanes.start_change_lane(warehouse, cdc_df, args.collections, lane, args.every)]
    )


@_command("stream-documents", *_CDC_ARGS, *_SOURCE_ARGS, _INTERVAL_ARG)
def _cmd_stream_documents(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert a stream of CDC records into the table of current documents."""
    cdc_df = _read_source_stream(warehouse, args, args.topics, "cdc_records")
    runner.await_termination(
        [documents.start_upserts(warehouse, cdc_df, args.collections, args.every)]
    )


@_command(
    "stream-events",
    _argument("job", choices=_EVENT_STREAMS),
    _argument("inbox"),
    _INTERVAL_ARG,
)
def _cmd_stream_events(warehouse: Warehouse, args: Namespace) -> None:
    """Stream a directory of parsed events into the event log, rarity scoring or deployment monitoring job."""
    events_df = stream_folder(warehouse.spark, args.inbox, "parsed_events")
    runner.await_termination(
        [_EVENT_STREAMS[args.job](warehouse, events_df, args.every)]
    )


@_command("reparse", _argument("lane"))
def _cmd_reparse(warehouse: Warehouse, args: Namespace) -> None:
    """Reparse a lane's raw records using its current definition."""
    ingest.reparse_raw(warehouse, [find_lane(warehouse.lanes(), args.lane)])


@_command("load-mapped", _argument("records"), _argument("mappings"))
def _cmd_load_mapped(warehouse: Warehouse, args: Namespace) -> None:
    """Load records with source-specific JSON schemas into lanes, using a Parquet table of mappings."""
    ingest.rebuild_mapped(
        warehouse, *map(warehouse.spark.read.parquet, (args.records, args.mappings))
    )


@_command("import", _argument("name"), _argument("path"))
def _cmd_import(warehouse: Warehouse, args: Namespace) -> None:
    """Import a Parquet table, such as dim_service, under a name that specs and SQL can reference."""
    warehouse.save(args.name, warehouse.spark.read.parquet(args.path))


@_command(
    "sql",
    _argument("statement", nargs="?", help="by default, standard input"),
    _argument(
        "--param",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    ),
    *_DATE_RANGE_ARGS,
)
def _cmd_sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run a SELECT over the tables and views, optionally limited to a date range."""
    statement = sys.stdin.read() if args.statement is None else args.statement
    _show(
        warehouse.catalog(PartitionFilter(args.start, args.end)).select(
            statement, dict(args.param)
        ),
        args,
    )


@_command(
    "dashboard",
    _argument("--hours", type=float, default=6, help="the time range"),
    _argument("--spec", help="a declared fact's own panels"),
    _argument(
        "--every",
        type=_parse_seconds,
        metavar="SECONDS",
        help="keep refreshing; by default, do so once",
    ),
)
def _cmd_dashboard(warehouse: Warehouse, args: Namespace) -> None:
    """Refresh the overview dashboard, or show the panels of a declared fact."""
    start_time = time.monotonic()
    _show_panels(warehouse, args, args.now)
    while args.every:
        time.sleep((start_time - time.monotonic()) % args.every.total_seconds())
        _show_panels(
            warehouse, args, args.now + timedelta(seconds=time.monotonic() - start_time)
        )


def _show_panels(warehouse: Warehouse, args: Namespace, now: datetime) -> None:
    lookback = timedelta(hours=args.hours)
    if args.spec:
        for title, df in dashboard.declared_panels(
            warehouse, _load_spec(args.spec), now - lookback, now
        ).items():
            _show(df, args, title)
    else:
        events_df = warehouse.events(arrived_since=now - max(lookback, HOUR))
        _show(
            dashboard.summarize_panels(
                dashboard.refresh(warehouse, events_df, now, lookback)
            ),
            args,
        )


@_command("check", _argument("--spec", help="a declared fact's own checks"))
def _cmd_check(warehouse: Warehouse, args: Namespace) -> bool:
    """Run the data quality checks and show any failures."""
    if args.spec:
        return _validate_fact(warehouse, _load_spec(args.spec), args)
    passed = True
    for name, report_df in gates.run_gates(warehouse, args.now).items():
        failures_df = warehouse.save(f"gate_{name}", report_df).where("NOT passed")
        if not failures_df.isEmpty():
            _show(failures_df, args, f"failed: {name}")
            passed = False
    return passed


@_command("fact", _SPEC_ARG)
def _cmd_fact(warehouse: Warehouse, args: Namespace) -> bool:
    """Run a declared fact's initial build and checks, showing its release table if defined, else the fact table."""
    spec = _load_spec(args.spec)
    declared.write(warehouse, spec, warehouse.catalog())
    _show(warehouse.table((spec.release or spec).name).read(), args)
    return _validate_fact(warehouse, spec, args)


def _validate_fact(warehouse: Warehouse, spec: FactSpec, args: Namespace) -> bool:
    result = declared.check(
        warehouse,
        spec,
        warehouse.catalog(),
        [lane.name for lane in warehouse.lanes()],
        args.now,
    )
    for failure in (
        *result.failed_checks,
        *(f"lane {lane}" for lane in result.failed_lanes),
    ):
        print(f"failed: {failure}")
    return result.passed


@_command(
    "backfill",
    _argument("spec", nargs="?", help="a declared fact instead of the lanes' modules"),
    *_DATE_RANGE_ARGS,
)
def _cmd_backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill the lanes' fact modules for a date range, or a declared fact in full or for a date range."""
    if bool(args.start) != bool(args.end):
        raise ValueError("give both --start and --end, or neither")
    date_range = (args.start, args.end) if args.start else None
    if args.spec:
        maintenance.backfill(
            warehouse, _load_spec(args.spec), warehouse.catalog(), args.now, date_range
        )
    elif date_range:
        maintenance.backfill_modules(warehouse, args.now, *date_range)
    else:
        raise ValueError("give a spec, or the dates of the modules to recompute")


@_command("roll-up", *_DATE_RANGE_ARGS)
def _cmd_roll_up(warehouse: Warehouse, args: Namespace) -> None:
    """Roll up per-minute counts into hourly and daily totals."""
    facts.roll_up_counts(warehouse, args.start, args.end)


@_command("service-facts", *_DATE_RANGE_ARGS)
def _cmd_service_facts(warehouse: Warehouse, args: Namespace) -> None:
    """Count deploys and incidents per service and minute from the parsed table's stored dimensions."""
    facts.rebuild_service_facts(warehouse, args.start, args.end)


@_command("release", *_DATE_RANGE_ARGS)
def _cmd_release(warehouse: Warehouse, args: Namespace) -> None:
    """Publish the count rollup for each lane and date that passes the quality checks, withholding the rest."""
    date_filter = PartitionFilter(args.start, args.end)
    lane_names = [lane.name for lane in warehouse.lanes()]
    _show(
        gates.publish_gated(
            warehouse,
            warehouse.table(layers.COUNTS).read(date_filter),
            lane_names,
            date_filter,
        ),
        args,
    )


@_command("enrich", _argument("sidecar", choices=("scores", "vectors")))
def _cmd_enrich(warehouse: Warehouse, args: Namespace) -> None:
    """Refresh the rarity scores or the message vectors."""
    if args.sidecar == "scores":
        date_filter = PartitionFilter(
            date_of(args.now - surprisal.SCORING_WINDOW), date_of(args.now)
        )
        enrichment.refresh_scores(
            warehouse, warehouse.events(days=date_filter), args.now
        )
    else:
        enrichment.refresh_message_vectors(warehouse, warehouse.events())


@_command("publish", _LANE_ARG, _argument("--brokers"), _argument("--folder"))
def _cmd_publish(warehouse: Warehouse, args: Namespace) -> None:
    """Publish stored events as message envelopes to their Kafka topics or to one directory per topic."""
    if bool(args.brokers) == bool(args.folder):
        raise ValueError("give either --brokers or --folder")
    messages_df = parsing.serialize_events(
        warehouse.events(args.lane), warehouse.lanes()
    )
    if args.brokers:
        kafka.write_topics(messages_df, args.brokers)
    else:
        jsonl.write_topics(messages_df, args.folder)


@_command("snapshot", _argument("name"), *_SELECTION_ARGS)
def _cmd_snapshot(warehouse: Warehouse, args: Namespace) -> None:
    """Export a sorted CSV snapshot and print its directory."""
    snapshots.export_snapshot(
        warehouse, args.name, _select_snapshot_rows(warehouse, args)
    )
    print(warehouse.output("snapshots", args.name).path())


@_command("compare", _argument("name"), *_SELECTION_ARGS)
def _cmd_compare(warehouse: Warehouse, args: Namespace) -> bool:
    """Compare the current rows with a snapshot and show any missing or extra rows."""
    comparison = snapshots.compare(
        warehouse, args.name, _select_snapshot_rows(warehouse, args, ordered=False)
    )
    if not comparison.matches:
        _show(comparison.differences, args)
    return comparison.matches


def _select_snapshot_rows(
    warehouse: Warehouse, args: Namespace, ordered: bool = True
) -> DataFrame:
    if args.sql is not None:
        return warehouse.catalog().select(args.sql)
    if args.table:
        return snapshots.fact_rows(warehouse, args.table, args.columns)
    return snapshots.parsed_rows(warehouse.events(args.lane), ordered)


@_command("sweep")
def _cmd_sweep(warehouse: Warehouse, args: Namespace) -> None:
    """Expire date partitions older than each table's retention period."""
    for result in maintenance.sweep(warehouse, args.now):
        print(
            f"{result.table}: dropped {result.rows_dropped}, kept {result.rows_kept} since {result.oldest_day}"
        )
        for path in result.still_on_storage:
            print(f"  hidden, not deleted: {path}")


@_command("compact", _argument("tables", nargs="*"), *_DATE_RANGE_ARGS)
def _cmd_compact(warehouse: Warehouse, args: Namespace) -> None:
    """Compact small files into fewer sorted files; defaults to dates before today."""
    maintenance.compact(
        warehouse, args.tables, args.start, args.end or date_of(args.now - DAY)
    )


@_command("obsolete")
def _cmd_obsolete(warehouse: Warehouse, args: Namespace) -> None:
    """List unreferenced paths that are safe to delete."""
    for path in warehouse.obsolete():
        print(path)


@_command("plan", _argument("name", nargs="?"), _argument("data_dir", nargs="?"))
def _cmd_plan(warehouse: Warehouse, args: Namespace) -> None:
    """Run a built-in plan on a directory of input tables, or list the available plans."""
    plans = all_plans()
    if args.name is None:
        for name, plan in plans.items():
            print(f"{name}: {plan.__doc__.splitlines()[0]}")
    elif args.name in plans and args.data_dir:
        _show(plans[args.name](warehouse.spark, args.data_dir), args)
    else:
        raise ValueError("give the name of a plan and the folder of its input tables")
