"""Command-line interface with one subcommand per job, intended to be called by a scheduler."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.errors import DataQualityError, MissingInputError
from skyledger.plans.air.audits import quarantine_rejected
from skyledger.plans.air.collector import DEFAULT_SOURCE, DEFAULT_TOPIC
from skyledger.plans.air.dashboard import air_panels
from skyledger.plans.air.layers import (
    describe_layers,
    preview_table,
    replay_into_silver,
    set_up_layers,
)
from skyledger.plans.air.tables import BRONZE
from skyledger.plans.air.validation import validate_layers
from skyledger.plans.selections import Selection
from skyledger.plans.weather.bronze import import_archive, stored_archive
from skyledger.plans.weather.catalog import (
    apply_location_edits,
    require_valid_catalog,
    normalize_locations,
)
from skyledger.plans.weather.coverage import Archive, Backfill, plan_requests
from skyledger.plans.weather.daily import run_daily
from skyledger.plans.weather.dashboard import weather_panels
from skyledger.plans.weather.export import export_star, exported_figures
from skyledger.plans.weather.file_archive import scan_file_archive
from skyledger.plans.weather.gold import import_star
from skyledger.plans.weather.star import Star
from skyledger.session import build_session
from skyledger.sources.archive_files import read_archive_files, write_archive_files
from skyledger.sources.catalog_csv import read_catalog_csv
from skyledger.sources.database import Database
from skyledger.sources.inputs import read_input, stream_input
from skyledger.sources.lake import Lake
from skyledger.sources.topics import FolderTopic, KafkaTopic, Topic
from skyledger.streaming import (
    air_alerts,
    air_layers,
    air_views,
    event_feed,
    feed_join,
    late_events,
    weather_realtime,
)

Arguments = argparse.Namespace


def _setting(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    return name, value


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp.replace(tzinfo=timestamp.tzinfo or UTC)


_OPTIONS = {
    "--lake": {"required": True, "help": "root folder of the tables and checkpoints"},
    "--name": {"help": "prefix of the lake's namespaces in Spark's catalog"},
    "--input": {"required": True, "help": "folder of landed Parquet tables"},
    "--messages": {
        "help": "read the table aqi_messages of this input folder instead of a topic"
    },
    "--archive": {
        "required": True,
        "help": "folder of raw documents in location_id=/year= subfolders",
    },
    "--catalog": {
        "required": True,
        "help": "the location catalogue, as CSV with a header",
    },
    "--run-date": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "default: today",
    },
    "--first-year": {
        "type": int,
        "default": Backfill.first_year,
        "help": "first year of the backfill",
    },
    "--cutoff": {
        "type": date.fromisoformat,
        "help": f"last date of the backfill; default: {Backfill.cutoff}",
    },
    "--live-hours": {
        "type": int,
        "choices": (1, 2, 3, 4, 6, 8, 12, 24),
        "help": "hours per folder of live facts",
    },
    "--location-blocks": {
        "type": int,
        "choices": (1, 4, 16, 64, 256),
        "help": "folders per year or day of weather",
    },
    "--locations": {"type": int, "nargs": "+", "help": "only these location ids"},
    "--changed-only": {
        "action": argparse.BooleanOptionalAction,
        "help": "clean and load only the documents that changed; the default after a lake's first run",
    },
    "--rivals-from": {
        "type": _instant,
        "help": "let snapshots overwrite higher ids polled before this time (UTC)",
    },
    "--panels": {"nargs": "+", "help": "only these panels"},
    "--cities": {"nargs": "+", "help": "only these city names"},
    "--start": {"type": datetime.fromisoformat, "help": "first time to show"},
    "--end": {"type": datetime.fromisoformat, "help": "first time not to show"},
    "--every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "--url": {"required": True, "help": "JDBC URL of the database"},
    "--kafka": {
        "help": "bootstrap servers; without them the topic is a folder in the lake"
    },
    "--topic": {"default": DEFAULT_TOPIC, "help": "default: %(default)s"},
    "--source": {
        "default": DEFAULT_SOURCE,
        "help": "the provider to name in each event",
    },
    "--option": {
        "type": _setting,
        "action": "append",
        "default": [],
        "help": "NAME=VALUE for JDBC or Kafka",
    },
}
_TOPIC_OPTIONS = ("--kafka", "--topic", "--option")
_MESSAGE_OPTIONS = ("--messages", *_TOPIC_OPTIONS)
_LAYOUT_OPTIONS = ("--cutoff", "--live-hours", "--location-blocks")
_FILTER_OPTIONS = ("--panels", "--cities", "--start", "--end")


def _get_topic(lake: Lake, args: Arguments) -> Topic:
    if args.kafka:
        return KafkaTopic(lake.spark, args.kafka, args.topic, dict(args.option))
    return FolderTopic(lake, args.topic)


def _read_message_stream(lake: Lake, args: Arguments) -> DataFrame:
    return (
        stream_input(lake.spark, args.messages, "aqi_messages")
        if args.messages
        else _get_topic(lake, args).stream()
    )


def _load_catalog(lake: Lake, args: Arguments) -> DataFrame:
    catalog = read_catalog_csv(lake.spark, args.catalog)
    require_valid_catalog(catalog)
    return catalog


def _build_backfill(args: Arguments) -> Backfill:
    return Backfill(args.first_year, args.cutoff or Backfill.cutoff)


def _show_panels(
    lake: Lake, args: Arguments, get_panels: Callable[[Lake, Selection], dict]
) -> None:
    panels = get_panels(lake, Selection(args.cities, args.start, args.end))
    if not panels.keys() >= set(args.panels or ()):
        raise SystemExit(f"The panels are: {', '.join(panels)}")
    for name in args.panels or panels:
        print(name)
        lake.save_report(name, panels[name]()).show(100, truncate=False)


def weather_import(lake: Lake, args: Arguments) -> None:
    """Ingest an archive of raw JSON files into Bronze."""
    import_archive(lake, Archive(*read_archive_files(lake.spark, args.archive)))


def weather_files(lake: Lake, args: Arguments) -> None:
    """Export Bronze as raw JSON files, overwriting those for the same location and year."""
    archive = stored_archive(lake)
    write_archive_files(archive.documents, archive.manifests, args.archive)


def weather_scan_files(lake: Lake, args: Arguments) -> DataFrame:
    """Save a report on the raw JSON files and a list of documents that have no manifest."""
    return lake.save_report("archive_files", scan_file_archive(lake, args.archive))


def weather_import_facts(lake: Lake, args: Arguments) -> None:
    """Initialize the star schema from an existing warehouse's facts, unless they violate a constraint."""
    facts = read_input(lake.spark, args.input, "weather_facts")
    import_star(
        lake, Star.around(normalize_locations(_load_catalog(lake, args)), facts)
    )


def weather_edit(lake: Lake, args: Arguments) -> DataFrame:
    """Upsert the valid rows of an edited catalog into the location dimension and count rows by outcome."""
    return (
        apply_location_edits(lake, read_catalog_csv(lake.spark, args.catalog))
        .groupBy("outcome")
        .count()
    )


def weather_plan(lake: Lake, args: Arguments) -> DataFrame:
    """Plan and save the requests needed to update the archive through yesterday."""
    catalog = _load_catalog(lake, args)
    archive = stored_archive(lake)
    return plan_requests(
        lake, catalog, archive, args.run_date, _build_backfill(args), args.locations
    )


def weather_daily(lake: Lake, args: Arguments) -> None:
    """Process newly landed archive responses through Bronze, Silver and Gold."""
    responses = read_input(lake.spark, args.input, "weather_responses")
    run_daily(
        lake,
        args.catalog,
        responses,
        args.run_date,
        args.changed_only,
        backfill=_build_backfill(args),
    )


def weather_live(lake: Lake, args: Arguments) -> None:
    """Stream landed snapshots of current weather into the fact table."""
    snapshots = stream_input(lake.spark, args.input, "weather_snapshots")
    weather_realtime.run_realtime(
        lake, snapshots, _load_catalog(lake, args), args.every, args.rivals_from
    )


def weather_export(lake: Lake, args: Arguments) -> DataFrame:
    """Upsert changes from the weather star schema into a relational database."""
    database = Database(args.url, dict(args.option))
    export_star(Star.stored(lake), database)
    return exported_figures(lake.spark, database)


def weather_dashboard(lake: Lake, args: Arguments) -> None:
    """Show and save the weather dashboard panels from the stored star schema."""
    _show_panels(lake, args, weather_panels)


def air_setup(lake: Lake, _: Arguments) -> DataFrame:
    """Create the air-quality tables if they do not exist, and describe them."""
    set_up_layers(lake)
    return describe_layers(lake)


def air_preview(lake: Lake, _: Arguments) -> DataFrame:
    """Show the schema and ten rows of the air-quality Bronze table."""
    preview = preview_table(lake)
    preview.printSchema()
    return preview


def air_publish(lake: Lake, args: Arguments) -> None:
    """Publish one event per site for each newly landed poll."""
    snapshots = stream_input(lake.spark, args.input, "aqi_snapshots")
    sites = read_input(lake.spark, args.input, "aqi_cities")
    air_layers.run_collector(
        lake, snapshots, sites, _get_topic(lake, args), args.source
    )


def air_flow(lake: Lake, args: Arguments) -> DataFrame:
    """Process pending messages through Bronze, Silver and Gold, and show the cities with the worst air quality."""
    return air_layers.run_air_pipeline(lake, _read_message_stream(lake, args))


def air_bronze(lake: Lake, args: Arguments) -> None:
    """Stream messages into Bronze only."""
    air_layers.run_bronze(lake, _read_message_stream(lake, args), args.every)


def air_refine(lake: Lake, _: Arguments) -> None:
    """Process new Bronze rows through Silver and Gold."""
    air_layers.run_silver(lake)
    air_layers.run_gold(lake)


def air_live(lake: Lake, _: Arguments) -> None:
    """Update the trend, live board, sessions, alerts and weather join from new Bronze rows, including late data."""
    air_layers.run_live_events(lake)
    air_views.run_window_trend(lake)
    air_views.run_live_board(lake)
    air_views.run_feed_sessions(lake)
    air_alerts.run_alerts(lake)
    feed_join.run_feed_join(lake)


def air_quality(lake: Lake, args: Arguments) -> None:
    """Update the hourly counts of malformed and invalid messages."""
    air_views.run_message_quality(lake, _read_message_stream(lake, args))


def air_feed(lake: Lake, args: Arguments) -> None:
    """Stream valid, deduplicated events into the low-latency feed."""
    event_feed.run_event_feed(lake, _read_message_stream(lake, args), args.every)


def air_replay(lake: Lake, args: Arguments) -> None:
    """Replay a message backlog, inserting events missing from Silver regardless of lateness."""
    replay_into_silver(lake, read_input(lake.spark, args.input, "aqi_messages"))


def air_backfill(lake: Lake, _: Arguments) -> DataFrame:
    """Backfill the star schema with Bronze events that arrived too late for Silver, and show the affected days."""
    return late_events.backfill_and_report(lake).filter(
        "readings_after > readings_before"
    )


def air_dashboard(lake: Lake, args: Arguments) -> None:
    """Show and save the air-quality dashboard panels from the stored star schema."""
    _show_panels(lake, args, air_panels)


def air_quarantine(lake: Lake, _: Arguments) -> DataFrame:
    """Quarantine Bronze rows that cannot be loaded as facts, and count them by reason."""
    return (
        quarantine_rejected(lake, lake.table(BRONZE).read()).groupBy("reason").count()
    )


def air_validate(lake: Lake, _: Arguments) -> DataFrame:
    """Validate the stored layers and save the standard reports."""
    return validate_layers(lake)["checks"]


_JOBS = {
    weather_import: ("--archive", "--location-blocks"),
    weather_files: ("--archive",),
    weather_scan_files: ("--archive",),
    weather_import_facts: ("--catalog", "--input", *_LAYOUT_OPTIONS),
    weather_edit: ("--catalog",),
    weather_plan: (
        "--catalog",
        "--run-date",
        "--first-year",
        "--cutoff",
        "--locations",
    ),
    weather_daily: (
        "--catalog",
        "--input",
        "--run-date",
        "--changed-only",
        "--first-year",
        *_LAYOUT_OPTIONS,
    ),
    weather_live: (
        "--catalog",
        "--input",
        "--every",
        "--rivals-from",
        *_LAYOUT_OPTIONS,
    ),
    weather_export: ("--url", "--option"),
    weather_dashboard: _FILTER_OPTIONS,
    air_setup: (),
    air_preview: (),
    air_publish: ("--input", "--source", *_TOPIC_OPTIONS),
    air_flow: _MESSAGE_OPTIONS,
    air_bronze: (*_MESSAGE_OPTIONS, "--every"),
    air_refine: (),
    air_live: (),
    air_quality: _MESSAGE_OPTIONS,
    air_feed: (*_MESSAGE_OPTIONS, "--every"),
    air_replay: ("--input",),
    air_backfill: (),
    air_dashboard: _FILTER_OPTIONS,
    air_quarantine: (),
    air_validate: (),
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the ad hoc queries over an input directory, keyed by name. Names are prefixed with their subject area."""
    paths = {
        f"{name}.": importlib.import_module(name).__path__
        for name in ("skyledger.plans", "skyledger.streaming")
    }
    module_names = [
        info.name
        for prefix, path in paths.items()
        for info in pkgutil.walk_packages(path, prefix)
    ]
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if name.startswith(("aqi_", "weather_", "location_"))
        and "data_dir" in inspect.signature(function).parameters
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Weather and air-quality jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for job, options in _JOBS.items():
        job_parser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        job_parser.set_defaults(job=job)
        for option in ("--lake", "--name", *options):
            job_parser.add_argument(option, **_OPTIONS[option])

    query_parser = subparsers.add_parser(
        "query", help="Run one query over an input folder."
    )
    query_parser.add_argument(
        "query",
        choices=sorted(discover_queries()),
        metavar="QUERY",
        help="one of: %(choices)s",
    )
    query_parser.add_argument("--input", **_OPTIONS["--input"])
    query_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    return parser


def _run(spark: SparkSession, args: Arguments) -> DataFrame | None:
    if args.command != "query":
        layout = {
            name: getattr(args, name, None)
            for name in ("cutoff", "live_hours", "location_blocks")
        }
        return args.job(Lake(spark, args.lake, args.name, **layout), args)
    result = discover_queries()[args.query](spark, args.input)
    return result.write.parquet(args.output) if args.output else result


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Exit with an error message and a non-zero status if the input is missing or invalid."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    try:
        result = _run(build_session(), args)
    except (DataQualityError, MissingInputError) as error:
        raise SystemExit(str(error)) from error
    if result is not None:
        result.show(100, truncate=False)
