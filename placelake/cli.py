"""Run the lake's jobs and the ready-made queries from a shell or a scheduler."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from placelake.jobs.backfill import backfill_recommendations
from placelake.jobs.dashboard import serve_area_requests, serve_requests
from placelake.jobs.refresh import RawInputs, publish_config, refresh_lake
from placelake.jobs.retention import expire_lake
from placelake.lake import Lake, catalog
from placelake.lake.store import RETAINED_WRITES
from placelake.operators.recommend import build_timetable
from placelake.plans.definitions import get_all_queries
from placelake.plans.shared import publish_areas
from placelake.session import create_session
from placelake.settings import Settings
from placelake.sources.tables import SCHEMAS, Inputs, read_stream
from placelake.streaming import files, ingest, requests, runs
from placelake.vocabulary import DEFAULT_SEED

INPUT_FORMATS = {
    "survey": "CSV",
    "places": "JSON",
    "rules": "CSV",
    "holidays": "JSON",
    "weather": "JSON",
}
LOOKUP_COLUMNS = {
    "labels": "label,kategori",
    "affinities": "archetype,kategori",
    "indoor": "kategori",
}
# Each streaming job with the tables whose rows it takes.
STREAMS = {
    "refresh": (runs.start_refresh, ["run_contexts"]),
    "lake-refresh": (files.start_lake_refresh, ["landed_files", "run_contexts"]),
    "area-refresh": (
        ingest.start_area_refresh,
        ["map_elements", "survey_responses", "run_contexts"],
    ),
    "allowed-categories": (runs.start_allowed_categories, ["run_contexts"]),
    "latest-weather": (runs.start_latest_weather, ["run_contexts"]),
    "location-ingest": (files.start_location_ingest, ["landed_files"]),
    "top-places": (ingest.start_top_places, ["map_elements"]),
    "archetype-counts": (ingest.start_archetype_counts, ["survey_responses"]),
    "serve-picks": (requests.start_serve_picks, ["pick_requests"]),
    "hourly-demand": (requests.start_hourly_demand, ["pick_requests"]),
    "visits": (requests.start_visits, ["pick_requests"]),
    "request-freshness": (
        requests.start_request_freshness,
        ["pick_requests", "run_contexts"],
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("placelake").setLevel(logging.INFO)
    try:
        args.command(args)
    except AnalysisException as error:
        raise SystemExit(f"placelake: {error.getMessage()}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="placelake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        function, lake: bool = True, output: bool = False, settings: bool = False
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            function.__name__.strip("_"),
            help=function.__doc__,
            description=function.__doc__,
        )
        sub.set_defaults(command=function, error=sub.error)
        if lake:
            sub.add_argument(
                "--lake", required=True, help="the lake's root, any Hadoop URI"
            )
        if output:
            sub.add_argument(
                "--output",
                help="a new folder for the result as Parquet (default: print the first rows)",
            )
        if settings:
            sub.add_argument(
                "--zone", help="the local time zone (default: Asia/Makassar)"
            )
            for name, header in LOOKUP_COLUMNS.items():
                sub.add_argument(
                    f"--{name}",
                    help=f"a CSV file with the header {header}, in place of the default",
                )
        return sub

    refresh = command(_refresh, settings=True)
    refresh.add_argument(
        "--tables", help="a folder of input tables, instead of the file options"
    )
    for source, kind in INPUT_FORMATS.items():
        refresh.add_argument(
            f"--{source}", help=f"{kind} files: a path, folder or glob"
        )
    refresh.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the instant, in UTC unless it has an offset",
    )
    refresh.add_argument(
        "--seed",
        type=int,
        default=DEFAULT_SEED,
        help="shuffles places with equal scores",
    )
    refresh.add_argument(
        "--run-name", help="give a stopped refresh its name again to resume it"
    )

    command(_areas, settings=True).add_argument(
        "--tables", required=True, help="a folder of input tables"
    )
    command(_configure).add_argument(
        "--tables", required=True, help="a folder with bundled_files and holidays"
    )

    serve = command(_serve, output=True)
    serve.add_argument(
        "--requests", required=True, help="Parquet files of dashboard requests"
    )
    serve.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="decides the draws"
    )
    serve.add_argument(
        "--by-area",
        action="store_true",
        help="answer from the lists of each request's own area",
    )

    backfill = command(_backfill, settings=True)
    backfill.add_argument("--runs", required=True, help="Parquet files of past runs")
    backfill.add_argument(
        "--date",
        type=date.fromisoformat,
        action="append",
        help="a local date (default: all)",
    )

    stream = command(_stream, settings=True)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--inbox",
        required=True,
        help="has a folder per input table, in which Parquet files appear",
    )
    stream.add_argument(
        "--interval",
        default=runs.REFRESH_INTERVAL,
        help="time between batches (default: %(default)s)",
    )
    stream.add_argument(
        "--once", action="store_true", help="process what has arrived, then stop"
    )
    stream.add_argument(
        "--seed",
        type=int,
        default=DEFAULT_SEED,
        help="for the jobs that shuffle ties or draw picks",
    )

    spare = "keep what readers saw this many writes ago (default: %(default)s)"
    command(_expire).add_argument(
        "--spare", type=int, default=RETAINED_WRITES, help=spare
    )

    command(_sql, output=True).add_argument("statement")

    query = command(_query, lake=False, output=True)
    query.add_argument("name", choices=get_all_queries(), metavar="name")
    query.add_argument("--tables", required=True, help="a folder of input tables")

    command(_list, lake=False)
    return parser


def _refresh(args: argparse.Namespace) -> None:
    """Take raw files through bronze, silver and gold to the published recommendations."""
    if args.tables and any(
        (args.survey, args.places, args.rules, args.holidays, args.weather)
    ):
        args.error("give either --tables or files, not both")
    if not args.tables and not (args.places and args.rules):
        args.error("give --tables, or at least --places and --rules")
    lake = _open_lake(args)
    if args.tables:
        as_of = args.as_of
        inputs = RawInputs.from_tables(Inputs(lake.spark, args.tables))
    else:
        as_of = args.as_of or datetime.now(timezone.utc)
        paths = (args.places, args.rules, args.survey, args.holidays, args.weather)
        inputs = RawInputs.from_files(lake.spark, as_of, *paths)
    if (
        refresh_lake(
            inputs, lake, as_of, args.seed, args.run_name, _load_settings(args)
        )
        is None
    ):
        raise SystemExit("placelake: nothing was published, because no place is valid")


def _areas(args: argparse.Namespace) -> None:
    """Publish the recommendations and weather of every area from its own elements, responses and runs."""
    lake = _open_lake(args)
    publish_areas(Inputs(lake.spark, args.tables), lake, _load_settings(args))


def _configure(args: argparse.Namespace) -> None:
    """Publish only the rules and holidays, which the streaming refreshes need."""
    lake = _open_lake(args)
    tables = Inputs(lake.spark, args.tables)
    publish_config(lake, tables.bundled_files, tables.holidays)


def _serve(args: argparse.Namespace) -> None:
    """Answer dashboard requests from what the lake has published."""
    lake = _open_lake(args)
    asked = lake.spark.read.schema(SCHEMAS["pick_requests"]).parquet(args.requests)
    answer = serve_area_requests if args.by_area else serve_requests
    _write_or_show(answer(asked, lake, args.seed), args.output)


def _backfill(args: argparse.Namespace) -> None:
    """Store, by local date, what past runs would be recommended from the lake's gold tables."""
    lake = _open_lake(args)
    if not lake.exists(catalog.GOLD_LOCATIONS):
        raise SystemExit("placelake: the lake has no places yet; refresh it first")
    past = lake.spark.read.schema(SCHEMAS["run_contexts"]).parquet(args.runs)
    settings = _load_settings(args)
    inputs = (catalog.GOLD_LOCATIONS, catalog.GOLD_FEATURES, catalog.GOLD_RULES)
    week = build_timetable(
        *map(lake.read, inputs),
        affinities=settings.affinities,
        dictionary=settings.labels,
    )
    backfill_recommendations(
        lake, past, week, lake.read(catalog.GOLD_HOLIDAYS), args.date, settings
    )


def _stream(args: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    lake = _open_lake(args)
    start, tables = STREAMS[args.job]
    streams = [read_stream(lake.spark, name, f"{args.inbox}/{name}") for name in tables]
    offered = {
        "interval": None if args.once else args.interval,
        "seed": args.seed,
        "settings": _load_settings(args),
    }
    taken = {
        name: value
        for name, value in offered.items()
        if name in inspect.signature(start).parameters
    }
    start(*streams, lake, **taken).awaitTermination()


def _expire(args: argparse.Namespace) -> None:
    """Compact the lake's tables, and print the superseded folders that the storage may now remove."""
    for uri in expire_lake(_open_lake(args), args.spare):
        print(uri)


def _sql(args: argparse.Namespace) -> None:
    """Run SQL on the lake's tables, which are open under their names."""
    lake = _open_lake(args)
    written = catalog.list_existing_tables(lake)
    if not written:
        raise SystemExit(f"placelake: there are no tables under {args.lake}")
    catalog.register_views(
        lake, {*catalog.RECOMMENDATION_INPUTS, *catalog.REFRESHED_TABLES, *written}
    )
    _write_or_show(lake.spark.sql(args.statement), args.output)


def _query(args: argparse.Namespace) -> None:
    """Run a ready-made query."""
    _write_or_show(
        get_all_queries()[args.name](_get_session(), args.tables), args.output
    )


def _list(args: argparse.Namespace) -> None:
    """Describe the ready-made queries."""
    for name, query in sorted(get_all_queries().items()):
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or create_session()


def _open_lake(args: argparse.Namespace) -> Lake:
    return Lake(_get_session(), args.lake)


def _load_settings(args: argparse.Namespace) -> Settings:
    paths = {name: getattr(args, name) for name in LOOKUP_COLUMNS}
    tables = {
        name: _get_session().read.csv(path, header=True)
        for name, path in paths.items()
        if path
    }
    return Settings.from_tables(args.zone, **tables)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(100, truncate=False)
