"""Streaming jobs for refresh runs."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from placelake.jobs import gold
from placelake.jobs.areas import publish_area_weather
from placelake.lake import Lake, catalog
from placelake.operators.time_rules import allowed_categories
from placelake.operators.weather import get_latest_run, parse_weather
from placelake.settings import DEFAULT_SETTINGS, Settings
from placelake.streaming.sinks import append_stream, for_each_batch, merge_stream
from placelake.vocabulary import DEFAULT_SEED

REFRESH_INTERVAL = "30 minutes"


def start_refresh(
    runs: DataFrame,
    lake: Lake,
    interval: str | None = REFRESH_INTERVAL,
    seed: int = DEFAULT_SEED,
    settings: Settings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Republish recommendations and weather whenever a run newer than the published one arrives.

    Places, survey counts, rules and holidays are reread from the lake each time, so other jobs can update them while
    this one runs. If there are no valid places, nothing is published and the run is treated as new if redelivered.
    """

    def refresh_batch(lake: Lake, batch: DataFrame) -> None:
        latest_weather = (
            parse_weather(get_latest_run(batch))
            .select(catalog.CONTEXT_WEATHER.columns)
            .toArrow()
        )
        for run in latest_weather.to_pylist():
            if gold.is_newer_than_published(lake, run["ts"], run["context_id"]):
                gold.publish_run(
                    lake, run["ts"], run["context_id"], run["main"], seed, settings
                )
            # Also true when replaying a batch that failed between the two writes.
            if lake.already_has(catalog.RECOMMENDATIONS):
                lake.write(
                    catalog.CONTEXT_WEATHER,
                    lake.spark.createDataFrame(
                        latest_weather, catalog.CONTEXT_WEATHER.struct
                    ),
                )

    return for_each_batch(runs, lake, "refresh", refresh_batch, interval)


def start_allowed_categories(
    runs: DataFrame,
    lake: Lake,
    interval: str | None = None,
    rules: DataFrame | None = None,
    holidays: DataFrame | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Append the categories allowed at each run's timestamp. This job is stateless.

    ``rules`` and ``holidays`` default to the lake's tables as of job start.
    """
    rules = lake.read(catalog.GOLD_RULES) if rules is None else rules
    holidays = lake.read(catalog.GOLD_HOLIDAYS) if holidays is None else holidays
    allowed = allowed_categories(runs, rules, holidays, settings.zone, settings.labels)
    return append_stream(allowed, lake, catalog.ALLOWED_CATEGORIES, interval)


def start_latest_weather(
    runs: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Maintain the weather reading of each area's latest run, even if it is the default. Older runs are ignored."""

    def get_latest_readings(batch: DataFrame) -> DataFrame:
        return parse_weather(get_latest_run(batch, ["area_id"]))

    return merge_stream(
        runs,
        lake,
        "latest_weather",
        publish_area_weather,
        interval,
        get_latest_readings,
    )
