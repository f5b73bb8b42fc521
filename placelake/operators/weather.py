"""Parse weather readings and derive advice and summary columns from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, max_by, struct, when

from placelake.functions.documents import (
    pushdown_barrier,
    bind_once,
    parse_json_document,
    parse_json_items,
)
from placelake.functions.lookups import is_indoor, is_rain, typed_literal
from placelake.functions.numbers import degrees_label
from placelake.functions.text import title_case
from placelake.operators.ranking import first_row
from placelake.vocabulary import (
    DEFAULT_READING,
    FAIR_WEATHER_ADVICE,
    FAIR_WEATHER_BORDER_COLOR,
    INDOOR_CATEGORIES,
    OFFLINE_READING,
    RAIN_ADVICE,
    RAIN_BORDER_COLOR,
)

READING_COLUMNS = ("main", "temp", "description")
SUMMARY_COLUMNS = ("temp_label", "title", "area_mode", "status")
RUN_ORDER_COLUMNS = ("ts", "context_id")

_CONDITION_SCHEMA = "struct<main: string, description: string>"
_MEASUREMENTS_FIELD = "main: struct<temp: double>"


def constant_reading(reading: tuple[str, float, str]) -> Column:
    """Return the reading as a struct literal."""
    return typed_literal(
        dict(zip(READING_COLUMNS, reading)),
        "struct<main: string, temp: double, description: string>",
    )


def parse_weather(runs: DataFrame) -> DataFrame:
    """Replace each run's ``status`` and ``body`` with ``main``, ``temp``, ``description`` and ``is_default``.

    On a failed request, malformed body or missing value, the entire reading falls back to the default.
    Parsed and default values are never mixed.
    """
    parsed = runs.withColumn(
        "_read", pushdown_barrier(_parse_body(expr("if(status = 200, body, NULL)")))
    )
    field_exprs = (
        "get(_read.weather, 0).main",
        "_read.main.temp",
        "get(_read.weather, 0).description",
    )
    is_default = expr(
        " OR ".join(f"{field_expr} IS NULL" for field_expr in field_exprs)
    )
    reading_cols = {
        name: when(is_default, default).otherwise(expr(field_expr))
        for name, field_expr, default in zip(
            READING_COLUMNS, field_exprs, DEFAULT_READING
        )
    }
    return parsed.withColumns({**reading_cols, "is_default": is_default}).drop(
        "status", "body", "_read"
    )


def _parse_body(text: Column) -> Column:
    """Parse a JSON response body, falling back to per-item parsing since only the first ``weather`` item is used."""

    def add_weather_items(body: Column) -> Column:
        weather = parse_json_items(text, "weather", _CONDITION_SCHEMA)
        return when(
            body.isNotNull(),
            struct(weather.alias("weather"), body["main"].alias("main")),
        )

    fully_parsed = parse_json_document(
        text, f"struct<weather: array<{_CONDITION_SCHEMA}>, {_MEASUREMENTS_FIELD}>"
    )
    return coalesce(
        fully_parsed,
        bind_once(
            parse_json_document(text, f"struct<{_MEASUREMENTS_FIELD}>"),
            add_weather_items,
        ),
    )


def filter_valid_readings(runs: DataFrame) -> DataFrame:
    """Return the readings parsed from successful weather service responses, excluding defaults."""
    return (
        parse_weather(runs.filter("status = 200"))
        .filter("NOT is_default")
        .drop("is_default")
    )


def get_latest_run(runs: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the latest run by ``ts``, then ``context_id``, overall or per ``group_cols``."""
    return first_row(runs, [desc(name) for name in RUN_ORDER_COLUMNS], group_cols)


def weather_advice(
    places: DataFrame, indoor_categories: Sequence[str] = INDOOR_CATEGORIES
) -> DataFrame:
    """Add ``pesan_strategi`` and ``warna_border`` based on ``main`` and ``kategori``. No places are filtered out."""
    needs_rain_warning = is_rain("main") & ~is_indoor(
        col("kategori"), indoor_categories
    )
    return places.withColumns(
        {
            "pesan_strategi": when(needs_rain_warning, RAIN_ADVICE).otherwise(
                FAIR_WEATHER_ADVICE
            ),
            "warna_border": when(needs_rain_warning, RAIN_BORDER_COLOR).otherwise(
                FAIR_WEATHER_BORDER_COLOR
            ),
        }
    )


def get_latest_weather_or_default(readings: DataFrame) -> DataFrame:
    """Return exactly one row: the latest reading, or the offline default if ``readings`` is empty."""
    latest = max_by(struct(*READING_COLUMNS), struct(*RUN_ORDER_COLUMNS))
    return readings.agg(
        coalesce(latest, constant_reading(OFFLINE_READING)).alias("reading")
    ).select("reading.*")


def add_weather_summary(readings: DataFrame) -> DataFrame:
    """Add the dashboard's weather panel columns: ``temp_label``, ``title``, ``area_mode`` and ``status``."""
    is_raining = is_rain("main")
    return readings.withColumns(
        {
            "temp_label": degrees_label(col("temp")),
            "title": title_case("description"),
            "area_mode": when(is_raining, "INDOOR MODE").otherwise("OUTDOOR MODE"),
            "status": when(is_raining, "Waspada").otherwise("Aman"),
        }
    )
