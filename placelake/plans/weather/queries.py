"""Queries on the runs and their weather responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from placelake.jobs import gold
from placelake.lake import Lake
from placelake.operators.places import valid_places
from placelake.operators.weather import parse_weather
from placelake.reports import weather
from placelake.sources.tables import Inputs


def context_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's reading, or the default if the API call failed. ``is_current`` flags the published reading."""
    runs = Inputs(spark, data_dir).run_contexts
    current_context_id = (
        gold.publish_weather(Lake.temporary(spark), runs).select("context_id").scalar()
    )
    return parse_weather(runs).withColumn(
        "is_current", col("context_id") == current_context_id
    )


def weather_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's places with the advice and border colour for its latest weather."""
    inputs = Inputs(spark, data_dir)
    return weather.advice_by_area(
        valid_places(inputs.map_elements), inputs.run_contexts
    )


def weather_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area's weather summary as of each request, falling back to the offline summary."""
    inputs = Inputs(spark, data_dir)
    return weather.weather_as_of_requests(inputs.pick_requests, inputs.run_contexts)


def weather_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the weather and weather feed health per area and local date."""
    return weather.daily_report(Inputs(spark, data_dir).run_contexts)


def weather_last_good(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's reading, forward-filling failed calls from the area's last valid reading within three hours."""
    return weather.forward_fill_readings(Inputs(spark, data_dir).run_contexts)


def rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods of continuous rain in each area."""
    return weather.rain_spells(Inputs(spark, data_dir).run_contexts)


def refresh_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each area's refresh outages longer than an hour, with the requests that were served stale data."""
    inputs = Inputs(spark, data_dir)
    return weather.refresh_gaps(inputs.run_contexts, inputs.pick_requests)


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate temperature quantiles for each local hour of the day."""
    return weather.temperature_quantiles(Inputs(spark, data_dir).run_contexts)
