"""Queries on the time rules and holiday calendar."""

from pyspark.sql import DataFrame, SparkSession

from placelake.operators import time_rules
from placelake.reports import coverage
from placelake.sources.tables import Inputs


def context_time_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run with its local time, holiday and matching time rule."""
    inputs = Inputs(spark, data_dir)
    runs_with_slots = time_rules.assign_slots(inputs.run_contexts, inputs.holidays)
    return time_rules.match_time_rule(runs_with_slots, inputs.time_rules).select(
        "context_id",
        "local_date",
        "local_hour",
        "day_name",
        "holiday_name",
        "day_category",
        "rule_id",
        "phase_name",
    )


def rule_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each rule's human-readable labels to distinct map categories."""
    return time_rules.explode_rule_categories(Inputs(spark, data_dir).time_rules)


def allowed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories allowed for each run's local weekday, hour and holiday."""
    inputs = Inputs(spark, data_dir)
    return time_rules.allowed_categories(
        inputs.run_contexts, inputs.time_rules, inputs.holidays
    ).drop("rule_id")


def rule_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps and overlaps in the time rules, with the run count for each hour of the week."""
    inputs = Inputs(spark, data_dir)
    return coverage.rule_coverage(
        inputs.time_rules, inputs.run_contexts, inputs.holidays
    )
