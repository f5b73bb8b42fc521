"""Forecast rain at an area's next refresh, so that recommendations stay valid until then."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, hour, lit, struct

from placelake.functions.clock import minutes_interval, to_local_time
from placelake.functions.lookups import is_rain
from placelake.lake.scratch import materialize
from placelake.learning.evaluation import EvaluationResult, report
from placelake.operators.sequences import add_lag_columns
from placelake.operators.weather import RUN_ORDER_COLUMNS, filter_valid_readings

# Weather categories used as features, matched as case-insensitive substrings of the reported condition.
WEATHER_CONDITIONS = ("rain", "thunderstorm", "drizzle", "cloud", "clear")


def learn_rain_next_run(
    runs_df: DataFrame, max_gap_minutes: int = 60, holdout_days: int = 7
) -> EvaluationResult:
    """Predict the probability of rain at the next reading, for readings followed by one within ``max_gap_minutes``.

    A logistic regression on the current weather condition and local hour is trained on all but the last
    ``holdout_days`` days. These features have at most 6 x 24 combinations, so the examples are aggregated once and
    the model is fitted with the counts as weights.
    """
    condition_cases = " ".join(
        f"WHEN main ILIKE '%{name}%' THEN {i}"
        for i, name in enumerate(WEATHER_CONDITIONS)
    )
    readings_df = filter_valid_readings(runs_df).select(
        "area_id",
        *RUN_ORDER_COLUMNS,
        is_rain("main").alias("rainy"),
        expr(f"CASE {condition_cases} ELSE {len(WEATHER_CONDITIONS)} END AS sky"),
    )
    last_training_ts = runs_df.agg(
        F.max("ts") - minutes_interval(holdout_days * 24 * 60)
    ).scalar()
    examples_df = materialize(
        add_lag_columns(
            readings_df,
            ["area_id"],
            RUN_ORDER_COLUMNS,
            {"now": struct(*RUN_ORDER_COLUMNS, "sky")},
        )
        .filter(col("ts") - col("now.ts") <= minutes_interval(max_gap_minutes))
        .select(
            "now.context_id",
            "now.sky",
            hour(to_local_time("now.ts")).alias("hour"),
            col("rainy").alias("rain_next"),
            (col("ts") > last_training_ts).alias("is_held_out"),
        )
    )
    train_groups = examples_df.filter("NOT is_held_out").groupBy("sky", "hour")
    counts_df = materialize(
        train_groups.agg(
            expr("avg(int(rain_next)) AS label"), expr("count(*) AS count")
        )
    )
    rain_rate = counts_df.selectExpr(
        "coalesce(sum(label * count) / sum(count), 0.5D)"
    ).first()[0]
    if rain_rate in (0.0, 1.0) or counts_df.isEmpty():
        forecast_df = examples_df.withColumn("rain_probability", lit(rain_rate))
    else:
        regression = GeneralizedLinearRegression(
            family="binomial",
            weightCol="count",
            predictionCol="rain_probability",
            regParam=0.01,
            tol=1e-4,
        )
        model = regression.fit(
            counts_df.withColumn("features", _build_feature_vector())
        )
        forecast_df = model.transform(
            examples_df.withColumn("features", _build_feature_vector())
        )
    predictions_df = forecast_df.select(
        "context_id", "rain_next", "is_held_out", "rain_probability"
    )
    return report(
        "rain at the next run",
        predictions_df,
        predictions_df.filter("is_held_out"),
        squared_error="avg(pow(rain_probability - int(rain_next), 2))",
        baseline_squared_error=f"avg(pow({rain_rate}D - int(rain_next), 2))",
    )


def _build_feature_vector() -> Column:
    one_hot_conditions = (f"double(sky = {i})" for i in range(len(WEATHER_CONDITIONS)))
    cyclical_hour_features = (
        f"{trig_fn}(radians(hour * {15 * harmonic}))"
        for harmonic in (1, 2)
        for trig_fn in ("sin", "cos")
    )
    return array_to_vector(
        expr(f"array({', '.join([*one_hot_conditions, *cyclical_hour_features])})")
    )
