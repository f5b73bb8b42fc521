"""Streaming jobs for dashboard requests, which may be duplicated and may arrive days late."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, isnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from placelake.functions.clock import (
    hour_start,
    minutes_interval,
    time_bucket,
    seconds_between,
)
from placelake.lake import Lake, catalog, folds
from placelake.lake.scratch import materialize
from placelake.operators.joins import join_lookup
from placelake.operators.sequences import join_as_of
from placelake.operators.serving import pick_places, wanted
from placelake.streaming.sinks import merge_stream
from placelake.vocabulary import DEFAULT_SEED

LATENESS_THRESHOLD_MINUTES = 30
MAX_RUN_AGE_MINUTES = 60


def process_new_requests(
    requests: DataFrame,
    lake: Lake,
    job_name: str,
    handler: Callable[[Lake, DataFrame], None],
    interval: str | None,
) -> StreamingQuery:
    """Deduplicate requests within and across batches, and call ``handler`` with each batch's new requests.

    Without a watermark, ``dropDuplicates`` would keep every ID in state indefinitely. Duplicates share the same
    ``ts``, so seen IDs are stored in a date-partitioned table instead, and a batch reads only its own partitions.
    The IDs are written last, so a partially applied batch is reprocessed on replay.
    """
    seen_table = catalog.seen_requests(job_name)

    def deduplicate(lake: Lake, batch: DataFrame) -> None:
        seen_requests = lake.read(seen_table, lake.partitions_for(seen_table, batch))
        new_requests = materialize(batch.join(seen_requests, "request_id", "left_anti"))
        if not new_requests.isEmpty():
            handler(lake, new_requests)
            lake.append(seen_table, new_requests)

    return merge_stream(
        requests, lake, job_name, deduplicate, interval, _deduplicate_batch
    )


def start_serve_picks(
    requests: DataFrame,
    lake: Lake,
    interval: str | None = None,
    seed: int = DEFAULT_SEED,
) -> StreamingQuery:
    """Append each request's picks exactly once, using the recommendations published at the time it arrives."""

    def write_picks(lake: Lake, new_requests: DataFrame) -> None:
        picks = pick_places(new_requests, lake.read(catalog.RECOMMENDATIONS), seed)
        lake.write(catalog.SERVED_PICKS, picks.withColumn("batch", lit(lake.delivery)))

    return process_new_requests(
        requests.select("request_id", "ts", "archetype"),
        lake,
        "serve_picks",
        write_picks,
        interval,
    )


def start_hourly_demand(
    requests: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Count requests per area, UTC hour and requested archetype. Each batch appends only its own partial counts."""
    is_late = col("received_at") - col("ts") > minutes_interval(
        LATENESS_THRESHOLD_MINUTES
    )
    demand_columns = {
        "hour_start": hour_start("ts"),
        "wanted": wanted(),
        "n_requests": lit(1),
        "n_late": is_late.cast("int"),
    }

    def append_counts(lake: Lake, new_requests: DataFrame) -> None:
        lake.append(
            catalog.HOURLY_DEMAND,
            folds.total_demand(new_requests.withColumns(demand_columns)),
        )

    return process_new_requests(
        requests.drop("session_id"), lake, "hourly_demand", append_counts, interval
    )


def start_visits(
    requests: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Group each session's requests into visits. A late request may extend a stored visit or merge two.

    Each batch appends only the partial visits formed by its own requests. These are merged on read or during
    compaction, so a request adds at most one row no matter how late it arrives.
    """

    def append_visits(lake: Lake, new_requests: DataFrame) -> None:
        spans = new_requests.selectExpr(
            "session_id",
            "ts AS start_ts",
            "ts AS end_ts",
            "1L AS n_requests",
            "bigint(has_choice) AS n_choices",
        )
        lake.append(catalog.VISITS, folds.whole_visits(spans))

    session_requests = requests.filter("session_id IS NOT NULL").selectExpr(
        "request_id", "session_id", "ts", "archetype IS NOT NULL AS has_choice"
    )
    return process_new_requests(
        session_requests, lake, "visits", append_visits, interval
    )


def join_recent_runs(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """As-of join each request to its area's latest run in the preceding hour. Add the run's age or flag ``is_stale``."""
    joined = join_as_of(requests, runs, ["area_id"], "request_id", "context_id")
    is_fresh = col("ts") - col("state.ts") <= minutes_interval(MAX_RUN_AGE_MINUTES)
    with_recent_run = joined.withColumn("state", when(is_fresh, col("state")))
    return with_recent_run.select(
        *requests.columns,
        "state.context_id",
        col("state.ts").alias("run_ts"),
        seconds_between("state.ts", "ts").alias("age_seconds"),
        isnull("state").alias("is_stale"),
    )


def start_request_freshness(
    requests: DataFrame, runs: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Match requests to runs and flag the requests that were served without a recent refresh.

    A stream-stream join would need a watermark and could not retract an emitted result. Instead, both sides are stored
    in date-partitioned tables. Each batch matches its own requests, rematches stored requests that closely follow one
    of its runs in the same area, and appends only new or changed matches.
    """
    freshness_table = catalog.REQUEST_FRESHNESS
    run_log = catalog.RUN_LOG
    request_columns = ["request_id", "area_id", "ts"]
    combined_stream = requests.select(request_columns).unionByName(
        runs.select(run_log.columns), allowMissingColumns=True
    )
    period = time_bucket("ts", MAX_RUN_AGE_MINUTES)
    max_run_age = minutes_interval(MAX_RUN_AGE_MINUTES)

    def update_matches(lake: Lake, batch: DataFrame) -> None:
        lookup_timestamps = explode(
            array(col("ts") - max_run_age, "ts", col("ts") + max_run_age)
        ).alias("ts")
        partitions = lake.partitions_for(
            freshness_table, batch.select(lookup_timestamps)
        )
        new_runs = batch.filter("request_id IS NULL")
        lake.append(
            run_log,
            new_runs.join(lake.read(run_log, partitions), "context_id", "left_anti"),
        )
        existing_matches = lake.read(freshness_table, partitions, folded=False)
        join_keys = ["area_id", "period"]
        affected_periods = new_runs.select(
            "area_id", explode(array(period, period + 1)).alias("period")
        ).distinct()
        affected_matches = join_lookup(
            existing_matches.withColumn("period", period),
            affected_periods,
            join_keys,
            "left_semi",
        )
        requests_to_match = (
            affected_matches.select(request_columns)
            .union(batch.select(request_columns).dropna())
            .distinct()
        )
        matches = join_recent_runs(requests_to_match, lake.read(run_log, partitions))
        match_key = struct("request_id", "context_id").alias("verdict")
        lake.append(
            freshness_table,
            matches.select("*", match_key).join(
                existing_matches.select(match_key), "verdict", "left_anti"
            ),
        )

    return merge_stream(
        combined_stream,
        lake,
        "request_freshness",
        update_matches,
        interval,
        _deduplicate_batch,
    )


def _deduplicate_batch(batch: DataFrame) -> DataFrame:
    return batch.distinct()
