"""Replay historical data through a streaming job to bootstrap or rebuild its tables."""

from collections.abc import Callable

from pyspark.sql.streaming import StreamingQuery

from placelake.lake import Lake
from placelake.lake.folders import Folder
from placelake.lake.raw_content import get_write_options
from placelake.lake.scratch import create_scratch_folder
from placelake.session import run_concurrently
from placelake.sources.deliveries import NUM_DELIVERIES, assign_delivery_number
from placelake.sources.tables import Inputs, read_stream

# The column that defines the arrival order of each table's rows.
ARRIVAL_COLUMNS = {
    "map_elements": "fetched_at",
    "survey_responses": "response_id",
    "run_contexts": "ts",
    "pick_requests": "received_at",
    "landed_files": "landed_at",
}


def replay(
    start_job: Callable[..., StreamingQuery],
    inputs: Inputs,
    lake: Lake,
    *table_names: str,
    num_batches: int = NUM_DELIVERIES,
) -> None:
    """Replay all rows of ``table_names`` through ``start_job(*streams, lake, interval=None)`` in arrival order.

    The job stops after each batch and resumes from its checkpoint for the next, as it does under a scheduler.
    """
    spark = lake.spark
    work_dir = create_scratch_folder(spark, "replay")

    def stage_table(name: str) -> None:
        df = inputs.read(name)
        batched_df = df.withColumn(
            "delivery", assign_delivery_number(df, ARRIVAL_COLUMNS[name], num_batches)
        )
        writer = batched_df.write.options(**get_write_options(df.schema)).partitionBy(
            "delivery"
        )
        writer.parquet((work_dir / "waiting" / name).uri)
        (work_dir / "inbox" / name).create()

    run_concurrently(
        spark, *(lambda name=name: stage_table(name) for name in table_names)
    )
    streams = [
        read_stream(spark, name, (work_dir / "inbox" / name).uri)
        for name in table_names
    ]
    for batch_index in range(num_batches):
        for name in table_names:
            _move_to_inbox(
                work_dir / "waiting" / name / f"delivery={batch_index}",
                work_dir / "inbox" / name / str(batch_index),
            )
        start_job(*streams, lake, interval=None).awaitTermination()


def _move_to_inbox(staging_dir: Folder, inbox_dir: Folder) -> None:
    if staging_dir.exists():
        staging_dir.move_to(inbox_dir)
