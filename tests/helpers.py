"""Helpers for building test inputs and comparing results."""

import json
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placelake.lake import Lake, Table, catalog
from placelake.plans.definitions import build_sql_definition
from placelake.sources.tables import SCHEMAS

START_TS = datetime(2024, 1, 8)


def at(minutes: float = 0, days: int = 0) -> datetime:
    """Return a timestamp offset from ``START_TS``, which is 08:00 local time on a regular Monday."""
    return START_TS + timedelta(days=days, minutes=minutes)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict keys become nulls."""
    struct = StructType.fromDDL(schema)
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(struct.fieldNames(), row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def table(spark: SparkSession, name: str, rows: Iterable[tuple | dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return make_df(spark, SCHEMAS[name], rows)


def write_tables(
    spark: SparkSession, output_dir: object, tables: dict[str, list]
) -> str:
    """Write every input table as multi-file Parquet and return the directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        table(spark, name, tables.get(name, [])).repartition(3).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def element(
    name: str | None,
    amenity: str | None = "cafe",
    lat: float | None = -3.3,
    lon: float | None = 114.6,
    **overrides,
) -> dict:
    defaults = {
        "element_id": 1,
        "element_type": "node",
        "version": 1,
        "area_id": 1,
        "fetched_at": at(),
    }
    return {
        **defaults,
        "lat": lat,
        "lon": lon,
        "tags": {"name": name, "amenity": amenity},
        **overrides,
    }


def make_map_file(*names: str) -> bytes:
    """Return the JSON contents of a map file with one cafe per name."""
    cafes = [
        {"lat": -3.3, "lon": 114.6, "tags": {"name": name, "amenity": "cafe"}}
        for name in names
    ]
    return json.dumps({"elements": cafes}).encode()


def run(
    context_id: int,
    ts: datetime,
    condition: str | None = "Clear",
    temp: float = 30.0,
    area_id: int = 1,
) -> tuple:
    """Build a run record whose weather API call returned ``condition``, or failed if it is None."""
    body = f'{{"weather": [{{"main": "{condition}", "description": "langit"}}], "main": {{"temp": {temp}}}}}'
    return context_id, area_id, ts, 500 if condition is None else 200, body


def make_request(
    request_id: int,
    ts: datetime,
    archetype: str | None = None,
    session_id: int | None = 1,
    area_id: int = 1,
) -> tuple:
    return request_id, session_id, area_id, ts, ts, archetype


def published(spark: SparkSession, **counts_by_archetype: int) -> DataFrame:
    """Create a recommendations DataFrame with the given number of ranked rows per archetype."""
    rows = [
        {
            "archetype": archetype,
            "nama_tempat": f"Tempat {rank}",
            "lat": -6.31e-05,
            "lon": 117.0,
            "rank_urutan": rank,
        }
        for archetype, count in counts_by_archetype.items()
        for rank in range(1, count + 1)
    ]
    return make_df(spark, catalog.RECOMMENDATIONS.schema, rows)


def collect_sorted(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    if columns:
        data = data.select(list(columns))
    arrow_table = data.toArrow() if isinstance(data, DataFrame) else data
    return sort_rows(zip(*(column.to_pylist() for column in arrow_table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows are equal as multisets, tolerating floating-point error from summation order."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _is_close(a: object, b: object) -> bool:
    return (
        a == b
        or isinstance(a, float)
        and isinstance(b, float)
        and math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-11)
    )


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL definition in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for view in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {view} AS FROM '{data_dir}/{view}.parquet'"
            )
        return pa.table(connection.sql(build_sql_definition(name)))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def failing_writes(
    monkeypatch: pytest.MonkeyPatch, failing: Table, after_writing: bool = False
) -> Iterator[None]:
    """Inject a failure during or right after a write to the ``failing`` table, and assert that the block raises it."""
    original_write = Lake.write

    def write_and_fail(lake: Lake, target: Table, df: DataFrame, *args) -> None:
        if target != failing:
            return original_write(lake, target, df, *args)
        original_write(
            lake,
            target,
            df if after_writing else df.where("raise_error('made-up failure') IS NULL"),
            *args,
        )
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(Lake, "write", write_and_fail)
        yield


NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
