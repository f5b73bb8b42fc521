"""Parquet settings for tables that store an entire file in each row's ``content`` column.

By default Spark reads batches of 4,096 rows and buffers 100 rows before checking the page size on write. With rows
this large, that takes gigabytes of memory per task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructType

from placelake.session import empty_df

FILES_PER_BATCH = 4
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": str(FILES_PER_BATCH),
    "parquet.enable.dictionary#content": "false",
    "parquet.statistics.truncate.length": "64",
}


def get_write_options(schema: StructType) -> dict[str, str]:
    """Return the Parquet write options for this schema."""
    return _SMALL_ROW_GROUP_OPTIONS if _has_binary_content(schema) else {}


def get_read_session(spark: SparkSession, schema: StructType) -> SparkSession:
    """Return the session to read this schema with. A scan keeps the batch size of the session that created it."""
    if not _has_binary_content(schema):
        return spark
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set(
        "spark.sql.parquet.columnarReaderBatchSize", FILES_PER_BATCH
    )
    return cloned_session


def read_parquet(
    spark: SparkSession, schema: StructType, *paths: str, **options: str
) -> DataFrame:
    """Read Parquet files into a DataFrame bound to ``spark``, without changing that session's configuration."""
    read_session = get_read_session(spark, schema)
    df = read_session.read.schema(schema).options(**options).parquet(*paths)
    if read_session is spark:
        return df
    # Rebind to ``spark``: a union inherits the session of its left side, which is empty and gets optimised away.
    return empty_df(spark, df.schema).union(df)


def _has_binary_content(schema: StructType) -> bool:
    return "content" in schema.names and schema["content"].dataType == BinaryType()
