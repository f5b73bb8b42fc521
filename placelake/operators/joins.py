"""Skew-aware joins between a table with hot keys and a lookup of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    UserDefinedType,
)

from placelake.lake.scratch import materialize, create_scratch_folder, store_in
from placelake.session import get_shuffle_partitions

MAX_BROADCAST_BYTES = 16 << 20
MAX_HOT_KEYS = 1_000_000
ROWS_PER_SALT = 250_000


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    bulky: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` with a few rows per join key.

    The lookup is materialized and its size is measured. A small lookup is broadcast, so ``df`` is not shuffled.
    Otherwise the hot keys are salted. Both strategies return the same rows as a plain join, even if the key types
    differ between the two sides. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    Set ``bulky`` for a lookup whose rows contain large arrays. It is always salted and never materialized, because
    Parquet is read in batches of thousands of rows into memory that Spark cannot spill.
    """
    return (
        _join_salted(df, lookup, on, how)
        if bulky
        else MaterializedLookup(lookup).join(df, on, how)
    )


class MaterializedLookup:
    """A lookup table that is materialized and sized once, for use in one or more joins."""

    def __init__(self, lookup: DataFrame) -> None:
        folder = create_scratch_folder(lookup.sparkSession, "lookup")
        self.rows = store_in(folder, lookup)
        self.fits_broadcast = (
            folder.size_in_bytes() <= MAX_BROADCAST_BYTES and fits_broadcast(self.rows)
        )

    def join(self, df: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
        """Join ``df`` to this lookup. See ``join_lookup``."""
        if self.fits_broadcast:
            return df.join(broadcast(self.rows), list(on), how)
        return _join_salted(df, self.rows, on, how)


def _join_salted(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    salted_df, replicated_lookup = salt_hot_keys(df, lookup, on)
    return salted_df.join(replicated_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def fits_broadcast(materialized_df: DataFrame) -> bool:
    """Check whether a cheap-to-scan DataFrame is small enough in memory to broadcast; disk size can be misleading."""
    if materialized_df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-"):
        return False
    estimated_bytes = materialized_df.agg(
        F.sum(_estimate_value_bytes(struct("*"), materialized_df.schema))
    ).first()[0]
    return (estimated_bytes or 0) <= MAX_BROADCAST_BYTES


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value: an 8-byte word plus any variable-length payload."""
    if isinstance(data_type, StructType):
        payload_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(0),
        )
    elif isinstance(data_type, ArrayType):
        zero = lit(0).cast("bigint")
        payload_bytes = aggregate(
            value,
            zero,
            lambda acc, item: acc + _estimate_value_bytes(item, data_type.elementType),
        )
    elif isinstance(data_type, (MapType, UserDefinedType)):
        payload_bytes = octet_length(value.cast("string"))
    else:
        payload_bytes = (
            octet_length(value)
            if isinstance(data_type, (StringType, BinaryType))
            else lit(0)
        )
    return zeroifnull(payload_bytes).cast("bigint") + 8


def salt_hot_keys(
    df: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides, splitting each hot key in ``df`` and replicating its lookup rows per salt.

    A hot key gets salts in proportion to its row count; other keys get one. The hot key threshold is at least a
    fixed fraction of all rows, which bounds both the broadcast list of hot keys and the lookup replication.
    """
    # Equal keys only hash equally if their types match. A union resolves the common type that the join compares in.
    key_schema = df.select(*on).union(lookup.select(*on)).schema
    key_hash = xxhash64(*(col(field.name).cast(field.dataType) for field in key_schema))
    df, lookup = (side.withColumn("_key", key_hash) for side in (df, lookup))
    key_counts = materialize(df.groupBy("_key").count())
    total_rows = key_counts.agg(F.sum("count")).first()[0] or 0
    quarter_partition_rows = total_rows // (4 * get_shuffle_partitions(df.sparkSession))
    rows_per_salt = (
        max(min(quarter_partition_rows, ROWS_PER_SALT), total_rows // MAX_HOT_KEYS) + 1
    )
    hot_keys = broadcast(
        key_counts.filter(f"count > {rows_per_salt}").selectExpr(
            "_key", f"ceil(count / {rows_per_salt}) AS _salts"
        )
    )
    n_salts = coalesce("_salts", lit(1))
    salted_df = df.join(hot_keys, "_key", "left").withColumn(
        "_salt", pmod(salt_hash(df), n_salts)
    )
    replicated_lookup = lookup.join(hot_keys, "_key", "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.drop("_key", "_salts"), replicated_lookup.drop("_key", "_salts")


def salt_hash(df: DataFrame) -> Column:
    """Return a salting hash that is stable across task retries and differs for duplicates in different partitions."""
    hashable_cols = (name for name, data_type in df.dtypes if "map<" not in data_type)
    return xxhash64(spark_partition_id(), *hashable_cols)
