"""Per-deployment overrides for the defaults in ``placelake.vocabulary``."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from placelake.functions.lookups import typed_literal
from placelake.functions.text import fold
from placelake.session import single_row_df
from placelake.vocabulary import AFFINITIES, INDOOR_CATEGORIES, LABEL_CATEGORIES, Lookup

MAX_LOOKUP_ENTRIES = 20_000


@dataclass(frozen=True)
class Settings:
    """Job configuration: time ``zone`` (None means Asia/Makassar), label dictionary, affinities and indoor categories.

    Settings are passed to each job and embedded in its plan as literals, so they never affect other jobs.
    """

    zone: str | None = None
    labels: Lookup = field(default_factory=lambda: LABEL_CATEGORIES)
    affinities: Lookup = field(default_factory=lambda: AFFINITIES)
    indoor: Sequence[str] = INDOOR_CATEGORIES

    @classmethod
    def from_tables(
        cls,
        zone: str | None = None,
        labels: DataFrame | None = None,
        affinities: DataFrame | None = None,
        indoor: DataFrame | None = None,
    ) -> "Settings":
        """Build settings from lookup tables.

        Every table needs a ``kategori`` column; ``labels`` also needs ``label`` and ``affinities`` needs ``archetype``.
        A table fully replaces its default, even if it is empty. Duplicates and entries containing nulls are dropped.
        Raises ``ValueError`` if a table has more than ``MAX_LOOKUP_ENTRIES`` remaining entries.
        """
        return cls(
            zone,
            (
                LABEL_CATEGORIES
                if labels is None
                else _collect_lookup(labels, fold("label"))
            ),
            (
                AFFINITIES
                if affinities is None
                else _collect_lookup(affinities, col("archetype"))
            ),
            (
                INDOOR_CATEGORIES
                if indoor is None
                else _collect_lookup(indoor, lit("indoor")).get("indoor", ())
            ),
        )


DEFAULT_SETTINGS = Settings()


def lookup_to_df(spark: SparkSession, lookup: Lookup, key_col: str) -> DataFrame:
    """Convert a lookup to a DataFrame of ``key_col`` and ``kategori``, e.g. to customize one of the defaults."""
    entries = single_row_df(spark).select(
        explode(typed_literal(dict(lookup), "map<string,array<string>>"))
    )
    return entries.select(col("key").alias(key_col), explode("value").alias("kategori"))


def _collect_lookup(df: DataFrame, key_expr: Column) -> Lookup:
    entries = (
        df.select(key_expr.alias("key"), "kategori")
        .dropna()
        .distinct()
        .take(MAX_LOOKUP_ENTRIES + 1)
    )
    if len(entries) > MAX_LOOKUP_ENTRIES:
        raise ValueError(f"a lookup has more than {MAX_LOOKUP_ENTRIES} entries")
    lookup = defaultdict(list)
    for key, category in sorted(entries):
        lookup[key].append(category)
    return dict(lookup)
