"""Incrementally merge batches of map elements into lake tables. Batches may arrive out of order or more than once.

Each batch only appends its changes; the lake compacts the tables periodically.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, expr, isnull, struct

from placelake.lake import Lake, catalog, folds
from placelake.lake.scratch import materialize, scratch_scope
from placelake.operators.joins import join_lookup
from placelake.operators.places import PLACE_KEY, annotate_elements, valid_places

ELEMENT_KEY = ["element_type", "element_id"]


def upsert_elements(lake: Lake, batch_df: DataFrame) -> None:
    """Upsert the latest version of each element. Its place columns are null if it is not a valid place.

    Precedence is by highest version, then latest download, then smallest area id. Late-arriving older versions are
    therefore ignored, and replaying a batch is a no-op. Only new or superseding rows are written.
    """
    table = catalog.ELEMENTS
    annotated = annotate_elements(batch_df).withColumns(
        {name: expr(f"if(reason IS NULL, {name}, NULL)") for name in PLACE_KEY}
    )
    precedence = struct("version", "fetched_at", bitwise_not("area_id").alias("area"))
    with scratch_scope():
        incoming = materialize(
            folds.current_elements(annotated.selectExpr(*table.columns))
        )
        stored = lake.read(table, lake.partitions_for(table, incoming), folded=False)
        matched = join_lookup(
            stored.select(*ELEMENT_KEY, precedence.alias("rival")),
            incoming.select(ELEMENT_KEY),
            ELEMENT_KEY,
        )
        latest_stored = matched.groupBy(*ELEMENT_KEY).agg(F.max("rival").alias("rival"))
        updates = incoming.join(latest_stored, ELEMENT_KEY, "left").filter(
            isnull("rival") | (precedence > col("rival"))
        )
        lake.append(table, updates)


def merge_place_scores(lake: Lake, batch_df: DataFrame, batch_name: str) -> None:
    """Add a batch's records to the stored scores, unless ``batch_name`` has already been merged.

    The name is committed atomically with the new scores, so a failure at any point neither loses nor duplicates counts.
    """
    records = valid_places(batch_df).selectExpr(
        *PLACE_KEY, "1L AS score", "fetched_at AS first_seen", "fetched_at AS last_seen"
    )
    lake.once(batch_name).append(catalog.PLACE_SCORES, folds.total_scores(records))
