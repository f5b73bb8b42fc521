"""Frequent itemset mining with a maximum itemset size."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    count,
    expr,
    monotonically_increasing_id,
    sort_array,
)

from placelake.lake.scratch import materialize
from placelake.operators.joins import MaterializedLookup


def find_frequent_itemsets(baskets: DataFrame, by: str, max_size: int) -> DataFrame:
    """Return each group's sorted itemsets (``items``) whose support count ``n`` is at least ``needed``.

    ``baskets`` has the columns ``by``, ``items`` (without duplicates) and ``needed``, the minimum support, which is
    constant within a group. Itemsets grow by one item per level, and only frequent itemsets are extended, using
    frequent items. Unlike with FP-growth, a long repeated basket therefore does not generate all its subsets, and
    all groups are mined in the same jobs. Identical baskets are deduplicated and weighted by their count.
    """

    def filter_by_min_support(candidates: DataFrame) -> MaterializedLookup:
        support_counts = candidates.groupBy(by, "needed", "items").agg(
            F.sum("weight").alias("n")
        )
        return MaterializedLookup(support_counts.filter("n >= needed").drop("needed"))

    weighted_baskets = baskets.groupBy(
        by, "needed", sort_array("items").alias("basket")
    ).agg(count("*").alias("weight"))
    indexed_baskets = materialize(
        weighted_baskets.withColumn("basket_no", monotonically_increasing_id())
    )
    singletons = indexed_baskets.selectExpr(
        by, "needed", "weight", "basket_no", "explode(basket) AS item"
    )
    singletons = singletons.withColumn("items", array("item"))
    levels = [filter_by_min_support(singletons)]
    pruned_baskets = (
        levels[0]
        .join(singletons, [by, "items"], "left_semi")
        .groupBy(by, "needed", "basket_no", "weight")
        .agg(sort_array(collect_list("item")).alias("basket"))
        .filter("size(basket) > 1")
    )
    merged_baskets = materialize(
        pruned_baskets.groupBy(by, "needed", "basket").agg(
            F.sum("weight").alias("weight")
        )
    )
    frequent_prefixes = _extend_itemsets(
        merged_baskets.selectExpr("*", "slice(basket, 1, 0) AS items", "0 AS n_passed")
    )
    while len(levels) < max_size and not levels[-1].rows.isEmpty():
        candidates = _extend_itemsets(frequent_prefixes)
        levels.append(filter_by_min_support(candidates))
        frequent_prefixes = levels[-1].join(candidates, [by, "items"], "left_semi")
    return reduce(DataFrame.unionByName, (level.rows for level in levels))


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset by one item, returning one row per subsequent item in its basket."""
    exploded = itemsets.selectExpr(
        "*", "posexplode(slice(basket, n_passed + 1, size(basket))) AS (skipped, item)"
    )
    updated_cols = {
        "items": expr("array_append(items, item)"),
        "n_passed": expr("n_passed + skipped + 1"),
    }
    return exploded.withColumns(updated_cols).drop("skipped", "item")
