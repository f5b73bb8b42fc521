"""Match timestamps to the place categories that the time rules allow.

Rules are hour ranges. They are resolved once for the 168 hourly slots of the week, so any number of timestamps
can look up their rule with an equi-join against a fixed-size table, in batch or streaming queries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    flatten,
    inline,
    lit,
    replace,
    split,
    to_date,
    transform,
)

from placelake.functions.clock import day_name, parse_date, to_local_time
from placelake.functions.lookups import typed_literal, lookup_values
from placelake.functions.text import fold
from placelake.session import single_row_df
from placelake.vocabulary import (
    DAY_NAMES,
    HOLIDAY_DAY_CATEGORY,
    LABEL_CATEGORIES,
    Lookup,
)

SLOT_KEY = ["day_category", "local_hour"]


def week_slots() -> Column:
    """Return the 168 hourly slots of the week as an array of structs."""
    slots = [
        {"day_category": day, "local_hour": hour}
        for day in DAY_NAMES
        for hour in range(24)
    ]
    return typed_literal(slots, "array<struct<day_category: string, local_hour: int>>")


def split_labels(text: Column | str) -> Column:
    """Split the comma-separated labels of a rule or habitat, removing quotes, trimming and lower-casing each."""
    return transform(split(replace(text, lit('"')), ","), lambda label: fold(label))


def expand_labels(
    labels: Column | str, label_lookup: Lookup = LABEL_CATEGORIES
) -> Column:
    """Map labels to their distinct place categories. Unknown labels are ignored; null yields an empty array."""
    categories = flatten(
        transform(labels, lambda label: lookup_values(label_lookup, label))
    )
    return coalesce(array_distinct(categories), array())


def explode_rule_categories(
    rules: DataFrame, label_lookup: Lookup = LABEL_CATEGORIES
) -> DataFrame:
    """Return one row per ``rule_id`` and allowed ``kategori``."""
    categories = expand_labels(split_labels("rekomendasi_prioritas"), label_lookup)
    return rules.select("rule_id", explode(categories).alias("kategori"))


def resolve_slot_rules(
    rules: DataFrame, label_lookup: Lookup = LABEL_CATEGORIES
) -> DataFrame:
    """Return exactly 168 rows, one per slot, with its active rule and the number of matching rules (``n_matching``).

    The matching rule with the lowest ``rule_id`` is active, even if it allows no categories. It supplies ``rule_id``,
    ``phase_name`` and ``categories``. Hour ranges are end-exclusive and do not wrap past midnight.
    """
    matches = (
        rules.filter(col("day_category").isin(*DAY_NAMES))
        .selectExpr("*", "explode(sequence(0, 23)) AS local_hour")
        .filter("start_hour <= local_hour AND local_hour < end_hour")
    )
    all_slots = single_row_df(rules.sparkSession).select(inline(week_slots()))
    return (
        all_slots.unionByName(matches, allowMissingColumns=True)
        .groupBy(*SLOT_KEY)
        .agg(
            expr("int(count(rule_id)) AS n_matching"),
            expr("min(rule_id) AS rule_id"),
            expr("min_by(phase_name, rule_id) AS phase_name"),
            expr("min_by(rekomendasi_prioritas, rule_id) AS labels"),
        )
        .withColumn("categories", expand_labels(split_labels("labels"), label_lookup))
        .drop("labels")
    )


def add_local_time(contexts: DataFrame, zone: str | None = None) -> DataFrame:
    """Add ``local_date``, ``local_hour`` and ``day_name``, derived from ``ts``."""
    local_ts = to_local_time("ts", zone)
    return contexts.withColumns(
        {
            "local_date": to_date(local_ts),
            "local_hour": F.hour(local_ts),
            "day_name": day_name(local_ts),
        }
    )


def parse_dates(holidays: DataFrame) -> DataFrame:
    """Parse ``date`` as a date, dropping rows where it is neither a date nor a valid ``yyyy-MM-dd`` string."""
    return holidays.withColumn("date", parse_date(expr("string(date)"))).filter(
        "date IS NOT NULL"
    )


def apply_holiday_override(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``holiday_name`` and ``day_category``, the day whose rules apply.

    Holidays are deduplicated by date, keeping the smallest name, so the broadcast has at most one row per date.
    """
    holidays_by_date = parse_dates(holidays).groupBy(expr("date AS local_date"))
    calendar = holidays_by_date.agg(
        F.min("name").alias("holiday_name"),
        lit(HOLIDAY_DAY_CATEGORY).alias("day_category"),
    )
    joined = df.join(broadcast(calendar), "local_date", "left")
    return joined.withColumn("day_category", coalesce("day_category", "day_name"))


def assign_slots(
    contexts: DataFrame, holidays: DataFrame, zone: str | None = None
) -> DataFrame:
    """Add the local time and holiday columns for ``ts``, which include the slot key."""
    return apply_holiday_override(add_local_time(contexts, zone), holidays)


def match_time_rule(
    df: DataFrame, rules: DataFrame, label_lookup: Lookup = LABEL_CATEGORIES
) -> DataFrame:
    """Join on the slot key to add the active rule's ``rule_id``, ``phase_name`` and ``categories``."""
    return df.join(
        broadcast(resolve_slot_rules(rules, label_lookup).drop("n_matching")), SLOT_KEY
    )


def allowed_categories(
    contexts: DataFrame,
    rules: DataFrame,
    holidays: DataFrame,
    zone: str | None = None,
    label_lookup: Lookup = LABEL_CATEGORIES,
) -> DataFrame:
    """Return one row per ``context_id`` and ``kategori`` allowed at its timestamp, with the active ``rule_id``."""
    matched = match_time_rule(
        assign_slots(contexts, holidays, zone), rules, label_lookup
    )
    return matched.selectExpr(
        "context_id", "explode(categories) AS kategori", "rule_id"
    )
