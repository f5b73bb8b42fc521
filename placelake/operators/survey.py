"""From wide survey forms to answers per archetype."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    count,
    desc,
    expr,
    isnotnull,
    posexplode,
    split,
    transform,
)

from placelake.functions.lookups import typed_literal
from placelake.functions.text import fold, null_if_na_token
from placelake.operators.ranking import top_k
from placelake.vocabulary import (
    ARCHETYPES,
    HABITAT_SUFFIX,
    SURVEY_PREFIXES,
    TRAIT_SUFFIX,
)

RESPONDENT_COLUMNS = ("timestamp", "gender")
# The seven archetypes that have questions of their own.
ASKED_ARCHETYPE_PREFIXES = {
    archetype: prefix
    for archetype, prefix in SURVEY_PREFIXES.items()
    if archetype != "Healing"
}
ANSWER_COLUMNS = tuple(
    prefix + suffix
    for prefix in ASKED_ARCHETYPE_PREFIXES.values()
    for suffix in (TRAIT_SUFFIX, HABITAT_SUFFIX)
)
FORM_COLUMNS = RESPONDENT_COLUMNS + ANSWER_COLUMNS


def normalize_nulls(rows: DataFrame, cells: Sequence[str] = FORM_COLUMNS) -> DataFrame:
    """Turn empty text and null tokens into nulls, in those of ``cells`` that the rows have."""
    columns = rows.columns
    return rows.withColumns(
        {cell: null_if_na_token(cell) for cell in cells if cell in columns}
    )


def unpivot_survey(
    forms: DataFrame, prefixes: Mapping[str, str] = SURVEY_PREFIXES
) -> DataFrame:
    """One row per form and archetype, with its ``ciri_fisik`` and ``habitat``, in a single scan.

    An archetype is skipped if ``forms`` has no trait column for it. Columns that are no answer are kept.
    """
    columns = forms.columns
    asked = {
        archetype: prefix
        for archetype, prefix in prefixes.items()
        if prefix + TRAIT_SUFFIX in columns
    }
    if not asked:
        raise ValueError("the forms have no trait column of any archetype")

    # Unlike ``stack`` or ``unpivot``, picking each cell by number lets the scan skip the cells that nobody uses.
    def cell(suffix: str) -> Column:
        cells = ", ".join(f"`{prefix}{suffix}`" for prefix in asked.values())
        return expr(f"elt(_no + 1, {cells})")

    kept = [
        name for name in columns if not name.endswith((TRAIT_SUFFIX, HABITAT_SUFFIX))
    ]
    numbered = forms.select(
        "*",
        posexplode(typed_literal(list(asked), "array<string>")).alias(
            "_no", "archetype"
        ),
    )
    traits_cell = cell(TRAIT_SUFFIX).alias("ciri_fisik")
    habitat_cell = cell(HABITAT_SUFFIX).alias("habitat")
    return numbered.select(*kept, "archetype", traits_cell, habitat_cell)


def drop_unanswered(unpivoted: DataFrame) -> DataFrame:
    """Keep the rows with traits. A habitat alone is no answer."""
    return unpivoted.filter("ciri_fisik IS NOT NULL")


def extract_survey_answers(
    responses: DataFrame, prefixes: Mapping[str, str] = SURVEY_PREFIXES
) -> DataFrame:
    """One row per response and archetype that it answers. Double submissions all stay."""
    unpivoted = unpivot_survey(responses, prefixes)
    return drop_unanswered(
        normalize_nulls(unpivoted, [*RESPONDENT_COLUMNS, "ciri_fisik", "habitat"])
    )


def has_answer(archetype: str) -> Column:
    """Whether a wide response answers the archetype."""
    return isnotnull(null_if_na_token(SURVEY_PREFIXES[archetype] + TRAIT_SUFFIX))


def parse_traits(ciri_fisik: Column | str) -> Column:
    """The distinct traits of an answer: its comma-separated pieces, stripped and lower-cased."""
    return array_distinct(
        array_remove(transform(split(ciri_fisik, ","), lambda piece: fold(piece)), "")
    )


def submission_dedup_key() -> list[Column | str]:
    """What equal submissions share once null tokens are blank. A form without a timestamp equals no other."""
    return [
        "area_id",
        *FORM_COLUMNS,
        expr("if(timestamp IS NULL, response_id, NULL) AS undated_id"),
    ]


def count_archetypes(answered: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``jumlah``, the number of answers, per archetype that has any, in each group of ``by``."""
    return answered.groupBy(*by, "archetype").agg(count("*").alias("jumlah"))


def rank_archetypes(
    counts: DataFrame, n_archetypes: int = len(ARCHETYPES)
) -> DataFrame:
    """Add ``position``, most answered first."""
    return top_k(counts, [desc("jumlah"), "archetype"], n_archetypes)
