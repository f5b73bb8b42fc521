"""Load map documents, which are JSON objects with an ``elements`` array."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, when

from placelake.functions.documents import (
    pushdown_barrier,
    parse_json_document,
    parse_json_items,
    decode_utf8,
)
from placelake.operators.places import valid_places
from placelake.sources.loaded import LoadResult, get_rejected_files
from placelake.sources.snapshots import PLACES
from placelake.vocabulary import CATEGORY_TAGS

_TAG_FIELDS = ", ".join(f"{key}: string" for key in ("name", *CATEGORY_TAGS))
_ELEMENT_SCHEMA = f"struct<lat: double, lon: double, center: struct<lat: double, lon: double>, tags: struct<{_TAG_FIELDS}>>"


def read_documents(files: DataFrame) -> DataFrame:
    """Parse each file into typed ``elements``, setting ``rejection`` if it is not a complete JSON object.

    A document that does not match the schema is reparsed element by element. A value of the wrong type, such as a
    string coordinate, then becomes null without invalidating the file or its other elements.
    """
    text = decode_utf8(col("content"))
    strict_elements = parse_json_document(
        text, f"struct<elements: array<{_ELEMENT_SCHEMA}>>"
    )["elements"]
    permissive_elements = parse_json_items(text, "elements", _ELEMENT_SCHEMA)
    parsed = files.withColumn(
        "elements", pushdown_barrier(coalesce(strict_elements, permissive_elements))
    )
    is_malformed = (
        isnull("elements")
        & parse_json_document(text, "struct<elements: string>").isNull()
    )
    return parsed.select(
        "file_id",
        "path",
        "elements",
        when(is_malformed, "not_a_json_object").alias("rejection"),
    )


def read_elements(documents: DataFrame) -> DataFrame:
    """Explode the output of ``read_documents`` into one row per element, with a one-based ``element_no``."""
    exploded = documents.selectExpr(
        "file_id", "path", "posexplode(elements) AS (pos, element)"
    )
    return exploded.selectExpr("file_id", "path", "pos + 1L AS element_no", "element.*")


def load_locations(files: DataFrame) -> LoadResult:
    """Load one row per valid place in the map files. ``parsed`` holds the output of ``read_documents``."""
    documents = read_documents(files.filter(col("source") == PLACES))
    return LoadResult(
        documents, valid_places(read_elements(documents)), get_rejected_files(documents)
    )
