"""Strict JSON parsing. Plain ``from_json`` accepts single quotes, ``NaN``, trailing text and partial documents."""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    lit,
    regexp_replace,
    transform,
    try_validate_utf8,
    when,
    zip_with,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Random so that input documents cannot forge it. Results do not depend on its value.
_SENTINEL_KEY = f"k{secrets.token_hex(8)}"


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, returning null if any are invalid."""
    return try_validate_utf8(content.cast("string"))


def parse_json_document(text: Column | str, data_type: str) -> Column:
    """Parse ``text`` as exactly one complete JSON value matching ``data_type``, or return null.

    The type must be a struct or an array of structs. The text is parsed as the first element of an array whose second
    element is a sentinel. The sentinel only appears in that position if nothing follows the first value, and input
    that closes the array early can neither forge the sentinel nor reopen the array.
    """
    is_array = data_type.startswith("array<")
    sentinel = (
        f'[{{"{_SENTINEL_KEY}":true}}]' if is_array else f'{{"{_SENTINEL_KEY}":true}}'
    )
    type_with_sentinel = data_type.replace(
        "struct<", f"struct<{_SENTINEL_KEY}: boolean, ", 1
    )
    envelope = from_json(
        concat(lit(f'{{"{_SENTINEL_KEY}":['), text, lit(f",{sentinel}]}}")),
        f"{_SENTINEL_KEY} array<{type_with_sentinel}>, malformed string",
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "malformed"},
    )

    def extract_payload(parsed: Column) -> Column:
        first, second = (get(parsed[_SENTINEL_KEY], index) for index in (0, 1))
        is_valid = (get(second, 0) if is_array else second)[_SENTINEL_KEY] & parsed[
            "malformed"
        ].isNull()
        payload = (
            transform(first, lambda item: item.dropFields(_SENTINEL_KEY))
            if is_array
            else first.dropFields(_SENTINEL_KEY)
        )
        return when(is_valid, payload)

    return bind_once(envelope, extract_payload)


def parse_json_items(text: Column, key: str, item_type: str) -> Column:
    """Parse each item of the array under ``key`` separately, so a schema mismatch in one does not affect the others.

    Non-object items become null, including strings that contain a serialized object: after escape sequences are
    masked, only actual objects still contain quotes.
    """

    def extract_raw_items(document: Column) -> Column:
        return parse_json_document(document, f"struct<{key}: array<string>>")[key]

    def parse_item(item: Column, masked_item: Column) -> Column:
        return when(
            masked_item.contains('"'), from_json(item, item_type, STRICT_JSON_OPTIONS)
        )

    return zip_with(
        extract_raw_items(text),
        extract_raw_items(regexp_replace(text, r"\\.", "_")),
        parse_item,
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` only once however often ``func`` references it."""
    return get(transform(array(value), func), 0)


def pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so that downstream filters reuse an expensive expression instead of recomputing it."""
    return explode(array(value))
