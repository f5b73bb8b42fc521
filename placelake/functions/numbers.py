"""Number formatting and parsing."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    format_string,
    get,
    greatest,
    length,
    lit,
    printf,
    regexp_extract,
    regexp_replace,
    repeat,
    rpad,
    sequence,
    substr,
    substring_index,
    transform,
    when,
)

from placelake.functions.text import strip

_MAP_URL_PREFIX = "https://www.google.com/maps?q="


def plain_decimal(number: Column) -> Column:
    """Format a double as the shortest string that round-trips, with a decimal point and no exponent.

    Casting to string is correct for up to 15 digits without an exponent. Beyond that, older JVMs may print an
    extra digit, so the shortest precision that round-trips is expanded to decimal notation instead.
    """
    text = number.cast("string")
    magnitude = F.abs(number)
    precisions = sequence(
        when(magnitude < sys.float_info.min, 0).otherwise(14), lit(16)
    )
    candidates = transform(
        precisions,
        lambda precision: printf(format_string("%%.%de", precision), magnitude),
    )
    shortest = F.slice(
        F.filter(candidates, lambda candidate: candidate.cast("double") == magnitude),
        1,
        1,
    )
    expanded = concat(
        when(number < 0, "-").otherwise(""),
        get(transform(shortest, _expand_scientific_notation), 0),
    )
    return when(text.contains("E") | (length(text) > 16), expanded).otherwise(text)


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = regexp_replace(scientific, r"\.|0*e.*", "")
    exponent = substring_index(scientific, "e", -1).cast("int")
    padded = concat(repeat(lit("0"), -exponent), digits)
    n_integer_digits = greatest(exponent + 1, lit(1))
    fraction = when(
        length(padded) > n_integer_digits, substr(padded, n_integer_digits + 1)
    ).otherwise("0")
    return concat(rpad(padded, n_integer_digits, "0"), lit("."), fraction)


def degrees_label(temp: Column) -> Column:
    """Format a temperature for the dashboard: ``29.5°C``, ``30°C``. Adding zero drops the sign of -0.0."""
    return concat(regexp_replace(plain_decimal(temp + 0.0), r"\.0\z", ""), lit("°C"))


def build_map_url(lat: Column, lon: Column) -> Column:
    """Build the Google Maps URL for the given coordinates."""
    return concat(
        lit(_MAP_URL_PREFIX), plain_decimal(lat), lit(","), plain_decimal(lon)
    )


def nearest_integer(cell: Column | str) -> Column:
    """Parse a plain decimal string and round half away from zero. Return null for other text or on int overflow."""
    number = regexp_extract(strip(cell), r"\A[+-]?(?:\d++(?:\.\d*+)?|\.\d++)\z", 0)
    return number.try_cast("decimal(38,0)").try_cast("int")
