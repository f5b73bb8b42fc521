"""Unicode-aware text cleaning."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    expr,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring,
    transform,
    trim,
    upper,
    when,
)

from placelake.vocabulary import NULL_TOKENS

# The characters with the Unicode property White_Space.
_WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; by default Spark only trims the space character."""
    return btrim(text, lit(_WHITESPACE))


def fold(text: Column | str) -> Column:
    """Normalize user input for comparison by stripping and lower-casing it."""
    return lower(strip(text))


def squeeze(text: Column | str) -> Column:
    """Strip the text and collapse consecutive whitespace into a single space."""
    return trim(regexp_replace(text, f"[{_WHITESPACE}]+", " "))


def null_if_na_token(col_name: str) -> Column:
    """Return the column's value, or null if it is empty or exactly matches a null token such as ``N/A``."""
    return expr(f"if({col_name} IN {NULL_TOKENS}, NULL, {col_name})")


def title_case(text: Column | str) -> Column:
    """Capitalize each sequence of letters. Unlike ``initcap``, treat brackets, digits and hyphens as word boundaries."""

    def capitalize(token: Column) -> Column:
        initial = substring(token, 1, 1)
        rest = substr(lower(token), length(lower(initial)) + 1)
        return when(initial.rlike(r"\p{L}"), concat(upper(initial), rest)).otherwise(
            token
        )

    return array_join(
        transform(regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0), capitalize), ""
    )
