"""Parse CSV files with unknown encodings, quote-wrapped lines and per-file headers.

Spark's CSV reader requires one encoding and header for all files, cannot unwrap lines before parsing, and does not
number records. Lines, records and fields are therefore split with Spark's regex functions. All repetition is
possessive, so matching runs in linear time and cannot overflow the stack on long fields.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    expr,
    get,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    transform,
    translate,
    when,
)

from placelake.functions.documents import pushdown_barrier, decode_utf8
from placelake.functions.text import fold, null_if_na_token, strip

RECORDS_PER_PAGE = 1000

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
# Quoting only applies at the start of a field. An unclosed quote consumes the rest of the file.
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+[^,\n]*+'
_RECORD_PATTERN = rf"(?=[^\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"?+(.*)'
_UNCLOSED_FIELD_PATTERN = rf'\A"{_QUOTED_TEXT_PATTERN}\z'


def decode_lines(content: Column) -> Column:
    """Decode a file into lines as UTF-8 without the BOM, or entirely as Latin-1 if any byte is invalid UTF-8."""
    text = coalesce(
        regexp_replace(decode_utf8(content), r"\A\x{FEFF}", ""),
        decode(content, "ISO-8859-1"),
    )
    return regexp_extract_all(text, lit(r"(?!\z)([^\r\n]*+)(?:\r\n?|\n)?"), 1)


def is_quote_wrapped(line: Column) -> Column:
    """Check whether a trimmed line starts and ends with a quote, as when an exporter saved it as a single cell."""
    return line.startswith('"') & line.endswith('"')


def unwrap_line(line: Column) -> Column:
    """Unquote a trimmed line if it is quote-wrapped. A line like ``"a","b"`` is ambiguous and is also unwrapped."""
    inner = substr(line, lit(2), length(line) - 2)
    return when(is_quote_wrapped(line), _unescape_quotes(inner)).otherwise(line)


def repair_lines(files: DataFrame) -> DataFrame:
    """Return one row per ``file_id`` and ``line_no``, with ``encoding``, ``was_wrapped`` and the repaired ``line``."""
    content, line = col("content"), col("line")
    encoding = when(decode_utf8(content).isNotNull(), "UTF-8").otherwise("Latin-1")
    return (
        files.select("file_id", "content", encoding.alias("encoding"))
        .select("file_id", "encoding", posexplode(decode_lines(content)))
        .select(
            "file_id",
            expr("pos + 1L AS line_no"),
            "encoding",
            strip("col").alias("line"),
        )
        .select(
            "file_id",
            "line_no",
            "encoding",
            is_quote_wrapped(line).alias("was_wrapped"),
            unwrap_line(line).alias("line"),
        )
    )


def normalize_column_name(name: Column) -> Column:
    """Trim and lowercase a header name, and replace spaces with underscores."""
    return translate(fold(name), " ", "_")


def split_files(files: DataFrame) -> DataFrame:
    """Replace each file's ``content`` with its normalized ``header`` and the raw text of its data ``records``.

    Each file yields one row per zero-based ``page`` of records, and always at least one row. Pages are repartitioned
    to avoid skew, so a single task does not have to parse every field of a very large export.
    """
    stripped_lines = transform(decode_lines(col("content")), lambda line: strip(line))
    repaired_text = array_join(transform(stripped_lines, unwrap_line), "\n")
    raw_records = coalesce(
        regexp_extract_all(repaired_text, lit(_RECORD_PATTERN), 0), array()
    )
    header = transform(
        _split_fields(get("texts", 0)),
        lambda name: normalize_column_name(_unquote(name)),
    )
    page_sql = f"transform(sequence(first, least(first + {RECORDS_PER_PAGE - 1}, size(texts)), 1), no -> get(texts, no))"
    pages_sql = f"transform(sequence(1, size(texts), {RECORDS_PER_PAGE}), first -> array_compact({page_sql}))"
    return (
        files.withColumn("texts", pushdown_barrier(raw_records))
        .withColumn("header", coalesce(header, array()))
        .selectExpr(
            "*",
            f"posexplode(if(size(texts) > 0, {pages_sql}, array(array()))) AS (page, records)",
        )
        .drop("content", "texts")
        .repartition("file_id", "page")
    )


def split_records(pages: DataFrame) -> DataFrame:
    """Explode the output of ``split_files`` into one row per record, with ``record_no``, ``fields`` and ``record``.

    The rejection ``reason`` and the raw ``record`` text are set only for rejected records. An empty page yields one
    row with a null ``record_no``, so every file is still represented in the output.
    """
    records = pages.selectExpr(
        "* EXCEPT (header, records)",
        "size(header) AS width",
        "posexplode_outer(records) AS (pos, record)",
    ).withColumn("fields", pushdown_barrier(_split_fields("record")))
    has_unclosed_quote = element_at("fields", -1).rlike(_UNCLOSED_FIELD_PATTERN)
    has_extra_fields = expr("size(fields) > width")
    reason = when(has_unclosed_quote, "unclosed_quote").when(
        has_extra_fields, "too_many_fields"
    )
    record_no = expr(f"page * {RECORDS_PER_PAGE}L + pos + 1")
    parsed = records.withColumns(
        {
            "record_no": record_no,
            "reason": reason,
            "fields": transform("fields", _unquote),
        }
    )
    return parsed.withColumn("record", expr("nvl2(reason, record, NULL)")).drop(
        "page", "pos", "width"
    )


def read_columns(pages: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Apply ``split_records`` and extract the given columns, resolving them against each file's header.

    A value is null if it is empty, a null token, or missing from the record or the header.
    """
    column_indices = ", ".join(
        f"int(array_position(header, '{name}')) - 1" for name in column_names
    )
    records = split_records(pages.selectExpr("*", f"array({column_indices}) AS places"))
    projected = records.selectExpr(
        "* EXCEPT (places, fields)",
        *(f"get(fields, places[{i}]) AS {name}" for i, name in enumerate(column_names)),
    )
    return projected.withColumns(
        {name: null_if_na_token(name) for name in column_names}
    )


def read_records(files: DataFrame) -> DataFrame:
    """Parse files with ``split_records`` and add ``columns``, the name and position of each header column.

    Duplicate column names resolve to the first occurrence.
    """
    column_sql = "struct(name AS column_name, array_position(header, name) AS place)"
    columns_sql = f"transform(array_distinct(header), name -> {column_sql}) AS columns"
    return split_records(split_files(files).selectExpr("*", columns_sql))


def unpivot_records(records: DataFrame) -> DataFrame:
    """Unpivot ``read_records`` output to one row per accepted record and ``column_name``, with a nullable ``value``."""
    return (
        filter_accepted_records(records)
        .selectExpr("file_id", "record_no", "fields", "inline(columns)")
        .selectExpr(
            "file_id",
            "record_no",
            "column_name",
            "get(fields, int(place) - 1) AS value",
        )
        .withColumn("value", null_if_na_token("value"))
    )


def filter_accepted_records(records: DataFrame) -> DataFrame:
    """Return the records that were not rejected."""
    return records.filter("record_no IS NOT NULL AND reason IS NULL")


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the rejected records in the quarantine schema."""
    return records.filter("reason IS NOT NULL").select(
        "file_id", "path", "record_no", "reason", "record"
    )


def _split_fields(record: Column | str) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1)


def _unquote(field: Column) -> Column:
    quoted_text, suffix = (
        regexp_extract(field, _QUOTED_FIELD_PATTERN, group) for group in (1, 2)
    )
    return when(
        field.startswith('"'), concat(_unescape_quotes(quoted_text), suffix)
    ).otherwise(field)


def _unescape_quotes(text: Column) -> Column:
    return replace(text, lit('""'), lit('"'))
