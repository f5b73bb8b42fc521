"""Token counts per field or section, computed by tokenizing each full document once.

Tokenizing sections separately gives wrong counts because tokens can span section boundaries. Instead, each token's
character span is joined to the sections it overlaps, and a configurable rule allocates tokens that cross a boundary.
A document's counts therefore sum to exactly its total token count. No shuffle is required.
"""

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, concat_ws, lit, struct

from placelake.llm.batches import (
    map_text_batches,
    counts_to_offsets,
    segment_ids,
    concat_ranges,
)
from placelake.llm.rows import texts
from placelake.llm.tokenizer import Encoder

ATTRIBUTION_RULES = ("first", "last", "majority", "proportional")
TITLE_AND_PARAGRAPHS_PATTERN = r"(?P<title>\A[^\n]+\n?)|(?P<paragraph>[^\n]+\n?)"

Span = tuple[str | None, int | None, int | None]


def attribute_tokens(
    docs: DataFrame,
    sections: Column | str = TITLE_AND_PARAGRAPHS_PATTERN,
    rule: str = "majority",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return one row per section: ``doc_id``, zero-based ``section``, ``name``, ``start``, ``end`` and token counts.

    ``sections`` is an array of structs with ``name``, ``start`` and ``end`` (code points, end exclusive), or a Python
    regex whose matches are the sections, each named after its last named group. ``n_tokens`` is a section's share of
    ``doc_tokens``, and ``n_crossing`` counts the tokens that only partly overlap it. ``rule`` assigns such a token to
    the section with its ``first`` or ``last`` character, to the one with the ``majority`` of its characters (ties go
    to the earlier section), or to each in ``proportional`` fractions, which makes ``n_tokens`` a double.

    Sections are clipped to the text, overlaps go to the section that starts first, and sections with a null bound are
    ignored. An extra row with a null ``section`` covers any text outside all sections; it is the only row for a
    document without sections. Null text is treated as empty. Every input row is a separate document regardless of id
    or length, empty input gives empty output, and other columns are ignored.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"the rule is one of {ATTRIBUTION_RULES}, not {rule!r}")
    encoder = Encoder(tokenizer_path)
    pattern = re.compile(sections) if isinstance(sections, str) else None

    def get_section_spans(
        batch: pa.RecordBatch, contents: list[str]
    ) -> Iterable[list[Span]]:
        if pattern:
            return (
                [(match.lastgroup, *match.span()) for match in pattern.finditer(text)]
                for text in contents
            )
        section_lists = batch["sections"].to_pylist()
        return (
            [(span["name"], span["start"], span["end"]) for span in spans or () if span]
            for spans in section_lists
        )

    def attribute_batch(batch: pa.RecordBatch) -> dict:
        contents = batch["text"].to_pylist()
        rows, boundaries, interval_to_row = _build_intervals(
            map(len, contents), get_section_spans(batch, contents)
        )
        start, end, doc_tokens = encoder.spans(batch["text"])
        shares, crossing_counts = _allocate_tokens(start, end, boundaries, rule)
        doc_indices, *section_columns = zip(*rows)
        return dict(zip(("section", "name", "start", "end"), section_columns)) | {
            "doc_id": batch["doc_id"].take(list(doc_indices)),
            "n_tokens": np.bincount(interval_to_row, shares, len(rows)),
            "n_crossing": np.bincount(interval_to_row, crossing_counts, len(rows)),
            "doc_tokens": doc_tokens[list(doc_indices)],
        }

    count_type = "double" if rule == "proportional" else "bigint"
    schema = (
        "doc_id bigint, section int, name string, start bigint, end bigint, "
        f"n_tokens {count_type}, n_crossing bigint, doc_tokens bigint"
    )
    return map_text_batches(
        texts(docs) if pattern else texts(docs, sections.alias("sections")),
        attribute_batch,
        schema,
    )


def join_fields(
    records: DataFrame, fields: Iterable[str], separator: str = "\n"
) -> DataFrame:
    """Return ``doc_id``, the ``fields`` concatenated as ``text``, and their spans as ``sections``. Nulls become empty."""
    values = {
        field: coalesce(records[field].cast("string"), lit("")) for field in fields
    }
    start, spans = lit(0), []
    for field, value in values.items():
        end = start + F.length(value)
        spans.append(
            struct(lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    text = concat_ws(separator, *values.values())
    return records.select("doc_id", text.alias("text"), array(*spans).alias("sections"))


def _build_intervals(
    lengths: Iterable[int], sections: Iterable[list[Span]]
) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """Split the concatenated texts into intervals. Return the output rows, the boundaries and each interval's row."""
    rows, boundaries, interval_to_row = [], [0], []

    def add_interval(size: int, row_index: int) -> None:
        if size:
            boundaries.append(boundaries[-1] + size)
            interval_to_row.append(row_index)

    for doc_index, (length, spans) in enumerate(zip(lengths, sections)):
        valid_spans = sorted(
            (lo, section_index, hi, name)
            for section_index, (name, lo, hi) in enumerate(spans)
            if None not in (lo, hi)
        )
        uncovered_row = len(rows) + len(valid_spans)
        prev_end = 0
        n_covered = 0
        for start, section_index, end, name in valid_spans:
            start = min(max(start, prev_end), length)
            end = min(max(end, start), length)
            add_interval(start - prev_end, uncovered_row)
            add_interval(end - start, len(rows))
            rows.append((doc_index, section_index, name, start, end))
            prev_end, n_covered = end, n_covered + end - start
        add_interval(length - prev_end, uncovered_row)
        if n_covered < length or not valid_spans:
            rows.append((doc_index, None, None, None, None))
    return rows, np.array(boundaries), np.array(interval_to_row, np.int64)


def _allocate_tokens(
    start: np.ndarray, end: np.ndarray, boundaries: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Join token spans to intervals and return each interval's allocated and boundary-crossing token counts."""
    n_intervals = len(boundaries) - 1
    char_to_interval = segment_ids(np.diff(boundaries))
    first = char_to_interval[np.minimum(start, end - 1)]
    last = char_to_interval[end - 1]
    crossing = np.flatnonzero(first < last)
    n_spanned = last[crossing] - first[crossing] + 1
    token = np.repeat(crossing, n_spanned)
    interval = concat_ranges(first[crossing], n_spanned)
    overlap = np.minimum(end[token], boundaries[interval + 1]) - np.maximum(
        start[token], boundaries[interval]
    )
    if rule == "proportional":
        share = overlap / (end[token] - start[token])
    else:
        sort_key = {"first": interval, "last": -interval, "majority": -overlap}[rule]
        share = np.zeros(len(token))
        share[
            np.lexsort((interval, sort_key, token))[counts_to_offsets(n_spanned)[:-1]]
        ] = 1
    n_contained = np.bincount(first, minlength=n_intervals) - np.bincount(
        first[crossing], minlength=n_intervals
    )
    return n_contained + np.bincount(interval, share, n_intervals), np.bincount(
        interval, minlength=n_intervals
    )
