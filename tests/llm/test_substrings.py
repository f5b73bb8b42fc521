import random

import duckdb
import pyarrow as pa
import pytest

from placelake.llm.queries import get_reference_sql, substring_dedup
from placelake.llm.substrings import remove_duplicate_substrings
from tests.helpers import sort_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)


def remove_substrings_reference(rows, width):
    min_rank_by_ngram, result = {}, []
    ranked = [
        (float("inf") if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    for rank, words in sorted(ranked):
        for start in range(len(words) - width + 1):
            min_rank_by_ngram.setdefault(tuple(words[start : start + width]), rank)
    for (doc_id, _), (rank, words) in zip(rows, ranked):
        starts = [
            i
            for i in range(len(words) - width + 1)
            if min_rank_by_ngram[tuple(words[i : i + width])] < rank
        ]
        removed_indices = {start + k for start in starts for k in range(width)}
        result.append(
            (
                doc_id,
                len(words),
                len(removed_indices),
                [word for i, word in enumerate(words) if i not in removed_indices],
            )
        )
    return sort_rows(result)


def removed(docs, *dedup_args):
    rows = collect_sorted(
        remove_duplicate_substrings(docs, *dedup_args),
        "doc_id",
        "n_words",
        "n_removed",
        "text",
    )
    return sort_rows((*row[:3], split_words(row[3])) for row in rows)


@pytest.mark.parametrize("width", [1, 6, 7])
def test_dense_overlapping_repeats_match_brute_force(spark, width):
    rng = random.Random(width)
    rows = [
        (rng.randrange(-50, 200), " ".join(rng.choices("abc", k=rng.randrange(30))))
        for _ in range(200)
    ]
    assert removed(documents(spark, rows), width, 400) == remove_substrings_reference(
        rows, width
    )


def test_default_minimum_match_is_50_words_at_any_offset(spark):
    source_words = [f"w{i}" for i in range(5200)]
    rows = [(0, " ".join(source_words))]
    for i in range(100):
        rows.append(
            (
                1 + i,
                " ".join(
                    [f"own{i}"] * (i % 7)
                    + source_words[51 * i : 51 * i + 49 + i // 50]
                    + [f"end{i}"]
                ),
            )
        )
    actual = removed(documents(spark, rows))
    assert [row[2] for row in actual] == [0] * 51 + [
        50
    ] * 50 and actual == remove_substrings_reference(rows, 50)


def test_repeats_are_maximal_and_whitespace_is_preserved(spark):
    rows = [
        (1, "a b c d e"),
        (2, "p q r"),
        (3, " keep\tthis  a b\nc d e p q r\n\nand é that "),
        (4, "x y z x y z"),
    ]
    rows_by_id = {
        row.doc_id: row
        for row in remove_duplicate_substrings(documents(spark, rows), 3).collect()
    }
    assert list(map(tuple, rows_by_id[3].repeats)) == [(2, 7, 1), (7, 10, 2)]
    assert (rows_by_id[3].text, rows_by_id[4].text, rows_by_id[1].repeats) == (
        " keep\tthis  and é that ",
        "x y z x y z",
        [],
    )


def test_handles_edge_cases_frequent_passage_and_long_text(spark):
    passage = generate_text(1, 80)
    long_text = generate_text(2, 30_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, passage),
        (20, passage),
        (20, passage),
        (21, long_text),
        (22, f"x {long_text}"),
    ]
    rows += [(23, "la " * 500), (24, "la " * 49), (25, "la " * 50)]
    rows += [
        (100 + i, f"{generate_text(i + 10, i % 40)} {passage}") for i in range(600)
    ]
    assert removed(
        add_conflicting_columns(documents(spark, rows), "chunk", "n_words"), 50, 50_000
    ) == remove_substrings_reference(rows, 50)


def test_handles_empty_input_and_null_text(spark):
    assert removed(documents(spark, [])) == []
    assert removed(documents(spark, [(1, None)])) == [(1, 0, 0, [])]


def test_substring_dedup_matches_reference_sql(spark, any_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{any_dir}/documents.parquet'")
        expected = pa.table(conn.sql(get_reference_sql("substring_dedup")))
    actual = substring_dedup(spark, any_dir).toArrow()
    assert actual.schema.types == expected.schema.types and collect_sorted(
        actual
    ) == collect_sorted(expected)
