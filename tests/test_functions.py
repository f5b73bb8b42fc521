import random
import struct
from datetime import date, datetime, timedelta, timezone

import numpy as np
from pyspark.sql.functions import col

from placelake.functions import clock, documents, numbers, text
from placelake.functions.lookups import admirers
from placelake.vocabulary import (
    AFFINITIES,
    ARCHETYPES,
    INDOOR_CATEGORIES,
    LABEL_CATEGORIES,
)
from tests.helpers import make_df


def evaluate(spark, column_fn, data_type, values):
    df = make_df(spark, f"id int, value {data_type}", enumerate(values))
    return [
        result
        for _, result in sorted(df.select("id", column_fn(col("value"))).collect())
    ]


def check(spark, column_fn, data_type, cases):
    assert dict(zip(cases, evaluate(spark, column_fn, data_type, cases))) == cases


def test_vocabulary_is_complete():
    assert list(ARCHETYPES) == sorted(AFFINITIES) and len(ARCHETYPES) == 8
    assert sum(map(len, AFFINITIES.values())) == 29
    assert (
        len(LABEL_CATEGORIES),
        sum(map(len, LABEL_CATEGORIES.values())),
        len(set().union(*LABEL_CATEGORIES.values())),
    ) == (16, 41, 32)
    assert len(set(INDOOR_CATEGORIES)) == 14


def test_archetype_lookup_uses_default_or_custom_affinities(spark):
    check(
        spark,
        admirers,
        "string",
        {"park": ["Active", "Healing", "Sporty"], "Park": [], None: []},
    )
    check(
        spark,
        lambda category: admirers(category, {"Techie": ["lab", "lab"]}),
        "string",
        {"lab": ["Techie"], "park": []},
    )


def test_strip_handles_unicode_whitespace(spark):
    cases = {
        "\t a b 　\n": "a b",
        " ": "",
        "a\n\n": "a",
        "​a": "​a",
        "": "",
        None: None,
    }
    check(spark, text.strip, "string", cases)
    check(spark, text.squeeze, "string", {" a \t b\n": "a b"})


def test_strip_handles_long_internal_whitespace(spark):
    long_value = "a" + " " * 2_000_000 + "b"
    assert evaluate(spark, text.strip, "string", [f" {long_value} "]) == [long_value]


def test_null_tokens_match_exactly(spark):
    cases = {
        "": None,
        "N/A": None,
        "null": None,
        "-": "-",
        " NA": " NA",
        "Null": "Null",
        None: None,
    }
    check(spark, lambda _: text.null_if_na_token("value"), "string", cases)


def test_title_case_capitalizes_after_any_non_letter(spark):
    words = [
        "berawan (default)",
        "hujan s'panjang 2jam",
        "BERAWAN tebal",
        "kabur/berdébu",
        "éclair-ÉTÉ",
        "ΟΣ",
        "",
        "1 2",
    ]
    assert evaluate(spark, text.title_case, "string", words) == [
        word.title() for word in words
    ]


def test_plain_decimal_matches_numpy_positional_format(spark):
    rng = random.Random(1)
    values = [
        117.0,
        -3.31,
        -6.31e-05,
        0.001,
        0.0005,
        1e7,
        1e-300,
        2e23,
        1e23,
        5e-324,
        0.1 + 0.2,
        123456789012345680.0,
        0.0,
    ]
    values += [rng.uniform(-180, 180) for _ in range(5000)]
    values += [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(-8, 9), rng.randint(0, 14))
        for _ in range(5000)
    ]
    expected = [np.format_float_positional(value, trim="0") for value in values]
    assert evaluate(spark, numbers.plain_decimal, "double", values) == expected


def test_plain_decimal_round_trips_finite_doubles_with_minimal_digits(spark):
    rng = random.Random(2)
    values = [
        value
        for _ in range(5000)
        if np.isfinite(value := struct.unpack("d", rng.randbytes(8))[0])
    ]
    for value, formatted in zip(
        values, evaluate(spark, numbers.plain_decimal, "double", values)
    ):
        assert float(formatted) == value
        assert len(formatted.strip("-0.")) == len(
            np.format_float_positional(value).strip("-0.")
        )


def test_degrees_label(spark):
    check(
        spark,
        numbers.degrees_label,
        "double",
        {29.5: "29.5°C", 30.0: "30°C", -0.0: "0°C", 1e8: "100000000°C"},
    )


def test_nearest_integer(spark):
    valid_cases = {
        " 7 ": 7,
        "7.5": 8,
        "-7.5": -8,
        "7.49": 7,
        ".5": 1,
        "+3.": 3,
        "2147483647.4": 2147483647,
    }
    invalid_cases = dict.fromkeys(
        ["1e1", "tujuh", "", "7 5", "NaN", "2147483647.5", "9" * 60, "٧", None]
    )
    check(spark, numbers.nearest_integer, "string", {**valid_cases, **invalid_cases})


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid_cases = dict.fromkeys(
        [
            "2023-02-29",
            "2024-13-01",
            "2024-1-5",
            " 2024-01-05",
            "2024-01-05\n",
            "0000-01-01",
            "",
            None,
        ]
    )
    check(
        spark,
        clock.parse_date,
        "string",
        {"2024-02-29": date(2024, 2, 29), **invalid_cases},
    )


def test_submission_date(spark):
    valid_cases = dict.fromkeys(
        ["3/10/2024 2:30:00", "03/10/2024 23:59:59", "2024-03-10 02:30:00"],
        date(2024, 3, 10),
    )
    invalid_values = [
        "13/1/2024 1:00:00",
        "2/30/2024 1:00:00",
        "1/1/2024 24:00:00",
        "1/1/2024 1:00:60",
        "1/1/24 1:00:00",
    ]
    invalid_values += ["2024-03-10 2:30:00", "1/1/2024 1:00:00 ", "kemarin", None]
    check(
        spark,
        clock.submission_date,
        "string",
        {**valid_cases, **dict.fromkeys(invalid_values)},
    )


def test_timestamp_functions_ignore_session_time_zone(spark):
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 15, 900_000)
    df = make_df(
        spark,
        "earlier timestamp_ntz, ts timestamp_ntz",
        [(datetime(2024, 3, 10), dst_gap_ts)],
    )
    actual = df.select(
        clock.hour_start("ts"),
        clock.seconds_between("earlier", "ts"),
        clock.to_local_time(),
        clock.to_local_time(zone="Asia/Jakarta"),
        clock.instant(
            datetime(2024, 3, 10, 10, 30, tzinfo=timezone(timedelta(hours=8)))
        ),
    ).first()
    local_times = [dst_gap_ts + timedelta(hours=offset) for offset in (8, 7)]
    assert list(actual) == [
        datetime(2024, 3, 10, 2),
        9015,
        *local_times,
        datetime(2024, 3, 10, 2, 30),
    ]


def test_parse_json_document_requires_exactly_one_complete_value(spark):
    # Synthetic documents that are deliberately invalid.
    invalid_docs = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]}',
        "{'a': 1}",
        '{"a": 1, "b": NaN}',
        '{"a": 1,}',
    ]
    invalid_docs += ['[{"a": 1}]', '{"a": 1, "b": [1, }', "null", "", "<html>", None]
    cases = {' {"a": 1,\n "b": [{}]}\n': 1, **dict.fromkeys(invalid_docs)}
    check(
        spark,
        lambda body: documents.parse_json_document(body, "struct<a: int>")["a"],
        "string",
        cases,
    )
