"""Tests for CSV repair and parsing. All malformed files defined here are synthetic."""

import random
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from placelake.plans.ingestion import queries
from placelake.sources import csv_files
from placelake.sources.rule_files import load_rules
from placelake.sources.survey_files import load_survey
from placelake.sources.tables import Inputs
from tests import by_hand
from tests.helpers import run_reference_sql, sort_rows, collect_sorted, table


def files(spark, *contents, source="survey"):
    return table(
        spark,
        "bundled_files",
        [(i, source, f"{i}.csv", content) for i, content in enumerate(contents, 1)],
    )


def expected_lines(contents):
    return sort_rows(
        (i, line_no, *line)
        for i, content in contents
        for line_no, line in enumerate(by_hand.reference_repair_lines(content), 1)
    )


def expected_cells(contents):
    records = (
        (i, record_no, cells)
        for i, content in contents
        for record_no, cells in by_hand.reference_csv_table(content)[1].items()
    )
    return sort_rows(
        (i, record_no, *cell)
        for i, record_no, cells in records
        for cell in cells.items()
    )


@pytest.fixture(scope="module")
def noise():
    rng = random.Random(3)
    fragments = [
        b'"',
        b'"',
        b'""',
        b",",
        b",",
        b",",
        b"\n",
        b"\n",
        b"\r",
        b"\r\n",
        b" ",
        b"\t",
        b"a",
        b"B c",
        b"NA",
    ]
    fragments += [
        b"\xc3\xa9",
        b"\xc2\xa0",
        b"\xe2\x80\xa8",
        b"\xc2\x85",
        b"\\",
        b"\x00",
        b"\x0b",
    ]
    prefixes = [b"", b"\xef\xbb\xbf", b"\xe9", b"x,y,z,X\n", b"x,y,z,w\n", b"\n\n"]
    return [None, b"", b"\xef\xbb\xbf"] + [
        rng.choice(prefixes) + b"".join(rng.choices(fragments, k=rng.randrange(40)))
        for _ in range(3000)
    ]


def test_invalid_utf8_falls_back_to_latin_1_per_file(spark):
    lines = csv_files.repair_lines(
        files(spark, b"\xe9\n\xc3\xa9", b"\xef\xbb\xbf\xc3\xa9\r")
    )
    assert collect_sorted(lines, "file_id", "line_no", "encoding", "line") == [
        (1, 1, "Latin-1", "é"),
        (1, 2, "Latin-1", "Ã©"),
        (2, 1, "UTF-8", "é"),
    ]


def test_quote_wrapped_lines_are_unwrapped_once(spark):
    lines = csv_files.repair_lines(
        files(spark, b'\t"a,""b, c"""\t\n"\n"a","b"\n\nx"\n')
    )
    assert collect_sorted(lines, "line_no", "was_wrapped", "line") == [
        (1, True, 'a,"b, c"'),
        (2, True, ""),
        (3, True, 'a","b'),
        (4, False, ""),
        (5, False, 'x"'),
    ]


def test_malformed_records_are_rejected_without_renumbering(spark):
    content = b' A  b ,c,C\n"x\ny"z,"N/A",ignored\n1,2,3,4\n\nshort\n-,"never closed\nlost,too\n'
    records = csv_files.read_records(files(spark, content))
    assert collect_sorted(
        csv_files.unpivot_records(records), "record_no", "column_name", "value"
    ) == [(1, "a__b", "x\nyz"), (1, "c", None), (3, "a__b", "short"), (3, "c", None)]
    assert collect_sorted(
        csv_files.get_rejected_records(records), "record_no", "reason"
    ) == [(2, "too_many_fields"), (4, "unclosed_quote")]


def test_fuzzed_input_matches_reference_parser(spark, noise):
    files_df = files(spark, *noise)
    numbered_contents = list(enumerate(noise, 1))
    assert collect_sorted(csv_files.repair_lines(files_df)) == expected_lines(
        numbered_contents
    )
    assert collect_sorted(
        csv_files.unpivot_records(csv_files.read_records(files_df))
    ) == expected_cells(numbered_contents)


def test_large_field_is_not_truncated(spark):
    records = csv_files.read_records(
        files(spark, b'a,b\nx,"' + b'q""r,\n' * 200_000 + b'end"\n')
    )
    assert collect_sorted(csv_files.unpivot_records(records), "value") == [
        ('q"r,\n' * 200_000 + "end",),
        ("x",),
    ]


def test_records_are_numbered_across_pages(spark):
    sizes = [
        csv_files.RECORDS_PER_PAGE * n_pages + delta
        for n_pages in (1, 2)
        for delta in (-1, 0, 1)
    ]
    contents = [
        b"intel_fisik_cowo\n" + b"\n".join(b"%d" % i for i in range(n)) for n in sizes
    ]
    cells = csv_files.unpivot_records(csv_files.read_records(files(spark, *contents)))
    assert collect_sorted(cells) == expected_cells(enumerate(contents, 1))
    assert load_survey(files(spark, *contents)).rejected.count() == len(contents)


def test_survey_headers_are_validated_per_file(spark):
    loaded = load_survey(
        files(
            spark,
            b"Active Lokasi,Gender,Active Fisik Cowo,Timestamp,intel_lokasi\n,P,tinggi,t,Kampus\nGym,P,NA,t,\n",
            b"timestamp,gender,intel_fisik_cowo\nt,P,kacamata\n",
            b"gender,intel_fisik_cowo,intel_lokasi\nP,kacamata,Kampus\n",
            b"<html>\n<body>, sorry\n",
        )
    )
    assert collect_sorted(
        loaded.rows,
        "file_id",
        "record_no",
        "archetype",
        "gender",
        "ciri_fisik",
        "habitat",
    ) == [(1, 1, "Active", "P", "tinggi", None), (1, 1, "Healing", "P", "tinggi", None)]
    assert collect_sorted(loaded.rejected, "file_id", "record_no", "reason") == [
        (2, None, "missing_column"),
        (3, None, "missing_column"),
        (4, 1, "too_many_fields"),
    ]


def test_rule_ids_are_contiguous_and_invalid_hours_become_null(spark):
    first_csv = b"End Hour,day_category,start_hour\n7.5,Senin,pagi\n1,2,3,4\n9,Rabu\n"
    second_csv = b'day_category,start_hour,end_hour,rekomendasi_prioritas\r"Rabu,9,12,""Kampus, Cafe"""\r'
    loaded = load_rules(files(spark, first_csv, second_csv, source="rules"))
    assert collect_sorted(
        loaded.rows,
        "rule_id",
        "day_category",
        "start_hour",
        "end_hour",
        "rekomendasi_prioritas",
    ) == [
        (1, "Senin", None, 8, None),
        (2, "Rabu", None, 9, None),
        (3, "Rabu", 9, 12, "Kampus, Cafe"),
    ]
    assert collect_sorted(loaded.rejected, "file_id", "record_no", "record") == [
        (1, 2, "1,2,3,4")
    ]


def test_landed_survey_files_match_reference_parser(spark, any_dir):
    contents = collect_sorted(
        Inputs(spark, any_dir).landed_files.filter("source = 'survey'"),
        "file_id",
        "content",
    )
    assert collect_sorted(queries.csv_line_repair(spark, any_dir)) == expected_lines(
        contents
    )
    assert collect_sorted(queries.csv_cells(spark, any_dir)) == expected_cells(contents)
    snapshots = collect_sorted(
        run_reference_sql(any_dir, "chosen_snapshots"), "source", "file_id", "content"
    )
    expected_rows = (
        (i, *row)
        for source, i, content in snapshots
        if source == "survey"
        for row in by_hand.reference_survey_rows(content) or []
    )
    assert collect_sorted(queries.silver_survey(spark, any_dir)) == sort_rows(
        expected_rows
    )


def test_bundled_rule_files_match_reference_parser(spark, data_dir):
    def cast_cell(name, cell):
        if not name.endswith("_hour"):
            return cell
        is_number = re.fullmatch(r"\s*-?[\d.]{1,9}\s*", cell or "")
        return int(Decimal(cell).quantize(1, ROUND_HALF_UP)) if is_number else None

    contents = collect_sorted(
        Inputs(spark, data_dir).bundled_files.filter("source = 'rules'"),
        "file_id",
        "content",
    )
    records = [
        cells
        for _, content in contents
        for cells in by_hand.reference_csv_table(content)[1].values()
    ]
    rules = queries.silver_rules(spark, data_dir)
    column_names = rules.columns[1:]
    assert collect_sorted(rules) == [
        (i, *(cast_cell(name, cells.get(name)) for name in column_names))
        for i, cells in enumerate(records, 1)
    ]
