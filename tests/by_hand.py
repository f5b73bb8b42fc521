"""Naive pure-Python reference implementations of the parsers and searches, used to verify the Spark versions."""

import math
import re
from collections import defaultdict
from collections.abc import Hashable, Iterable

from placelake.vocabulary import NULL_TOKENS, SURVEY_PREFIXES

WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)


def reference_repair_lines(content: bytes | None) -> list[tuple[str, bool, str]]:
    """Decode the content, unwrap quote-wrapped lines, and return each line as (encoding, was_wrapped, line)."""
    try:
        text, encoding = (content or b"").decode("utf-8-sig"), "UTF-8"
    except UnicodeDecodeError:
        text, encoding = content.decode("latin-1"), "Latin-1"
    raw_lines = re.split("\r\n|\r|\n", text)
    lines = [
        raw_line.strip(WHITESPACE)
        for raw_line in (raw_lines if raw_lines[-1] else raw_lines[:-1])
    ]
    wrapped_flags = [line[:1] == line[-1:] == '"' for line in lines]
    return [
        (
            encoding,
            was_wrapped,
            '"'.join(line[1:-1].split('""')) if was_wrapped else line,
        )
        for was_wrapped, line in zip(wrapped_flags, lines)
    ]


def reference_csv_records(content: bytes | None) -> list[tuple[list[str], bool]]:
    """Parse CSV one character at a time and return each record, header first, as (fields, quotes_closed)."""
    records, fields, state = [], [""], "record"
    for char in "\n".join(line for _, _, line in reference_repair_lines(content)):
        if state == "quoted":
            if char == '"':
                state = "quote seen"
            else:
                fields[-1] += char
        elif char == '"' and state != "plain":
            fields[-1] += '"' if state == "quote seen" else ""
            state = "quoted"
        elif char == ",":
            fields, state = [*fields, ""], "field"
        elif char == "\n":
            records += [] if state == "record" else [(fields, True)]
            fields, state = [""], "record"
        else:
            fields[-1] += char
            state = "plain"
    return records if state == "record" else [*records, (fields, state != "quoted")]


def reference_csv_table(
    content: bytes | None,
) -> tuple[list[str], dict[int, dict[str, str | None]]]:
    """Return the normalized header and the valid records, keyed by record number."""
    (raw_header, _), *records = reference_csv_records(content) or [([], True)]
    header = [
        "_".join(name.strip(WHITESPACE).lower().split(" ")) for name in raw_header
    ]
    valid_records = {}
    for record_no, (fields, quotes_closed) in enumerate(records, 1):
        if quotes_closed and len(fields) <= len(header):
            values = [None if field in NULL_TOKENS else field for field in fields] + [
                None
            ] * len(header)
            valid_records[record_no] = {
                name: values[header.index(name)] for name in header
            }
    return header, valid_records


def reference_survey_rows(content: bytes | None) -> list[tuple] | None:
    """Return answers as (record_no, archetype, timestamp, gender, traits, habitat), or None if the file is rejected."""
    header, records = reference_csv_table(content)
    required_columns = {
        archetype: ["timestamp", "gender", f"{prefix}_fisik_cowo", f"{prefix}_lokasi"]
        for archetype, prefix in SURVEY_PREFIXES.items()
        if f"{prefix}_fisik_cowo" in header
    }
    if any(not set(columns) <= set(header) for columns in required_columns.values()):
        return None
    rows = (
        (record_no, archetype, *map(record.get, columns))
        for record_no, record in records.items()
        for archetype, columns in required_columns.items()
    )
    return [row for row in rows if row[4] is not None]


def haversine_metres(
    lat: float, lon: float, other_lat: float, other_lon: float
) -> float:
    lat_term, lon_term = (
        math.sin(math.radians(delta) / 2) ** 2
        for delta in (other_lat - lat, other_lon - lon)
    )
    lon_term *= math.cos(math.radians(lat)) * math.cos(math.radians(other_lat))
    return 2 * 6_371_000 * math.asin(math.sqrt(min(lat_term + lon_term, 1)))


def reference_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> set[frozenset]:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    unvisited, components = set(nodes), set()
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component += neighbours[node] & unvisited
            unvisited -= neighbours[node]
        components.add(frozenset(component))
    return components


def place_order(place: tuple) -> tuple:
    """Return the sort key for a (kategori, nama_tempat, lat, lon, score) tuple, highest score first."""
    return -place[4], *place[:4]
