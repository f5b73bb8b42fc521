"""Synthetic test data for one town, small enough to compute expected results by hand."""

import json
from datetime import datetime

from pyspark.sql import SparkSession

from placelake.jobs.refresh import RawInputs
from tests.helpers import at, run, table

MAP_ELEMENTS = [
    *[{"lat": -3.31, "lon": 114.59, "tags": {"name": "Kopi A", "amenity": "cafe"}}] * 3,
    *[
        {
            "center": {"lat": -3.32, "lon": 114.60},
            "tags": {"name": "Taman B", "leisure": "park"},
        }
    ]
    * 2,
    {
        "lat": -3.33,
        "lon": 114.61,
        "tags": {
            "name": "Masjid C",
            "amenity": "place_of_worship",
            "building": "mosque",
        },
    },
    {"lat": -3.34, "lon": 114.62, "tags": {"name": "Pustaka D", "amenity": "library"}},
    {"lat": -3.35, "lon": 114.63, "tags": {"name": "Tugu E", "historic": "monument"}},
    {"lat": -3.36, "lon": 114.64, "tags": {"amenity": "cafe"}},
    {"lat": 0, "lon": 114.65, "tags": {"name": "Nol F", "amenity": "cafe"}},
]
MAP_JSON = json.dumps({"elements": MAP_ELEMENTS}).encode()

# Two survey responses that together cover every archetype except Techie.
_ANSWERED_PREFIXES = ("sporty", "social", "active", "intel", "relig", "creative")
SURVEY_CSV = "\n".join(
    [
        "Timestamp,Gender,"
        + ",".join(
            f"{prefix}_fisik_cowo,{prefix}_lokasi" for prefix in _ANSWERED_PREFIXES
        ),
        "t1,P,a,,b,,,,,,,,,",
        "t2,L,,,,,c,,d,,e,,f,",
    ]
).encode()

RULES_CSV = b'''day_category,start_hour,end_hour,rekomendasi_prioritas
"Senin,8,16,""Perpustakaan, Cafe, Tempat Ibadah"""
"Senin,16,23,""Tempat Ibadah, Taman Kota, Cafe"""
"Selasa,0,3,""Cafe, Tempat Ibadah"""
"Minggu,9,20,""Tempat Ibadah, Mall"""
'''
CALENDAR_JSON = b'[{"date": "2024-01-01", "name": "Tahun Baru"}]'
RAINY_MONDAY_EVENING_RUN = run(1, datetime(2024, 1, 8, 10), "Rain")


def build_raw_inputs(
    spark: SparkSession,
    places=MAP_JSON,
    survey=SURVEY_CSV,
    rules=RULES_CSV,
    runs=(RAINY_MONDAY_EVENING_RUN,),
) -> RawInputs:
    landed_files = [
        (1, "places", "map", "bundled", at(), None, places),
        (2, "survey", "form", "download", at(), 200, survey),
    ]
    bundled_files = [
        (1, "rules", "rules", rules),
        (2, "holidays", "calendar", CALENDAR_JSON),
    ]
    return RawInputs(
        table(spark, "landed_files", landed_files),
        table(spark, "bundled_files", bundled_files),
        None,
        table(spark, "run_contexts", runs),
    )
