"""Domain constants: archetypes, place categories, labels and advice.

Column names and display text are in Indonesian to match the dashboard and its data: ``nama_tempat`` is a place's
name, ``kategori`` its category, ``ciri_fisik`` a person's traits and ``jumlah`` a count.
"""

from collections.abc import Mapping, Sequence

Lookup = Mapping[str, Sequence[str]]

# Key columns for an area (a town covered by the lake) and for one download of its map.
AREA_KEY = ["area_id"]
DOWNLOAD_KEY = ["area_id", "fetched_at"]

# Archetypes in display order, each mapped to the prefix of its two survey columns.
# Healing has no survey questions of its own and reuses Active's columns.
SURVEY_PREFIXES: Mapping[str, str] = {
    "Active": "active",
    "Creative": "creative",
    "Healing": "active",
    "Intellectual": "intel",
    "Religius": "relig",
    "Social Butterfly": "social",
    "Sporty": "sporty",
    "Techie": "techie",
}
TRAIT_SUFFIX = "_fisik_cowo"
HABITAT_SUFFIX = "_lokasi"

ARCHETYPES = tuple(SURVEY_PREFIXES)
DEFAULT_ARCHETYPE = "Sporty"
POPULAR_LIST_NAME = "Global"
UNKNOWN = "unknown"

# Preferred map categories for each archetype.
AFFINITIES: Lookup = {
    "Active": ("park", "playground", "recreation_ground"),
    "Creative": ("arts_centre", "gallery", "museum", "cafe"),
    "Healing": ("park", "garden", "river_bank", "viewpoint"),
    "Intellectual": ("library", "university", "book_store", "school"),
    "Religius": ("place_of_worship", "mosque"),
    "Social Butterfly": ("cafe", "food_court", "restaurant", "fast_food"),
    "Sporty": ("gym", "park", "stadium", "sports_centre"),
    "Techie": ("electronics", "computer_shop", "cafe", "coworking_space"),
}

# Lookup from the informal labels used in time rules and survey answers to map categories.
LABEL_CATEGORIES: Lookup = {
    "kampus": ("university", "school", "college"),
    "perpustakaan": ("library",),
    "toko buku": ("book_store",),
    "museum": ("museum", "arts_centre", "gallery"),
    "cafe": ("cafe", "coffee_shop", "restaurant", "fast_food", "food_court"),
    "restoran": ("restaurant", "fast_food", "food_court"),
    "mall": ("mall", "department_store", "shop", "electronics", "clothes"),
    "taman kota": (
        "park",
        "garden",
        "playground",
        "recreation_ground",
        "viewpoint",
        "river_bank",
    ),
    "tempat ibadah": ("place_of_worship", "mosque"),
    "gym": ("gym", "sports_centre", "stadium"),
    "art gallery": ("arts_centre", "gallery"),
    "thrift shop": ("shop", "clothes"),
    "car free day": ("park", "street"),
    "hotel": ("hotel",),
    "rumah": ("residential",),
    "kost": ("residential",),
}

# Map tags that determine a place's category, in order of precedence.
CATEGORY_TAGS = ("amenity", "leisure", "shop", "tourism", "building")
UNCLASSIFIED = "other"

# Categories treated as indoor, and therefore suitable in rain.
INDOOR_CATEGORIES = (
    "mall",
    "cafe",
    "library",
    "museum",
    "book_store",
    "restaurant",
    "fast_food",
    "food_court",
    "shop",
    "electronics",
    "clothes",
    "gym",
    "mosque",
    "place_of_worship",
)

# Advice text and card border color: RAIN_* for outdoor places in the rain, FAIR_WEATHER_* otherwise.
RAIN_ADVICE = "Strategi : Cuaca hujan. Bawa payung atau cari opsi indoor."
RAIN_BORDER_COLOR = "#9d174d"
FAIR_WEATHER_ADVICE = "Strategi : Cuaca mendukung. Segera meluncur!"
FAIR_WEATHER_BORDER_COLOR = "#f9a8d4"

# Methods used to generate a recommendation.
METHOD_PERSONALIZED = "Personalized"
METHOD_FALLBACK = "Global Top (Fallback)"

# Fallback readings as (main, temp, description): default if the weather call failed, offline if none was made.
DEFAULT_READING = ("Clouds", 29.5, "berawan (default)")
OFFLINE_READING = ("Unknown", 0.0, "Offline")

# Monday to Sunday. Holidays use Sunday's rules.
DAY_NAMES = ("Senin", "Selasa", "Rabu", "Kamis", "Jumat", "Sabtu", "Minggu")
HOLIDAY_DAY_CATEGORY = "Minggu"

# Strings that spreadsheets and DataFrame exporters write for missing values.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Size limits for the published lists.
NUM_TOP_PLACES = 300
FALLBACK_POOL_SIZE = 20
RECOMMENDATIONS_PER_LIST = 10
PICKS_PER_REQUEST = 5

DEFAULT_SEED = 42
