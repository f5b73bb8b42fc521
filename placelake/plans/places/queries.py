"""Queries on the map elements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelake.jobs import areas, gold, incremental
from placelake.lake import Lake, catalog
from placelake.operators import places
from placelake.operators.joins import MaterializedLookup
from placelake.plans.shared import compute_top_places, compute_place_scores
from placelake.reports import geography, map_quality
from placelake.sources.deliveries import split_deliveries
from placelake.sources.tables import Inputs
from placelake.vocabulary import AREA_KEY


def valid_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map elements that have a name and coordinates, with their category."""
    return _load_locations(spark, data_dir).select(
        "element_id",
        "element_type",
        "area_id",
        "fetched_at",
        "nama_tempat",
        "kategori",
        "lat",
        "lon",
    )


def place_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each place by the number of identical map records that describe it."""
    return compute_place_scores(Inputs(spark, data_dir))


def gold_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the top 300 places by record count."""
    return gold.publish_locations(
        Lake.temporary(spark), _load_locations(spark, data_dir)
    )


def area_top_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 300 places by record count in each area."""
    return compute_top_places(Inputs(spark, data_dir), AREA_KEY)


def place_map_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct place with its web map URL."""
    return places.add_map_links(
        _load_locations(spark, data_dir).select(*places.PLACE_KEY).distinct()
    )


def guarded_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each area's earlier downloads, then its latest (possibly invalid), and return the published places."""
    elements = Inputs(spark, data_dir).map_elements
    lake = Lake.temporary(spark)
    latest_downloads = MaterializedLookup(
        elements.groupBy(*AREA_KEY).agg(F.max("fetched_at").alias("fetched_at"))
    )
    areas.publish_area_places(
        lake, latest_downloads.join(elements, areas.DOWNLOAD_KEY, "left_anti")
    )
    areas.publish_area_places(
        lake, latest_downloads.join(elements, areas.DOWNLOAD_KEY, "left_semi")
    )
    return areas.read_area_places(lake)


def element_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the downloads in batches and return the current version of every element."""
    lake = Lake.temporary(spark)
    for batch in split_deliveries(
        Inputs(spark, data_dir).map_elements, "fetched_at", n=2
    ):
        incremental.upsert_elements(lake, batch)
    return lake.read(catalog.ELEMENTS)


def incremental_place_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge place scores incrementally, replaying the last batch to simulate a retry after a crash."""
    lake = Lake.temporary(spark)
    batches = list(
        enumerate(split_deliveries(Inputs(spark, data_dir).map_elements, "fetched_at"))
    )
    for batch_id, batch in [*batches, batches[-1]]:
        incremental.merge_place_scores(lake, batch, f"delivery-{batch_id}")
    return lake.read(catalog.PLACE_SCORES)


def download_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places that each download added, removed or rescored."""
    return map_quality.download_diff(Inputs(spark, data_dir).map_elements)


def place_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a data quality report covering every row of every download. Invalid elements are quarantined."""
    elements = Inputs(spark, data_dir).map_elements
    Lake.temporary(spark).write(
        catalog.INVALID_ELEMENTS, map_quality.invalid_elements(elements)
    )
    return map_quality.quality_report(elements)


def tag_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each tag key to find those that could classify places currently categorised as ``other``."""
    return map_quality.tag_key_profile(Inputs(spark, data_dir).map_elements)


def approx_distinct_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct places and names in each category."""
    return map_quality.estimate_distinct_places(_load_locations(spark, data_dir))


def approx_heavy_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters, the places with at least 0.2% of all valid records, without scoring every place."""
    return map_quality.find_heavy_hitters(_load_locations(spark, data_dir))


def indoor_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest indoor place within 500 metres of each outdoor place."""
    return geography.indoor_alternatives(place_scores(spark, data_dir))


def place_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the density of places matching each archetype per 0.01-degree grid cell."""
    return geography.grid_density(place_scores(spark, data_dir))


def near_duplicate_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate records of the same place that differ slightly in spelling, position or category."""
    return geography.near_duplicates(place_scores(spark, data_dir))


def place_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense, walkable clusters of places."""
    return geography.hotspots(place_scores(spark, data_dir))


def _load_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.valid_places(Inputs(spark, data_dir).map_elements)
