"""Place recommendations by archetype, local time and weather, on a bronze/silver/gold Spark lake."""

__version__ = "0.1.0"
