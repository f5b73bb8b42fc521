"""Machine learning queries for categories, archetypes, forecasts and segments."""
