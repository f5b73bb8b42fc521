"""Analytical reports on the data and recommendations, implemented as DataFrame transformations."""
