"""Recommendations, their history and their coverage."""
