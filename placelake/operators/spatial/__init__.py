"""Exact distance searches that avoid all-pairs comparisons, even in dense areas."""

from placelake.operators.spatial.chains import chain_nearby
from placelake.operators.spatial.nearest import nearest_within

__all__ = ["chain_nearby", "nearest_within"]
