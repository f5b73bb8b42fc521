"""Map elements and the places derived from them."""
