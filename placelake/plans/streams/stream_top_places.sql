SELECT * FROM gold_locations
