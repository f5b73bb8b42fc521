"""Models trained on lake data as alternatives to the hard-coded vocabulary. Results are reproducible given a seed."""
