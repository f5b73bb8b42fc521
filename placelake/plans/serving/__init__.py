"""Dashboard requests and responses."""
