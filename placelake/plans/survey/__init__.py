"""Survey responses and their answers."""
