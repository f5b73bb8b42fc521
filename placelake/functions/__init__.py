"""Column expressions built from native Spark functions. Nothing here triggers a job or uses a Python UDF."""
