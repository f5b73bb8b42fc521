"""Input sources: delivered tables, and raw CSV and JSON files stored as binary rows.

Each file is one row, so reading a million small files takes one table scan instead of a million file opens, and
each file can have its own encoding and header.
"""
