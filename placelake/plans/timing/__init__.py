"""Local time, holidays and time rules."""
