"""Structured Streaming jobs.

Each ``start_*`` function takes streaming DataFrames and a lake and returns the running query. ``interval`` is
the trigger interval; None processes all available data and then stops. Progress is checkpointed in the lake,
so a restarted job resumes where it left off. No job uses a watermark, so late data is never dropped.
"""
