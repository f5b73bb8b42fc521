"""Compaction and retention to limit the lake's storage growth."""

from placelake.lake import Lake, catalog
from placelake.lake.scratch import scratch_scope


def expire_lake(lake: Lake, retained_writes: int = 0) -> list[str]:
    """Compact every table, delete superseded folders, and return the URIs of those that need external cleanup.

    Table contents are unchanged, and already merged batches are still detected. Only folders written by this process
    are deleted. Superseded folders from earlier runs are returned, for the storage's own retention policy to handle.
    """
    tables = catalog.list_existing_tables(lake, with_auxiliary=True)
    with scratch_scope():
        for table in tables:
            lake.compact(table)
    lake.expire(retained_writes)
    return [uri for table in tables for uri in lake.release(table, retained_writes)]
