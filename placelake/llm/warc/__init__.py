"""Read and write WACZ web archives: ZIP files with WARC files under ``archive/`` and CDXJ under ``indexes/``."""

from placelake.llm.warc.reader import (
    list_members,
    read_index,
    read_records,
    resolve_revisits,
)
from placelake.llm.warc.writer import write_packages

__all__ = [
    "list_members",
    "read_index",
    "read_records",
    "resolve_revisits",
    "write_packages",
]
