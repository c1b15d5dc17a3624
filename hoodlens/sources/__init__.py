"""Readers: declared-schema table scans, the JSON Lines feed and ZIP archives."""

from hoodlens.sources.tables import (
    read_business, read_business_feed, read_checkin, read_inspection,
    read_inspection_archive, read_table, table_path,
)

__all__ = [
    "read_business", "read_business_feed", "read_checkin", "read_inspection",
    "read_inspection_archive", "read_table", "table_path",
]
