"""Sources and sinks: raw table scans, schema checks, curated loads and upserts."""

from retentionkit.sources.schema import RAW_SCHEMAS, SchemaMismatch, check_schema
from retentionkit.sources.tables import (
    GameTables,
    distinct_attempts,
    from_frames,
    latest_session_versions,
    load_game_tables,
    scan_table,
)

__all__ = [
    "RAW_SCHEMAS",
    "SchemaMismatch",
    "check_schema",
    "GameTables",
    "distinct_attempts",
    "from_frames",
    "latest_session_versions",
    "load_game_tables",
    "scan_table",
]
