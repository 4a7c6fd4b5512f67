"""Sources: the operational tables, read with declared schemas."""

from gavel.sources.tables import (
    RAW_SCHEMAS,
    SchemaMismatch,
    Tables,
    normalise_flags,
    read_table,
    scan_tables,
)

__all__ = ["RAW_SCHEMAS", "SchemaMismatch", "Tables", "normalise_flags", "read_table", "scan_tables"]
