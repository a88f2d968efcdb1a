"""Schemas, readers and typed ingest of the four raw tables."""

from airshed.sources.tables import (
    RAW_SCHEMAS,
    TABLES,
    load_tables,
    read_raw,
    register_tables,
)

__all__ = ["RAW_SCHEMAS", "TABLES", "load_tables", "read_raw", "register_tables"]
