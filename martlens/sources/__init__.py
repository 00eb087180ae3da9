"""Raw inputs: declared schemas, readers, staging and profiling."""

from martlens.sources.raw import RAW_SCHEMAS, RAW_TABLES, Shop, read_raw

__all__ = ["RAW_SCHEMAS", "RAW_TABLES", "Shop", "read_raw"]
