"""Table sources: explicit schemas, typed loading and security-log scans."""

from orderflow.sources.tables import RAW_SCHEMAS, read_table
