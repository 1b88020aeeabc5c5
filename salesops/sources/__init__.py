"""Input tables: declared schemas, readers, replay removal and key checks; `sinks` writes results."""

from salesops.sources.schemas import KEYS, SCHEMAS
from salesops.sources.tables import (KeyViolation, SchemaError, distinct_changes, distinct_rows,
                                     distinct_tasks, load, read_table, require_unique_key,
                                     table_path)

__all__ = ["KEYS", "SCHEMAS", "KeyViolation", "SchemaError", "distinct_changes", "distinct_rows",
           "distinct_tasks", "load", "read_table", "require_unique_key", "table_path"]
