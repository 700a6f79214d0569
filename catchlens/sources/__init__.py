"""Sources: declared schemas, warehouse readers, lake snapshots and JDBC."""

from catchlens.sources.tables import (
    SchemaMismatchError,
    Warehouse,
    check_schema,
    checked_broadcast,
    clean_measure,
    dimension,
    read_path,
    read_table,
)

__all__ = [
    "SchemaMismatchError",
    "Warehouse",
    "check_schema",
    "checked_broadcast",
    "clean_measure",
    "dimension",
    "read_path",
    "read_table",
]
