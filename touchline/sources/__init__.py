"""Sources and sinks: CSV ingest, layered tables, reject quarantine, SQL views."""

from touchline.sources.tables import (
    TableStore,
    checkpoint_dir,
    source_table,
    warehouse_for,
)

__all__ = ["TableStore", "checkpoint_dir", "source_table", "warehouse_for"]
