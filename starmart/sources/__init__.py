"""Sources and sinks: landed tables, CSV ingest, and warehouse table writes."""

from starmart.sources.staging import Staging, conform, read_feed, read_landed, read_staging
from starmart.sources.tables import checkpoint_dir, new_output_root, read_table, write_table

__all__ = ["Staging", "checkpoint_dir", "conform", "new_output_root", "read_feed", "read_landed",
           "read_staging", "read_table", "write_table"]
