"""Writers for CSV exports, report pages, partitioned tables and tables that support upserts."""
