"""Raw telemetry ingestion: schema definitions, Parquet tables and CSV exports."""
