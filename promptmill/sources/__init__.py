"""Log ingestion, table storage and publishing."""
