"""Data sources and sinks: Parquet folders, databases, the catalog, the message log and the store."""
