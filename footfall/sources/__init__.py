"""Readers and writers for text files, Parquet tables, quarantine tables, reports and persisted state."""
