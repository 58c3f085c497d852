"""Readers and writers for Parquet tables, capture files, versioned outputs and the catalog."""
