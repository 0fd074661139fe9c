"""Readers and writers for TSV files, Parquet tables and versioned result tables."""
