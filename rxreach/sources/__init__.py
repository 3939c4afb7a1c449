"""Readers and writers for Parquet tables, raw extract files and CSV exchange files."""
