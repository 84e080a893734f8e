"""Readers and writers for Parquet tables, CSV files, sales feed files and saved models."""
