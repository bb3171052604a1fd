"""Readers and writers: raw CSV batches, Parquet tables and the catalog."""
