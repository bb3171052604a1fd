"""Structured Streaming jobs over storage and job events and raw batches."""
