"""tierlake: a layered e-commerce data lake on Spark.

Raw CSV batches become typed, validated, deduplicated and masked processed
tables from declared table contracts; those are joined and aggregated into
curated customer, order and monthly sales tables; reports cover quality,
freshness and volume. Grants shape what each role sees, retention filters
age out old batches, and Structured Streaming jobs refresh the lake on file
arrival and watch job events.
"""

__version__ = "0.1.0"
