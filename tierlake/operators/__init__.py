"""DataFrame-to-DataFrame operators: cleaning, dedup, joins, aggregates, reports."""
