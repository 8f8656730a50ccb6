"""The movie catalogue: ingestion, cleaning, profiling and reports."""
