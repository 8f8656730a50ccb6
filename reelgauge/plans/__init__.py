"""Batch jobs, one package per domain.

Each package's modules define DataFrame transformations. Its `queries` module applies them to the
tables in a data directory as `query(spark, data_dir)`. Queries that write output also accept an
`output_dir`, which defaults to the run's scratch space. Its `duckdb_sql` module provides
equivalent reference SQL, which the tests run on an independent engine.
"""
