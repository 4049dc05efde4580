"""Predefined queries over a folder of input tables. Each takes `(spark, data_dir)`.

Queries that write tables use a new warehouse in the shared scratch space. To retain the tables,
call the job in `feedtally.plans`, `feedtally.streaming` or `feedtally.models` with your own
warehouse.

Where a query can be expressed in SQL, `sql/<name>.sql` provides a DuckDB reference implementation
that the tests compare its results against.
"""
