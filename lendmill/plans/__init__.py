"""Named queries over a data directory containing the lender's six tables (see ``tables``).

Every query is a function of ``(spark, data_dir)``. Queries that run a batch or streaming job write to a scratch
directory and return the stored output; the data directory is never modified. Where a result can be expressed in
plain SQL, a ``<QUERY>_SQL`` constant holds the DuckDB reference query that the tests compare against.
"""
