"""Jobs that read input tables from ``data_dir``, compose operators, and return a DataFrame.

Jobs that write output take an ``output_dir``, which defaults to a new directory in the shared scratch space.
Each job module has a companion ``_sql`` module with equivalent DuckDB queries, which the tests use as a reference.
"""
