"""Bookkeeping business logic, with one package per domain.

In each package, the topic modules build DataFrames from `Books` and `jobs` writes them to tables. `queries`
exposes each result as a function of a session and an input folder, and `steps` does the same for the individual
rules behind a report. `sql` provides independent DuckDB reference implementations of all of them for the tests.
"""
