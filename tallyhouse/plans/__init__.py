"""The warehouse's jobs.

A job takes a session and the folder of raw inputs, and returns a DataFrame. One that stores
something also takes a `warehouse`; without it, it works in a fresh scratch warehouse. Beside each
module, `<module>_sql.py` states the same results in DuckDB's SQL, for the tests to compare with.
"""
