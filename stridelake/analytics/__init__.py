"""Reports on the stored tables.

Each report is a function that takes DataFrames and returns a DataFrame. Its ``query_`` wrapper runs
it against a store. Where present, a ``.sql`` file of the same name provides a reference
implementation in plain DuckDB SQL for the tests to compare against.
"""
