"""Ready-made queries with default parameters. Each takes a session and a folder of tables.

Beside a module, `<module>_sql` states the same results in DuckDB SQL, for the tests to compare with.
"""
