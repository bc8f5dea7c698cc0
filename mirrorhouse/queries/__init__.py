"""The library's jobs, configured for a campus database and its warehouse.

Every query takes ``(spark, data_dir)`` and returns a DataFrame; ``campus`` describes the tables in ``data_dir``.
Queries that write data use a new warehouse under the session's shared folder, so their input is never
modified. Each module has a companion ``*_sql`` module with equivalent plain SQL for DuckDB.
"""
