"""DuckDB SQL reference implementations used to test the relational queries.

Each module mirrors the query module of the same name. The statements favour a direct
implementation over performance, and expect the input tables to be registered as views.
"""
