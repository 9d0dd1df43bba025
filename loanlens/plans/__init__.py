"""Predefined queries: functions of ``(spark, data_dir)`` over an export of the credit database.

Queries that write data use a scratch store linked to the export, so the export is never modified.
Each query has a companion ``_SQL`` constant with a reference implementation in plain DuckDB SQL,
which is not optimized for scale. The tests compare the two results.
"""
