"""Analyses that take and return DataFrames.

Operators do not modify the session configuration. Intermediate results are materialized in the
shared directory described in :mod:`tillwatch.workspace`.
"""
