"""Batch jobs that read from input paths and write to output paths.

Every job is safe to rerun after a failure and returns a DataFrame that reads its output. Its
parameters and the first line of its docstring define its CLI command; see :mod:`tillwatch.cli`.
"""
