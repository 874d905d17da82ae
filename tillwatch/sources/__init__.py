"""Schemas, readers, writers and incrementally maintained tables."""
