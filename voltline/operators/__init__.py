"""Reusable DataFrame operators: nested data, keys, upsert, geometry, history."""
