"""Reusable DataFrame operators: de-duplication, hot-key-safe sessions and row numbers, similarity joins, writers and user-code hooks."""
