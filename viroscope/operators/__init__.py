"""Reusable DataFrame operators: upserts, surrogate keys, integrity checks, deletes."""
