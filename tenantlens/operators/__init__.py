"""Reusable DataFrame operators: version histories, temporal joins and incremental loads."""
