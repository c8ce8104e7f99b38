"""Reusable DataFrame operators: dimension lookups, copy numbering, hash sampling."""
