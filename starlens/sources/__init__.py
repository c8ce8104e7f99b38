"""Readers and writers for the star-schema tables."""
