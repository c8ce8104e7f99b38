"""Operators for preparing training corpora: search, de-duplication, filtering, mixing, encoding.

Each module holds one operator. Nothing else in the library imports this package.
"""
