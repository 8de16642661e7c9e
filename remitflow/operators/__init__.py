"""Reusable DataFrame transformations: parsers and general-purpose operators that handle data skew."""
