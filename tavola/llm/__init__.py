"""Operators for preparing training text: deduplication, filtering, language, quality, tokens."""
