"""Operators for preparing training text: formatting, tokens, extraction, filtering, deduplication and packing."""
