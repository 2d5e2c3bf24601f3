"""Operators for preparing language-model training text: rules, scoring, deduplication, packing and archives."""
