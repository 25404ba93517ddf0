"""Operators for preparing language-model training data: cleaning, deduplicating, searching and formatting text."""
