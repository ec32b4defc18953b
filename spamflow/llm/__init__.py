"""Operators that prepare web-scale text as training data for language models."""
