"""Operators that prepare text, page and vector collections for language-model training."""
