"""Readers for the feed's tables and landed files, batch and streaming."""
