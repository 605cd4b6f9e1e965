"""Readers with explicit schemas, and parsers that tag each invalid line with a rejection reason."""
