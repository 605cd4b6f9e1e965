"""Fitted models as tables: construction, text serialization, parsing and distribution to executors."""
