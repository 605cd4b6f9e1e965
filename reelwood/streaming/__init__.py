"""Structured Streaming jobs.

Each job watches a directory for new files, incrementally updates the tables under ``output``, and
returns the resulting state. By default it processes all available files and stops; restarted with
the same ``output``, it resumes from its checkpoint. Late rows are never dropped, and the result is
independent of micro-batch boundaries and restarts.
"""
