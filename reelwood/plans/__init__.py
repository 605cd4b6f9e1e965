"""Batch jobs.

Every job is a function ``job(spark, tables, ...)`` that returns its result as a DataFrame.
``tables`` is the input table directory. Jobs that write also take their own ``output`` directory,
which defaults to a scratch directory. Where supported, ``files`` specifies text files to read instead
of a table of lines, and ``models`` and ``profiles`` are the model store and profile store paths.

Each ``*_sql`` module holds plain SQL reference queries that the tests compare its sibling's results against.
"""
