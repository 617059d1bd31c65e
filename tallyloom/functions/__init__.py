"""Expressions composed of Spark built-ins, independent of the session time zone and ANSI mode.

``text``, ``numbers`` and ``dates`` parse raw strings. They take and return SQL, such as a column
name, for use with ``selectExpr`` or ``expr``: building the few hundred operations that clean a
record as Column objects costs seconds of JVM calls in every job and every micro-batch.
Parsers expect input cleaned by ``normalize_text``. They return null for unparseable values
and never fail a job.

``calendar``, ``measures`` and ``geo`` operate on typed values, and take and return Columns.
"""
