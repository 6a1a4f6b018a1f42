"""Table-level queries: each reads the named tables under a root folder and returns a DataFrame.

Every function here takes ``(spark, root)`` plus keyword parameters with defaults, composes
the operators of :mod:`clickflow.operators` and stays lazy, so Catalyst plans the whole query.
"""
