"""Reuse of large column expressions within one Spark application.

Building a big expression tree from Python costs one call into the JVM per
function, which adds up to about a second for the time parser. The trees
are unresolved and carry no data, so they are built once per SparkContext
and shared by every query of the application.
"""

from __future__ import annotations

import functools

from pyspark import SparkContext


def _context_key() -> int:
    sc = SparkContext._active_spark_context
    return 0 if sc is None else id(sc._jsc)


def per_context(fn):
    """Memoize ``fn(*hashable_args)`` for the active SparkContext."""
    cache: dict = {}

    @functools.wraps(fn)
    def wrapper(*args):
        key = (_context_key(), args)
        if key not in cache:
            cache[key] = fn(*args)
        return cache[key]

    return wrapper
