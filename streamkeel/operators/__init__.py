"""DataFrame operators of the sensor and word-count jobs.

Every operator takes and returns a DataFrame, names its key, order, time and
value columns as arguments, and composes with ``DataFrame.transform``.
"""
