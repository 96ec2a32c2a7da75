"""Picking a share of rows by hash, alike in every run and for any number of rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_fraction(*cols: Column | str) -> Column:
    """A number from 0 to 1 that the values decide; rows below ``share`` are about that share of all.

    It uses the hash's whole range, so a share of a few in 10^15 still finds its rows.
    """
    return F.xxhash64(*cols).cast("double") / 2.0**64 + 0.5
