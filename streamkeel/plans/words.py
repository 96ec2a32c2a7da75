"""Word-count jobs over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import words
from ..sources import tables

# The substring these tables are filtered on: common enough to keep many lines,
# and found inside longer words ('there') as well.
NEEDLE = "the"


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every space-separated token, case and punctuation kept."""
    return words.word_count(tables.word_lines(spark, data_dir).select("value"), how="space")


def word_totals_nonword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every token when splitting on runs of non-word characters."""
    return words.word_count(tables.word_lines(spark, data_dir).select("value"), how="nonword")


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every token in line order, the running count of that token."""
    lines = tables.word_lines(spark, data_dir).select("line_no", "value")
    return words.running_word_count(lines, order="line_no", how="nonword")


def contains_filter_lines(spark: SparkSession, data_dir: str, needle: str = NEEDLE) -> DataFrame:
    """Lines containing the needle, case-sensitively."""
    lines = tables.word_lines(spark, data_dir).select("line_no", "value")
    return words.lines_containing(lines, needle)


def contains_filter_word_count(spark: SparkSession, data_dir: str, needle: str = NEEDLE) -> DataFrame:
    """Space-token counts over only the lines containing the needle."""
    lines = words.lines_containing(tables.word_lines(spark, data_dir).select("value"), needle)
    return words.word_count(lines, how="space")
