"""Word counts over text lines: tokenising, totals, running counts and substring filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import contains, nonword_tokens, space_tokens
from .ordered import position_in_key

TOKENIZERS = {"space": space_tokens, "nonword": nonword_tokens}


def tokenize(df: DataFrame, text: str = "value", how: str = "space", keep: tuple[str, ...] = (), word: str = "word", with_position: bool = False) -> DataFrame:
    """One row per token of ``text``; ``pos`` (1-based, within the line) when ``with_position``."""
    tokens = TOKENIZERS[how](text)
    if with_position:
        return df.select(*keep, F.posexplode(tokens).alias("_pos", word)).select(
            *keep, (F.col("_pos") + 1).cast("int").alias("pos"), word
        )
    return df.select(*keep, F.explode(tokens).alias(word))


def word_count(df: DataFrame, text: str = "value", how: str = "space", word: str = "word", count_name: str = "cnt") -> DataFrame:
    """Occurrences per distinct token; combined map-side, so frequent words cost one partial row per task."""
    return tokenize(df, text, how, word=word).groupBy(word).agg(F.count(F.lit(1)).alias(count_name))


def running_word_count(df: DataFrame, text: str = "value", order: str = "line_no", how: str = "nonword", word: str = "word", count_name: str = "cnt") -> DataFrame:
    """For every token, the count of that word so far (earlier lines, then this line up to the token).

    Uses the skew-safe ordered scan keyed by word, so a word holding a large
    share of all tokens is still numbered in parallel ranges of lines.
    """
    tokens = tokenize(df, text, how, keep=(order,), word=word, with_position=True)
    counted = position_in_key(tokens, [word], [order, "pos"], name=count_name)
    return counted.select(order, "pos", word, F.col(count_name).cast("long").alias(count_name))


def lines_containing(df: DataFrame, needle: str, text: str = "value") -> DataFrame:
    """Lines whose text contains ``needle`` (case-sensitive, anywhere, also inside words)."""
    if not needle:
        raise ValueError("needle must be a non-empty string")
    return df.where(contains(text, needle))
