"""The top rows of each group, and the words that rank first by count or by how they set a file apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .words import tokenize


def top_rows(df: DataFrame, group: str, by: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """Each group's first ``k`` rows in the order ``by``, numbered from 1.

    Spark cuts every task's rows to ``k`` per group before they are exchanged.
    """
    return df.withColumn(rank, F.row_number().over(Window.partitionBy(group).orderBy(*by))).where(F.col(rank) <= k)


def top_words(df: DataFrame, group: str, text: str = "value", k: int = 10) -> DataFrame:
    """Per group, its ``k`` most frequent words of [A-Za-z0-9_]; equal counts rank by word."""
    counts = tokenize(df, text, "nonword", keep=(group,)).where("word <> ''").groupBy(group, "word").agg(F.count(F.lit(1)).alias("cnt"))
    return top_rows(counts, group, [F.desc("cnt"), F.asc("word")], k)


def keywords(df: DataFrame, group: str = "file", text: str = "value", k: int = 10) -> DataFrame:
    """Per group, the ``k`` words with the highest count times log(all groups / groups with the word).

    The case of A to Z doesn't matter.  Groups without words count among all
    groups and give no rows.
    """
    words = tokenize(df, text, "nonword", keep=(group,)).where("word <> ''").select(group, F.lower("word").alias("word"))
    counts = words.groupBy(group, "word").agg(F.count(F.lit(1)).alias("cnt"))
    # reads cnt as the join does, so that both use one shuffle of the counts
    spread = counts.groupBy("word").agg(F.count_if(F.col("cnt") > 0).alias("files"))
    everything = df.select(group).distinct().agg(F.count(F.lit(1)).alias("_all"))  # one row
    score = F.round(F.col("cnt") * F.log(F.col("_all") / F.col("files")), 6)
    scored = counts.join(spread, "word").crossJoin(F.broadcast(everything)).withColumn("score", score)
    return top_rows(scored, group, [F.desc("score"), F.desc("cnt"), F.asc("word")], k).select(group, "rank", "word", "cnt", "files", "score")
