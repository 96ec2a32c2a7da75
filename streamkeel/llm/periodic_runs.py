"""Periodic runs in texts: stretches that repeat the same few or many words over and over.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are
equal) of at least ``max(min_words, 2 * q)`` words that no neighbouring word
extends.  Texts are read once from left to right.  At each word its earlier
occurrences, seen as lags, lengthen the matches that are open on those lags; a
match that ends long enough gives its run at once.

Most lags can't lead to a run, since a run of period ``q`` needs ``q`` equal words
in a row.  So an earlier occurrence opens a match only if about that many words
after both places are equal too, which keeps the work near the text's length
even for a text of one word repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BYTES_AT_ONCE = 1 << 20
# The shortest match that opens a lag below 8. Any run of such a lag has 6 matching words if runs have 12 words.
SHORT_MATCH = 4
LEAST_WORDS = SHORT_MATCH + 7


def _openings(x: np.ndarray) -> np.ndarray:
    """Places and lags, as rows in reading order, at which matches open that may give a run.

    Windows of 4, 8, 16, ... words are numbered by doubling, and only those that
    occur again are kept.  Windows of ``w`` words serve the lags from ``w`` up to
    ``2 * w``.  Inside a stretch of short period a window recurs at every period;
    there a match can only open where one of its two places is the window's
    first in the stretch, so only pairs with such a place are looked up.
    """
    n, size = len(x), 1
    at, name = np.arange(n), x
    found = [np.zeros((0, 2), np.int64)]
    while len(at):
        names = np.full(n + size, -1)
        names[at] = name
        after = names[at + size]
        _, name, times = np.unique(np.where(after < 0, -1 - at, name * n + after), return_inverse=True, return_counts=True)
        again = times[name] > 1
        at, name, size = at[again], name[again], 2 * size
        if size < SHORT_MATCH or not len(at):
            continue
        low, high = (1, 2 * size) if size == SHORT_MATCH else (size, 2 * size)
        # keys of different windows lie too far apart to be taken for a lag
        keys = np.sort(name * (4 * n) + at)
        firsts = keys[np.diff(keys, prepend=-4 * n) > size // 2]
        for shift, sign in ((1 - high, 1), (low, -1)):
            begin = np.searchsorted(firsts, keys + shift)
            for step in range(3):  # firsts of one window are over size / 2 apart
                other = firsts[np.minimum(begin + step, len(firsts) - 1)]
                lag = (keys - other) * sign
                fits = (begin + step < len(firsts)) & (lag >= low) & (lag < high)
                later = np.maximum(keys, other)[fits] % (4 * n)
                found.append(np.stack([later, lag[fits]], axis=1))
    pairs = np.unique(np.concatenate(found), axis=0)
    later, earlier = pairs[:, 0], pairs[:, 0] - pairs[:, 1]
    return pairs[(earlier == 0) | (x[later - 1] != x[earlier - 1])]


def runs(x: np.ndarray, min_words: int = 12) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` of a number sequence whose last number occurs nowhere else."""
    found: list[tuple[int, int, int]] = []
    open_at: dict[int, list[tuple[int, int]]] = {}
    for place, lag in _openings(x).tolist():
        start = place - lag
        known = open_at.setdefault(start, [])
        if any(lag % period == 0 and end - start > lag for period, end in known):
            continue  # the same stretch, seen at a multiple of its period
        matched, step = 0, 64
        while True:
            differs = x[place + matched : place + matched + step] != x[start + matched : start + matched + step][: len(x) - place - matched]
            first = int(differs.argmax())
            if differs[first]:
                break
            matched, step = matched + len(differs), 2 * step
        matched += first
        if matched >= lag and matched + lag >= min_words:
            known.append((lag, place + matched))
            found.append((start, matched + lag, lag))
    return found


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 12) -> DataFrame:
    """``(<id_col>, runs, collapsed)`` per document.

    ``runs`` lists ``(start, length, period)`` by start, then period; words are
    numbered from 0 and parted by ASCII white space.  ``collapsed`` is the text
    with each run cut to its first period and words joined by one space.  Null
    texts count as empty: no runs, an empty ``collapsed``.  Every row gives one
    row, repeated and null ids too; other columns are not read.
    """
    if min_words < LEAST_WORDS:
        raise ValueError(f"min_words must be {LEAST_WORDS} or more")
    kind = docs.schema[id_col].dataType.simpleString()
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def collapse(texts: list[bytes]) -> tuple[list[list[tuple]], list[bytes]]:
        numbers: dict = {}
        split = [text.split() for text in texts]
        x, begins = [], []
        for t, words in enumerate(split):
            begins.append(len(x))
            x += [numbers.setdefault(w, len(numbers)) for w in words]
            x.append(numbers.setdefault(t, len(numbers)))  # ends every match
        found: list[list[tuple]] = [[] for _ in texts]
        drop = np.zeros(len(x), bool)
        for start, length, period in runs(np.array(x), min_words):
            t = int(np.searchsorted(begins, start, "right")) - 1
            found[t].append((start - begins[t], length, period))
            drop[start + period : start + length] = True
        kept = []
        for words, begin, of_text in zip(split, begins, found):
            if of_text:
                of_text.sort(key=lambda run: (run[0], run[2]))
                words = [w for w, gone in zip(words, drop[begin : begin + len(words)].tolist()) if not gone]
            kept.append(b" ".join(words))
        return found, kept

    def collapse_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            sizes = np.cumsum([len(t) for t in (x.as_py() for x in batch["text"])]) if len(batch) else []
            while start < len(batch):
                done = sizes[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(sizes, done + BYTES_AT_ONCE, "right")))
                part = batch.slice(start, end - start)
                found, kept = collapse(part["text"].to_pylist())
                listed = pa.array([[dict(zip(("start", "length", "period"), r)) for r in of] for of in found], run_type)
                yield pa.RecordBatch.from_arrays([part["id"], listed, pa.array(kept, pa.binary())], ["id", "runs", "collapsed"])
                start = end

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    done = texts.mapInArrow(collapse_all, f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed binary")
    return done.select(F.col("id").alias(id_col), "runs", F.col("collapsed").cast("string").alias("collapsed"))
