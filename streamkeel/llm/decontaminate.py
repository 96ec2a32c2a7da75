"""Find documents that contain benchmark items, whole or reordered, by greedy string tiling."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BLOCK_CHARS = 1 << 24
_WORD = re.compile(r"\w+")


def tokens(text: str | None) -> list[str]:
    """Words in small letters; punctuation and white space don't count."""
    return _WORD.findall((text or "").lower())


def rolling_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of ``length`` word numbers, modulo 2**64.

    Each is the difference of two running sums, divided by the power at which
    the run starts, so the work doesn't depend on ``length``.
    """
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    powers, inverses = (np.full(len(words), x) for x in (BASE, INVERSE))
    powers[0] = inverses[0] = 1
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * np.cumprod(powers), out=sums[1:])
    return (sums[length:] - sums[:n]) * np.cumprod(inverses[:n])


def longest_run(mask: np.ndarray) -> int:
    """The length of the longest stretch of true values."""
    changes = np.flatnonzero(np.diff(np.r_[False, mask, False]))
    return int((changes[1::2] - changes[::2]).max(initial=0))


def shared_stretches(text: np.ndarray, item: np.ndarray, min_words: int) -> np.ndarray:
    """The words of ``text`` in runs of ``min_words`` words that ``item`` has too, a zero after each stretch."""
    edges = np.zeros(len(text) + 2, np.int64)
    at = np.flatnonzero(np.isin(rolling_hashes(text, min_words), rolling_hashes(item, min_words)))
    np.add.at(edges, at, 1)
    np.add.at(edges, at + min_words, -1)
    inside = np.cumsum(edges)[:-1] > 0
    return np.where(inside, np.r_[text, np.uint64(0)], np.uint64(0))[inside | np.r_[False, inside[:-1]]]


def tile(text: np.ndarray, item: np.ndarray, min_words: int) -> np.ndarray:
    """Which words of ``item`` are covered by tiles: runs that ``text`` has too, longest first, none overlapping.

    Runs of falling length are matched by their rolling hash and then word by
    word.  A word of either side belongs to one tile at most.  Words are
    numbered from 1; zeros in ``text`` match nothing.
    """
    text = shared_stretches(text, item, min_words)
    used, covered = text == 0, np.zeros(len(item), bool)
    length = min(longest_run(~used), len(item))
    while length >= min_words:
        in_text = defaultdict(list)
        wanted = rolling_hashes(item, length)
        hashes = rolling_hashes(text, length)
        for at in np.flatnonzero(np.isin(hashes, wanted)).tolist():
            in_text[int(hashes[at])].append(at)
        for at, h in enumerate(wanted.tolist() if in_text else ()):
            if covered[at : at + length].any():
                continue
            for start in in_text.get(h, ()):
                if not used[start : start + length].any() and (text[start : start + length] == item[at : at + length]).all():
                    used[start : start + length] = covered[at : at + length] = True
                    break
        length = min(length - 1, longest_run(~covered)) if in_text else length - 1
    return covered


class Items:
    """A block of benchmark items with an index of their seeds, the runs of ``min_words`` words."""

    def __init__(self, rows: list[tuple[object, str]], min_words: int):
        self.min_words, self.numbers = min_words, {}
        self.items = []
        seeds: dict[int, set[int]] = defaultdict(set)
        for at, (item_id, text) in enumerate(rows):
            words = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in tokens(text)], np.uint64)
            self.items.append((item_id, words))
            for h in rolling_hashes(words, min(min_words, max(1, len(words)))).tolist():
                seeds[h].add(at)
        self.seeds = dict(seeds)
        self.hashes = np.sort(np.fromiter(self.seeds, np.uint64, len(self.seeds)))
        self.short = sorted({len(w) for _, w in self.items if 0 < len(w) < min_words})

    def matches(self, text: str | None, min_coverage: float) -> list[tuple[object, float]]:
        """Items that share a seed with the text and are covered by it, with the share of their words covered."""
        found = tokens(text)
        words = np.fromiter(map(self.numbers.get, found, repeat(0)), np.uint64, len(found))
        shared: set[int] = set()
        for length in (*self.short, self.min_words):
            hashes = rolling_hashes(words, length)
            near = self.hashes[np.searchsorted(self.hashes[:-1], hashes)] if len(self.hashes) else hashes[:0]
            for h in set(hashes[near == hashes].tolist()) if len(near) else ():
                shared |= self.seeds[h]
        found = []
        for at in sorted(shared):
            item_id, item = self.items[at]
            coverage = tile(words, item, min(self.min_words, len(item))).mean()
            if coverage >= min_coverage:
                found.append((item_id, float(coverage)))
        return found


def item_blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[object, str]]]:
    """The items with any word, in blocks of at most ``BLOCK_CHARS`` characters, or one item if that is longer."""
    block: list[tuple[object, str]] = []
    chars = 0
    for item_id, text in benchmark.select(item_col, text_col).toLocalIterator():
        if not tokens(text):
            continue
        if block and chars + len(text) > BLOCK_CHARS:
            yield block
            block, chars = [], 0
        block.append((item_id, text))
        chars += len(text)
    yield block


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    min_words: int = 5,
    min_coverage: float = 0.6,
) -> DataFrame:
    """``docs`` with ``leaks`` added: an array of ``(item_id, coverage)``, empty for a clean document.

    A document leaks an item if tiles of at least ``min_words`` words cover
    ``min_coverage`` of the item's words, in whatever order they stand.  An
    item with fewer words must occur whole.  Items are the stated queries: they
    are sent to the tasks in blocks of bounded size, and each block adds one
    pass over a document's words.  Null and empty texts on either side leak
    nothing.  Repeated items are reported each.
    """
    spark = docs.sparkSession
    item_type = benchmark.schema[item_col].dataType.simpleString()
    arrow_type = pa.list_(pa.struct([
        ("item_id", benchmark.select(item_col).limit(0).toArrow().schema.field(0).type), ("coverage", pa.float64())
    ]))
    sent = [spark.sparkContext.broadcast(b) for b in item_blocks(benchmark, item_col, "text")]

    def leaks_of(block):
        @F.arrow_udf(f"array<struct<item_id:{item_type},coverage:double>>")
        def leaks(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            items = Items(block.value, min_words)
            for text in texts:
                found = (items.matches(t.as_py(), min_coverage) for t in text)
                yield pa.array([[{"item_id": i, "coverage": c} for i, c in f] for f in found], arrow_type)

        return leaks(F.col(text_col))

    return docs.withColumn("leaks", F.concat(*map(leaks_of, sent)))
