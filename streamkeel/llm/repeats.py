"""Remove passages that occur earlier in the corpus: runs of at least a window of equal words.

Windows are searched by doubling lengths.  A window can only repeat if every
shorter run in it repeats, so first runs of half the length are counted, and
just the windows whose run occurs again are compared whole.  Of the runs in a
window, only the one with the smallest hash is counted (its anchor): equal
windows have equal anchors, and neighbouring windows mostly share theirs.

The texts are stored once in buckets by id.  Each later step joins what it
found to them, and only that side moves.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkeel.llm.decontaminate import rolling_hashes
from streamkeel.session import checkpoint_root, stored

#: Stands for a missing id.
NO_ID = -(1 << 63)

_random = np.random.default_rng(20)
_BYTE = _random.integers(1, 1 << 63, 256, np.uint64)
_BYTE[[9, 10, 11, 12, 13, 32]] = 0  # white space ends a word
_PLACE = _random.integers(1, 1 << 63, 1 << 12, np.uint64) | np.uint64(1)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word; words are runs of bytes other than ASCII white space."""
    raw = np.frombuffer(text, np.uint8)
    value = _BYTE[raw]
    inside = value != 0
    starts = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, np.diff(np.r_[starts, len(raw)]))
    hashes = np.add.reduceat(value[starts[0] :] * _PLACE[place % len(_PLACE)], starts - starts[0])
    for i in np.flatnonzero(np.add.reduceat(inside[starts[0] :], starts - starts[0], dtype=np.int64) > len(_PLACE)):
        word = text[starts[i] :].split(None, 1)[0]
        hashes[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    hashes ^= hashes >> np.uint64(29)
    return hashes * np.uint64(0xBF58476D1CE4E5B9)


def anchors(words: np.ndarray, window: int, length: int) -> np.ndarray:
    """For each window, the hash of its anchor: the smallest of the hashes of its runs of ``length`` words."""
    if len(words) < window:
        return np.zeros(0, np.uint64)
    return np.lib.stride_tricks.sliding_window_view(rolling_hashes(words, length), window - length + 1).min(axis=1)


def _alive(words: np.ndarray, window: int, length: int, repeated: np.ndarray | None) -> np.ndarray:
    """Which windows survive: those whose anchor of the last length is repeated; at first all."""
    if repeated is None:
        return np.ones(max(0, len(words) - window + 1), bool)
    return np.isin(anchors(words, window, length), repeated)


def _by_id(docs: DataFrame) -> DataFrame:
    """``docs`` stored in buckets by ``id``, as many as the session's shuffle partitions."""
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    table = f"texts_{uuid.uuid4().hex}"
    writer = docs.repartition(buckets, "id").write.bucketBy(buckets, "id").option("compression", "zstd")
    writer.option("path", f"{checkpoint_root(docs.sparkSession).rstrip('/')}/{table}").saveAsTable(table)
    return docs.sparkSession.table(table)


def _joined(docs: DataFrame, side: DataFrame, how: str) -> DataFrame:
    """``docs``, stored by id, with the columns of ``side``: each bucket meets a hash table of its share of ``side``."""
    return docs.join(side.hint("shuffle_hash"), "id", how)


def _int64(column: pa.Array) -> Iterator[np.ndarray | None]:
    return (x.values.to_numpy(zero_copy_only=False) if x.is_valid else None for x in column)


def repeated_windows(docs: DataFrame, window: int, first_length: int) -> DataFrame:
    """``(id, gone)``: per document, which words lie in windows whose words also begin earlier, as packed bits.

    ``docs`` has ``id`` (long) and ``text`` (binary).
    """
    alive, length, last = docs.withColumn("repeated", F.lit(None).cast("array<long>")), first_length, first_length
    while length < window:

        def runs(batches: Iterator[pa.RecordBatch], length=length, last=last) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, found, counts = [], [], []
                for i, text, repeated in zip(batch["id"], batch["text"], _int64(batch["repeated"])):
                    words = word_hashes(text.as_py())
                    kept = _alive(words, window, last, None if repeated is None else repeated.view(np.uint64))
                    at = np.flatnonzero(kept)
                    if len(at):
                        runs = np.lib.stride_tricks.sliding_window_view(rolling_hashes(words, length), window - length + 1)
                        places = np.unique(at + runs[at].argmin(axis=1))
                        hashes, n = np.unique(rolling_hashes(words, length)[places], return_counts=True)
                        ids.append(pa.repeat(i, len(hashes)))
                        found.append(hashes.view(np.int64))
                        counts.append(n)
                if ids:
                    yield pa.RecordBatch.from_arrays(
                        [pa.concat_arrays(ids), pa.array(np.concatenate(found)), pa.array(np.concatenate(counts))],
                        ["id", "run", "n"],
                    )

        runs_of = alive.mapInArrow(runs, "id long, run long, n long")
        again = stored(runs_of.groupBy("run").agg(F.sum("n").alias("n")).where("n > 1").select("run"), "runs")
        repeated = stored(
            runs_of.join(again, "run", "left_semi").groupBy("id").agg(F.collect_list("run").alias("repeated")), "alive"
        )
        alive = _joined(docs, repeated, "inner")
        last, length = length, 2 * length

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text, repeated in zip(batch["id"], batch["text"], _int64(batch["repeated"])):
                words = word_hashes(text.as_py())
                at = np.flatnonzero(_alive(words, window, last, None if repeated is None else repeated.view(np.uint64)))
                if len(at):
                    hashes = rolling_hashes(words, window)[at].view(np.int64)
                    checks = rolling_hashes(words ^ (words >> np.uint64(31)) * _PLACE[0], window)[at] >> np.uint64(32)
                    again = np.ones(len(at), bool)
                    again[np.unique(hashes, return_index=True)[1]] = False
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(i, len(at)), pa.array(at.astype(np.int32)), pa.array(hashes), pa.array(checks.astype(np.uint32).view(np.int32)), pa.array(again)],
                        ["id", "start", "window", "check", "again"],
                    )

    @F.arrow_udf("binary")
    def covered(starts: pa.Array) -> pa.Array:
        out = []
        for at in _int64(starts):
            edges = np.zeros(at.max() + window + 1, np.int32)
            np.add.at(edges, at, 1)
            np.add.at(edges, at + window, -1)
            out.append(zlib.compress(np.packbits(np.cumsum(edges)[:-1] > 0).tobytes()))
        return pa.array(out, pa.binary())

    found = stored(alive.mapInArrow(windows, "id long, start int, window long, check int, again boolean"), "windows")
    shared = found.where("not again").groupBy("window", "check").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    first = stored(shared.where("n > 1").drop("n"), "first")
    later = found.where("not again").join(first, ["window", "check"]).where("id > first").select("id", "start")
    starts = later.union(found.where("again").select("id", "start")).groupBy("id").agg(F.collect_list("start").alias("starts"))
    return starts.select("id", covered("starts").alias("gone"))


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20, first_length: int = 10
) -> DataFrame:
    """``(<id_col>, kept, n_words, n_removed)``: texts without the words of windows that also start earlier.

    Earlier is in a document with a smaller id, or further up in the same one;
    windows are judged on the input, not on what is left of it.  ``kept`` has
    the other words joined by one space.  ``window`` should be ``first_length``
    times a power of two.  Null and empty texts have no words.  Rows that
    repeat an id are versions of one document: a word's place is removed from
    all of them, or from none.  Rows without an id form one such document,
    which comes before all others.  Equality is judged by 96 bits of hashes.

    Exact copies of a whole text need no search: all words go if there are
    enough for one window.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = _by_id(docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), text.alias("text")))
    texts = rows.select("id", F.sha2("text", 256).alias("content"))
    firsts = stored(texts.groupBy("content").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"), "copied")
    copies = stored(
        texts.join(firsts, "content").where("id > first").select("id", F.lit(b"").alias("gone")).distinct(), "copies"
    )
    originals = _joined(rows, copies, "left_anti")
    gone = stored(repeated_windows(originals, window, first_length).union(copies), "gone")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for text, gone in zip(batch["text"], batch["gone"].to_pylist()):
                words = text.as_py().split()
                n_words.append(len(words))
                if gone == b"":  # a copy
                    words = [] if len(words) >= window else words
                elif gone is not None:
                    bits = np.unpackbits(np.frombuffer(zlib.decompress(gone), np.uint8)).tolist()
                    words = [w for w, bit in zip_longest(words, bits[: len(words)]) if not bit]
                kept.append(b" ".join(words))
                n_removed.append(n_words[-1] - len(words))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(kept, pa.binary()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                ["id", "kept", "n_words", "n_removed"],
            )

    done = _joined(rows, gone, "left").mapInArrow(cut, "id long, kept binary, n_words long, n_removed long")
    return done.select(F.nullif("id", F.lit(NO_ID)).alias(id_col), F.col("kept").cast("string").alias("kept"), "n_words", "n_removed")
