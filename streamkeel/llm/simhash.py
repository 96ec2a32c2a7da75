"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkeel.llm.components import connected_components
from streamkeel.session import stored

HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def simhash(text: bytes, shingle_words: int) -> int:
    """The 64-bit fingerprint of one text.

    Words are runs of non-white bytes, A-Z lower-cased.  A bit is set where it
    is set in over half of the XXH64 hashes of the word shingles, repeats
    counted.  A text with fewer words is one shingle; without words it is zero.
    """
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    last = ends[min(shingle_words, len(words)) - 1 :]
    digest, set_bits = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for at in range(0, len(last), SHINGLES_AT_ONCE):
        part = zip(starts[at:], last[at : at + SHINGLES_AT_ONCE])
        hashes = np.frombuffer(b"".join([digest(joined[s : e - 1], HASH_SEED) for s, e in part]), np.uint8)
        set_bits += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(last)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """``(id, fingerprint)`` with one row per document; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(t.as_py() or b"", shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))], names=["id", "fingerprint"]
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def tile_links(left: np.ndarray, right: np.ndarray | None, radius: int) -> list[tuple[int, int]]:
    """Links between fingerprints at most ``radius`` bits apart, as spanning trees.

    Compares each fingerprint of ``left`` with all of ``right`` (None: with
    ``left`` itself).  One link per group of already linked fingerprints is
    enough to connect them, so a large group of near copies yields about one
    link per member and not one per pair.
    """
    links, within = [], right is None
    right = left if within else right
    group = np.arange(len(right))
    for i, x in enumerate(left):
        near = np.flatnonzero(np.bitwise_count(right ^ x) <= radius)
        if len(near) <= within:
            continue
        groups = group[near]
        if groups.min() == groups.max():
            if not within:
                links.append((x, right[near[0]]))
            continue
        distinct, at = np.unique(groups, return_index=True)
        links += [(x, right[near[j]]) for j, g in zip(at, distinct) if not within or g != group[i]]
        group[np.isin(group, distinct)] = distinct[0]
    return links


class _Band(NamedTuple):
    """Population counts ``low`` to ``high``, whose fingerprints fill ``tiles`` tiles from number ``tile``."""

    low: int
    high: int
    tile: int
    tiles: int


def _bands(counts: list[int], tile_rows: int) -> list[_Band]:
    """Join neighbouring population counts while they fit in one tile; split a larger one over several."""
    bands: list[_Band] = []
    low = rows = 0
    for ones, n in enumerate(counts):
        rows += n
        if ones == len(counts) - 1 or rows + counts[ones + 1] > tile_rows:
            last = bands[-1] if bands else _Band(0, 0, 0, 0)
            bands.append(_Band(low, ones, last.tile + last.tiles, max(1, -(-rows // tile_rows))))
            low, rows = ones + 1, 0
    return bands


def near_links(prints: DataFrame, max_bits: int = 4, tile_rows: int = 1 << 15) -> DataFrame:
    """``(a, b)`` links that connect all distinct fingerprints within ``max_bits`` of each other.

    ``prints`` has one long column ``fingerprint`` of distinct values.  They are
    packed into tiles of about ``tile_rows`` values in the order of their
    population counts.  Tiles are numbered in that order, so the partners that
    a tile must be compared with are a range of numbers; all other tile pairs
    are skipped, as population counts that differ by more than ``max_bits``
    rule a link out.  Each tile pair is one group of two bounded rows.
    """
    spark = prints.sparkSession
    prints = prints.withColumn("ones", F.bit_count("fingerprint"))
    counts = dict(prints.groupBy("ones").count().collect())  # at most 65 rows
    bands = _bands([counts.get(ones, 0) for ones in range(65)], tile_rows)
    # per population count: its band's first tile and tile count, and the ends of its partners' range
    first, tiles, lows, highs = [], [], [], []
    for ones in range(65):
        band = next(b for b in bands if b.low <= ones <= b.high)
        near = [b for b in bands if b.high >= band.low - max_bits and b.low <= band.high + max_bits]
        first.append(band.tile)
        tiles.append(band.tiles)
        lows.append(near[0].tile)
        highs.append(near[-1].tile + near[-1].tiles - 1)

    def of(values: list[int]) -> Column:
        return F.element_at(F.array(*map(F.lit, values)), F.col("ones") + 1)

    packed = (
        prints.withColumn("tile", of(first) + F.pmod(F.xxhash64("fingerprint"), of(tiles)).cast("int"))
        .groupBy("tile")
        .agg(F.collect_list("fingerprint").alias("values"), F.min("ones").alias("ones"))
    )
    as_left = packed.select("values", F.col("tile").alias("left"), F.explode(F.sequence("tile", of(highs))).alias("right"))
    as_right = packed.select(
        "values", F.explode(F.sequence(of(lows), "tile")).alias("left"), F.col("tile").alias("right")
    ).where("left < right")
    pairs = sum(highs[b.low] - t + 1 for b in bands for t in range(b.tile, b.tile + b.tiles))
    tasks = min(pairs, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        sides = table.sort_by([("side", "ascending")])["values"]
        left, *right = (v.values.to_numpy(zero_copy_only=False).view(np.uint64) for v in sides)
        links = np.array(tile_links(left, right[0] if right else None, max_bits), np.uint64).reshape(-1, 2).view(np.int64)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return (
        as_left.withColumn("side", F.lit(0))
        .union(as_right.withColumn("side", F.lit(1)))
        .repartition(tasks, "left", "right")
        .groupBy("left", "right")
        .applyInArrow(compare, "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``(<id_col>, fingerprint, component_id)`` with one row per input
    row: ``component_id`` is the smallest id of the group (ids that are null
    don't count; null if the group has no other).  Equal texts share one
    fingerprint and are compared once.  Null and empty texts have fingerprint
    zero and are linked like any other.  An empty table gives an empty table.
    """
    rows = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct")
    roots = connected_components(near_links(prints.select("fingerprint"), max_bits))
    rooted = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = stored(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "smallest")
    member = stored(rooted.join(smallest, "root").select("fingerprint", "component_id"), "members")
    return rows.join(member, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
