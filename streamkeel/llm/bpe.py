"""Byte-level BPE token ids of whole texts, encoding each distinct word of the corpus about once.

The split pattern cuts a text into words that BPE merges never cross, so equal
words have equal ids.  Documents are taken in blocks.  Each block's distinct
words are dealt to word groups by hash, encoded there, and sent back to their
block, where the ids are put in the words' places.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_CHARS = 1 << 25
KNOWN_WORDS = 1 << 18
DOCUMENTS_AT_ONCE = 256
# A row has one block's words of one word group, and later their ids, or the word numbers of some of its documents.
_ROWS = "block long, group int, is_document boolean, ids array<{id}>, words array<long>, data binary"


def load_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file: per line, a token's bytes in base64 and its rank, which is its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _pack(words: list[bytes]) -> bytes:
    """Byte strings as one compressed value: their count, their lengths, their bytes."""
    lengths = np.array([len(words), *map(len, words)], np.uint32)
    return zlib.compress(lengths.tobytes() + b"".join(words), 1)


def _unpack(data: bytes) -> list[bytes]:
    raw = zlib.decompress(data)
    n = int(np.frombuffer(raw, np.uint32, 1)[0])
    ends = np.cumsum(np.frombuffer(raw, np.uint32, n, 4), dtype=np.int64) + 4 * (n + 1)
    return [raw[s:e] for s, e in zip([4 * (n + 1), *ends.tolist()], ends.tolist())]


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, ids, n_tokens)`` per document: ids are little-endian unsigned 32-bit integers in one binary.

    Equals encoding each text whole, without special tokens.  Null texts count
    as empty and have no ids.  Repeated and null document ids are kept apart by
    their rows.  The blocks follow the order of the input's partitions, so
    ``docs`` should read stored files, which a lost task reads again alike.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    schema = pa.schema([
        ("block", pa.int64()), ("group", pa.int32()), ("is_document", pa.bool_()),
        ("ids", pa.list_(docs.select(id_col).limit(0).toArrow().schema.field(0).type)), ("words", pa.list_(pa.int64())),
        ("data", pa.binary()),
    ])
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sent = spark.sparkContext.broadcast(ranks)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex
        import zstandard
        from pyspark import TaskContext

        pattern = regex.compile(PATTERN)
        block = TaskContext.get().partitionId() << 32
        numbers: dict[str, int] = {}
        held: list[tuple[list, list[np.ndarray]]] = []
        chars = 0

        def rows(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in found], schema)

        def words() -> pa.RecordBatch:
            parts: list[list[bytes]] = [[] for _ in range(groups)]
            at: list[list[int]] = [[] for _ in range(groups)]
            for word, number in numbers.items():
                raw = word.encode()
                group = zlib.crc32(raw) % groups
                parts[group].append(raw)
                at[group].append(number)
            return rows([
                (block, g, False, None, None, _pack([np.array(at[g], np.uint32).tobytes(), *parts[g]]))
                for g in range(groups) if parts[g]
            ])

        def documents() -> Iterator[pa.RecordBatch]:
            # the most frequent words get the smallest numbers, which compress best
            every = np.concatenate([places for _, found in held for places in found])
            rank = np.empty(len(numbers), np.uint32)
            rank[np.argsort(-np.bincount(every, minlength=len(numbers)), kind="stable")] = np.arange(len(numbers))
            numbers.update(zip(numbers, rank.tolist()))
            for ids, found in held:
                # the low and high bytes apart compress better
                data = rank[np.concatenate(found)].view(np.uint8).reshape(-1, 4).T.tobytes()
                yield rows([(block, block % groups, True, ids, [len(f) for f in found], zstandard.compress(data, 1))])

        for batch in batches:
            for start in range(0, len(batch), DOCUMENTS_AT_ONCE):
                part, places = batch.slice(start, DOCUMENTS_AT_ONCE), []
                for raw in part["text"]:
                    text = (raw.as_py() or b"").decode("utf-8", "replace")
                    places.append(np.array([numbers.setdefault(w, len(numbers)) for w in pattern.findall(text)], np.uint32))
                    chars += len(text)
                held.append((part["id"].to_pylist(), places))
                if chars >= BLOCK_CHARS:
                    yield from documents()
                    yield words()
                    numbers.clear()
                    held.clear()
                    block, chars = block + 1, 0
        if held:
            yield from documents()
            yield words()

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        bpe = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=sent.value, special_tokens={})
        known: dict[bytes, bytes] = {}
        for batch in batches:
            data = []
            for is_document, packed in zip(batch["is_document"].to_pylist(), batch["data"]):
                if is_document:
                    data.append(packed.as_py())
                    continue
                numbers, *found = _unpack(packed.as_py())
                if len(known) > KNOWN_WORDS:
                    known.clear()
                for word in found:
                    if word not in known:
                        known[word] = np.array(bpe.encode_ordinary(word.decode()), np.uint32).tobytes()
                data.append(_pack([numbers, *map(known.__getitem__, found)]))
            yield batch.set_column(5, "data", pa.array(data, pa.binary()))

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        block, table = None, []
        for batch in batches:
            for row_block, is_document, ids, lengths, data in zip(
                *(batch[c].to_pylist() for c in ("block", "is_document", "ids", "words")), batch["data"]
            ):
                if row_block != block:
                    block, table = row_block, []
                if not is_document:
                    numbers, *words = _unpack(data.as_py())
                    places = np.frombuffer(numbers, np.uint32)
                    table += [b""] * (int(places.max()) + 1 - len(table))
                    for place, word in zip(places.tolist(), words):
                        table[place] = word
                    continue
                places = np.frombuffer(zstandard.decompress(data.as_py()), np.uint8).reshape(4, -1).T.copy().view(np.uint32)
                found = map(table.__getitem__, places.ravel().tolist())
                tokens = pa.array([b"".join(islice(found, n)) for n in lengths], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(ids, schema.field("ids").type.value_type), tokens], ["id", "ids"])

    row = _ROWS.format(id=kind)
    return (
        texts.mapInArrow(split, row)
        .repartitionById(groups, F.col("group"))
        .mapInArrow(encode_words, row)
        .repartition(groups, "block")
        .sortWithinPartitions("block", "is_document")  # a block's words come before its documents
        .mapInArrow(assemble, f"id {kind}, ids binary")
        .select(F.col("id").alias(id_col), "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"))
    )


def decoded(spark: SparkSession, ranks: dict[bytes, int], ids: Column) -> Column:
    """The bytes that a binary of token ids stands for; null for null.

    The table of token bytes is as large as the vocabulary, whatever the corpus.
    """
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    sent = spark.sparkContext.broadcast(table)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        token = sent.value.__getitem__
        texts = (x.as_py() for x in ids)
        return pa.array([x if x is None else b"".join(map(token, np.frombuffer(x, "<u4").tolist())) for x in texts], pa.binary())

    return decode(ids)
