"""Token ids in binary files whose document boundaries are Elias-Fano coded.

A file holds the documents of one range of ids, in ascending order.  Names sort
in that order too.  Layout:

``TOKENS02``; 64-bit big-endian: documents, documents without an id (they come
first), token ids, bytes per token id (2 or 4), the smallest document id; then
two Elias-Fano sequences, the document ids less the smallest and the ends of
the documents; then the token ids, little-endian.  Spark's text writer adds a
line break, which readers ignore.
"""

from __future__ import annotations

import json
import string
import struct
import zlib
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MAGIC = b"TOKENS02"
HEAD = ">8s4Qq"
HEAD_BYTES = struct.calcsize(HEAD)
FILE_IDS = 1 << 24
FILE_DOCS = 1 << 20
KNOWN_WORDS = 1 << 19
WORDS_AT_ONCE = 256
#: All ASCII punctuation but the apostrophe, which can belong to a word.
STOPS = string.punctuation.replace("'", "").encode()


class EliasFano:
    """A rising sequence of n numbers below u in about 2 + log2(u / n) bits each, with direct access.

    The low bits of each number are stored as they are.  The high bits are
    ones in a bit string: number i sets bit (high + i).  ``select`` finds the
    i-th one from counts per 64 bytes, which are 32-bit.
    """

    def __init__(self, n: int, low_bits: int, low: bytes, high: bytes):
        self.n, self.low_bits, self.low, self.high = n, low_bits, low, high
        ones = np.bitwise_count(np.frombuffer(high, np.uint8))
        self.before = np.r_[0, np.cumsum(np.add.reduceat(ones, np.arange(0, len(ones), 64), dtype=np.uint32))].astype(np.uint32)

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // max(1, n)).bit_length() - 1)
        low = np.empty((n, low_bits), np.uint8)
        for bit in range(low_bits):
            low[:, bit] = values >> np.uint64(bit) & np.uint64(1)
        high = np.zeros((top >> low_bits) + n + 1, np.uint8)
        high[(values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)] = 1
        return cls(n, low_bits, np.packbits(low).tobytes(), np.packbits(high).tobytes())

    def select(self, i: int) -> int:
        """The i-th number."""
        block = int(np.searchsorted(self.before, i, "right")) - 1
        bits = np.unpackbits(np.frombuffer(self.high[64 * block : 64 * block + 64], np.uint8))
        one = 512 * block + int(np.flatnonzero(bits)[i - int(self.before[block])])
        first = i * self.low_bits
        bits = np.unpackbits(np.frombuffer(self.low[first // 8 : (first + self.low_bits) // 8 + 1], np.uint8))
        low = np.packbits(bits[first % 8 : first % 8 + self.low_bits], bitorder="little")
        return (one - i << self.low_bits) + int.from_bytes(low.tobytes(), "little")

    def values(self) -> np.ndarray:
        """All numbers."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8)))
        low = np.unpackbits(np.frombuffer(self.low, np.uint8), count=self.n * self.low_bits).reshape(self.n, self.low_bits)
        found = (ones - np.arange(self.n)).astype(np.uint64) << np.uint64(self.low_bits)
        for bit in range(self.low_bits):
            found |= low[:, bit].astype(np.uint64) << np.uint64(bit)
        return found

    def to_bytes(self) -> bytes:
        return struct.pack("<4Q", self.n, self.low_bits, len(self.low), len(self.high)) + self.low + self.high

    @classmethod
    def from_bytes(cls, data: bytes, at: int) -> tuple[EliasFano, int]:
        """The sequence stored at a place, and the place after it."""
        n, low_bits, low, high = struct.unpack_from("<4Q", data, at)
        mid = at + 32 + low
        return cls(n, low_bits, data[at + 32 : mid], data[mid : mid + high]), mid + high


def pack_file(doc_ids: list[int | None], tokens: list[bytes], id_bytes: int) -> bytes:
    """One file of the documents' token ids, given as integers of ``id_bytes`` bytes; ``doc_ids`` rise, nulls first."""
    ends = np.array(list(accumulate(len(t) // id_bytes for t in tokens)), np.int64)
    missing = doc_ids.count(None)
    numbers = np.array(doc_ids[missing:], np.int64)
    least = int(numbers[0]) if len(numbers) else 0
    head = struct.pack(HEAD, MAGIC, len(doc_ids), missing, int(ends[-1]) if len(ends) else 0, id_bytes, least)
    above = numbers.view(np.uint64) - np.int64(least).view(np.uint64)
    return b"".join([head, EliasFano.encode(above).to_bytes(), EliasFano.encode(ends).to_bytes(), *tokens])


def unpack_file(data: bytes) -> tuple[list[int | None], EliasFano, np.ndarray]:
    """Document ids, the documents' ends, and all token ids of one file."""
    magic, _, missing, ids, id_bytes, least = struct.unpack_from(HEAD, data)
    if magic != MAGIC:
        raise ValueError("not a token file")
    above, at = EliasFano.from_bytes(data, HEAD_BYTES)
    ends, at = EliasFano.from_bytes(data, at)
    doc_ids = (above.values() + np.int64(least).view(np.uint64)).view(np.int64)
    return [None] * missing + doc_ids.tolist(), ends, np.frombuffer(data, f"<u{id_bytes}", ids, at)


class WordEncoder:
    """Token ids of whole texts by a tokenizer that lower-cases them and cuts them at white space and before stops.

    Each distinct word is encoded once while it is remembered.  Plain ASCII
    words skip the tokenizer's normalising and splitting, which leave them as
    they are, and go to its merges directly; others are encoded many at a time.
    """

    def __init__(self, tokenizer_json: str, id_bytes: int):
        from tokenizers import Tokenizer

        self.tokenizer, self.dtype = Tokenizer.from_str(tokenizer_json), f"<u{id_bytes}"
        self.merges = self.tokenizer.model
        self.stored = [i.to_bytes(id_bytes, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.known: dict[bytes, bytes] = {}

    def _learn_plain(self, words: list[bytes]) -> None:
        tokenize, stored = self.merges.tokenize, self.stored
        self.known.update((w, b"".join([stored[t.id] for t in tokenize(w.decode())])) for w in words)

    def _learn(self, words: list[bytes]) -> None:
        texts = [w.decode("utf-8", "replace") for w in words]
        starts = [0, *accumulate(len(t) + 1 for t in texts)]
        found = self.tokenizer.encode("\n".join(texts), add_special_tokens=False)
        ids = np.array(found.ids, self.dtype)
        at = np.searchsorted([start for start, _ in found.offsets], starts).tolist()
        self.known.update((w, ids[s:e].tobytes()) for w, s, e in zip(words, at, at[1:]))

    @staticmethod
    def _parts(word: bytes) -> tuple[bytes, bytes]:
        """Letters and the stops after them, which the tokenizer parts; capitals don't count for it.

        A capital whose small form has an accent of its own stays with the stops, as the accent does.
        """
        core = word.rstrip(STOPS)
        if core.isalpha() or core.decode("utf-8", "replace").lower().isalpha():
            return core.lower(), word[len(core) :]
        return word, b""

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; Arrow numbers the distinct words and puts their ids in the words' places."""
        words = pc.ascii_split_whitespace(texts.fill_null(b"").view(pa.string()))
        numbered = words.flatten().dictionary_encode()
        distinct = numbered.dictionary.view(pa.binary()).to_pylist()
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        known = self.known
        known[b""] = b""
        new = {w: self._parts(w) for w in distinct if w not in known}
        cores = {part for parts in new.values() for part in parts if part not in known}
        plain = [w for w in cores if w.isalpha()]  # letters beyond ASCII don't count for bytes
        self._learn_plain(plain)
        unknown = sorted(cores.difference(plain))
        for at in range(0, len(unknown), WORDS_AT_ONCE):
            self._learn(unknown[at : at + WORDS_AT_ONCE])
        known.update((w, known[core] + known[stops]) for w, (core, stops) in new.items() if stops or core != w)
        ids = pa.array([known[w] for w in distinct], pa.large_binary()).take(numbered.indices)
        _, places, data = ids.buffers()
        ends = np.frombuffer(places, np.int64, len(ids) + 1)[words.offsets.to_numpy()].tolist()
        joined = memoryview(data or b"")
        return [bytes(joined[s:e]) for s, e in zip(ends, ends[1:])]


def check_tokenizer(tokenizer_json: str) -> None:
    """Refuse a tokenizer that doesn't treat words as :class:`WordEncoder` does."""
    encoder = WordEncoder(tokenizer_json, 4)
    for text in ("One TWO, three's (4.5) five-six!", " na\u00efve  \u0130. \u6f22\u5b57\n\tend ", "a  b\n\nc"):
        found = np.frombuffer(encoder.encode(pa.array([text.encode()]))[0], "<u4").tolist()
        if found != encoder.tokenizer.encode(text, add_special_tokens=False).ids:
            raise ValueError("this tokenizer doesn't encode words one by one, in small letters and apart from stops")


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text whole, add ``end_id``, and write the ids in ascending order of the documents' ids.

    The tokenizer must fit :func:`check_tokenizer`.  ``folder`` must not exist yet.  Null texts count as empty: they have the
    end id alone.  Rows without an id come first; the order among rows of equal
    id is open.  Files hold about ``FILE_IDS`` ids, or one longer
    document, and at most ``FILE_DOCS`` documents.
    """
    check_tokenizer(tokenizer_json)
    top = max([end_id, *json.loads(tokenizer_json)["model"]["vocab"].values()])
    id_bytes = 2 if top < 1 << 16 else 4
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = WordEncoder(sent.value, id_bytes), end_id.to_bytes(id_bytes, "little")
        doc_ids, tokens, size = [], [], 0
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                for i, ids in zip(part["id"].to_pylist(), encoder.encode(part["text"])):
                    doc_ids.append(i)
                    tokens.append(ids + end)
                    size += len(tokens[-1])
                    if size >= FILE_IDS * id_bytes or len(doc_ids) == FILE_DOCS:
                        yield pa.RecordBatch.from_arrays([pa.array([pack_file(doc_ids, tokens, id_bytes)])], ["file"])
                        doc_ids, tokens, size = [], [], 0
        if doc_ids:
            yield pa.RecordBatch.from_arrays([pa.array([pack_file(doc_ids, tokens, id_bytes)])], ["file"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    files = rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(pack, "file binary")
    # text files hold a value's bytes as they are; one value to a file
    files.select(F.col("file").cast("string")).write.option("maxRecordsPerFile", 1).text(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` per document: ``start`` counts the ids of all documents before it.

    ``ids_crc32`` is taken over the ids as little-endian unsigned 32-bit integers.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                data = content.as_py()
                doc_ids, ends, ids = unpack_file(data)
                bounds = np.array([0, *map(ends.select, range(ends.n))])
                starts = bounds[:-1]
                crc = [zlib.crc32(ids[s:e].astype("<u4").tobytes()) for s, e in pairwise(bounds.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(path, len(crc)), pa.array(doc_ids, pa.int64()), pa.array(starts), pa.array(np.diff(bounds)), pa.array(crc, pa.int64())],
                    ["path", "doc_id", "start", "n_tokens", "ids_crc32"],
                )

    files = spark.read.format("binaryFile").load(folder).where(F.col("length") > HEAD_BYTES)
    found = files.select("path", "content").mapInArrow(
        unpack, "path string, doc_id long, start long, n_tokens long, ids_crc32 long"
    )
    # one row per file, whose name tells the task and the task's file
    earlier = Window.orderBy("task", "piece").rowsBetween(Window.unboundedPreceding, -1)
    sizes = files.select(
        F.col("path").alias("of_path"),
        F.regexp_extract("path", r"/part-(\d+)-[^/]*$", 1).cast("int").alias("task"),
        F.regexp_extract("path", r"-c(\d+)[^/]*$", 1).cast("int").alias("piece"),
        F.conv(F.hex(F.substring("content", 25, 8)), 16, 10).cast("long").alias("ids"),
    ).select("of_path", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    return found.join(sizes, F.col("path") == F.col("of_path")).select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )
