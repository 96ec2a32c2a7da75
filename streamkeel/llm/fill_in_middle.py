"""Fill-in-the-middle rearrangement of texts, so that a model learns to write a missing middle part.

A text is cut into prefix, middle and suffix at two places that its id and a
seed decide, and written with a mark before each part, the middle last.  Texts
travel as pieces of some thousand units, keyed by document and by their place in
the output.  One exchange brings a document's pieces together and sorts them;
they then stream into the output's digest.  A second sort, within the same
partitions, streams the output's pieces in the order of the original text.  No
text is ever held whole after it is cut, unless the caller asks for it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
ORDERS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
PARTS = ("prefix", "middle", "suffix")
# A document's first row has its figures, its last the output's digest; the pieces stand between them.
FIRST, LAST = -1, len(PARTS)
ROWS_AT_ONCE = 4096
BYTES_AT_ONCE = 1 << 24


def unit_ends(text: np.ndarray) -> np.ndarray:
    """Where the units of a text of bytes end: a word with the white space before it, or white space at the end."""
    space = (text == 32) | ((text >= 9) & (text <= 13))
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.append(ends, len(text)) if len(text) else ends


def _characters(text: bytes) -> int:
    """Characters in UTF-8 bytes: all bytes but those that continue a character."""
    return int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _in_batches(make: Callable, schema: pa.Schema) -> Callable:
    """``make``, which yields rows, as a function that yields Arrow batches of a bounded size."""

    def batches(given: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in chain(make(given), [None]):
            if held and (row is None or len(held) >= ROWS_AT_ONCE or size >= BYTES_AT_ONCE):
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
                held, size = [], 0
            if row is not None:
                held.append(row)
                size += sum(len(v) for v in row if type(v) is bytes)

    return batches


def fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 42,
    percent: int = 50,
    spm_percent: int = 80,
    piece_units: int = 4096,
    with_text: bool = True,
) -> DataFrame:
    """``(<id_col>, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256[, output])`` per document.

    ``n`` counts the text's units.  ``form`` is ``plain`` for texts left as they
    are: empty ones, those that contain a mark, and all but ``percent`` of the
    others; the character counts are then null.  Of the rest, ``spm_percent`` are
    written suffix first (``spm``), the others prefix first (``psm``).
    ``restored_sha256`` is the digest of the text rebuilt from the output and its
    form alone.  ``output`` holds the whole output text; without it, memory
    stays at a few pieces however long a text is.

    Null texts count as empty.  A null id counts as the word ``null`` where it
    decides the form.  Rows with equal ids stay apart.  A document's pieces are
    keyed by its place in the input, so ``docs`` should read stored files, which
    a lost task reads again alike.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    id_type = docs.select(id_col).limit(0).toArrow().schema.field(0).type
    figures = [("id", id_type), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())]
    piece_schema = pa.schema([("document", pa.int64()), ("part", pa.int32()), ("place", pa.int32()), ("data", pa.binary()), *figures])
    result = [*figures, ("output_sha256", pa.string()), ("restored_sha256", pa.string()), ("output", pa.binary())]
    result_schema = pa.schema(result if with_text else result[:-1])
    no_figures = (None,) * len(figures)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Every text as a first row with its figures, then its pieces in the order of the output."""
        from pyspark import TaskContext

        document = TaskContext.get().partitionId() << 33
        for batch in batches:
            for doc_id, name, value in zip(batch["id"].to_pylist(), batch["name"].to_pylist(), batch["text"]):
                document += 1
                text = value.as_py() or b""
                ends = [0, *unit_ends(np.frombuffer(text, np.uint8)).tolist()]
                n = len(ends) - 1
                digest = hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()
                h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
                a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
                if not text or any(mark in text for mark in MARKS.values()) or h3 % 100 >= percent:
                    form, chars, order, bounds = "plain", (None, None), ("prefix",), {"prefix": (0, n)}
                else:
                    form = "spm" if h4 % 100 < spm_percent else "psm"
                    order, bounds = ORDERS[form], {"prefix": (0, a), "middle": (a, b), "suffix": (b, n)}
                    chars = _characters(text[: ends[a]]), _characters(text[ends[a] : ends[b]])
                yield document, FIRST, 0, None, doc_id, n, form, *chars
                place = 0
                for part in order:
                    start, end = bounds[part]
                    units = range(start, end, piece_units)
                    texts = (text[ends[u] : ends[min(u + piece_units, end)]] for u in units)
                    for data in texts if form == "plain" else (MARKS[part], *texts):
                        place += 1
                        yield document, None, place, data, *no_figures

    def write_output(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Take the output's pieces into a digest, and name the part of the text that each belongs to.

        The form and the marks among the pieces tell the parts; marks go no further.
        """
        parts = {mark: PARTS.index(part) for part, mark in MARKS.items()}
        document = None
        for row in _rows(batches):
            data, form = row[3], row[6]
            if data is None:
                if document is not None:
                    yield document, LAST, 0, digest.digest() + b"".join(held), *no_figures
                document, digest, held, part, plain = row[0], hashlib.sha256(), [], 0, form == "plain"
                yield row
                continue
            digest.update(data)
            if with_text:
                held.append(data)
            if not plain and data in parts:
                part = parts[data]
            else:
                yield document, part, row[2], data, *no_figures
        if document is not None:
            yield document, LAST, 0, digest.digest() + b"".join(held), *no_figures

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Take the pieces, now in the order of the original text, into a digest."""
        for _, part, _, data, *rest in _rows(batches):
            if part == FIRST:
                found, digest = rest, hashlib.sha256()
            elif part == LAST:
                yield *found, data[:32].hex(), digest.hexdigest(), *([data[32:]] if with_text else [])
            else:
                digest.update(data)

    ids = F.col(id_col)
    texts = docs.select(ids.alias("id"), F.coalesce(ids.cast("string"), F.lit("null")).alias("name"), F.col(text_col).cast("binary").alias("text"))
    shown = f"id {kind}, n long, form string, prefix_chars long, middle_chars long"
    piece = f"document long, part int, place int, data binary, {shown}"
    done = (
        texts.mapInArrow(_in_batches(cut, piece_schema), piece)
        .repartition("document")
        .sortWithinPartitions("document", "place")
        .mapInArrow(_in_batches(write_output, piece_schema), piece)
        .sortWithinPartitions("document", "part", "place")
        .mapInArrow(
            _in_batches(restore, result_schema),
            f"{shown}, output_sha256 string, restored_sha256 string" + (", output binary" if with_text else ""),
        )
        .withColumnRenamed("id", id_col)
    )
    return done.withColumn("output", F.col("output").cast("string")) if with_text else done
