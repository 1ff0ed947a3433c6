"""Documents rearranged for fill-in-the-middle training, and restored exactly.

A text is cut at two line ends.  Its UTF-8 bytes go into one buffer, a
sentinel is inserted in front of each part, and neighbouring blocks change
places by three reversals: each block on its own, then both as a whole.  The
same rotations take the buffer back, so nothing but the output is needed to
restore a text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlens.llm.words import slices

# In front of the prefix, the suffix and the middle.
SENTINELS = ("<P>", "<S>", "<M>")


def _reverse(buffer: bytearray, begin: int, end: int) -> None:
    part = buffer[begin:end]
    part.reverse()
    buffer[begin:end] = part


def rotate(buffer: bytearray, begin: int, middle: int, end: int) -> None:
    """Exchange the neighbouring blocks [begin, middle) and [middle, end) in place."""
    _reverse(buffer, begin, middle)
    _reverse(buffer, middle, end)
    _reverse(buffer, begin, end)


def line_ends(text: bytes) -> np.ndarray:
    """Where each line ends, its line feed included; a last line may have none."""
    ends = np.flatnonzero(np.frombuffer(text, dtype=np.uint8) == 0x0A) + 1
    return np.append(ends, len(text)) if text and text[-1] != 0x0A else ends


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers that depend on the document and the seed alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]


def rearranged(text: bytes, first: int, second: int, form: str, sentinels: tuple[bytes, ...]) -> bytearray:
    """The text cut at two places: prefix, suffix, middle for psm; suffix, prefix, middle for spm."""
    prefix, suffix, middle = sentinels
    buffer = bytearray(text)
    buffer[second:second] = suffix
    buffer[first:first] = middle
    buffer[:0] = prefix
    at_middle = len(prefix) + first
    at_suffix = at_middle + len(middle) + second - first
    if form == "psm":
        rotate(buffer, at_middle, at_suffix, len(buffer))
    else:
        rotate(buffer, 0, at_suffix, len(buffer))
        # The suffix leads now; prefix and middle follow in order.
    return buffer


def restored(output: bytes, form: str, sentinels: tuple[bytes, ...]) -> bytearray:
    """The text from which ``rearranged`` made the output."""
    buffer = bytearray(output)
    if form == "plain":
        return buffer
    prefix, suffix, middle = sentinels
    if form == "psm":
        rotate(buffer, buffer.index(suffix), buffer.index(middle), len(buffer))
    else:
        rotate(buffer, 0, buffer.index(prefix), len(buffer))
    for sentinel in (suffix, middle, prefix):
        at = buffer.index(sentinel)
        del buffer[at : at + len(sentinel)]
    return buffer


def fill_in_middle(
    docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50, sentinels: tuple[str, str, str] = SENTINELS
) -> DataFrame:
    """Every document with its parts rearranged around a middle to be filled in.

    ``docs`` has a long doc_id and text; other columns are ignored.  Returns
    doc_id, n (lines), form, prefix_chars, middle_chars and output.  About
    ``percent`` of the texts are rearranged, of these ``spm_percent`` with the
    suffix first.  The others stay as they are, form 'plain', with null lengths;
    so do empty ones and those that hold a sentinel.  Null texts count as empty.
    Cuts and forms depend on the seed and doc_id alone, so repeated rows give
    the same output, and a null doc_id counts as one more id.
    """
    marks = tuple(s.encode() for s in sentinels)

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").fill_null("").cast(pa.binary()).to_pylist()):
                ends = line_ends(text)
                one, two, keep, order = draws(doc, seed)
                if not text or any(m in text for m in marks) or keep % 100 >= percent:
                    rows.append((doc, len(ends), "plain", None, None, text))
                    continue
                first, second = (int(ends[k - 1]) if k else 0 for k in sorted((one % (len(ends) + 1), two % (len(ends) + 1))))
                form = "spm" if order % 100 < spm_percent else "psm"
                chars = len(text[:first].decode()), len(text[first:second].decode())
                rows.append((doc, len(ends), form, *chars, bytes(rearranged(text, first, second, form, marks))))
            doc, n, form, prefix, middle, output = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(doc, pa.int64()),
                    pa.array(n, pa.int64()),
                    pa.array(form, pa.string()),
                    pa.array(prefix, pa.int64()),
                    pa.array(middle, pa.int64()),
                    pa.array(output, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rearrange, schema)


def restore_texts(outputs: DataFrame, sentinels: tuple[str, str, str] = SENTINELS) -> DataFrame:
    """``outputs`` of ``fill_in_middle`` with a column text, rebuilt from output and form."""
    marks = tuple(s.encode() for s in sentinels)

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "output"):
            pairs = zip(batch.column("output").cast(pa.binary()).to_pylist(), batch.column("form").to_pylist())
            texts = pa.array([bytes(restored(output, form, marks)) for output, form in pairs], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "text"])

    return outputs.mapInArrow(restore, T.StructType([*outputs.schema, T.StructField("text", T.StringType())]))
