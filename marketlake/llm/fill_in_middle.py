"""Rearranged documents that teach a model to fill in the middle.

A document is cut into prefix, middle and suffix and written with the middle last. Cuts are given
in code points, texts are stored as UTF-8 bytes. To convert one into the other, a sparse index
holds only the characters of several bytes: their positions and the bytes they have beyond one.
Everything between them is plain arithmetic, so ASCII text needs no index at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.staging import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 documents, those rearranged; of 100 of these, those written suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20


@dataclass(frozen=True)
class WideCharacters:
    """The characters of a text that take more than one byte: code point positions and excess bytes so far."""

    at: np.ndarray
    excess: np.ndarray
    bytes: int

    @classmethod
    def of(cls, text: np.ndarray) -> WideCharacters:
        """Index UTF-8 bytes."""
        if not len(text) or text.max() < 0x80:
            return cls(np.empty(0, np.int64), np.zeros(1, np.int64), len(text))
        lead = np.flatnonzero(text >= 0xC0)
        size = 1 + (text[lead] >= 0xE0) + (text[lead] >= 0xF0)
        excess = np.append(0, np.cumsum(size, dtype=np.int64))
        return cls(lead - excess[:-1], excess, len(text))

    @property
    def length(self) -> int:
        """Code points of the text."""
        return self.bytes - int(self.excess[-1])

    def byte_of(self, point: int) -> int:
        """The byte at which the code point number ``point`` begins."""
        return point + int(self.excess[np.searchsorted(self.at, point)])

    def point_of(self, byte: int) -> int:
        """The code point that begins at ``byte``."""
        return byte - int(self.excess[np.searchsorted(self.at + self.excess[:-1], byte)])


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, k, 8), 16, 10).cast("long") for k in (1, 9, 17, 25)]


def _rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        chosen = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("a", "b", "rearranged", "suffix_first")]
        rows = []
        for text, a, b, rearranged, suffix_first in zip(texts, *chosen):
            data = text.as_buffer() or b""
            view = np.frombuffer(data, np.uint8)
            index, data = WideCharacters.of(view), bytes(data)
            n = index.length
            if not rearranged or not n or any(m in data for m in marks):
                rows.append((n, "plain", None, None, data))
                continue
            first, last = sorted((int(a) % (n + 1), int(b) % (n + 1)))
            start, end = index.byte_of(first), index.byte_of(last)
            parts = [marks[0] + data[:start], marks[1] + data[end:], marks[2] + data[start:end]]
            if suffix_first:
                parts[:2] = parts[1::-1]
            rows.append((n, "spm" if suffix_first else "psm", first, last - first, b"".join(parts)))
        n, form, prefix, middle, output = zip(*rows) if rows else [()] * 5
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(form, pa.string()),
                pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string()),
            ],
            names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
        )


def rearrange(docs: DataFrame, seed: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every document.

    ``form`` is 'psm' (prefix, suffix, middle), 'spm' (suffix first) or 'plain'. Plain are one
    in ten documents, empty and NULL texts, and texts that hold one of the marks themselves.
    Both cuts are uniform over all code points of the text, however long it is, and depend on
    seed and id alone; repeated rows give equal rows, and a NULL id counts as an empty one.
    Nothing is shuffled.
    """
    a, b, c, d = draws(F.col(id_col), seed)
    cut = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), a.alias("a"), b.alias("b"),
        (c % 100 < REARRANGED).alias("rearranged"), (d % 100 < SUFFIX_FIRST).alias("suffix_first"),
    )
    id_type = cut.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string"
    return cut.mapInArrow(_rearrange, schema).withColumnRenamed("doc_id", id_col)


def restored(output: Column, form: Column) -> Column:
    """The original text, from what :func:`rearrange` wrote."""
    parts = F.split(output, "<[PSM]>", -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How each of ``documents`` is cut, with digests of its output and of the text rebuilt from it."""
    out = rearrange(read_table(spark, folder, "documents"))
    return out.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
