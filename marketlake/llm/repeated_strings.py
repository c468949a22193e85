"""Remove byte strings that the corpus has seen before.

Every string of 100 bytes is named after its smallest 40-byte gram, so equal strings bear equal
names wherever they stand. Neighbouring strings with one name form a piece. Names are counted
first, and only pieces whose name repeats go on. Equal pieces are counted together; where one name has different pieces, their texts are put in suffix order,
in bounded bins, and strings that meet there are equal. Names with more pieces than a bin
holds are settled by a second comparison of what each bin has left. All but the first
occurrence of each string are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.staging import ROW_KEY, RunFolder, brief_shuffles, early_filter, read_table, with_row_key
from marketlake.llm.suffix_order import prefix_ranks

STRING, GRAM = 100, 40
#: Pieces put in suffix order together, and pieces sent to Spark at once.
BIN_PIECES, SENT_PIECES = 256, 20_000

_BYTE = np.random.default_rng(20_160_701).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def pieces(text: bytes, string: int = STRING) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names, first and last starts of runs of strings that share their smallest gram."""
    starts = len(text) - string + 1
    if starts < 1:
        return (np.empty(0, np.int64),) * 3
    # A gram's name comes from those of its two halves, by doubling widths.
    names, width = _BYTE[np.frombuffer(text, np.uint8)], 1
    while width < GRAM:
        step = min(width, GRAM - width)
        left = names[:-step] * _STEP
        left ^= left >> np.uint64(31)
        names, width = left + names[step:], width + step
    names *= np.uint64(0xD6E8FEB86659FD93)
    names ^= names >> np.uint64(32)
    # Smallest of the grams in each string, the leftmost of equals, by doubling widths.
    best, width, grams = np.arange(len(names)), 1, string - GRAM + 1
    while width < grams:
        step = min(width, grams - width)
        left, right = best[: len(best) - step], best[step:]
        best = np.where(names[right] < names[left], right, left)
        width += step
    edges = np.flatnonzero(np.diff(best)) + 1
    first = np.append(0, edges)
    return names[best[first]].view(np.int64), first, np.append(edges, starts) - 1


def _name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [pieces((value.as_py() or "").encode("utf-8", "surrogatepass"))[0] for value in batch.column("text")]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.empty(0, np.int64), *found]))], names=["name"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, size = [], 0
        for row, value in enumerate(batch.column("text")):
            text = (value.as_py() or "").encode("utf-8", "surrogatepass")
            names, first, last = pieces(text)
            ends = zip(first.tolist(), (last + STRING).tolist())
            same = np.fromiter((xxhash.xxh3_64_intdigest(text[a:b]) for a, b in ends), np.uint64, len(names))
            found.append((np.full(len(names), row), names, same.view(np.int64), first, last))
            size += len(names)
            if size >= SENT_PIECES or row == batch.num_rows - 1:
                place, *columns = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(pa.array(place)) for c in ("doc_id", *ROW_KEY)), *map(pa.array, columns)],
                    names=["doc_id", *ROW_KEY, "name", "piece", "first", "last"],
                )
                found, size = [], 0


def _compare(group: pd.DataFrame) -> pd.DataFrame:
    """Runs of strings that repeat earlier ones of the bin; of wide names also each other string."""
    # Pieces stand in document order, so the earliest of equal strings has the smallest position.
    group = group.sort_values(["known", "doc_id", *ROW_KEY, "first"])
    contents = group["content"].tolist()
    text = b"".join(contents)
    bounds = np.cumsum([0, *map(len, contents)])
    owner = np.repeat(np.arange(len(contents)), np.diff(bounds))
    ranks = prefix_ranks(text, STRING)
    order = np.argsort(ranks, kind="stable")
    order = order[order + STRING <= bounds[owner[order] + 1]]
    new = np.append(True, np.diff(ranks[order]) != 0)
    earliest = order[new]
    repeats = np.sort(order[order != earliest[np.cumsum(new) - 1]])
    breaks = np.diff(repeats) != 1
    begin, end = repeats[np.append(True, breaks)[: len(repeats)]], repeats[np.append(breaks, True)[: len(repeats)]]
    single = earliest if group["wide"].iloc[0] else earliest[:0]

    at = np.append(begin, single)
    result = group[["known", "doc_id", *ROW_KEY]].iloc[owner[at]].reset_index(drop=True)
    moved = group["first"].to_numpy()[owner[at]] - bounds[owner[at]]
    result["start"], result["end"] = at + moved, np.append(end, single) + moved + STRING
    result["string"] = [None] * len(begin) + [xxhash.xxh3_128_digest(text[k : k + STRING]) for k in single]
    return result


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, sizes, removed, spans = [], [], [], []
        for text, ranges in zip(batch.column("text"), batch.column("ranges")):
            data, kept, at, cut, n = (text.as_py() or "").encode("utf-8", "surrogatepass"), [], 0, 0, 0
            end = -1
            for span in sorted((r["a"], r["b"]) for r in ranges.as_py() or ()):
                if span[0] > end:
                    n += 1
                    kept.append(data[at : span[0]])
                cut += max(0, span[1] - max(span[0], at))
                at = end = max(end, span[1])
            kept.append(data[at:])
            for values, value in zip((texts, sizes, removed, spans), (b"".join(kept), len(data), cut, n)):
                values.append(value)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(v, pa.int64()) for v in (sizes, removed, spans)), pa.array(texts, pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def _repeated_ranges(texts: DataFrame) -> DataFrame:
    """Per document key, the ranges of bytes to remove; tables are dropped once they are used."""
    spark = texts.sparkSession
    folder = RunFolder(spark, "repeated-strings")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    keys = f"doc_id {id_type}, {ROW_KEY[0]} long, {ROW_KEY[1]} long"
    names = texts.select("text").mapInArrow(_name, "name long").groupBy("name").agg(F.count("*").alias("total"))
    names = folder.write(names.where("total > 1").select("name"), "names")
    cells = texts.mapInArrow(_cut, f"{keys}, name long, piece long, first long, last long")
    cells = folder.write(cells.join(names, "name"), "cells")
    folder.drop("names")

    own = F.struct("doc_id", *ROW_KEY, "first", "last")
    kinds = folder.write(cells.groupBy("name", "piece").agg(F.min(own).alias("own"), F.count("*").alias("n")), "pieces")

    # Later copies of a whole piece go as a whole.
    copied = kinds.where("n > 1").select("name", "piece", F.struct(*(F.col(f"own.{c}") for c in (*ROW_KEY, "first"))).alias("own"))
    whole = folder.write(
        cells.join(copied, ["name", "piece"])
        .where(F.struct(*ROW_KEY, "first") != F.col("own"))
        .select(*ROW_KEY, F.struct(F.col("first").alias("a"), (F.col("last") + STRING).alias("b")).alias("range")),
        "whole",
    )
    folder.drop("cells")

    # Names with several kinds of pieces: fetch one text of each kind and compare.
    several = kinds.groupBy("name").agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = kinds.join(several, "name").select("name", "piece", "kinds", "own.*")
    asked = wanted.groupBy(*ROW_KEY).agg(F.collect_list(F.struct("name", "piece", "kinds", "first", "last")).alias("asked"))
    asked = folder.write(asked, "asked")
    folder.drop("pieces")
    with early_filter(spark):
        sources = texts.join(asked.where("size(asked) > 0"), ROW_KEY).dropDuplicates(ROW_KEY)
        one = sources.select("doc_id", *ROW_KEY, F.col("text").cast("binary").alias("data"), F.explode("asked").alias("p"))
        contents = folder.write(
            one.select(
                F.col("doc_id").isNotNull().alias("known"),
                F.coalesce("doc_id", F.lit(0).cast(id_type)).alias("doc_id"), *ROW_KEY, "p.*",
                F.expr(f"substring(data, int(p.first) + 1, int(p.last - p.first) + {STRING})").alias("content"),
            ),
            "contents",
        )
    folder.drop("asked")
    bins = -(-contents.count() // BIN_PIECES) or 1
    wide = F.col("kinds") > BIN_PIECES
    shelf = F.when(wide, F.pmod(F.xxhash64("piece"), F.ceil(F.col("kinds") / BIN_PIECES)))
    strings = folder.write(
        contents.withColumns({"wide": wide, "bin": F.when(wide, F.col("name")).otherwise(F.pmod("name", F.lit(bins))), "shelf": shelf})
        .groupBy("wide", "bin", "shelf")
        .applyInPandas(
            _compare,
            f"known boolean, doc_id {id_type}, {ROW_KEY[0]} long, {ROW_KEY[1]} long, "
            "start long, end long, string binary",
        ),
        "strings",
    )
    folder.drop("contents")
    # A wide name's bins each still have one of every string; the first of those stays.
    left = strings.where("string IS NOT NULL").withColumn("own", F.struct("known", "doc_id", *ROW_KEY, "start"))
    earliest = folder.write(left.groupBy("string").agg(F.min("own").alias("earliest")), "earliest")
    later = left.join(earliest, "string").where("own > earliest")
    single = strings.where("string IS NULL").unionByName(later.select(strings.columns)).select(
        *ROW_KEY, F.struct(F.col("start").alias("a"), F.col("end").alias("b")).alias("range")
    )
    ranges = folder.write(whole.unionByName(single).groupBy(*ROW_KEY).agg(F.collect_set("range").alias("ranges")), "ranges")
    for used in ("whole", "strings", "earliest"):
        folder.drop(used)
    return ranges


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: what each document keeps, as UTF-8 bytes.

    A byte goes if a 100-byte string that covers it also starts earlier: in a document with a
    smaller id, or earlier in its own. Strings do not cross documents and are judged on the
    whole input. Texts under 100 bytes, empty and NULL ones lose nothing. A NULL id counts as
    the smallest; rows that repeat both id and text count as one and give equal rows.
    """
    texts = with_row_key(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), "doc_id", "text")
    with brief_shuffles(docs.sparkSession):
        ranges = _repeated_ranges(texts)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return (
        texts.join(ranges, ROW_KEY, "left")
        .select("doc_id", "text", "ranges")
        .mapInArrow(_remove, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
        .withColumnRenamed("doc_id", id_col)
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What the table ``documents`` loses to repeated strings, with a digest of what stays."""
    kept = remove_repeated_strings(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
