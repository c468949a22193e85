"""Header CSV in the raw zone: writing and reading back without losing any text.

The options make the round trip exact: doubled quotes as the escape, no white-space trimming
on write, quoted empty strings kept apart from NULL (the reader's NULL marker is a character
that never appears in text), wall-clock times as ``yyyy-MM-dd HH:mm:ss``.

``multiLine`` reading is needed for quoted line breaks; it makes each file one task, so the
writer keeps many moderate files per table (one per write task) rather than one huge file.
:func:`read_large_csv` reads a huge file that came from elsewhere by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.text import normalize_name
from marketlake.operators.clean import ColumnNameCollision

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIME_FORMAT,
    "timestampFormat": TIME_FORMAT,
    "encoding": "UTF-8",
    "lineSep": "\n",
}

READ_OPTIONS = {
    **WRITE_OPTIONS,
    "nullValue": "\u0000",
    "multiLine": "true",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with header CSV, one file per write task."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None, crlf: bool = False) -> DataFrame:
    """Read header CSV with an explicit schema, text kept byte for byte.

    ``crlf`` reads files whose lines end in carriage return and line feed; line breaks inside
    their quoted text become line feeds.

    Without a schema the types are inferred (an extra pass over the data; a zip code such
    as '01310' would become a number), so production reads always pass one.
    """
    reader = spark.read.options(**{k: v for k, v in READ_OPTIONS.items() if not (crlf and k == "lineSep")})
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).csv(path)


def read_source_csv(spark: SparkSession, path: str) -> DataFrame:
    """A source's own header CSV, every column as text under the name it has.

    Lines may end in a line feed or carriage return and line feed; an unquoted empty field is NULL.
    """
    options = {k: v for k, v in READ_OPTIONS.items() if k != "lineSep"}
    return spark.read.options(**options).csv(path)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """The header names of the CSV files at ``path`` (reads only the first record)."""
    return spark.read.options(**{**READ_OPTIONS, "multiLine": "false"}).csv(path).columns


def schema_for_header(header: list[str], known: T.StructType) -> T.StructType:
    """A schema in the file's own column order: known columns typed, others as text.

    Header names are normalised first; two headers with one normalised name is an error.
    """
    types = {f.name: f.dataType for f in known.fields}
    fields, seen = [], {}
    for raw in header:
        name = normalize_name(raw)
        if name in seen:
            raise ColumnNameCollision(
                f"columns {seen[name]!r} and {raw!r} both normalise to {name!r}"
            )
        seen[name] = raw
        fields.append(T.StructField(name, types.get(name, T.StringType()), True))
    return T.StructType(fields)


def in_quotes_after(line: str, inside: bool) -> bool:
    """Whether a quoted field is still open at the end of ``line``, given whether one was at its start.

    Only a quote that begins a field opens it; doubled quotes stand for one.
    """
    at = 0
    if not inside:
        line = "," + line
    while True:
        if not inside:
            at = line.find(',"', at)
            if at < 0:
                return False
            at += 2
        at = line.find('"', at)
        while at >= 0 and line.startswith('""', at):
            at = line.find('"', at + 2)
        if at < 0:
            return True
        inside, at = False, at + 1


_BLOCK_RECORDS = "filename string, block long, open boolean, records long, open_inside boolean, records_inside long"


def _block_records(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Records that end in each block of a file, for a block that begins outside and inside quotes."""
    found: dict[tuple, list] = {}
    for frame in frames:
        for place, rows in frame.groupby(["filename", "block"], sort=False):
            ends = found.setdefault(place, [[False, 0], [True, 0]])
            for line in rows["value"]:
                quoted = b'"' in line
                for end in ends:
                    if quoted:
                        end[0] = in_quotes_after(line.decode("latin-1"), end[0])
                    if not end[0] and line and line != b"\r":
                        end[1] += 1
    rows = [(*place, *outside, *inside) for place, (outside, inside) in found.items()]
    yield pd.DataFrame(rows, columns=["filename", "block", "open", "records", "open_inside", "records_inside"])


def _file_records(blocks: pd.DataFrame) -> pd.DataFrame:
    inside, records = False, 0
    for b in blocks.sort_values("block").itertuples():
        records += b.records_inside if inside else b.records
        inside = b.open_inside if inside else b.open
    return pd.DataFrame({"filename": [blocks["filename"].iloc[0]], "row_count": [max(0, records + inside - 1)]})


def _lines(spark: SparkSession, pattern: str) -> DataFrame:
    """``value, filename, block``: the bytes of files by line, with the start of the block in which each begins."""
    lines = spark.read.option("lineSep", "\n").text(pattern)
    return lines.select(F.col("value").cast("binary").alias("value"), F.col("_metadata.file_name").alias("filename"), F.col("_metadata.file_block_start").alias("block"))


def count_records(spark: SparkSession, pattern: str) -> DataFrame:
    """``filename, row_count``: records of each header CSV file, the header not counted.

    Quoted line breaks don't end a record, and blank lines are none. Blocks of a file are read
    side by side: each is counted both as if it began inside a quoted field and as if it didn't,
    and the blocks before it tell which holds.
    """
    return _lines(spark, pattern).mapInPandas(_block_records, _BLOCK_RECORDS).groupBy("filename").applyInPandas(_file_records, "filename string, row_count long")


def _open_at_start(blocks: list[Row]) -> dict[int, int]:
    """For each block of a file that begins inside a record, the block in which that record began."""
    begun, found = None, {}
    for b in sorted(blocks, key=lambda b: b.block):
        if begun is not None:
            found[b.block] = begun
        if not (b.open if begun is None else b.open_inside):
            begun = None
        elif begun is None or b.records_inside:
            begun = b.block
    return found


def _records(began: dict[int, int], crlf: bool, whole: bool):
    """Join the lines of blocks to records without the header.

    ``whole`` gives those within one block, else the pieces of the others, named by the block they began in.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, start, header, inside, lines, out = None, None, False, False, [], []

        def end(complete: bool) -> None:
            crosses = start is not None or not complete
            if crosses != whole and not (complete and header):
                out.append((block if start is None else start, block, b"\n".join(lines)))

        for batch in batches:
            for place, line in zip(batch.column("block").to_pylist(), batch.column("value").to_pylist()):
                if place != block:
                    if lines:
                        end(False)
                    block, start, header, lines = place, began.get(place), place == 0, []
                    inside = start is not None
                if crlf and line.endswith(b"\r"):
                    line = line[:-1]
                if b'"' in line:
                    inside = in_quotes_after(line.decode("latin-1"), inside)
                if not (line or lines or inside):
                    continue
                lines.append(line)
                if not inside:
                    end(True)
                    start, header, lines = None, False, []
            yield _pieces(out)
            out.clear()
        if lines:
            end(False)
            yield _pieces(out)

    return join


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ((), (), ())
    types = (pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["began", "block", "record"])


def read_large_csv(spark: SparkSession, path: str, schema: T.StructType, crlf: bool = False) -> DataFrame:
    """One header CSV file as :func:`read_csv` reads it, but by a task per block instead of one in all.

    A first pass tells which blocks begin inside a quoted field. Only records that cross blocks,
    one per block at most, are put together from pieces.
    """
    lines = _lines(spark, path)
    blocks = lines.mapInPandas(_block_records, _BLOCK_RECORDS).collect()
    began = _open_at_start(blocks)
    fields = "began long, block long, record binary"
    records = lines.mapInArrow(_records(began, crlf, True), fields).select("record")
    if any(b.open if b.block not in began else b.open_inside for b in blocks):
        pieces = lines.mapInArrow(_records(began, crlf, False), fields)
        if not next(b.records for b in blocks if b.block == 0):
            pieces = pieces.where("began <> 0")  # the header's
        joined = pieces.groupBy("began").agg(F.array_sort(F.collect_list(F.struct("block", "record"))).alias("p"))
        records = records.unionByName(joined.select(F.expr("aggregate(slice(p, 2, size(p)), p[0].record, (r, x) -> r || X'0A' || x.record)").alias("record")))
    options = {k: v for k, v in READ_OPTIONS.items() if k not in ("header", "lineSep" if crlf else "header")}
    return records.select(F.from_csv(F.col("record").cast("string"), schema.simpleString(), options).alias("r")).select("r.*")
