"""Lakes that are run again: missing sources, files with their own names, odd line endings."""

import os

import pytest

from conftest import sf_dir
from marketlake.plans import lake as L
from marketlake.plans.named_sources import SourceFile, run_source_files
from marketlake.sources.csvzone import WRITE_OPTIONS
from marketlake.sources.tables import RawTables, TrustedTables
from marketlake.sources.zone_record import MissingTableError
from marketlake.specs import TABLES, spec


def test_missing_source_leaves_a_reused_lake(spark, scratch_dir):
    paths = L.LakePaths(scratch_dir)
    sources = L.source_tables(spark, sf_dir("odd"))
    first = sorted(map(tuple, L.refresh_lake(spark, sources, paths).collect()))
    assert len(first) == 2 * len(TABLES) + 5
    assert sorted(map(tuple, L.refresh_lake(spark, sources, paths).collect())) == first

    later = L.refresh_lake(spark, {**sources, "sellers": None}, paths).collect()
    needs_sellers = {("raw", "sellers"), ("trusted", "sellers"), ("refined", "top_sellers_by_revenue")}
    assert {tuple(r)[:2] for r in first} - {tuple(r)[:2] for r in later} == needs_sellers
    assert "sellers" not in {r["table_name"] for r in L.landed_file_inventory(spark, paths.raw).collect()}
    assert L.clean_table(spark, paths, spec("sellers")) is None
    with pytest.raises(MissingTableError, match="sellers"):
        TrustedTables.from_zone(spark, paths.trusted).read("sellers")
    names = {r["source_table"] for r in L.register_trusted_tables(spark, paths, "reused_lake").collect()}
    assert names == {s.name for s in TABLES} - {"sellers"}

    assert sorted(map(tuple, L.refresh_lake(spark, sources, paths).collect())) == first


def test_empty_zone_stops_the_run(spark, scratch_dir):
    sources = L.source_tables(spark, sf_dir("odd"))
    with pytest.raises(L.EmptyRawZoneError, match="url"):
        L.refresh_lake(spark, {**sources, "category_translation": None}, L.LakePaths(scratch_dir))


def _file(spark, table, path):
    RawTables(spark, sf_dir("odd")).read(table).coalesce(1).write.options(**WRITE_OPTIONS).csv(f"{path}.parts")
    part = next(f for f in os.listdir(f"{path}.parts") if f.startswith("part-"))
    os.rename(f"{path}.parts/{part}", path)


def test_files_keep_their_names(spark, scratch_dir):
    source, results = os.path.join(scratch_dir, "source"), []
    os.makedirs(source)
    with open(f"{source}/notes.txt", "wb") as f:
        f.write(b"no table\r\n\xff\x00 at all")
    for naming in ("{}_dataset.csv", "export of {}.txt"):
        files = [SourceFile(spec(n).zone, naming.format(n), n) for n in ("order_reviews", "geolocation")]
        for f in files:
            _file(spark, f.table, f"{source}/{f.file}")
        files += [SourceFile("url", "notes.txt"), SourceFile("rds", "absent.csv", "sellers")]
        paths = L.LakePaths(os.path.join(scratch_dir, f"lake-{len(results)}"))
        rows = {r["source_file"]: tuple(r)[2:] for r in run_source_files(spark, source, files, paths).collect()}
        assert rows["notes.txt"] == (None, "landed", None) and rows["absent.csv"] == ("sellers", "missing", None)
        for f in files[:3]:
            landed = open(f"{paths.raw}/{f.zone}/{f.file}", "rb").read()
            assert landed == open(f"{source}/{f.file}", "rb").read()
        zone = TrustedTables.from_zone(spark, paths.trusted)
        results.append([zone.read(f.table).drop("ingested_at") for f in files[:2]])
        for f, df in zip(files, results[-1]):
            assert rows[f.file] == (f.table, "landed", df.count())
            expected = TrustedTables.from_raw(spark, sf_dir("odd")).read(f.table)
            assert df.exceptAll(expected).count() == 0 and expected.exceptAll(df).count() == 0
    with pytest.raises(ValueError, match="geolocation"):
        run_source_files(spark, source, [SourceFile("ec2", "a", "geolocation"), SourceFile("url", "b", "geolocation")], paths)


def test_lines_may_end_in_carriage_return_and_line_feed(spark, scratch_dir):
    source = os.path.join(scratch_dir, "source")
    os.makedirs(source)
    with open(f"{source}/s.csv", "wb") as f:
        f.write(b'Seller ID,Seller City,seller_state\r\ns1,"two\r\nlines",SP\r\n ,x,RJ\r\n')
    paths = L.LakePaths(os.path.join(scratch_dir, "lake"))
    run_source_files(spark, source, [SourceFile("rds", "s.csv", "sellers")], paths)
    rows = TrustedTables.from_zone(spark, paths.trusted).sellers.drop("ingested_at").collect()
    assert [tuple(r) for r in rows] == [("s1", "two\nlines", "SP")]


def test_records_are_counted_across_blocks(spark, scratch_dir):
    from marketlake.sources.csvzone import count_records

    # Made-up records with line breaks, commas and quotes inside and outside quoted fields.
    records = ['a,b', '1,"x\ny"', '2,"say ""hi"",\n\n,""\n"', '3,5" pipe', '"",""', '4,"""\n"""', '5,plain'] * 9
    os.makedirs(f"{scratch_dir}/counted")
    for name, text in {"full": "\n".join(records) + "\n", "header": "a,b\n", "crlf": 'a,b\r\n1,"x\r\ny"\r\n\r\n2,z'}.items():
        with open(f"{scratch_dir}/counted/{name}.csv", "w", newline="") as f:
            f.write(text)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for block in ("7b", "50b", size):
            spark.conf.set("spark.sql.files.maxPartitionBytes", block)
            got = {tuple(r) for r in count_records(spark, f"{scratch_dir}/counted/*.csv").collect()}
            assert got == {("full.csv", len(records) - 1), ("header.csv", 0), ("crlf.csv", 2)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_a_file_is_parsed_by_blocks(spark, scratch_dir):
    from pyspark.sql.types import _parse_datatype_string

    from marketlake.sources.csvzone import read_csv, read_large_csv

    # Made-up records with line breaks, commas and quotes inside quoted fields, and an invalid byte.
    records = ['1,"x\ny"', '2,"say ""hi"",\n\n,""\n"', '3,é" pipe', '4,""', '5,', '"6","""\n"""', "", '7, plain ', '8,\udcff'] * 9
    schema = _parse_datatype_string("a int, b string")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for name, header, end in (("lf", "a,b", "\n"), ("crlf", "a,b", "\r\n"), ("long header", '"a\nor\nid",b', "\n"), ("empty", None, "\n")):
            path = f"{scratch_dir}/{name}.csv"
            with open(path, "w", newline="", encoding="utf-8", errors="surrogateescape") as f:
                f.write("\n".join([header, *records] if header else ["a,b", ""]).replace("\n", end) + end)
            expected = sorted(map(repr, read_csv(spark, path, schema, end != "\n").collect()))
            assert len(expected) == (72 if header else 0)
            for block in ("7b", "50b", size):
                spark.conf.set("spark.sql.files.maxPartitionBytes", block)
                got = read_large_csv(spark, path, schema, end != "\n")
                assert sorted(map(repr, got.collect())) == expected, (name, block)
                assert block == size or not header or got.rdd.getNumPartitions() > 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
