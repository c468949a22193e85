"""Landing, cleaning, zone audits, manifest, catalog and publishing."""

import datetime as dt
import os
import re

import pytest
from conftest import sf_dir
from marketlake.operators.clean import (
    ColumnNameCollision,
    drop_blank_keys,
    normalize_columns,
    to_trusted,
)
from marketlake.plans import lake as L
from marketlake.plans import reports as R
from marketlake.sources.tables import RawTables, TrustedTables
from marketlake.specs import SPECS, TABLES, spec


def _same_multiset(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_normalize_columns_rules(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["  Order ID ", "A  B", "a-b"])
    assert normalize_columns(df).columns == ["order_id", "a__b", "a-b"]
    clash = spark.createDataFrame([(1, 2)], ["Order ID", "order_id"])
    with pytest.raises(ColumnNameCollision):
        normalize_columns(clash)


def test_drop_blank_keys_only_spaces_count_as_blank(spark):
    rows = [(None, "x"), ("", "x"), ("   ", "x"), ("\t", "x"), (" a ", "x"), ("0", "x"), ("k", None)]
    df = spark.createDataFrame(rows, "a string, b string")
    kept = sorted(tuple(r) for r in drop_blank_keys(df, ["a"]).collect())
    assert kept == sorted([("\t", "x"), (" a ", "x"), ("0", "x"), ("k", None)])
    both = sorted(tuple(r) for r in drop_blank_keys(df, ["a", "b"]).collect())
    assert both == sorted([("\t", "x"), (" a ", "x"), ("0", "x")])
    assert drop_blank_keys(df, []).count() == len(rows)


def test_review_dates_parse_leniently(spark):
    texts = [
        "2020-02-03",
        "2020-02-03T04:05:06",
        "2020-02-03 04:05:06",
        "x",
        "2020-02-30 00:00:00",
        "31/12/2022 10:00",
        "0000-00-00 00:00:00",
        "",
        None,
    ]
    rows = [("r", "o", 5, None, None, t, t) for t in texts]
    df = spark.createDataFrame(rows, spec("order_reviews").schema)
    got = [r[0] for r in to_trusted(df, spec("order_reviews")).select("review_creation_date").collect()]
    assert got[:3] == [
        dt.datetime(2020, 2, 3),
        dt.datetime(2020, 2, 3, 4, 5, 6),
        dt.datetime(2020, 2, 3, 4, 5, 6),
    ]
    assert got[3:] == [None] * 6


@pytest.fixture(scope="module")
def odd_lake(spark):
    paths = L.LakePaths(spark.conf.get("spark.marketlake.lake.root") + "/odd-lake")
    landing = L.land_raw_zone(spark, L.source_tables(spark, sf_dir("odd")), paths).collect()
    return paths, landing


def test_landing_round_trips_every_table(spark, odd_lake):
    paths, landing = odd_lake
    raw = RawTables(spark, sf_dir("odd"))
    counts = {r["table_name"]: r for r in landing}
    for s in TABLES:
        src = raw.read(s.name)
        assert counts[s.name]["status"] == "landed"
        assert counts[s.name]["zone"] == s.zone
        assert counts[s.name]["rows_landed"] == src.count()
        _same_multiset(src, L.read_landed(spark, paths, s))


def test_missing_source_is_reported_and_skipped(spark, scratch_dir):
    paths = L.LakePaths(scratch_dir)
    sources = L.source_tables(spark, sf_dir("odd"), ["sellers"])
    sources["products"] = None
    out = L.land_raw_zone(spark, sources, paths, [spec("sellers"), spec("products")]).collect()
    assert [(r["table_name"], r["status"], r["rows_landed"]) for r in out] == [
        ("sellers", "landed", 31),
        ("products", "missing", None),
    ]
    audit = {r["table_name"]: r for r in L.clean_raw_zone(spark, paths, [spec("sellers"), spec("products")]).collect()}
    assert audit["products"]["rows_before"] is None
    assert audit["sellers"]["rows_before"] == audit["sellers"]["rows_after"] + audit["sellers"]["rows_dropped"]


def test_cleaning_audit_and_trusted_rows(spark, odd_lake):
    paths, _ = odd_lake
    first = {r["table_name"]: tuple(r) for r in L.clean_raw_zone(spark, paths).collect()}
    trusted = TrustedTables.from_raw(spark, sf_dir("odd"))
    for s in TABLES:
        name, before, after, dropped = first[s.name]
        assert before == after + dropped
        written = spark.read.parquet(paths.trusted_table(s.name))
        assert written.columns[-1] == "ingested_at"
        assert written.select("ingested_at").distinct().count() == 1
        _same_multiset(written.drop("ingested_at"), trusted.read(s.name))
    assert first["shop_orders"][3] > 0
    second = {r["table_name"]: tuple(r) for r in L.clean_raw_zone(spark, paths).collect()}
    assert first == second


def test_header_collision_fails_cleaning(spark, scratch_dir):
    paths = L.LakePaths(scratch_dir)
    bad = spark.createDataFrame([("a", "b")], ["Seller ID", "seller_id"])
    bad.write.option("header", "true").csv(paths.raw_table(spec("sellers")))
    with pytest.raises(ColumnNameCollision):
        L.clean_raw_zone(spark, paths, [spec("sellers")])


def test_inventory_stats_and_gate(spark, odd_lake, scratch_dir):
    paths, _ = odd_lake
    inv = L.landed_file_inventory(spark, paths.raw)
    rows = inv.collect()
    assert {r["table_name"] for r in rows} == set(SPECS)
    for r in rows:
        assert r["zone"] == spec(r["table_name"]).zone
        assert r["size_kb"] == round(os.path.getsize(r["path"].replace("file:", "")) / 1024 + 1e-12, 1)
    stats = {r["zone"]: r for r in L.raw_zone_stats(spark, inv).collect()}
    assert set(stats) == {"rds", "ec2", "url"} and all(s["file_count"] > 0 for s in stats.values())
    assert L.raw_zone_gate(L.raw_zone_stats(spark, inv)).count() == 0

    partial = L.LakePaths(scratch_dir)
    L.land_raw_zone(spark, L.source_tables(spark, sf_dir("odd"), ["sellers"]), partial, [spec("sellers")])
    pstats = L.raw_zone_stats(spark, L.landed_file_inventory(spark, partial.raw))
    assert [(r["zone"], r["file_count"], r["size_kb"]) for r in pstats.collect() if r["zone"] != "rds"] == [
        ("ec2", 0, 0.0),
        ("url", 0, 0.0),
    ]
    with pytest.raises(L.EmptyRawZoneError, match="ec2, url"):
        L.enforce_raw_zone_gate(L.raw_zone_gate(pstats))
    missing = L.raw_zone_stats(spark, L.landed_file_inventory(spark, scratch_dir + "/nowhere"))
    assert [r["file_count"] for r in missing.collect()] == [0, 0, 0]


def test_manifest_counts_records_not_lines(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "host")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write('id,text\n1,"two\nlines"\n2,"say ""hi"""\n')
    with open(os.path.join(folder, "b.csv"), "w") as f:
        f.write("id,text\n")
    got = {r["filename"]: r for r in L.source_file_manifest(spark, folder).collect()}
    assert got["a.csv"]["row_count"] == 2 and got["b.csv"]["row_count"] == 0
    assert got["a.csv"]["size_bytes"] == os.path.getsize(os.path.join(folder, "a.csv"))
    assert got["a.csv"]["loaded_at"] == got["b.csv"]["loaded_at"]
    assert os.path.isdir(os.path.join(folder, "manifest"))


def test_publishing_and_freshness(spark, scratch_dir):
    t = TrustedTables.from_raw(spark, sf_dir("odd"))
    root = os.path.join(scratch_dir, "refined")
    assert L.refined_freshness(spark, root).collect()[0]["last_updated"] == "N/A"
    summary = L.publish_reports(spark, t, root).collect()
    assert [r["report_name"] for r in summary] == [p[0] for p in L.PUBLISHED_REPORTS]
    for r, (name, folder, fn) in zip(summary, L.PUBLISHED_REPORTS):
        assert r["path"].endswith(folder)
        back = spark.read.parquet(r["path"])
        assert back.count() == r["row_count"]
        _same_multiset(back, fn(t))
    stamp = L.refined_freshness(spark, root).collect()[0]["last_updated"]
    assert re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d UTC", stamp)


def test_trusted_zone_reader_matches_clean_on_read(spark, odd_lake):
    paths, _ = odd_lake
    L.clean_raw_zone(spark, paths)
    a = R.payment_methods(TrustedTables.from_zone(spark, paths.trusted)).collect()
    b = R.payment_methods(TrustedTables.from_raw(spark, sf_dir("odd"))).collect()
    assert a == b


def test_bucketed_order_tables_join_without_shuffle(spark, odd_lake):
    paths, _ = odd_lake
    L.clean_raw_zone(spark, paths)
    out = {r["table_name"]: r for r in L.bucket_order_tables(spark, paths, 4, "odd_bucketed").collect()}
    assert out["orders_by_order"]["row_count"] == spark.read.parquet(paths.trusted_table("shop_orders")).count()
    t = L.order_bucketed_tables(spark, paths, "odd_bucketed")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = t.shop_orders.select("order_id", "order_status").join(
            t.order_items.select("order_id", "price"), "order_id"
        )
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        same = R.payment_methods(t).collect() == R.payment_methods(TrustedTables.from_raw(spark, sf_dir("odd"))).collect()
        assert same
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_typed_source_cleans_straight_to_trusted(spark, scratch_dir):
    paths = L.LakePaths(scratch_dir)
    raw = RawTables(spark, sf_dir("odd"))
    before, after = L.write_trusted_from_source(spark, raw.read("shop_orders"), spec("shop_orders"), paths)
    written = spark.read.parquet(paths.trusted_table("shop_orders"))
    assert before == raw.read("shop_orders").count() and after == written.count() < before
    _same_multiset(written.drop("ingested_at"), TrustedTables.from_raw(spark, sf_dir("odd")).shop_orders)


def test_publishing_honours_configured_refined_root(spark, scratch_dir):
    root = os.path.join(scratch_dir, "remote-like")
    spark.conf.set(L.REFINED_ROOT_CONF, root)
    try:
        summary = L.run_refined_report_publishing(spark, sf_dir("sf0.001")).collect()
    finally:
        spark.conf.unset(L.REFINED_ROOT_CONF)
    assert all(r["path"].startswith(root) for r in summary)
    assert os.path.isdir(os.path.join(root, "q3_entrega_vs_score"))


def test_manifest_of_folder_without_csv_is_empty(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "host")
    os.makedirs(folder)
    assert L.source_file_manifest(spark, folder).count() == 0


def test_empty_source_table_lands_and_cleans(spark, scratch_dir):
    paths = L.LakePaths(scratch_dir)
    empty = spark.createDataFrame([], spec("sellers").schema)
    landed = L.land_raw_zone(spark, {"sellers": empty}, paths, [spec("sellers")]).collect()
    assert [(r["status"], r["rows_landed"]) for r in landed] == [("landed", 0)]
    audit = L.clean_raw_zone(spark, paths, [spec("sellers")]).collect()
    assert [(r["rows_before"], r["rows_after"], r["rows_dropped"]) for r in audit] == [(0, 0, 0)]
    assert spark.read.parquet(paths.trusted_table("sellers")).columns[-1] == "ingested_at"


def test_csv_sources_land_and_clean_like_parquet(spark, scratch_dir):
    # Made-up file with a byte order mark, Windows line ends, quoted commas, quotes and an empty field.
    paths = L.LakePaths(f"{scratch_dir}/lake")
    os.makedirs(f"{scratch_dir}/source")
    with open(f"{scratch_dir}/source/sellers.csv", "w", encoding="utf-8-sig", newline="") as out:
        out.write('seller_id,seller_zip_code_prefix,Seller City,seller_state\r\ns1,01310,"sao ""x"", paulo",SP\r\ns2,00042,,RJ\r\n')
    landed = {r["table_name"]: r["rows_landed"] for r in L.land_raw_zone(spark, L.source_tables(spark, f"{scratch_dir}/source"), paths).collect()}
    assert landed.pop("sellers") == 2 and set(landed.values()) == {None}
    L.clean_raw_zone(spark, paths)
    cleaned = spark.read.parquet(paths.trusted_table("sellers")).drop("ingested_at").orderBy("seller_id")
    assert cleaned.columns == ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"]
    assert list(map(tuple, cleaned.collect())) == [("s1", "01310", 'sao "x", paulo', "SP"), ("s2", "00042", None, "RJ")]


def test_sources_keep_their_own_columns_and_rows_with_bad_dates(spark, scratch_dir):
    # Made-up source tables: an unusual header, a column nobody declared, an unreadable date.
    paths = L.LakePaths(f"{scratch_dir}/lake")
    source = f"{scratch_dir}/source"
    spark.createDataFrame([("s1", "x"), ("s2", "y")], "`Seller ID` string, note string").write.parquet(f"{source}/sellers.parquet")
    orders = "order_id string, customer_id string, order_purchase_timestamp string"
    spark.createDataFrame([("o1", "c1", "2022-02-30 10:00:00"), ("o2", "c2", "2022-03-01 10:00:00")], orders).write.parquet(
        f"{source}/shop_orders.parquet"
    )
    L.land_raw_zone(spark, L.source_tables(spark, source), paths)
    L.clean_raw_zone(spark, paths)
    sellers = spark.read.parquet(paths.trusted_table("sellers")).select("seller_id", "note")
    assert sorted(map(tuple, sellers.collect())) == [("s1", "x"), ("s2", "y")]
    times = spark.read.parquet(paths.trusted_table("shop_orders")).orderBy("order_id").select("order_purchase_timestamp").collect()
    assert times[0][0] is None and times[1][0] is not None
