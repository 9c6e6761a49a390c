"""Strict landing-file loads against a brute-force reader built on Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import re
from collections import defaultdict

import pytest

from stockflow import schemas
from stockflow.sources import landing, tables

INT_RANGES = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


def _cast(value: str, dtype: str):
    """Strict cast of one non-empty field; raises ValueError when it fails."""
    if dtype in INT_RANGES:
        lo, hi = INT_RANGES[dtype]
        if not re.fullmatch(r"-?[0-9]+", value) or not lo <= int(value) <= hi:
            raise ValueError(value)
        return int(value)
    if dtype == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
            raise ValueError(value)
        return dt.date.fromisoformat(value)
    return value


def brute_force_load(lines, feed):
    """Rows of every accepted file, and per-file (data_lines, accepted)."""
    schema = landing.FEED_SCHEMAS[feed]
    files = defaultdict(list)
    for r in lines:
        if r["feed"] == feed:
            text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
            files[r["file_name"]].append((r["line_no"], text))
    rows, audit = [], {}
    for name, file_lines in files.items():
        file_lines.sort()
        numbered = dict(file_lines)
        data = [(no, text) for no, text in file_lines if no > 1 and text != ""]
        ok = 1 in numbered
        parsed = []
        if ok:
            header = next(csv.reader([numbered[1]]))
            ok = all(c in header for c in schema.fieldNames())
        if ok:
            for no, text in data:
                fields = next(csv.reader([text]))
                if len(fields) != len(header):
                    ok = False
                    break
                try:
                    values = []
                    for f in schema.fields:
                        raw = fields[header.index(f.name)]
                        values.append(None if raw == "" else _cast(raw, f.dataType.simpleString()))
                except ValueError:
                    ok = False
                    break
                parsed.append((name, no, *values))
        audit[name] = (len(data), ok)
        if ok:
            rows.extend(parsed)
    return rows, audit


# Made-up landing files covering the parsing rules.
EDGE_FILES = {
    "orders/quoted.csv": [
        "order_id,region,product,order_date,requested_delivery_date,actual_delivery_date,quantity,note\r",
        '1,NA,A,2024-01-02,2024-01-07,,5,"late, but ""fine"""\r',
        "2, EU,B,2024-01-03,,2024-01-09,-3,\r",
        "2, EU,B,2024-01-03,,2024-01-09,-3,\r",
        "",
    ],
    "orders/reordered.csv": [
        "quantity,order_date,note,product,region,requested_delivery_date,actual_delivery_date,order_id",
        "7,2024-02-01,x,AA,LATAM,2024-02-06,2024-02-05,9000000000",
    ],
    "orders/bad_date.csv": [
        "order_id,region,product,order_date,requested_delivery_date,actual_delivery_date,quantity",
        "3,NA,A,2024-02-30,2024-03-04,,1",
    ],
    "orders/fraction.csv": [
        "order_id,region,product,order_date,requested_delivery_date,actual_delivery_date,quantity",
        "4,NA,A,2024-02-01,2024-02-06,,1.5",
    ],
    "orders/plus_sign.csv": [
        "order_id,region,product,order_date,requested_delivery_date,actual_delivery_date,quantity",
        "5,NA,A,2024-02-01,2024-02-06,,+5",
    ],
    "orders/missing_column.csv": [
        "order_id,region,product,order_date,actual_delivery_date,quantity",
        "6,NA,A,2024-02-01,,1",
    ],
    "orders/short_line.csv": [
        "order_id,region,product,order_date,requested_delivery_date,actual_delivery_date,quantity",
        "7,NA,A,2024-02-01,2024-02-06,",
    ],
    "inventory/ok.csv": [
        "region,date,product,warehouse_capacity,stock_level",
        "NA,2024-03-01,A,100,-4",
        "na ,2024-03-01,A,100,",
    ],
    "production/huge.csv": [
        "date,plant,region,product,produced_quantity,production_capacity",
        "2024-03-01,P_NA,NA,A,99999999999,10",
    ],
}


@pytest.fixture(scope="module")
def edge_lines(spark):
    rows = []
    line_id = 0
    for name, lines in EDGE_FILES.items():
        for no, line in enumerate(lines, start=1):
            line_id += 1
            rows.append((line_id, name, name.split("/")[0], no, line))
    return spark.createDataFrame(rows, "line_id long, file_name string, feed string, line_no int, line string")


def _check_feed(lines_df, feed):
    lines = [r.asDict() for r in lines_df.collect()]
    expected_rows, expected_audit = brute_force_load(lines, feed)
    got = [tuple(r) for r in landing.load_feed_files(lines_df, feed).collect()]
    assert sorted(got, key=str) == sorted(expected_rows, key=str)
    audit = {
        r.file_name: (r.data_lines, r.accepted)
        for r in landing.file_audit(lines_df).where(f"feed = '{feed}'").collect()
    }
    assert audit == expected_audit
    return got, audit


@pytest.mark.parametrize("feed", ["orders", "production", "inventory"])
def test_edge_files_match_brute_force(edge_lines, feed):
    _check_feed(edge_lines, feed)


def test_edge_file_verdicts(edge_lines):
    audit = {r.file_name: (r.accepted, r.reason) for r in landing.file_audit(edge_lines).collect()}
    accepted = {name for name, (ok, _) in audit.items() if ok}
    assert accepted == {"orders/quoted.csv", "orders/reordered.csv", "inventory/ok.csv"}
    assert all(reason for ok, reason in audit.values() if not ok)
    orders = landing.load_feed_files(edge_lines, "orders").orderBy("file_name", "line_no").collect()
    assert [(r.order_id, r.region, r.quantity) for r in orders] == [
        (1, "NA", 5), (2, " EU", -3), (2, " EU", -3), (9000000000, "LATAM", 7)
    ]


@pytest.mark.parametrize("feed", ["orders", "production", "inventory"])
def test_landing_sample_matches_brute_force(spark, sample_dir, feed):
    lines_df = tables.read_landing_lines(spark, sample_dir)
    got, audit = _check_feed(lines_df, feed)
    # Accepted files contribute every data line; rejected ones none.
    assert len(got) == sum(n for n, ok in audit.values() if ok)


def test_csv_folder_reader_matches_line_table(spark, edge_lines, tmp_path):
    for name, lines in EDGE_FILES.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines), newline="")
    from_files = landing.lines_from_csv_files(spark, str(tmp_path))
    for feed in ("orders", "production", "inventory"):
        a = sorted(tuple(r) for r in landing.load_feed_files(from_files, feed).collect())
        b = sorted(tuple(r) for r in landing.load_feed_files(edge_lines, feed).collect())
        assert a == b


def test_typed_schema(edge_lines):
    loaded = landing.load_feed_files(edge_lines, "orders")
    assert [f.dataType for f in loaded.schema.fields][2:] == [f.dataType for f in schemas.ORDERS.fields]


def test_landing_daily_table_equals_daily_table_of_brute_force_loads(spark, sample_dir):
    from stockflow import jobs
    from stockflow.plans import pipeline

    lines_df = tables.read_landing_lines(spark, sample_dir)
    lines = [r.asDict() for r in lines_df.collect()]
    feeds = {}
    for feed, schema in landing.FEED_SCHEMAS.items():
        rows, _ = brute_force_load(lines, feed)
        feeds[feed] = spark.createDataFrame([r[2:] for r in rows], schema)
    expected = sorted((tuple(r) for r in pipeline.daily_from_feeds(feeds).collect()), key=str)
    got = sorted((tuple(r) for r in jobs.landing_daily_table(spark, sample_dir).collect()), key=str)
    assert len(got) > 0
    assert got == expected
