"""User-facing inputs: dashboard requests on the command line and folders of CSV files."""

from __future__ import annotations

import pytest

from stockflow import __main__ as command_line
from stockflow import jobs
from stockflow.plans.dashboard import Request
from stockflow.sources import landing


def write_feed(folder, feed: str, name: str, rows: list[dict]) -> None:
    names = landing.FEED_SCHEMAS[feed].fieldNames()
    path = folder / feed / name
    path.parent.mkdir(parents=True, exist_ok=True)
    lines = [",".join(names), *(",".join(str(row.get(n, "")) for n in names) for row in rows)]
    path.write_text("\n".join(lines) + "\n", newline="")


@pytest.fixture
def small_blocks(spark):
    """Read files in blocks of 40 bytes, so that even small ones are split."""
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_lines_of_split_files_keep_their_numbers(spark, tmp_path, small_blocks):
    texts = {
        "orders/long.csv": "\n".join(f"line {i}" + "x" * (i % 50) for i in range(200)),
        "orders/ends.csv": "a\r\n\n\rb\r\r\n",
        "inventory/empty.csv": "",
    }
    for name, text in texts.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text, newline="")
    rows = landing.lines_from_csv_files(spark, str(tmp_path))
    got = {(r.file_name, r.feed, r.line_no, r.line) for r in rows.collect()}
    expected = set()
    for name, text in texts.items():
        if not text:
            continue
        lines = text.removesuffix("\n").split("\n")
        expected |= {(name, name.split("/")[0], i, line) for i, line in enumerate(lines, 1)}
    assert got == expected


def test_parts_of_a_file_share_its_header_and_verdict(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "LINES_PER_PART", 3)
    cells = [{"date": f"2024-01-{d:02d}", "region": "NA", "product": "A"} for d in range(1, 21)]
    write_feed(tmp_path, "inventory", "good.csv", cells)
    write_feed(tmp_path, "inventory", "bad.csv", [*cells, {"date": "2024-13-01"}])
    lines = landing.lines_from_csv_files(spark, str(tmp_path))
    loaded = landing.load_feed_files(lines, "inventory").collect()
    assert sorted((r.file_name, str(r.date)) for r in loaded) == [("inventory/good.csv", c["date"]) for c in cells]
    audit = {r.file_name: (r.data_lines, r.accepted, r.reason) for r in landing.file_audit(lines).collect()}
    assert audit == {
        "inventory/good.csv": (20, True, None),
        "inventory/bad.csv": (21, False, "line 22: bad date value"),
    }


def test_refresh_from_csv_counts_rows_and_repeats(spark, tmp_path):
    cell = {"date": "2024-01-01", "region": "NA", "product": "A"}
    write_feed(tmp_path, "orders", "a.csv", [{"order_id": 1, "region": "NA", "product": "A"}] * 2)
    write_feed(tmp_path, "production", "a.csv", [cell])
    write_feed(tmp_path, "inventory", "a.csv", [cell, cell, {**cell, "date": "2024-01-02"}])
    assert tuple(jobs.refresh_from_csv(spark, str(tmp_path)).first()) == (2, 1, 3, 0, 1)


def test_request_options_reach_the_job(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    out = str(tmp_path / "slice")
    command_line.main(["filter_slice", sample_dir, "--regions", "NA", "--start", "2024-05-01", "--out", out])
    got = spark.read.parquet(out)
    assert [r.region for r in got.select("region").distinct().collect()] == ["NA"]
    assert str(got.agg({"date": "min"}).first()[0]) >= "2024-05-01"
    assert got.count() == jobs.filter_slice(spark, sample_dir, Request(["NA"], None, "2024-05-01", None)).count()


def test_tabs_cover_all_dates_unless_asked(spark, sample_dir):
    periods = jobs.otif_period_ranking(spark, sample_dir).count()
    tab = jobs.problem_tab(spark, sample_dir).where("section = 'otif_period_ranking'")
    assert periods > 2 and tab.select("item").distinct().count() == periods


def test_request_options_are_refused_by_other_jobs(sample_dir):
    with pytest.raises(SystemExit):
        command_line.main(["otif_by_region", sample_dir, "--regions", "NA"])
