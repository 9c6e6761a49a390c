"""Incremental landing loads: new files only, no doubled rows on a rerun."""

from __future__ import annotations

from stockflow.streaming import load_available_files, read_loaded

# Made-up landing files for the test.
FIRST = {
    "orders/a.csv": "order_id,region,product,order_date,requested_delivery_date,actual_delivery_date,quantity\n"
    "1,NA,A,2024-01-02,2024-01-07,,5\n2,EU,B,2024-01-03,2024-01-08,2024-01-09,3\n",
    "orders/bad.csv": "order_id,region,product,order_date,requested_delivery_date,actual_delivery_date,quantity\n"
    "3,NA,A,2024-13-02,2024-01-07,,5\n",
    "inventory/a.csv": "date,region,product,stock_level,warehouse_capacity\n2024-01-02,NA,A,10,100\n",
}
SECOND = {
    "orders/b.csv": "quantity,order_id,region,product,order_date,requested_delivery_date,actual_delivery_date\n"
    "7,4,NA,A,2024-01-05,2024-01-10,2024-01-09\n",
}


def _write(folder, files):
    for name, text in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)


def test_stream_loads_each_file_once(spark, tmp_path):
    landing_dir, root, checkpoint = tmp_path / "landing", str(tmp_path / "lake"), str(tmp_path / "ckpt")
    _write(landing_dir, FIRST)
    load_available_files(spark, str(landing_dir), root, checkpoint)
    assert sorted(r.order_id for r in read_loaded(spark, root, "orders").collect()) == [1, 2]
    assert read_loaded(spark, root, "inventory").count() == 1

    _write(landing_dir, SECOND)
    load_available_files(spark, str(landing_dir), root, checkpoint)
    load_available_files(spark, str(landing_dir), root, checkpoint)
    orders = read_loaded(spark, root, "orders")
    assert sorted(r.order_id for r in orders.collect()) == [1, 2, 4]
    audit = spark.read.parquet(f"{root}/reports/file_audit")
    rejected = [r.file_name for r in audit.where("NOT accepted").collect()]
    assert rejected == ["orders/bad.csv"]
