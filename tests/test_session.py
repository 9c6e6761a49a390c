"""Session helpers: cluster settings and per-source layer roots."""

from __future__ import annotations

from stockflow.session import cluster_conf, lake_root, shared_dir


def test_cluster_conf_scales_shuffle_partitions():
    assert cluster_conf(8000)["spark.sql.shuffle.partitions"] == "24000"
    small = cluster_conf(8)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert small["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == "200"


def test_layer_roots_live_under_the_shared_folder(spark, tmp_path):
    root = shared_dir(spark)
    a = lake_root(spark, str(tmp_path / "feeds_a"))
    b = lake_root(spark, str(tmp_path / "feeds_b") + "/")
    assert a.startswith(root + "/lake-") and b.startswith(root + "/lake-")
    assert a != b
    assert lake_root(spark, str(tmp_path / "feeds_a") + "/") == a
    remote = lake_root(spark, "s3a://bucket/feeds")
    assert remote == lake_root(spark, "s3a://bucket/feeds/")
