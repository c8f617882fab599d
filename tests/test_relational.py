"""The 25 normalised tables: their rows, the way back to the feeds, and broken rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import data_dir, duck_views
from permway import jobs
from permway.sources import relational, storage
from permway.sources.tables import open_tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rows_of_all_tables(spark, folder):
    rows = jobs.build_relational_model(spark, data_dir(folder))
    assert rows.count() == 25 == len({*relational.PARTS, "seat"}) and relational.KEYS.keys() == {*relational.PARTS, "seat"}
    assert_same_rows(rows, duck_views(data_dir(folder)), relational.BUILD_RELATIONAL_MODEL_SQL)


def test_feeds_come_back_from_the_tables(spark, scratch):
    db = open_tables(spark, data_dir("sf0.001"))
    version, manifest = storage.write_tables(relational.split_feeds(db), f"{scratch}/normalised")
    parts = relational.read_parts(spark, version)
    again = relational.join_parts(parts)
    report = relational.feed_differences(db.replace(live_train_status=parts["live_train_status"]), again).collect()
    assert all((r.missing, r.extra) == (0, 0) and r.rows > 0 for r in report), report
    split = relational.split_feeds(db.replace(**again))
    assert {n: t.count() for n, t in split.items()} == {r.table_name: r.rows_written for r in manifest.collect()}


def test_missing_parents_and_children(spark):
    db = open_tables(spark, data_dir("sf0.001"))
    parts = relational.split_feeds(db)
    shed, train = parts["maintenance_shed"].first().shed_id, parts["train"].first().train_id
    broken = parts | {"maintenance_shed": parts["maintenance_shed"].where(F.col("shed_id") != shed), "coach": parts["coach"].where(F.col("train_id") != train),
                      "zone": parts["zone"].unionByName(parts["zone"].limit(1).withColumn("zone_name", F.lit("Other")))}
    found = {(r.table_name, r.rule): r.violations for r in relational.broken_rules(broken).collect()}
    assert found["zone", "key"] == 1 and found["seat", "reference"] > 0
    assert found["locomotive", "reference"] == db["locomotive"].where(F.col("shed_id") == shed).count()
    feeds = relational.join_parts(broken)
    assert feeds["train"].where(F.col("train_id") == train).first().coaches == []
    assert feeds["locomotive"].where(F.col("shed_id") == shed).where("shed_name is null").count() == found["locomotive", "reference"]
