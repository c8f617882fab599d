"""Batch writes: decisions against SQL, round trips and reruns."""

from __future__ import annotations

import os
import uuid
from collections import Counter

import pytest

from compare import assert_same_rows, rows_of_spark
from conftest import data_dir, duck_views
from permway import jobs
from permway.operators import changes
from permway.sources import storage
from permway.sources.schemas import FEEDS
from permway.sources.tables import open_tables

CASES = [("record_refunds", changes.RECORD_REFUNDS_SQL),
         ("transfer_staff", changes.TRANSFER_STAFF_SQL),
         ("ingest_booking_feed", changes.INGEST_BOOKING_FEED_SQL),
         ("load_railway_tables", storage.LOAD_RAILWAY_TABLES_SQL),
         ("write_tables", storage.WRITE_TABLES_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_write_job_matches_sql(spark, folder, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, data_dir(folder)), duck_views(data_dir(folder)), sql)


def test_published_tables_read_back_exactly(spark, scratch):
    db = open_tables(spark, data_dir("odd"))
    root = os.path.join(scratch, f"pub-{uuid.uuid4().hex[:8]}")
    first, _ = storage.write_tables(db, root)
    second, _ = storage.write_tables(db, root)
    assert first != second
    back = storage.read_published(spark, first)
    for name in FEEDS:
        assert back[name].schema.simpleString() == db[name].schema.simpleString()
        assert Counter(rows_of_spark(back[name])) == Counter(rows_of_spark(db[name]))
    with pytest.raises(FileNotFoundError):
        storage.read_published(spark, os.path.join(root, "v-missing"))


def test_load_rerun_gives_same_tables(spark, scratch):
    target = os.path.join(scratch, f"load-{uuid.uuid4().hex[:8]}")
    first = sorted(map(tuple, jobs.load_railway_tables(spark, data_dir("odd"), target).collect()))
    again = sorted(map(tuple, jobs.load_railway_tables(spark, data_dir("odd"), target).collect()))
    assert first == again
    assert all(read >= written for _, read, written in first)


def test_transfer_is_idempotent(spark):
    db = open_tables(spark, data_dir("odd"))
    once, _ = changes.transfer_staff(db, changes.transfers_from_checker_assignments(db))
    twice, _ = changes.transfer_staff(db.replace(staff=once),
                                      changes.transfers_from_checker_assignments(db.replace(staff=once)))
    assert Counter(rows_of_spark(once)) == Counter(rows_of_spark(twice))
    assert once.count() == db["staff"].count()


def test_rejected_booking_leaves_nothing_behind(spark, scratch):
    store = os.path.join(scratch, f"ingest-{uuid.uuid4().hex[:8]}")
    decisions = jobs.ingest_booking_feed(spark, data_dir("odd"), store)
    rejected = {r.pnr for r in decisions.where("NOT accepted").collect()}
    kept = spark.read.parquet(f"{store}/tickets.parquet").select("pnr").collect()
    kept_passengers = spark.read.parquet(f"{store}/passenger.parquet").select("pnr").distinct().collect()
    assert rejected and not rejected & {r.pnr for r in kept}
    assert not rejected & {r.pnr for r in kept_passengers}


def test_recording_refunds_again_adds_none(spark, scratch):
    store = f"{scratch}/refunds-again"
    sizes = []
    for _ in range(2):
        jobs.record_refunds(spark, data_dir("odd"), store=store)
        sizes.append(spark.read.parquet(f"{store}/ticket_refund.parquet").count())
    assert sizes[0] == sizes[1] > 0
