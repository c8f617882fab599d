"""Streaming jobs: final tables against batch SQL, and restarts over a landing folder."""

from __future__ import annotations

import os
import uuid

import pytest

from compare import assert_same_rows
from conftest import data_dir, duck_views
from permway import jobs
from permway.sources.tables import open_tables
from permway.streaming import feeds
from permway.streaming import jobs as stream

CASES = [
    ("refund_totals_stream", stream.REFUND_TOTALS_STREAM_SQL),
    ("booking_bursts_stream", stream.BOOKING_BURSTS_STREAM_SQL),
    ("delay_by_station_hour_stream", stream.DELAY_BY_STATION_HOUR_STREAM_SQL),
    ("live_status_upsert_stream", stream.LIVE_STATUS_UPSERT_STREAM_SQL),
    ("booking_stream_ingest", stream.BOOKING_STREAM_INGEST_SQL),
    ("delay_warnings_stream", stream.DELAY_WARNINGS_STREAM_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_result_equals_batch_sql(spark, name, sql):
    folder = data_dir("odd")
    assert_same_rows(getattr(jobs, name)(spark, folder), duck_views(folder), sql)


def test_live_status_survives_restart_and_late_reports(spark, scratch):
    db = open_tables(spark, data_dir("odd"))
    lts = db["live_train_status"]
    # Newest reports arrive first; the older half and a repeat of everything arrive later.
    newer = lts.where("reported_time >= '2026-05-01'")
    older = lts.where("reported_time < '2026-05-01'")
    root = os.path.join(scratch, f"upsert-{uuid.uuid4().hex[:8]}")
    state, log = f"{root}/state", f"{root}/log"
    land = os.path.join(root, "landing")
    newer.write.parquet(f"{land}/a")
    src = feeds.folder_stream(spark, land + "/*", "live_train_status", max_files_per_trigger=1)
    feeds.run_to_end(stream.live_status_upsert_writer(src, state, log))
    older.write.parquet(f"{land}/b")
    lts.write.parquet(f"{land}/c")
    src = feeds.folder_stream(spark, land + "/*", "live_train_status", max_files_per_trigger=1)
    feeds.run_to_end(stream.live_status_upsert_writer(src, state, log))
    con = duck_views(data_dir("odd"))
    assert_same_rows(stream.live_status(spark, log), con, stream.LIVE_STATUS_UPSERT_STREAM_SQL)


def test_refund_totals_count_repeats_once_across_restarts(spark, scratch):
    db = open_tables(spark, data_dir("odd"))
    refunds = db["ticket_refund"]
    root = os.path.join(scratch, f"refunds-{uuid.uuid4().hex[:8]}")
    land = os.path.join(root, "landing")
    refunds.write.parquet(f"{land}/a")
    src = feeds.folder_stream(spark, land + "/*", "ticket_refund")
    feeds.run_to_end(stream.refund_totals_writer(src, f"{root}/state", f"{root}/log"))
    refunds.write.parquet(f"{land}/b")
    src = feeds.folder_stream(spark, land + "/*", "ticket_refund")
    feeds.run_to_end(stream.refund_totals_writer(src, f"{root}/state", f"{root}/log"))
    assert_same_rows(stream.refund_totals(spark, f"{root}/log"), duck_views(data_dir("odd")),
                     stream.REFUND_TOTALS_STREAM_SQL)


def test_one_warning_per_booking_and_station_across_restarts(spark, scratch):
    db = open_tables(spark, data_dir("odd"))
    reports = db["live_train_status"]
    root = os.path.join(scratch, f"warnings-{uuid.uuid4().hex[:8]}")
    # the later half arrives first, then the earlier one with repeats of the first
    for n, part in enumerate((reports.where("reported_time >= '2026-05-01'"), reports)):
        part.repartition(3).write.parquet(f"{root}/landing/{n}")
        source = feeds.folder_stream(spark, f"{root}/landing/*", "live_train_status", max_files_per_trigger=1)
        feeds.run_to_end(stream.delay_warnings_writer(source, db["tickets"], f"{root}/state", f"{root}/log"))
    found = stream.delay_warnings(spark, f"{root}/log")
    assert_same_rows(found, duck_views(data_dir("odd")), stream.DELAY_WARNINGS_STREAM_SQL)
    issued = stream.issued_warnings(spark, f"{root}/log")
    assert issued.count() == issued.select("pnr", "station_id").distinct().count() == found.count() > 0
