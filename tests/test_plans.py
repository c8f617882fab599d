"""Physical plans of the reports: no pairwise products, no Python in the data path,
and scans that read only the columns they need."""

from __future__ import annotations

import pytest

from conftest import data_dir
from permway import jobs
from permway.operators import changes, journeys, table_changes
from permway.sources import relational
from permway.sources.tables import open_tables

REPORTS = [n for n, f in vars(jobs).items()
           if callable(f) and getattr(f, "__module__", "") == "permway.jobs" and not n.startswith("_")
           and not n.endswith("_stream") and n not in {
               "validate_tables", "load_railway_tables", "write_tables", "record_refunds",
               "transfer_staff", "ingest_booking_feed", "booking_stream_ingest",
               "refund_risk_model", "delay_forecast_model", "station_reachability",
               "network_components", "check_types"}]

# Spark can't take accents off letters, so names are made plain in Arrow batches.
ARROW_ALLOWED = {"traveller_matches"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_pairwise_product_or_python(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan or (bad == "ArrowEvalPython" and name in ARROW_ALLOWED), f"{name}: {bad}"


def test_booking_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.revenue_by_zone(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "tickets" in line]
    assert scans and all("passengers" not in line.split("ReadSchema")[-1] for line in scans)


def test_time_window_is_pushed_to_the_scan(spark):
    plan = _plan(jobs.trains_between(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "train_schedule" in line]
    assert scans and any("starting_ts" in line.split("PushedFilters")[-1] for line in scans)


def test_passenger_report_reads_only_its_field(spark):
    plan = _plan(jobs.passenger_age_groups(spark, data_dir("sf0.001")))
    schemas = [line.split("ReadSchema")[-1] for line in plan.splitlines() if "FileScan parquet" in line]
    assert schemas and all("dob" in s and "seat_number" not in s and "passenger_id" not in s for s in schemas)


def test_lists_of_name_halves_are_not_broadcast(spark):
    joins = [line for line in _plan(jobs.traveller_matches(spark, data_dir("sf0.001"))).splitlines() if "Join" in line and "levenshtein" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_booking_checks_move_no_passenger_lists(spark):
    db = open_tables(spark, data_dir("sf0.001"))
    gathered = [line for line in _plan(changes.booking_decisions(db, db["tickets"], db["payment"])).splitlines() if "Aggregate(keys=" in line]
    assert gathered and not any("passengers#" in line for line in gathered)


@pytest.fixture
def stored_plans(monkeypatch):
    """The plans of the tables that a module stores on its way, by label."""
    def watch(module) -> dict[str, list[str]]:
        plans, store = {}, module.stored

        def stored(frame, label):
            plans.setdefault(label, []).append(_plan(frame))
            return store(frame, label)

        monkeypatch.setattr(module, "stored", stored)
        return plans

    return watch


def test_appended_rows_are_compared_by_digest(spark, stored_plans):
    plans, db = stored_plans(table_changes), open_tables(spark, data_dir("sf0.001"))
    table_changes.append_rows(db.replace(tickets=db["tickets"].limit(0)), {"tickets": db["tickets"]})
    grouped = [line for line in plans["rejected"][0].splitlines() if "Aggregate(keys=" in line]
    assert grouped and not any("passengers#" in line for line in grouped)


def test_only_copied_rows_are_shuffled_whole(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (None, "b"), (None, "b"), (3, "c")], "k int, v string")
    few, many = relational.without_copies(rows), relational.without_copies(rows, most=1)
    assert _plan(few).count("BroadcastHashJoin") == 2 and "Join" not in _plan(many)
    want = {(1, "a"), (2, None), (None, "b"), (3, "c")}
    for got in (few, many):
        found = [tuple(r) for r in got.collect()]
        assert len(found) == 4 and set(found) == want


def test_a_round_of_journeys_shuffles_once(spark, stored_plans):
    plans = stored_plans(journeys)
    journeys.fastest_journeys(open_tables(spark, data_dir("sf0.001")), "2026-04-10 08:00:00")
    assert len(plans["arrivals"]) > 2
    assert all(plan.count("Exchange hashpartitioning") == 1 for plan in plans["arrivals"])
