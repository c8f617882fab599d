"""Approximate reports checked against exact counts within their error bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from permway.operators import sketches
from permway.plans import frames
from permway.sources.tables import open_tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_unique_bookers_within_five_percent(spark, folder):
    db = open_tables(spark, data_dir(folder))
    exact = {r[0]: r[1] for r in db["tickets"].where(F.col("booking_ts").isNotNull())
             .groupBy(F.to_date("booking_ts")).agg(F.count_distinct("user_id")).collect()}
    est = {r.booking_date: r.unique_bookers_estimate
           for r in sketches.approx_daily_unique_bookers(db).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_boarding_stations_heavy_hitters(spark, folder):
    db = open_tables(spark, data_dir(folder))
    b = frames.bookings(db, ["pnr", "boarding_station"])
    counts = {r[0]: r[1] for r in b.groupBy("boarding_station").count().collect()}
    total = sum(counts.values())
    got = {r.boarding_station: r.bookings_estimate
           for r in sketches.approx_top_boarding_stations(db).collect()}
    for s, c in counts.items():
        if c >= 0.01 * total:
            assert s in got
        if c < 0.009 * total:
            assert s not in got
    assert all(abs(got[s] - counts[s]) <= 0.02 * counts[s] for s in got)
