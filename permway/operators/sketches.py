"""Approximate reports built on Spark's mergeable sketches.

The sketches are aggregate functions, so they build per partition and
merge after the shuffle like any partial aggregate; no group is collected
into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permway.plans import frames
from permway.plans.frames import Tables

# HyperLogLog with 2^16 registers: relative standard error about 0.4%.
HLL_LG_K = 16
# Quantile accuracy of percentile_approx: rank error at most n / 10000.
PERCENTILE_ACCURACY = 10000
# Frequent-items sketch: items tracked at least.
TOP_K_TRACKED = 32768


def approx_daily_unique_bookers(db: Tables) -> DataFrame:
    """Estimated distinct booking accounts per booking date (HLL sketch).

    Copies of a booking name the same account, so they cannot change a
    distinct count and no deduplication shuffle is needed.
    """
    return (db["tickets"].where(F.col("booking_ts").isNotNull())
            .groupBy(F.to_date("booking_ts").alias("booking_date"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K))
                 .cast("double").alias("unique_bookers_estimate")))


def approx_delay_percentiles(db: Tables) -> DataFrame:
    """Approximate median and 90th percentile of current delays per route of the run."""
    per = frames.current_reports(db)
    r = frames.runs(db, ["train_id", "starting_ts", "route_id"])
    ro = db["route"].select("route_id")
    j = (per.join(r, (per.schedule_train_id == r.train_id)
                  & (per.schedule_starting_ts == r.starting_ts))
         .join(ro, "route_id"))
    q = F.percentile_approx("delay_minutes", [0.5, 0.9], PERCENTILE_ACCURACY)
    return (j.groupBy("route_id").agg(F.count(F.lit(1)).alias("reports"), q.alias("q"))
            .select("route_id", "reports", F.col("q")[0].cast("int").alias("p50_delay_minutes"),
                    F.col("q")[1].cast("int").alias("p90_delay_minutes")))


def approx_top_boarding_stations(db: Tables, share: float = 0.01) -> DataFrame:
    """Boarding stations holding at least ``share`` of all bookings, with estimated counts.

    A frequent-items sketch per partition is merged into one.  It tracks
    enough items to keep its count error, 3.5 N over their number, within 5%
    of the threshold, and returns as many as can reach 90% of it.  Stations are kept when the
    estimate reaches 95% of the threshold, which admits every station at
    the threshold and none below 90% of it.
    """
    b = frames.bookings(db, ["pnr", "boarding_station"])
    tracked, returned = max(TOP_K_TRACKED, math.ceil(70 / share)), math.ceil(1 / (0.9 * share)) + 1
    total = b.agg(F.count(F.lit(1))).scalar()
    top = b.agg(F.expr(f"approx_top_k(boarding_station, {returned}, {tracked})")
                .alias("top"))
    return (top.select(F.explode("top").alias("t"))
            .select(F.col("t.item").alias("boarding_station"),
                    F.col("t.count").cast("double").alias("bookings_estimate"))
            .where(F.col("bookings_estimate") >= F.lit(0.95 * share) * total))
