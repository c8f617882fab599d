"""Journeys with changes of train, by planned times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permway.functions.exprs import ts_lit
from permway.operators.delays import stop_offsets
from permway.plans import frames
from permway.plans.frames import Tables
from permway.session import stored


def _lines(db: Tables) -> DataFrame:
    """One row per route: its runs' starts in order, and its stops with their offsets in seconds.

    All runs of a route keep the same times after their start, so none
    overtakes another: the first to leave is the first to arrive everywhere.
    Starts lie in blocks of about the square root of their number, so that the
    next one after a moment is found by looking at few of them.
    """
    starts = (frames.runs(db, ["route_id"]).groupBy("route_id")
              .agg(F.array_sort(F.collect_set("starting_ts")).alias("starts")).where(F.size("starts") > 0))
    width = F.ceil(F.sqrt(F.size("starts"))).cast("int")
    blocks = F.transform(F.sequence(F.lit(1), F.size("starts"), width), lambda i: F.slice("starts", i, width))
    starts = starts.select("route_id", blocks.alias("starts"))
    stops = (stop_offsets(db).where(F.col("station_id").isNotNull() & F.col("visiting_order").isNotNull())
             .groupBy("route_id").agg(F.collect_list(F.struct("visiting_order", "station_id", "arrival", "departure")).alias("stops")))
    return starts.join(stops, "route_id")


def fastest_journeys(db: Tables, ready_at: str | dt.datetime) -> DataFrame:
    """Earliest planned arrival between all stations for a traveller ready at ``ready_at``.

    Searches from all stations at once, one more ride each round.  A round
    takes the stations where the last one improved an arrival, boards the next
    run of every route there, and keeps the earliest arrival at each later
    stop.  It ends when no arrival improves.  An arrival is first found with
    the fewest rides that reach it, so these are kept with it.

    Output: from_station_id, to_station_id, arrival, rides.
    """
    lines = stored(_lines(db), "lines")
    boards = lines.select("route_id", F.explode("stops").alias("s")).where("s.departure is not null").select(
        "route_id", "s.station_id", F.col("s.visiting_order").alias("board"), "s.departure")
    best = stored(boards.select("station_id").distinct()
                  .select(F.col("station_id").alias("origin"), "station_id", ts_lit(ready_at).alias("arrival"), F.lit(0).alias("rides")), "arrivals")
    latest, rides = best, 0
    while not latest.isEmpty():
        rides += 1
        # of the runs still to leave a stop, the first: it is in the first block that ends late enough
        ready = F.timestamp_add("SECOND", -F.col("departure"), F.col("arrival"))
        block = F.get(F.filter("starts", lambda b: F.get(b, F.size(b) - 1) >= F.col("ready")), F.lit(0))
        boarded = (latest.join(boards, "station_id").select("origin", "route_id", "board", ready.alias("ready"))
                   .join(lines, "route_id")
                   .withColumn("start", F.array_min(F.filter(block, lambda s: s >= F.col("ready"))))
                   .where(F.col("start").isNotNull()))
        reached = (boarded.select("origin", "board", "start", F.explode("stops").alias("s"))
                   .where("s.visiting_order > board and s.arrival is not null")
                   .select("origin", "s.station_id", F.timestamp_add("SECOND", F.col("s.arrival"), F.col("start")).alias("arrival")))
        # one shuffle brings what is known and what is new together
        known = best.select("origin", "station_id", "arrival", F.col("arrival").alias("known"), "rides")
        both = (known.unionByName(reached, allowMissingColumns=True).groupBy("origin", "station_id")
                .agg(F.min("arrival").alias("arrival"), F.min("known").alias("known"), F.min("rides").alias("rides")))
        as_before = F.col("arrival") == F.col("known")
        best = stored(both.select("origin", "station_id", "arrival", F.when(as_before, F.col("rides")).otherwise(rides).alias("rides")), "arrivals")
        latest = best.where(F.col("rides") == rides)
    return (best.where(F.col("origin") != F.col("station_id"))
            .select(F.col("origin").alias("from_station_id"), F.col("station_id").alias("to_station_id"), "arrival", "rides"))
