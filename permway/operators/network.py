"""Timetable and network reports: runs between stations, stations, routes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from permway.functions import duck
from permway.functions.exprs import ratio, seconds_between, ts_lit
from permway.plans import frames
from permway.plans.frames import Tables


def _named_runs(db: Tables, runs: DataFrame) -> DataFrame:
    """Runs whose train and both end stations exist, with their names."""
    t = db["train"].select("train_id", "train_name", "train_type",
                           F.col("route_id").alias("train_route_id"))
    src = frames.stations(db, [F.col("station_id").alias("source_station_id"),
                               F.col("station_name").alias("source_station")])
    dst = frames.stations(db, [F.col("station_id").alias("destination_station_id"),
                               F.col("station_name").alias("destination_station")])
    return runs.join(t, "train_id").join(src, "source_station_id").join(dst, "destination_station_id")


def trains_between(db: Tables, window_start: str | dt.datetime, window_end: str | dt.datetime,
                   source_station_id: str | None = None,
                   destination_station_id: str | None = None) -> DataFrame:
    """Runs departing in the closed window, with their train, route and end stations."""
    r = (frames.runs(db, ["train_id", "starting_ts", "ending_ts", "source_station_id",
                          "destination_station_id"])
         .where(F.col("starting_ts").between(ts_lit(window_start), ts_lit(window_end))))
    if source_station_id is not None:
        r = r.where(F.col("source_station_id") == source_station_id)
    if destination_station_id is not None:
        r = r.where(F.col("destination_station_id") == destination_station_id)
    routes = db["route"].select(F.col("route_id").alias("train_route_id"), "route_name")
    return (_named_runs(db, r).join(routes, "train_route_id")
            .select("train_id", "train_name", "train_type", "route_name", "starting_ts",
                    "ending_ts", "source_station_id", "source_station", "destination_station_id",
                    "destination_station"))


TRAINS_BETWEEN_SQL = """
SELECT r.train_id, t.train_name, t.train_type, ro.route_name, r.starting_ts, r.ending_ts,
       r.source_station_id, s.station_name AS source_station, r.destination_station_id,
       d.station_name AS destination_station
FROM (SELECT DISTINCT * FROM train_schedule) r JOIN train t ON t.train_id = r.train_id
JOIN route ro ON ro.route_id = t.route_id
JOIN station s ON s.station_id = r.source_station_id
JOIN station d ON d.station_id = r.destination_station_id
WHERE r.starting_ts BETWEEN TIMESTAMP '2026-04-10 00:00:00' AND TIMESTAMP '2026-04-12 23:59:59'
"""


def upcoming_schedules(db: Tables, as_of: str | dt.datetime, train_id: str | None = None) -> DataFrame:
    """Runs departing strictly after ``as_of``."""
    r = (frames.runs(db, ["train_id", "starting_ts", "ending_ts", "source_station_id",
                          "destination_station_id"])
         .where(F.col("starting_ts") > ts_lit(as_of)))
    if train_id is not None:
        r = r.where(F.col("train_id") == train_id)
    return _named_runs(db, r).select("train_id", "train_name",
                                     F.col("starting_ts").alias("departure_time"),
                                     F.col("ending_ts").alias("arrival_time"),
                                     "source_station", "destination_station")


UPCOMING_SCHEDULES_SQL = """
SELECT r.train_id, t.train_name, r.starting_ts AS departure_time, r.ending_ts AS arrival_time,
       s.station_name AS source_station, d.station_name AS destination_station
FROM (SELECT DISTINCT * FROM train_schedule) r JOIN train t ON t.train_id = r.train_id
JOIN station s ON s.station_id = r.source_station_id
JOIN station d ON d.station_id = r.destination_station_id
WHERE r.starting_ts > TIMESTAMP '2026-05-01 12:00:00'
"""


def unserved_nearby_stations(db: Tables, n: int = 5) -> DataFrame:
    """Per anchor station, the first ``n`` stations by name in its division or
    zone that no run starting at the anchor ends at.

    Pairs within a zone are never enumerated.  Stations are numbered by name
    inside each zone and each division; an anchor served by ``d`` distinct
    destinations can skip at most ``d + 1`` of them (the served ones and
    itself), so only positions ``1..n + d + 1`` of its zone and division lists
    are candidates.  Those positions are generated per anchor and joined by
    equality, which keeps the work linear in stations plus served pairs.
    """
    st = db["station"].select("station_id", "station_name", "city", "division_id", "zone_id")
    served = (frames.runs(db, ["train_id", "starting_ts", "source_station_id",
                               "destination_station_id"])
              .select(F.col("source_station_id").alias("anchor_station_id"),
                      F.col("destination_station_id").alias("station_id")).distinct())
    reach = (served.groupBy("anchor_station_id").agg(F.count(F.lit(1)).alias("served")))
    anchors = (st.select(F.col("station_id").alias("anchor_station_id"), "division_id", "zone_id")
               .join(reach, "anchor_station_id", "left")
               .withColumn("depth", F.lit(n + 1) + F.coalesce("served", F.lit(0))))
    order = [F.col("station_name").asc(), F.col("station_id").asc()]
    candidates = None
    for group in ("zone_id", "division_id"):
        ranked = (st.where(F.col(group).isNotNull())
                  .withColumn("pos", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
                  .select(group, "pos", "station_id", "station_name", "city"))
        probes = (anchors.where(F.col(group).isNotNull())
                  .select("anchor_station_id", group,
                          F.explode(F.sequence(F.lit(1), F.col("depth"))).alias("pos")))
        found = probes.join(ranked, [group, "pos"]).select("anchor_station_id", "station_id",
                                                          "station_name", "city")
        candidates = found if candidates is None else candidates.unionByName(found)
    kept = (candidates.distinct()
            .where(F.col("anchor_station_id") != F.col("station_id"))
            .join(served, ["anchor_station_id", "station_id"], "left_anti"))
    w = Window.partitionBy("anchor_station_id").orderBy(*order)
    return (kept.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("anchor_station_id", "rank", "station_id", "station_name", "city"))


UNSERVED_NEARBY_STATIONS_SQL = """
WITH served AS (SELECT DISTINCT source_station_id AS a, destination_station_id AS s FROM train_schedule),
c AS (SELECT a.station_id AS anchor_station_id, o.station_id, o.station_name, o.city
      FROM station a JOIN station o
        ON (o.division_id = a.division_id OR o.zone_id = a.zone_id) AND o.station_id <> a.station_id
      WHERE NOT EXISTS (SELECT 1 FROM served x WHERE x.a = a.station_id AND x.s = o.station_id))
SELECT anchor_station_id, rank::INTEGER AS rank, station_id, station_name, city
FROM (SELECT *, row_number() OVER (PARTITION BY anchor_station_id
                                   ORDER BY station_name COLLATE C, station_id COLLATE C) AS rank FROM c)
WHERE rank <= 5
"""


def source_only_stations(db: Tables) -> DataFrame:
    """Stations that start runs but end none, with the number of runs they start."""
    r = frames.runs(db, ["train_id", "starting_ts", "source_station_id", "destination_station_id"])
    sources = (r.groupBy(F.col("source_station_id").alias("station_id"))
               .agg(F.count(F.lit(1)).alias("times_as_source")))
    ends = r.select(F.col("destination_station_id").alias("station_id")).distinct()
    st = frames.stations(db, ["station_id", "station_name", "city"])
    return (sources.join(ends, "station_id", "left_anti").join(st, "station_id")
            .select("station_id", "station_name", "city", "times_as_source"))


SOURCE_ONLY_STATIONS_SQL = """
SELECT s.station_id, s.station_name, s.city, count(*)::BIGINT AS times_as_source
FROM (SELECT DISTINCT * FROM train_schedule) r JOIN station s ON s.station_id = r.source_station_id
WHERE s.station_id NOT IN (SELECT destination_station_id FROM train_schedule)
GROUP BY ALL
"""


def route_average_speed(db: Tables) -> DataFrame:
    """Mean run duration and speed per route of each run's train."""
    r = frames.runs(db, ["train_id", "starting_ts", "ending_ts"])
    t = db["train"].select("train_id", "route_id")
    secs = seconds_between(F.col("starting_ts"), F.col("ending_ts"))
    per = (r.join(t, "train_id").groupBy("route_id")
           .agg(F.sum(secs).alias("s"), F.count(secs).alias("c")))
    ro = db["route"].select("route_id", "route_name", "total_distance")
    j = per.join(ro, "route_id")
    hours = ratio(F.col("s"), F.col("c") * 3600, 6)
    speed = F.when(F.col("s") > 0,
                   ratio(F.col("total_distance") * 3600 * F.col("c"), F.col("s"),
                         num_type=DecimalType(30, 2)))
    return j.select("route_id", "route_name", "total_distance", hours.alias("avg_hours"),
                    F.when(F.col("c") > 0, speed).alias("avg_speed_kmph"))


ROUTE_AVERAGE_SPEED_SQL = f"""
WITH per AS (SELECT t.route_id, sum(epoch(r.ending_ts) - epoch(r.starting_ts)) AS s,
                    count(r.ending_ts) AS c
             FROM (SELECT DISTINCT * FROM train_schedule) r JOIN train t USING (train_id) GROUP BY 1)
SELECT ro.route_id, ro.route_name, ro.total_distance,
       {duck.half_up('per.s', 'per.c * 3600', 6)} AS avg_hours,
       CASE WHEN per.c > 0 AND per.s > 0 THEN
         {duck.half_up('ro.total_distance * 3600 * per.c', 'per.s', num_scale=2)} END AS avg_speed_kmph
FROM per JOIN route ro USING (route_id)
"""


def stations_in_city(db: Tables, city: str | None = None) -> DataFrame:
    """All stations with their type, division and zone; optionally one city."""
    st = db["station"]
    if city is not None:
        st = st.where(F.col("city") == city)
    return st.select("city", "station_id", "station_name",
                     F.when(F.col("is_junction"), "Junction").otherwise("Regular")
                     .alias("station_type"), "division_name", "zone_name")


STATIONS_IN_CITY_SQL = """
SELECT city, station_id, station_name,
       CASE WHEN is_junction THEN 'Junction' ELSE 'Regular' END AS station_type, division_name, zone_name
FROM station
"""


def junction_route_counts(db: Tables) -> DataFrame:
    """Distinct routes stopping at each junction."""
    s = frames.stops(db, ["route_id"]).select("route_id", "station_id")
    j = frames.stations(db, ["station_id", "station_name", "city", "is_junction"])
    return (s.join(j.where(F.col("is_junction")), "station_id")
            .groupBy("station_id", "station_name", "city")
            .agg(F.count_distinct("route_id").alias("routes_passing_through")))


JUNCTION_ROUTE_COUNTS_SQL = """
SELECT s.station_id, s.station_name, s.city, count(DISTINCT r.route_id)::BIGINT AS routes_passing_through
FROM (SELECT route_id, unnest(stops).station_id AS station_id FROM route) r
JOIN station s ON s.station_id = r.station_id WHERE s.is_junction
GROUP BY ALL
"""


def trains_through_station(db: Tables, station_id: str | None = None) -> DataFrame:
    """Per station, the trains whose route stops there."""
    s = frames.stops(db, ["route_id", "route_name"]).select("route_id", "route_name", "station_id")
    if station_id is not None:
        s = s.where(F.col("station_id") == station_id)
    t = db["train"].select("train_id", "train_name", "route_id")
    st = frames.stations(db, ["station_id"])
    return (s.join(st, "station_id").join(t, "route_id")
            .select("station_id", "train_id", "train_name", "route_name").distinct())


TRAINS_THROUGH_STATION_SQL = """
SELECT DISTINCT r.station_id, t.train_id, t.train_name, r.route_name
FROM (SELECT route_id, route_name, unnest(stops).station_id AS station_id FROM route) r
JOIN station s ON s.station_id = r.station_id JOIN train t ON t.route_id = r.route_id
"""


def _route_segments(db: Tables) -> DataFrame:
    """Consecutive stop pairs of each route, built inside each route row."""
    ordered = F.array_sort(F.filter(F.transform("stops", lambda s: F.struct(
        s["visiting_order"].alias("o"), s["station_id"].alias("s"))),
        lambda x: x["o"].isNotNull() & x["s"].isNotNull()))
    r = db["route"].select("route_id", ordered.alias("st")).where(F.size("st") >= 2)
    pair = F.transform(F.sequence(F.lit(1), F.size("st") - 1), lambda i: F.struct(
        F.col("st")[i - 1]["o"].alias("segment_order"), F.col("st")[i - 1]["s"].alias("from_station_id"),
        F.col("st")[i]["s"].alias("to_station_id")))
    return r.select("route_id", F.explode(pair).alias("g")).select("route_id", "g.*")


def segment_passenger_load(db: Tables) -> DataFrame:
    """Passengers on every consecutive stop pair of every run.

    Each booking's leg runs from its boarding stop to its destination stop on
    the run's own route (bookings whose stations are not on that route in
    that order are left out).  Passengers are summed per distinct leg of a
    run first, and each leg is then spread over the stop pairs it covers,
    so the work grows with total leg length, never with pairs of bookings.
    Output: train_id, starting_ts, segment_order (visiting order of the
    segment's first stop), from_station_id, to_station_id, bookings,
    passengers; segments nobody travels on are absent.
    """
    b = frames.bookings(db, ["pnr", "schedule_train_id", "schedule_starting_ts", "boarding_station",
                             "destination_station", "passenger_count"])
    r = frames.runs(db, ["train_id", "starting_ts", "route_id"])
    st = frames.stops(db, ["route_id"]).select("route_id", "station_id", "visiting_order")
    board = st.select("route_id", F.col("station_id").alias("boarding_station"),
                      F.col("visiting_order").alias("board_order"))
    dest = st.select("route_id", F.col("station_id").alias("destination_station"),
                     F.col("visiting_order").alias("dest_order"))
    legs = (b.join(r, (b.schedule_train_id == r.train_id) & (b.schedule_starting_ts == r.starting_ts))
            .join(board, ["route_id", "boarding_station"]).join(dest, ["route_id", "destination_station"])
            .where(F.col("dest_order") > F.col("board_order"))
            .groupBy("train_id", "starting_ts", "route_id", "board_order", "dest_order")
            .agg(F.count(F.lit(1)).alias("bookings"), F.sum("passenger_count").alias("passengers")))
    spread = legs.select("train_id", "starting_ts", "route_id", "bookings", "passengers",
                         F.explode(F.sequence("board_order", F.col("dest_order") - 1))
                         .alias("segment_order"))
    return (spread.join(_route_segments(db), ["route_id", "segment_order"])
            .groupBy("train_id", "starting_ts", "segment_order", "from_station_id", "to_station_id")
            .agg(F.sum("bookings").alias("bookings"), F.sum("passengers").alias("passengers")))


SEGMENT_PASSENGER_LOAD_SQL = """
WITH b AS (SELECT DISTINCT * FROM tickets),
r AS (SELECT DISTINCT train_id, starting_ts, route_id FROM train_schedule),
st AS (SELECT route_id, s.station_id AS station_id, s.visiting_order AS o
       FROM (SELECT route_id, unnest(stops) AS s FROM route)),
seg AS (SELECT * FROM (SELECT route_id, station_id AS from_station_id, o AS from_order,
               lead(station_id) OVER (PARTITION BY route_id ORDER BY o) AS to_station_id,
               lead(o) OVER (PARTITION BY route_id ORDER BY o) AS to_order
        FROM st WHERE station_id IS NOT NULL AND o IS NOT NULL) WHERE to_station_id IS NOT NULL),
legs AS (SELECT r.train_id, r.starting_ts, r.route_id, sb.o AS bo, sd.o AS eo, b.passenger_count
         FROM b JOIN r ON r.train_id = b.schedule_train_id AND r.starting_ts = b.schedule_starting_ts
         JOIN st sb ON sb.route_id = r.route_id AND sb.station_id = b.boarding_station
         JOIN st sd ON sd.route_id = r.route_id AND sd.station_id = b.destination_station
         WHERE sd.o > sb.o)
SELECT l.train_id, l.starting_ts, s.from_order AS segment_order, s.from_station_id, s.to_station_id,
       count(*)::BIGINT AS bookings, sum(l.passenger_count)::BIGINT AS passengers
FROM legs l JOIN seg s ON s.route_id = l.route_id AND s.from_order >= l.bo AND s.to_order <= l.eo
GROUP BY ALL
"""
