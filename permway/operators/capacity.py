"""Seats and coaches: seat rows, availability per run, occupancy and clashes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from permway.functions import duck
from permway.functions.exprs import percent
from permway.plans import frames
from permway.plans.frames import Tables

# Berth or seat position by seat number, repeating from seat 1, per coach type.
BERTH_PATTERNS = {
    "Sleeper": ["Lower", "Middle", "Upper", "Lower", "Middle", "Upper", "Side Lower", "Side Upper"],
    "AC Third": ["Lower", "Middle", "Upper", "Lower", "Middle", "Upper", "Side Lower", "Side Upper"],
    "AC Second": ["Lower", "Upper", "Lower", "Upper", "Side Lower", "Side Upper"],
    "Exec Class": ["Window", "Aisle", "Aisle", "Window"],
    "Chair Car": ["Window", "Middle", "Aisle", "Aisle", "Window"],
}
# Pattern for any other coach type.
DEFAULT_BERTH_PATTERN = ["Window", "Middle", "Aisle", "Aisle", "Middle", "Window"]
MAX_SEATS_PER_COACH = 100


def _pattern_for(coach_type):
    expr = None
    for kind, pattern in BERTH_PATTERNS.items():
        arr = F.array(*[F.lit(x) for x in pattern])
        expr = F.when(coach_type == kind, arr) if expr is None else expr.when(coach_type == kind, arr)
    return expr.otherwise(F.array(*[F.lit(x) for x in DEFAULT_BERTH_PATTERN]))


def generate_seats(db: Tables, max_seats: int = MAX_SEATS_PER_COACH) -> DataFrame:
    """One row per coach seat 1..min(total_seats, max_seats), with its berth type.

    Seats are generated inside each task from the coach list (no shuffle).
    """
    c = (frames.coaches(db, ["train_id"]).where(F.col("total_seats") > 0)
         .select("train_id", "coach_code", "coach_type",
                 F.explode(F.sequence(F.lit(1), F.least("total_seats", F.lit(max_seats))))
                 .alias("n")))
    pattern = _pattern_for(F.col("coach_type"))
    return c.select("train_id", "coach_code", F.col("n").cast("string").alias("seat_number"),
                    F.element_at(pattern, ((F.col("n") - 1) % F.size(pattern)) + 1)
                    .alias("berth_type"))


def coach_sizes(db: Tables, max_seats: int = MAX_SEATS_PER_COACH) -> DataFrame:
    """(train_id, coach_code, seats) of every coach with seats; they are numbered from 1 to ``seats``."""
    return (frames.coaches(db).groupBy("train_id", "coach_code")
            .agg(F.least(F.max("total_seats"), F.lit(max_seats)).alias("seats")).where("seats > 0"))


def _duck_pattern_case() -> str:
    arms = " ".join(f"WHEN c.coach_type = '{k}' THEN {v!r}" for k, v in BERTH_PATTERNS.items())
    return f"CASE {arms} ELSE {DEFAULT_BERTH_PATTERN!r} END"


GENERATE_SEATS_SQL = f"""
SELECT train_id, coach_code, CAST(n AS VARCHAR) AS seat_number, pat[((n - 1) % len(pat)) + 1] AS berth_type
FROM (SELECT t.train_id, c.coach_code, {_duck_pattern_case()} AS pat,
             unnest(range(1, least(c.total_seats, 100) + 1)) AS n
      FROM (SELECT train_id, unnest(coaches) AS c FROM train) t(train_id, c)
      WHERE c.total_seats > 0)
"""


def _booked_per_coach(db: Tables) -> DataFrame:
    p = frames.passengers(db, ["schedule_train_id", "schedule_starting_ts"], ["train_id", "coach_code"])
    return (p.where(F.col("train_id") == F.col("schedule_train_id"))
            .groupBy(F.col("schedule_train_id").alias("train_id"),
                     F.col("schedule_starting_ts").alias("starting_ts"), "coach_code")
            .agg(F.count(F.lit(1)).alias("booked_seats")))


def seat_availability(db: Tables) -> DataFrame:
    """Booked and free seats and the seat price per coach of every scheduled run.

    Refunded bookings still hold their seats and legs are ignored, so the
    free count can go negative.  Both the class and the coach multiplier apply.
    """
    r = frames.runs(db, ["train_id", "starting_ts"])
    c = frames.coaches(db, ["train_id", "train_name", "base_fare", "class_name",
                            "class_fare_multiplier"])
    booked = _booked_per_coach(db)
    j = (r.join(c, "train_id")
         .join(booked, ["train_id", "starting_ts", "coach_code"], "left"))
    booked_seats = F.coalesce("booked_seats", F.lit(0).cast("bigint"))
    price = F.round(F.col("base_fare") * F.col("class_fare_multiplier") * F.col("fare_multiplier"), 2)
    return j.select("train_id", "starting_ts", "train_name", "coach_type", "coach_code",
                    "total_seats", booked_seats.alias("booked_seats"),
                    (F.col("total_seats") - booked_seats).alias("available_seats"),
                    "base_fare", "class_name",
                    F.col("class_fare_multiplier").alias("fare_multiplier"),
                    price.cast("decimal(20,2)").alias("price_per_seat"))


_SEAT_AVAILABILITY_SQL = f"""
WITH r AS (SELECT DISTINCT train_id, starting_ts FROM train_schedule),
c AS (SELECT train_id, train_name, base_fare, class_name, class_fare_multiplier, unnest(coaches) AS c FROM train),
bk AS (SELECT schedule_train_id AS train_id, schedule_starting_ts AS starting_ts, coach_code,
              count(*) AS booked FROM {duck.PASSENGERS} WHERE train_id = schedule_train_id GROUP BY ALL)
SELECT r.train_id, r.starting_ts, c.train_name, c.c.coach_type AS coach_type, c.c.coach_code AS coach_code,
       c.c.total_seats AS total_seats, coalesce(bk.booked, 0)::BIGINT AS booked_seats,
       (c.c.total_seats - coalesce(bk.booked, 0))::BIGINT AS available_seats, c.base_fare, c.class_name,
       c.class_fare_multiplier AS fare_multiplier,
       round(c.base_fare * c.class_fare_multiplier * c.c.fare_multiplier, 2)::DECIMAL(20,2) AS price_per_seat
FROM r JOIN c ON c.train_id = r.train_id
LEFT JOIN bk ON bk.train_id = r.train_id AND bk.starting_ts = r.starting_ts AND bk.coach_code = c.c.coach_code
"""
SEAT_AVAILABILITY_SQL = _SEAT_AVAILABILITY_SQL


def overbooked_coaches(db: Tables) -> DataFrame:
    """Coaches of runs holding more booked passengers than seats."""
    return (seat_availability(db).where(F.col("available_seats") < 0)
            .select("train_id", "starting_ts", "coach_code", "total_seats", "booked_seats"))


OVERBOOKED_COACHES_SQL = f"""
SELECT train_id, starting_ts, coach_code, total_seats, booked_seats
FROM ({_SEAT_AVAILABILITY_SQL}) WHERE available_seats < 0
"""


def run_occupancy(db: Tables) -> DataFrame:
    """Seats, booked passengers and load factor for every scheduled run."""
    r = frames.runs(db, ["train_id", "starting_ts"])
    seats = F.aggregate("coaches", F.lit(0).cast("bigint"),
                        lambda acc, c: acc + F.coalesce(c["total_seats"].cast("bigint"), F.lit(0)))
    t = db["train"].select("train_id", seats.alias("seats"))
    booked = (frames.party_sizes(db, ["schedule_train_id", "schedule_starting_ts"])
              .groupBy(F.col("schedule_train_id").alias("train_id"),
                       F.col("schedule_starting_ts").alias("starting_ts"))
              .agg(F.sum("listed").alias("booked")))
    j = r.join(t, "train_id").join(booked, ["train_id", "starting_ts"], "left")
    b = F.coalesce("booked", F.lit(0).cast("bigint"))
    return j.select("train_id", "starting_ts", "seats", b.alias("booked"),
                    percent(b, F.col("seats")).alias("load_factor_percent"))


RUN_OCCUPANCY_SQL = f"""
WITH r AS (SELECT DISTINCT train_id, starting_ts FROM train_schedule),
t AS (SELECT train_id, coalesce((SELECT sum(x.total_seats) FROM unnest(coaches) AS u(x)), 0)::BIGINT AS seats FROM train),
bk AS (SELECT schedule_train_id AS train_id, schedule_starting_ts AS starting_ts,
              sum(coalesce(len(passengers), 0)) AS booked FROM {duck.bookings()} GROUP BY ALL)
SELECT r.train_id, r.starting_ts, t.seats, coalesce(bk.booked, 0)::BIGINT AS booked,
       {duck.half_up('100 * coalesce(bk.booked, 0)', 't.seats')} AS load_factor_percent
FROM r JOIN t USING (train_id) LEFT JOIN bk USING (train_id, starting_ts)
"""


def double_booked_seats(db: Tables) -> DataFrame:
    """Seats of a run held by two or more passenger elements."""
    p = frames.passengers(db, ["pnr", "schedule_train_id", "schedule_starting_ts"],
                          ["train_id", "coach_code", "seat_number"])
    key = ["schedule_train_id", "schedule_starting_ts", "train_id", "coach_code", "seat_number"]
    return (p.where(F.col("train_id").isNotNull() & F.col("coach_code").isNotNull()
                    & F.col("seat_number").isNotNull())
            .groupBy(*key)
            .agg(F.count(F.lit(1)).alias("passengers"), F.count_distinct("pnr").alias("bookings"))
            .where(F.col("passengers") >= 2))


DOUBLE_BOOKED_SEATS_SQL = f"""
SELECT schedule_train_id, schedule_starting_ts, train_id, coach_code, seat_number,
       count(*)::BIGINT AS passengers, count(DISTINCT pnr)::BIGINT AS bookings
FROM {duck.PASSENGERS}
WHERE train_id IS NOT NULL AND coach_code IS NOT NULL AND seat_number IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
"""


def coach_composition(db: Tables) -> DataFrame:
    """Coaches and seats per train and coach type."""
    return (frames.coaches(db, ["train_id", "train_name"])
            .groupBy("train_id", "train_name", "coach_type")
            .agg(F.count(F.lit(1)).alias("num_coaches"),
                 F.sum("total_seats").alias("total_seats")))


COACH_COMPOSITION_SQL = """
SELECT train_id, train_name, c.coach_type AS coach_type, count(*)::BIGINT AS num_coaches,
       sum(c.total_seats)::BIGINT AS total_seats
FROM (SELECT train_id, train_name, unnest(coaches) AS c FROM train) GROUP BY ALL
"""


def seat_configuration_audit(db: Tables) -> DataFrame:
    """Each coach's configured seats against the seat rows generated for it."""
    defined = (generate_seats(db).groupBy("train_id", "coach_code")
               .agg(F.count(F.lit(1)).alias("seats_defined")))
    c = frames.coaches(db, ["train_id", "train_name"])
    return (c.join(defined, ["train_id", "coach_code"], "left")
            .select("train_id", "train_name", "coach_code", "coach_type",
                    F.col("total_seats").alias("seats_configured"),
                    F.coalesce("seats_defined", F.lit(0).cast("bigint")).alias("seats_defined")))


SEAT_CONFIGURATION_AUDIT_SQL = f"""
WITH s AS (SELECT train_id, coach_code, count(*) AS n FROM ({GENERATE_SEATS_SQL}) GROUP BY ALL)
SELECT t.train_id, t.train_name, t.c.coach_code AS coach_code, t.c.coach_type AS coach_type,
       t.c.total_seats AS seats_configured, coalesce(s.n, 0)::BIGINT AS seats_defined
FROM (SELECT train_id, train_name, unnest(coaches) AS c FROM train) t
LEFT JOIN s ON s.train_id = t.train_id AND s.coach_code = t.c.coach_code
"""


def coach_count_mismatch(db: Tables) -> DataFrame:
    """Trains whose declared coach count differs from their coach list."""
    rows = F.coalesce(F.size("coaches"), F.lit(0))
    return (db["train"].select("train_id", "total_coaches", rows.alias("coach_rows"))
            .where(~F.col("total_coaches").eqNullSafe(F.col("coach_rows"))))


COACH_COUNT_MISMATCH_SQL = """
SELECT train_id, total_coaches, coalesce(len(coaches), 0)::INTEGER AS coach_rows
FROM train WHERE total_coaches IS DISTINCT FROM coalesce(len(coaches), 0)
"""


def leg_seat_availability(db: Tables) -> DataFrame:
    """Free seats per run, coach and pair of stops, counting only bookings whose legs overlap the pair.

    Going along the run, every coach has running sums of who has boarded and
    who has left.  A pair's booked seats are those boarded before its last stop
    less those who left by its first, so no booking is compared with a pair.  A
    booking whose stations aren't on the run's route in that order holds its
    seat all the way.
    """
    run = ["train_id", "starting_ts"]
    coach = [*run, "coach_code"]
    runs = frames.runs(db, [*run, "route_id"])
    stops = (frames.stops(db).where("station_id IS NOT NULL AND visiting_order IS NOT NULL")
             .groupBy("route_id", "station_id").agg(F.min("visiting_order").alias("at")))
    p = frames.passengers(db, ["pnr", "schedule_train_id", "schedule_starting_ts", "boarding_station",
                               "destination_station"], ["train_id", "coach_code"])
    legs = (p.where(F.col("train_id") == F.col("schedule_train_id"))
            .groupBy("train_id", F.col("schedule_starting_ts").alias("starting_ts"), "coach_code",
                     "boarding_station", "destination_station").agg(F.count(F.lit(1)).alias("n"))
            .join(runs, run)
            .join(stops.toDF("route_id", "boarding_station", "on"), ["route_id", "boarding_station"], "left")
            .join(stops.toDF("route_id", "destination_station", "off"), ["route_id", "destination_station"], "left"))
    # at one place people leave first (0), then the stop itself counts (1), then others board (2)
    placed = F.col("on") < F.col("off")
    boards = F.struct(F.when(placed, F.col("on")).alias("at"), F.lit(2).alias("turn"), F.col("n").alias("boarded"), F.lit(0).cast("bigint").alias("left"))
    leaves = F.struct(F.col("off").alias("at"), F.lit(0).alias("turn"), F.lit(0).cast("bigint").alias("boarded"), F.col("n").alias("left"))
    moves = legs.select(*coach, F.explode(F.when(placed, F.array(boards, leaves)).otherwise(F.array(boards))).alias("m")).select(*coach, "m.*")
    seats = frames.coaches(db).select("train_id", "coach_code", "total_seats")
    calls = (runs.join(stops, "route_id").join(seats, "train_id")
             .select(*coach, "at", F.lit(1).alias("turn"), "station_id", "total_seats"))
    along = Window.partitionBy(*coach).orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, 0)
    calls = (calls.unionByName(moves, allowMissingColumns=True)
             .select(*coach, "at", "turn", "station_id", "total_seats",
                     *[F.coalesce(F.sum(c).over(along), F.lit(0)).alias(c) for c in ("boarded", "left")])
             .where("turn = 1"))
    earlier = F.collect_list(F.struct("at", "station_id", "left")).over(
        Window.partitionBy(*coach).orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, -1))
    booked = F.col("boarded") - F.col("a.left")
    return (calls.withColumn("earlier", earlier)
            .select(*coach, "at", "station_id", "total_seats", "boarded", F.explode("earlier").alias("a")).where("a.at < at")
            .select(*coach, F.col("a.station_id").alias("boarding_station"), F.col("station_id").alias("destination_station"),
                    "total_seats", booked.alias("booked_seats"), (F.col("total_seats") - booked).alias("free_seats")))


LEG_SEAT_AVAILABILITY_SQL = """
WITH r AS (SELECT DISTINCT train_id, starting_ts, route_id FROM train_schedule),
st AS (SELECT route_id, s.station_id AS station_id, min(s.visiting_order) AS o
       FROM (SELECT route_id, unnest(stops) AS s FROM route)
       WHERE s.station_id IS NOT NULL AND s.visiting_order IS NOT NULL GROUP BY ALL),
c AS (SELECT train_id, unnest(coaches) AS c FROM train),
p AS (SELECT b.schedule_train_id AS train_id, b.schedule_starting_ts AS starting_ts, b.p.coach_code AS coach_code,
             sb.o AS lo, sd.o AS hi
      FROM (SELECT *, unnest(passengers) AS p FROM (SELECT DISTINCT * FROM tickets)) b
      JOIN r ON r.train_id = b.schedule_train_id AND r.starting_ts = b.schedule_starting_ts
      LEFT JOIN st sb ON sb.route_id = r.route_id AND sb.station_id = b.boarding_station
      LEFT JOIN st sd ON sd.route_id = r.route_id AND sd.station_id = b.destination_station
      WHERE b.p.train_id = b.schedule_train_id),
x AS (SELECT r.train_id, r.starting_ts, c.c.coach_code AS coach_code, c.c.total_seats AS total_seats,
             f.station_id AS boarding_station, t.station_id AS destination_station, f.o AS lo, t.o AS hi
      FROM r JOIN c ON c.train_id = r.train_id JOIN st f ON f.route_id = r.route_id
      JOIN st t ON t.route_id = r.route_id AND t.o > f.o)
SELECT *, total_seats - booked_seats AS free_seats FROM (
SELECT x.train_id, x.starting_ts, x.coach_code, x.boarding_station, x.destination_station, x.total_seats,
       count(p.train_id)::BIGINT AS booked_seats
FROM x LEFT JOIN p ON p.train_id = x.train_id AND p.starting_ts = x.starting_ts AND p.coach_code = x.coach_code
  AND (coalesce(p.lo >= p.hi, true) OR (p.lo < x.hi AND p.hi > x.lo))
GROUP BY ALL)
"""
