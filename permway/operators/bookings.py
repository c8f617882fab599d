"""Bookings, accounts and passengers.

Bookings are distinct ticket rows; passengers are the elements of a booking's
passenger list.  Moments such as "now" are explicit ``as_of`` parameters so
that every report is reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from permway.functions import duck
from permway.functions.exprs import (date_lit, hour_slot, monday_of, ratio, seconds_between,
                                     ts_lit, years_before)
from permway.plans import frames
from permway.plans.frames import Tables


def _run_trips(db: Tables, booking_cols: list[str], run_filter=None,
               passenger_fields: list[str] = ()) -> DataFrame:
    """Bookings whose run, train and both stations exist, with their names."""
    b = frames.passenger_lists(db, ["schedule_train_id", "schedule_starting_ts", "boarding_station",
                                    "destination_station", *booking_cols], passenger_fields)
    r = frames.runs(db, ["train_id", "starting_ts", "ending_ts"])
    if run_filter is not None:
        r = r.where(run_filter(F.col("starting_ts")))
        b = b.where(run_filter(F.col("schedule_starting_ts")))
    t = db["train"].select(F.col("train_id").alias("t_id"), "train_name", "train_type")
    board = frames.stations(db, [F.col("station_id").alias("b_id"),
                                 F.col("station_name").alias("boarding_name"),
                                 F.col("city").alias("from_city")])
    dest = frames.stations(db, [F.col("station_id").alias("d_id"),
                                F.col("station_name").alias("destination_name"),
                                F.col("city").alias("to_city")])
    return (b.join(r, (b.schedule_train_id == r.train_id) & (b.schedule_starting_ts == r.starting_ts))
            .join(t, F.col("schedule_train_id") == F.col("t_id"))
            .join(board, F.col("boarding_station") == F.col("b_id"))
            .join(dest, F.col("destination_station") == F.col("d_id")))


def pnr_details(db: Tables, as_of: str | dt.datetime) -> DataFrame:
    """Full details of every booking whose run, train, stations, user and payment exist."""
    now = ts_lit(as_of)
    trips = _run_trips(db, ["user_id", "transaction_id", "passenger_count"])
    users = db["registered_user"].select("user_id", F.col("name").alias("passenger_name"),
                                         "email", "phone")
    pay = frames.payments(db, ["transaction_id", "amount", "method", "payment_time"])
    j = trips.join(users, "user_id").join(pay, "transaction_id")
    status = (F.when(F.col("starting_ts") > now, "Upcoming")
              .when(F.col("ending_ts") < now, "Completed").otherwise("In Progress"))
    return j.select(
        "pnr", "passenger_name", "email", "phone", "train_name", "train_type",
        F.col("boarding_name").alias("boarding_station"), "from_city",
        F.col("destination_name").alias("destination_station"), "to_city",
        F.col("starting_ts").alias("journey_start"), F.col("ending_ts").alias("journey_end"),
        ratio(seconds_between(F.col("starting_ts"), F.col("ending_ts")), F.lit(3600))
        .alias("journey_hours"),
        "passenger_count", F.col("amount").alias("ticket_fare"),
        F.col("method").alias("payment_method"), "payment_time", status.alias("trip_status"))


_TRIPS_SQL = f"""
FROM {duck.bookings()} b
JOIN (SELECT DISTINCT * FROM train_schedule) r
  ON r.train_id = b.schedule_train_id AND r.starting_ts = b.schedule_starting_ts
JOIN train t ON t.train_id = b.schedule_train_id
JOIN station bs ON bs.station_id = b.boarding_station
JOIN station ds ON ds.station_id = b.destination_station
"""

PNR_DETAILS_SQL = f"""
SELECT b.pnr, u.name AS passenger_name, u.email, u.phone, t.train_name, t.train_type,
       bs.station_name AS boarding_station, bs.city AS from_city,
       ds.station_name AS destination_station, ds.city AS to_city,
       r.starting_ts AS journey_start, r.ending_ts AS journey_end,
       {duck.half_up('epoch(r.ending_ts) - epoch(r.starting_ts)', '3600')} AS journey_hours,
       b.passenger_count, p.amount AS ticket_fare, p.method AS payment_method, p.payment_time,
       CASE WHEN r.starting_ts > TIMESTAMP '2026-05-01 12:00:00' THEN 'Upcoming'
            WHEN r.ending_ts < TIMESTAMP '2026-05-01 12:00:00' THEN 'Completed'
            ELSE 'In Progress' END AS trip_status
{_TRIPS_SQL}
JOIN registered_user u ON u.user_id = b.user_id
JOIN (SELECT DISTINCT * FROM payment) p ON p.transaction_id = b.transaction_id
"""


def user_trip_history(db: Tables, as_of: str | dt.datetime) -> DataFrame:
    """Every account's bookings with train, stations, departure and trip status."""
    now = ts_lit(as_of)
    trips = _run_trips(db, ["user_id", "booking_ts", "passenger_count"])
    users = db["registered_user"].select("user_id", F.col("name").alias("user_name"))
    return trips.join(users, "user_id").select(
        "pnr", "user_id", "user_name", "train_name",
        F.col("boarding_name").alias("from_station"),
        F.col("destination_name").alias("to_station"),
        F.col("starting_ts").alias("departure"), "booking_ts", "passenger_count",
        F.when(F.col("starting_ts") > now, "Upcoming").otherwise("Past").alias("trip_status"))


USER_TRIP_HISTORY_SQL = f"""
SELECT b.pnr, b.user_id, u.name AS user_name, t.train_name, bs.station_name AS from_station,
       ds.station_name AS to_station, r.starting_ts AS departure, b.booking_ts, b.passenger_count,
       CASE WHEN r.starting_ts > TIMESTAMP '2026-05-01 12:00:00' THEN 'Upcoming' ELSE 'Past' END
           AS trip_status
{_TRIPS_SQL}
JOIN registered_user u ON u.user_id = b.user_id
"""


def user_profile(db: Tables, user_id: str | None = None, email: str | None = None) -> DataFrame:
    """Account profiles without passwords; optionally those matching an id or an email."""
    u = db["registered_user"].select("user_id", "name", "email", "dob", "address", "phone")
    if user_id is not None or email is not None:
        cond = F.lit(False)
        if user_id is not None:
            cond = cond | (F.col("user_id") == user_id)
        if email is not None:
            cond = cond | (F.col("email") == email)
        u = u.where(cond)
    return u


USER_PROFILE_SQL = "SELECT user_id, name, email, dob, address, phone FROM registered_user"


def users_named(db: Tables, name: str | None = None) -> DataFrame:
    """Accounts with the number of accounts carrying exactly the same name."""
    u = db["registered_user"]
    counts = u.groupBy("name").agg(F.count(F.lit(1)).alias("name_accounts"))
    out = u.join(counts, "name").select("name", "user_id", "email", "dob", "address", "phone",
                                        "name_accounts")
    return out if name is None else out.where(F.col("name") == name)


USERS_NAMED_SQL = """
SELECT name, user_id, email, dob, address, phone,
       (count(*) OVER (PARTITION BY name))::BIGINT AS name_accounts
FROM registered_user WHERE name IS NOT NULL
"""


def passenger_upcoming_trips(db: Tables, as_of: str | dt.datetime) -> DataFrame:
    """Passengers' trips departing at or after ``as_of``."""
    now = ts_lit(as_of)
    fields = ["passenger_id", "name", "gender", "dob"]
    trips = _run_trips(db, ["user_id"], run_filter=lambda c: c >= now, passenger_fields=fields)
    return (trips.select("pnr", "user_id", "train_name", "boarding_name", "destination_name",
                         "starting_ts", F.explode(F.arrays_zip(*[f"_{f}" for f in fields])).alias("p"))
            .select("pnr", F.col("p._passenger_id").alias("passenger_id"),
                    F.col("p._name").alias("passenger_name"), F.col("p._gender").alias("gender"),
                    F.col("p._dob").alias("dob"), "user_id", "train_name",
                    F.col("boarding_name").alias("boarding_station"),
                    F.col("destination_name").alias("destination_station"),
                    F.col("starting_ts").alias("departure")))


PASSENGER_UPCOMING_TRIPS_SQL = f"""
SELECT pnr, p.passenger_id, p.name AS passenger_name, p.gender, p.dob, user_id, train_name,
       boarding_station, destination_station, departure
FROM (SELECT b.pnr, b.user_id, t.train_name, bs.station_name AS boarding_station,
             ds.station_name AS destination_station, r.starting_ts AS departure,
             unnest(b.passengers) AS p
      {_TRIPS_SQL}
      WHERE r.starting_ts >= TIMESTAMP '2026-05-01 12:00:00')
"""


def passengers_by_pnr(db: Tables) -> DataFrame:
    """One row per passenger element of every booking."""
    p = frames.passengers(db, ["pnr", "user_id"], ["passenger_id", "name", "dob"])
    return p.select("pnr", "passenger_id", "user_id", "name", "dob")


PASSENGERS_BY_PNR_SQL = f"SELECT pnr, passenger_id, user_id, name, dob FROM {duck.PASSENGERS}"


def busiest_boarding_stations(db: Tables, n: int = 5) -> DataFrame:
    """Top ``n`` boarding stations by bookings (not people); ties by station_id."""
    b = frames.bookings(db, ["pnr", "boarding_station", "passenger_count"])
    per = (b.groupBy("boarding_station")
           .agg(F.count(F.lit(1)).alias("total_boardings"),
                F.sum("passenger_count").alias("total_passengers")))
    st = frames.stations(db, ["station_id", "station_name", "city", "is_junction"])
    order = [F.col("total_boardings").desc(), F.col("station_id").asc()]
    top = per.join(st, per.boarding_station == st.station_id).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "station_id",
                      "station_name", "city", "is_junction", "total_boardings", "total_passengers")


BUSIEST_BOARDING_STATIONS_SQL = f"""
SELECT (row_number() OVER (ORDER BY total_boardings DESC, station_id))::INTEGER AS rank, *
FROM (SELECT s.station_id, s.station_name, s.city, s.is_junction,
             count(DISTINCT b.pnr)::BIGINT AS total_boardings,
             sum(b.passenger_count)::BIGINT AS total_passengers
      FROM {duck.bookings()} b JOIN station s ON s.station_id = b.boarding_station
      GROUP BY ALL)
QUALIFY rank <= 5
"""

AGE_BANDS = ("Less than 18", "18 - 35", "35 - 60", "60 or more")


def _age_band(dob, as_of: str | dt.date):
    day = date_lit(as_of)
    return (F.when(dob > years_before(day, 18), AGE_BANDS[0])
            .when(dob > years_before(day, 35), AGE_BANDS[1])
            .when(dob > years_before(day, 60), AGE_BANDS[2]).otherwise(AGE_BANDS[3]))


def passenger_age_groups(db: Tables, as_of: str | dt.date) -> DataFrame:
    """Passenger elements per age band on ``as_of``."""
    p = frames.passengers(db, ["pnr"], ["dob"])
    return (p.groupBy(_age_band(F.col("dob"), as_of).alias("age_group"))
            .agg(F.count(F.lit(1)).alias("passenger_count")))


PASSENGER_AGE_GROUPS_SQL = f"""
SELECT CASE WHEN dob > DATE '2008-05-01' THEN 'Less than 18'
            WHEN dob > DATE '1991-05-01' THEN '18 - 35'
            WHEN dob > DATE '1966-05-01' THEN '35 - 60' ELSE '60 or more' END AS age_group,
       count(*)::BIGINT AS passenger_count
FROM {duck.PASSENGERS} GROUP BY 1
"""


def minor_passengers(db: Tables, as_of: str | dt.date) -> DataFrame:
    """Passengers younger than 18 on ``as_of``, with their seat."""
    p = frames.passengers(db, ["pnr"], ["passenger_id", "name", "gender", "dob", "train_id", "coach_code",
                                        "seat_number", "berth_pref"])
    return p.where(F.col("dob") > years_before(date_lit(as_of), 18))


MINOR_PASSENGERS_SQL = f"""
SELECT pnr, passenger_id, name, gender, dob, train_id, coach_code, seat_number, berth_pref
FROM {duck.PASSENGERS} WHERE dob > DATE '2008-05-01'
"""


def _train_bookings(db: Tables) -> DataFrame:
    b = frames.bookings(db, ["pnr", "schedule_train_id", "passenger_count"])
    return (b.groupBy(F.col("schedule_train_id").alias("train_id"))
            .agg(F.count(F.lit(1)).alias("total_bookings"),
                 F.sum("passenger_count").alias("total_passengers")))


def train_popularity(db: Tables) -> DataFrame:
    """Bookings and passengers per train with at least one booking."""
    t = db["train"].select("train_id", "train_name", "train_type")
    return (_train_bookings(db).join(t, "train_id")
            .select("train_id", "train_name", "train_type", "total_bookings", "total_passengers"))


_TRAIN_BOOKINGS_SQL = f"""
SELECT t.train_id, t.train_name, t.train_type, count(DISTINCT b.pnr)::BIGINT AS total_bookings,
       sum(b.passenger_count)::BIGINT AS total_passengers
FROM {duck.bookings()} b JOIN train t ON t.train_id = b.schedule_train_id
GROUP BY ALL
"""

TRAIN_POPULARITY_SQL = _TRAIN_BOOKINGS_SQL


def average_group_size(db: Tables) -> DataFrame:
    """Average passengers per booking for every booked train."""
    t = db["train"].select("train_id", "train_name")
    return (_train_bookings(db).join(t, "train_id")
            .select("train_id", "train_name", "total_bookings", "total_passengers",
                    ratio(F.col("total_passengers"), F.col("total_bookings"))
                    .alias("avg_passengers_per_booking")))


AVERAGE_GROUP_SIZE_SQL = f"""
SELECT train_id, train_name, total_bookings, total_passengers,
       {duck.half_up('total_passengers', 'total_bookings')} AS avg_passengers_per_booking
FROM ({_TRAIN_BOOKINGS_SQL})
"""


def daily_passenger_load(db: Tables) -> DataFrame:
    """Booked passengers (declared counts) per travel date."""
    b = frames.bookings(db, ["pnr", "schedule_starting_ts", "passenger_count"])
    return (b.groupBy(F.to_date("schedule_starting_ts").alias("travel_date"))
            .agg(F.sum("passenger_count").alias("total_passengers")))


DAILY_PASSENGER_LOAD_SQL = f"""
SELECT CAST(schedule_starting_ts AS DATE) AS travel_date,
       sum(passenger_count)::BIGINT AS total_passengers
FROM {duck.bookings()} GROUP BY 1
"""


def weekly_passenger_load(db: Tables) -> DataFrame:
    """Booked passengers per travel week, weeks starting on Monday."""
    return (daily_passenger_load(db)
            .groupBy(monday_of(F.col("travel_date")).alias("week_start"))
            .agg(F.sum("total_passengers").alias("total_passengers")))


WEEKLY_PASSENGER_LOAD_SQL = f"""
SELECT CAST(date_trunc('week', CAST(schedule_starting_ts AS DATE)) AS DATE) AS week_start,
       sum(passenger_count)::BIGINT AS total_passengers
FROM {duck.bookings()} GROUP BY 1
"""


def passenger_moving_average(db: Tables, days: int = 7) -> DataFrame:
    """Daily passengers with the trailing ``days``-day average, missing days as zero.

    Each daily total is fanned out to the ``days`` dates whose window holds
    it and summed there, so no step needs the whole series in one task.
    """
    daily = daily_passenger_load(db).where(F.col("travel_date").isNotNull())
    spread = (daily.select(F.explode(F.sequence(F.col("travel_date"),
                                                F.date_add("travel_date", days - 1)))
                           .alias("travel_date"), F.col("total_passengers").alias("share"))
              .groupBy("travel_date").agg(F.sum("share").alias("window_total")))
    return (daily.join(spread, "travel_date")
            .select("travel_date", "total_passengers",
                    ratio(F.col("window_total"), F.lit(days)).alias("moving_average")))


PASSENGER_MOVING_AVERAGE_SQL = f"""
WITH d AS ({DAILY_PASSENGER_LOAD_SQL})
SELECT a.travel_date, a.total_passengers,
       {duck.half_up('(SELECT sum(x.total_passengers) FROM d x WHERE x.travel_date BETWEEN a.travel_date - 6 AND a.travel_date)', '7')}
           AS moving_average
FROM d a WHERE a.travel_date IS NOT NULL
"""


def frequent_bookers(db: Tables, min_bookings: int = 3) -> DataFrame:
    """Accounts with at least ``min_bookings`` bookings."""
    per = (db["tickets"].groupBy("user_id")
           .agg(F.count_distinct("pnr").alias("total_bookings"))
           .where(F.col("total_bookings") >= min_bookings))
    users = db["registered_user"].select("user_id", "name")
    return per.join(users, "user_id").select("user_id", "name", "total_bookings")


FREQUENT_BOOKERS_SQL = """
SELECT u.user_id, u.name, count(DISTINCT t.pnr)::BIGINT AS total_bookings
FROM tickets t JOIN registered_user u USING (user_id)
GROUP BY ALL HAVING count(DISTINCT t.pnr) >= 3
"""


def multi_account_passengers(db: Tables, min_accounts: int = 2) -> DataFrame:
    """Travellers (exact name and birth date) booked by several accounts."""
    p = (frames.passengers(db, ["pnr", "user_id"], ["name", "dob"])
         .where(F.col("name").isNotNull() & F.col("dob").isNotNull()))
    per_user = (p.groupBy("name", "dob", "user_id")
                .agg(F.count_distinct("pnr").alias("bookings")))
    return (per_user.groupBy("name", "dob")
            .agg(F.count("user_id").alias("accounts"), F.sum("bookings").alias("bookings"))
            .where(F.col("accounts") >= min_accounts))


MULTI_ACCOUNT_PASSENGERS_SQL = f"""
SELECT name, dob, count(DISTINCT user_id)::BIGINT AS accounts, count(DISTINCT pnr)::BIGINT AS bookings
FROM {duck.PASSENGERS} WHERE name IS NOT NULL AND dob IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT user_id) >= 2
"""


def station_pair_demand(db: Tables) -> DataFrame:
    """Bookings and passengers per (boarding, destination) pair, direction kept."""
    b = frames.bookings(db, ["pnr", "boarding_station", "destination_station", "passenger_count"])
    return (b.groupBy("boarding_station", "destination_station")
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.sum("passenger_count").alias("passengers")))


STATION_PAIR_DEMAND_SQL = f"""
SELECT boarding_station, destination_station, count(DISTINCT pnr)::BIGINT AS bookings,
       sum(passenger_count)::BIGINT AS passengers
FROM {duck.bookings()} GROUP BY ALL
"""


def passenger_count_mismatch(db: Tables) -> DataFrame:
    """Bookings whose declared passenger count differs from the listed passengers."""
    return (frames.party_sizes(db, ["passenger_count"])
            .select("pnr", "passenger_count", F.col("listed").alias("passenger_rows"))
            .where(~F.col("passenger_count").eqNullSafe(F.col("passenger_rows"))))


PASSENGER_COUNT_MISMATCH_SQL = f"""
SELECT pnr, passenger_count, coalesce(len(passengers), 0)::INTEGER AS passenger_rows
FROM {duck.bookings()} WHERE passenger_count IS DISTINCT FROM coalesce(len(passengers), 0)
"""


def booking_bursts(db: Tables, min_bookings: int = 1) -> DataFrame:
    """Bookings per account per clock hour of booking_ts."""
    return (db["tickets"].select("user_id", "pnr", hour_slot(F.col("booking_ts")).alias("hour_slot"))
            .groupBy("user_id", "hour_slot")
            .agg(F.count_distinct("pnr").alias("bookings_in_hour"))
            .where(F.col("bookings_in_hour") >= min_bookings))


BOOKING_BURSTS_SQL = """
SELECT user_id, date_trunc('hour', booking_ts) AS hour_slot,
       count(DISTINCT pnr)::BIGINT AS bookings_in_hour
FROM tickets GROUP BY ALL
"""
