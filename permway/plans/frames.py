"""Shared building blocks: deduplicated feeds and the joins most reports use.

The feeds that repeat rows (bookings, payments, refunds, the timetable) only
ever repeat whole rows, and rows sharing their key are copies, so each is
deduplicated on its key.  That moves the key through the shuffle instead of
the whole row, and partial aggregation drops copies before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permway.sources.schemas import COPY_KEYS

Tables = Mapping[str, DataFrame]

RUN_KEY = ["train_id", "starting_ts"]
REPORT_KEY = ["schedule_train_id", "schedule_starting_ts", "station_id"]


def distinct_rows(db: Tables, name: str, cols: list[str] | None = None) -> DataFrame:
    """One row per key of a feed whose rows sharing a key are copies.

    Because copies agree in every column, the distinct projected rows are
    exactly one per key; a hash aggregate on them drops copies map-side,
    where keeping the first of each key's other columns would force a sort.
    """
    df = db[name]
    if cols is not None:
        df = df.select(*dict.fromkeys([*COPY_KEYS[name], *cols]))
    return df.distinct()


def bookings(db: Tables, cols: list[str] | None = None) -> DataFrame:
    """One row per booking (pnr)."""
    return distinct_rows(db, "tickets", cols)


def payments(db: Tables, cols: list[str] | None = None) -> DataFrame:
    """One row per payment (transaction_id)."""
    return distinct_rows(db, "payment", cols)


def refunds(db: Tables, cols: list[str] | None = None) -> DataFrame:
    """One row per refund (refund_id)."""
    return distinct_rows(db, "ticket_refund", cols)


def runs(db: Tables, cols: list[str] | None = None) -> DataFrame:
    """One row per run of a train (train_id, starting_ts)."""
    return distinct_rows(db, "train_schedule", cols)


def passenger_lists(db: Tables, booking_cols: list[str], fields: list[str]) -> DataFrame:
    """One row per booking with the given passenger fields as parallel lists ``_<field>``.

    The fields are picked before copies are dropped, so that the others are
    neither read nor shuffled.
    """
    lists = [F.col(f"passengers.{f}").alias(f"_{f}") for f in fields]
    return db["tickets"].select(*dict.fromkeys(["pnr", *booking_cols]), *lists).distinct()


def passengers(db: Tables, booking_cols: list[str], fields: list[str]) -> DataFrame:
    """One row per passenger element of each booking: booking columns, then passenger fields."""
    each = F.explode(F.arrays_zip(*[f"_{f}" for f in fields])).alias("p")
    return (passenger_lists(db, booking_cols, fields).select(*booking_cols, each)
            .select(*booking_cols, *[F.col(f"p._{f}").alias(f) for f in fields]))


def party_sizes(db: Tables, booking_cols: list[str]) -> DataFrame:
    """One row per booking with ``listed``, the length of its passenger list (0 without one)."""
    listed = F.coalesce(F.size("passengers.passenger_id"), F.lit(0)).alias("listed")
    return db["tickets"].select(*dict.fromkeys(["pnr", *booking_cols]), listed).distinct()


def sales(db: Tables, booking_cols: list[str], payment_cols: list[str] = ("amount",)) -> DataFrame:
    """Bookings joined to their payment on transaction_id (inner).

    Bookings are hash-partitioned on transaction_id before deduplication;
    since copies of a booking share its transaction, deduplicating on
    (transaction_id, pnr) needs no further shuffle and the join reuses the
    same partitioning.
    """
    cols = list(dict.fromkeys(["transaction_id", "pnr", *booking_cols]))
    b = db["tickets"].select(*cols).repartition("transaction_id").distinct()
    p = payments(db, ["transaction_id", *payment_cols])
    return b.join(p, "transaction_id")


def current_reports(db: Tables) -> DataFrame:
    """The current running report per run and station.

    The latest reported_time wins, ties going to the greatest delay; exact
    repeats collapse.  Output: the report key, reported_time, delay_minutes.
    """
    latest = F.max(F.struct("reported_time", "delay_minutes")).alias("r")
    return (db["live_train_status"]
            .select(*REPORT_KEY, "reported_time", "delay_minutes")
            .groupBy(*REPORT_KEY).agg(latest)
            .select(*REPORT_KEY, "r.reported_time", "r.delay_minutes"))


def stations(db: Tables, cols: list[str]) -> DataFrame:
    """Columns of the station reference list, marked for broadcast.

    The station list is a fixed reference table (a few thousand rows), so it
    is safe to ship to every task.
    """
    return F.broadcast(db["station"].select(*cols))


def divisions(db: Tables) -> DataFrame:
    """Distinct (division_id, division_name, zone_id, zone_name) of the station list."""
    return F.broadcast(db["station"].select("division_id", "division_name", "zone_id",
                                            "zone_name").distinct())


def coaches(db: Tables, train_cols: list[str] | None = None) -> DataFrame:
    """One row per coach element of each train."""
    train_cols = train_cols or ["train_id"]
    return (db["train"].select(*train_cols, F.explode("coaches").alias("c"))
            .select(*train_cols, "c.*"))


def stops(db: Tables, route_cols: list[str] | None = None) -> DataFrame:
    """One row per stop element of each route."""
    route_cols = route_cols or ["route_id"]
    return (db["route"].select(*route_cols, F.explode("stops").alias("s"))
            .select(*route_cols, "s.*"))
