"""Declared schemas of the twelve raw railway feeds.

Every id is a string, money is ``decimal(p,2)``, timestamps carry no zone and
times of day are ``HH:MM:SS`` strings.  Feeds are read with these schemas, so
a file whose column types disagree fails at read time instead of yielding
silent NULLs.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DecimalType, IntegerType,
                               StringType, StructField, StructType, TimestampNTZType)

S = StringType()
TS = TimestampNTZType()
D = DateType()
I = IntegerType()
B = BooleanType()


def _money(p: int) -> DecimalType:
    return DecimalType(p, 2)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STOP = _struct(("station_id", S), ("visiting_order", I), ("arrival_time", S),
               ("departure_time", S), ("halt_time", S), ("distance_from_source", _money(10)))
COACH = _struct(("coach_code", S), ("coach_type", S), ("fare_multiplier", DecimalType(6, 2)),
                ("total_seats", I))
PASSENGER = _struct(("passenger_id", S), ("train_id", S), ("coach_code", S), ("seat_number", S),
                    ("name", S), ("gender", S), ("dob", D), ("berth_pref", S))

SCHEMAS: dict[str, StructType] = {
    "station": _struct(("station_id", S), ("station_name", S), ("city", S), ("state", S),
                       ("is_junction", B), ("division_id", S), ("division_name", S),
                       ("division_headquarters", S), ("zone_id", S), ("zone_name", S),
                       ("zone_headquarters", S)),
    "route": _struct(("route_id", S), ("route_name", S), ("total_distance", _money(10)),
                     ("stops", ArrayType(STOP, True))),
    "train": _struct(("train_id", S), ("route_id", S), ("loco_id", S), ("class_id", S),
                     ("class_name", S), ("class_fare_multiplier", DecimalType(6, 2)),
                     ("train_name", S), ("train_type", S), ("train_status", S),
                     ("total_coaches", I), ("base_fare", _money(10)),
                     ("coaches", ArrayType(COACH, True))),
    "locomotive": _struct(("loco_id", S), ("loco_class", S), ("shed_id", S), ("shed_name", S),
                          ("shed_type", S), ("shed_division_id", S), ("shed_capacity", I),
                          ("shed_inspection_flag", B)),
    "staff": _struct(("staff_id", S), ("zone_id", S), ("division_id", S), ("station_id", S),
                     ("dept_id", S), ("dept_name", S), ("name", S), ("role", S), ("phone", S),
                     ("email", S), ("salary", _money(12)),
                     ("checker", _struct(("station_id", S), ("fine_log", _money(12)))),
                     ("driver", _struct(("train_id", S), ("driving_license_no", S))),
                     ("guard", _struct(("train_id", S), ("security_clearance", S)))),
    "maintenance_record": _struct(("maintenance_id", S), ("train_id", S),
                                  ("maintenance_date", D), ("maintenance_type", S),
                                  ("description", S), ("maintenance_status", S),
                                  ("crew", ArrayType(S, True))),
    "registered_user": _struct(("user_id", S), ("name", S), ("email", S), ("password", S),
                               ("dob", D), ("address", S), ("phone", S)),
    "train_schedule": _struct(("train_id", S), ("starting_ts", TS), ("route_id", S),
                              ("source_station_id", S), ("destination_station_id", S),
                              ("running_minutes", I), ("ending_ts", TS)),
    "payment": _struct(("transaction_id", S), ("amount", _money(12)), ("method", S),
                       ("payment_time", TS)),
    "tickets": _struct(("pnr", S), ("user_id", S), ("transaction_id", S),
                       ("boarding_station", S), ("destination_station", S),
                       ("schedule_train_id", S), ("schedule_starting_ts", TS),
                       ("passenger_count", I), ("booking_ts", TS),
                       ("passengers", ArrayType(PASSENGER, True))),
    "ticket_refund": _struct(("refund_id", S), ("pnr", S), ("reason_code", S),
                             ("refund_amount", _money(12)), ("refund_date", D)),
    "live_train_status": _struct(("schedule_train_id", S), ("schedule_starting_ts", TS),
                                 ("station_id", S), ("delay_minutes", I), ("delay_reason", S),
                                 ("reported_time", TS), ("status", S)),
}

FEEDS: tuple[str, ...] = tuple(SCHEMAS)

# Columns whose equal values mark rows as copies of one another in the feeds
# that may repeat rows.  Deduplicating on them keeps one copy per booking,
# payment, refund or run while shuffling only the key.
COPY_KEYS: dict[str, tuple[str, ...]] = {
    "train_schedule": ("train_id", "starting_ts"),
    "payment": ("transaction_id",),
    "tickets": ("pnr",),
    "ticket_refund": ("refund_id",),
}
