"""Integrity rules of the railway model, as data.

Names are paths inside the feeds: ``stops.station_id`` is a field of the
elements of the ``stops`` list, ``checker.station_id`` a field of the
``checker`` struct.
"""

from __future__ import annotations

# Columns that may be NULL; every other top-level column is required.
NULLABLE = {
    "station": {"is_junction"},
    "locomotive": {"shed_id", "shed_name", "shed_type", "shed_division_id", "shed_capacity",
                   "shed_inspection_flag"},
    "staff": {"station_id", "checker", "driver", "guard"},
    "maintenance_record": {"description"},
    "train_schedule": {"running_minutes", "ending_ts"},
    "live_train_status": {"delay_reason"},
}

# Required fields of list elements: (table, list column, fields).
REQUIRED_ELEMENT_FIELDS = [
    ("route", "stops", ["station_id", "visiting_order", "distance_from_source"]),
    ("train", "coaches", ["coach_code", "coach_type", "fare_multiplier", "total_seats"]),
    ("tickets", "passengers", ["passenger_id", "train_id", "coach_code", "seat_number", "name",
                               "gender", "dob"]),
]

# Required fields of optional structs, checked only when the struct is present.
REQUIRED_STRUCT_FIELDS = [
    ("staff", "checker", ["station_id"]),
    ("staff", "driver", ["train_id", "driving_license_no"]),
    ("staff", "guard", ["train_id", "security_clearance"]),
]

# Value checks: (table, path, operator, bound); NULL passes.
RANGES = [
    ("route", "total_distance", ">=", 0),
    ("route", "stops.distance_from_source", ">=", 0),
    ("train", "total_coaches", ">=", 0),
    ("train", "base_fare", ">=", 0),
    ("train", "class_fare_multiplier", ">", 0),
    ("train", "coaches.fare_multiplier", ">", 0),
    ("train", "coaches.total_seats", ">=", 0),
    ("locomotive", "shed_capacity", ">=", 0),
    ("staff", "salary", ">=", 0),
    ("staff", "checker.fine_log", ">=", 0),
    ("payment", "amount", ">=", 0),
    ("tickets", "passenger_count", ">", 0),
    ("ticket_refund", "refund_amount", ">=", 0),
    ("live_train_status", "delay_minutes", ">=", 0),
]

PRIMARY_KEYS = {
    "station": ["station_id"],
    "route": ["route_id"],
    "train": ["train_id"],
    "locomotive": ["loco_id"],
    "staff": ["staff_id"],
    "maintenance_record": ["maintenance_id"],
    "registered_user": ["user_id"],
    "train_schedule": ["train_id", "starting_ts"],
    "payment": ["transaction_id"],
    "tickets": ["pnr"],
    "ticket_refund": ["refund_id"],
    "live_train_status": ["schedule_train_id", "schedule_starting_ts", "station_id"],
}

# Keys of list elements, unique within one row: (table, list column, field).
ELEMENT_KEYS = [
    ("train", "coaches", "coach_code"),
    ("route", "stops", "station_id"),
    ("tickets", "passengers", "passenger_id"),
]

# Alternate keys: (table, path).
UNIQUE = [
    ("route", "route_name"),
    ("registered_user", "email"),
    ("registered_user", "phone"),
    ("staff", "phone"),
    ("staff", "email"),
    ("staff", "driver.driving_license_no"),
    ("tickets", "transaction_id"),
    ("train", "loco_id"),
]

# References: (table, name, list column or None, child fields, parent, parent fields).
# A list of strings has the child field None: the element itself refers.
# The parent "seat" is the generated seat list.
FOREIGN_KEYS = [
    ("route", "route.stops.station_id", "stops", ["station_id"], "station", ["station_id"]),
    ("train_schedule", "train_schedule.source_station_id", None, ["source_station_id"], "station",
     ["station_id"]),
    ("train_schedule", "train_schedule.destination_station_id", None, ["destination_station_id"],
     "station", ["station_id"]),
    ("staff", "staff.station_id", None, ["station_id"], "station", ["station_id"]),
    ("staff", "staff.checker.station_id", None, ["checker.station_id"], "station", ["station_id"]),
    ("tickets", "tickets.boarding_station", None, ["boarding_station"], "station", ["station_id"]),
    ("tickets", "tickets.destination_station", None, ["destination_station"], "station",
     ["station_id"]),
    ("live_train_status", "live_train_status.station_id", None, ["station_id"], "station",
     ["station_id"]),
    ("staff", "staff.division_id", None, ["division_id"], "station", ["division_id"]),
    ("locomotive", "locomotive.shed_division_id", None, ["shed_division_id"], "station",
     ["division_id"]),
    ("staff", "staff.zone_id", None, ["zone_id"], "station", ["zone_id"]),
    ("train", "train.route_id", None, ["route_id"], "route", ["route_id"]),
    ("train_schedule", "train_schedule.route_id", None, ["route_id"], "route", ["route_id"]),
    ("train", "train.loco_id", None, ["loco_id"], "locomotive", ["loco_id"]),
    ("train_schedule", "train_schedule.train_id", None, ["train_id"], "train", ["train_id"]),
    ("maintenance_record", "maintenance_record.train_id", None, ["train_id"], "train", ["train_id"]),
    ("staff", "staff.driver.train_id", None, ["driver.train_id"], "train", ["train_id"]),
    ("staff", "staff.guard.train_id", None, ["guard.train_id"], "train", ["train_id"]),
    ("maintenance_record", "maintenance_record.crew", "crew", [None], "staff", ["staff_id"]),
    ("tickets", "tickets.user_id", None, ["user_id"], "registered_user", ["user_id"]),
    ("tickets", "tickets.transaction_id", None, ["transaction_id"], "payment", ["transaction_id"]),
    ("tickets", "tickets.schedule", None, ["schedule_train_id", "schedule_starting_ts"],
     "train_schedule", ["train_id", "starting_ts"]),
    ("live_train_status", "live_train_status.schedule", None,
     ["schedule_train_id", "schedule_starting_ts"], "train_schedule", ["train_id", "starting_ts"]),
    ("tickets", "tickets.passengers.seat", "passengers", ["train_id", "coach_code", "seat_number"],
     "seat", ["train_id", "coach_code", "seat_number"]),
    ("ticket_refund", "ticket_refund.pnr", None, ["pnr"], "tickets", ["pnr"]),
]

# Declared maximum lengths of string columns (VARCHAR(n) of the model).
MAX_LENGTH = {
    "station": {"station_id": 20, "station_name": 120, "city": 60, "state": 60, "division_id": 20,
                "division_name": 100, "division_headquarters": 100, "zone_id": 20,
                "zone_name": 100, "zone_headquarters": 100},
    "route": {"route_id": 20, "route_name": 120, "stops.station_id": 20},
    "train": {"train_id": 20, "route_id": 20, "loco_id": 20, "class_id": 20, "class_name": 60,
              "train_name": 120, "train_type": 60, "train_status": 40, "coaches.coach_code": 20,
              "coaches.coach_type": 60},
    "locomotive": {"loco_id": 20, "loco_class": 50, "shed_id": 20, "shed_name": 100,
                   "shed_type": 50, "shed_division_id": 20},
    "staff": {"staff_id": 20, "zone_id": 20, "division_id": 20, "station_id": 20, "dept_id": 20,
              "dept_name": 100, "name": 100, "role": 80, "phone": 20, "email": 120,
              "checker.station_id": 20, "driver.train_id": 20, "driver.driving_license_no": 50,
              "guard.train_id": 20, "guard.security_clearance": 50},
    "maintenance_record": {"maintenance_id": 20, "train_id": 20, "maintenance_type": 80,
                           "maintenance_status": 50},
    "registered_user": {"user_id": 20, "name": 100, "email": 120, "password": 200, "phone": 20},
    "train_schedule": {"train_id": 20, "route_id": 20, "source_station_id": 20,
                       "destination_station_id": 20},
    "payment": {"transaction_id": 80, "method": 40},
    "tickets": {"pnr": 20, "user_id": 20, "transaction_id": 80, "boarding_station": 20,
                "destination_station": 20, "schedule_train_id": 20,
                "passengers.passenger_id": 20, "passengers.train_id": 20,
                "passengers.coach_code": 20, "passengers.seat_number": 20,
                "passengers.name": 100, "passengers.gender": 20, "passengers.berth_pref": 30},
    "ticket_refund": {"refund_id": 20, "pnr": 20, "reason_code": 40},
    "live_train_status": {"schedule_train_id": 20, "station_id": 20, "status": 40},
}

# Defaults filled into omitted columns.  CURRENT_DATE and CURRENT_TIMESTAMP
# stand for the batch's as_of moment.
CURRENT_DATE = "CURRENT_DATE"
CURRENT_TIMESTAMP = "CURRENT_TIMESTAMP"
DEFAULTS = {
    "station": {"is_junction": False},
    "train": {"class_fare_multiplier": "1.00", "train_status": "Active", "total_coaches": 0,
              "base_fare": "0.00", "coaches.fare_multiplier": "1.00"},
    "locomotive": {"shed_inspection_flag": False},
    "maintenance_record": {"maintenance_date": CURRENT_DATE},
    "staff": {"checker.fine_log": "0.00"},
    "route": {"stops.halt_time": "00:00:00"},
    "payment": {"payment_time": CURRENT_TIMESTAMP},
    "tickets": {"booking_ts": CURRENT_TIMESTAMP},
    "ticket_refund": {"refund_date": CURRENT_DATE},
    "live_train_status": {"delay_minutes": 0, "reported_time": CURRENT_TIMESTAMP},
}

# Order in which a multi-table batch is appended: parents before children.
PARENT_ORDER = ["station", "route", "locomotive", "train", "staff", "maintenance_record",
                "registered_user", "train_schedule", "payment", "tickets", "ticket_refund",
                "live_train_status"]

# Deleting a parent row deletes these child rows: (parent, child, child columns, parent columns).
# Stops, coaches, passengers and role details live inside their parent row and go with it;
# a deleted employee is also removed from maintenance crew lists.
DELETE_CASCADES = [
    ("train", "maintenance_record", ["train_id"], ["train_id"]),
    ("train", "train_schedule", ["train_id"], ["train_id"]),
    ("train_schedule", "live_train_status", ["schedule_train_id", "schedule_starting_ts"],
     ["train_id", "starting_ts"]),
    ("tickets", "ticket_refund", ["pnr"], ["pnr"]),
]

# Changing a key value carries it into these columns: (key, owning table, key column, child
# table, child column).  Divisions and zones are keyed inside the station list, sheds inside
# the locomotive list.
UPDATE_CASCADES = [
    ("route", "route", "route_id", "train", "route_id"),
    ("locomotive", "locomotive", "loco_id", "train", "loco_id"),
    ("train", "train", "train_id", "maintenance_record", "train_id"),
    ("division", "station", "division_id", "locomotive", "shed_division_id"),
    ("shed", "locomotive", "shed_id", "locomotive", "shed_id"),
]

# Where each rekeyable key lives: key name to (table, column).
KEY_HOMES = {
    "station": ("station", "station_id"), "route": ("route", "route_id"),
    "train": ("train", "train_id"), "locomotive": ("locomotive", "loco_id"),
    "staff": ("staff", "staff_id"), "maintenance_record": ("maintenance_record", "maintenance_id"),
    "registered_user": ("registered_user", "user_id"), "payment": ("payment", "transaction_id"),
    "tickets": ("tickets", "pnr"), "ticket_refund": ("ticket_refund", "refund_id"),
    "division": ("station", "division_id"), "zone": ("station", "zone_id"),
    "shed": ("locomotive", "shed_id"), "train_class": ("train", "class_id"),
}
