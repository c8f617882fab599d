"""The 25 normalised tables of the railway model: split from the nested feeds, and put together again.

``PARTS`` says where each table comes from.  Columns may be renamed feeds'
columns; a part may add the fields of a struct or of every element of a list.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from permway.operators.capacity import generate_seats
from permway.plans.frames import REPORT_KEY
from permway.session import stored
from permway.sources.schemas import FEEDS, SCHEMAS
from permway.sources.tables import Tables, table_path

_STATION = ["station_id", "station_name", "city", "state", "is_junction", "division_id"]
_SHED = ["shed_id", "shed_name", "shed_type", "shed_division_id", "shed_capacity", "shed_inspection_flag"]
_TRAIN = ["train_id", "route_id", "loco_id", "class_id", "train_name", "train_type", "train_status", "total_coaches", "base_fare"]
_STAFF = ["staff_id", "zone_id", "division_id", "station_id", "dept_id", "name", "role", "phone", "email", "salary"]


def _all_but(feed: str, nested: str | None = None) -> list[str]:
    return [f.name for f in SCHEMAS[feed].fields if f.name != nested]


#: Table: feed, its columns, and the struct or list whose fields follow them.
PARTS: dict[str, tuple[str, list[str], str | None]] = {
    "zone": ("station", ["zone_id", "zone_name", "zone_headquarters"], None),
    "division": ("station", ["division_id", "division_name", "division_headquarters", "zone_id"], None),
    "station": ("station", _STATION, None),
    "route": ("route", _all_but("route", "stops"), None),
    "route_station": ("route", ["route_id"], "stops"),
    "train_class": ("train", ["class_id", "class_name", "class_fare_multiplier"], None),
    "train": ("train", _TRAIN, None),
    "coach": ("train", ["train_id"], "coaches"),
    "maintenance_shed": ("locomotive", _SHED, None),
    "locomotive": ("locomotive", ["loco_id", "loco_class", "shed_id"], None),
    "department": ("staff", ["dept_id", "dept_name"], None),
    "staff": ("staff", _STAFF, None),
    "ticket_checker": ("staff", ["staff_id"], "checker"),
    "driver": ("staff", ["staff_id"], "driver"),
    "guard": ("staff", ["staff_id"], "guard"),
    "maintenance_record": ("maintenance_record", _all_but("maintenance_record", "crew"), None),
    "maintenance_staff": ("maintenance_record", ["maintenance_id"], "crew"),
    "registered_user": ("registered_user", _all_but("registered_user"), None),
    "schedule": ("train_schedule", _all_but("train_schedule"), None),
    "payment": ("payment", _all_but("payment"), None),
    "tickets": ("tickets", _all_but("tickets", "passengers"), None),
    "passenger": ("tickets", ["pnr"], "passengers"),
    "ticket_refund": ("ticket_refund", _all_but("ticket_refund"), None),
    "live_train_status": ("live_train_status", _all_but("live_train_status"), None),
}
#: Tables that grow with the bookings; few of their rows are copies.
LARGE = ("registered_user", "payment", "tickets", "passenger")
#: Most hashes of repeated rows that are sent to every task.
MOST_COPIED = 1_000_000
SEAT = StructType([StructField(c, StringType()) for c in ("train_id", "coach_code", "seat_number", "berth_type")])
#: Primary keys, and references as (table, column, parent, its column).
KEYS = {"zone": ["zone_id"], "division": ["division_id"], "station": ["station_id"], "route": ["route_id"], "route_station": ["route_id", "station_id"],
        "train_class": ["class_id"], "train": ["train_id"], "coach": ["train_id", "coach_code"], "seat": ["train_id", "coach_code", "seat_number"],
        "maintenance_shed": ["shed_id"], "locomotive": ["loco_id"], "department": ["dept_id"], "staff": ["staff_id"], "ticket_checker": ["staff_id"],
        "driver": ["staff_id"], "guard": ["staff_id"], "maintenance_record": ["maintenance_id"], "maintenance_staff": ["maintenance_id", "staff_id"],
        "registered_user": ["user_id"], "schedule": ["train_id", "starting_ts"], "payment": ["transaction_id"], "tickets": ["pnr"],
        "passenger": ["pnr", "passenger_id"], "ticket_refund": ["refund_id"], "live_train_status": REPORT_KEY}
REFERENCES = [("division", ["zone_id"], "zone"), ("station", ["division_id"], "division"), ("route_station", ["route_id"], "route"),
              ("route_station", ["station_id"], "station"), ("train", ["route_id"], "route"), ("train", ["class_id"], "train_class"),
              ("train", ["loco_id"], "locomotive"), ("coach", ["train_id"], "train"), ("seat", ["train_id", "coach_code"], "coach"),
              ("locomotive", ["shed_id"], "maintenance_shed"), ("maintenance_shed", ["shed_division_id"], "division"), ("staff", ["dept_id"], "department"),
              ("staff", ["zone_id"], "zone"), ("staff", ["division_id"], "division"), ("staff", ["station_id"], "station"),
              ("ticket_checker", ["staff_id"], "staff"), ("driver", ["staff_id"], "staff"), ("driver", ["train_id"], "train"),
              ("guard", ["staff_id"], "staff"), ("guard", ["train_id"], "train"), ("maintenance_record", ["train_id"], "train"),
              ("maintenance_staff", ["maintenance_id"], "maintenance_record"), ("maintenance_staff", ["staff_id"], "staff"),
              ("schedule", ["train_id"], "train"), ("schedule", ["route_id"], "route"), ("tickets", ["user_id"], "registered_user"),
              ("tickets", ["transaction_id"], "payment"), ("tickets", ["schedule_train_id", "schedule_starting_ts"], "schedule"),
              ("passenger", ["pnr"], "tickets"), ("passenger", ["train_id", "coach_code", "seat_number"], "seat"), ("ticket_refund", ["pnr"], "tickets"),
              ("live_train_status", ["schedule_train_id", "schedule_starting_ts"], "schedule"), ("live_train_status", ["station_id"], "station")]


def schema_of(table: str) -> StructType:
    """The declared columns of a normalised table."""
    if table == "seat":
        return SEAT
    feed, columns, nested = PARTS[table]
    fields = [SCHEMAS[feed][c] for c in columns]
    if nested:
        kind = SCHEMAS[feed][nested].dataType
        kind = kind.elementType if isinstance(kind, ArrayType) else kind
        fields += kind.fields if isinstance(kind, StructType) else [StructField("staff_id", kind)]
    return StructType(fields)


def without_copies(rows: DataFrame, most: int = MOST_COPIED) -> DataFrame:
    """The distinct rows of a table that holds few copies.

    Only rows whose hash occurs again are shuffled whole.  If more than
    ``most`` hashes do, they are too many to send to every task, and all rows
    are shuffled.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(*rows.columns))
    again = stored(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_hash"), "copied")
    if again.count() > most:
        return rows.distinct()
    again = F.broadcast(again)
    copied = hashed.join(again, "_hash", "left_semi").drop("_hash").distinct()
    return hashed.join(again, "_hash", "left_anti").drop("_hash").unionByName(copied)


def split_feeds(db: Tables) -> dict[str, DataFrame]:
    """The 25 tables of the twelve feeds; every table holds distinct rows.

    A NULL struct, list element or shed gives no row.  Of the running reports
    the current one per run and station stays.
    """
    tables = {}
    for name, (feed, columns, nested) in PARTS.items():
        rows = db[feed]
        if nested:
            is_list = isinstance(SCHEMAS[feed][nested].dataType, ArrayType)
            rows = rows.select(*columns, (F.explode(nested) if is_list else F.col(nested)).alias("_part")).where("_part is not null")
            rows = rows.select(*columns, F.col("_part").alias("staff_id") if nested == "crew" else F.col("_part.*"))
        rows = rows.select(*schema_of(name).names)
        tables[name] = without_copies(rows) if name in LARGE else rows.distinct()
    tables["maintenance_shed"] = tables["maintenance_shed"].where("shed_id is not null")
    told = ["reported_time", "delay_minutes", "status", "delay_reason"]
    current = db["live_train_status"].groupBy(*REPORT_KEY).agg(F.max(F.struct(*told)).alias("c"))
    tables["live_train_status"] = current.select(*REPORT_KEY, "c.*").select(*schema_of("live_train_status").names)
    return tables | {"seat": generate_seats(db).distinct()}


def read_parts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The 25 tables stored under ``root``, read with their declared types."""
    return {name: spark.read.schema(schema_of(name)).parquet(table_path(root, name)) for name in [*PARTS, "seat"]}


def _with_parent(rows: DataFrame, parent: DataFrame, key: str, take: list[str]) -> DataFrame:
    return rows.join(parent.select(key, *take), key, "left")


def _with_children(rows: DataFrame, children: DataFrame, key: str, name: str, order: str | None = None) -> DataFrame:
    """Add the children of each row as a list of their other columns; an empty one if there are none."""
    fields = [c for c in children.columns if c != key]
    if order:
        ordered = F.array_sort(F.collect_list(F.struct(order, *[c for c in fields if c != order])))
        listed = F.transform(ordered, lambda c: F.struct(*[c[f].alias(f) for f in fields]))
    else:
        listed = F.collect_list(F.struct(*fields) if len(fields) > 1 else F.col(fields[0]))
    lists = children.groupBy(key).agg(listed.alias(name))
    return rows.join(lists, key, "left").withColumn(name, F.coalesce(name, F.array().cast(lists.schema[name].dataType)))


def join_parts(parts: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The twelve feeds of 25 normalised tables.

    Rows take their parents' columns by id: NULLs if the parent is missing,
    and a row for each if there are several.  Stops are in visiting order.
    """
    feeds = {name: parts["schedule" if name == "train_schedule" else name] for name in FEEDS}
    division = _with_parent(parts["division"], parts["zone"], "zone_id", ["zone_name", "zone_headquarters"])
    feeds["station"] = _with_parent(feeds["station"], division, "division_id", ["division_name", "division_headquarters", "zone_id", "zone_name", "zone_headquarters"])
    feeds["route"] = _with_children(feeds["route"], parts["route_station"], "route_id", "stops", "visiting_order")
    trains = _with_parent(feeds["train"], parts["train_class"], "class_id", ["class_name", "class_fare_multiplier"])
    feeds["train"] = _with_children(trains, parts["coach"], "train_id", "coaches", "coach_code")
    feeds["locomotive"] = _with_parent(feeds["locomotive"], parts["maintenance_shed"], "shed_id", _SHED[1:])
    staff = _with_parent(feeds["staff"], parts["department"], "dept_id", ["dept_name"])
    for name, table in (("checker", "ticket_checker"), ("driver", "driver"), ("guard", "guard")):
        details = parts[table].select("staff_id", F.struct(*[c for c in parts[table].columns[1:]]).alias(name))
        staff = staff.join(details, "staff_id", "left")
    feeds["staff"] = staff
    feeds["maintenance_record"] = _with_children(feeds["maintenance_record"], parts["maintenance_staff"], "maintenance_id", "crew")
    feeds["tickets"] = _with_children(feeds["tickets"], parts["passenger"], "pnr", "passengers", "passenger_id")
    return {name: rows.select(*SCHEMAS[name].names) for name, rows in feeds.items()}


def broken_rules(parts: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, rule, columns, violations) for every key held by several rows, and every reference to a missing parent."""
    found = []
    for name, key in KEYS.items():
        repeated = parts[name].groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        found.append(repeated.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("table_name"), F.lit("key").alias("rule"), F.lit(", ".join(key)).alias("columns"), "violations"))
    for name, columns, parent in REFERENCES:
        key = KEYS[parent]
        # a parent's key is matched by its place; a reference with a NULL refers to nothing
        known = parts[parent].select(*[F.col(k).alias(c) for k, c in zip(key, columns)]).distinct()
        orphans = parts[name].select(*columns).dropna().join(known, columns, "left_anti")
        found.append(orphans.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("table_name"), F.lit("reference").alias("rule"), F.lit(f"{', '.join(columns)} -> {parent}").alias("columns"), "violations"))
    report = found[0]
    for rows in found[1:]:
        report = report.unionByName(rows)
    return report.where("violations > 0")


def _digests(rows: DataFrame, side: str) -> DataFrame:
    """One digest per distinct row; lists count without order, repeats and NULL elements."""
    plain = []
    for f in rows.schema.fields:
        column = F.col(f.name)
        if isinstance(f.dataType, ArrayType):
            column = F.array_sort(F.array_distinct(F.filter(F.coalesce(column, F.array().cast(f.dataType)), lambda x: x.isNotNull())))
        plain.append(column.alias(f.name))
    return rows.select(F.unhex(F.md5(F.to_json(F.struct(*plain)))).alias("row"), *[F.lit(side == s).cast("int").alias(s) for s in ("given", "made")])


def feed_differences(given: Mapping[str, DataFrame], made: Mapping[str, DataFrame]) -> DataFrame:
    """Per feed: rows made, distinct given rows missing among them, and extra ones that were not given."""
    report = None
    for name in FEEDS:
        sides = _digests(given[name], "given").unionByName(_digests(made[name], "made")).groupBy("row").agg(F.max("given").alias("given"), F.sum("made").alias("made"))
        one = sides.agg(F.coalesce(F.sum("made"), F.lit(0)).alias("rows"), F.count_if(F.col("made") == 0).alias("missing"), F.count_if(F.col("given") == 0).alias("extra"))
        one = one.select(F.lit(name).alias("table_name"), "rows", "missing", "extra")
        report = one if report is None else report.unionByName(one)
    return report


def _part_sql(name: str) -> str:
    feed, columns, nested = PARTS[name]
    own = ", ".join(columns)
    if nested and isinstance(SCHEMAS[feed][nested].dataType, ArrayType):
        rows = f"SELECT DISTINCT {own}, p FROM (SELECT {own}, unnest({nested}) AS p FROM {feed}) WHERE p IS NOT NULL"
    elif nested:
        rows = f"SELECT DISTINCT {own}, {nested} FROM {feed} WHERE {nested} IS NOT NULL"
    elif name == "live_train_status":
        rows = f"SELECT DISTINCT {', '.join(REPORT_KEY)} FROM {feed}"
    else:
        rows = f"SELECT DISTINCT {own} FROM {feed}" + (" WHERE shed_id IS NOT NULL" if name == "maintenance_shed" else "")
    return f"SELECT '{name}' AS table_name, count(*)::BIGINT AS rows FROM ({rows})"


BUILD_RELATIONAL_MODEL_SQL = "\nUNION ALL ".join([*map(_part_sql, PARTS), """SELECT 'seat', count(*)::BIGINT FROM (
SELECT DISTINCT train_id, c.coach_code, unnest(range(1, least(c.total_seats, 100) + 1)) FROM (SELECT train_id, unnest(coaches) AS c FROM train) WHERE c.total_seats > 0)"""])
