"""Scheduled jobs: each runs one report over the table set stored under a path.

Every function takes a Spark session and the folder holding one Parquet
dataset per feed (``{path}/{feed}.parquet``) and returns a lazy DataFrame.
Reports that depend on a moment take it as a keyword argument; the defaults
are the reporting moment of the nightly run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from permway.operators import (accounts, bookings, capacity, delays, duty, fraud, graph, integrity,
                               journeys, maintenance, network, revenue, seating, sketches, staff)
from permway.sources.tables import open_tables

# Default reporting moment and date of the nightly run.
REPORT_MOMENT = "2026-05-01 12:00:00"
REPORT_DATE = "2026-05-01"


def revenue_by_train(spark: SparkSession, path: str) -> DataFrame:
    return revenue.revenue_by_train(open_tables(spark, path))

def average_fare_by_train(spark: SparkSession, path: str) -> DataFrame:
    return revenue.average_fare_by_train(open_tables(spark, path))

def net_revenue_by_train(spark: SparkSession, path: str) -> DataFrame:
    return revenue.net_revenue_by_train(open_tables(spark, path))

def revenue_by_zone(spark: SparkSession, path: str) -> DataFrame:
    return revenue.revenue_by_zone(open_tables(spark, path))

def average_fare_by_zone(spark: SparkSession, path: str) -> DataFrame:
    return revenue.average_fare_by_zone(open_tables(spark, path))

def daily_revenue(spark: SparkSession, path: str) -> DataFrame:
    return revenue.daily_revenue(open_tables(spark, path))

def payment_method_share(spark: SparkSession, path: str) -> DataFrame:
    return revenue.payment_method_share(open_tables(spark, path))

def top_spenders(spark: SparkSession, path: str) -> DataFrame:
    return revenue.top_spenders(open_tables(spark, path))

def payment_ticket_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    return revenue.payment_ticket_reconciliation(open_tables(spark, path))

def user_profile(spark: SparkSession, path: str) -> DataFrame:
    return bookings.user_profile(open_tables(spark, path))

def users_named(spark: SparkSession, path: str) -> DataFrame:
    return bookings.users_named(open_tables(spark, path))

def passengers_by_pnr(spark: SparkSession, path: str) -> DataFrame:
    return bookings.passengers_by_pnr(open_tables(spark, path))

def busiest_boarding_stations(spark: SparkSession, path: str) -> DataFrame:
    return bookings.busiest_boarding_stations(open_tables(spark, path))

def train_popularity(spark: SparkSession, path: str) -> DataFrame:
    return bookings.train_popularity(open_tables(spark, path))

def average_group_size(spark: SparkSession, path: str) -> DataFrame:
    return bookings.average_group_size(open_tables(spark, path))

def daily_passenger_load(spark: SparkSession, path: str) -> DataFrame:
    return bookings.daily_passenger_load(open_tables(spark, path))

def weekly_passenger_load(spark: SparkSession, path: str) -> DataFrame:
    return bookings.weekly_passenger_load(open_tables(spark, path))

def passenger_moving_average(spark: SparkSession, path: str) -> DataFrame:
    return bookings.passenger_moving_average(open_tables(spark, path))

def frequent_bookers(spark: SparkSession, path: str) -> DataFrame:
    return bookings.frequent_bookers(open_tables(spark, path))

def multi_account_passengers(spark: SparkSession, path: str) -> DataFrame:
    return bookings.multi_account_passengers(open_tables(spark, path))

def station_pair_demand(spark: SparkSession, path: str) -> DataFrame:
    return bookings.station_pair_demand(open_tables(spark, path))

def passenger_count_mismatch(spark: SparkSession, path: str) -> DataFrame:
    return bookings.passenger_count_mismatch(open_tables(spark, path))

def booking_bursts(spark: SparkSession, path: str) -> DataFrame:
    return bookings.booking_bursts(open_tables(spark, path))

def generate_seats(spark: SparkSession, path: str) -> DataFrame:
    return capacity.generate_seats(open_tables(spark, path))

def seat_availability(spark: SparkSession, path: str) -> DataFrame:
    return capacity.seat_availability(open_tables(spark, path))

def leg_seat_availability(spark: SparkSession, path: str) -> DataFrame:
    return capacity.leg_seat_availability(open_tables(spark, path))

def fare_audit(spark: SparkSession, path: str) -> DataFrame:
    return revenue.fare_audit(open_tables(spark, path))

def agent_booking_share(spark: SparkSession, path: str) -> DataFrame:
    return fraud.agent_booking_share(open_tables(spark, path))

def refund_lead_time_profile(spark: SparkSession, path: str) -> DataFrame:
    return fraud.refund_lead_time_profile(open_tables(spark, path))

def run_timetable(spark: SparkSession, path: str) -> DataFrame:
    return delays.run_timetable(open_tables(spark, path))

def overbooked_coaches(spark: SparkSession, path: str) -> DataFrame:
    return capacity.overbooked_coaches(open_tables(spark, path))

def run_occupancy(spark: SparkSession, path: str) -> DataFrame:
    return capacity.run_occupancy(open_tables(spark, path))

def double_booked_seats(spark: SparkSession, path: str) -> DataFrame:
    return capacity.double_booked_seats(open_tables(spark, path))

def coach_composition(spark: SparkSession, path: str) -> DataFrame:
    return capacity.coach_composition(open_tables(spark, path))

def seat_configuration_audit(spark: SparkSession, path: str) -> DataFrame:
    return capacity.seat_configuration_audit(open_tables(spark, path))

def coach_count_mismatch(spark: SparkSession, path: str) -> DataFrame:
    return capacity.coach_count_mismatch(open_tables(spark, path))

def unserved_nearby_stations(spark: SparkSession, path: str) -> DataFrame:
    return network.unserved_nearby_stations(open_tables(spark, path))

def source_only_stations(spark: SparkSession, path: str) -> DataFrame:
    return network.source_only_stations(open_tables(spark, path))

def route_average_speed(spark: SparkSession, path: str) -> DataFrame:
    return network.route_average_speed(open_tables(spark, path))

def stations_in_city(spark: SparkSession, path: str) -> DataFrame:
    return network.stations_in_city(open_tables(spark, path))

def junction_route_counts(spark: SparkSession, path: str) -> DataFrame:
    return network.junction_route_counts(open_tables(spark, path))

def trains_through_station(spark: SparkSession, path: str) -> DataFrame:
    return network.trains_through_station(open_tables(spark, path))

def delay_by_route(spark: SparkSession, path: str) -> DataFrame:
    return delays.delay_by_route(open_tables(spark, path))

def route_on_time_share(spark: SparkSession, path: str) -> DataFrame:
    return delays.route_on_time_share(open_tables(spark, path))

def most_delayed_stations(spark: SparkSession, path: str) -> DataFrame:
    return delays.most_delayed_stations(open_tables(spark, path))

def run_delay_summary(spark: SparkSession, path: str) -> DataFrame:
    return delays.run_delay_summary(open_tables(spark, path))

def daily_operations_summary(spark: SparkSession, path: str) -> DataFrame:
    return delays.daily_operations_summary(open_tables(spark, path))

def staff_postings(spark: SparkSession, path: str) -> DataFrame:
    return staff.staff_postings(open_tables(spark, path))

def department_salary_stats(spark: SparkSession, path: str) -> DataFrame:
    return staff.department_salary_stats(open_tables(spark, path))

def station_ticket_checkers(spark: SparkSession, path: str) -> DataFrame:
    return staff.station_ticket_checkers(open_tables(spark, path))

def train_crew(spark: SparkSession, path: str) -> DataFrame:
    return staff.train_crew(open_tables(spark, path))

def staff_by_role(spark: SparkSession, path: str) -> DataFrame:
    return staff.staff_by_role(open_tables(spark, path))

def division_staffing(spark: SparkSession, path: str) -> DataFrame:
    return staff.division_staffing(open_tables(spark, path))

def payroll_by_role(spark: SparkSession, path: str) -> DataFrame:
    return staff.payroll_by_role(open_tables(spark, path))

def staff_zone_mismatch(spark: SparkSession, path: str) -> DataFrame:
    return staff.staff_zone_mismatch(open_tables(spark, path))

def shed_locomotives(spark: SparkSession, path: str) -> DataFrame:
    return maintenance.shed_locomotives(open_tables(spark, path))

def maintenance_crew(spark: SparkSession, path: str) -> DataFrame:
    return maintenance.maintenance_crew(open_tables(spark, path))

def inactive_locomotives_by_zone(spark: SparkSession, path: str) -> DataFrame:
    return maintenance.inactive_locomotives_by_zone(open_tables(spark, path))

def daily_cancellation_rate(spark: SparkSession, path: str) -> DataFrame:
    return fraud.daily_cancellation_rate(open_tables(spark, path))

def high_cancellation_users(spark: SparkSession, path: str) -> DataFrame:
    return fraud.high_cancellation_users(open_tables(spark, path))

def check_not_null(spark: SparkSession, path: str) -> DataFrame:
    return integrity.check_not_null(open_tables(spark, path))

def check_ranges(spark: SparkSession, path: str) -> DataFrame:
    return integrity.check_ranges(open_tables(spark, path))

def check_primary_keys(spark: SparkSession, path: str) -> DataFrame:
    return integrity.check_primary_keys(open_tables(spark, path))

def check_unique(spark: SparkSession, path: str) -> DataFrame:
    return integrity.check_unique(open_tables(spark, path))

def check_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    return integrity.check_foreign_keys(open_tables(spark, path))

def approx_daily_unique_bookers(spark: SparkSession, path: str) -> DataFrame:
    return sketches.approx_daily_unique_bookers(open_tables(spark, path))

def approx_delay_percentiles(spark: SparkSession, path: str) -> DataFrame:
    return sketches.approx_delay_percentiles(open_tables(spark, path))

def approx_top_boarding_stations(spark: SparkSession, path: str) -> DataFrame:
    return sketches.approx_top_boarding_stations(open_tables(spark, path))

def station_reachability(spark: SparkSession, path: str) -> DataFrame:
    return graph.station_reachability(open_tables(spark, path))

def network_components(spark: SparkSession, path: str) -> DataFrame:
    return graph.network_components(open_tables(spark, path))

def critical_stations(spark: SparkSession, path: str) -> DataFrame:
    return graph.critical_stations(open_tables(spark, path))

def pnr_details(spark: SparkSession, path: str, as_of: str = REPORT_MOMENT) -> DataFrame:
    return bookings.pnr_details(open_tables(spark, path), as_of=as_of)

def user_trip_history(spark: SparkSession, path: str, as_of: str = REPORT_MOMENT) -> DataFrame:
    return bookings.user_trip_history(open_tables(spark, path), as_of=as_of)

def passenger_upcoming_trips(spark: SparkSession, path: str, as_of: str = REPORT_MOMENT) -> DataFrame:
    return bookings.passenger_upcoming_trips(open_tables(spark, path), as_of=as_of)

def upcoming_schedules(spark: SparkSession, path: str, as_of: str = REPORT_MOMENT) -> DataFrame:
    return network.upcoming_schedules(open_tables(spark, path), as_of=as_of)

def passenger_age_groups(spark: SparkSession, path: str, as_of: str = REPORT_DATE) -> DataFrame:
    return bookings.passenger_age_groups(open_tables(spark, path), as_of=as_of)

def minor_passengers(spark: SparkSession, path: str, as_of: str = REPORT_DATE) -> DataFrame:
    return bookings.minor_passengers(open_tables(spark, path), as_of=as_of)

def locomotive_service_age(spark: SparkSession, path: str, as_of: str = REPORT_DATE) -> DataFrame:
    return maintenance.locomotive_service_age(open_tables(spark, path), as_of=as_of)

def overdue_locomotives(spark: SparkSession, path: str, as_of: str = REPORT_DATE) -> DataFrame:
    return maintenance.overdue_locomotives(open_tables(spark, path), as_of=as_of)

def train_maintenance_status(spark: SparkSession, path: str, as_of: str = REPORT_DATE) -> DataFrame:
    return maintenance.train_maintenance_status(open_tables(spark, path), as_of=as_of)

def trains_between(spark: SparkSession, path: str, window_start: str = "2026-04-10 00:00:00",
                   window_end: str = "2026-04-12 23:59:59") -> DataFrame:
    return network.trains_between(open_tables(spark, path), window_start, window_end)


def validate_tables(spark: SparkSession, path: str, quarantine: str | None = None) -> DataFrame:
    """Violation counts per table, rule and target; violating rows go to quarantine.

    The quarantine table is written to ``quarantine`` or to a new folder under
    the session's checkpoint folder, and the counts are taken from it.
    """
    from permway.session import new_work_dir
    db = open_tables(spark, path)
    target = quarantine or new_work_dir(spark, "quarantine")
    integrity.violating_rows(db).write.mode("overwrite").parquet(target)
    return integrity.count_violations(spark.read.parquet(target))



def _stream_folders(spark: SparkSession, label: str) -> tuple[str, str]:
    from permway.session import new_work_dir
    root = new_work_dir(spark, label)
    return f"{root}/state", f"{root}/out"


def refund_totals_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream the refund feed into per-date totals; returns the totals table."""
    from permway.streaming import feeds, jobs as stream
    state, out = _stream_folders(spark, "refund-totals")
    feeds.run_to_end(stream.refund_totals_writer(feeds.feed_stream(spark, path, "ticket_refund"),
                                                 state, out))
    return stream.refund_totals(spark, out)


def booking_bursts_stream(spark: SparkSession, path: str, min_bookings: int = 5) -> DataFrame:
    """Stream bookings and keep (account, hour) pairs with ``min_bookings`` or more."""
    from permway.streaming import feeds, jobs as stream
    state, out = _stream_folders(spark, "booking-bursts")
    feeds.run_to_end(stream.booking_bursts_writer(feeds.feed_stream(spark, path, "tickets"),
                                                  state, out, min_bookings))
    return stream.booking_bursts(spark, out)


def delay_by_station_hour_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream running reports into hourly per-station delay statistics."""
    from permway.streaming import feeds, jobs as stream
    state, out = _stream_folders(spark, "delay-hours")
    feeds.run_to_end(stream.delay_by_station_hour_writer(
        feeds.feed_stream(spark, path, "live_train_status"), state, out))
    return stream.delay_by_station_hour(spark, out)


def live_status_upsert_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream running reports into the current report per run and station."""
    from permway.streaming import feeds, jobs as stream
    state, out = _stream_folders(spark, "live-status")
    feeds.run_to_end(stream.live_status_upsert_writer(
        feeds.feed_stream(spark, path, "live_train_status"), state, out))
    return stream.live_status(spark, out)


def booking_stream_ingest(spark: SparkSession, path: str) -> DataFrame:
    """Stream bookings into bookings and passenger tables; returns the passengers."""
    from permway.streaming import feeds, jobs as stream
    state, out = _stream_folders(spark, "booking-ingest")
    feeds.run_to_end(stream.booking_ingest_writer(feeds.feed_stream(spark, path, "tickets"), state,
                                                  f"{out}/bookings", f"{out}/passengers"))
    return stream.ingested_passengers(spark, f"{out}/passengers")


def load_railway_tables(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Load the raw feeds under ``path`` into deduplicated typed tables under ``target``."""
    from permway.session import new_work_dir
    from permway.sources.storage import load_railway_tables as load
    target = target or new_work_dir(spark, "tables")
    return load(spark, path, target)


def write_tables(spark: SparkSession, path: str, target_root: str | None = None) -> DataFrame:
    """Publish the table set under ``path`` as a new version; returns its manifest."""
    from permway.session import new_work_dir
    from permway.sources.storage import write_tables as publish
    _, manifest = publish(open_tables(spark, path), target_root or new_work_dir(spark, "published"))
    return manifest


def record_refunds(spark: SparkSession, path: str, store: str | None = None,
                   as_of: str = REPORT_MOMENT) -> DataFrame:
    """Validate the refund feed against the bookings; append accepted refunds
    to the refund table and rejected ones, with reasons, to a quarantine table.
    Refunds that the table holds already aren't added again."""
    from permway.operators import changes
    from permway.session import new_work_dir
    from permway.sources.storage import run_together
    from permway.sources.tables import table_path
    from permway.streaming.feeds import folder_exists
    db = open_tables(spark, path)
    store = store or new_work_dir(spark, "refunds")
    decisions, accepted = changes.record_refunds(db, db["ticket_refund"], as_of)
    decisions.write.mode("overwrite").parquet(f"{store}/refund_decisions")
    done = spark.read.parquet(f"{store}/refund_decisions")
    if folder_exists(spark, table_path(store, "ticket_refund")):
        stored = spark.read.parquet(table_path(store, "ticket_refund")).select("refund_id").distinct()
        accepted = accepted.join(stored, "refund_id", "left_anti").select(*accepted.columns)
    run_together([lambda: accepted.write.mode("append").parquet(table_path(store, "ticket_refund")),
                  lambda: done.where("NOT accepted").write.mode("overwrite")
                  .parquet(f"{store}/refund_quarantine")])
    return done


def transfer_staff(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """Post ticket checkers at the station they check, and write the staff table
    as a new version; returns staff_id with station, division and zone after it."""
    from permway.operators import changes
    from permway.session import new_work_dir
    from permway.sources.storage import run_together
    from permway.sources.tables import table_path
    db = open_tables(spark, path)
    store = store or new_work_dir(spark, "staff")
    updated, rejected = changes.transfer_staff(db, changes.transfers_from_checker_assignments(db))
    run_together([lambda: updated.write.mode("overwrite").parquet(table_path(store, "staff")),
                  lambda: rejected.write.mode("overwrite").parquet(f"{store}/transfer_rejects")])
    return (spark.read.parquet(table_path(store, "staff"))
            .select("staff_id", "station_id", "division_id", "zone_id"))


def ingest_booking_feed(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """Accept or reject every booking of the feed, all or nothing per booking;
    write accepted bookings, payments and passengers, and quarantine the rest."""
    from permway.operators import changes
    from permway.session import new_work_dir
    from permway.sources.storage import run_together
    from permway.sources.tables import table_path
    db = open_tables(spark, path)
    store = store or new_work_dir(spark, "bookings")
    decisions = changes.booking_decisions(db, db["tickets"], db["payment"])
    decisions.write.mode("overwrite").parquet(f"{store}/booking_decisions")
    done = spark.read.parquet(f"{store}/booking_decisions")
    t, p, _ = changes.accepted_bookings(db["tickets"], db["payment"], done)
    rejected = db["tickets"].join(done.where("NOT accepted"), "pnr").distinct()
    outputs = {table_path(store, "tickets"): t, table_path(store, "payment"): p, f"{store}/booking_quarantine": rejected}
    run_together(lambda d=df, o=out: d.write.mode("overwrite").parquet(o) for out, df in outputs.items())
    # listed from the stored bookings, so that these are gathered only once
    passengers = changes.listed_passengers(spark.read.schema(t.schema).parquet(table_path(store, "tickets")))
    passengers.write.mode("overwrite").parquet(f"{store}/passenger.parquet")
    return done


def refund_risk_model(spark: SparkSession, path: str, split: str = "2026-04-15 00:00:00") -> DataFrame:
    """Refund probability for every booking made from ``split`` on."""
    from permway.operators import models
    return models.refund_risk_model(open_tables(spark, path), split)


def delay_forecast_model(spark: SparkSession, path: str, split: str = "2026-05-01 00:00:00") -> DataFrame:
    """Forecast delays of runs starting from ``split`` on, per reporting station."""
    from permway.operators import models
    return models.delay_forecast_model(open_tables(spark, path), split)


def booking_anomaly_scores(spark: SparkSession, path: str) -> DataFrame:
    """Unsupervised anomaly score per booking account."""
    from permway.operators import models
    return models.booking_anomaly_scores(open_tables(spark, path))


def check_types(spark: SparkSession, path: str) -> DataFrame:
    """Cast every feed as stored to its declared types and list what does not fit."""
    from permway.sources.schemas import FEEDS
    from permway.sources.tables import table_path
    raw = {name: spark.read.parquet(table_path(path, name)) for name in FEEDS}
    return integrity.check_types(raw)


def segment_passenger_load(spark: SparkSession, path: str) -> DataFrame:
    return network.segment_passenger_load(open_tables(spark, path))


def fastest_journeys(spark: SparkSession, path: str, ready_at: str = "2026-04-10 08:00:00") -> DataFrame:
    """Earliest planned arrival between all stations for a traveller ready at ``ready_at``."""
    return journeys.fastest_journeys(open_tables(spark, path), ready_at)


def resolve_seat_clashes(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """Give every booked passenger a seat of their own, and write the bookings with their new seats."""
    from permway.session import new_work_dir
    from permway.sources.tables import table_path
    db, store = open_tables(spark, path), store or new_work_dir(spark, "seats")
    # stored once: the bookings are written from it, and it is returned
    seating.resolve_seat_clashes(db).write.mode("overwrite").parquet(f"{store}/seat_changes")
    changes = spark.read.parquet(f"{store}/seat_changes")
    seating.with_new_seats(db["tickets"], changes).write.mode("overwrite").parquet(table_path(store, "tickets"))
    return changes


def delay_warnings_stream(spark: SparkSession, path: str, min_delay: int = 30) -> DataFrame:
    """Stream running reports and warn the bookings whose train is late where they board or leave it."""
    from permway.streaming import feeds, jobs as stream
    state, out = _stream_folders(spark, "delay-warnings")
    feeds.run_to_end(stream.delay_warnings_writer(feeds.feed_stream(spark, path, "live_train_status"),
                                                  open_tables(spark, path)["tickets"], state, out, min_delay))
    return stream.delay_warnings(spark, out)


def passenger_load_forecast(spark: SparkSession, path: str, split: str = "2026-05-01 00:00:00", days_ahead: int = 7) -> DataFrame:
    """Forecast each later run's passengers, ``days_ahead`` days before it departs."""
    from permway.operators import models
    return models.passenger_load_forecast(open_tables(spark, path), split, days_ahead)


def duplicate_accounts(spark: SparkSession, path: str) -> DataFrame:
    return accounts.duplicate_accounts(open_tables(spark, path))


def traveller_matches(spark: SparkSession, path: str) -> DataFrame:
    return accounts.traveller_matches(open_tables(spark, path))


def crew_double_duty(spark: SparkSession, path: str) -> DataFrame:
    return duty.crew_double_duty(open_tables(spark, path))


def knock_on_delays(spark: SparkSession, path: str) -> DataFrame:
    return duty.knock_on_delays(open_tables(spark, path))


def build_relational_model(spark: SparkSession, path: str, target_root: str | None = None) -> DataFrame:
    """Split the feeds into the model's 25 normalised tables and publish them as one set; returns the rows of each."""
    from permway.session import new_work_dir
    from permway.sources import relational, storage
    _, manifest = storage.write_tables(relational.split_feeds(open_tables(spark, path)), target_root or new_work_dir(spark, "relational"))
    return manifest.withColumnRenamed("rows_written", "rows")


def shareable_bookings(spark: SparkSession, path: str, secret: str | None = None, store: str | None = None) -> DataFrame:
    """Write bookings and accounts with tokens in place of people's names, contacts and birth dates.

    Copies made with one ``secret`` fit together.  Without one, a secret that
    nobody gets to know is drawn, so this copy fits no other.
    """
    import secrets
    from permway.operators import sharing
    from permway.session import new_work_dir
    from permway.sources.tables import table_path
    store = store or new_work_dir(spark, "shareable")
    bookings, accounts_ = sharing.shareable_bookings(open_tables(spark, path), secret or secrets.token_hex(32))
    bookings.write.mode("errorifexists").parquet(table_path(store, "tickets"))
    accounts_.write.mode("errorifexists").parquet(table_path(store, "registered_user"))
    return sharing.travellers(spark.read.schema(bookings.schema).parquet(table_path(store, "tickets")))
