"""Streaming jobs over the railway feeds.

Each builder takes a streaming DataFrame of a feed and the folders for its
state (checkpoint) and output, and returns a ``DataStreamWriter``; running
it again with the same folders resumes where it stopped.  ``run_*``
helpers drain everything available and return the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permway.functions.exprs import MONEY_SUM, ratio
from permway.sources.schemas import COPY_KEYS
from permway.streaming.feeds import read_latest, run_to_end, write_changelog

REPORT_KEY = ["schedule_train_id", "schedule_starting_ts", "station_id"]
REPORT_COLUMNS = ["delay_minutes", "delay_reason", "reported_time", "status"]


def refund_totals_writer(refunds: DataFrame, state: str, log: str):
    """Running refund counts and amounts per refund date.

    Seen refund ids are kept in state, so a repeat counts once however late.
    """
    totals = (refunds.dropDuplicates(list(COPY_KEYS["ticket_refund"]))
              .groupBy("refund_date")
              .agg(F.count(F.lit(1)).alias("refunds"),
                   F.sum("refund_amount").cast(MONEY_SUM).alias("refund_amount_total")))
    return (totals.writeStream.outputMode("update").option("checkpointLocation", state)
            .foreachBatch(write_changelog(log)))


def refund_totals(spark: SparkSession, log: str) -> DataFrame:
    return read_latest(spark, log, ["refund_date"], ["refunds", "refund_amount_total"])


def booking_bursts_writer(tickets: DataFrame, state: str, log: str, min_bookings: int = 5):
    """Flags (account, clock hour) pairs reaching ``min_bookings`` distinct bookings.

    A row is emitted each time a flagged pair's count changes, the first one
    when the account crosses the threshold.
    """
    counts = (tickets.where(F.col("booking_ts").isNotNull())
              .dropDuplicates(list(COPY_KEYS["tickets"]))
              .groupBy("user_id", F.window("booking_ts", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("bookings_in_hour"))
              .where(F.col("bookings_in_hour") >= min_bookings)
              .select("user_id", F.col("w.start").alias("hour_slot"), "bookings_in_hour"))
    return (counts.writeStream.outputMode("update").option("checkpointLocation", state)
            .foreachBatch(write_changelog(log)))


def booking_bursts(spark: SparkSession, log: str) -> DataFrame:
    return read_latest(spark, log, ["user_id", "hour_slot"], ["bookings_in_hour"])


def delay_by_station_hour_writer(reports: DataFrame, state: str, log: str):
    """Hourly per-station delay statistics by report time, late reports included.

    Every distinct report row counts once; a correction is a distinct row.
    """
    stats = (reports.dropDuplicates()
             .groupBy("station_id", F.window("reported_time", "1 hour").alias("w"))
             .agg(F.count(F.lit(1)).alias("reports"), F.max("delay_minutes").alias("max_delay_minutes"),
                  F.sum("delay_minutes").alias("delay_sum"))
             .select("station_id", F.col("w.start").alias("window_start"), "reports",
                     "max_delay_minutes", "delay_sum"))
    return (stats.writeStream.outputMode("update").option("checkpointLocation", state)
            .foreachBatch(write_changelog(log)))


def delay_by_station_hour(spark: SparkSession, log: str) -> DataFrame:
    latest = read_latest(spark, log, ["station_id", "window_start"],
                         ["reports", "max_delay_minutes", "delay_sum"])
    return latest.select("station_id", "window_start", "reports", "max_delay_minutes",
                         ratio(F.col("delay_sum"), F.col("reports")).alias("avg_delay_minutes"))


def live_status_upsert_writer(reports: DataFrame, state: str, log: str):
    """Keeps the current report per run and station as a keyed upsert log.

    The current report has the greatest reported_time, then delay_minutes,
    then status, then delay_reason (NULL lowest); the maximum of that tuple
    is order-independent, so late or repeated reports need no special case.
    """
    current = F.max(F.struct("reported_time", "delay_minutes", "status", "delay_reason")).alias("c")
    latest = (reports.groupBy(*REPORT_KEY).agg(current)
              .select(*REPORT_KEY, *[F.col(f"c.{c}").alias(c) for c in REPORT_COLUMNS]))
    return (latest.writeStream.outputMode("update").option("checkpointLocation", state)
            .foreachBatch(write_changelog(log)))


def live_status(spark: SparkSession, log: str) -> DataFrame:
    return read_latest(spark, log, REPORT_KEY, REPORT_COLUMNS).select(
        *REPORT_KEY, "delay_minutes", "delay_reason", "reported_time", "status")


def delay_warnings_writer(reports: DataFrame, tickets: DataFrame, state: str, log: str, min_delay: int = 30):
    """Warn the bookings whose train is ``min_delay`` or more minutes late where they board or leave it.

    The state holds the first and the worst such report per run and station,
    which neither repeats nor the order of arrival change.  A run and station
    that changed are joined to the stored bookings.  ``issued`` marks the one
    entry per booking and station that is its warning: all its reports came
    with this batch, whose time a replay keeps.
    """
    late = reports.where(F.col("delay_minutes") >= min_delay).withColumn("batch_time", F.current_timestamp())
    worst = late.groupBy(*REPORT_KEY).agg(F.min("reported_time").alias("first_reported"), F.max("delay_minutes").alias("worst_delay"),
                                          (F.min("batch_time") == F.max("batch_time")).alias("issued"))
    arrival = F.when(F.col("destination_station") != F.col("boarding_station"), F.struct(F.col("destination_station").alias("station_id"), F.lit("arrival").alias("event")))
    stops = (tickets.select("pnr", "user_id", "schedule_train_id", "schedule_starting_ts", "boarding_station", "destination_station").distinct()
             .select("pnr", "user_id", "schedule_train_id", "schedule_starting_ts",
                     F.explode(F.array(F.struct(F.col("boarding_station").alias("station_id"), F.lit("boarding").alias("event")), arrival)).alias("s"))
             .select("pnr", "user_id", "schedule_train_id", "schedule_starting_ts", "s.*"))
    write = write_changelog(log)

    def warn(batch: DataFrame, epoch: int) -> None:
        write(batch.join(stops, REPORT_KEY).select("pnr", "station_id", "user_id", "event", "first_reported", "worst_delay", "issued"), epoch)

    return worst.writeStream.outputMode("update").option("checkpointLocation", state).foreachBatch(warn)


def delay_warnings(spark: SparkSession, log: str) -> DataFrame:
    return read_latest(spark, log, ["pnr", "station_id"], ["user_id", "event", "first_reported", "worst_delay"])


def issued_warnings(spark: SparkSession, log: str) -> DataFrame:
    """The warnings as they were sent: one per booking and station."""
    return spark.read.parquet(log).where("issued").select("pnr", "station_id", "user_id", "event", "first_reported", "batch_id")


PASSENGER_COLUMNS = ["pnr", "passenger_id", "train_id", "coach_code", "seat_number", "name",
                     "gender", "dob", "berth_pref", "schedule_starting_ts", "booking_ts"]


def booking_ingest_writer(tickets: DataFrame, state: str, bookings_out: str, passengers_out: str):
    """Writes each distinct booking once to a bookings table and its passengers
    to a passenger table, across batches and restarts.

    Copies of a booking share its pnr; seen pnrs are kept in state.
    """
    fresh = tickets.dropDuplicates(list(COPY_KEYS["tickets"]))

    def write(batch: DataFrame, epoch: int) -> None:
        batch.persist()  # written twice, but the stream's state is read once
        batch.write.mode("overwrite").parquet(f"{bookings_out}/batch_id={epoch}")
        (batch.select("pnr", "schedule_starting_ts", "booking_ts", F.explode("passengers").alias("p"))
         .select("pnr", "p.passenger_id", "p.train_id", "p.coach_code", "p.seat_number", "p.name",
                 "p.gender", "p.dob", "p.berth_pref", "schedule_starting_ts", "booking_ts")
         .write.mode("overwrite").parquet(f"{passengers_out}/batch_id={epoch}"))
        batch.unpersist()

    return (fresh.writeStream.outputMode("append").option("checkpointLocation", state)
            .foreachBatch(write))


def ingested_passengers(spark: SparkSession, passengers_out: str) -> DataFrame:
    return spark.read.parquet(passengers_out).select(*PASSENGER_COLUMNS)



REFUND_TOTALS_STREAM_SQL = """
SELECT refund_date, count(DISTINCT refund_id)::BIGINT AS refunds,
       sum(refund_amount)::DECIMAL(22,2) AS refund_amount_total
FROM (SELECT DISTINCT * FROM ticket_refund) GROUP BY 1
"""

BOOKING_BURSTS_STREAM_SQL = """
SELECT user_id, date_trunc('hour', booking_ts) AS hour_slot, count(DISTINCT pnr)::BIGINT AS bookings_in_hour
FROM tickets WHERE booking_ts IS NOT NULL GROUP BY ALL HAVING count(DISTINCT pnr) >= 5
"""

DELAY_BY_STATION_HOUR_STREAM_SQL = """
SELECT station_id, date_trunc('hour', reported_time) AS window_start, count(*)::BIGINT AS reports,
       max(delay_minutes) AS max_delay_minutes,
       (CASE WHEN count(*) = 0 THEN NULL ELSE CAST(CAST(sign(sum(delay_minutes)) * ((2 * abs(sum(delay_minutes)) * 100
        + count(*)) // (2 * count(*))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END) AS avg_delay_minutes
FROM (SELECT DISTINCT * FROM live_train_status) GROUP BY ALL
"""

LIVE_STATUS_UPSERT_STREAM_SQL = """
SELECT schedule_train_id, schedule_starting_ts, station_id, delay_minutes, delay_reason, reported_time, status
FROM (SELECT *, row_number() OVER (PARTITION BY schedule_train_id, schedule_starting_ts, station_id
        ORDER BY reported_time DESC, delay_minutes DESC, status COLLATE C DESC,
                 delay_reason COLLATE C DESC NULLS LAST) AS rn
      FROM (SELECT DISTINCT * FROM live_train_status))
WHERE rn = 1
"""

DELAY_WARNINGS_STREAM_SQL = """
SELECT b.pnr, l.station_id, b.user_id, CASE WHEN l.station_id = b.boarding_station THEN 'boarding' ELSE 'arrival' END AS event,
       min(l.reported_time) AS first_reported, max(l.delay_minutes) AS worst_delay
FROM (SELECT DISTINCT * FROM tickets) b JOIN live_train_status l ON l.schedule_train_id = b.schedule_train_id
  AND l.schedule_starting_ts = b.schedule_starting_ts AND l.station_id IN (b.boarding_station, b.destination_station)
WHERE l.delay_minutes >= 30 GROUP BY ALL
"""

BOOKING_STREAM_INGEST_SQL = """
SELECT pnr, p.passenger_id, p.train_id, p.coach_code, p.seat_number, p.name, p.gender, p.dob, p.berth_pref,
       schedule_starting_ts, booking_ts
FROM (SELECT pnr, schedule_starting_ts, booking_ts, unnest(passengers) AS p FROM (SELECT DISTINCT * FROM tickets))
"""
