"""Cancellation reports and refund-based signals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permway.functions import duck
from permway.functions.exprs import percent
from permway.operators.bookings import booking_bursts
from permway.plans import frames
from permway.plans.frames import Tables


def daily_cancellation_rate(db: Tables) -> DataFrame:
    """Bookings made per date against distinct bookings refunded on that date."""
    made = (db["tickets"].groupBy(F.to_date("booking_ts").alias("booking_date"))
            .agg(F.count_distinct("pnr").alias("total_bookings")))
    refunded = (db["ticket_refund"].groupBy(F.col("refund_date").alias("booking_date"))
                .agg(F.count_distinct("pnr").alias("cancelled")))
    c = F.coalesce("cancelled", F.lit(0).cast("bigint"))
    return (made.join(refunded, "booking_date", "left")
            .select("booking_date", "total_bookings", c.alias("cancelled_bookings"),
                    percent(c, F.col("total_bookings")).alias("cancellation_rate_percent")))


DAILY_CANCELLATION_RATE_SQL = f"""
WITH m AS (SELECT CAST(booking_ts AS DATE) AS booking_date, count(DISTINCT pnr) AS total_bookings
           FROM tickets GROUP BY 1),
r AS (SELECT refund_date, count(DISTINCT pnr) AS c FROM ticket_refund GROUP BY 1)
SELECT m.booking_date, m.total_bookings::BIGINT AS total_bookings, coalesce(r.c, 0)::BIGINT AS cancelled_bookings,
       {duck.half_up('100 * coalesce(r.c, 0)', 'm.total_bookings')} AS cancellation_rate_percent
FROM m LEFT JOIN r ON r.refund_date = m.booking_date
"""


def high_cancellation_users(db: Tables, min_percent: float = 50) -> DataFrame:
    """Accounts whose refunds per hundred bookings reach ``min_percent``."""
    b = frames.bookings(db, ["pnr", "user_id"])
    per_user = b.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_bookings"))
    refunds = (frames.refunds(db, ["refund_id", "pnr"]).join(b, "pnr")
               .groupBy("user_id").agg(F.count(F.lit(1)).alias("cancelled")))
    c = F.coalesce("cancelled", F.lit(0).cast("bigint"))
    rated = (per_user.join(refunds, "user_id", "left")
             .select("user_id", "total_bookings", c.alias("cancelled_bookings"),
                     percent(c, F.col("total_bookings")).alias("cancellation_rate"))
             .where(F.col("cancellation_rate") >= F.lit(min_percent)))
    users = db["registered_user"].select("user_id", "name", "email")
    return rated.join(users, "user_id").select("user_id", "name", "email", "total_bookings",
                                               "cancelled_bookings", "cancellation_rate")


HIGH_CANCELLATION_USERS_SQL = f"""
WITH b AS (SELECT DISTINCT pnr, user_id FROM tickets),
pu AS (SELECT user_id, count(*) AS n FROM b GROUP BY 1),
rf AS (SELECT b.user_id, count(DISTINCT f.refund_id) AS c FROM ticket_refund f JOIN b USING (pnr) GROUP BY 1),
x AS (SELECT pu.user_id, pu.n, coalesce(rf.c, 0) AS c,
             {duck.half_up('100 * coalesce(rf.c, 0)', 'pu.n')} AS rate
      FROM pu LEFT JOIN rf USING (user_id))
SELECT u.user_id, u.name, u.email, x.n::BIGINT AS total_bookings, x.c::BIGINT AS cancelled_bookings,
       x.rate AS cancellation_rate
FROM x JOIN registered_user u USING (user_id) WHERE x.rate >= 50
"""


def agent_booking_share(db: Tables, min_bookings: int = 5) -> DataFrame:
    """Each day's bookings, passengers and refunds, and how many of them are agents'.

    An agent is an account that ever made ``min_bookings`` bookings within one
    clock hour.  Refunds count on the day their booking was made.
    """
    agents = (booking_bursts(db, min_bookings).where("user_id IS NOT NULL AND hour_slot IS NOT NULL")
              .select("user_id", F.lit(True).alias("agent")).distinct())
    refunds = frames.refunds(db, ["refund_id", "pnr"]).groupBy("pnr").agg(F.count(F.lit(1)).alias("refunds"))
    b = (frames.bookings(db, ["pnr", "user_id", "booking_ts", "passenger_count"]).where("booking_ts IS NOT NULL")
         .join(agents, "user_id", "left").join(refunds, "pnr", "left"))
    figures = {"bookings": F.lit(1), "passengers": F.col("passenger_count"), "refunds": F.col("refunds")}
    daily = b.groupBy(F.to_date("booking_ts").alias("booking_date")).agg(
        *[F.coalesce(F.sum(v), F.lit(0)).alias(n) for n, v in figures.items()],
        *[F.coalesce(F.sum(F.when(F.col("agent"), v)), F.lit(0)).alias(f"agent_{n}") for n, v in figures.items()])
    return daily.select("booking_date", *[c for n in figures for c in (
        F.col(n), F.col(f"agent_{n}"), percent(F.col(f"agent_{n}"), F.col(n)).alias(f"{n}_percent"))])


AGENT_BOOKING_SHARE_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM tickets WHERE booking_ts IS NOT NULL),
a AS (SELECT DISTINCT user_id FROM (SELECT user_id FROM b GROUP BY user_id, date_trunc('hour', booking_ts)
                                    HAVING count(DISTINCT pnr) >= 5)),
f AS (SELECT pnr, count(DISTINCT refund_id) AS n FROM ticket_refund GROUP BY 1),
d AS (SELECT CAST(b.booking_ts AS DATE) AS booking_date, count(*)::BIGINT AS bookings,
             count(a.user_id)::BIGINT AS agent_bookings, sum(b.passenger_count)::BIGINT AS passengers,
             coalesce(sum(b.passenger_count) FILTER (a.user_id IS NOT NULL), 0)::BIGINT AS agent_passengers,
             coalesce(sum(f.n), 0)::BIGINT AS refunds,
             coalesce(sum(f.n) FILTER (a.user_id IS NOT NULL), 0)::BIGINT AS agent_refunds
      FROM b LEFT JOIN a ON a.user_id = b.user_id LEFT JOIN f ON f.pnr = b.pnr GROUP BY 1)
SELECT booking_date, bookings, agent_bookings, {duck.half_up('100 * agent_bookings', 'bookings')} AS bookings_percent,
       passengers, agent_passengers, {duck.half_up('100 * agent_passengers', 'passengers')} AS passengers_percent,
       refunds, agent_refunds, {duck.half_up('100 * agent_refunds', 'refunds')} AS refunds_percent
FROM d
"""


def refund_lead_time_profile(db: Tables) -> DataFrame:
    """Share of bookings refunded, by train type and days between booking and departure."""
    refunded = db["ticket_refund"].select("pnr", F.lit(1).alias("refunded")).distinct()
    lead = F.date_diff(F.to_date("schedule_starting_ts"), F.to_date("booking_ts")).alias("lead_days")
    b = (frames.bookings(db, ["pnr", "schedule_train_id", "schedule_starting_ts", "booking_ts"])
         .where("booking_ts IS NOT NULL").select("pnr", F.col("schedule_train_id").alias("train_id"), lead))
    return (b.join(refunded, "pnr", "left").groupBy("train_id", "lead_days")
            .agg(F.count(F.lit(1)).alias("bookings"), F.count("refunded").alias("refunded_bookings"))
            .join(db["train"].select("train_id", "train_type"), "train_id").groupBy("train_type", "lead_days")
            .agg(F.sum("bookings").alias("bookings"), F.sum("refunded_bookings").alias("refunded_bookings"))
            .withColumn("refund_rate_percent", percent(F.col("refunded_bookings"), F.col("bookings"))))


REFUND_LEAD_TIME_PROFILE_SQL = f"""
SELECT *, {duck.half_up('100 * refunded_bookings', 'bookings')} AS refund_rate_percent
FROM (SELECT t.train_type, date_diff('day', CAST(b.booking_ts AS DATE), CAST(b.schedule_starting_ts AS DATE))::INTEGER AS lead_days,
             count(DISTINCT b.pnr)::BIGINT AS bookings, count(DISTINCT f.pnr)::BIGINT AS refunded_bookings
      FROM tickets b JOIN train t ON t.train_id = b.schedule_train_id LEFT JOIN ticket_refund f ON f.pnr = b.pnr
      WHERE b.booking_ts IS NOT NULL GROUP BY ALL)
"""
