"""Batch writes re-expressed as DataFrame operators.

Each takes the current tables and a batch, and returns decisions (accepted
or the first failed rule) together with the rows to keep; nothing is
changed in place.  All checks are joins against the stored tables and the
batch itself, so a batch of any size is validated in a few shuffles.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permway.operators.capacity import GENERATE_SEATS_SQL, coach_sizes
from permway.operators.integrity import apply_defaults, form_flags, row_digest, unparsable_rows
from permway.plans import frames
from permway.plans.frames import Tables
from permway.session import work_root

REFUND_REASONS = ("shared_refund_id", "unknown_pnr", "negative_amount", "unparsable_value")


def record_refunds(db: Tables, refunds: DataFrame, as_of: str | dt.datetime | None = None
                   ) -> tuple[DataFrame, DataFrame]:
    """Validate a batch of refunds against the stored bookings.

    Returns (decisions, accepted rows).  Decisions hold one row per
    refund_id: pnr and refund_amount of the refund (of the row with the
    smaller amount when one id has two different rows), accepted and the
    first failed reason among unparsable_value (one that doesn't fit its
    declared type), shared_refund_id, unknown_pnr and negative_amount.  Several refunds of one booking, or a refund above the
    payment, are accepted.
    """
    rows = apply_defaults("ticket_refund", refunds, as_of).distinct()
    per_id = (rows.groupBy("refund_id")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.min_by(F.struct("pnr", "refund_amount"), "refund_amount").alias("r"))
              .select("refund_id", "n", "r.pnr", "r.refund_amount"))
    known = db["tickets"].select(F.col("pnr").alias("known_pnr")).distinct()
    unfit = unparsable_rows("ticket_refund", refunds).select(F.col("refund_id").cast("string"), F.lit(True).alias("unfit")).distinct()
    j = per_id.join(known, per_id.pnr == known.known_pnr, "left").join(unfit, "refund_id", "left")
    reason = (F.when(F.col("unfit"), REFUND_REASONS[3])
              .when(F.col("n") > 1, REFUND_REASONS[0])
              .when(F.col("known_pnr").isNull(), REFUND_REASONS[1])
              .when(F.col("refund_amount") < 0, REFUND_REASONS[2]))
    decisions = j.select("refund_id", "pnr", "refund_amount", reason.isNull().alias("accepted"),
                         reason.alias("reason"))
    accepted = rows.join(decisions.where("accepted").select("refund_id"), "refund_id", "left_semi")
    return decisions, accepted


RECORD_REFUNDS_SQL = """
WITH r AS (SELECT DISTINCT * FROM ticket_refund),
g AS (SELECT refund_id, count(*) AS n, arg_min(pnr, refund_amount) AS pnr, min(refund_amount) AS refund_amount
      FROM r GROUP BY 1),
d AS (SELECT g.*, CASE WHEN n > 1 THEN 'shared_refund_id'
                       WHEN pnr NOT IN (SELECT pnr FROM tickets) OR pnr IS NULL THEN 'unknown_pnr'
                       WHEN refund_amount < 0 THEN 'negative_amount' END AS reason FROM g)
SELECT refund_id, pnr, refund_amount, reason IS NULL AS accepted, reason FROM d
"""


def transfers_from_checker_assignments(db: Tables) -> DataFrame:
    """Post every ticket checker at the station their checking assignment names."""
    st = frames.stations(db, ["station_id"])
    return (db["staff"].where(F.col("checker.station_id").isNotNull())
            .select("staff_id", F.col("checker.station_id").alias("station_id"))
            .join(st, "station_id").select("staff_id", "station_id"))


def transfer_staff(db: Tables, transfers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Move staff to new stations, and to the station's division or a named one.

    ``transfers`` holds (staff_id, station_id) and may hold division_id; the
    zone is that of the division.  A transfer to an unknown station or
    division, or of an unknown employee, changes nothing and is rejected, as are
    all transfers of an employee named twice with different destinations.
    Returns (the whole staff table after the transfer, rejected transfers
    with a reason).
    """
    st = frames.stations(db, [F.col("station_id").alias("new_station_id"),
                              F.col("division_id").alias("station_division"),
                              F.col("zone_id").alias("station_zone")])
    zones = F.broadcast(db["station"].groupBy(F.col("division_id").alias("named_division"))
                        .agg(F.min("zone_id").alias("named_zone")))
    named = F.col("division_id") if "division_id" in transfers.columns else F.lit(None).cast("string")
    t = transfers.select("staff_id", F.struct(F.col("station_id").alias("new_station_id"),
                                              named.alias("named_division")).alias("to")).distinct()
    per = (t.groupBy("staff_id").agg(F.count(F.lit(1)).alias("n"), F.first("to").alias("to"))
           .select("staff_id", "n", "to.*"))
    staff_ids = db["staff"].select(F.col("staff_id").alias("known_staff")).distinct()
    checked = (per.join(st, "new_station_id", "left").join(zones, "named_division", "left")
               .join(staff_ids, per.staff_id == staff_ids.known_staff, "left"))
    reason = (F.when(F.col("n") > 1, "conflicting_transfers")
              .when(F.col("known_staff").isNull(), "unknown_staff")
              .when(F.col("station_division").isNull(), "unknown_station")
              .when(F.col("named_division").isNotNull() & F.col("named_zone").isNull(), "unknown_division"))
    decided = checked.withColumn("reason", reason)
    by_name = F.col("named_division").isNotNull()
    moves = decided.where(F.col("reason").isNull()).select(
        "staff_id", "new_station_id", F.coalesce("named_division", "station_division").alias("new_division_id"),
        F.when(by_name, F.col("named_zone")).otherwise(F.col("station_zone")).alias("new_zone_id"))
    s = db["staff"].join(moves, "staff_id", "left")
    moved = F.col("new_division_id").isNotNull()
    updated = s.select(*[
        F.when(moved, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c)
        if c in ("station_id", "division_id", "zone_id") else F.col(c)
        for c in db["staff"].columns])
    rejected = decided.where(F.col("reason").isNotNull()).select("staff_id", "new_station_id", "reason")
    return updated, rejected


TRANSFER_STAFF_SQL = """
WITH t AS (SELECT f.staff_id, s.station_id, s.division_id, s.zone_id
           FROM staff f JOIN station s ON s.station_id = f.checker.station_id
           WHERE f.checker IS NOT NULL)
SELECT f.staff_id, coalesce(t.station_id, f.station_id) AS station_id,
       CASE WHEN t.staff_id IS NULL THEN f.division_id ELSE t.division_id END AS division_id,
       CASE WHEN t.staff_id IS NULL THEN f.zone_id ELSE t.zone_id END AS zone_id
FROM staff f LEFT JOIN t USING (staff_id)
"""

BOOKING_RULES = ("shared_pnr", "unknown_user", "missing_payment", "bad_payment",
                 "shared_transaction", "unknown_station", "unknown_run", "bad_passenger_count",
                 "missing_value", "unknown_seat")
#: Checked after the first rule when the batch is added to stored tables.
STORED_RULES = ("pnr_exists", "transaction_exists", "too_long", "repeated_passenger")
PASSENGER_REQUIRED = ("passenger_id", "train_id", "coach_code", "seat_number", "name", "gender", "dob")


def booking_decisions(db: Tables, tickets: DataFrame, payments: DataFrame,
                      against_stored: bool = False) -> DataFrame:
    """One row per pnr of the batch: accepted and the first failed rule.

    ``db`` supplies the reference tables (accounts, stations, runs, trains);
    ``tickets`` and ``payments`` are the incoming bookings and payments.
    Rules in order: shared_pnr, unknown_user, missing_payment, bad_payment,
    shared_transaction, unknown_station, unknown_run, bad_passenger_count,
    missing_value, unknown_seat.  With ``against_stored`` the batch is also
    checked against the stored bookings and payments and for its form:
    pnr_exists, transaction_exists, too_long (a string beyond its declared
    length) and repeated_passenger follow shared_pnr.

    Each search reads the columns that it needs and yields the bookings that
    fail, so passenger lists are never shuffled.
    """
    order = [BOOKING_RULES[0], *STORED_RULES, *BOOKING_RULES[1:]]

    def failing(rows: DataFrame, *rules: tuple[str, Column]) -> DataFrame:
        """(pnr, failed) for the rows that break one of the rules, given in order; failed is the rule's place."""
        places = [F.when(broken, order.index(rule)) for rule, broken in rules]
        return rows.select("pnr", F.coalesce(*places).alias("failed")).where("failed is not null")

    # bookings of one pnr that differ anywhere are versions of it
    versions = (tickets.select("pnr", row_digest(tickets).alias("digest")).where("pnr is not null").repartition("pnr").distinct()
                .groupBy("pnr").agg(F.count(F.lit(1)).alias("versions")))
    users = db["registered_user"].select("user_id").distinct()
    runs = frames.runs(db, []).select(*frames.RUN_KEY).toDF("schedule_train_id", "schedule_starting_ts")
    pay = (payments.repartition("transaction_id").distinct().groupBy("transaction_id")
           .agg(F.count(F.lit(1)).alias("pay_rows"),
                F.count_if((F.col("amount") < 0) | F.col("payment_time").isNull()).alias("pay_bad")))
    paid = tickets.select("transaction_id", "pnr").repartition("transaction_id").distinct()
    sharing = paid.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("txn_pnrs"))
    b_st = frames.stations(db, [F.col("station_id").alias("b_ok")])
    d_st = frames.stations(db, [F.col("station_id").alias("d_ok")])
    null_field = F.exists("passengers", lambda p: reduce(
        lambda a, b: a | b, [p.isNull()] + [p[f].isNull() for f in PASSENGER_REQUIRED]))
    stationed = tickets.join(b_st, tickets.boarding_station == b_st.b_ok, "left").join(d_st, tickets.destination_station == d_st.d_ok, "left")
    number = F.expr("try_cast(seat_number as int)")
    seat_ok = (number.cast("string") == F.col("seat_number")) & number.between(1, F.col("seats"))
    seated = (tickets.select("pnr", F.explode("passengers").alias("p")).select("pnr", "p.train_id", "p.coach_code", "p.seat_number")
              .join(F.broadcast(coach_sizes(db)), ["train_id", "coach_code"], "left"))
    found = [
        failing(tickets.select("pnr", "user_id").join(users, "user_id", "left_anti"), ("unknown_user", F.lit(True))),
        failing(paid.join(pay, "transaction_id", "left").join(sharing, "transaction_id", "left"),
                ("missing_payment", F.col("pay_rows").isNull()), ("bad_payment", (F.col("pay_bad") > 0) | (F.col("pay_rows") > 1)),
                ("shared_transaction", F.col("txn_pnrs") > 1)),
        failing(stationed, ("unknown_station", F.col("b_ok").isNull() | F.col("d_ok").isNull()), ("bad_passenger_count", F.col("passenger_count") <= 0),
                ("missing_value", F.col("booking_ts").isNull() | F.coalesce(null_field, F.lit(False)))),
        failing(tickets.select("pnr", *runs.columns).join(runs, runs.columns, "left_anti"), ("unknown_run", F.lit(True))),
        failing(seated, ("unknown_seat", ~F.coalesce(seat_ok, F.lit(False))))]
    if against_stored:
        old_txn = (db["payment"].select("transaction_id").unionByName(db["tickets"].select("transaction_id")).distinct())
        form = form_flags("tickets")
        too_long, repeated = (reduce(lambda a, b: a | b, [c for rule, _, c in form if rule == kind]) for kind in ("too_long", "primary_key"))
        found += [failing(versions.join(db["tickets"].select("pnr").distinct(), "pnr", "left_semi"), ("pnr_exists", F.lit(True))),
                  failing(paid.join(old_txn, "transaction_id", "left_semi"), ("transaction_exists", F.lit(True))),
                  failing(tickets, ("too_long", too_long), ("repeated_passenger", repeated))]
    first = reduce(lambda a, b: a.unionByName(b), found).groupBy("pnr").agg(F.min("failed").alias("failed"))
    place = F.when(F.col("versions") > 1, 0).otherwise(F.col("failed"))
    reason = F.get(F.array(*map(F.lit, order)), place)
    return versions.join(first, "pnr", "left").select("pnr", reason.isNull().alias("accepted"), reason.alias("reason"))


def book_tickets(db: Tables, tickets: DataFrame, payments: DataFrame,
                 as_of: str | dt.datetime | None = None) -> tuple[Tables, DataFrame]:
    """Add a batch of bookings, each with its payment and passengers, all or nothing.

    Omitted booking and payment times take ``as_of``.  Every booking is
    checked against the stored tables and the rest of the batch (see
    ``booking_decisions``) and refused as unparsable_value if a value of it or
    of its payment doesn't fit its declared type; an accepted booking adds its ticket row (with
    its passengers) and its payment, a rejected one adds nothing.  Returns
    the new tables and the decisions.
    """
    work_root(tickets.sparkSession)
    t = apply_defaults("tickets", tickets, as_of)
    p = apply_defaults("payment", payments, as_of)
    unpaid = unparsable_rows("payment", payments).select(F.col("transaction_id").cast("string"))
    unfit = (unparsable_rows("tickets", tickets).select(F.col("pnr").cast("string"))
             .unionByName(t.join(unpaid, "transaction_id", "left_semi").select("pnr")).distinct().withColumn("unfit", F.lit(True)))
    reason = F.when(F.col("unfit"), "unparsable_value").otherwise(F.col("reason"))
    decisions = (booking_decisions(db, t, p, against_stored=True).join(unfit, "pnr", "left")
                 .select("pnr", reason.isNull().alias("accepted"), reason.alias("reason")).checkpoint())
    new_t, new_p, _ = accepted_bookings(t, p, decisions)
    return (db.replace(tickets=db["tickets"].unionByName(new_t),
                       payment=db["payment"].unionByName(new_p)), decisions)


def accepted_bookings(tickets: DataFrame, payments: DataFrame, decisions: DataFrame
                      ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Bookings, payments and passengers of accepted bookings only."""
    ok = decisions.where("accepted").select("pnr")
    # copies are dropped where the join has brought them together
    t = tickets.join(ok, "pnr", "left_semi").distinct()
    paid = tickets.select("pnr", "transaction_id").join(ok, "pnr", "left_semi").select("transaction_id")
    p = payments.join(paid, "transaction_id", "left_semi").distinct()
    return t, p, listed_passengers(t)


def listed_passengers(tickets: DataFrame) -> DataFrame:
    """One row per passenger of each booking."""
    return tickets.select("pnr", F.explode("passengers").alias("p")).select("pnr", "p.*")


INGEST_BOOKING_FEED_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM tickets),
v AS (SELECT pnr, count(*) AS versions, any_value(user_id) AS user_id,
             any_value(transaction_id) AS transaction_id, any_value(boarding_station) AS bs,
             any_value(destination_station) AS ds, any_value(schedule_train_id) AS tr,
             any_value(schedule_starting_ts) AS ts, any_value(passenger_count) AS pc,
             any_value(booking_ts) AS bts, any_value(passengers) AS ps
      FROM b GROUP BY pnr),
pay AS (SELECT transaction_id, count(*) AS pay_rows,
               count(*) FILTER (WHERE amount < 0 OR payment_time IS NULL) AS pay_bad
        FROM (SELECT DISTINCT * FROM payment) GROUP BY 1),
sh AS (SELECT transaction_id, count(DISTINCT pnr) AS txn_pnrs FROM b GROUP BY 1),
seats AS ({GENERATE_SEATS_SQL}),
el AS (SELECT pnr, unnest(ps) AS p FROM v),
badseat AS (SELECT DISTINCT pnr FROM el WHERE NOT EXISTS (SELECT 1 FROM seats s
            WHERE s.train_id = el.p.train_id AND s.coach_code = el.p.coach_code
              AND s.seat_number = el.p.seat_number)),
nullf AS (SELECT DISTINCT pnr FROM el WHERE p IS NULL OR {" OR ".join(f"p.{f} IS NULL" for f in PASSENGER_REQUIRED)}),
runs AS (SELECT DISTINCT train_id, starting_ts FROM train_schedule),
d AS (SELECT v.pnr, CASE
        WHEN versions > 1 THEN 'shared_pnr'
        WHEN v.user_id IS NULL OR v.user_id NOT IN (SELECT user_id FROM registered_user) THEN 'unknown_user'
        WHEN pay.transaction_id IS NULL THEN 'missing_payment'
        WHEN pay.pay_bad > 0 OR pay.pay_rows > 1 THEN 'bad_payment'
        WHEN sh.txn_pnrs > 1 THEN 'shared_transaction'
        WHEN bs IS NULL OR ds IS NULL OR bs NOT IN (SELECT station_id FROM station)
             OR ds NOT IN (SELECT station_id FROM station) THEN 'unknown_station'
        WHEN NOT EXISTS (SELECT 1 FROM runs r WHERE r.train_id = v.tr AND r.starting_ts = v.ts) THEN 'unknown_run'
        WHEN pc <= 0 THEN 'bad_passenger_count'
        WHEN bts IS NULL OR v.pnr IN (SELECT pnr FROM nullf) THEN 'missing_value'
        WHEN v.pnr IN (SELECT pnr FROM badseat) THEN 'unknown_seat' END AS reason
      FROM v LEFT JOIN pay USING (transaction_id) LEFT JOIN sh USING (transaction_id))
SELECT pnr, reason IS NULL AS accepted, reason FROM d
"""
