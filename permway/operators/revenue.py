"""Revenue reports: gross sales by train, zone, day, payment method and account.

A sale is a booking joined to its payment on transaction_id; a payment
shared by two bookings counts once per booking.  Gross figures never
subtract refunds; ``net_revenue_by_train`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from permway.functions import duck
from permway.functions.exprs import MONEY_SUM, ratio
from permway.plans import frames
from permway.plans.frames import Tables


def _train_sales(db: Tables) -> DataFrame:
    s = frames.sales(db, ["schedule_train_id", "passenger_count"])
    return (s.groupBy(F.col("schedule_train_id").alias("train_id"))
            .agg(F.count(F.lit(1)).alias("total_bookings"),
                 F.sum("passenger_count").alias("total_passengers"),
                 F.sum("amount").alias("total_revenue")))


def revenue_by_train(db: Tables) -> DataFrame:
    """Gross revenue, bookings and passengers per train with at least one sale."""
    trains = db["train"].select("train_id", "train_name")
    return (_train_sales(db).join(trains, "train_id")
            .select("train_id", "train_name", "total_bookings", "total_passengers",
                    "total_revenue"))


REVENUE_BY_TRAIN_SQL = f"""
SELECT t.train_id, t.train_name, count(DISTINCT b.pnr)::BIGINT AS total_bookings,
       sum(b.passenger_count)::BIGINT AS total_passengers,
       sum(p.amount)::DECIMAL(22,2) AS total_revenue
FROM {duck.bookings()} b JOIN (SELECT DISTINCT * FROM payment) p USING (transaction_id)
JOIN train t ON t.train_id = b.schedule_train_id
GROUP BY t.train_id, t.train_name
"""


def average_fare_by_train(db: Tables) -> DataFrame:
    """Total revenue over total passengers per booked train (a ratio of sums)."""
    return revenue_by_train(db).select(
        "train_id", "train_name",
        ratio(F.col("total_revenue"), F.col("total_passengers"), num_type=MONEY_SUM)
        .alias("avg_fare_per_passenger"))


AVERAGE_FARE_BY_TRAIN_SQL = f"""
SELECT train_id, train_name,
       {duck.half_up('total_revenue', 'total_passengers', num_scale=2)} AS avg_fare_per_passenger
FROM ({REVENUE_BY_TRAIN_SQL})
"""


def net_revenue_by_train(db: Tables) -> DataFrame:
    """Gross sales, refunds of those sales and the difference, per booked train."""
    sold = frames.sales(db, ["schedule_train_id"]).select("pnr", "schedule_train_id", "amount")
    gross = sold.groupBy("schedule_train_id").agg(F.sum("amount").alias("gross_revenue"))
    refunded = (frames.refunds(db, ["refund_id", "pnr", "refund_amount"])
                .groupBy("pnr").agg(F.sum("refund_amount").alias("refunded")))
    per_train = (sold.select("pnr", "schedule_train_id").join(refunded, "pnr")
                 .groupBy("schedule_train_id").agg(F.sum("refunded").alias("refunds")))
    trains = db["train"].select(F.col("train_id").alias("schedule_train_id"))
    zero = F.lit(0).cast(MONEY_SUM)
    return (gross.join(trains, "schedule_train_id")
            .join(per_train, "schedule_train_id", "left")
            .select(F.col("schedule_train_id").alias("train_id"), "gross_revenue",
                    F.coalesce(F.col("refunds").cast(MONEY_SUM), zero).alias("refunds"))
            .withColumn("net_revenue", (F.col("gross_revenue") - F.col("refunds")).cast(MONEY_SUM)))


NET_REVENUE_BY_TRAIN_SQL = f"""
WITH s AS (SELECT b.pnr, b.schedule_train_id, p.amount
           FROM {duck.bookings()} b JOIN (SELECT DISTINCT * FROM payment) p USING (transaction_id)
           WHERE b.schedule_train_id IN (SELECT train_id FROM train)),
g AS (SELECT schedule_train_id, sum(amount) AS gross FROM s GROUP BY 1),
r AS (SELECT s.schedule_train_id, sum(f.refund_amount) AS refunds
      FROM (SELECT DISTINCT * FROM ticket_refund) f JOIN (SELECT DISTINCT pnr, schedule_train_id FROM s) s
      USING (pnr) GROUP BY 1)
SELECT g.schedule_train_id AS train_id, g.gross::DECIMAL(22,2) AS gross_revenue,
       coalesce(r.refunds, 0)::DECIMAL(22,2) AS refunds,
       (g.gross - coalesce(r.refunds, 0))::DECIMAL(22,2) AS net_revenue
FROM g LEFT JOIN r USING (schedule_train_id)
"""


def _zone_sales(db: Tables) -> DataFrame:
    s = frames.sales(db, ["boarding_station", "passenger_count"])
    by_station = (s.groupBy("boarding_station")
                  .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("bookings"),
                       F.sum("passenger_count").alias("passengers")))
    geo = frames.stations(db, ["station_id", "zone_id", "zone_name"])
    return (by_station.join(geo, by_station.boarding_station == geo.station_id)
            .groupBy("zone_id", "zone_name")
            .agg(F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"),
                 F.sum("bookings").alias("total_bookings"),
                 F.sum("passengers").alias("total_passengers")))


def revenue_by_zone(db: Tables) -> DataFrame:
    """Gross revenue and bookings by the zone of the boarding station."""
    return _zone_sales(db).select("zone_id", "zone_name", "total_revenue", "total_bookings")


REVENUE_BY_ZONE_SQL = f"""
SELECT st.zone_id, st.zone_name, sum(p.amount)::DECIMAL(22,2) AS total_revenue,
       count(DISTINCT b.pnr)::BIGINT AS total_bookings
FROM {duck.bookings()} b JOIN (SELECT DISTINCT * FROM payment) p USING (transaction_id)
JOIN station st ON st.station_id = b.boarding_station
GROUP BY st.zone_id, st.zone_name
"""


def average_fare_by_zone(db: Tables) -> DataFrame:
    """Revenue, passengers and revenue per passenger by boarding zone."""
    z = _zone_sales(db)
    return z.select("zone_id", "zone_name", "total_revenue", "total_passengers",
                    ratio(F.col("total_revenue"), F.col("total_passengers"), num_type=MONEY_SUM)
                    .alias("avg_price_per_passenger"))


AVERAGE_FARE_BY_ZONE_SQL = f"""
SELECT zone_id, zone_name, total_revenue, total_passengers,
       {duck.half_up('total_revenue', 'total_passengers', num_scale=2)} AS avg_price_per_passenger
FROM (SELECT st.zone_id, st.zone_name, sum(p.amount)::DECIMAL(22,2) AS total_revenue,
             sum(b.passenger_count)::BIGINT AS total_passengers
      FROM {duck.bookings()} b JOIN (SELECT DISTINCT * FROM payment) p USING (transaction_id)
      JOIN station st ON st.station_id = b.boarding_station
      GROUP BY st.zone_id, st.zone_name)
"""


def _paid_bookings(db: Tables, key: F.Column, key_name: str) -> DataFrame:
    """Payments left-joined to bookings, summarised per ``key`` of the payment.

    Output per key: total_transactions, unique_customers, revenue (sum over
    joined rows) and joined_rows.
    """
    pay = frames.payments(db).select("transaction_id", "amount", key.alias(key_name))
    book = db["tickets"].select("transaction_id", "pnr", "user_id").distinct()
    joined = pay.join(book, "transaction_id", "left")
    per_txn = (joined.groupBy(key_name, "transaction_id")
               .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("rows")))
    totals = (per_txn.groupBy(key_name)
              .agg(F.count(F.lit(1)).alias("total_transactions"),
                   F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
                   F.sum("rows").alias("joined_rows")))
    customers = (joined.where(F.col("user_id").isNotNull()).select(key_name, "user_id")
                 .distinct().groupBy(key_name).agg(F.count(F.lit(1)).alias("unique_customers")))
    return (totals.join(customers, totals[key_name].eqNullSafe(customers[key_name]), "left")
            .select(totals[key_name], "total_transactions",
                    F.coalesce("unique_customers", F.lit(0)).alias("unique_customers"),
                    "revenue", "joined_rows"))


def daily_revenue(db: Tables) -> DataFrame:
    """Per payment date, including payments that belong to no booking."""
    d = _paid_bookings(db, F.to_date("payment_time"), "payment_date")
    return d.select("payment_date", "total_transactions", "unique_customers",
                    F.col("revenue").alias("daily_revenue"),
                    ratio(F.col("revenue"), F.col("joined_rows"), num_type=MONEY_SUM)
                    .alias("avg_ticket_price"))


DAILY_REVENUE_SQL = f"""
SELECT CAST(p.payment_time AS DATE) AS payment_date,
       count(DISTINCT p.transaction_id)::BIGINT AS total_transactions,
       count(DISTINCT b.user_id)::BIGINT AS unique_customers,
       sum(p.amount)::DECIMAL(22,2) AS daily_revenue,
       {duck.half_up('sum(p.amount)', 'count(*)', num_scale=2)} AS avg_ticket_price
FROM (SELECT DISTINCT * FROM payment) p LEFT JOIN {duck.bookings()} b USING (transaction_id)
GROUP BY 1
"""


def payment_method_share(db: Tables) -> DataFrame:
    """Per payment method (exact text) with its share of all payment revenue."""
    m = _paid_bookings(db, F.col("method"), "payment_method")
    total = frames.payments(db, ["transaction_id", "amount"]).agg(F.sum("amount")).scalar()
    return m.select("payment_method", "total_transactions", "unique_customers",
                    F.col("revenue").alias("total_revenue"),
                    ratio(F.col("revenue"), F.col("joined_rows"), num_type=MONEY_SUM)
                    .alias("avg_transaction"),
                    F.round(F.try_divide(F.col("revenue") * 100, total), 2)
                    .cast("decimal(20,2)").alias("revenue_share_percent"))


PAYMENT_METHOD_SHARE_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM payment),
tot AS (SELECT sum(amount) AS t FROM p)
SELECT p.method AS payment_method,
       count(DISTINCT p.transaction_id)::BIGINT AS total_transactions,
       count(DISTINCT b.user_id)::BIGINT AS unique_customers,
       sum(p.amount)::DECIMAL(22,2) AS total_revenue,
       {duck.half_up('sum(p.amount)', 'count(*)', num_scale=2)} AS avg_transaction,
       {duck.half_up('10000 * sum(p.amount)', '(SELECT t * 100 FROM tot)')}
           AS revenue_share_percent
FROM p LEFT JOIN {duck.bookings()} b USING (transaction_id)
GROUP BY 1
"""


def top_spenders(db: Tables, n: int = 10) -> DataFrame:
    """The ``n`` accounts that spent most on bookings; ties by user_id."""
    spent = (frames.sales(db, ["user_id"]).groupBy("user_id")
             .agg(F.sum("amount").cast(MONEY_SUM).alias("total_spent"),
                  F.count(F.lit(1)).alias("total_bookings")))
    users = db["registered_user"].select("user_id", "name")
    order = [F.col("total_spent").desc(), F.col("user_id").asc()]
    top = spent.join(users, "user_id").orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "user_id", "name", "total_spent", "total_bookings")


TOP_SPENDERS_SQL = f"""
SELECT (row_number() OVER (ORDER BY total_spent DESC, user_id))::INTEGER AS rank, *
FROM (SELECT u.user_id, u.name, sum(p.amount)::DECIMAL(22,2) AS total_spent,
             count(DISTINCT b.pnr)::BIGINT AS total_bookings
      FROM {duck.bookings()} b JOIN (SELECT DISTINCT * FROM payment) p USING (transaction_id)
      JOIN registered_user u ON u.user_id = b.user_id
      GROUP BY u.user_id, u.name)
QUALIFY rank <= 10
"""


def payment_ticket_reconciliation(db: Tables) -> DataFrame:
    """Match payments and bookings on transaction_id and flag the mismatches.

    One shuffle on transaction_id: distinct payment rows and distinct
    (transaction_id, pnr) pairs are unioned and counted together.
    """
    pay = (db["payment"].distinct()
           .select("transaction_id", F.lit(1).alias("is_payment"), "amount",
                   F.lit(None).cast("string").alias("pnr")))
    book = (db["tickets"].select("transaction_id", "pnr").distinct()
            .select("transaction_id", F.lit(0).alias("is_payment"),
                    F.lit(None).cast("decimal(12,2)").alias("amount"), "pnr"))
    g = (pay.unionByName(book).groupBy("transaction_id")
         .agg(F.sum("is_payment").alias("payments"), F.count("pnr").alias("bookings"),
              F.max("amount").alias("amount")))
    status = (F.when(F.col("payments") == 0, "no_payment")
              .when(F.col("bookings") == 0, "no_booking")
              .when(F.col("payments") > 1, "conflicting_payment")
              .when(F.col("bookings") > 1, "shared").otherwise("ok"))
    return g.select("transaction_id", F.col("payments").cast("bigint").alias("payments"),
                    "bookings",
                    F.when(F.col("payments") == 1, F.col("amount")).alias("amount"),
                    status.alias("status"))


PAYMENT_TICKET_RECONCILIATION_SQL = """
WITH p AS (SELECT transaction_id, count(*) AS payments, max(amount) AS amount
           FROM (SELECT DISTINCT * FROM payment) GROUP BY 1),
b AS (SELECT transaction_id, count(DISTINCT pnr) AS bookings FROM tickets GROUP BY 1),
j AS (SELECT coalesce(p.transaction_id, b.transaction_id) AS transaction_id,
             coalesce(p.payments, 0)::BIGINT AS payments, coalesce(b.bookings, 0)::BIGINT AS bookings,
             p.amount
      FROM p FULL OUTER JOIN b ON p.transaction_id = b.transaction_id)
SELECT transaction_id, payments, bookings,
       CASE WHEN payments = 1 THEN amount END::DECIMAL(12,2) AS amount,
       CASE WHEN payments = 0 THEN 'no_payment' WHEN bookings = 0 THEN 'no_booking'
            WHEN payments > 1 THEN 'conflicting_payment' WHEN bookings > 1 THEN 'shared'
            ELSE 'ok' END AS status
FROM j
"""


def fare_audit(db: Tables) -> DataFrame:
    """What was paid for each booking against the fare of its passengers' seats.

    An empty passenger list should cost nothing; the fare is unknown (NULL) if
    any passenger's coach is.
    """
    fare = F.round(F.col("base_fare") * F.col("class_fare_multiplier") * F.col("fare_multiplier"), 2)
    coaches = (frames.coaches(db, ["train_id", "base_fare", "class_fare_multiplier"])
               .select("train_id", "coach_code", fare.cast("decimal(20,2)").alias("fare")))
    seated = (frames.passenger_lists(db, ["transaction_id"], ["train_id", "coach_code"])
              .select("pnr", "transaction_id", F.posexplode_outer(F.arrays_zip("_train_id", "_coach_code")).alias("place", "p"))
              .select("pnr", "transaction_id", "place", F.col("p._train_id").alias("train_id"), F.col("p._coach_code").alias("coach_code")))
    unknown = F.bool_or(F.col("place").isNotNull() & F.col("fare").isNull())
    expected = (seated.join(coaches, ["train_id", "coach_code"], "left").groupBy("pnr", "transaction_id")
                .agg(F.when(~unknown, F.coalesce(F.sum("fare"), F.lit(0))).cast("decimal(22,2)").alias("expected_fare")))
    paid = frames.payments(db, ["transaction_id", "amount"]).withColumnRenamed("amount", "paid")
    return (expected.join(paid, "transaction_id", "left")
            .select("pnr", "transaction_id", "expected_fare", "paid",
                    (F.col("paid") - F.col("expected_fare")).cast("decimal(22,2)").alias("difference")))


FARE_AUDIT_SQL = """
WITH b AS (SELECT DISTINCT * FROM tickets),
c AS (SELECT train_id, c.coach_code AS coach_code,
             round(base_fare * class_fare_multiplier * c.fare_multiplier, 2) AS fare
      FROM (SELECT *, unnest(coaches) AS c FROM train)),
e AS (SELECT p.pnr, CASE WHEN count(*) = count(c.fare) THEN sum(c.fare) END AS fare
      FROM (SELECT pnr, unnest(passengers) AS p FROM b) p
      LEFT JOIN c ON c.train_id = p.p.train_id AND c.coach_code = p.p.coach_code GROUP BY 1),
x AS (SELECT b.pnr, b.transaction_id,
             (CASE WHEN e.pnr IS NULL THEN 0 ELSE e.fare END)::DECIMAL(22,2) AS expected_fare, y.amount AS paid
      FROM b LEFT JOIN e USING (pnr)
      LEFT JOIN (SELECT DISTINCT * FROM payment) y ON y.transaction_id = b.transaction_id)
SELECT *, (paid - expected_fare)::DECIMAL(22,2) AS difference FROM x
"""
