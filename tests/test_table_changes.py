"""Appends, deletes, detaches, key changes and booking batches on the odd table set."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from permway.operators import changes, table_changes
from permway.sources.tables import open_tables


def _db(spark):
    return open_tables(spark, data_dir("odd"))


def test_delete_booking_cascades_to_refunds(spark):
    db = _db(spark)
    pnr = db["ticket_refund"].join(db["tickets"].select("pnr"), "pnr", "left_semi").select("pnr").limit(1)
    key = pnr.first().pnr
    new_db, blockers = table_changes.delete_rows(db, "tickets", pnr)
    assert blockers.count() == 0
    assert new_db["tickets"].where(F.col("pnr") == key).count() == 0
    assert new_db["ticket_refund"].where(F.col("pnr") == key).count() == 0
    assert new_db["payment"].count() == db["payment"].count()


def test_delete_train_with_bookings_is_refused(spark):
    db = _db(spark)
    train = db["tickets"].select(F.col("schedule_train_id").alias("train_id")).limit(1)
    new_db, blockers = table_changes.delete_rows(db, "train", train)
    assert blockers.where("target = 'tickets.schedule'").count() > 0
    assert new_db["train"].count() == db["train"].count()


def test_delete_staff_leaves_crew_lists_without_them(spark):
    db = _db(spark)
    member = (db["maintenance_record"].select(F.explode("crew").alias("staff_id"))
              .join(db["staff"].select("staff_id"), "staff_id").limit(1))
    sid = member.first().staff_id
    new_db, blockers = table_changes.delete_rows(db, "staff", member)
    assert blockers.count() == 0
    crews = new_db["maintenance_record"].select(F.explode("crew").alias("s"))
    assert crews.where(F.col("s") == sid).count() == 0
    assert new_db["maintenance_record"].count() == db["maintenance_record"].count()
    assert new_db["staff"].count() == db["staff"].count() - 1


def test_detach_locomotive_in_use_blocks(spark):
    db = _db(spark)
    used = db["train"].where("loco_id IS NOT NULL").select("loco_id").limit(1)
    _, blockers = table_changes.detach_children(db, "locomotive", used)
    assert blockers.count() >= 1


def test_detach_shed_clears_shed_columns(spark):
    db = _db(spark)
    shed = db["locomotive"].where("shed_id IS NOT NULL").select("shed_id").limit(1)
    sid = shed.first().shed_id
    new_db, blockers = table_changes.detach_children(db, "shed", shed)
    assert blockers.count() == 0
    assert new_db["locomotive"].where(F.col("shed_id") == sid).count() == 0
    assert new_db["locomotive"].count() == db["locomotive"].count()


def test_rekey_route_blocked_by_timetable(spark):
    db = _db(spark)
    mapping = db["route"].select(F.col("route_id").alias("old"), F.concat(F.lit("X"), "route_id").alias("new"))
    new_db, blockers = table_changes.rekey(db, "route", mapping)
    assert blockers.where("target = 'train_schedule.route_id'").count() > 0
    assert new_db["route"].join(db["route"], "route_id").count() == db["route"].count()


def test_rekey_locomotive_cascades_to_trains(spark):
    db = _db(spark)
    mapping = db["locomotive"].select(F.col("loco_id").alias("old"), F.concat(F.lit("L-"), "loco_id").alias("new"))
    new_db, blockers = table_changes.rekey(db, "locomotive", mapping)
    assert blockers.count() == 0
    assert new_db["train"].where("loco_id IS NOT NULL AND NOT startswith(loco_id, 'L-')").count() == 0
    assert new_db["locomotive"].where("NOT startswith(loco_id, 'L-')").count() == 0


def test_append_rows_rejects_and_keeps_the_rest(spark):
    db = _db(spark)
    batch = db["ticket_refund"].limit(20)
    bad = batch.limit(1).withColumn("refund_id", F.lit("RNEW")).withColumn("pnr", F.lit("NO-SUCH-PNR"))
    fresh = batch.withColumn("refund_id", F.concat(F.lit("RN-"), "refund_id")).dropDuplicates(["refund_id"])
    new_db, rejects = table_changes.append_rows(db, {"ticket_refund": fresh.unionByName(bad)})
    got = {(r.rule, r.target) for r in rejects.collect()}
    assert ("foreign_key", "ticket_refund.pnr") in got
    added = new_db["ticket_refund"].count() - db["ticket_refund"].count()
    assert added == fresh.count() - rejects.where("row_key LIKE '%RN-%'").select("row_key").distinct().count()
    clash, rejects2 = table_changes.append_rows(db, {"ticket_refund": batch.limit(1)})
    assert ("primary_key", "refund_id") in {(r.rule, r.target) for r in rejects2.collect()}


def test_book_tickets_all_or_nothing(spark):
    db = _db(spark)
    late = F.coalesce(F.col("booking_ts") >= F.lit("2026-05-20").cast("timestamp_ntz"), F.lit(False))
    batch_t = db["tickets"].where(late)
    batch_p = db["payment"].join(batch_t.select("transaction_id"), "transaction_id", "left_semi")
    stored = db.replace(tickets=db["tickets"].where(~late),
                        payment=db["payment"].join(batch_p.select("transaction_id"), "transaction_id",
                                                   "left_anti"))
    new_db, decisions = changes.book_tickets(stored, batch_t, batch_p)
    rejected = decisions.where("NOT accepted").select("pnr")
    assert rejected.count() > 0
    assert new_db["tickets"].join(rejected, "pnr", "left_semi").count() == 0
    accepted = decisions.where("accepted").count()
    assert new_db["tickets"].select("pnr").distinct().count() == (
        stored["tickets"].select("pnr").distinct().count() + accepted)
    again_db, again = changes.book_tickets(new_db, batch_t, batch_p)
    assert again.where("accepted").count() == 0


def test_rekey_swaps_two_sheds(spark):
    db = _db(spark)
    a, b = [r.shed_id for r in db["locomotive"].where("shed_id IS NOT NULL").select("shed_id").distinct().orderBy("shed_id").limit(2).collect()]
    new_db, blockers = table_changes.rekey(db, "shed", spark.createDataFrame([(a, b), (b, a)], "old string, new string"))
    assert blockers.count() == 0
    before, after = ({r.loco_id: r.shed_id for r in d["locomotive"].select("loco_id", "shed_id").collect()} for d in (db, new_db))
    assert after == {k: {a: b, b: a}.get(v, v) for k, v in before.items()}


def test_rekey_refuses_two_keys_becoming_one(spark):
    db = _db(spark)
    old = [r.loco_id for r in db["locomotive"].select("loco_id").limit(2).collect()]
    _, blockers = table_changes.rekey(db, "locomotive", spark.createDataFrame([(k, "X") for k in old], "old string, new string"))
    assert blockers.where("rule = 'conflicting_mapping'").count() == 2


def test_rekey_refuses_a_train_that_only_a_seat_names(spark):
    db = _db(spark)
    train = db["tickets"].select(F.explode("passengers.train_id").alias("t")).where("t IS NOT NULL").first().t
    alone = db.replace(**{t: db[t].limit(0) for t in ("train_schedule", "maintenance_record", "staff", "live_train_status")})
    _, blockers = table_changes.rekey(alone, "train", spark.createDataFrame([(train, "X")], "old string, new string"))
    assert {r.target for r in blockers.select("target").distinct().collect()} == {"tickets.passengers.seat"}


def test_train_classes_can_be_renamed(spark):
    db = _db(spark)
    mapping = db["train"].select(F.col("class_id").alias("old"), F.concat(F.lit("N-"), "class_id").alias("new")).distinct()
    new_db, blockers = table_changes.rekey(db, "train_class", mapping)
    assert blockers.count() == 0 and new_db["train"].where("NOT startswith(class_id, 'N-')").count() == 0


def test_malformed_bookings_are_refused(spark):
    db = _db(spark)
    good = changes.booking_decisions(db, db["tickets"], db["payment"]).where("accepted").select("pnr").limit(3)
    rows = db["tickets"].join(good, "pnr", "left_semi").where("size(passengers) > 0").distinct()
    pay = db["payment"].join(rows, "transaction_id", "left_semi")
    stored = db.replace(tickets=db["tickets"].join(good, "pnr", "left_anti"),
                        payment=db["payment"].join(pay.select("transaction_id"), "transaction_id", "left_anti"))
    # made up: the same passenger twice, and an id beyond its length
    twice = rows.withColumn("passengers", F.concat("passengers", "passengers"))
    long = rows.withColumn("pnr", F.rpad("pnr", 60, "9"))
    for batch, reason, rule in ((twice, "repeated_passenger", "primary_key"), (long, "too_long", "too_long")):
        _, decisions = changes.book_tickets(stored, batch, pay)
        assert {r.reason for r in decisions.collect()} == {reason}
        new_db, rejects = table_changes.append_rows(stored, {"payment": pay, "tickets": batch})
        assert rejects.where(F.col("rule") == rule).count() > 0 and new_db["tickets"].count() == stored["tickets"].count()


def test_a_value_that_does_not_fit_rejects_only_its_row(spark):
    db = _db(spark)
    pnr = db["tickets"].first().pnr
    refunds = spark.createDataFrame([("new-1", pnr, "X", "12 rupees"), ("new-2", pnr, "X", "12.50")], "refund_id string, pnr string, reason_code string, refund_amount string")
    new_db, rejects = table_changes.append_rows(db, {"ticket_refund": refunds}, as_of="2026-05-01 12:00:00")
    assert {(r.rule, r.target) for r in rejects.where("row_key like '%new-1%'").collect()} >= {("type", "refund_amount")}
    assert rejects.where("row_key not like '%new-1%'").isEmpty()
    assert [r.refund_id for r in new_db["ticket_refund"].where("refund_id like 'new-%'").collect()] == ["new-2"]
    decisions, accepted = changes.record_refunds(db, refunds)
    assert {r.refund_id: r.reason for r in decisions.collect()} == {"new-1": "unparsable_value", "new-2": None}
    assert [r.refund_id for r in accepted.collect()] == ["new-2"]
