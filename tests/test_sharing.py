"""Shareable bookings: tokens against a plain keyed hash, and what the written copies hold."""

from __future__ import annotations

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from permway import jobs
from permway.operators import sharing
from permway.sources.tables import open_tables, table_path


@pytest.mark.parametrize("secret", ["made up for this test", "a long one, also made up " * 9])
def test_tokens_are_keyed_hashes_of_the_originals(spark, scratch, secret):
    store = f"{scratch}/shareable-{len(secret)}"
    got = {(r.pnr, r.position): tuple(r)[2:] for r in jobs.shareable_bookings(spark, data_dir("odd"), secret, store).collect()}
    token = lambda *parts: None if None in parts else hmac.new(secret.encode(), ":".join(map(str, parts)).encode(), hashlib.sha256).hexdigest()
    want = {(b.pnr, i): (token("traveller", p.dob, p.name), token("account", b.user_id), p.dob and p.dob.year, p.gender)
            for b in open_tables(spark, data_dir("odd"))["tickets"].distinct().collect() for i, p in enumerate(b.passengers or [], 1)}
    assert got == want and want

    tickets, users = (spark.read.parquet(table_path(store, t)) for t in ("tickets", "registered_user"))
    assert "user_id" not in tickets.columns and users.columns == ["account_token", "birth_year"]
    assert not {"name", "dob"} & set(tickets.select(F.explode("passengers").alias("p")).select("p.*").columns)


def test_secret_stays_out_of_plans_and_must_not_be_empty(spark):
    db = open_tables(spark, data_dir("odd"))
    bookings, _ = sharing.shareable_bookings(db, "made up for this test")
    padded = bytes(b ^ 0x36 for b in b"made up for this test")
    plan = bookings._jdf.queryExecution().toString()
    assert "made up" not in plan and padded.hex().upper() not in plan.upper()
    with pytest.raises(ValueError):
        sharing.shareable_bookings(db, "")
