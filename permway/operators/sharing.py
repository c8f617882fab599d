"""Copies of bookings and accounts for analysts, with keyed tokens in place of who the people are."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permway.plans.frames import Tables


def _with_keys(frame: DataFrame, secret: str) -> DataFrame:
    """``frame`` with the two padded keys of HMAC-SHA256 as ``_inner`` and ``_outer``.

    They come from a table of one row and not as literals, as query plans and event logs print those.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    keys = [(bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key))]
    return frame.crossJoin(F.broadcast(frame.sparkSession.createDataFrame(keys, "_inner binary, _outer binary")))


def _token(message: Column) -> Column:
    """The HMAC-SHA256 of a text as hexadecimal digits; null for null."""
    return F.sha2(F.concat("_outer", F.unhex(F.sha2(F.concat("_inner", message.cast("binary")), 256))), 256)


def shareable_bookings(db: Tables, secret: str) -> tuple[DataFrame, DataFrame]:
    """Distinct bookings and accounts without names, contacts and birth dates.

    A traveller is known by name and birth date, an account by its id; equal
    ones get equal tokens wherever they occur, as long as ``secret`` is the
    same.  Without it a token can't be worked out from a known name or id.
    Travellers lacking either part have no token.  Bookings keep their other
    columns; of accounts only token and birth year remain.
    """
    if not secret:
        raise ValueError("tokens need a secret")
    account = _token(F.concat(F.lit("account:"), "user_id")).alias("account_token")

    def masked(p: Column) -> Column:
        kept = [p[f].alias(f) for f in ("passenger_id", "train_id", "coach_code", "seat_number", "gender", "berth_pref")]
        who = _token(F.concat(F.lit("traveller:"), p["dob"].cast("string"), F.lit(":"), p["name"]))
        return F.when(p.isNotNull(), F.struct(*kept, who.alias("traveller_token"), F.year(p["dob"]).alias("birth_year")))

    tickets = db["tickets"]
    other = [c for c in tickets.columns if c not in ("user_id", "passengers")]
    bookings = _with_keys(tickets.distinct(), secret).select(*other, account, F.transform("passengers", masked).alias("passengers"))
    people = db["registered_user"].select("user_id", F.year("dob").alias("birth_year")).distinct()
    return bookings, _with_keys(people, secret).select(account, "birth_year")


def travellers(bookings: DataFrame) -> DataFrame:
    """One row per passenger of shareable bookings; ``position`` is the place in the booking's list, from 1."""
    return (bookings.select("pnr", "account_token", F.posexplode("passengers").alias("i", "p"))
            .select("pnr", (F.col("i") + 1).alias("position"), "p.traveller_token", "account_token", "p.birth_year", "p.gender"))
