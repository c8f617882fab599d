"""Customer accounts and travellers that seem to belong to one person."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from permway.operators.graph import connected
from permway.plans.frames import Tables


def duplicate_accounts(db: Tables) -> DataFrame:
    """Groups of accounts that share a phone number or an email address, also through other accounts.

    The accounts that share a contact are all linked to the smallest of them,
    so n accounts give n links, not all their pairs.  Letter case of emails
    doesn't matter; empty contacts link nothing.  Output: user_id, group_id
    (the group's smallest user_id), accounts (its size).
    """
    contacts = (db["registered_user"]
                .select("user_id", F.explode(F.array(F.struct(F.lit("phone").alias("kind"), F.col("phone").alias("contact")),
                                                     F.struct(F.lit("email").alias("kind"), F.lower("email").alias("contact")))).alias("c"))
                .select("user_id", "c.*").where("user_id is not null and contact <> ''").distinct())
    first = (contacts.groupBy("kind", "contact").agg(F.min("user_id").alias("first"), F.max("user_id").alias("last"))
             .where(F.col("first") != F.col("last")).drop("last"))
    links = contacts.join(first, ["kind", "contact"]).where(F.col("user_id") != F.col("first")).select("user_id", "first").distinct()
    both = links.toDF("u", "v").unionByName(links.toDF("v", "u"))
    groups = connected(both.select(F.col("u").alias("node")).distinct(), both)
    sizes = groups.groupBy("label").agg(F.count(F.lit(1)).alias("accounts"))
    return groups.join(sizes, "label").select(F.col("node").alias("user_id"), F.col("label").alias("group_id"), "accounts")


DUPLICATE_ACCOUNTS_SQL = """
WITH RECURSIVE u AS (SELECT DISTINCT user_id, phone, lower(email) AS email FROM registered_user),
e AS (SELECT a.user_id AS a, b.user_id AS b FROM u a JOIN u b ON a.phone = b.phone AND a.phone <> ''
      UNION SELECT a.user_id, b.user_id FROM u a JOIN u b ON a.email = b.email AND a.email <> ''),
walk(a, b) AS (SELECT a, b FROM e WHERE a <> b UNION SELECT w.a, e.b FROM walk w JOIN e ON e.a = w.b),
g AS (SELECT a AS user_id, min(b COLLATE C) AS group_id FROM walk GROUP BY a)
SELECT user_id, group_id, (count(*) OVER (PARTITION BY group_id))::BIGINT AS accounts FROM g
"""


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Names in lower case, without white space and accents."""
    def letters(name: str | None) -> str | None:
        if not name or name.isascii():
            return name and "".join(name.lower().split())
        name = unicodedata.normalize("NFD", name).lower()
        return "".join(c for c in name if not (c.isspace() or unicodedata.category(c)[0] == "M"))

    return names.map(letters, na_action="ignore")


def traveller_matches(db: Tables) -> DataFrame:
    """Pairs of travellers of one birth date whose plain names are equal or one letter apart.

    Cut such names at the middle of the longer one: they agree in all letters
    before the cut or in all behind it.  Every name is listed under both
    halves, once as the longer name and once as one that lacks a letter, and
    names meet under an equal half.  Output: dob, name_a, name_b,
    letters_apart, accounts (those that booked either).
    """
    booked = (db["tickets"].select("user_id", F.explode("passengers").alias("p")).select("p.name", "p.dob", "user_id")
              .where("name is not null and dob is not null").distinct())
    people = booked.select("name", "dob").distinct().withColumn("plain", plain_name("name")).where("plain <> ''")
    halves = F.expr("""flatten(transform(array(length(plain), length(plain) + 1), n -> array(
        struct(n AS longer, true AS head, left(plain, n div 2) AS half), struct(n AS longer, false AS head, right(plain, n - n div 2) AS half))))""")
    listed = people.select("dob", "name", "plain", F.explode(halves).alias("h")).select("dob", "h.*", "name", "plain")
    a, b = (listed.withColumnsRenamed({"name": f"name_{x}", "plain": f"plain_{x}"}) for x in "ab")
    near = ((F.col("name_a") < F.col("name_b")) & (F.greatest(F.length("plain_a"), F.length("plain_b")) == a["longer"])
            & (F.levenshtein("plain_a", "plain_b", 1) >= 0))
    # never broadcast: the list has four rows for each traveller, which its estimated size leaves out
    same_half = [a[c] == b[c] for c in ("dob", "longer", "head", "half")]
    pairs = (a.hint("merge").join(b, [*same_half, near])
             .select(a["dob"], "name_a", "name_b", F.levenshtein("plain_a", "plain_b").alias("letters_apart")).distinct())
    both = pairs.select("*", F.explode(F.array("name_a", "name_b")).alias("name"))
    return (both.join(booked, ["name", "dob"]).groupBy("dob", "name_a", "name_b", "letters_apart")
            .agg(F.countDistinct("user_id").alias("accounts")))


TRAVELLER_MATCHES_SQL = r"""
WITH b AS (SELECT DISTINCT p.name AS name, p.dob AS dob, user_id FROM (SELECT user_id, unnest(passengers) AS p FROM tickets)
           WHERE p.name IS NOT NULL AND p.dob IS NOT NULL),
t AS (SELECT DISTINCT name, dob, regexp_replace(strip_accents(lower(name)), '\s', '', 'g') AS n FROM b),
m AS (SELECT x.dob, x.name AS name_a, y.name AS name_b, levenshtein(x.n, y.n)::INTEGER AS letters_apart
      FROM t x JOIN t y ON x.dob = y.dob AND x.name COLLATE C < y.name COLLATE C WHERE x.n <> '' AND y.n <> '' AND levenshtein(x.n, y.n) <= 1)
SELECT m.*, count(DISTINCT user_id)::BIGINT AS accounts FROM m JOIN b ON b.dob = m.dob AND b.name IN (name_a, name_b) GROUP BY ALL
"""
