"""Fixity audit and benchmark decontamination on small cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from permway.llm import decontamination, warc_fixity
from corpora import ODD, documents

QUESTION = "A farmer named Alice sells 12 apples and 30 pears at the market for 5 dollars each day of the week"


def test_audit_finds_exactly_the_damage(spark):
    pages = spark.createDataFrame([*((i, f"http://x/{i}", "page " * (i % 50)) for i in range(3000)), (None, None, None), (7, "http://x/7", None)],
                                  "page_id long, url string, html string")
    records = warc_fixity.warc_records(pages)
    at = F.col("url")
    replica = records.where(at.isNull() | (at != "http://x/5")).withColumn(
        "record", F.when(at == "http://x/2000", F.lit(b"rotten")).otherwise(F.col("record")))
    found = warc_fixity.audit(records, replica).join(records, ["file", "offset"]).select("url", "finding").collect()
    assert {tuple(r) for r in found} == {("http://x/5", "missing"), ("http://x/2000", "changed")}
    assert warc_fixity.audit(records, records).count() == 0
    assert {r.finding for r in warc_fixity.audit(records.limit(0), records).collect()} == {"added"}


def test_leaks_with_other_values_are_found_if_these_correspond(spark, documents):
    benchmark = spark.createDataFrame([(1, QUESTION), (2, None), (3, "too short")], "item_id long, text string")
    other = QUESTION.replace("Alice", "Robert").replace("12", "14").replace("30", "31")
    rows = [(10, f"Before it. {QUESTION}. After it."), (11, f"So, {other}"), (12, "A farmer named his dog after the market day"), *ODD]
    got = {r.doc_id: r for r in decontamination.leaks(documents(rows, extra=["hash"]), benchmark).collect()}
    assert got.keys() == {10, 11} and not got[10].reworded and got[11].reworded
    kept = decontamination.keep_uncontaminated(documents(rows), benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 5, 6, 7, 12]
    assert decontamination.keep_uncontaminated(documents(rows), benchmark.limit(0)).count() == len(rows)


def test_short_items_and_those_with_many_numbers_are_found(spark, documents):
    benchmark = spark.createDataFrame([(1, "What is 12 + 7 * 3?"), (2, "What is the capital of France?"), (3, "Name three primes")], "item_id long, text string")
    rows = [(10, "Easy: what is 12 + 7 * 3? We know."), (11, "1) What is the capital of France"), (12, "1) What is the capital of Spain"),
            (13, "Now name three primes"), (14, "What is 12 + 8 * 3? What is the use of France?")]
    got = {(r.doc_id, r.item_id, r.reworded) for r in decontamination.leaks(documents(rows), benchmark).collect()}
    assert got == {(10, 1, False), (11, 2, False), (12, 2, True), (13, 3, False)}


def test_one_inconsistent_value_leaves_the_verbatim_words(spark, documents):
    item = ("When Alice left the house it rained, so Alice took the old umbrella from the hall. Later that day Alice lent it to a friend "
            "who lived near the river, and Alice walked home in the rain. How wet was Alice when the door finally opened?")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    # one name became two others
    text = item.replace("day Alice", "day Alicia").replace("was Alice", "was Alison")
    found = decontamination.leaks(documents([(10, text)]), benchmark).collect()
    assert [(r.doc_id, r.reworded) for r in found] == [(10, True)] and 0.5 < found[0].share < 1
