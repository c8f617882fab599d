"""Fixity audit of replicated WARC files with Merkle trees.

Every record is hashed where it lies.  The hashes of a file's records are
combined by offset range, sixteen ranges to the next wider one, up to a single
root per file.  Two replicas are compared from their roots down, reading only
the branches that differ, until the damaged offset ranges are found; their
records alone are compared one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from permway.llm.components import stored

#: Bits of the narrowest range (64 KiB) and bits that each level adds.
LEAF_BITS, FAN_BITS = 16, 4
LEVELS = 6


def warc_records(pages: DataFrame, pages_per_file: int = 1024) -> DataFrame:
    """Lay out pages (page_id, url, html) as WARC response records, one row each.

    Files hold runs of page ids, records one after the other; pages without an
    id are spread over files of their own.  Returns file, offset, url and
    record (the bytes).  Nulls count as empty.
    """
    body = F.coalesce("html", F.lit("")).cast("binary")
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
                    F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n")).cast("binary")
    file = F.coalesce(F.floor(F.col("page_id") / pages_per_file), -1 - F.pmod(F.xxhash64("url", "html"), F.lit(1 << 20)))
    records = pages.select(file.alias("file"), "page_id", "url", F.concat(head, body, F.lit("\r\n\r\n").cast("binary")).alias("record"))
    before = Window.partitionBy("file").orderBy("page_id", "url", "record").rowsBetween(Window.unboundedPreceding, -1)
    return records.select("file", F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)).alias("offset"), "url", "record")


def record_hashes(records: DataFrame) -> DataFrame:
    """(file, offset, length, hash) of each record (file, offset, record)."""
    return records.select("file", "offset", F.octet_length("record").alias("length"), F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("hash"))


def merkle_tree(hashes: DataFrame) -> DataFrame:
    """(level, file, range, hash): the hash of everything that starts in each offset range.

    Level 0 has the narrowest ranges.  The last level has one range per file
    of up to 2^36 bytes.  Hashes are combined in the order of their offsets.
    """
    def combined(parts: DataFrame, by: str, level: int) -> DataFrame:
        inside = F.sort_array(F.collect_list(F.struct(by, "hash")))
        return (parts.groupBy("file", "range").agg(F.sha2(F.to_json(inside), 256).alias("hash"))
                .select(F.lit(level).alias("level"), "file", "range", "hash"))

    node = combined(hashes.withColumn("range", F.shiftright("offset", LEAF_BITS)), "offset", 0)
    tree = node
    for level in range(1, LEVELS):
        node = combined(node.select("file", F.col("range").alias("part"), F.shiftright("range", FAN_BITS).alias("range"), "hash"), "part", level)
        tree = tree.union(node)
    return tree


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Find where two replicas' records (file, offset, record) differ.

    Returns file, offset and finding: ``changed``, ``missing`` (from the
    replica) or ``added``.  Several records at one offset are compared as a set.
    """
    hashes = [stored(record_hashes(r), "record-hashes") for r in (original, replica)]
    ours, theirs = (stored(merkle_tree(h), "merkle") for h in hashes)

    def differing(level: int, within: DataFrame | None) -> DataFrame:
        a, b = (t.where(F.col("level") == level).select("file", "range", F.col("hash").alias(n)) for t, n in ((ours, "a"), (theirs, "b")))
        if within is not None:
            a, b = (t.join(within, (t["file"] == within["file"]) & (F.shiftright(t["range"], FAN_BITS) == within["up"]), "left_semi") for t in (a, b))
        return a.join(b, ["file", "range"], "full").where("a is distinct from b").select("file", F.col("range").alias("up"))

    bad = None
    for level in reversed(range(LEVELS)):
        bad = stored(differing(level, bad), "differing")
    found = [h.join(bad, (h["file"] == bad["file"]) & (F.shiftright(h["offset"], LEAF_BITS) == bad["up"]), "left_semi")
             .groupBy("file", "offset").agg(F.sort_array(F.collect_list("hash")).alias(n)) for h, n in zip(hashes, "ab")]
    return (found[0].join(found[1], ["file", "offset"], "full").where("a is distinct from b")
            .select("file", "offset", F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "added").otherwise("changed").alias("finding")))
