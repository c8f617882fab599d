"""Merkle manifests against a plain recomputation of every tree."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from permway.llm import merkle_manifest
from corpora import ODD, documents


def digest(*parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root over some digests, and the siblings of each on the way up."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, way in enumerate(ways):
            first = at[i] // 8 * 8
            way += nodes[first:at[i]] + nodes[at[i] + 1:first + 8]
            at[i] //= 8
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], ways


def plain_manifest(rows):
    """(subroot, root, proof) of every doc_id; rows are (doc_id, lang, leaf)."""
    groups = {}
    for doc_id, lang, leaf in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(lang, []).append((doc_id, leaf))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: plain_tree([leaf for _, leaf in groups[n]]) for n in names}
    root, above = plain_tree([trees[n][0] for n in names])
    return {d: (trees[n][0], root, digest(*way, *above[i])) for i, n in enumerate(names) for (d, _), way in zip(groups[n], trees[n][1])}


def test_roots_and_proofs_equal_a_plain_tree(spark):
    # 4,097 and more leaves need a second pass
    rows = [*((i, "en", digest(str(i))) for i in range(4100)), *((i, "é", digest(str(i))) for i in range(5000, 5065)), (7000, None, "a" * 64), (7001, "", "b" * 64)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, leaf string").withColumn("received", F.when(F.col("doc_id") != 9, F.col("leaf")))
    got = merkle_manifest.manifest(table).collect()
    assert {r.doc_id: (r.subroot, r.root, r.proof_sha256) for r in got} == plain_manifest(rows)
    assert len(got) == len(rows) and {r.doc_id for r in got if not r.verified} == {9}
    assert all(r.folded_root == r.root for r in got if r.doc_id != 9)


def test_a_changed_row_leads_to_the_root_of_the_changed_table(spark):
    rows = [(i, "en" if i % 3 else "de", digest(str(i))) for i in range(4200)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, leaf string")
    other = digest("other")
    changed = table.withColumn("received", F.when(F.col("doc_id").isin(7, 4199), F.lit(other)).otherwise(F.col("leaf")))
    got = {r.doc_id: r for r in merkle_manifest.manifest(changed).where("not verified").collect()}
    for doc_id in (7, 4199):
        want = plain_manifest([(d, n, other if d == doc_id else leaf) for d, n, leaf in rows])
        assert got[doc_id].folded_root == want[doc_id][1]
    assert got.keys() == {7, 4199}


def test_odd_rows(documents):
    table = documents([*ODD, (None, "x"), (4, "a"), (4, "a")], extra=["tree", "at"]).withColumn("lang", F.when(F.col("doc_id") != 5, F.lit("en")))
    rows = table.select("*", merkle_manifest.record_digest("doc_id", "lang", "text").alias("leaf")).withColumn("received", F.col("leaf"))
    got = merkle_manifest.manifest(rows)
    assert got.count() == got.where("verified").count() == 10
    assert merkle_manifest.manifest(rows.limit(0)).count() == 0
    null = rows.where("doc_id = 1").first()
    assert null.leaf == digest("1:1", "2:en", "-")
