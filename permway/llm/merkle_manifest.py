"""Merkle manifest of a table: one root over all rows, and a short way up from every row.

A row's digest covers its fields.  Per group (a language, say), the digests
in key order are the leaves of a tree: every eight neighbours make one
parent, which is the SHA-256 of their hexadecimal digests.  The groups'
roots make the root of the table in the same way.

While a parent is hashed, it keeps a copy of the hash state before each
child.  To see what the root would be with another digest in one place, the
state before that place is resumed with the new digest and the siblings to
its right; those to its left are not hashed again.

Trees are built in blocks of 4,096 neighbouring nodes, one block per Python
call, so that a group of any size is spread over all tasks.  Blocks' roots
are the nodes of the next pass.  On the way back, each block learns the
siblings above it.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from permway.llm.components import stored

FAN = 8
#: Levels and nodes of a block.
HEIGHT = 4
BLOCK = FAN ** HEIGHT
_NODE = "tree string, at long, digest string, others boolean"
_WAY = "tree string, at long, above string"


def record_digest(*fields: Column | str) -> Column:
    """SHA-256 over fields, each written as its length in bytes, a colon and the value, or as a hyphen if null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def grow(digests: list[str], whole: bool):
    """All levels over some neighbours, and the hash states that the parents kept before each child.

    A whole tree ends at one node; a part of one always has ``HEIGHT`` levels of parents.
    """
    levels, states = [digests], []
    while len(levels[-1]) > 1 if whole else len(states) < HEIGHT:
        parents, kept = [], []
        for first in range(0, len(levels[-1]), FAN):
            state = sha256()
            for digest in levels[-1][first:first + FAN]:
                kept.append(state.copy())
                state.update(digest.encode())
            parents.append(state.hexdigest())
        levels.append(parents)
        states.append(kept)
    return levels, states


def _beside(level: list[str], at: int) -> tuple[str, str]:
    """The siblings to the left and to the right of a node, joined."""
    first = at - at % FAN
    return "".join(level[first:at]), "".join(level[at + 1:first + FAN])


def _top(nodes: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("at")
    levels, _ = grow(nodes["digest"].tolist(), not nodes["others"].iloc[0])
    return pd.DataFrame({"tree": nodes["tree"].iloc[:1], "at": nodes["at"].iloc[:1] // BLOCK, "digest": levels[-1][0]})


def _ways(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """The siblings of every node of a block on each level, as ``left|right``, and those above the block."""
    if nodes.empty:
        return pd.DataFrame({"tree": [], "at": [], "above": []})
    nodes = nodes.sort_values("at")
    levels, states = grow(nodes["digest"].tolist(), not nodes["others"].iloc[0])
    ways = [" ".join(["|".join(_beside(levels[k], i // FAN ** k)) for k in range(len(states))] + above["above"].iloc[0].split())
            for i in range(len(nodes))]
    return pd.DataFrame({"tree": nodes["tree"], "at": nodes["at"], "above": ways})


def _folded(leaves: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """For every leaf of a block: the digest of all siblings up to the root, and the root that its received digest leads to."""
    columns = ["tree", "doc_id", "lang", "leaf", "proof_sha256", "folded_root"]
    if leaves.empty:
        return pd.DataFrame({c: [] for c in columns})
    leaves = leaves.sort_values("at")
    levels, states = grow(leaves["digest"].tolist(), not leaves["others"].iloc[0])
    higher = [way.split("|") for way in above["above"].iloc[0].split()]
    resumed = [(sha256(left.encode()), right) for left, right in higher]
    siblings = "".join(left + right for left, right in higher)
    proofs, roots = [], []
    for i, digest in enumerate(leaves["received"]):
        ways = [_beside(levels[k], i // FAN ** k) for k in range(len(states))]
        proofs.append(sha256(("".join(left + right for left, right in ways) + siblings).encode()).hexdigest())
        for state, right in [*((states[k][i // FAN ** k], way[1]) for k, way in enumerate(ways)), *resumed] if digest else ():
            state = state.copy()
            state.update((digest + right).encode())
            digest = state.hexdigest()
        roots.append(digest)
    return leaves.assign(leaf=leaves["digest"], proof_sha256=proofs, folded_root=roots)[columns]


def _passes(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` (tree, at, digest), their blocks' roots, and so on, until every tree has one node."""
    found = []
    while True:
        sizes = nodes.groupBy("tree").agg((F.max("at") >= BLOCK).alias("others"))
        # dealt by block: the join deals by tree, and one tree may hold most rows
        found.append(nodes.join(sizes, "tree").withColumn("block", F.floor(F.col("at") / BLOCK)).repartition("tree", "block"))
        tops = found[-1].select("tree", "block", "at", "digest", "others").groupBy("tree", "block").applyInPandas(_top, "tree string, at long, digest string")
        nodes = stored(tops, "tree-tops")
        if nodes.where("at > 0").isEmpty():
            return [*found, nodes]


def _down(passes: list[DataFrame], above: DataFrame, last) -> DataFrame:
    """Carry the siblings above each tree's top (tree, at, above) down to the nodes of the first pass."""
    for nodes in reversed(passes[:-1]):
        work, schema = last if nodes is passes[0] else (_ways, _WAY)
        above = (nodes.groupBy("tree", "block")
                 .cogroup(above.withColumnRenamed("at", "block").groupBy("tree", "block")).applyInPandas(work, schema))
    return above


def _numbered(leaves: DataFrame) -> DataFrame:
    """Add ``at``, the place of each leaf in its tree by doc_id (null first) and digest."""
    lots = stored(leaves.repartitionByRange("tree", "doc_id", "digest").withColumn("lot", F.spark_partition_id()), "leaves")
    before = F.sum("size").over(Window.partitionBy("tree").orderBy("lot")) - F.col("size")
    starts = lots.groupBy("tree", "lot").agg(F.count(F.lit(1)).alias("size")).select("tree", "lot", before.alias("before"))
    place = F.row_number().over(Window.partitionBy("tree", "lot").orderBy("doc_id", "digest")) - 1
    return lots.withColumn("place", place).join(starts, ["tree", "lot"]).withColumn("at", F.col("before") + F.col("place")).drop("lot", "place", "before")


def manifest(rows: DataFrame) -> DataFrame:
    """Roots, proofs and checks for ``rows`` (doc_id long, lang, leaf, received).

    ``leaf`` is a row's digest, ``received`` that of the copy to check.
    Groups are ordered by lang, null first; a lone leaf is its group's root.
    Rows that share a doc_id are ordered by digest.  Returns doc_id, lang,
    leaf, subroot, root, proof_sha256 (of all siblings on the way up),
    folded_root (the root that ``received`` leads to) and verified.  A row
    without a received digest has a null folded_root and isn't verified.
    Other columns are left out; no rows give no rows.
    """
    # a null lang sorts before all others, which get a letter put before them
    leaves = rows.select("doc_id", "lang", F.coalesce(F.concat(F.lit("l"), "lang"), F.lit("")).alias("tree"), F.col("leaf").alias("digest"), "received")
    groups = _passes(stored(_numbered(leaves), "numbered"))
    tops = groups[-1].select(F.lit("").alias("tree"), (F.row_number().over(Window.orderBy("tree")) - 1).cast("long").alias("at"), "digest", F.col("tree").alias("group"))
    tops = stored(tops, "group-roots")
    whole = _passes(tops)
    ways = _down(whole, whole[-1].select("tree", "at", F.lit("").alias("above")), (_ways, _WAY))
    above = ways.join(tops.select("at", "group"), "at").select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("at"), "above")
    found = _down(groups, stored(above, "ways"), (_folded, "tree string, doc_id long, lang string, leaf string, proof_sha256 string, folded_root string"))
    roots = tops.join(whole[-1].select("tree", F.col("digest").alias("root")), "tree").select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root")
    return (found.join(roots, "tree")
            .select("doc_id", "lang", "leaf", "subroot", "root", "proof_sha256", "folded_root",
                    F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified")))
