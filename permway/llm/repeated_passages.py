"""Passages that occur more than once in a corpus, byte by byte.

A byte is repeated if some string of ``WIDTH`` bytes covers it that also
starts elsewhere, in the same text or in another.

Candidates.  Of the hashes of all 16-byte strings in a window of ``WIDTH``
bytes the smallest marks an anchor.  Equal windows have their anchor at the
same place, so only windows with equal anchors need comparing.  The windows
of one anchor are cut into two ranges by the anchor's place.  Windows of one
range have a core of some 200 bytes in common, whose hash is their key: a key
that occurs once repeats nothing.  The bytes that the windows of a range
cover are a piece.  Equal pieces are counted, not compared.

Comparison.  Different pieces of one key are laid side by side, anchor under
anchor, and read column by column from the right.  Each column puts one more
symbol before every piece's suffix, which updates the order of the suffixes
(each with the symbol before it, that is the Burrows-Wheeler transform of the
column) and the common prefix of neighbours.  Where that reaches ``WIDTH``,
the window that starts in this column is repeated.  Spark hands the pieces to
each task as a sorted stream, which is read once, in blocks of whole keys.

A key with very many different pieces is not gathered: its windows are
counted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permway.llm.components import stored

WIDTH = 400
_GRAM = 16
#: Places that a window has for its anchor, and how many of them make a range.
_PLACES = WIDTH - _GRAM + 1
_RANGE = -(-_PLACES // 2)
#: Most different pieces of a key that are compared side by side, and bytes of pieces laid out at once.
GATHERED = 1_000
_LAID_OUT = 1 << 23
_PIECES = "core long, piece long, text binary, at int, windows int, place int"


def _anchors(text: np.ndarray) -> np.ndarray:
    """For every window of a text the place of its anchor, the first string of least hash."""
    word = np.zeros(len(text) - 7, dtype=np.uint64)
    for i in range(8):
        word = word << np.uint64(8) | text[i:len(text) - 7 + i]
    mixed = word[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ word[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    # the place in the lower half: the least value tells where it is
    mixed = mixed >> np.uint64(32) << np.uint64(32) | np.arange(len(mixed), dtype=np.uint64)
    # a window reaches over the end of one block and the start of the next
    n, blocks = len(mixed), -(-len(mixed) // _PLACES)
    padded = np.full(blocks * _PLACES, np.iinfo(np.uint64).max)
    padded[:n] = mixed
    padded = padded.reshape(blocks, _PLACES)
    end = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()[:n - _PLACES + 1]
    start = np.minimum.accumulate(padded, axis=1).ravel()[_PLACES - 1:n]
    return (np.minimum(end, start) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _pieces(text: bytes) -> Iterator[tuple[int, int, int, int, int]]:
    """(core, piece, at, windows, place) for every range of windows with one anchor; ``place`` is the anchor's in the first."""
    if len(text) < WIDTH:
        return
    anchors = _anchors(np.frombuffer(text, dtype=np.uint8))
    place = anchors - np.arange(len(anchors))
    part = place // _RANGE
    first = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (part[1:] != part[:-1])]))
    count = np.diff(np.append(first, len(anchors)))
    for at, n, anchor, where, half in zip(*(x.tolist() for x in (first, count, anchors[first], place[first], part[first]))):
        core = text[anchor - half * _RANGE:anchor - min((half + 1) * _RANGE, _PLACES) + 1 + WIDTH]
        yield (xxhash.xxh3_64_intdigest(core, half) - (1 << 63), xxhash.xxh3_64_intdigest(text[at:at + n + WIDTH - 1], where) - (1 << 63), at, n, where)


def _all_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("core", pa.int64()), ("piece", pa.int64()), ("text", pa.binary()), ("at", pa.int32()), ("windows", pa.int32()), ("place", pa.int32())])
    for batch in batches:
        rows = []
        for i, (key, body) in enumerate(zip(batch.column(0), batch.column(1)), 1):
            key = key.as_py()
            rows += [(core, piece, key, *where) for core, piece, *where in _pieces(body.as_py())]
            if rows and (len(rows) > 50_000 or i == len(batch)):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                rows = []


def repeated_windows(bodies: list[bytes], places: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Whether each window of each piece also occurs in another piece of its group: one row per window, one column per piece.

    Pieces lie with their anchors in one column; ``places`` tell how far into
    its range each begins, and ``groups`` ascend.
    """
    columns = np.full((WIDTH + _RANGE - 1, len(bodies)), 256, dtype=np.int32)
    for i, (body, low) in enumerate(zip(bodies, places.tolist())):
        columns[low:low + len(body), i] = np.frombuffer(body, dtype=np.uint8)
    found = np.zeros((_RANGE, len(bodies)), dtype=bool)
    order, symbols = np.arange(len(bodies)), groups * 512
    common = np.zeros(len(bodies) + 1, dtype=np.int32)  # of each suffix and the one before it
    for at in range(len(columns) - 1, -1, -1):
        # equal symbols keep the order of what follows them
        transform = columns[at][order] + symbols[order]
        moved = np.argsort(transform, kind="stable")
        before = np.stack([moved[:-1] + 1, moved[1:] + 1], axis=1).ravel()
        common[1:-1] = np.where(transform[moved[1:]] == transform[moved[:-1]], np.minimum.reduceat(common, before)[::2] + 1, 0) if len(moved) > 1 else 0
        order = order[moved]
        if at < _RANGE:
            found[at, order] = np.maximum(common[:-1], common[1:]) >= WIDTH
    lengths = np.array([len(b) for b in bodies])
    at = np.arange(_RANGE)[:, None]
    return found & (at >= places) & (at <= places + lengths - WIDTH)


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """A stream sorted by its first column in blocks that divide no key."""
    rest = None
    for batch in batches:
        rest = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        if rest.nbytes > _LAID_OUT:
            keys = rest.column(0).to_numpy()
            if keys[0] != keys[-1]:
                end = int(np.searchsorted(keys, keys[-1]))
                yield rest.slice(0, end)
                rest = rest.slice(end)
    if rest is not None and len(rest):
        yield rest


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of repeated windows (first and last) of every piece."""
    for table in _whole_keys(batches):
        core, piece, place = (table.column(n).to_numpy() for n in ("core", "piece", "place"))
        low = np.minimum((place // _RANGE + 1) * _RANGE, _PLACES) - 1 - place
        found = repeated_windows(table.column("body").to_pylist(), low, np.unique(core, return_inverse=True)[1])
        edges = np.diff(found.astype(np.int8), axis=0, prepend=0, append=0).T
        (at, first), (_, last) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        yield pa.RecordBatch.from_arrays([pa.array(core[at]), pa.array(piece[at]), pa.array(first - low[at], pa.int32()), pa.array(last - 1 - low[at], pa.int32())],
                                         names=["core", "piece", "first", "last"])


def _counted(pieces: DataFrame) -> DataFrame:
    """The repeated windows of pieces (core, piece, body), by counting every window."""
    windows = pieces.select("core", "piece", "body", F.explode(F.sequence(F.lit(0), F.octet_length("body") - WIDTH)).alias("first"))
    windows = windows.select("core", "piece", "first", F.xxhash64(F.substring("body", F.col("first") + 1, F.lit(WIDTH))).alias("window"))
    often = windows.groupBy("core", "window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return windows.join(often, ["core", "window"]).select("core", "piece", "first", F.col("first").alias("last"))


def repeated_stretches(texts: DataFrame, gathered: int = GATHERED) -> DataFrame:
    """(text, stretches) for every different text of ``texts`` (text: a digest, body: bytes) that holds repeated bytes.

    ``stretches`` is a list of (start, end), in no order and overlapping.
    Keys with more than ``gathered`` different pieces are counted window by window.
    """
    pieces = stored(texts.mapInArrow(_all_pieces, _PIECES), "pieces")
    cores = pieces.groupBy("core").agg(F.count(F.lit(1)).alias("n"), (F.min("piece") != F.max("piece")).alias("differ")).where("n > 1").drop("n")
    pieces = stored(pieces.join(stored(cores, "cores"), "core"), "repeated-cores")
    kinds = stored(pieces.groupBy("core", "piece").agg(F.count(F.lit(1)).alias("n"), F.first("differ").alias("differ"),
                                                       F.min(F.struct("text", "at", "windows", "place")).alias("one")), "kinds")
    alike = kinds.where("n > 1").select("core", "piece", F.lit(0).alias("first"), (F.col("one.windows") - 1).alias("last"))
    wanted = kinds.where("differ").groupBy("one.text").agg(F.collect_list(F.struct("core", "piece", "one.at", "one.windows", "one.place")).alias("wanted"))
    # one of each text; its partitioning by the join serves the aggregate too
    bodies = texts.join(stored(wanted, "wanted"), "text").groupBy("text").agg(F.first("body").alias("body"), F.first("wanted").alias("wanted"))
    cut = F.expr(f"transform(wanted, w -> struct(w.core, w.piece, w.place, substring(body, w.at + 1, w.windows + {WIDTH - 1}) as body))")
    cut = stored(bodies.select(F.explode(cut).alias("p")).select("p.*"), "bodies")
    many = stored(kinds.where("differ").groupBy("core").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > gathered).drop("n"), "common-cores")
    found = (cut.join(many, "core", "left_anti").repartition("core").sortWithinPartitions("core")
             .mapInArrow(_compared, "core long, piece long, first int, last int"))
    found = stored(alike.union(found).union(_counted(cut.join(many, "core"))), "repeated-windows")
    return (pieces.join(found, ["core", "piece"])
            .select("text", F.struct((F.col("at") + F.col("first")).alias("start"), (F.col("at") + F.col("last") + WIDTH).alias("end")).alias("s"))
            .groupBy("text").agg(F.collect_set("s").alias("stretches")))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's stretches and cut them out; the body and its stretches are the last two columns."""
    for batch in batches:
        spans, kept = [], []
        for body, stretches in zip(batch.column(batch.num_columns - 2).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
            merged = []
            for start, end in sorted((s["start"], s["end"]) for s in stretches or ()):
                if merged and start <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], end)
                else:
                    merged.append({"start": start, "end": end})
            edges = [0, *(e for m in merged for e in (m["start"], m["end"])), len(body)]
            kept.append(b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2])))
            spans.append(merged)
        yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.array(kept, pa.binary())],
                                         names=[*batch.schema.names[:-2], "repeated", "kept"])


def without_repeats(docs: DataFrame, gathered: int = GATHERED) -> DataFrame:
    """``docs`` (with a column text) and what is left of each text without its repeated passages.

    Adds ``repeated``, the stretches of repeated bytes as (start, end) in
    order, and ``kept``, the other bytes.  Columns of these names are
    replaced.  Texts are taken as UTF-8; a null text counts as an empty one,
    and rows with equal texts repeat each other, so they lose all of
    ``WIDTH`` bytes or more.
    """
    own = [c for c in docs.columns if c not in ("repeated", "kept")]
    body = F.coalesce("text", F.lit("")).cast("binary")
    found = stored(repeated_stretches(docs.select(F.unhex(F.md5(body)).alias("text"), body.alias("body")), gathered), "stretches")
    numbered = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(own)], F.unhex(F.md5(body)).alias("key"), body.alias("body"))
    both = numbered.join(found.withColumnRenamed("text", "key"), "key", "left").drop("key")
    fields = ", ".join(f"c{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(own))
    out = both.mapInArrow(_without, f"{fields}, repeated array<struct<start:int,end:int>>, kept binary")
    return out.toDF(*own, "repeated", "kept")


def deduplicated_documents(spark: SparkSession, path: str) -> DataFrame:
    """What every document loses to repeated passages, and a digest of the rest."""
    docs = without_repeats(spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text"))
    removed = F.aggregate("repeated", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), removed.alias("n_removed"),
                       F.size("repeated").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
