"""Token-id files: patched frame-of-reference blocks in Parquet rows.

A document's ids are cut into blocks of 4,096.  A block subtracts its
smallest id and packs the rest at the width that nearly all of them need;
the few wider ones go to an exception list of (position, id).  Every row
indexes where its blocks start, so that any stretch of a document can be
read alone.  Rows lie in files by ascending doc_id.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from permway.llm.components import stored
from permway.session import new_work_dir

BLOCK = 4096
#: Share of a block's ids that its packed width must hold.
HELD = 0.99
_HEAD = np.dtype([("least", "<u4"), ("count", "<u2"), ("width", "u1"), ("patches", "<u2")])
_PATCH = np.dtype([("at", "<u2"), ("id", "<u4")])
#: Encoded chunks that a process remembers.
_CACHED = 1_000_000


def pack_block(ids: np.ndarray) -> bytes:
    """One block of up to 4,096 unsigned 32-bit ids."""
    least = ids.min()
    rest = ids - least
    width = int(np.partition(rest, k := int(HELD * (len(ids) - 1)))[k]).bit_length()
    over = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.zeros(0, dtype=int)
    patches = np.zeros(len(over), dtype=_PATCH)
    patches["at"], patches["id"] = over, ids[over]
    bits = np.unpackbits(rest.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)[:, 32 - width:]
    head = np.array([(least, len(ids), width, len(over))], dtype=_HEAD)
    return head.tobytes() + patches.tobytes() + np.packbits(bits).tobytes()


def unpack_block(data: bytes) -> np.ndarray:
    """The ids of one block."""
    head = np.frombuffer(data, dtype=_HEAD, count=1)[0]
    n, width = int(head["count"]), int(head["width"])
    patches = np.frombuffer(data, dtype=_PATCH, count=int(head["patches"]), offset=_HEAD.itemsize)
    packed = np.frombuffer(data, dtype=np.uint8, offset=_HEAD.itemsize + patches.nbytes)
    bits = np.zeros((n, 32), dtype=np.uint8)
    bits[:, 32 - width:] = np.unpackbits(packed, count=n * width).reshape(n, width)
    ids = np.packbits(bits, axis=1).view(">u4")[:, 0].astype(np.uint32) + head["least"]
    ids[patches["at"]] = patches["id"]
    return ids


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    """The tokenizer of a file, and the ids of the chunks that it has encoded so far in this process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer, {}


def encode(text: str | None, path: str) -> np.ndarray:
    """The ids of a text by a lower-casing tokenizer that drops white space; null counts as empty.

    No token crosses white space, so every chunk between is encoded once and
    remembered.  Chunks are cut at ASCII white space and A-Z lower-cased
    beforehand; the tokenizer does the rest.
    """
    tokenizer, known = _tokenizer(path)
    chunks = (text or "").encode("utf-8", "replace").lower().split()
    if new := list(set(chunks).difference(known)):
        if len(known) > _CACHED:
            known.clear()
            new = list(set(chunks))
        for c, e in zip(new, tokenizer.encode_batch_fast([c.decode() for c in new], add_special_tokens=False)):
            known[c] = np.array(e.ids, dtype=np.uint32).tobytes()
    return np.frombuffer(b"".join(map(known.__getitem__, chunks)), dtype=np.uint32)


def write(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2, files: int | None = None) -> None:
    """Encode the texts of ``docs`` (doc_id, text), end each with ``end_id``, and write them to ``folder``.

    ``files`` ranges of doc_id (as many as shuffle partitions unless given)
    follow each other; a null doc_id comes first.
    """
    files = files or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / files for i in range(1, files)] or [0.5], 10_000)).first()[0] or []
    cuts = np.unique(np.array(cuts, dtype=np.int64))

    @F.pandas_udf("file int, n_tokens long, blocks binary, block_starts array<int>")
    def packed(texts: pd.Series, doc_ids: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts.where(texts.notna(), None):
            ids = np.append(encode(text, tokenizer), np.uint32(end_id))
            blocks = [pack_block(ids[i:i + BLOCK]) for i in range(0, len(ids), BLOCK)]
            rows.append((len(ids), b"".join(blocks), np.cumsum([0, *map(len, blocks[:-1])])))
        out = pd.DataFrame(rows, columns=["n_tokens", "blocks", "block_starts"])
        out.insert(0, "file", np.searchsorted(cuts, doc_ids.to_numpy()))
        return out

    lowest = F.coalesce("doc_id", F.lit(-(1 << 63)))
    (docs.select("doc_id", packed("text", lowest).alias("p")).select("p.file", "doc_id", "p.n_tokens", "p.blocks", "p.block_starts")
     .repartition(files, "file").sortWithinPartitions("file", "doc_id").write.partitionBy("file").parquet(folder))


def read(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of a folder written by ``write``; none if it had no documents."""
    return spark.read.schema("doc_id long, n_tokens long, blocks binary, block_starts array<int>, file int").parquet(folder)


def with_starts(rows: DataFrame) -> DataFrame:
    """Add ``start``, the ids of all documents before, to rows that have the files' file, doc_id and n_tokens."""
    sizes = rows.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    before = sizes.select("file", (F.sum("size").over(Window.orderBy("file")) - F.col("size")).alias("before"))
    inside = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("doc_id", "n_tokens").rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("inside", F.coalesce(inside, F.lit(0))).join(F.broadcast(before), "file")
            .withColumn("start", F.col("before") + F.col("inside")).drop("before", "inside"))


def unpack(blocks: bytes, starts) -> np.ndarray:
    """All ids of one document."""
    return np.concatenate([unpack_block(blocks[a:b]) for a, b in zip(starts, [*starts[1:], None])])


def token_file_index(spark: SparkSession, path: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of all documents and describe what the files hold."""
    folder = new_work_dir(spark, "tokens")
    write(spark.read.parquet(f"{path}/documents.parquet"), folder,
          tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

    @F.pandas_udf("n_tokens long, ids_crc32 long")
    def described(blocks: pd.Series, starts: pd.Series) -> pd.DataFrame:
        ids = [unpack(b, s) for b, s in zip(blocks, starts)]
        return pd.DataFrame({"n_tokens": [len(x) for x in ids], "ids_crc32": [zlib.crc32(x.astype("<u4").tobytes()) for x in ids]})

    rows = read(spark, folder).select("file", "doc_id", described("blocks", "block_starts").alias("d")).select("file", "doc_id", "d.*")
    return with_starts(stored(rows, "token-index")).select("doc_id", "start", "n_tokens", "ids_crc32")
