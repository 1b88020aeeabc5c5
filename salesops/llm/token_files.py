"""Token ids in compressed files: a range asymmetric numeral system with one frequency table for all blocks.

A folder holds two Parquet tables. `frequencies` has each id's share of 2**20 slots. `records`
has runs of whole documents in the order of doc_id: part and first (where the record lies),
tokens, doc_ids, doc_tokens and data. `data` is, little-endian:

* the number of blocks, 32 bits;
* a checkpoint for each block: where its words begin (32 bits), the CRC-32 of its ids (32 bits)
  and the states of its 32 lanes (64 bits each);
* the words of all blocks, 32 bits each.

A block is 16,384 ids, dealt in turn to its lanes; the last one is filled up with the commonest id. Blocks
don't depend on each other, so any of them can be read from its checkpoint, or all at once.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from salesops.llm import packing
from salesops.llm import text as T
from salesops.llm.storage import corpus_table, stored
from salesops.session import job_folder, join_path

END_ID = 2
#: Ids of a vocabulary, at most.
VOCABULARY = 1 << 16
#: Ids in a block, and the lanes that they are dealt to.
BLOCK, LANES = 1 << 14, 32
#: Ids in a record, about: one ends with the document that reaches this.
RECORD = 1 << 20
#: Ids that one task writes, about, and parts at most; beyond these the parts get longer.
PART, PARTS = 1 << 24, 1 << 16

_BITS = 20
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


def slots(counts: np.ndarray) -> np.ndarray:
    """Share out 2**20 slots by the ids' counts; every id that occurs has one at least."""
    used = counts > 0
    if not used.any():
        return np.zeros(len(counts), np.int64)
    free = (1 << _BITS) - int(used.sum())
    shares = np.where(used, 1 + np.floor(counts * (free / counts.sum())), 0).astype(np.int64)
    shares[shares.argmax()] += (1 << _BITS) - shares.sum()
    return shares


class Codec:
    """Encodes and decodes arrays of ids with one table of slots."""

    def __init__(self, shares: np.ndarray):
        self.size = shares.astype(np.uint64)
        self.begin = np.cumsum(shares).astype(np.uint64) - self.size
        self.filler = int(shares.argmax())
        self.ids = np.repeat(np.arange(len(shares), dtype=np.uint16), shares)

    def encode(self, ids: np.ndarray) -> bytes:
        """All blocks advance together, from their last ids to their first."""
        blocks = -(-len(ids) // BLOCK)
        filled = np.full(blocks * BLOCK, self.filler, np.uint16)
        filled[:len(ids)] = ids
        state = np.full((blocks, LANES), _LOW)
        words, at = np.empty((blocks, BLOCK), np.uint32), np.full(blocks, BLOCK)
        for row in filled.reshape(blocks, -1, LANES).transpose(1, 0, 2)[::-1]:
            size = self.size[row]
            full = state >= size << np.uint64(63 - _BITS)
            rank = full.cumsum(axis=1)
            at -= rank[:, -1]
            block, lane = np.nonzero(full)
            words[block, at[block] + rank[block, lane] - 1] = state[block, lane] & np.uint64(0xFFFFFFFF)
            state = np.where(full, state >> _WORD, state)
            turns = state // size
            state = (turns << np.uint64(_BITS)) + state - turns * size + self.begin[row]
        points = np.zeros(blocks, [("word", "<u4"), ("crc", "<u4"), ("state", "<u8", LANES)])
        points["word"] = np.cumsum(BLOCK - at) - (BLOCK - at)
        points["crc"] = [zlib.crc32(x) for x in filled.astype("<u2").reshape(blocks, BLOCK)]
        points["state"] = state
        return b"".join([np.array([blocks], "<u4").tobytes(), points.tobytes(),
                         *(words[k, at[k]:].astype("<u4").tobytes() for k in range(blocks))])

    def decode(self, data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
        """The ids of blocks `first` to before `last` (default: all); raises ValueError if any is damaged."""
        kind = np.dtype([("word", "<u4"), ("crc", "<u4"), ("state", "<u8", LANES)])
        blocks = int(np.frombuffer(data, "<u4", 1)[0])
        points = np.frombuffer(data, kind, blocks, 4)[first:last]
        words = np.append(np.frombuffer(data, "<u4", offset=4 + blocks * kind.itemsize), np.uint32(0))
        state, at = points["state"].astype(np.uint64), points["word"].astype(np.int64)
        out = np.empty((BLOCK // LANES, len(points), LANES), np.uint16)
        for row in out:
            slot = state & np.uint64((1 << _BITS) - 1)
            row[:] = self.ids[slot]
            state = self.size[row] * (state >> np.uint64(_BITS)) + slot - self.begin[row]
            short = state < _LOW
            rank = short.cumsum(axis=1)
            word = words[np.minimum(at[:, None] + rank - 1, len(words) - 1)]
            state = np.where(short, state << _WORD | word, state)
            at += rank[:, -1]
        ids = out.transpose(1, 0, 2).reshape(len(points), BLOCK)
        wrong = [first + k for k, x in enumerate(ids.astype("<u2")) if zlib.crc32(x) != points["crc"][k]]
        if wrong or (state != _LOW).any():
            raise ValueError(f"damaged blocks: {wrong}")
        return ids.reshape(-1)


def id_counts(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs in the column `ids`; every task sends one row per id at most."""

    def run(batches):
        total = np.zeros(VOCABULARY, np.int64)
        for batch in T.sparing(batches):
            for ids in batch.column("ids"):
                total += np.bincount(np.frombuffer(ids.as_buffer(), "<u2"), minlength=VOCABULARY)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["id", "n"])

    counts = np.zeros(VOCABULARY, np.int64)
    for i, n in tokens.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n")).collect():
        counts[i] = n
    return counts


_RECORDS = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                      ("doc_tokens", pa.list_(pa.int64())), ("data", pa.binary())])


def write_tokens(docs: DataFrame, path: str, folder: str | None = None) -> None:
    """Write the token ids of all texts, each with an end id, to the new folder `path`.

    `docs` has doc_id and text; `folder` holds the vocabulary and defaults to the TOKENIZER_DIR
    setting of the environment. Documents lie in ascending order of doc_id, those without one
    first. A null or empty text is its end id alone; repeated rows are written as often as they come.
    """
    rows = docs.select("doc_id", F.lit(None).cast("string").alias("source"), "text")
    tokens = stored(packing.tokenized(rows, folder or os.environ["TOKENIZER_DIR"], END_ID), "tokens")
    counts = id_counts(tokens)
    shares = slots(counts)
    used = np.flatnonzero(shares).tolist()
    docs.sparkSession.createDataFrame([(i, int(shares[i])) for i in used], "id int, slots int").coalesce(1).write.parquet(
        join_path(path, "frequencies"))
    total = int(counts.sum())
    parts = max(1, -(-total // max(PART, -(-total // PARTS))))

    def run(batches):
        codec, part, first = Codec(shares), TaskContext.get().partitionId(), 0
        held, size = [], 0

        def record() -> pa.RecordBatch:
            doc_ids, sizes, ids = zip(*held, strict=True)
            data = codec.encode(np.frombuffer(b"".join(ids), "<u2"))
            row = {"part": part, "first": first, "tokens": size, "doc_ids": doc_ids, "doc_tokens": sizes, "data": data}
            return pa.RecordBatch.from_pylist([row], schema=_RECORDS)

        for batch in T.sparing(batches):
            for row in zip(*(batch.column(c) for c in ("doc_id", "n", "ids")), strict=True):
                held.append(tuple(x.as_py() for x in row))
                size += held[-1][1]
                if size >= RECORD:
                    yield record()
                    first += size
                    held, size = [], 0
        if held:
            yield record()

    order = [F.col("doc_id").asc_nulls_first(), F.col("n"), F.col("ids")]
    (tokens.select("doc_id", "n", "ids").repartitionByRange(parts, order[0]).sortWithinPartitions(*order)
     .mapInArrow(run, from_arrow_schema(_RECORDS)).write.parquet(join_path(path, "records")))


_DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64()),
                        ("ids", pa.binary())])


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Each document in the folder `path`: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 and ids.

    ids holds little-endian unsigned 32-bit numbers, the end id last, and ids_crc32 is their checksum; `with_ids`
    false leaves ids out. Damaged records stop the job.
    """
    shares = np.zeros(VOCABULARY, np.int64)
    for i, n in spark.read.parquet(join_path(path, "frequencies")).collect():
        shares[i] = n
    records = spark.read.parquet(join_path(path, "records"))
    # At most PARTS rows of two numbers.
    starts = records.groupBy("part").agg(F.sum("tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(
        W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    rows = records.join(F.broadcast(starts), "part").select(
        (F.col("before") + F.col("first")).alias("start"), "tokens", "doc_ids", "doc_tokens", "data")
    schema = _DOCUMENTS if with_ids else _DOCUMENTS.remove(len(_DOCUMENTS) - 1)

    def run(batches):
        codec = Codec(shares)
        for batch in T.sparing(batches):
            for row in range(batch.num_rows):
                start, tokens, doc_ids, sizes, data = (x[row] for x in batch.columns)
                sizes = np.asarray(sizes.values)
                ends = np.cumsum(sizes)
                ids = codec.decode(data.as_py())[:tokens.as_py()].astype("<u4")
                texts = [ids[a:b].tobytes() for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(start.as_py() + ends - sizes), pa.array(sizes), pa.array(map(zlib.crc32, texts), pa.int64()),
                     *([pa.array(texts, pa.binary())] if with_ids else [])], schema=schema)

    return rows.mapInArrow(run, from_arrow_schema(schema))


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of `documents` to files and tell where each document lies in them, as read back."""
    path = job_folder(spark, "token-files")
    write_tokens(corpus_table(spark, data_dir, "documents"), path)
    return read_tokens(spark, path, with_ids=False)
