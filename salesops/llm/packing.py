"""Packing tokenized documents into training windows that keep the sources' proportions."""

from __future__ import annotations

import base64
import os
import zlib
from collections import deque
from functools import cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from salesops.llm import text as T
from salesops.llm.storage import corpus_table, stored

WINDOW = 1024
END_ID = 0
#: Tokens that one task packs, about.
PART_TOKENS = 1_000_000

# The split pattern that belongs to the vocabulary, and the text that has an id of its own there.
SPECIAL = {"<|endoftext|>": 50256}
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def byte_bpe(folder: str) -> tiktoken.Encoding:
    """The 50k byte-level BPE of `folder`; it gives the same ids as the JSON file of the same name, faster."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


_TOKENS = pa.schema([("doc_id", pa.int64()), ("source", pa.string()), ("n", pa.int64()), ("ids", pa.binary())])


def tokenized(docs: DataFrame, folder: str, end_id: int = END_ID) -> DataFrame:
    """Each document's token ids and the end id, as unsigned 16-bit numbers; a null text is empty.

    A special token's name in a text gets that token's id, as the vocabulary's JSON file has it.
    """

    def run(batches):
        encode = partial(byte_bpe(folder).encode, allowed_special="all")
        for batch in T.sparing(batches):
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                ids = [np.array([*encode(x or ""), end_id], "<u2") for x in rows.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("source").cast(pa.string()), pa.array(map(len, ids), pa.int64()),
                     pa.array([x.tobytes() for x in ids], pa.binary())], schema=_TOKENS)

    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text").mapInArrow(
        run, "doc_id long, source string, n long, ids binary")


def rounds(queues: dict, deficits: dict, window: int = WINDOW):
    """Serve queues of (document, size) in turns until all are empty: yields document, start, length, window, offset.

    Each window adds its size to the sources' deficits, split by the sources' shares of all that
    waits here. The source that is owed most gives its next document, cut where the window
    ends; what a source got too much or too little carries over to the next window.
    """
    waiting = {s: deque((doc, size, 0) for doc, size in q) for s, q in queues.items() if q}
    total = sum(size for q in waiting.values() for _, size, _ in q)
    shares = {s: window * sum(size for _, size, _ in q) / total for s, q in waiting.items()}
    owed = {s: deficits.get(s, 0.0) + share for s, share in shares.items()}
    number, room = 0, window
    while owed:
        source = max(owed, key=owed.__getitem__)
        doc, size, start = waiting[source].popleft()
        length = min(size - start, room)
        yield doc, start, length, number, window - room
        owed[source] -= length
        room -= length
        if start + length < size:
            waiting[source].appendleft((doc, size, start + length))
        elif not waiting[source]:
            del owed[source]
        if not room:
            number, room = number + 1, window
            for s in owed:
                owed[s] += shares[s]


_PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                     ("source", pa.string()), ("ids", pa.binary())])


def _pack(key: tuple, tokens: pa.Table, owed: pa.Table, schema: pa.Schema) -> pa.Table:
    """The pieces of one part; its last, partly filled window is cut into sequences that are powers of two."""
    part = key[0].as_py()
    tokens = tokens.sort_by([("place", "ascending"), ("doc_id", "ascending"), ("n", "ascending")])
    sources, sizes = (tokens.column(c).to_pylist() for c in ("source", "n"))
    ids = np.frombuffer(b"".join(x.as_py() for x in tokens.column("ids")), "<u2").astype("<u4")
    begins = np.cumsum([0, *sizes]).tolist()
    queues: dict = {}
    for row, source in enumerate(sources):
        queues.setdefault(source, []).append((row, sizes[row]))
    deficits = dict(zip(owed.column("source").to_pylist(), owed.column("owed").to_pylist(), strict=True))
    total, out = sum(sizes), []
    last, rest = divmod(total, WINDOW)
    tails, at = [], 0
    for bit in reversed(range(WINDOW.bit_length())):
        if rest >> bit & 1:
            tails.append((at, at + (1 << bit), last + len(tails)))
            at += 1 << bit
    for row, start, length, number, offset in rounds(queues, deficits):
        for low, high, sequence in tails if number == last else [(0, WINDOW, number)]:
            a, b = max(offset, low), min(offset + length, high)
            if a < b:
                out.append((row, start + a - offset, b - a, sequence, a - low))
    rows = [x[0] for x in out]
    pieces = [ids[begins[r] + s:begins[r] + s + n].tobytes() for r, s, n, _, _ in out]
    doc_ids = tokens.column("doc_id").take(pa.array(rows, pa.int64())).combine_chunks()
    return pa.Table.from_arrays([
        doc_ids, *(pa.array([x[k] for x in out], pa.int64()) for k in (1, 2)), pa.array(map(zlib.crc32, pieces), pa.int64()),
        pa.array([sizes[r] for r in rows], pa.int64()), pa.array([(part << 32) + x[3] for x in out], pa.int64()),
        pa.array([x[4] for x in out], pa.int64()), pa.array([sources[r] for r in rows], pa.string()),
        *([pa.array(pieces, pa.binary())] if "ids" in schema.names else [])], schema=schema)


def pack(docs: DataFrame, folder: str | None = None, with_ids: bool = True) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens, each source's share even along the way.

    `docs` has doc_id, source and text; `folder` holds the vocabulary and defaults to the
    TOKENIZER_DIR setting of the environment. A document is its ids and an end id, so an empty
    or null text is that id alone; a null source is a source like others, and repeated rows are
    packed as often as they come. Documents are dealt by hash into parts of bounded size. A part
    starts with what the parts before it still owe each source. No token is padding: what doesn't fill
    a part's last window becomes shorter sequences whose lengths are powers of two.

    Returns a row per piece: doc_id, start, length, ids_crc32 (of its ids as little-endian
    32-bit numbers), doc_tokens, sequence_id, offset, source and, `with_ids`, ids (those numbers).
    """
    tokens = stored(tokenized(docs, folder or os.environ["TOKENIZER_DIR"]), "tokens")
    total = tokens.agg(F.sum("n")).first()[0] or 0
    place = F.xxhash64("doc_id", F.crc32("ids"), F.lit("pack"))
    tokens = tokens.withColumn("place", place).withColumn("part", F.pmod("place", F.lit(-(-total // PART_TOKENS) or 1)))
    have = tokens.groupBy("part", "source").agg(F.sum("n").alias("n"))
    shares = have.groupBy("source").agg((F.sum("n") / F.lit(total)).alias("share"))
    # What each source should have had before a part, less what it had.
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    upto = have.groupBy("part").agg(F.sum("n").alias("size")).withColumn(
        "upto", F.coalesce(F.sum("size").over(before), F.lit(0)))
    given = have.withColumn("given", F.coalesce(F.sum("n").over(W.partitionBy("source").orderBy("part").rowsBetween(
        W.unboundedPreceding, -1)), F.lit(0)))
    owed = (given.join(upto.select("part", "upto"), "part").join(shares.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .select("part", "source", (F.col("upto") * F.col("share") - F.col("given")).alias("owed")))
    owed = stored(owed, "owed")
    schema = _PIECES if with_ids else _PIECES.remove(len(_PIECES) - 1)
    return tokens.groupBy("part").cogroup(owed.groupBy("part")).applyInArrow(
        lambda key, rows, debts: _pack(key, rows, debts, schema), from_arrow_schema(schema))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    return pack(corpus_table(spark, data_dir, "documents"), with_ids=False)
